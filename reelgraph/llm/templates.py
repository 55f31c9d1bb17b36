"""Column expressions that turn a text into a template, with typed slots for numbers, names and units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.corpus import text_or_empty

# Slot prefix; no text token starts with it.
SLOT = "#"
NUMBER, NAME = "#number", "#name"

# Vocabulary for each slot type. Digits and capitalised words are matched separately.
SLOT_WORDS = {
    NUMBER: "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million",
    "#length": "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres "
    "inch inches ft foot feet yard yards mile miles",
    "#mass": "mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons",
    "#volume": "ml l liter liters litre litres cup cups pint pints gallon gallons",
    "#time": "sec second seconds min minute minutes h hour hours day days week weeks month months year years",
    "#money": "$ € £ ¥ cent cents dollar dollars euro euros yen",
}

# English words that are capitalised at the start of a sentence but are not names.
SENTENCE_STARTERS = (
    "a after an at by calculate each find for he how i if in it of on she the then there they this "
    "to we what when where which who why you"
)

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[$€£¥%]"


def with_template(texts: DataFrame, find_names: bool = True) -> DataFrame:
    """Replace ``text`` with ``values``, its uppercased tokens, and a ``template`` array of the same length.

    Punctuation is dropped. A name is a word that starts with an uppercase letter and contains a lowercase one.
    """
    tokenized = texts.withColumn(
        "tokens", F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    tokenized = tokenized.withColumn(
        "values", F.transform("tokens", lambda token: F.upper(token))
    )
    template = F.zip_with(
        "tokens",
        "values",
        lambda token, value: _canonicalize_token(token, value, find_names),
    )
    return tokenized.withColumn("template", template).drop("tokens")


def _canonicalize_token(token: Column, value: Column, find_names: bool) -> Column:
    slot = F.coalesce(
        *(
            F.when(_is_in_word_list(value, words), slot_type)
            for slot_type, words in SLOT_WORDS.items()
        )
    )
    canonical = F.when(
        _is_in_word_list(value, " ".join(SLOT_WORDS.values())), slot
    ).when(value.between("0", ":"), NUMBER)
    if find_names:
        is_capitalised = value.startswith(F.left(token, F.lit(1))) & (token != value)
        canonical = canonical.when(
            is_capitalised & ~_is_in_word_list(value, SENTENCE_STARTERS), NAME
        )
    return canonical.otherwise(value)


def _is_in_word_list(value: Column, words: str) -> Column:
    return value.isin(words.upper().split())
