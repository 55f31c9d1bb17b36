"""Credential detection in text: high-recall regexes extract candidates, and a random forest classifies them.

Hashes, identifiers and placeholders look much like keys. The forest distinguishes them by a
candidate's length, character class transitions, dictionary word coverage, file path and
surrounding words. Scanning uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.corpus import row_key, text_or_empty, workspace
from reelgraph.llm.forest import Forest, fit_forest
from reelgraph.llm.samples import stratified_sample
from reelgraph.scratch import Scratch

CONTEXT_CHARS = 40

# Words commonly found in identifiers and placeholders.
DICTIONARY = (
    "abstract access account admin api application auth base build cache change check class client code config "
    "connection content context controller count create data default dummy enter error event example factory file "
    "format get handler header here host http index insert item key length list load local manager max message model "
    "name number object page password path placeholder port private provider public read redacted replace request "
    "response sample secret server service session set size state string test text the time token type update url "
    "user value version view with your"
)

# Keywords that indicate a secret or a false positive, in a candidate's context (*_WORDS) or file path (*_PATHS).
SECRET_WORDS = "api auth bearer credential key login passw pwd secret token"
HARMLESS_WORDS = "build checksum commit digest etag example hash integrity md5 order request revision sha trace uuid"
SECRET_PATHS = "config credential deploy env prod secret setting"
HARMLESS_PATHS = "doc example fixture lock mock readme sample test vendor"

_TOKEN_CHAR_PATTERN = r"[A-Za-z0-9_+/\-]"
_ASSIGNMENT_PATTERN = r"""[:=][ \t]{0,3}["']|[:=]"""
_CANDIDATE_PATTERN = "|".join(
    [
        r"""[:=][ \t]{0,3}["'][^\s"']{6,}+(?=["'])""",  # quoted value
        r"""=[^\s"'=&;,]{8,}+={0,2}""",  # unquoted value
        r":[^\s:@/]{6,}+(?=@)",  # password in a URL
        rf"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{16}})(?={_TOKEN_CHAR_PATTERN}+?[0-9A-Z]){_TOKEN_CHAR_PATTERN}++(?:\.{_TOKEN_CHAR_PATTERN}{{16,}}+){{0,2}}={{0,2}}",  # long token that is not a plain word
    ]
)


def find_candidates(docs: DataFrame, path: Column | str | None = None) -> DataFrame:
    """Extract candidate secrets as ``doc_id``, ``path``, ``start``, ``value`` and the context ``before`` and ``after``.

    ``start`` is a zero-based character offset. The ``path`` argument is the column holding each
    document's source path. Null texts have no candidates, null paths are treated as empty, and rows
    with the same id, path and text are deduplicated.
    """
    path = F.coalesce(F.lit(None) if path is None else path, F.lit(""))
    texts = docs.select(
        row_key().alias("key"), path.alias("path"), text_or_empty().alias("text")
    )
    texts = texts.withColumn(
        "matches", F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0)
    )
    texts = texts.withColumn(
        "gaps", F.when(F.size("matches") > 0, F.split("text", _CANDIDATE_PATTERN))
    )
    candidates = texts.select(
        "key",
        "path",
        "gaps",
        F.posexplode(F.array_compact("matches")).alias("place", "match"),
    )

    gap = F.col("gaps")[F.col("place")]
    prefix = F.regexp_extract("match", f"^(?:{_ASSIGNMENT_PATTERN})", 0)
    candidates = candidates.select(
        "key",
        "path",
        "place",
        (F.length(gap) + F.length("match")).alias("advance"),
        F.substr("match", F.length(prefix) + 1).alias("value"),
        F.right(F.concat(gap, prefix), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.col("gaps")[F.col("place") + 1], F.lit(CONTEXT_CHARS)).alias("after"),
    ).distinct()
    start = F.sum("advance").over(
        Window.partitionBy("key", "path").orderBy("place")
    ) - F.length("value")
    return candidates.select(
        "key.doc_id", "path", start.alias("start"), "value", "before", "after"
    )


@dataclass(frozen=True)
class SecretModel:
    forest: Forest

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add ``score``, the probability (0 to 1) that a candidate is a real secret."""
        features = candidates.select(
            F.struct("*").alias("candidate"), *_feature_columns()
        )
        return features.select(
            F.col("candidate")
            .withField("score", self.forest.probability())
            .alias("scored")
        ).select("scored.*")


def fit_secret_model(
    findings: DataFrame,
    per_label: int = 5000,
    num_trees: int = 16,
    max_depth: int = 7,
    seed: int = 0,
) -> SecretModel:
    """Train on at most ``per_label`` confirmed secrets and at most ``per_label`` false positives.

    ``findings`` has columns ``value``, ``before``, ``after``, ``path`` and ``label`` (1 for a secret,
    0 for a false positive). Other labels are ignored, and null strings are treated as empty. With only
    one class, every candidate gets that label as its score; with no labelled rows, every candidate scores 1.
    """
    with workspace(findings.sparkSession):
        labelled = findings.select(
            "value", "before", "after", "path", F.col("label").cast("int")
        )
        sample = stratified_sample(
            labelled, per_label, F.xxhash64(F.lit(seed), *labelled.columns)
        )
        training_data, metrics = Scratch(findings.sparkSession).measured_table(
            sample.select("label", *_feature_columns()),
            F.coalesce(F.avg("label"), F.lit(1.0)).alias("share"),
        )
        if metrics["share"] in (0, 1):
            return SecretModel(Forest((f"{metrics['share']}D",)))
        return SecretModel(
            fit_forest(
                training_data, training_data.columns[1:], num_trees, max_depth, seed
            )
        )


def _feature_columns() -> list[Column]:
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    # Limit the context to the candidate's line, since other lines carry little signal.
    before = F.substring_index(before, "\n", -1)
    after = F.substring_index(after, "\n", 1)
    size = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / size

    def count_keywords(text: Column, keywords: str) -> Column:
        return F.regexp_count(
            F.lower(text), F.lit(_build_alternation_pattern(keywords))
        )

    features = {
        "size": size,
        "class_transitions": F.regexp_count(
            value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
        )
        / size,
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "vowel_transitions": match_ratio("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio("[0-9a-fA-F]"),
        "separator_share": match_ratio(r"[_/.\-]"),
        "dictionary_coverage": match_ratio(
            _build_alternation_pattern(DICTIONARY), F.lower(value)
        ),
        "is_assigned": before.rlike(r"""[:=]\s*["']?$"""),
        "secret_words_before": count_keywords(
            F.right(before, F.lit(CONTEXT_CHARS // 2)), SECRET_WORDS
        ),
        "harmless_words_before": count_keywords(
            F.right(before, F.lit(CONTEXT_CHARS // 2)), HARMLESS_WORDS
        ),
        "secret_words_around": count_keywords(
            F.concat_ws(" ", before, after), SECRET_WORDS
        ),
        "harmless_words_around": count_keywords(
            F.concat_ws(" ", before, after), HARMLESS_WORDS
        ),
        "secret_path": count_keywords(path, SECRET_PATHS),
        "harmless_path": count_keywords(path, HARMLESS_PATHS),
    }
    return [feature.cast("double").alias(name) for name, feature in features.items()]


def _build_alternation_pattern(words: str) -> str:
    return "|".join(sorted(words.split(), key=len, reverse=True))
