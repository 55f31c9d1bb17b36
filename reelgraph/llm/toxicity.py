"""Rule-based toxicity scoring of documents.

A lexicon maps tokens to the symbols of the clause grammar. Labelled documents are used to extend the
built-in lexicon with insults in any language, and to calibrate the total weight of the matched clauses.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelgraph.llm import clause_grammar as grammar
from reelgraph.llm.calibration import Calibration
from reelgraph.llm.corpus import text_bytes, workspace
from reelgraph.llm.samples import sample_labelled_texts
from reelgraph.scratch import materialize

# The built-in lexicon: English words, then German, French and Spanish ones.
LEXICON = {
    grammar.INSULT: "asshole bastard bitch clown coward cretin disgusting dumb fool idiot idiots imbecile jerk loser "
    "losers moron morons pathetic scum scumbag stupid trash vermin worthless "
    "abschaum arschloch dummkopf trottel abruti connard crétin imbécile estúpido gilipollas idiota imbécil",
    grammar.INTENSIFIER: "absolute bloody complete damn fucking such total utter verdammter espèce maldito",
    grammar.HARM: "behead hurt kill lynch murder punch shoot stab strangle torture töten umbringen tuer matar",
    grammar.INTENT: "deserve go going gonna i'll should wanna want we'll will werde vais voy",
    grammar.TARGET: "her him she them they you you're your yourself dich dir toi vous eres usted",
    grammar.NEGATION: "ain't aren't cannot don't isn't never no nobody not wasn't won't wouldn't "
    "kein keine nicht jamais pas nunca",
    grammar.REPORT: "accused alleged called claimed quoted reported said says shouted told wrote yelled "
    "nannte sagte traité dijo llamó",
    grammar.QUOTE: '" « » “ ” „',
    grammar.PAUSE: ", : but aber mais pero",
    grammar.STOP: ". ! ? ;",
}

# A learned term is either a whole word or a stem: a prefix of one of these lengths followed by an asterisk.
STEM_LENGTHS = (4, 5, 6, 7)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'(?:t|re|ll)\b)?"
_TOKEN_PATTERN = rf'{_WORD_PATTERN}|[.!?;,:"«»“”„]'
_CLAUSES_TYPE = "array<struct<clause: string, weight: double>>"
_MIN_SUPPORT, _MIN_PRECISION = 3, 0.75
_VOTES = 2
_MIN_VOTERS = 2
_MIN_SHARE_OF_BEST = 0.025
_MAX_WORD_LENGTH = 40
_EVIDENCE_SMOOTHING = 0.02
_DEFAULT_CALIBRATION = Calibration(0.0, (1.5, 0.0))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer that defaults to the built-in lexicon. Use ``fit_toxicity_model`` to fit it to a corpus."""

    learned_insults: tuple[str, ...] = ()
    calibration: Calibration = _DEFAULT_CALIBRATION

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``clauses`` (the matches as lower-case tokens, with their weights) and a ``score`` from 0 to 1.

        Reads each text in full and requires no shuffle. Null and empty texts get the same score as clean ones.
        """
        clauses = self.clauses()
        return docs.withColumns(
            {
                "clauses": clauses,
                "score": self.calibration.probability(_evidence_features(clauses)),
            }
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, without adding columns."""
        return docs.where(
            self.calibration.probability(_evidence_features(self.clauses())) < threshold
        )

    def clauses(self) -> Column:
        transitions = grammar.compose()
        insults = self.learned_insults
        return_type = DataType.fromDDL(_CLAUSES_TYPE)

        @F.arrow_udf(return_type)
        def hostile_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = ClauseMatcher(transitions, insults)
            for texts in batches:
                matches = [
                    matcher.read(text.as_py().decode(errors="replace"))
                    for text in texts
                ]
                yield pa.array(matches, to_arrow_type(return_type))

        return hostile_clauses(text_bytes())


class ClauseMatcher:
    """Runs the grammar's state machine over the lines of a text that contain an insult or harm term."""

    def __init__(
        self,
        transitions: grammar.TransitionTable,
        learned_insults: tuple[str, ...] = (),
    ):
        self._machine = transitions
        self._tokens = regex.compile(_TOKEN_PATTERN).findall
        self._symbols = dict.fromkeys(learned_insults, grammar.INSULT)
        self._symbols |= {
            word: symbol for symbol, words in LEXICON.items() for word in words.split()
        }
        self._stem_openings = {
            term[: STEM_LENGTHS[0]] for term in learned_insults if term.endswith("*")
        }
        self._hostile = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term, symbol in self._symbols.items():
            if symbol in (grammar.INSULT, grammar.HARM):
                self._hostile.add_word(term.removesuffix("*"))
        self._hostile.make_automaton()

    def read(self, text: str) -> list[tuple[str, float]]:
        clauses = []
        for line in text.lower().replace("’", "'").split("\n"):
            if any(self._hostile.iter(line)):
                tokens = self._tokens(line)
                matches = grammar.matched_clauses(
                    self._machine, [*map(self._symbol, tokens), grammar.STOP]
                )
                clauses += [
                    (" ".join(tokens[start:stop]), weight)
                    for start, stop, weight in matches
                ]
        return clauses

    def _symbol(self, token: str) -> int:
        if (
            token in self._symbols
            or token[: STEM_LENGTHS[0]] not in self._stem_openings
        ):
            return self._symbols.get(token, grammar.WORD)
        stems = (f"{token[:length]}*" for length in STEM_LENGTHS if length < len(token))
        return (
            grammar.INSULT
            if any(stem in self._symbols for stem in stems)
            else grammar.WORD
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, per_label: int = 6000
) -> ToxicityModel:
    """Fit a model on at most ``per_label`` documents per class. ``labels`` has columns ``doc_id`` and ``label``.

    Returns the built-in model if ``labels`` is empty.
    """
    with workspace(docs.sparkSession):
        sample = sample_labelled_texts(docs, labels, per_label)
        model = ToxicityModel(_learn_insults(sample))
        return replace(
            model,
            calibration=_DEFAULT_CALIBRATION.fitted(
                sample, _evidence_features(model.clauses()), firmness=1.0
            ),
        )


def _evidence_features(clauses: Column) -> list[Column]:
    """Return two log-scaled features: the total clause weight, and that weight per kilobyte of text."""
    total_weight = F.aggregate(
        clauses, F.lit(0.0), lambda acc, clause: acc + clause.weight
    )
    return [
        F.log(total_weight + _EVIDENCE_SMOOTHING),
        F.log1p(1000 * total_weight / (F.length(text_bytes()) + 1)),
    ]


def _learn_insults(sample: DataFrame) -> tuple[str, ...]:
    """Select terms that predict toxicity with high precision and rank highest within toxic texts.

    Rare words in a heavily duplicated toxic text also pass the precision filter, so each toxic text
    votes only for its best-supported terms. This also bounds the lexicon size by the sample size.
    """
    if sample.where("label = 0").isEmpty():
        return ()
    normalized_text = F.replace(F.lower("text"), F.lit("’"), F.lit("'"))
    words = F.array_distinct(
        F.regexp_extract_all(normalized_text, F.lit(_WORD_PATTERN), 0)
    )
    doc_terms = (
        sample.withColumn("voter", F.xxhash64("text"))
        .withColumn("word", F.explode(words))
        .drop("text")
    )
    doc_terms = doc_terms.withColumn("term", F.explode(_terms(F.col("word")))).where(
        "term IS NOT NULL"
    )

    precision = F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
    term_stats = doc_terms.groupBy("term").agg(
        F.sum("label").alias("support"), precision.alias("precision")
    )
    predictive_terms = materialize(
        term_stats.where(
            (F.col("support") >= _MIN_SUPPORT) & (F.col("precision") >= _MIN_PRECISION)
        )
    )

    # Penalise each clean occurrence by the number of toxic ones needed to offset it at the minimum precision.
    net_support = F.col("support") * (1 - _MIN_PRECISION / F.col("precision"))
    rank_key = F.struct(
        F.round(net_support, 9).alias("net_support"),
        F.length("term").alias("letters"),
        "term",
    )
    candidates = doc_terms.where("label = 1").join(predictive_terms, "term")
    candidates = candidates.where(
        F.expr("term = word") | ~F.col("word").isin(LEXICON[grammar.INSULT].split())
    )
    best_per_word = candidates.groupBy("voter", "word").agg(
        F.max(rank_key).alias("merit")
    )

    rank_window = Window.partitionBy("voter").orderBy(F.desc("merit"))
    term_support = F.col("merit.net_support")
    has_enough_support = term_support >= _MIN_SHARE_OF_BEST * F.first(
        term_support
    ).over(rank_window)
    votes = best_per_word.withColumn(
        "is_vote", (F.dense_rank().over(rank_window) <= _VOTES) & has_enough_support
    )
    votes = votes.where("is_vote").select("voter", "merit.term").distinct()
    selected = {
        row.term
        for row in votes.groupBy("term")
        .count()
        .where(f"count >= {_MIN_VOTERS}")
        .collect()
    }
    # Drop stems that are a prefix of a longer selected stem, since their support comes from that stem.
    redundant_stems = {
        f"{term[:length]}*"
        for term in selected
        if term[-1] == "*"
        for length in STEM_LENGTHS
        if length < len(term) - 1
    }
    return tuple(sorted(selected - redundant_stems))


def _terms(word: Column) -> Column:
    """Return an array of the word (null if too long) and its stems (null where the word is too short)."""
    stems = (
        F.when(
            F.length(word) > length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in STEM_LENGTHS
    )
    return F.array(F.when(F.length(word) <= _MAX_WORD_LENGTH, word), *stems)
