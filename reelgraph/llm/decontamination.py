"""Detect benchmark items in documents, including copies with altered numbers, names or units.

Both sides are converted to templates, whose token windows are joined on their hashes. Aligned
matching windows form an occurrence of an item. An occurrence is a leak if enough of it is verbatim,
or if it covers enough of the item with consistent slot substitutions: the item's names and units
map one-to-one to those in the document. Numbers may change freely.

This module uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.corpus import join_results, row_key, unique_column_name, workspace
from reelgraph.llm.sieve import apply_bloom_filter, bloom_anti_join
from reelgraph.llm.templates import NUMBER, SLOT, with_template
from reelgraph.scratch import Scratch, materialize

_OCCURRENCE_COLUMNS = ["key", "item", "item_tokens", "occurrence"]
_LEAKS_TYPE = "array<struct<item_id: bigint, first_token: int, coverage: double, changed_slots: bigint>>"


@dataclass(frozen=True)
class Decontaminator:
    """Detects benchmark leaks using configurable match thresholds.

    ``window``: tokens per joined window; a shorter item forms a single window.
    ``min_tokens``: minimum number of matching tokens; a shorter item must match in full.
    ``min_coverage`` and ``min_consistency``: for non-verbatim matches, the fraction of the item's
    tokens that must match and the fraction of its slot substitutions that must be one-to-one.
    ``min_item_tokens``: shorter items are ignored, as such phrases are too common to indicate a leak.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_consistency: float = 0.8
    min_item_tokens: int = 4

    def mark(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated`` and ``leaks`` columns. ``benchmark`` must have ``item_id`` and ``text``.

        Each leak holds the ``item_id``, the position of the document's ``first_token`` that matched, the
        item's ``coverage``, and the number of ``changed_slots`` (0 for an exact copy). Matching ignores
        case and punctuation. Null and empty texts never match. Each row is evaluated on its own text
        regardless of its id, and benchmark rows are deduplicated.
        """
        joined = join_results(docs, self._leaks(docs, benchmark))
        leaks = F.coalesce("leaks", F.array().cast(_LEAKS_TYPE))
        return joined.withColumns(
            {"contaminated": F.isnotnull("leaks"), "leaks": leaks}
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Filter out rows that contain a leak, leaving the rest unchanged."""
        join_key = unique_column_name(docs, "key")
        contaminated_keys = self._leaks(docs, benchmark).select(
            F.col("key").alias(join_key)
        )
        return bloom_anti_join(
            docs.withColumn(join_key, row_key()), contaminated_keys, join_key
        ).drop(join_key)

    def _leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        with workspace(docs.sparkSession) as output_scratch:
            item_windows, metrics = Scratch(docs.sparkSession).measured_table(
                self._item_windows(benchmark),
                F.collect_set(F.size("template")).alias("lengths"),
            )
            candidates = _find_candidate_windows(
                docs, item_windows, sorted(metrics["lengths"]) or [self.window]
            )
            matches = candidates.join(
                item_windows.drop("template").withColumnRenamed(
                    "values", "item_values"
                ),
                "hash",
            )
            leaks = self._judged(_align_tokens(matches, self.window))
            return output_scratch.table(
                leaks.groupBy("key").agg(
                    F.sort_array(F.collect_list("leak")).alias("leaks")
                )
            )

    def _item_windows(self, benchmark: DataFrame) -> DataFrame:
        """Build item windows with and without name slots, since names cannot be detected in single-case text."""
        item = F.struct(
            F.col("item_id").cast("bigint").alias("item_id"),
            F.xxhash64("text").alias("text_hash"),
        )
        texts = benchmark.select(item.alias("item"), "text")
        items = with_template(texts).unionByName(with_template(texts, find_names=False))
        size = F.size("template")
        offsets = F.when(
            size >= self.min_item_tokens,
            F.sequence(F.lit(0), F.greatest(size - self.window, F.lit(0))),
        )
        windows = items.withColumn("item_tokens", size).withColumn(
            "offset", F.explode(offsets)
        )
        return _with_window_hash(
            _slice_tokens(windows, F.col("offset"), F.lit(self.window)).distinct()
        )

    def _judged(self, tokens: DataFrame) -> DataFrame:
        is_non_numeric_slot = F.col("slot").isNotNull() & (F.col("slot") != NUMBER)
        occurrences = tokens.groupBy(_OCCURRENCE_COLUMNS).agg(
            F.min("position").alias("first_token"),
            F.count("*").alias("matched"),
            F.count_if("is_verbatim").alias("verbatim"),
            F.count_if(F.col("was") != F.col("now")).alias("changed_slots"),
            F.collect_set(F.when(is_non_numeric_slot, F.struct("was", "now"))).alias(
                "bindings"
            ),
        )
        # In a one-to-one mapping, the distinct counts of old and new values both equal the number of bindings.
        n_one_to_one = F.least(
            *(F.size(F.array_distinct(f"bindings.{side}")) for side in ("was", "now"))
        )
        min_matched = F.least("item_tokens", F.lit(self.min_tokens))
        coverage = F.col("matched") / F.col("item_tokens")
        is_variant = (
            (F.col("matched") >= min_matched)
            & (coverage >= self.min_coverage)
            & (n_one_to_one >= self.min_consistency * F.size("bindings"))
        )
        leak = F.struct(
            "item.item_id", "first_token", coverage.alias("coverage"), "changed_slots"
        )
        return occurrences.where(
            (F.col("verbatim") >= min_matched) | is_variant
        ).select("key", leak.alias("leak"))


def _find_candidate_windows(
    docs: DataFrame, item_windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Find windows that may share a prefix with a benchmark window, using a Bloom filter in one shuffle-free scan."""

    def hash_prefix(start: Column) -> Column:
        return F.xxhash64(
            *(F.col("template")[start + offset] for offset in range(lengths[0]))
        )

    last_start = F.size("template") - lengths[0]
    texts = with_template(docs.select(row_key().alias("key"), "text"))
    starts = texts.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    filtered = apply_bloom_filter(
        starts,
        item_windows,
        hash_prefix(F.lit(0)),
        row_hash=hash_prefix(F.col("position")),
    )
    candidates = materialize(
        _slice_tokens(filtered, F.col("position"), F.lit(lengths[-1])).distinct()
    )

    windows = candidates.withColumn("length", F.explode(F.lit(lengths))).where(
        "length <= size(template)"
    )
    return _with_window_hash(_slice_tokens(windows, F.lit(0), F.col("length")))


def _slice_tokens(texts: DataFrame, start: Column, length: Column) -> DataFrame:
    return texts.withColumns(
        {name: F.slice(name, start + 1, length) for name in ("template", "values")}
    )


def _with_window_hash(windows: DataFrame) -> DataFrame:
    """Hash each window's template, or its values if it is mostly slots and would match any numeric table."""
    n_slots = F.size(F.filter("template", lambda token: token.startswith(SLOT)))
    is_selective = 3 * n_slots <= 2 * F.size("template")
    return windows.withColumn(
        "hash",
        F.xxhash64(F.when(is_selective, F.col("template")).otherwise(F.col("values"))),
    )


def _align_tokens(matches: DataFrame, max_shift_gap: int) -> DataFrame:
    """Group matches into numbered occurrences per document and item, and return one row per matched item token.

    Windows in the same occurrence have a similar shift between document position and item offset.
    """
    shift = F.col("position") - F.col("offset")
    shift_window = Window.partitionBy("key", "item").orderBy(shift)
    matches = matches.withColumn(
        "is_apart", shift - F.lag(shift).over(shift_window) > max_shift_gap
    )
    matches = matches.withColumn(
        "occurrence", F.count_if("is_apart").over(shift_window)
    )
    tokens = matches.select(
        *_OCCURRENCE_COLUMNS,
        "position",
        "offset",
        (F.col("values") == F.col("item_values")).alias("is_verbatim"),
        F.posexplode(F.arrays_zip("template", "item_values", "values")).alias(
            "place", "token"
        ),
    )
    return tokens.groupBy(
        *_OCCURRENCE_COLUMNS,
        F.col("offset") + F.col("place"),
        F.col("token.item_values").alias("was"),
    ).agg(
        F.min(F.col("position") + F.col("place")).alias("position"),
        F.max("is_verbatim").alias("is_verbatim"),
        F.max(
            F.when(F.col("token.template").startswith(SLOT), F.col("token.template"))
        ).alias("slot"),
        F.min("token.values").alias("now"),
    )
