"""Exact substring deduplication: remove long repeated byte strings using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so identical strings must be routed
to the same shard. Each window of ``min_bytes`` has an *anchor* (minimizer), its substring with the
lowest hash, so identical windows have identical anchors. Adjacent windows usually share an anchor
and form a *segment*. Segments are partitioned into shards by anchor, and each shard's suffix array
identifies the duplicate windows.

Identical segments are counted and deduplicated before sharding, and anchors with fewer than two
distinct segments are skipped. A hot anchor, with too many distinct segments for one shard, is split
by re-segmenting its data with longer anchors, up to the full window length.

Segments whose anchor occurs only once are pruned by a Bloom filter before the shuffle. The rest are
written to a small number of files, because on a mounted directory Hadoop may spawn processes from
the executor JVM for each file.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reelgraph.llm.corpus import (
    KEY,
    LARGE_ROW_WRITE_OPTIONS,
    join_results,
    to_keyed_bytes,
    slice_batches,
    text_bytes,
    workspace,
)
from reelgraph.llm.induced_sorting import permuted_lcp, suffix_array
from reelgraph.llm.sieve import apply_bloom_filter
from reelgraph.scratch import Scratch, materialize

SHARD_BYTES = 2 << 20
WINDOWS_AT_ONCE = 1 << 16

_ANCHOR_LENGTH_RATIOS = (1 / 3, 0.95, 1.0)
_SEGMENT_SCHEMA = f"{KEY}, origin int, weight bigint, start int, length int, anchor bigint, digest binary"
_SPAN_SCHEMA = f"{KEY}, start int, end int"
_SPAN_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_HASH_MULTIPLIER = np.uint32(
    0x9E3779B1
)  # a prime near 2**32 divided by the golden ratio


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``removed``, the maximal duplicate spans as ``start`` and ``end`` byte offsets, and ``kept``,
    the remaining bytes. ``kept`` is binary because a span may end inside a multi-byte character. All
    occurrences are removed, including the first. Occurrences may overlap but never cross document
    boundaries. Identical segments are detected by 128-bit hash.

    Null texts are treated as empty. Each row is a separate document, so duplicate rows match each other.
    """
    fragments = to_keyed_bytes(docs).withColumns(
        {"origin": F.lit(0), "weight": F.lit(1).cast("bigint")}
    )
    with workspace(docs.sparkSession) as output_scratch:
        spans = []
        for anchor_ratio in _ANCHOR_LENGTH_RATIOS:
            new_spans, fragments = _find_duplicate_spans(
                fragments, min_bytes, max(1, int(anchor_ratio * min_bytes))
            )
            spans.append(new_spans)
            if fragments is None:
                break
        spans_by_doc = reduce(DataFrame.unionByName, spans).groupBy("key")
        spans_by_doc = spans_by_doc.agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        removed = output_scratch.table(
            spans_by_doc.select("key", _merge_spans(F.col("spans")).alias("removed"))
        )

    docs = join_results(docs, removed)
    docs = docs.withColumn(
        "removed",
        F.coalesce("removed", F.array().cast(removed.schema["removed"].dataType)),
    )
    return docs.withColumn("kept", _remove_spans(text_bytes(), F.col("removed")))


def _find_duplicate_spans(
    fragments: DataFrame, window_bytes: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the duplicate spans found at this anchor length, and the fragments that need longer anchors, if any.

    A fragment is the ``data`` at offset ``origin`` of a document, and represents ``weight`` occurrences.
    """
    outer_scratch = Scratch(fragments.sparkSession)
    with Scratch(fragments.sparkSession), _cached_on_disk(
        _split_into_segments(fragments, window_bytes, anchor_bytes)
    ) as segments:
        # Segments are recomputed after executor loss, so their ids must not depend on row order.
        segments = segments.withColumn("id", F.xxhash64("key", "start"))
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("weight").alias("uses"))
            .where("uses > 1")
        )
        variants = apply_bloom_filter(
            segments, repeated_anchors, F.col("anchor")
        ).groupBy("anchor", "digest", "length")
        variants = variants.agg(
            F.sum("weight").alias("copies"), F.min("id").alias("first")
        )
        variants = materialize(variants.hint("rebalance"))
        anchor_stats = variants.groupBy("anchor").agg(
            F.sum("length").alias("anchor_load"),
            F.expr("count(*) > 1 AND min(copies) = 1").alias("is_contested"),
        )
        unresolved_anchors = materialize(
            anchor_stats.where("is_contested").drop("is_contested")
        )
        candidate_variants = variants.join(unresolved_anchors, "anchor", "left").where(
            "copies > 1 OR anchor_load IS NOT NULL"
        )
        candidates = apply_bloom_filter(segments, variants, F.col("anchor")).join(
            candidate_variants.drop("anchor", "length"), "digest"
        )
        candidates = candidates.drop("digest").hint("rebalance")

        needs_comparison = F.expr("id = first AND anchor_load IS NOT NULL")
        is_hot = F.col("anchor_load") > SHARD_BYTES // 4
        candidates, metrics = outer_scratch.measured_table(
            candidates,
            F.sum(F.when(needs_comparison, F.col("length"))).alias("bytes"),
            F.count_if(is_hot).alias("hot"),
        )

    data = F.substring(
        "data", F.col("start") - F.col("origin") + 1, F.col("length")
    ).alias("data")
    segments_to_compare = candidates.where(needs_comparison)
    source_fragments = apply_bloom_filter(
        fragments.drop("weight"), segments_to_compare, F.xxhash64("key", "origin")
    )
    # Duplicate rows share a key, so deduplicate to emit each segment only once.
    segment_ranges = segments_to_compare.groupBy("key", "origin")
    segment_ranges = segment_ranges.agg(
        F.collect_set(
            F.struct("start", "length", "copies", "anchor", "anchor_load")
        ).alias("wanted")
    )
    segment_data = source_fragments.dropDuplicates(["key", "origin"]).join(
        segment_ranges, ["key", "origin"]
    )
    segment_data = segment_data.select("key", "origin", "data", F.inline("wanted"))
    segment_data = segment_data.select(
        "key", "start", "copies", "anchor", "anchor_load", data
    )
    # Materialize only if hot anchors require another pass; otherwise the segments go straight to their shards.
    if metrics["hot"]:
        segment_data = materialize(segment_data, **LARGE_ROW_WRITE_OPTIONS)

    shard_id = F.pmod("anchor", F.lit((metrics["bytes"] or 0) // SHARD_BYTES + 1))
    shards = segment_data.where(~is_hot).withColumn("shard", shard_id).groupBy("shard")
    shard_spans = shards.applyInArrow(
        lambda segments: find_duplicates_in_shard(segments, window_bytes), _SPAN_SCHEMA
    )
    duplicate_segment_spans = candidates.where("copies > 1").selectExpr(
        "key", "start", "start + length AS end"
    )
    hot_fragments = segment_data.where(is_hot).selectExpr(
        "key", "data", "start AS origin", "copies AS weight"
    )
    return shard_spans.unionByName(duplicate_segment_spans), (
        hot_fragments if metrics["hot"] else None
    )


@contextmanager
def _cached_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``frame`` to the executors' local disks, and unpersist it on exit."""
    try:
        frame.persist(StorageLevel.DISK_ONLY).count()
        yield frame
    finally:
        frame.unpersist(blocking=True)


def find_duplicates_in_shard(segments: pa.Table, window_bytes: int) -> pa.Table:
    """Build a suffix array over a shard's segments, and return the spans of windows duplicated within the shard."""
    texts = segments["data"].to_pylist()
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts], np.int32)
    ends = np.cumsum(lengths, dtype=np.int32)
    suffixes = suffix_array(data)

    # Suffixes sharing their first `window_bytes` bytes are adjacent. Ignore windows that cross a segment boundary.
    group_ids = np.cumsum(
        permuted_lcp(data, suffixes)[suffixes] < window_bytes, dtype=np.int32
    )
    fits_in_segment = (
        np.repeat(ends, lengths) - np.arange(len(data), dtype=np.int32) >= window_bytes
    )[suffixes]
    suffixes = suffixes[fits_in_segment]
    group_ids = group_ids[fits_in_segment]
    match_indices = np.flatnonzero(group_ids[1:] == group_ids[:-1])
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes[match_indices]] = is_duplicate[
        suffixes[match_indices + 1]
    ] = True

    continues_run = np.concatenate(
        [[False], is_duplicate[1:] & is_duplicate[:-1], [False]]
    )
    continues_run[ends] = False
    first = np.flatnonzero(is_duplicate & ~continues_run[:-1])
    last = np.flatnonzero(is_duplicate & ~continues_run[1:])
    segment_indices = np.searchsorted(ends, first, "right")
    shift = (segments["start"].to_numpy() - (ends - lengths))[segment_indices]
    spans = {
        "start": (first + shift).astype(np.int32),
        "end": (last + window_bytes + shift).astype(np.int32),
    }
    return pa.table(
        {"key": segments["key"].take(segment_indices).cast(_SPAN_KEY_TYPE), **spans}
    )


def anchor_runs(
    text: bytes, window_bytes: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, anchor_start)`` for each run of consecutive windows that share an anchor."""
    for base in range(0, len(text) - window_bytes + 1, WINDOWS_AT_ONCE):
        hashes = np.frombuffer(text, np.uint8)[
            base : base + WINDOWS_AT_ONCE + window_bytes - 1
        ].astype(np.uint32)
        for step in _doubling_steps(anchor_bytes):
            mixed = hashes[:-step] * _HASH_MULTIPLIER
            hashes = (mixed ^ (mixed >> 15)) + hashes[step:]
        # Pack the position into the low 32 bits, so the minimum carries its position and ties go to the leftmost.
        minimizers = ((hashes * _HASH_MULTIPLIER).astype(np.uint64) << 32) | np.arange(
            base, base + len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(window_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            ]
        )
        starts = base + bounds[:-1]
        ends = base + bounds[1:] + window_bytes - 1
        anchor_starts = minimizers[bounds[:-1]] & 0xFFFFFFFF
        yield from zip(
            starts.tolist(), ends.tolist(), anchor_starts.tolist(), strict=True
        )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that build a sliding window of ``width`` by repeatedly combining an array with itself."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def _split_into_segments(
    fragments: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", 1 << 20):
            rows = [
                (
                    row_index,
                    start,
                    end,
                    xxh3_64_intdigest(text[anchor_start : anchor_start + anchor_bytes])
                    >> 1,
                    xxh3_128_digest(text[start:end]),
                )
                for row_index, text in enumerate(batch["data"].to_pylist())
                for start, end, anchor_start in anchor_runs(
                    text, window_bytes, anchor_bytes
                )
            ]
            if rows:
                *int_columns, digests = zip(*rows, strict=True)
                row_indices, starts, ends, anchors = map(np.array, int_columns)
                source_rows = batch.select(["key", "origin", "weight"]).take(
                    row_indices
                )
                range_columns = (
                    (source_rows["origin"].to_numpy() + starts).astype(np.int32),
                    (ends - starts).astype(np.int32),
                )
                names = [
                    *source_rows.column_names,
                    "start",
                    "length",
                    "anchor",
                    "digest",
                ]
                yield pa.record_batch(
                    [*source_rows.columns, *range_columns, anchors, pa.array(digests)],
                    names,
                )

    return fragments.mapInArrow(segment_batches, _SEGMENT_SCHEMA)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted separately, there is a gap wherever an end is less than the next start.
    """
    ends = F.array_prepend(F.sort_array(spans.end), -1)
    starts = F.array_append(F.sort_array(spans.start), 2**31 - 1)
    gaps = F.filter(
        F.arrays_zip(ends.alias("end"), starts.alias("start")),
        lambda gap: gap.end < gap.start,
    )
    num_spans = F.size(gaps) - 1
    return F.arrays_zip(
        F.slice(gaps.start, 1, num_spans).alias("start"),
        F.slice(gaps.end, 2, num_spans).alias("end"),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``data`` that lie outside the sorted ``spans``."""

    def concat_gaps(text: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length(text))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    # Bind the text to a lambda argument so it is evaluated once rather than once per gap.
    return F.transform(F.array(data), concat_gaps)[0]
