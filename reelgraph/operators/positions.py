"""Distributed row numbering and order statistics that do not require a table or group to fit in one partition."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.scratch import materialize
from reelgraph.sources.tables import create_report_table

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
ROW_BITS = 33

_DIGIT_BITS = 12


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    within: Sequence[str] = (),
    first: int = 0,
) -> DataFrame:
    """Add a bigint row number ``output_column``, ordered by ``order_by`` and starting at ``first`` in each ``within`` group.

    Range partitioning is the only shuffle, and spreads even one very large group over many
    partitions. Each partition numbers its groups locally. Only its first group can continue from
    an earlier partition, so just one offset per partition is broadcast. The sorted rows are
    materialized first, because range bounds are sampled and could change on recomputation.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)
    index_in_run = (
        F.arrow_udf(_enumerate_within_runs, "bigint").asNondeterministic()(
            F.struct(*within)
        )
        if within
        else row_index
    )
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    numbered = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": row_index,
                "_place": index_in_run,
            }
        )
    )

    boundary_exprs = (
        agg_fn(column, "_serial")
        for agg_fn in (F.min_by, F.max_by)
        for column in within
    )
    partition_stats = numbered.groupBy("_range").agg(
        F.max_by("_place", "_serial") + 1, *boundary_exprs
    )
    offsets, prev_key, running_count = [], None, 0
    for partition_id, last_run_length, *boundary_keys in sorted(
        partition_stats.collect()
    ):
        first_key = boundary_keys[: len(within)]
        last_key = boundary_keys[len(within) :]
        offsets.append((partition_id, running_count if first_key == prev_key else 0))
        prev_key, running_count = last_key, last_run_length + (
            running_count if last_key == prev_key else 0
        )
    offsets = create_report_table(
        df.sparkSession, offsets, "_range int, _offset bigint"
    )
    joined = numbered.join(F.broadcast(offsets), "_range")
    return joined.select(
        *df.columns,
        F.expr(f"{first} + _place + if(_place = _serial, _offset, 0)").alias(
            output_column
        ),
    )


def _enumerate_within_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each row's 0-based index within its run of equal structs, continuing across a task's batches."""
    prev_key, prev_position = None, 0
    for keys in batches:
        indices = np.arange(len(keys))
        is_run_start = indices < 0
        for field in keys.flatten():
            is_run_start[1:] |= (
                np.diff(
                    pc.dictionary_encode(
                        field, null_encoding="encode"
                    ).indices.to_numpy()
                )
                != 0
            )
        offset = prev_position + 1 if keys[0].as_py() == prev_key else 0
        positions = indices - np.maximum.accumulate(
            np.where(is_run_start, indices, -offset)
        )
        prev_key = keys[-1].as_py()
        prev_position = positions[-1]
        yield pa.array(positions)


def order_statistics(
    df: DataFrame, column: str, get_positions: Callable[[int], Iterable[int]]
) -> list[int]:
    """Return the values at a few 0-based positions in the sort order of an integer column.

    ``get_positions`` receives the number of non-null values; out-of-range positions are skipped.
    Radix selection avoids a sort: each pass builds a histogram of the next twelve bits of the
    remaining candidates, collecting at most 4096 counts per position to the driver.
    """
    count, min_value, max_value = df.agg(
        F.count(column), F.min(column), F.max(column)
    ).first()
    searches = [
        (0, position) for position in get_positions(count) if 0 <= position < count
    ]
    if not searches:
        return []

    value = F.col(column).cast("bigint")
    shift, candidates = (max_value - min_value).bit_length(), df.where(
        value.isNotNull()
    )
    searches = [(min_value, position) for _, position in searches]
    while shift > 0:
        shift = max(0, shift - _DIGIT_BITS)
        histogram = sorted(
            candidates.groupBy(F.shiftright(value, shift)).count().collect()
        )
        searches = [_locate_bucket(histogram, shift, *search) for search in searches]
        range_filters = (
            f"{column} BETWEEN {start} AND {start + (1 << shift) - 1}"
            for start, _ in searches
        )
        candidates = df.where(" OR ".join(range_filters))
    return [start for start, _ in searches]


def _locate_bucket(
    histogram: list[tuple[int, int]], shift: int, start: int, position: int
) -> tuple[int, int]:
    """Locate the ``position``-th value from ``start``, returning its bucket's lower bound and its offset in the bucket."""
    for bucket, size in histogram:
        if bucket >= start >> shift:
            if position < size:
                return bucket << shift, position
            position -= size
    raise RuntimeError("the rows changed between two passes")
