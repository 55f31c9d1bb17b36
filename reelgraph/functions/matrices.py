"""NumPy helpers for processing bounded-size blocks of vectors within a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Process gathered rows in batches that fit in a CPU core's cache.
_GATHER_BATCH_ROWS = 256
_SUM_BATCH_ROWS = 512


class Vectors(NamedTuple):
    """Unique ids in ascending order, with one matrix row each. Missing ids are treated as zero vectors."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls) -> Vectors:
        return cls(np.empty(0, np.int64), np.empty((0, 0)))

    @property
    def is_empty(self) -> bool:
        return not len(self.ids)

    def at(self, ids: np.ndarray) -> np.ndarray:
        """Look up the rows for ``ids``, in the given order. The result must not be modified in place."""
        if np.array_equal(self.ids, ids):
            return self.values
        indices = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        rows = self.values[indices]
        rows[self.ids[indices] != ids] = 0.0
        return rows

    def aligned_with(self, other: Vectors) -> np.ndarray:
        """Return the rows for ``other.ids`` as a matrix with the same shape as ``other.values``."""
        return np.zeros_like(other.values) if self.is_empty else self.at(other.ids)

    def where(self, indexer: np.ndarray) -> Vectors:
        return Vectors(self.ids[indexer], self.values[indexer])

    def times(self, factor: float) -> Vectors:
        # Adding zero normalizes any -0.0 produced by scaling to 0.0.
        return self if factor == 1 else Vectors(self.ids, self.values * factor + 0.0)

    def plus(self, other: Vectors) -> Vectors:
        """Add two sets of vectors, aligned by id."""
        if self.is_empty or other.is_empty:
            return other if self.is_empty else self
        ids = (
            self.ids
            if np.array_equal(self.ids, other.ids)
            else np.union1d(self.ids, other.ids)
        )
        return Vectors(ids, self.at(ids) + other.at(ids))


class UserItemVectors(NamedTuple):
    """User and item vectors, whose ids may overlap."""

    users: Vectors
    items: Vectors


def runs(length: int, batch_size: int) -> Iterator[slice]:
    """Split ``range(length)`` into non-empty slices of at most ``max(1, batch_size)`` elements."""
    batch_size = max(1, batch_size)
    return (
        slice(start, min(start + batch_size, length))
        for start in range(0, length, batch_size)
    )


def row_dots(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute dot products of the given row pairs. Identical rows give identical results regardless of position."""
    dots = np.empty(len(left_rows))
    for batch in runs(len(dots), _GATHER_BATCH_ROWS):
        dots[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[batch], axis=0),
            right.take(right_rows[batch], axis=0),
        )
    return dots


def weighted_sums(
    targets: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray | None,
    values: np.ndarray,
) -> np.ndarray:
    """Compute a sparse-dense matrix product: row t sums ``weight * values[source]`` over entries with target t."""
    counts = np.bincount(targets)
    order = np.argsort(targets.astype(np.min_scalar_type(len(counts))), kind="stable")
    return segment_sums(
        counts,
        sources.take(order),
        None if weights is None else weights.take(order),
        values,
    )


def segment_sums(
    counts: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray | None,
    values: np.ndarray,
) -> np.ndarray:
    """Compute ``weighted_sums`` over consecutive segments of ``counts[t]`` entries. ``None`` means unit weights.

    Segments of equal length are processed together as a batched matrix product.
    """
    count_order = np.argsort(counts, kind="stable")
    entry_indices = concat_ranges(
        (np.cumsum(counts) - counts)[count_order], counts[count_order]
    )
    sources = sources.take(entry_indices)
    weights = None if weights is None else weights.take(entry_indices)
    sums = np.zeros((len(counts), 1, values.shape[1]))
    offset = 0
    groups = np.unique(counts[count_order], return_index=True, return_counts=True)
    for count, start, group_size in zip(*(array.tolist() for array in groups)):
        if not count:
            continue
        group_slice = slice(offset, offset + group_size * count)
        offset = offset + group_size * count
        source_rows = sources[group_slice].reshape(group_size, count)
        group_sums = sums[start : start + group_size]
        factors = (
            np.ones((1, count))
            if weights is None
            else weights[group_slice].reshape(group_size, 1, count)
        )
        for batch in runs(group_size, _SUM_BATCH_ROWS // count):
            np.matmul(
                factors if weights is None else factors[batch],
                values.take(source_rows[batch], axis=0),
                out=group_sums[batch],
            )
    return sums[:, 0].take(np.argsort(count_order), axis=0)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def arrow_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if lists.null_count or len(lists.value_lengths().unique()) > 1:
        raise ValueError("vectors must not be null and must all have the same length")
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if not np.isfinite(values).all():
        raise ValueError("vectors must hold only finite numbers")
    return values.astype(np.float64).reshape(len(lists), -1)


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
