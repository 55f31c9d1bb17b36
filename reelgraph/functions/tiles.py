"""Adjacency matrix tiles: the edges between one user block and one item block, held in task memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelgraph.defaults import DEGREE_EPSILON
from reelgraph.functions.matrices import (
    Vectors,
    concat_ranges,
    segment_sums,
    weighted_sums,
)
from reelgraph.functions.pairs import Pairs

# Each tile array is stored as one binary column. A propagation layer reads only the six in EDGE_ARRAYS.
EDGE_ARRAYS = {
    "user_ids": np.int64,
    "user_degrees": np.float64,
    "item_ids": np.int64,
    "item_degrees": np.float64,
    "sizes": np.int32,
    "items": np.int32,
}
TILE_ARRAYS = EDGE_ARRAYS | dict.fromkeys(
    ["row_counts", "test_users", "test_items", "test_rows"], np.int64
)


class Tile(NamedTuple):
    """A row-major sparse matrix in which user ``n`` owns the next ``sizes[n]`` edges.

    For each edge, ``items`` holds an index into ``item_ids`` and ``row_counts`` the number of ratings.
    Degrees are global across tiles. Held-out pairs are included so recommendations can be evaluated locally.
    """

    user_ids: np.ndarray
    user_degrees: np.ndarray
    item_ids: np.ndarray
    item_degrees: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    row_counts: np.ndarray
    test_users: np.ndarray
    test_items: np.ndarray
    test_rows: np.ndarray

    @classmethod
    def of_pairs(cls, edges: Pairs, held_out: Pairs) -> Tile:
        """Build a tile with local degrees, which count only its own edges.

        Edges are sorted so that sums are deterministic regardless of input row order.
        """
        user_ids, user_indices, sizes = np.unique(
            edges.owners, return_inverse=True, return_counts=True
        )
        item_ids, item_indices, item_degrees = np.unique(
            edges.candidates, return_inverse=True, return_counts=True
        )
        order = np.argsort(user_indices * len(item_ids) + item_indices)
        return cls(
            user_ids,
            sizes,
            item_ids,
            item_degrees,
            sizes,
            item_indices[order],
            edges.rows[order],
            *held_out,
        )

    @classmethod
    def of_row(cls, row: dict) -> Tile:
        """Deserialize a stored row. Columns that were not selected become empty arrays."""
        return cls(
            **{
                name: np.frombuffer(row.get(name, b""), dtype)
                for name, dtype in TILE_ARRAYS.items()
            }
        )

    def as_row(self) -> dict[str, bytes]:
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in TILE_ARRAYS.items()
        }

    def narrowed(self) -> Tile:
        """Downcast integer arrays to the smallest dtypes that fit. Call ``widened`` before computing on them."""
        return Tile(*map(_downcast_integers, self))

    def widened(self) -> Tile:
        return Tile(
            **{
                name: getattr(self, name).astype(dtype, copy=False)
                for name, dtype in TILE_ARRAYS.items()
            }
        )

    @property
    def users(self) -> np.ndarray:
        """Each edge's index into ``user_ids``."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def weights(self) -> np.ndarray:
        """Each edge's degree-normalized weight."""
        return (
            _inverse_sqrt_degree(self.user_degrees)[self.users]
            * _inverse_sqrt_degree(self.item_degrees)[self.items]
        )

    @property
    def seen(self) -> Pairs:
        return Pairs(
            self.user_ids[self.users], self.item_ids[self.items], self.row_counts
        )

    @property
    def held_out(self) -> Pairs:
        return Pairs(self.test_users, self.test_items, self.test_rows)

    def of_users(self, user_slice: slice) -> Tile:
        """Restrict the edges to a contiguous range of users. Degrees and held-out pairs are unchanged."""
        edge_slice = slice(
            self.sizes[: user_slice.start].sum(), self.sizes[: user_slice.stop].sum()
        )
        user_arrays = {
            name: getattr(self, name)[user_slice]
            for name in ("user_ids", "user_degrees", "sizes")
        }
        return self._replace(
            **user_arrays,
            items=self.items[edge_slice],
            row_counts=self.row_counts[edge_slice],
        )

    def to_users(self, item_vectors: Vectors) -> Vectors:
        """Sum the neighboring item vectors of each user, with symmetric degree normalization."""
        if item_vectors.is_empty or not len(self.items):
            return Vectors.empty()
        weighted = (
            item_vectors.at(self.item_ids)
            * _inverse_sqrt_degree(self.item_degrees)[:, None]
        )
        sums = segment_sums(self.sizes, self.items, None, weighted)
        sums *= _inverse_sqrt_degree(self.user_degrees)[:, None]
        return Vectors(self.user_ids, sums)

    def to_items(self, user_vectors: Vectors) -> Vectors:
        """Sum the neighboring user vectors of each item, with symmetric degree normalization."""
        if user_vectors.is_empty or not len(self.items):
            return Vectors.empty()
        weighted = (
            user_vectors.at(self.user_ids)
            * _inverse_sqrt_degree(self.user_degrees)[:, None]
        )
        sums = weighted_sums(self.items, self.users, None, weighted)
        return Vectors(
            self.item_ids, sums * _inverse_sqrt_degree(self.item_degrees)[:, None]
        )

    def path_weights(self, catalogue: np.ndarray, band: slice) -> Vectors:
        """Sum the two-hop path weights from each item in ``catalogue[band]`` to all later items.

        The diagonal is included. The matrix is symmetric, so entries below the diagonal are left at zero.
        """
        catalogue_indices = np.searchsorted(catalogue, self.item_ids)
        users = self.users
        ends = np.cumsum(self.sizes)
        cols = catalogue_indices[self.items]
        item_scale = np.zeros(len(catalogue))
        item_scale[catalogue_indices], user_scale = (
            _inverse_sqrt_degree(self.item_degrees),
            _inverse_sqrt_degree(self.user_degrees) ** 2,
        )
        edges = np.flatnonzero((cols >= band.start) & (cols < band.stop))
        edges = edges[np.argsort(cols[edges], kind="stable")]
        edges_by_item = np.split(
            edges, np.searchsorted(cols[edges], np.arange(band.start + 1, band.stop))
        )
        sums = np.zeros((len(edges_by_item), len(catalogue)))
        for row, item_edges in zip(sums, edges_by_item):
            raters = users[item_edges]
            lengths = ends[raters] - item_edges
            row[:] = np.bincount(
                cols.take(concat_ranges(item_edges, lengths)),
                np.repeat(user_scale[raters], lengths),
                len(row),
            )
        sums *= item_scale
        sums *= item_scale[band, None]
        return Vectors(catalogue[band], sums)


def _downcast_integers(numbers: np.ndarray) -> np.ndarray:
    if numbers.dtype.kind == "i":
        for limits in map(np.iinfo, (np.int8, np.int16, np.int32)):
            if (
                limits.min <= numbers.min(initial=0)
                and numbers.max(initial=0) <= limits.max
            ):
                return numbers.astype(limits.dtype)
    return numbers


def _inverse_sqrt_degree(degrees: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(degrees + DEGREE_EPSILON)
