"""Task-local aggregation of item-item weights between two bands.

A band is a contiguous range of ``width`` item indices, and a *cell* is an unordered pair of bands.
Cells are numbered in row-major order over a lower triangular matrix.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelgraph.functions.matrices import Vectors, runs

WEIGHT_DECIMALS = 12

_EDGES_PER_RUN = 2048

# Keys for the dense and sparse parts of a cell's weights, stored without co-occurrence counts.
_ROWS, _SCATTERED = "rows", "scattered"


def explode_adjacency_lists(table: pa.Table, width: int) -> dict[str, np.ndarray]:
    """Explode adjacency lists (``places`` offsets in a ``band``) into ``item_no``, ``item_degree`` and pass-through columns.

    ``table`` must also contain one row per referenced ``band``, with its ``item_degrees`` indexed by offset.
    """
    adjacency, degrees = (
        table.filter(table[column].is_valid()) for column in ("places", "item_degrees")
    )
    sizes = pc.list_value_length(adjacency["places"]).to_numpy()
    offsets = pc.list_flatten(adjacency["places"]).to_numpy()
    bands = adjacency["band"].to_numpy().astype(np.int64)
    degrees = degrees.sort_by("band")
    passthrough = adjacency.drop(["band", "places", "item_degrees"])
    edges = {
        name: np.repeat(passthrough[name].to_numpy(), sizes)
        for name in passthrough.column_names
    }
    edges["item_no"] = np.repeat(bands * width, sizes) + offsets
    # A fixed stride is safe because only the last band can be narrower than the others.
    starts = np.searchsorted(degrees["band"].to_numpy(), bands) * width
    edges["item_degree"] = pc.list_flatten(degrees["item_degrees"]).to_numpy()[
        np.repeat(starts, sizes) + offsets
    ]
    return edges


class BandPair:
    """One cell. Its sums are (weight, co-occurrence count) vectors, keyed by ``low_offset * width + high_offset``."""

    def __init__(self, cell_id: int, width: int):
        self._width = width
        self._high = (math.isqrt(8 * cell_id + 1) - 1) // 2
        self._low = cell_id - math.comb(self._high + 1, 2)

    def shared_weights(
        self, users: np.ndarray, item_indices: np.ndarray, weights: np.ndarray
    ) -> Vectors:
        """Sum weight products and shared users per item pair, excluding self-pairs. Edges must be sorted by user."""
        width = self._width
        bands, offsets = np.divmod(item_indices, width)
        low_edges = np.flatnonzero(bands == self._low)
        high_edges = np.flatnonzero(bands == self._high)
        # Join on user: each low-band edge matches a contiguous range of high-band edges.
        starts, ends = (
            np.searchsorted(users[high_edges], users[low_edges], side)
            for side in ("left", "right")
        )

        weight_sums, cooccurrences = np.zeros((2, width * width))
        for batch in runs(len(low_edges), _EDGES_PER_RUN):
            match_counts = ends[batch] - starts[batch]
            matches = high_edges[
                np.arange(match_counts.sum())
                + np.repeat(ends[batch] - np.cumsum(match_counts), match_counts)
            ]
            keys = (
                np.repeat(offsets[low_edges[batch]] * width, match_counts)
                + offsets[matches]
            )
            np.add.at(
                weight_sums,
                keys,
                np.repeat(weights[low_edges[batch]], match_counts) * weights[matches],
            )
            np.add.at(cooccurrences, keys, 1.0)
        if self._low == self._high:
            cooccurrences[:: width + 1] = 0
        keys = np.flatnonzero(cooccurrences)
        return Vectors(keys, np.column_stack([weight_sums[keys], cooccurrences[keys]]))

    def weights_alone(self, sums: Vectors) -> dict[str, Vectors]:
        """Drop the counts from ``sums``, keeping only the upper triangle of weights for a diagonal cell.

        A low-band item linked to more than half of the high band is stored as a dense row, which is
        smaller than one key per weight. Dense and sparse parts can each be summed across tasks.
        """
        width = self._width
        matrix = np.zeros((width, width))
        matrix.ravel()[sums.ids] = sums.values[:, 0]
        if self._low == self._high:
            matrix = np.triu(matrix)
        dense_indices = np.flatnonzero(2 * np.count_nonzero(matrix, axis=1) > width)
        dense_rows = Vectors(dense_indices, matrix[dense_indices])
        matrix[dense_indices] = 0
        keys = np.flatnonzero(matrix)
        return {
            _ROWS: dense_rows,
            _SCATTERED: Vectors(keys, matrix.ravel()[keys, None]),
        }

    def weights_into(
        self, band: int, weights: dict[str, Vectors]
    ) -> tuple[int, np.ndarray]:
        """Return the cell's other band and the weight matrix from it to ``band``, given ``weights_alone`` output."""
        matrix = np.zeros((self._width, self._width))
        dense_rows = weights[_ROWS]
        sparse_entries = weights[_SCATTERED]
        matrix[dense_rows.ids] = dense_rows.values.reshape(-1, self._width)
        matrix.ravel()[sparse_entries.ids] += sparse_entries.values.ravel()
        if self._low == self._high:
            matrix += matrix.T
        return (self._low, matrix) if band == self._high else (self._high, matrix.T)

    def heaviest(self, sums: Vectors, k: int) -> Iterator[list[np.ndarray]]:
        """For each band, yield its items' top ``k`` neighbors by weight in the other band.

        The columns are item index, neighbor index, co-occurrence count, weight and rounded weight.
        """
        width = self._width
        dense = np.zeros((width * width, 2))
        dense[sums.ids] = sums.values
        matrix = dense.reshape(width, width, 2)
        views = {
            (self._high, self._low): matrix.swapaxes(0, 1),
            (self._low, self._high): matrix,
        }
        for (item_band, neighbor_band), view in views.items():
            rounded = np.where(
                view[..., 1] > 0, view[..., 0].round(WEIGHT_DECIMALS), -1.0
            )
            top_k = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
            rows, ranks = np.nonzero(np.take_along_axis(rounded, top_k, axis=1) >= 0)
            columns = top_k[rows, ranks]
            weights, cooccurrences = view[rows, columns].T
            yield [
                rows + item_band * width,
                columns + neighbor_band * width,
                cooccurrences,
                weights,
                rounded[rows, columns],
            ]
