"""Task-local top-k selection over the pairs in one tile.

All pairs are first scored approximately with a float32 matrix product. Pairs that could affect the
result, allowing for rounding error, are then rescored in float64, so no precision is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelgraph.functions.matrices import Vectors, row_dots, runs
from reelgraph.functions.pairs import Pairs

# Compute scores in batches of about this size to avoid materializing a tile's full score matrix.
MAX_SCORES_PER_BATCH = 1_000_000

# More clusters give smaller shortlists, but the extra clustering cost outweighs the savings.
_MAX_CLUSTERS = 16
_CLUSTERING_PASSES = 3
_CALIBRATION_OWNERS = 128
_OPTIMISM = 3.0


class RankedLists(NamedTuple):
    """Equal-length ranked lists, stored as three matrices with one row per owner."""

    owners: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray
    seen: np.ndarray

    @classmethod
    def without_entries(cls, owners: np.ndarray) -> RankedLists:
        return cls(
            owners,
            *(np.empty((len(owners), 0), dtype) for dtype in (np.int64, float, bool)),
        )

    @classmethod
    def joined(cls, parts: list[RankedLists]) -> RankedLists:
        """Concatenate the lists of disjoint sets of owners, sorted by ascending owner id."""
        owners, *matrices = map(np.concatenate, zip(*parts))
        order = np.argsort(owners)
        return cls(owners[order], *(matrix[order] for matrix in matrices))


def best(
    owners: Vectors,
    candidates: Vectors,
    seen: Pairs,
    k: int,
    decimals: int | None = None,
) -> RankedLists:
    """Return each owner's top ``k`` candidates: unseen first, then by descending score, then by ascending id."""
    approx = _ApproximateScores(owners, candidates, seen)
    ranks = np.arange(min(k, len(candidates.ids)))
    tolerance = (
        approx.error + (0.0 if decimals is None else 10.0**-decimals) / approx.units
    ).astype(np.float32)
    results = []
    for batch, scores in approx.slabs():
        rows, columns = _fast_nonzero(
            scores >= (_kth_best_lower_bound(scores, k) - tolerance[batch])[:, None]
        )
        is_seen = np.isneginf(scores[rows, columns])
        exact_scores = row_dots(owners.values[batch], rows, candidates.values, columns)
        # Adding zero normalizes -0.0 to 0.0.
        exact_scores = (
            exact_scores if decimals is None else exact_scores.round(decimals)
        ) + 0.0
        owner_offsets = np.searchsorted(rows, np.arange(len(scores)))
        top_k = np.lexsort((columns, -exact_scores, is_seen, rows))[
            owner_offsets[:, None] + ranks
        ]
        results.append(
            RankedLists(
                owners.ids[batch],
                candidates.ids[columns[top_k]],
                exact_scores[top_k],
                is_seen[top_k],
            )
        )
    return RankedLists.joined(results)


def count_higher_ranked(
    owners: Vectors,
    candidates: Vectors,
    seen: Pairs,
    targets: Pairs,
    target_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Count higher-ranked and total unseen candidates for each target pair. ``targets`` must be sorted by owner."""
    approx = _ApproximateScores(owners, candidates, seen)
    rows = np.searchsorted(owners.ids, targets.owners)
    thresholds = (target_scores / approx.units[rows]).astype(np.float32)[:, None]
    higher_counts, unseen_counts = np.zeros((2, len(rows)), np.int64)
    for batch, scores in approx.slabs():
        batch_targets = np.arange(*np.searchsorted(rows, [batch.start, batch.stop]))
        unseen_counts[batch_targets] = np.isfinite(scores).sum(axis=1)[
            rows[batch_targets] - batch.start
        ]
        for chunk in runs(len(batch_targets), len(scores)):
            indices = batch_targets[chunk]
            candidate_scores = scores[rows[indices] - batch.start]
            is_higher = candidate_scores > thresholds[indices] + approx.error
            tie_rows, tie_columns = _fast_nonzero(
                (candidate_scores >= thresholds[indices] - approx.error) ^ is_higher
            )
            margins = (
                row_dots(
                    owners.values,
                    rows[indices[tie_rows]],
                    candidates.values,
                    tie_columns,
                )
                - target_scores[indices[tie_rows]]
            )
            wins_tiebreak = (margins > 0) | (
                (margins == 0)
                & (candidates.ids[tie_columns] < targets.candidates[indices[tie_rows]])
            )
            higher_counts[indices] = is_higher.sum(
                axis=1, dtype=np.int32
            ) + np.bincount(tie_rows[wins_tiebreak], minlength=len(indices))
    return higher_counts, unseen_counts


def nearly_best(
    owners: Vectors, candidates: Vectors, seen: Pairs, k: int, recall: float, seed: int
) -> RankedLists:
    """Approximate ``best`` by clustering owners and scoring only a shortlist of candidates per cluster.

    Candidates are ranked per cluster by an optimistic score estimate. The exact top-k lists of a
    sample of owners are then used to calibrate the shortlist size needed to reach ``recall``.
    """
    permutation = np.random.default_rng(seed).permutation(len(owners.ids))
    labels, centroids = _cluster_by_direction(
        owners.values, permutation[: min(_MAX_CLUSTERS, math.isqrt(len(permutation)))]
    )
    cluster_std = np.sqrt(
        np.maximum(1 - (centroids**2).sum(axis=1, keepdims=True), 0)
        / centroids.shape[1]
    )
    optimistic_scores = (
        centroids @ candidates.values.T
        + _OPTIMISM * cluster_std * np.linalg.norm(candidates.values, axis=1)
    )
    ranks = np.argsort(np.argsort(-optimistic_scores, axis=1), axis=1)

    sample_rows = np.sort(permutation[-_CALIBRATION_OWNERS:])
    exact_top_k = np.searchsorted(
        candidates.ids, best(owners.where(sample_rows), candidates, seen, k).candidates
    )
    shortlists = ranks <= max(
        k, np.quantile(ranks[labels[sample_rows, None], exact_top_k], recall)
    )

    seen_labels = labels[np.searchsorted(owners.ids, seen.owners)].astype(np.int16)
    order = np.argsort(seen_labels, kind="stable")
    seen_by_cluster = np.split(
        order, np.searchsorted(seen_labels[order], np.arange(1, len(centroids)))
    )
    ranked_lists = RankedLists.joined(
        [
            best(
                owners.where(labels == cluster),
                candidates.where(shortlist),
                seen.where(seen_by_cluster[cluster]),
                k,
            )
            for cluster, shortlist in enumerate(shortlists)
        ]
    )
    # Fall back to exact search for owners with too few unseen candidates in their shortlist.
    if (needs_fallback := ranked_lists.seen.any(axis=1)).any():
        for column, exact_values in zip(
            ranked_lists, best(owners.where(needs_fallback), candidates, seen, k)
        ):
            column[needs_fallback] = exact_values
    return ranked_lists


class _ApproximateScores:
    """Float32 scores, divided by the per-owner scale in ``units`` and accurate to within ``error``."""

    def __init__(self, owners: Vectors, candidates: Vectors, seen: Pairs):
        owner_norms = _safe_row_norms(owners.values)
        max_candidate_norm = np.linalg.norm(candidates.values, axis=1).max() or 1.0
        self.units = owner_norms * max_candidate_norm
        self.error = (owners.values.shape[1] + 4) * np.finfo(np.float32).eps
        self._owners = (owners.values / owner_norms[:, None]).astype(np.float32)
        self._candidates = (candidates.values / max_candidate_norm).astype(np.float32)
        rows, columns = seen.between(owners.ids, candidates.ids).places(
            owners.ids, candidates.ids
        )
        self._seen_cells = np.sort(rows * len(candidates.ids) + columns)

    def slabs(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the owner slice and score matrix for each batch, with seen pairs masked to ``-inf``."""
        num_candidates = len(self._candidates)
        for batch in runs(len(self._owners), MAX_SCORES_PER_BATCH // num_candidates):
            scores = self._owners[batch] @ self._candidates.T
            start, end = np.searchsorted(
                self._seen_cells,
                [batch.start * num_candidates, batch.stop * num_candidates],
            )
            scores.ravel()[
                self._seen_cells[start:end] - batch.start * num_candidates
            ] = -np.inf
            yield batch, scores


def _kth_best_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a cheap, close lower bound on each row's k-th highest score: its k-th highest chunk maximum."""
    if scores.shape[1] <= k:
        return np.full(len(scores), -np.inf, scores.dtype)
    chunk_starts = np.arange(0, scores.shape[1], max(1, scores.shape[1] // (4 * k)))
    return np.partition(np.maximum.reduceat(scores, chunk_starts, axis=1), -k, axis=1)[
        :, -k
    ]


def _fast_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero`` for a 2-D mask, but much faster."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _cluster_by_direction(
    values: np.ndarray, seed_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means; return each row's cluster label and each cluster's mean of unit vectors."""
    unit_vectors = _normalize_rows(values)
    centroids = unit_vectors[seed_rows]
    for _ in range(_CLUSTERING_PASSES):
        nonempty_clusters, labels = np.unique(
            (unit_vectors @ _normalize_rows(centroids).T).argmax(axis=1),
            return_inverse=True,
        )
        centroids = np.stack(
            [
                unit_vectors[labels == cluster].mean(axis=0)
                for cluster in range(len(nonempty_clusters))
            ]
        )
    return labels, centroids


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return (values / _safe_row_norms(values)[:, None]).astype(np.float32)


def _safe_row_norms(values: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, substituting 1 for zero rows to avoid division by zero."""
    norms = np.linalg.norm(values, axis=1)
    return np.where(norms > 0, norms, 1)
