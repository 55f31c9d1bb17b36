"""Task-local representation of the user-item pairs in one tile."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Pairs(NamedTuple):
    """Distinct id pairs, with the number of rating rows for each.

    Owners are users and candidates are items, unless the pairs were flipped to rank users.
    """

    owners: np.ndarray
    candidates: np.ndarray
    rows: np.ndarray

    def flipped(self) -> Pairs:
        return Pairs(self.candidates, self.owners, self.rows)

    def where(self, indexer: np.ndarray) -> Pairs:
        return Pairs(*(column[indexer] for column in self))

    def plus(self, other: Pairs) -> Pairs:
        """Union two sets of pairs, summing the row counts of duplicates. The result is sorted."""
        owners, candidates, row_counts = map(np.concatenate, zip(self, other))
        merged = Pairs(owners, candidates, row_counts).where(
            np.lexsort((candidates, owners))
        )
        is_first = np.ones(len(row_counts), bool)
        is_first[1:] = (merged.owners[1:] != merged.owners[:-1]) | (
            merged.candidates[1:] != merged.candidates[:-1]
        )
        return merged.where(is_first)._replace(
            rows=np.add.reduceat(merged.rows, np.flatnonzero(is_first))
        )

    def between(self, owner_ids: np.ndarray, candidate_ids: np.ndarray) -> Pairs:
        """Filter to pairs whose owner is in ``owner_ids`` and whose candidate is in ``candidate_ids``."""
        return self.where(
            np.isin(self.owners, owner_ids) & np.isin(self.candidates, candidate_ids)
        )

    def places(
        self, owner_ids: np.ndarray, candidate_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's indices in the given arrays, which must be sorted ascending and contain every id."""
        return np.searchsorted(owner_ids, self.owners), np.searchsorted(
            candidate_ids, self.candidates
        )


def split_train_test_pairs(pairs: pa.Table) -> tuple[Pairs, Pairs]:
    """Split distinct pairs into those with train rows and those with test rows.

    The count columns are optional: ``row_count`` defaults to 1 and ``test_rows`` to 0.
    """

    def get_counts(name: str, default: np.ndarray) -> np.ndarray:
        return pairs[name].to_numpy() if name in pairs.column_names else default

    users = pairs["user_id"].to_numpy()
    items = pairs["item_id"].to_numpy()
    train_counts = get_counts("row_count", np.ones_like(users))
    test_counts = get_counts("test_rows", np.zeros_like(users))
    return tuple(
        Pairs(users, items, counts).where(counts > 0)
        for counts in (train_counts, test_counts)
    )
