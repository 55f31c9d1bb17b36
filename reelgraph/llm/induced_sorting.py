"""Per-shard suffix arrays built by induced sorting (SA-IS), and their longest common prefix (LCP) arrays.

The algorithm is from Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array
Construction" (2011). Its scans are inherently sequential, but all slots before the next empty one
are final, so each such chunk can be processed in one vectorized NumPy step.
"""

import numpy as np

_EMPTY = -1


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data`` in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = np.frombuffer(data, np.uint8) + np.int16(1)
    return _sort_suffixes(symbols)[1:]


def permuted_lcp(data: bytes, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in the suffix array, indexed by text position.

    If both suffixes are preceded by the same byte, the length is the previous position's minus one. Only
    the irreducible pairs are compared, eight bytes at a time (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    codes = np.frombuffer(data, np.uint8)
    words = np.ndarray(size + 1, "<u8", data + bytes(8), strides=1)
    prev = np.full(size, size, np.int32)
    prev[order[1:]] = order[:-1]
    positions = np.arange(size, dtype=np.int32)
    starts = positions[
        (codes[positions - 1] != codes[prev - 1])
        | (positions == 0)
        | (prev == 0)
        | (prev == size)
    ]

    ends = np.zeros(size, np.int32)
    offsets = starts
    prev_offsets = prev[starts]
    while len(starts):
        difference = words[offsets] ^ words[prev_offsets]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        matched = np.minimum(equal_bytes, size - np.maximum(offsets, prev_offsets))
        ends[starts] = offsets + matched
        is_active = matched == 8
        starts = starts[is_active]
        offsets = offsets[is_active] + 8
        prev_offsets = prev_offsets[is_active] + 8
    return np.maximum.accumulate(ends) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    initial_order = _induced_sort(symbols, is_s_type, lms_positions)
    sorted_lms = initial_order[is_lms[initial_order]]
    names = _name_lms_substrings(
        symbols, lms_positions, (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    )
    if names.max() + 1 < len(names):
        sorted_lms = lms_positions[_sort_suffixes(names)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last position's type."""
    diffs = np.append(np.diff(symbols), 1)
    run_ends = np.flatnonzero(diffs)
    return np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name the leftmost S-type (LMS) substrings by rank, given their sorted ``lms_order``. Equal ones share a name."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order]
    is_new = np.concatenate([[False], lengths[1:] != lengths[:-1]])
    tied, offset = np.flatnonzero(~is_new)[1:], 0
    while len(tied):
        differs = symbols[starts[tied] + offset] != symbols[starts[tied - 1] + offset]
        is_new[tied[differs]] = True
        tied = tied[~differs & (lengths[tied] > offset)]
        offset = offset + 1
    names = np.empty(
        len(lms_order), np.int16 if is_new.sum() < np.iinfo(np.int16).max else np.int32
    )
    names[lms_order] = np.cumsum(is_new)
    return names


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place LMS suffixes at their bucket tails, then induce L-type suffixes forward and S-type suffixes backward."""
    size = len(symbols)
    bucket_sizes = np.bincount(symbols)
    bucket_ends = np.cumsum(bucket_sizes)
    n_s_type = np.bincount(symbols[is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack([bucket_sizes - n_s_type, n_s_type]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Suffix 0 has no predecessor, so it doubles as a placeholder in slots that the first scan skips.
    order = is_s_slot.astype(np.int32) + _EMPTY
    _append(
        order[::-1],
        size - bucket_ends,
        symbols[lms_positions[::-1]],
        lms_positions[::-1],
    )
    _induce_pass(order, bucket_ends - bucket_sizes, symbols, ~is_s_type)
    order[1:][is_s_slot[1:]] = _EMPTY
    _induce_pass(order[::-1], size - bucket_ends, symbols, is_s_type)
    return order


def _induce_pass(
    order: np.ndarray, heads: np.ndarray, symbols: np.ndarray, is_induced: np.ndarray
) -> None:
    """Scan ``order`` and append each suffix's predecessor to its bucket if it is flagged in ``is_induced``."""
    buckets = np.roll(np.where(is_induced, symbols, -1), 1)
    buckets[0] = -1
    offset, chunk = 0, order[:0]
    while offset < len(order):
        chunk = order[offset : offset + 2 * len(chunk) + 1024]
        if chunk[gap := chunk.argmin()] == _EMPTY:
            chunk = chunk[:gap]
        offset += len(chunk)
        target_buckets = buckets.take(chunk)
        if len(selected := (target_buckets >= 0).nonzero()[0]):
            _append(order, heads, target_buckets[selected], chunk[selected] - 1)


def _append(
    order: np.ndarray, heads: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Write ``suffixes`` to the next free slots of their buckets, preserving their order."""
    bucket_order = buckets.argsort(kind="stable")
    buckets = buckets[bucket_order].astype(np.intp)
    positions = np.arange(len(buckets))
    run_starts = positions.copy()
    run_starts[1:] *= buckets[1:] != buckets[:-1]
    order[heads[buckets] + positions - np.maximum.accumulate(run_starts)] = suffixes[
        bucket_order
    ]
    np.add.at(heads, buckets, 1)
