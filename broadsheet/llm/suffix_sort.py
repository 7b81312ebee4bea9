"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A difference cover modulo v is a set of residues such that any two positions can be shifted into it
by a common offset less than v. Only the sample suffixes, which start in the cover, are ranked in
advance. All others are then sorted one bucket at a time by their first v bytes. Ties are broken by
a single comparison of two sample ranks, regardless of the common prefix length. Only the text, the
sample ranks and one bucket are held in memory, never the whole suffix array.
"""

from collections.abc import Iterator

import numpy as np

from broadsheet.llm.texts import sliding_windows

PERIOD = 32
DIFFERENCE_COVER = np.array([0, 1, 2, 3, 7, 11, 19])
BUCKET_SIZE = 1 << 14

_IN_COVER = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# SHIFTS[a, b] is the offset that shifts positions with residues a and b into the cover.
SHIFTS = np.argmax(_IN_COVER[:, None, :] & _IN_COVER[None, :, :], axis=2)
SLOTS = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _run_start_indices(is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(is_start, np.arange(len(is_start)), 0))


def rank_sample_suffixes(prefixes: np.ndarray) -> np.ndarray:
    """Return the 1-based rank of every sample suffix, in text order, padded with trailing zeros.

    ``prefixes`` holds the first ``PERIOD`` bytes of every suffix. Ties are broken by prefix doubling,
    which stays within the cover because each step is a multiple of the period.
    """
    positions = (
        np.arange(0, len(prefixes), PERIOD)[:, None] + DIFFERENCE_COVER
    ).ravel()
    keys = prefixes[positions[positions < len(prefixes)]]
    count = len(keys)
    ranks = np.zeros(count + 2 * len(DIFFERENCE_COVER), np.int64)
    tied = np.argsort(keys, kind="stable")
    keys, step = keys[tied], len(DIFFERENCE_COVER)
    ranks[:count] = 1
    while len(tied):
        is_start = _run_start_mask(keys)
        ranks[tied] += _run_start_indices(is_start) - _run_start_indices(
            _run_start_mask(ranks[tied])
        )
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        # Among suffixes that end within this step, the shorter one sorts first.
        next_ranks = np.where(
            tied + step < count,
            count + ranks[np.minimum(tied + step, count)],
            count - tied,
        )
        keys = ranks[tied] * (2 * count + 1) + next_ranks
        order = np.argsort(keys)
        tied = tied[order]
        keys = keys[order]
        step = 2 * step
    return ranks


def _compare_suffixes(a: np.ndarray, b: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Compare suffixes with equal prefixes elementwise: -1, 0 or 1 if ``a`` sorts before, equal to or after ``b``."""
    shift = SHIFTS[a % PERIOD, b % PERIOD]
    rank_a, rank_b = (
        ranks[p // PERIOD * len(DIFFERENCE_COVER) + SLOTS[p % PERIOD]]
        for p in (a + shift, b + shift)
    )
    # Both ranks are 0 only past the end of the text, where the shorter suffix sorts first.
    return np.sign(np.where(rank_a == rank_b, b - a, rank_a - rank_b))


def _sort_bucket(
    suffixes: np.ndarray, prefixes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Sort suffixes by prefix, then break ties with a quicksort vectorised over all runs of equal prefixes."""
    keys = prefixes[suffixes]
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    indices = np.arange(len(suffixes))
    rng = np.random.default_rng(0)
    while True:
        is_start = _run_start_mask(keys)
        is_tied = ~(is_start & np.append(is_start[1:], True))
        if not is_tied.any():
            return suffixes
        indices = indices[is_tied]
        is_start = is_start[is_tied]
        starts = np.flatnonzero(is_start)
        run_ids = np.cumsum(is_start) - 1
        tied = suffixes[indices]
        pivots = tied[rng.integers(starts, np.append(starts[1:], len(tied)))]
        keys = 3 * run_ids + _compare_suffixes(tied, pivots[run_ids], ranks)
        order = np.argsort(keys, kind="stable")
        suffixes[indices], keys = tied[order], keys[order]


def iter_sorted_buckets(
    text: bytes, suffixes: np.ndarray, bucket_size: int = BUCKET_SIZE
) -> Iterator[np.ndarray]:
    """Yield the suffix array of ``text``, restricted to ``suffixes``, in consecutive buckets.

    Suffixes with the same first eight bytes are in the same bucket.
    """
    if not len(suffixes):
        return
    padded = text + bytes(PERIOD - 1)
    prefixes = sliding_windows(padded, PERIOD)
    ranks = rank_sample_suffixes(prefixes)
    bucket_keys = sliding_windows(padded, 8, ">u8")[suffixes].astype(np.uint64)
    stride = max(bucket_size // 64, 1)
    splitters = np.unique(np.sort(bucket_keys[::stride])[:: bucket_size // stride])
    bucket_ids = np.searchsorted(splitters, bucket_keys, side="right")
    for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
        yield _sort_bucket(suffixes[bucket_ids == bucket_id], prefixes, ranks)
