"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding."""

import numpy as np

from kerbflow.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64

EMPTY_BIN = np.uint64(2**64 - 1)
_ROUND_SHIFT = 48


def similarity_sketches(sets: Ragged, n_bins: int) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values per set of hashes. Empty sets get all ``EMPTY_BIN``.

    Each round hashes every element to a bin and a value. A bin keeps the minimum value from the
    first round that hits it. After ``n_bins`` rounds, each further round maps all elements to one
    fixed bin, so every bin is filled. Two sketches match in a bin with probability equal to the
    sets' Jaccard similarity, and the fraction of matches satisfies Chernoff bounds. Hashing stops
    once a sketch is full, which takes about ``n_bins * log(n_bins)`` hashes plus one per element.
    """
    sketches = np.full((sets.n_rows, n_bins), EMPTY_BIN)
    pending_rows = np.flatnonzero(sets.sizes)
    next_round = 0
    while len(pending_rows):
        # Later rounds never overwrite earlier ones, so rounds can be batched for small sets.
        rounds = np.arange(
            next_round,
            min(next_round + next_round // 2 + 1, 2 * n_bins),
            dtype=np.uint64,
        )[:, None]
        elements = sets.take(pending_rows)
        hashes = mix64(elements.values + (rounds + 1) * GOLDEN_RATIO_64)
        bins = np.where(
            rounds < n_bins, (hashes >> 32) * n_bins >> 32, rounds % n_bins
        ).view(np.int64)
        bins += np.repeat(pending_rows * n_bins, elements.sizes)
        hashes &= (1 << _ROUND_SHIFT) - 1
        hashes |= rounds << _ROUND_SHIFT
        np.minimum.at(sketches.ravel(), bins.ravel(), hashes.ravel())
        pending_rows = pending_rows[sketches[pending_rows].max(axis=1) == EMPTY_BIN]
        next_round += len(rounds)
    return sketches


def band_buckets(sketches: np.ndarray, n_bands: int) -> Ragged:
    """Hash each band of each sketch to an LSH bucket. Different bands never share a bucket."""
    buckets = np.tile(np.arange(n_bands, dtype=np.uint64), len(sketches))
    for band_row in sketches.reshape(-1, sketches.shape[1] // n_bands).T:
        buckets = mix64(buckets * GOLDEN_RATIO_64 + band_row)
    return Ragged(buckets, np.arange(len(sketches) + 1) * n_bands)
