"""DartMinHash signatures of weighted word shingles.

Based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element has a weight-by-rank plane
of hashed points ("darts") with unit density. A dart hits a weighted set if it lies below the set's weight for that
element. Each dart maps to one signature coordinate, which stores its lowest-ranked hit. The probability that two
sets agree on a coordinate then equals their weighted Jaccard similarity.

Only the lowest ranks are sampled, so k coordinates cost about k log k darts plus the set's weight, rather than k
times its size. The plane is split into unit squares instead of the paper's dyadic regions, because the weights
here sum to at most the text's word count, and every word has to be read anyway.
"""

import math

import numpy as np

from billfold.llm.texts import (
    Bags,
    Characters,
    count_elements,
    positions_in_runs,
    splitmix64,
)

NO_DART = np.iinfo(np.uint64).max

# Poisson(1) CDF scaled to 32 bits: a square has n darts if its hash meets or exceeds n of these thresholds.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]) * 2**32
).astype(np.uint64)
_FRACTION_BITS = 44


def shingle_bags(texts: list[str], width: int, repeat_power: float = 1.0) -> Bags:
    """Return each text's lowercased `width`-word shingles, weighted by their count raised to `repeat_power`."""
    words = Characters([text.lower() for text in texts]).words()
    starts, hashes = words.windows(width)
    counts = count_elements(len(texts), words.owner[starts], hashes)
    return Bags(
        counts.size,
        counts.owner,
        counts.elements,
        counts.weights ** float(repeat_power),
    )


def dart_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Return the minimum dart rank per bag and coordinate. The rank also identifies the dart; empty bags get `NO_DART`."""
    signatures = np.full((bags.size, num_hashes), NO_DART)
    total_weights = bags.totals(bags.weights)
    is_pending = total_weights > 0
    # Enough ranks to fill every coordinate about two thirds of the time. Incomplete bags run another round this size.
    ranks_per_round = np.ceil(
        num_hashes * (math.log(num_hashes) + 1) / np.where(is_pending, total_weights, 1)
    ).astype(np.int64)

    level_counts = np.ceil(bags.weights).astype(np.int64)
    level = positions_in_runs(level_counts)
    bag_idx = np.repeat(bags.owner, level_counts)
    region_hashes = splitmix64(
        np.repeat(bags.elements, level_counts) ^ splitmix64(level)
    )
    remaining_weights = np.repeat(bags.weights, level_counts) - level

    round_idx = 0
    while is_pending.any():
        rank_counts = (ranks_per_round * is_pending)[bag_idx]
        region_idx = np.repeat(np.arange(len(region_hashes)), rank_counts)
        rank = (
            positions_in_runs(rank_counts) + round_idx * rank_counts[region_idx]
        ).astype(np.uint64)
        square_hashes = splitmix64(region_hashes[region_idx] + rank)
        dart_counts = _POISSON_CDF.searchsorted(square_hashes >> 32, "right")
        region_idx = np.repeat(region_idx, dart_counts)
        rank = np.repeat(rank, dart_counts)
        dart_hashes = splitmix64(
            np.repeat(square_hashes, dart_counts)
            + positions_in_runs(dart_counts).astype(np.uint64)
        )
        random_bits = splitmix64(dart_hashes)
        is_hit = (random_bits >> 32) < remaining_weights[region_idx] * 2.0**32
        flat_idx = bag_idx[region_idx] * num_hashes + (
            (random_bits & 0xFFFFFFFF) * num_hashes >> 32
        ).astype(np.int64)
        exact_rank = (rank << _FRACTION_BITS) | (dart_hashes >> (64 - _FRACTION_BITS))
        np.minimum.at(signatures.reshape(-1), flat_idx[is_hit], exact_rank[is_hit])
        is_pending &= (signatures == NO_DART).any(axis=1)
        round_idx += 1
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return each signature's LSH band keys: a signed 64-bit hash of each band's index and coordinates."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinate in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = splitmix64(keys) + coordinate
    return splitmix64(keys).view(np.int64)
