"""BagMinHash signatures, exact weighted Jaccard and similarity bounds for word shingle multisets."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from eventwarden.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    distinct,
    expand_group_indices,
    mix64,
    salt_hashes,
)
from eventwarden.llm.words import Words, fold_case

# Arrival times are integers, so that they do not depend on how many points are drawn at once.
TICKS_PER_UNIT = float(1 << 36)
MAX_TICKS = np.iinfo(np.int64).max
PARITY_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Bags:
    """A batch of ``count`` multisets, storing each distinct element's bag index and integer weight."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> Bags:
        """Build a bag of lowercase ``width``-word shingles per text. A shorter text is one shingle."""
        words = Words.of(fold_case(texts))
        hashes = words.hashes()
        starts, shingles = words.windows(hashes, width)

        short_docs = np.flatnonzero(words.counts() < width)
        doc_idx, position = expand_group_indices(words.counts()[short_docs])
        doc_hashes = np.zeros(len(short_docs), np.uint64)
        np.add.at(
            doc_hashes,
            doc_idx,
            mix64(
                salt_hashes(
                    hashes[words.bounds[short_docs][doc_idx] + position], position
                )
            ),
        )

        bag_idx = np.concatenate((words.owners()[starts], short_docs))
        elements = np.concatenate((shingles, doc_hashes))
        unique_idx, weights = distinct(salt_hashes(elements, bag_idx))
        return cls(len(texts), bag_idx[unique_idx], elements[unique_idx], weights)

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.owners, self.weights, self.count).astype(np.int64)


def _ceil_log2(values: np.ndarray) -> np.ndarray:
    """Return the smallest ``k`` such that ``2 ** k >= value`` for each value."""
    return np.frexp(values - 1)[1].astype(np.int64)


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute a BagMinHash signature (Ertl, 2018) for each bag.

    Two signatures match in a slot with probability equal to the bags' weighted Jaccard similarity.

    The weight axis is divided into unit levels, grouped into the nodes (0, 1], (1, 2], (2, 4] and
    so on of a binary hierarchy. Each element runs one Poisson process per node that its weight
    overlaps, with a rate equal to the node's width. Each point is assigned uniformly to a level in
    its node and accepted if that level is within the weight. An element's points at a level are
    therefore the same in every bag, and a weight of w needs log w processes rather than w.

    Each point maps to a random slot, which keeps the minimum arrival time. A process stops once it
    passes its bag's largest slot value, so for a long text most stop after a single point.
    """
    element_idx, node = expand_group_indices(_ceil_log2(bags.weights) + 1)
    lower_bound = (1 << node) >> 1
    width = np.maximum(lower_bound, 1)
    covered_levels = bags.weights[element_idx] - lower_bound
    bag_idx = bags.owners[element_idx]
    state = mix64(salt_hashes(bags.elements[element_idx], node + 1))
    elapsed = np.zeros(len(state), np.int64)

    signatures = np.full((bags.count, num_hashes), MAX_TICKS)
    while len(state):
        # Draw more points per process when few are active, to amortize the full slot scan below.
        steps = np.arange(1, signatures.size // (4 * len(state)) + 2, dtype=np.uint64)
        states = state + steps[:, None] * GOLDEN_GAMMA
        time_bits = mix64(states)
        position_bits = (mix64(time_bits) >> 1).view(np.int64)
        uniform = ((time_bits >> 11).view(np.int64) + 1) * 2.0**-53
        times = (np.log(uniform) * (-TICKS_PER_UNIT / width)).astype(np.int64)
        times = elapsed + (times.cumsum(axis=0) if len(steps) > 1 else times)
        within_weight = (position_bits & (width - 1)) < covered_levels
        slots = bag_idx * num_hashes + (((position_bits >> 32) * num_hashes) >> 31)
        arrivals = np.where(within_weight, times, MAX_TICKS)
        np.minimum.at(signatures.ravel(), slots.ravel(), arrivals.ravel())

        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        state = states[-1][active]
        elapsed = times[-1][active]
        width = width[active]
        covered_levels = covered_levels[active]
        bag_idx = bag_idx[active]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a signed 64-bit key."""
    num_rows, num_hashes = signatures.shape
    slot_hashes = mix64(salt_hashes(signatures.view(np.uint64), np.arange(num_hashes)))
    return (
        slot_hashes.reshape(num_rows, num_bands, num_hashes // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Compute row-wise weighted Jaccard similarity: sum of min weights over sum of max weights."""
    keys = [salt_hashes(bags.elements, bags.owners) for bags in (left, right)]
    _, left_idx, right_idx = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    min_weights = np.minimum(left.weights[left_idx], right.weights[right_idx])
    intersection = np.bincount(left.owners[left_idx], min_weights, left.count)
    return intersection / (left.sizes() + right.sizes() - intersection)


def parity_bitmaps(bags: Bags) -> list[bytes]:
    """Build a parity bitmap for each bag by flipping one bit per element occurrence.

    The Hamming distance between two bitmaps is at most the size of the bags' symmetric difference,
    so it can filter out dissimilar pairs with no false negatives. Bitmap lengths are powers of
    two, so a longer bitmap can be XOR-folded for comparison with a shorter one.
    """
    num_bits = 1 << _ceil_log2(np.maximum(bags.sizes() * PARITY_BITS_PER_SHINGLE, 512))
    offsets = counts_to_offsets(num_bits)
    element_idx, occurrence = expand_group_indices(bags.weights)
    bag_idx = bags.owners[element_idx]
    hashes = mix64(salt_hashes(bags.elements[element_idx], occurrence)).view(np.int64)
    flip_counts = np.bincount(
        offsets[bag_idx] + (hashes & (num_bits[bag_idx] - 1)), minlength=offsets[-1]
    )
    packed = np.packbits(flip_counts & 1).tobytes()
    return [packed[start:end] for start, end in pairwise(offsets // 8)]
