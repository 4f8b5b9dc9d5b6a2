"""PartEnum signatures of shingle sets (Arasu, Ganti and Kaushik, 2006).

Sets are banded by size, so similar sets fall in the same or adjacent bands and have a bounded
Hamming distance. For each band, the shingle domain is partitioned into groups, and each group into
three parts. A signature is the hash of a set's shingles in a two-part subset of one group. The
number of groups exceeds half the maximum distance, so two similar sets differ by at most one
shingle in some group, and match on the subset that excludes it.

With additional groups, similar sets are guaranteed to share several signatures, which allows
prefix filtering: if k are shared, each set can prune its last k - 1 under any global ordering.
Empty signatures are pruned here and the most frequent ones in the join, since those are the ones
that unrelated sets share.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm import arrays

PARTS = 3
SUBSETS = tuple(combinations(range(PARTS), PARTS - 1))

# Extra groups usually let even the smallest sets avoid emitting signatures for empty subsets.
_EXTRA_GROUPS = 4


class HashSets(NamedTuple):
    """Sets of 64-bit hashes, stored as one flat array plus the size of each set."""

    values: np.ndarray
    sizes: np.ndarray


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> HashSets:
    """Return each text's sorted, distinct `width`-word shingles. Shorter nonempty texts yield one."""
    words = arrays.split_words(texts)
    n_words = np.diff(words.firsts)
    widths = np.minimum(n_words, width)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    offsets = arrays.lengths_to_offsets(counts)
    shingles = np.empty(offsets[-1], np.uint64)
    for length, hashes in enumerate(
        arrays.window_hashes(words.hashes(), width), start=1
    ):
        selected_counts = np.where(widths == length, counts, 0)
        idx = arrays.concat_ranges(words.firsts[:-1], selected_counts)
        shingles[arrays.concat_ranges(offsets[:-1], selected_counts)] = hashes[idx]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_idx = arrays.run_bounds(shingles, arrays.lengths_to_segment_ids(counts))[:-1]
    return HashSets(shingles[unique_idx], np.diff(np.searchsorted(unique_idx, offsets)))


def band_upper_bounds(threshold: Fraction, max_size: int) -> np.ndarray:
    """Return the maximum set size of each band. Band 0 contains only the empty set."""
    upper_bounds = [0]
    while upper_bounds[-1] < max_size:
        upper_bounds.append(
            (upper_bounds[-1] + 1) * threshold.denominator // threshold.numerator
        )
    return np.array(upper_bounds)


def _subset_sums(part_values: np.ndarray) -> np.ndarray:
    by_group = part_values.reshape(-1, PARTS)
    sums = [sum(by_group[:, part] for part in subset) for subset in SUBSETS]
    return np.stack(sums, axis=1).ravel()


def compute_signatures(
    sets: HashSets, threshold: Fraction, use_lower_band: bool
) -> tuple[HashSets, np.ndarray]:
    """Return each set's signatures for its own or the next lower band, and how many it can prune.

    A pair is matched in the band of its smaller set.
    """
    numerator, denominator = threshold.as_integer_ratio()
    upper_bounds = band_upper_bounds(threshold, sets.sizes.max(initial=0))
    band = np.maximum(np.searchsorted(upper_bounds, sets.sizes) - use_lower_band, 0)
    n_groups = (
        3 * upper_bounds[band] * (denominator - numerator) // (4 * numerator)
        + _EXTRA_GROUPS
    )

    max_match_size = (
        upper_bounds[band] if use_lower_band else sets.sizes * denominator // numerator
    )
    max_distance = (
        (sets.sizes + max_match_size)
        * (denominator - numerator)
        // (denominator + numerator)
    )
    # One differing shingle changes all but one of a group's signatures; a second can change the last.
    n_required = (PARTS - 2) * np.minimum(max_distance, n_groups) + max_distance + 1
    is_eligible = (band > 0) & (max_match_size * denominator >= sets.sizes * numerator)

    part_offsets = arrays.lengths_to_offsets(n_groups * PARTS)
    part_ids = arrays.hash_to_bucket(
        sets.values, np.repeat(n_groups * PARTS, sets.sizes)
    )
    counts = np.bincount(
        part_ids + np.repeat(part_offsets[:-1], sets.sizes), minlength=part_offsets[-1]
    )
    subset_hashes = _subset_sums(
        arrays.segment_sums(sets.values, arrays.lengths_to_offsets(counts))
    )
    subset_ids = arrays.concat_ranges(band << 40, n_groups * PARTS).view(np.uint64)
    signatures = arrays.mix64(subset_hashes + arrays.mix64(subset_ids))

    is_empty = _subset_sums(counts) == 0
    n_empty_before = arrays.lengths_to_offsets(is_empty)
    n_prunable = n_groups * PARTS - np.diff(n_empty_before[part_offsets]) - n_required
    empty_limit = np.repeat(
        n_empty_before[part_offsets[:-1]] - n_prunable, n_groups * PARTS
    )
    is_retained = (~is_empty | (n_empty_before[:-1] < empty_limit)) & np.repeat(
        is_eligible, n_groups * PARTS
    )
    n_prunable = np.maximum(n_prunable, 0)
    return (
        HashSets(signatures[is_retained], (n_required + n_prunable) * is_eligible),
        n_prunable,
    )
