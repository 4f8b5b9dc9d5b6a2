"""Build the suffix and longest common prefix (LCP) arrays of a shard by external induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
Once the leftmost S-type (LMS) suffixes are sorted, an ascending pass through a priority queue
induces the order of the L-type suffixes, and a descending pass that of the S-type suffixes. The
LMS suffixes are sorted by assigning lexicographic names to the LMS substrings and recursively
sorting the suffixes of the reduced string.

Each queued tuple stores its LCP with the previous tuple: one more than the minimum LCP between the
two suffixes that induced them. Symbols are compared only when there is no such tuple. Tuples are
processed in blocks. Above the workspace's memory limit, the queue spills to disk and the arrays
are memory-mapped. Unlike in the paper, a tuple's preceding symbol is looked up in the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import run_bounds, stable_argsort
from tallyhouse.llm.spill import PriorityQueue, Workspace

_LCP_BITS = 20
MAX_LCP = (1 << _LCP_BITS) - 1
_UP, _DOWN = 1, -1


class SuffixBlock(NamedTuple):
    """A block of sorted suffixes: their start offsets and each one's LCP with the previous one."""

    starts: np.ndarray
    common: np.ndarray


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return the minimum of each inclusive range, keeping only one sparse table row in memory."""
    minima = np.minimum(values[first], values[last])
    active = np.flatnonzero(last - first >= 2)
    width = 1
    while len(active):
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        low, high = first[active], last[active]
        minima[active] = np.minimum(values[low], values[high - width + 1])
        active = active[high - low >= 2 * width]
    return minima


@dataclass(frozen=True)
class _RecursionLevel:
    """One recursion level, over a text ending in a unique 0 sentinel. LCPs are limited to `cap`.

    Each byte value has its own queue priority. A reduced alphabet is too large for that, so `cuts`
    partitions it into alternating buckets: even-numbered ones whose suffixes fit in a block, and
    odd-numbered ones that hold a single name.
    """

    text: np.ndarray
    cap: int
    space: Workspace
    cuts: np.ndarray | None = None

    def compare(
        self,
        starts_a: np.ndarray,
        starts_b: np.ndarray,
        known_lcp: np.ndarray | int,
        max_lcp: np.ndarray | int,
    ) -> np.ndarray:
        """Return the LCP of each suffix pair, extending from `known_lcp` up to `max_lcp`."""
        max_lcp = np.broadcast_to(max_lcp, starts_a.shape)
        lcp = np.minimum(known_lcp, max_lcp)
        active, width = np.flatnonzero(lcp < max_lcp), 1
        while len(active):
            offsets = lcp[active] + np.arange(width)[:, None]
            left, right = (
                self.text.take(starts[active] + offsets, mode="clip")
                for starts in (starts_a, starts_b)
            )
            n_matched = np.logical_and.accumulate(left == right).sum(axis=0)
            lcp[active] += n_matched
            active = active[n_matched == width]
            active = active[lcp[active] < max_lcp[active]]
            width = min(2 * width, 1 + self.space.block // (len(active) + 1))
        return np.minimum(lcp, max_lcp)

    def _complete(self, starts: np.ndarray, lcp: np.ndarray) -> None:
        """Compute in place the LCP values that could not be induced, skipping the first entry."""
        if self.cap:
            missing = np.flatnonzero(lcp[1:] == 0)
            lcp[missing + 1] = self.compare(
                starts[missing], starts[missing + 1], 0, self.cap
            )

    def _ranges(self, symbols: np.ndarray) -> np.ndarray:
        if self.cuts is None:
            return symbols.astype(np.int64) * 2 + 1
        return np.searchsorted(self.cuts, symbols, "right")

    def _enqueue(
        self, queue: PriorityQueue, direction: int, block: SuffixBlock, is_seed: bool
    ) -> None:
        """Enqueue a block. In a single-symbol bucket, seeds come after all induced suffixes."""
        buckets = self._ranges(self.text[block.starts])
        tuples = (block.starts << _LCP_BITS | block.common) << 1 | is_seed
        queue.push(2 * direction * buckets + (buckets & is_seed), tuples)

    def _inducing(
        self, direction: int, starts: np.ndarray, is_seed: np.ndarray | int
    ) -> np.ndarray:
        """Return the indices of the suffixes that induce their text predecessor in this pass."""
        delta = self.text[starts - 1].astype(np.int64) - self.text[starts]
        return np.flatnonzero((direction * delta >= is_seed) & (starts > 0))

    def _settle(
        self, direction: int, block: SuffixBlock, is_seed: np.ndarray
    ) -> tuple[SuffixBlock, np.ndarray]:
        """Sort a bucket's tuples together with all suffixes they induce within that bucket.

        An induced suffix is ordered by its first symbol, then by its inducer's rank. Pointer
        doubling over the inducer links gives the same order as stepping through the queue.
        """
        order = stable_argsort(
            2 * direction * self.text[block.starts].astype(np.int64) + is_seed
        )
        starts = block.starts[order]
        root_lcp = block.common[order]
        is_seed = is_seed[order]
        self._complete(starts, root_lcp)
        bucket = self._ranges(self.text[starts[:1]])
        n_roots = len(starts)

        roots = np.arange(n_roots)
        offset = 0
        seed_flags = is_seed
        generations = [(starts, roots, roots, np.zeros_like(roots))]
        while len(starts):
            idx = self._inducing(direction, starts, seed_flags)
            idx = idx[self._ranges(self.text[starts[idx] - 1]) == bucket]
            inducers = offset + idx
            offset = offset + len(starts)
            starts = starts[idx] - 1
            roots = roots[idx]
            seed_flags = 0
            generations.append(
                (starts, inducers, roots, np.full_like(roots, len(generations)))
            )
        starts, ancestors, roots, depths = map(np.concatenate, zip(*generations))

        tiers = np.pad(2 * is_seed, (0, len(starts) - n_roots), constant_values=1)
        keys = 3 * direction * self.text[starts].astype(np.int64) + tiers
        order = stable_argsort(keys)
        ranks = np.empty_like(order)
        tied = np.arange(len(order))
        bounds = run_bounds(keys[order], np.minimum(order, n_roots))
        while len(tied):
            sizes = np.diff(bounds)
            ranks[order[tied]] = np.repeat(tied[bounds[:-1]], sizes)
            tied = tied[np.repeat(sizes > 1, sizes)]
            items = order[tied]
            keys = ranks[items] * len(order) + ranks[ancestors[items]]
            ancestors[items] = ancestors[ancestors[items]]
            refined = np.argsort(keys)
            order[tied], bounds = items[refined], run_bounds(keys[refined])

        starts = starts[order]
        roots = roots[order]
        depths = depths[order]
        lcp = np.zeros_like(starts)
        if self.cap:
            same_depth = depths[1:] == depths[:-1]
            lcp[1:] = self.compare(
                starts[:-1], starts[1:], 0, np.where(same_depth, depths[1:], self.cap)
            )
            idx = np.flatnonzero(same_depth & (lcp[1:] == depths[1:]))
            lcp[idx + 1] += range_minima(root_lcp, roots[idx] + 1, roots[idx + 1])
        return SuffixBlock(starts, np.minimum(lcp, self.cap)), tiers[order] >> 1

    def _predecessors(self, block: SuffixBlock, inducers: np.ndarray) -> SuffixBlock:
        """Return the suffixes induced by `inducers`, sorted by first symbol, with induced LCPs."""
        symbols = self.text[block.starts[inducers] - 1]
        order = stable_argsort(symbols)
        idx, symbols = inducers[order], symbols[order]
        induced_lcp = np.zeros_like(idx)
        if self.cap:
            same_symbol = np.flatnonzero(symbols[1:] == symbols[:-1])
            min_lcp = range_minima(
                block.common.astype(np.int32),
                idx[same_symbol] + 1,
                idx[same_symbol + 1],
            )
            induced_lcp[same_symbol + 1] = np.minimum(min_lcp + 1, self.cap)
        return SuffixBlock(block.starts[idx] - 1, induced_lcp)

    def induce(
        self, direction: int, seeds: Iterable[SuffixBlock]
    ) -> Iterator[tuple[SuffixBlock, np.ndarray]]:
        """Run one induction pass, yielding seed and induced suffixes in order with seed flags."""
        with closing(PriorityQueue(self.space)) as queue:
            for block in seeds:
                self._enqueue(queue, direction, block, is_seed=True)
            last_start = None
            while queue:
                tuples = queue.pop()
                block = SuffixBlock(tuples >> (_LCP_BITS + 1), tuples >> 1 & MAX_LCP)
                is_seed, bucket = tuples & 1, self._ranges(self.text[block.starts[0]])
                if bucket % 2:
                    self._complete(*block)
                    inducers = self._inducing(direction, block.starts, is_seed)
                else:
                    block, is_seed = self._settle(direction, block, is_seed)
                    inducers = self._inducing(direction, block.starts, is_seed)
                    inducers = inducers[
                        self._ranges(self.text[block.starts[inducers] - 1]) != bucket
                    ]
                if self.cap and last_start is not None and not block.common[0]:
                    block.common[:1] = self.compare(
                        last_start, block.starts[:1], 0, self.cap
                    )
                last_start = block.starts[-1:]
                yield block, is_seed
                self._enqueue(
                    queue, direction, self._predecessors(block, inducers), is_seed=False
                )

    def _without_seeds(
        self, blocks: Iterable[tuple[SuffixBlock, np.ndarray]]
    ) -> Iterator[SuffixBlock]:
        """Filter out the seeds, except for the sentinel suffix, which is never induced."""
        trailing_min = 0
        for (starts, lcp), is_seed in blocks:
            idx = np.flatnonzero((is_seed == 0) | (starts == len(self.text) - 1))
            padded = np.concatenate([[trailing_min], lcp, [self.cap]])
            minima = np.minimum.reduceat(padded, np.append(0, idx + 2))
            trailing_min = minima[-1]
            yield SuffixBlock(starts[idx], minima[:-1])

    def reverse(self, blocks: Iterable[SuffixBlock]) -> Iterator[SuffixBlock]:
        packed = (starts << _LCP_BITS | lcp for starts, lcp in blocks)
        tuples = self.space.gather(packed, np.int64)[::-1]
        prev_lcp = 0
        for chunk in self.space.slices(len(tuples)):
            lcp = np.append(prev_lcp, tuples[chunk] & MAX_LCP)
            prev_lcp = lcp[-1]
            yield SuffixBlock(tuples[chunk] >> _LCP_BITS, lcp[:-1])

    def induce_all(self, lms_blocks: Iterable[SuffixBlock]) -> Iterator[SuffixBlock]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        l_type_blocks = self._without_seeds(self.induce(_UP, lms_blocks))
        return (block for block, _ in self.induce(_DOWN, self.reverse(l_type_blocks)))

    def valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS positions in text order, including the sentinel's."""
        run_starts = np.empty(0, np.int64)
        is_increase = np.empty(0, bool)
        for chunk in self.space.slices(len(self.text) - 1):
            symbols = self.text[chunk]
            next_symbols = self.text[1:][chunk]
            idx = np.flatnonzero(symbols != next_symbols)
            run_starts = np.append(run_starts[-1:], chunk.start + idx + 1)
            is_increase = np.append(is_increase[-1:], (symbols < next_symbols)[idx])
            yield run_starts[:-1][~is_increase[:-1] & is_increase[1:]]
        yield np.array([len(self.text) - 1])

    def named_stretches(
        self, lms_positions: np.ndarray
    ) -> tuple[_RecursionLevel, bool]:
        """Name the LMS substrings and return the reduced level and whether all names are unique."""
        space, n_lms = self.space, len(lms_positions)
        dtype = np.min_scalar_type(n_lms)
        lms_ids = space.zeros(len(self.text), dtype)
        names = space.zeros(n_lms, dtype)
        for chunk in space.slices(n_lms):
            lms_ids[lms_positions[chunk]] = np.arange(chunk.start, chunk.stop) + 1

        def sort_by_symbol(starts: np.ndarray) -> SuffixBlock:
            return SuffixBlock(
                starts[stable_argsort(self.text[starts])], np.zeros_like(starts)
            )

        seeds = (sort_by_symbol(lms_positions[chunk]) for chunk in space.slices(n_lms))
        id_blocks = (
            lms_ids[starts] for starts, _ in replace(self, cap=0).induce_all(seeds)
        )
        lms_order = space.gather((block[block > 0] - 1 for block in id_blocks), dtype)[
            ::-1
        ]

        boundary_names, name, n_names = set(), 0, 1
        for chunk in space.slices(n_lms - 1):
            lms_idx = lms_order[chunk.start : chunk.stop + 1].astype(np.int64)
            starts = lms_positions[lms_idx]
            lengths = lms_positions.take(lms_idx + 1, mode="clip") - starts + 1
            max_lcp = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_new = self.compare(starts[:-1], starts[1:], 0, max_lcp) < lengths[1:]
            boundary_names.add(name)
            ranks = np.arange(chunk.start, chunk.stop) + 1
            chunk_names = np.maximum.accumulate(np.where(is_new, ranks, name))
            names[lms_idx[1:]], name, n_names = (
                chunk_names,
                chunk_names[-1],
                n_names + is_new.sum(),
            )
        cuts = np.array(
            [cut for name in sorted(boundary_names) for cut in (name, name + 1)]
        )
        return (
            _RecursionLevel(names, (self.cap + 1) // 2, space, cuts),
            n_names == n_lms,
        )

    def sort(self) -> Iterator[SuffixBlock]:
        """Return all suffixes in descending order."""
        lms_positions = self.space.gather(self.valleys(), np.int64)
        return self.induce_all(self._sorted_valleys(lms_positions))

    def _sorted_valleys(self, lms_positions: np.ndarray) -> Iterator[SuffixBlock]:
        """Yield sorted LMS suffixes, converting LCPs from names to symbols and extending them."""
        space, n_lms = self.space, len(lms_positions)
        reduced, all_unique = self.named_stretches(lms_positions)
        if all_unique:
            order = space.zeros(n_lms, np.int64)
            for chunk in space.slices(n_lms):
                order[reduced.text[chunk]] = np.arange(chunk.start, chunk.stop)
            ascending_blocks = ((order[chunk], 0) for chunk in space.slices(n_lms))
        else:
            ascending_blocks = self.reverse(reduced.sort())
        last_start = 0
        for lms_idx, reduced_lcp in ascending_blocks:
            starts = lms_positions[lms_idx]
            known_lcp = lms_positions[lms_idx + reduced_lcp] - starts
            prev_starts = np.append(last_start, starts[:-1])
            yield SuffixBlock(
                starts, self.compare(prev_starts, starts, known_lcp, self.cap)
            )
            last_start = starts[-1]


def sorted_suffixes(
    text: np.ndarray, cap: int, space: Workspace = Workspace()
) -> Iterator[SuffixBlock]:
    """Return the suffixes of a text in descending order, with LCP values limited to `cap`.

    The text must use a small alphabet of unsigned integers and end in a unique 0 sentinel.
    """
    if not 1 <= cap <= MAX_LCP:
        raise ValueError(f"common prefixes can be counted up to {MAX_LCP}")
    if len(text) == 1:
        return iter([SuffixBlock(*np.zeros((2, 1), np.int64))])
    return _RecursionLevel(text, cap, space).sort()
