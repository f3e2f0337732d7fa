"""Sort the suffixes of one shard by external induced sorting, with longest common prefix (LCP) lengths.

Based on Nong, Zhang and Chan (SA-IS, 2009) and Bingmann, Fischer and Osipov (eSAIS, 2013). A suffix is
L-type if it is larger than the next one and S-type if smaller; an LMS (leftmost S-type) suffix, called a
"valley" in method names, is an S-type suffix that follows an L-type suffix. Given the sorted LMS suffixes,
an ascending scan induces the order of all L-type suffixes and a descending scan that of all S-type
suffixes. The LMS suffixes are sorted by naming (ranking) the LMS substrings with the same two scans, then
recursively sorting the suffixes of the reduced string of names.

Suffixes are streamed through disk-backed priority queues as (first symbol, position, LCP) triples, where
the LCP is relative to the previously scanned suffix. The suffix array itself is never materialized.
Texts and per-symbol tables are memory-mapped once they exceed the capacity.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np

from holdfast.llm import spill
from holdfast.llm.arrays import run_start_mask

_UNKNOWN = -1
_EMPTY_TRIPLES = np.zeros((3, 0), np.int64)

SuffixBlocks = Iterator[tuple[np.ndarray, np.ndarray]]


def iter_sorted_suffixes(
    text: np.ndarray, cap: int, capacity: int = 1 << 20
) -> SuffixBlocks:
    """Iterate over the suffixes of a byte array in descending order, in blocks of (positions, LCP lengths).

    LCP lengths are capped at `cap`. Each queue or array keeps at most about `capacity`
    entries in memory.
    """
    if not 0 < cap < 1 << 16:
        raise ValueError("cap must be from 1 to 65535")
    block_size = _block_size(len(text), capacity)
    counts = np.zeros(256, np.int64)
    for start in range(0, len(text), block_size):
        counts += np.bincount(text[start : start + block_size], minlength=256)
    splitters = np.searchsorted(
        np.cumsum(counts), np.arange(block_size, len(text), block_size)
    )
    return _RecursionLevel(
        text, _bucket_bounds(splitters, 256), cap, capacity, block_size
    ).sort()


def _block_size(n_symbols: int, capacity: int) -> int:
    return max(1, min(max(1 << 15, n_symbols >> 8), capacity >> 2))


def _bucket_bounds(splitters: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return bounds that give each splitter its own bucket, so a multi-symbol bucket is smaller than a block."""
    return np.unique(np.concatenate([[0, alphabet_size], splitters, splitters + 1]))


@dataclass(frozen=True)
class _RecursionLevel:
    """One level of the recursion, over either the shard's bytes or a reduced string of LMS substring names."""

    text: np.ndarray
    bounds: np.ndarray
    cap: int
    capacity: int
    block: int

    def sort(self) -> SuffixBlocks:
        if len(self.text):
            for (_, positions, lcp), _ in self._induce(
                self._sorted_valleys(), naming=False
            ):
                yield positions, lcp

    def table(self, size: int) -> np.ndarray:
        """Allocate a zero-filled array whose dtype can hold any position or rank."""
        return spill.allocate_zeros(
            size, np.int32 if len(self.text) < 1 << 31 else np.int64, self.capacity
        )

    def queue(self) -> spill.SpillablePriorityQueue:
        return spill.SpillablePriorityQueue(self.bounds, self.capacity, self.block)

    def tuples(self, positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
        triples = np.empty((3, len(positions)), np.int64)
        triples[0], triples[1], triples[2] = self.text[positions], positions, lcp
        return triples

    def compare(
        self, left: np.ndarray, right: np.ndarray, min_lcp: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP lengths of suffix pairs already known to share their first `min_lcp` symbols."""
        max_lcp = np.minimum(len(self.text) - np.maximum(left, right), self.cap)
        lcp = np.minimum(min_lcp, max_lcp)
        pending = np.flatnonzero(lcp < max_lcp)
        while len(pending):
            offsets = lcp[pending]
            pending = pending[
                self.text[left[pending] + offsets]
                == self.text[right[pending] + offsets]
            ]
            lcp[pending] += 1
            pending = pending[lcp[pending] < max_lcp[pending]]
        return lcp

    def _induce(
        self, lms_queue: spill.SpillablePriorityQueue, naming: bool
    ) -> SuffixBlocks:
        """Yield all suffixes in descending order, in blocks of (triples, S-type mask)."""
        l_type_queue = self.queue()
        for triples, is_induced in _InductionPass(self, lms_queue, 1, naming):
            l_type_queue.push(triples.compress(is_induced, axis=1))
        yield from _InductionPass(self, l_type_queue, -1, naming)

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions in text order: where the symbol decreases and the next change is an increase."""
        lms_positions = self.table(len(self.text) // 2)
        count = 0
        changes = np.zeros(0, np.int64)
        is_increase = np.zeros(0, bool)
        for start in range(0, len(self.text), self.block):
            diffs = np.diff(self.text[start : start + self.block + 1].astype(np.int64))
            nonzero = np.flatnonzero(diffs)
            changes = np.append(changes[-1:], start + nonzero + 1)
            is_increase = np.append(is_increase[-1:], diffs[nonzero] > 0)
            block_lms = changes[:-1][~is_increase[:-1] & is_increase[1:]]
            lms_positions[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        return lms_positions[:count]

    def _reduced(self, lms_positions: np.ndarray) -> _RecursionLevel:
        """Build the next recursion level, whose text holds the rank of each LMS substring."""
        seeds = self.queue()
        for start in range(0, len(lms_positions), self.block):
            positions = lms_positions[start : start + self.block]
            seeds.push(
                self.tuples(
                    positions[np.argsort(self.text[positions], kind="stable")], 1
                )
            )
        # LMS positions are never adjacent, so position // 2 is a unique index.
        descending_ranks = self.table(len(self.text) // 2 + 1)
        block_size = _block_size(len(lms_positions), self.capacity)
        splitters = []
        n_classes = n_names = n_seen = last_class = 0
        for (symbols, positions, is_tied), is_s_type in self._induce(
            seeds, naming=True
        ):
            classes = n_classes + np.cumsum(is_tied == 0)
            n_classes = classes[-1]
            is_lms = is_s_type & (positions > 0) & (self.text[positions - 1] > symbols)
            if is_lms.any():
                classes = classes[is_lms]
                ranks = n_names + np.cumsum(np.diff(classes, prepend=last_class) > 0)
                descending_ranks[positions[is_lms] >> 1] = ranks
                splitters.append(ranks[(-n_seen - 1) % block_size :: block_size].copy())
                n_names = int(ranks[-1])
                n_seen = n_seen + len(ranks)
                last_class = classes[-1]
        names = spill.allocate_zeros(
            len(lms_positions), np.min_scalar_type(n_names), self.capacity
        )
        for start in range(0, len(lms_positions), self.block):
            names[start : start + self.block] = (
                n_names
                - descending_ranks[lms_positions[start : start + self.block] >> 1]
            )
        bounds = _bucket_bounds(n_names - np.concatenate(splitters), n_names)
        # Each name represents at least two symbols, so the LCP cap can be halved.
        return _RecursionLevel(
            names, bounds, (self.cap + 1) // 2, self.capacity, block_size
        )

    def _sorted_valleys(self) -> spill.SpillablePriorityQueue:
        """Return a queue of the LMS suffixes in descending order, with LCP lengths converted from names to symbols."""
        lms_positions = self._valleys()
        seeds = self.queue()
        last_position = len(self.text)
        if len(lms_positions):
            for lms_indices, reduced_lcp in self._reduced(lms_positions).sort():
                positions = lms_positions[lms_indices]
                min_lcp = lms_positions[lms_indices + reduced_lcp] - positions
                seeds.push(
                    self.tuples(
                        positions,
                        self.compare(
                            positions, _lag(positions, last_position), min_lcp
                        ),
                    )
                )
                last_position = positions[-1]
        return seeds


class _InductionPass:
    """One pass over the buckets that merges `seeds` with the suffixes they induce.

    `direction` is 1 for ascending and -1 for descending; the seeds were pushed in the opposite order. When
    `naming` is set, the LCP field is 1 if a suffix equals the previous one up to their next LMS positions, else 0.
    """

    def __init__(
        self,
        level: _RecursionLevel,
        seeds: spill.SpillablePriorityQueue,
        direction: int,
        naming: bool,
    ):
        self.level = level
        self.seeds = seeds
        self.direction = direction
        self.naming = naming
        self.queue = level.queue()
        self.n_scanned = 0
        self.last = (-1, 0, False)
        # For each symbol, 1 + the rank of the last suffix that induced a suffix starting with that symbol.
        self.since = level.table(int(level.bounds[-1]))
        # For each length, the last rank whose LCP was at most that length.
        self.last_at_most = np.full(level.cap + 1, -1)

    def __iter__(self) -> SuffixBlocks:
        level = self.level
        with closing(self.queue), closing(self.seeds):
            if self.direction == 1:
                self.queue.push(level.tuples(np.array([len(level.text) - 1]), 0))
            for bucket in range(len(level.bounds) - 1)[:: self.direction]:
                low, high = level.bounds[bucket : bucket + 2]
                for triples, is_induced in (
                    self._one_symbol(bucket)
                    if high - low == 1
                    else self._many_symbols(bucket)
                ):
                    self._mend_seams(triples, is_induced)
                    prev_symbols, should_induce = self._predecessors(
                        triples, is_induced
                    )
                    if high - low > 1:
                        should_induce &= (prev_symbols < low) | (prev_symbols >= high)
                    self._push_predecessors(
                        triples, prev_symbols, np.flatnonzero(should_induce)
                    )
                    yield triples, is_induced

    def _predecessors(
        self, triples: np.ndarray, is_induced: np.ndarray | bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol preceding each suffix and a mask of the predecessors that this pass induces."""
        symbols, positions, _ = triples
        prev_symbols = self.level.text[positions - 1]
        return prev_symbols, (
            (prev_symbols - symbols) * self.direction + is_induced > 0
        ) & (positions > 0)

    def _turned_seeds(self, bucket: int) -> Iterator[np.ndarray]:
        """Yield a bucket's seeds in scan order. This reverses the push order, so each LCP shifts by one entry."""
        carry = 0
        for triples in self.seeds.drain(bucket, newest_first=True):
            triples[2], carry = _lag(triples[2], carry), triples[2, -1]
            yield triples

    def _one_symbol(self, bucket: int) -> SuffixBlocks:
        """Stream a single-symbol bucket. Its suffixes are already sorted, so it can be any size."""
        for triples in self.queue.drain(bucket):
            yield triples, np.ones(triples.shape[1], bool)
        for triples in self._turned_seeds(bucket):
            yield triples, np.zeros(triples.shape[1], bool)

    def _many_symbols(self, bucket: int) -> SuffixBlocks:
        """Sort a bucket of rare symbols in memory, including the chains of suffixes induced within the bucket."""
        low, high = self.level.bounds[bucket : bucket + 2]
        queued = np.concatenate([_EMPTY_TRIPLES, *self.queue.drain(bucket)], axis=1)
        triples = np.concatenate([queued, *self._turned_seeds(bucket)], axis=1)
        if not triples.size:
            return
        start_symbol = low if self.direction == 1 else high - 1
        order = np.argsort(
            abs(triples[0] - start_symbol).astype(np.min_scalar_type(high - low)),
            kind="stable",
        )
        triples = triples.take(order, axis=1)
        is_induced = order < queued.shape[1]
        classes = np.cumsum(triples[2] == 0) if self.naming else np.arange(len(order))

        frontiers = [triples]
        parents = [np.arange(len(order))]
        frontier_start = 0
        while frontiers[-1].size:
            prev_symbols, should_induce = self._predecessors(
                frontiers[-1], is_induced if len(frontiers) == 1 else True
            )
            in_bucket = np.flatnonzero(
                should_induce & (prev_symbols >= low) & (prev_symbols < high)
            )
            parents.append(frontier_start + in_bucket)
            frontier_start += len(prev_symbols)
            frontiers.append(
                self.level.tuples(frontiers[-1][1, in_bucket] - 1, _UNKNOWN)
            )
        triples = np.concatenate(frontiers, axis=1)
        parent = np.concatenate(parents)

        # Sort order within a symbol: queued suffixes, then chained suffixes ordered by parent, then seeds.
        size = len(parent)
        secondary_key = np.full(size, size + 1)
        secondary_key[: len(classes)] = np.where(
            is_induced, classes, classes + size + 2
        )
        sort_key = abs(triples[0] - start_symbol) * (2 * size + 3) + secondary_key
        for _ in range((len(frontiers) - 2).bit_length()):
            order = np.argsort(sort_key, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(run_start_mask(sort_key[order]))
            sort_key = rank * (size + 1) + rank[parent]
            parent = parent[parent]
        order = np.argsort(sort_key, kind="stable")
        triples = triples.take(order, axis=1)
        if self.naming:
            triples[2] = ~run_start_mask(sort_key[order])
        yield triples, secondary_key[order] <= size + 1

    def _mend_seams(self, triples: np.ndarray, is_induced: np.ndarray) -> None:
        """Fix LCP values in place at symbol boundaries and between adjacent suffixes from different sources."""
        symbols, positions, lcp = triples
        last_symbol, last_position, last_induced = self.last
        lcp[is_induced != _lag(is_induced, last_induced)] = _UNKNOWN
        lcp[symbols != _lag(symbols, last_symbol)] = 0
        unknown_indices = np.flatnonzero(lcp == _UNKNOWN)
        if len(unknown_indices):
            neighbours = np.where(
                unknown_indices > 0, positions[unknown_indices - 1], last_position
            )
            lcp[unknown_indices] = (
                0
                if self.naming
                else self.level.compare(positions[unknown_indices], neighbours, 0)
            )
        self.last = symbols[-1], positions[-1], is_induced[-1]

    def _push_predecessors(
        self, triples: np.ndarray, prev_symbols: np.ndarray, sources: np.ndarray
    ) -> None:
        """Enqueue the suffixes that start one position before those indexed by `sources`.

        The LCP of two such suffixes with the same first symbol is 1 + the LCP of their sources,
        which is the minimum LCP scanned between the two sources.
        """
        _, positions, lcp = triples
        if len(sources):
            sources = sources[np.argsort(prev_symbols[sources], kind="stable")]
            symbols = prev_symbols[sources]
            run_starts = np.flatnonzero(run_start_mask(symbols))
            range_starts = _lag(sources, 0) + 1
            range_starts[run_starts] = 0
            induced_lcp = _range_min(lcp, range_starts, sources)
            prev_blocks_min = np.searchsorted(
                self.last_at_most, self.since[symbols[run_starts]]
            )
            induced_lcp[run_starts] = np.minimum(
                induced_lcp[run_starts], prev_blocks_min
            )
            self.since[symbols[run_starts]] = (
                self.n_scanned
                + sources[np.append(run_starts[1:], len(sources)) - 1]
                + 1
            )
            induced_lcp = (
                induced_lcp
                if self.naming
                else np.minimum(induced_lcp + 1, self.level.cap)
            )
            self.queue.push(np.stack([symbols, positions[sources] - 1, induced_lcp]))
        np.maximum.at(
            self.last_at_most, lcp, np.arange(self.n_scanned, self.n_scanned + len(lcp))
        )
        np.maximum.accumulate(self.last_at_most, out=self.last_at_most)
        self.n_scanned += len(lcp)


def _lag(values: np.ndarray, fill_value: int) -> np.ndarray:
    lagged = np.empty_like(values)
    lagged[0], lagged[1:] = fill_value, values[:-1]
    return lagged


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of `values` over each inclusive [start, end] range, using a sparse table."""
    powers = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.empty((powers.max() + 1, len(values)), np.uint16)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << power - 1
        np.minimum(
            table[power - 1, :-half], table[power - 1, half:], out=table[power, :-half]
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << powers)),
    ).astype(np.int64)
