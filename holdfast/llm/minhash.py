"""Shingling, MinHash signatures, and an inverted-index similarity join within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np

from holdfast.llm import arrays
from holdfast.llm.texts import NOT_SPACE, TextBuffer

_PROBE_BATCH_SIZE = 12


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `percent` percent. The false negative rate is below `miss_rate` at that threshold, and much
    lower for more similar pairs. Shingles are stored as 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")
        if not self.min_matches:
            raise ValueError("too few coordinates for this similarity and miss rate")

    @cached_property
    def min_matches(self) -> int:
        """The highest threshold on matching coordinates that keeps false negatives within `miss_rate`."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            cumulative_prob <= self.miss_rate
            for cumulative_prob in accumulate(binomial_pmf)
        )

    def shingle_sets(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets."""
        words = texts.lower().words(NOT_SPACE)
        # Zero-pad each text so that one shorter than `shingle_words` still produces a single shingle.
        padded_offsets = arrays.lengths_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = arrays.rolling_hash(padded, self.shingle_words)[
            arrays.concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = arrays.lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct_mask = arrays.run_start_mask(
            shingles, arrays.lengths_to_segment_ids(counts)
        )
        return shingles[distinct_mask], arrays.lengths_to_offsets(
            arrays.segment_sums(distinct_mask, offsets)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the signature matrix, with one row per shingle set and one token per coordinate.

        Each token is the minimum hash, with the coordinate index stored in its low bits.
        """
        nonempty = np.flatnonzero(np.diff(offsets))
        tokens = np.zeros((self.coordinates, len(offsets) - 1), np.uint64)
        hashes = np.empty_like(shingles)
        for coordinate, multiplier in enumerate(
            arrays.splitmix64(np.arange(self.coordinates)) | np.uint64(1)
        ):
            tokens[coordinate, nonempty] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=hashes), offsets[nonempty]
            )
        bits = self.coordinates.bit_length()
        return np.ascontiguousarray(tokens.T).view(
            np.int64
        ) >> bits << bits | np.arange(self.coordinates)

    def similar(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the candidate sets whose exact Jaccard similarity to `query` meets the threshold."""
        sizes = np.array([len(candidate) for candidate in candidates], np.int64)
        n_shared = arrays.segment_sums(
            arrays.find(query, np.concatenate([query[:0], *candidates]))[0],
            arrays.lengths_to_offsets(sizes),
        )
        return 100 * n_shared >= self.percent * (len(query) + sizes - n_shared)

    def spanning_links(
        self,
        shingle_sets: list[np.ndarray],
        signatures: np.ndarray,
        component_ids: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield pairs of row indices that form a spanning forest of the similarity graph.

        Documents with the same value in `component_ids` are already connected and are never compared,
        so a group of near duplicates costs one comparison per member.
        """
        index = InvertedIndex(signatures)
        component_ids = component_ids.copy()
        for row in range(1, len(shingle_sets)):
            candidates = index.matches(
                row, self.min_matches, component_ids != component_ids[row]
            )
            # Verify the best candidate first: it usually matches, so the rest of its component can be skipped.
            for batch in (candidates[:1], candidates[1:]):
                if len(batch := batch[component_ids[batch] != component_ids[row]]):
                    for neighbor in batch[
                        self.similar(
                            shingle_sets[row], [shingle_sets[i] for i in batch]
                        )
                    ]:
                        if component_ids[neighbor] != component_ids[row]:
                            component_ids[component_ids == component_ids[row]] = (
                                component_ids[neighbor]
                            )
                            yield row, int(neighbor)


class InvertedIndex:
    """An index from each token to its sorted posting list of row indices (Li, Lu and Lu, 2008)."""

    def __init__(self, signatures: np.ndarray):
        self._n_rows, n_coordinates = signatures.shape
        order = np.argsort(signatures.ravel(), kind="stable")
        is_list_start = arrays.run_start_mask(signatures.ravel()[order])
        list_starts = np.flatnonzero(is_list_start)[np.cumsum(is_list_start) - 1]
        self._rows = order // n_coordinates
        self._postings = list_starts * self._n_rows + self._rows
        self._starts, self._n_earlier = np.empty((2, *signatures.shape), np.int64)
        self._starts.flat[order], self._n_earlier.flat[order] = (
            list_starts,
            np.arange(len(order)) - list_starts,
        )

    def matches(
        self, row: int, min_matches: int, eligible_mask: np.ndarray
    ) -> np.ndarray:
        """Return earlier eligible rows that share at least `min_matches` tokens with `row`, most matches first.

        A match must appear outside the `min_matches` - 1 longest posting lists, so only the shorter lists
        (the prefix) are merged. The long lists are probed by binary search, and candidates are pruned once
        they can no longer reach the threshold.
        """
        by_length = np.argsort(self._n_earlier[row])
        prefix, suffix = np.split(by_length, [len(by_length) - min_matches + 1])
        prefix_rows = self._rows[
            arrays.concat_ranges(
                self._starts[row, prefix], self._n_earlier[row, prefix]
            )
        ]
        collisions = np.bincount(prefix_rows, minlength=self._n_rows) * eligible_mask
        candidates = np.flatnonzero(collisions)
        counts = collisions[candidates]
        while len(suffix) and len(candidates):
            batch = suffix[:_PROBE_BATCH_SIZE]
            suffix = suffix[_PROBE_BATCH_SIZE:]
            counts += arrays.find(
                self._postings,
                self._starts[row, batch, None] * self._n_rows + candidates,
            )[0].sum(axis=0)
            can_reach_threshold = counts + len(suffix) >= min_matches
            candidates = candidates[can_reach_threshold]
            counts = counts[can_reach_threshold]
        return candidates[np.argsort(-counts, kind="stable")]
