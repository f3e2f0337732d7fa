"""Wu-Manber (1994) multi-pattern search, using words as symbols."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from holdfast.llm import arrays
from holdfast.llm.texts import Spans

_LANE_WORDS = 128
_COMPARE_BATCH_SIZE = 1 << 15


class WuManber:
    """Matcher for patterns of `length` words that start at the word indices `pattern_starts` in `source`.

    A cursor points to the last word of a candidate match. For the block of words ending there, the shift
    table gives how far the cursor can advance without missing a match. The block's pattern bucket is only
    checked when the shift is 0, and patterns with a matching prefix block are then compared byte by byte.
    Skipped words are never hashed. The scan is vectorized, with one cursor per fixed-size lane of the text.
    """

    def __init__(self, source: Spans, pattern_starts: np.ndarray, length: int):
        self._source = source
        self._firsts = pattern_starts
        self.length = length
        self._block = min(2, length)
        self._longest_shift = length - self._block + 1
        self._slot_bits = max(12, (16 * len(pattern_starts)).bit_length())
        self._shifts = np.full(
            1 << self._slot_bits, min(self._longest_shift, 255), np.uint8
        )
        for shift in reversed(range(min(self._longest_shift, 255))):
            self._shifts[
                self._slots(self._blocks(source, pattern_starts + length - 1 - shift))
            ] = shift
        keys = self._bucket_keys(source, pattern_starts)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def search(self, words: Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches within each text of `words`, in batches of (start word index, pattern index)."""
        starts = self._stops(words) - self.length + 1
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, side="right")]
        starts = starts[starts + self.length <= text_ends]
        keys = self._bucket_keys(words, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        offsets = arrays.lengths_to_offsets(
            np.searchsorted(self._keys, keys, side="right") - bucket_starts
        )
        for batch_start in range(0, offsets[-1], _COMPARE_BATCH_SIZE):
            pairs = np.arange(
                batch_start, min(batch_start + _COMPARE_BATCH_SIZE, offsets[-1])
            )
            idx = np.searchsorted(offsets, pairs, side="right") - 1
            yield self._confirm(
                words,
                starts[idx],
                self._bucketed[bucket_starts[idx] + pairs - offsets[idx]],
            )

    def _stops(self, words: Spans) -> np.ndarray:
        """Return the word indices where a cursor finds a shift of 0, which mark the ends of candidate matches."""
        cursors = np.arange(self.length - 1, len(words), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(self._blocks(words, cursors))]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends)

    def _confirm(
        self, words: Spans, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for offset in np.roll(np.arange(self.length), -self._block):
            is_match = _words_equal(
                words, starts + offset, self._source, self._firsts[pattern_ids] + offset
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _blocks(self, words: Spans, block_ends: np.ndarray) -> np.ndarray:
        hashes = words.hashes(block_ends)
        return (
            hashes
            if self._block == 1
            else hashes + arrays.splitmix64(words.hashes(block_ends - 1))
        )

    def _slots(self, block_hashes: np.ndarray) -> np.ndarray:
        return (block_hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)

    def _bucket_keys(self, words: Spans, starts: np.ndarray) -> np.ndarray:
        """Build sort keys: the suffix block's hash selects the bucket, and the prefix block's hash orders it."""
        suffix = self._blocks(words, starts + self.length - 1)
        prefix = self._blocks(words, starts + self._block - 1)
        return suffix << np.uint64(32) | prefix >> np.uint64(32)


def _words_equal(
    left: Spans, left_idx: np.ndarray, right: Spans, right_idx: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the word pairs that are byte-for-byte equal."""
    lengths = left.ends[left_idx] - left.starts[left_idx]
    same_length = lengths == right.ends[right_idx] - right.starts[right_idx]
    lengths = lengths * same_length
    left_bytes = left.data[arrays.concat_ranges(left.starts[left_idx], lengths)]
    right_bytes = right.data[arrays.concat_ranges(right.starts[right_idx], lengths)]
    return same_length & (
        arrays.segment_sums(
            left_bytes != right_bytes, arrays.lengths_to_offsets(lengths)
        )
        == 0
    )
