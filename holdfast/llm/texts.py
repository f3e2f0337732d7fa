"""Store a batch of texts in a single UTF-8 byte buffer for vectorized word and line splitting."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    get_string_buffers,
    build_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
    find_true_runs,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Spans:
    """Byte ranges in `data`, such as words or lines. Spans `offsets[i]:offsets[i + 1]` belong to text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        return lengths_to_segment_ids(self.counts)

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash of each selected span, reading eight bytes at a time."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts
        n_chunks = (lengths + 7) >> 3
        byte_offsets = concat_ranges(0, n_chunks) << 3
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[
            np.repeat(starts, n_chunks) + byte_offsets
        ]
        remaining_bytes = np.repeat(lengths, n_chunks) - byte_offsets
        chunks &= _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
        return segment_sums(
            splitmix64(chunks ^ splitmix64(remaining_bytes)),
            lengths_to_offsets(n_chunks),
            np.uint64,
        )

    def to_arrow(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return spans_and_gaps.take(np.arange(0, len(boundaries) - 1, 2))


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated texts, each terminated by a newline so that no word or line crosses a text boundary."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from an Arrow column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        empty = pa.scalar(b"", column.type)
        newline = pa.scalar(b"\n", column.type)
        data, offsets = get_string_buffers(
            pc.binary_join_element_wise(column, empty, newline)
        )
        return cls(data.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(self.raw.lower(), self.offsets)

    def mask(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in the given `byte_class`."""
        return np.frombuffer(self.raw.translate(table), bool)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self, table: bytes) -> Spans:
        """Return the maximal runs of bytes in the given `byte_class`."""
        return self.spans(*find_true_runs(self.mask(table)))

    def lines(self) -> Spans:
        """Return the span of each line, excluding its trailing newline."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.spans(np.append(0, ends + 1)[:-1], ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        padded = np.frombuffer(self.raw + bytes(8), np.uint8)
        return Spans(padded, starts, ends, np.searchsorted(starts, self.offsets))

    def span_column(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted spans to a `SPANS_TYPE` column, with byte offsets relative to the start of each text."""
        rows = self.row_at(starts)
        base = self.offsets[rows]
        return build_list_array(
            rows,
            pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"]),
            len(self),
        )
