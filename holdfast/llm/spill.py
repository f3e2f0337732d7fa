"""Task-local buffers that spill to the executor's disk when they exceed their memory budget.

Spill files are anonymous and are deleted when the task ends; a retried task creates its own.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from holdfast.llm.arrays import run_start_mask


def spill_file() -> BinaryIO:
    """Create an anonymous temporary file, in Spark's local directory if available."""
    local_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return tempfile.TemporaryFile(dir=local_dir if os.path.isdir(local_dir) else None)


def allocate_zeros(size: int, dtype: type, capacity: int) -> np.ndarray:
    """Allocate a zero-filled array, backed by a memory-mapped file if `size` exceeds `capacity` elements."""
    if size <= capacity:
        return np.zeros(size, dtype)
    with spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=size))


def memory_map(file: BinaryIO, dtype: type) -> np.ndarray:
    """Flush `file` and memory-map its contents as a read-only array."""
    file.flush()
    return np.asarray(np.memmap(file, dtype, "r"))


class SpillablePriorityQueue:
    """A bucketed priority queue of non-negative integer triples that spills to disk above about `capacity` entries.

    Triples are the columns of 3 x n arrays, and their first field is the priority. Bucket b covers
    priorities in `[bounds[b], bounds[b + 1])` and preserves insertion order.
    """

    def __init__(self, bounds: np.ndarray, capacity: int, block: int):
        self._bounds = bounds
        self._capacity = capacity
        self._block = block
        self._held: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._extents: dict[int, deque[tuple[int, np.dtype]]] = defaultdict(deque)
        self._n_held = 0
        self._file: BinaryIO | None = None

    def close(self) -> None:
        if self._file:
            self._file.close()

    def push(self, triples: np.ndarray) -> None:
        """Add triples, which must be sorted by priority in ascending or descending order."""
        buckets = np.searchsorted(self._bounds, triples[0], side="right") - 1
        run_starts = np.flatnonzero(run_start_mask(buckets))
        for bucket, (start, end) in zip(
            buckets[run_starts].tolist(), pairwise([*run_starts.tolist(), len(buckets)])
        ):
            self._held[bucket].append(triples[:, start:end].copy())
        self._n_held += len(buckets)
        if self._n_held > self._capacity:
            self._spill()

    def drain(self, bucket: int, newest_first: bool = False) -> Iterator[np.ndarray]:
        """Remove and yield a bucket's triples in blocks, including any pushed during iteration."""
        while self._held[bucket] or self._extents[bucket]:
            chunks, size = [], 0
            while size < self._block and (self._held[bucket] or self._extents[bucket]):
                chunks.append(
                    self._newest(bucket)[:, ::-1]
                    if newest_first
                    else self._oldest(bucket)
                )
                size += chunks[-1].shape[1]
            yield np.concatenate(chunks, axis=1)

    def _oldest(self, bucket: int) -> np.ndarray:
        extents = self._extents[bucket]
        return (
            self._read(*extents.popleft())
            if extents
            else self._release(self._held[bucket].popleft())
        )

    def _newest(self, bucket: int) -> np.ndarray:
        buffered = self._held[bucket]
        return (
            self._release(buffered.pop())
            if buffered
            else self._read(*self._extents[bucket].pop())
        )

    def _release(self, triples: np.ndarray) -> np.ndarray:
        self._n_held -= triples.shape[1]
        return triples

    def _read(self, offset: int, extent_dtype: np.dtype) -> np.ndarray:
        extent = np.frombuffer(
            os.pread(self._file.fileno(), extent_dtype.itemsize, offset), extent_dtype
        )
        return np.concatenate(
            [extent[field] for field in extent_dtype.names], dtype=np.int64
        )

    def _write(self, triples: np.ndarray) -> tuple[int, np.dtype]:
        """Append triples to the spill file, downcasting each field to the smallest dtype that fits."""
        offset = self._file.tell()
        fields = [field.astype(np.min_scalar_type(field.max())) for field in triples]
        self._file.writelines(fields)
        return offset, np.dtype([("", field.dtype, field.shape) for field in fields])

    def _spill(self) -> None:
        self._file = self._file or spill_file()
        for bucket, buffered in self._held.items():
            if buffered:
                triples = np.concatenate(buffered, axis=1)
                buffered.clear()
                for start in range(0, triples.shape[1], self._block):
                    self._extents[bucket].append(
                        self._write(triples[:, start : start + self._block])
                    )
        self._file.flush()
        self._n_held = 0
