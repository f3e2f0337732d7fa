"""File listing and byte-range reads on executors, using Arrow filesystems.

Spark's built-in readers silently skip empty files and names that start with `_` or `.`.
Arrow supports local and mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "file_path string, location string, file_size long, modified_at long"

_LOOK_AHEAD_BYTES = 1 << 16


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow filesystem and path."""
    uri = (
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
        if ":/" in location
        else location
    )
    return fs.FileSystem.from_uri(uri)


def open_file(location: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(location)
    return file_system.open_input_file(path)


def list_files(locations: DataFrame) -> DataFrame:
    """Recursively list each `location` as `LISTING_SCHEMA` rows. For a directory, `file_path` is relative to it."""
    return locations.mapInArrow(_list_file_batches, LISTING_SCHEMA)


def read_line_chunks(listing: DataFrame, chunk_bytes: int) -> DataFrame:
    """Read the listed files in parallel as line-aligned (file_path, chunk_no, is_whole, data) chunks.

    Chunk n holds the lines that start in the file's n-th `chunk_bytes` range. Empty chunks after the first are omitted.
    """
    last_chunk_no = F.greatest(F.ceil(F.col("file_size") / chunk_bytes) - 1, F.lit(0))
    ranges = listing.select(
        "*", F.explode(F.sequence(F.lit(0), last_chunk_no)).alias("chunk_no")
    )
    # The rows are small but I/O-heavy, so set an explicit partition count to prevent AQE coalescing.
    n_partitions = int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file_size = row["file_size"]
            range_start = row["chunk_no"] * chunk_bytes
            range_end = min(range_start + chunk_bytes, file_size)
            with open_file(row["location"]) as file:
                line_start = _find_line_start(file, range_start, range_end)
                if line_start < range_end or not range_start:
                    data = file.read_at(
                        _find_line_start(file, range_end, file_size) - line_start,
                        line_start,
                    )
                    chunk = {
                        "file_path": row["file_path"],
                        "chunk_no": row["chunk_no"],
                        "is_whole": len(data) == file_size,
                    }
                    yield pa.RecordBatch.from_pylist([chunk | {"data": data}])

    schema = "file_path string, chunk_no long, is_whole boolean, data binary"
    return ranges.repartition(n_partitions, "file_path", "chunk_no").mapInArrow(
        read_chunks, schema
    )


def _list_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for location in (
        location for batch in batches for location in batch["location"].to_pylist()
    ):
        file_system, path = resolve_filesystem(location)
        entries = [file_system.get_file_info(path)]
        if entries[0].type == fs.FileType.Directory:
            entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        entries = [entry for entry in entries if entry.is_file]
        for start in range(0, len(entries), 10_000):
            rows = []
            for entry in entries[start : start + 10_000]:
                relative_path = entry.path[len(path) :].lstrip("/")
                file_location = (
                    f"{location.rstrip('/')}/{relative_path}"
                    if relative_path
                    else location
                )
                rows.append(
                    (
                        relative_path or file_location,
                        file_location,
                        entry.size,
                        entry.mtime_ns or 0,
                    )
                )
            yield pa.record_batch(
                list(zip(*rows)),
                names=["file_path", "location", "file_size", "modified_at"],
            )


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after `offset`, or `limit` if there is none before it."""
    while 0 < offset < limit:
        buffer = file.read_at(min(_LOOK_AHEAD_BYTES, limit - offset), offset - 1)
        if not buffer:
            raise OSError("a file has shrunk since it was listed")
        if (newline_index := buffer.find(b"\n")) >= 0:
            return offset + newline_index
        offset += len(buffer)
    return offset
