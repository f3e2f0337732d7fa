"""Write and read web archives packaged as ZIP files in the WACZ layout.

A package holds WARC files under `archive/`, stored without ZIP compression, and CDXJ indexes under
`indexes/`. It never has to be extracted: the central directory locates each WARC file, and the index
locates each record. The index is a DataFrame, so it can be filtered before any record is read.

Tasks open packages with Arrow's file systems, which support local and mounted paths, HDFS, S3 and GCS.
"""

from __future__ import annotations

import hashlib
import json
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from pathlib import PurePosixPath
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm import warc, zip_directory
from holdfast.llm.frames import (
    join_group_aggregates,
    restore_passthrough_columns,
    alias_passthrough_columns,
    distribute_package,
    get_shuffle_partitions,
)
from holdfast.llm.zip_directory import ArchiveError
from holdfast.sources.files import resolve_filesystem, open_file
from holdfast.storage import Folder

_MANIFEST_SCHEMA = "package string, n_records long"
_INDEX_SCHEMA = "package string, offset long, length long, url string, timestamp string, mime string, error string"
_RECORD_SCHEMA = (
    "package string, offset long, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, error string"
)
_WARC_NAME = "archive/data.warc.gz"
_INDEX_NAME = "indexes/index.cdxj"
_REQUEST_BYTES = 4 << 20
_MAX_GAP_BYTES = 1 << 16
_BATCH_ROWS = 4096


def mark_revisits(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Return `page_id`, `url` and `html`, with `refers_to` and `refers_to_url` set for duplicate payloads.

    Among pages with identical payloads of at least `min_payload_bytes`, the one with the largest id is the
    response and the others refer to it. Null html counts as an empty payload. Rows that tie for the largest
    id are all responses. A row with a null id refers to a duplicate with a non-null id, if one exists.
    """
    payload = F.coalesce("html", F.lit(""))
    df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    aggregates = {
        "response": F.max(F.struct("page_id", "url")),
        "n_pages": F.count("*"),
    }
    df = join_group_aggregates(
        df, ["digest"], aggregates, ["page_id", "url"], F.col("n_pages") > 1, "left"
    )
    is_revisit = (F.octet_length(payload) >= min_payload_bytes) & ~F.col(
        "page_id"
    ).eqNullSafe(F.col("response.page_id"))
    response = F.when(is_revisit, F.col("response"))
    return df.select(
        "page_id",
        "url",
        "html",
        response["page_id"].alias("refers_to"),
        response["url"].alias("refers_to_url"),
    )


def write_packages(
    pages: DataFrame,
    folder: Folder,
    min_payload_bytes: int = 0,
    package_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `pages`, as classified by `mark_revisits`, and return the package manifest.

    The manifest is also saved as `manifest` in `folder` once all tasks have succeeded. Each task attempt
    writes packages under unique names, so files orphaned by a lost executor are never listed. URLs are
    percent-encoded where a header requires it, and a missing URL becomes `about:blank`. Empty input
    produces no packages.
    """
    distribute_package(pages.sparkSession)
    directory, captured_at = (
        folder / "packages"
    ).qualified(), captured_at or datetime.now(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first_row in rows:
            package = f"{directory}/{uuid4().hex}.wacz"
            n_records = _write_package(
                package, chain([first_row], rows), package_bytes, captured_at
            )
            yield pa.record_batch({"package": [package], "n_records": [n_records]})

    return (folder / "manifest").write_table(
        mark_revisits(pages, min_payload_bytes).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    )


def list_packages(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the `.wacz` files under `path` in a `package` column, for archives without a manifest."""
    files = spark.read.load(
        Folder(spark, path).pattern,
        "binaryFile",
        pathGlobFilter="*.wacz",
        recursiveFileLookup=True,
    )
    return files.select(F.col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per record of each `package`: its byte `offset` and `length`, `url`, `timestamp` and `mime`.

    A corrupt package yields the rows read before the failure, followed by a row with `error` set.
    """
    distribute_package(packages.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for row in _rows(batches)
            for entry in _read_index_entries(row["package"])
        )
        while batch := list(islice(entries, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch, schema)

    paths = (
        packages.select("package")
        .dropna()
        .repartition(get_shuffle_partitions(packages), "package")
        .distinct()
    )
    return paths.mapInArrow(read_partition, _INDEX_SCHEMA)


def read_records(index: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Fetch the records referenced by `read_index` rows, using range reads.

    Each package is divided into splits of `split_bytes` that can go to different tasks, and nearby records
    are fetched in one request. An unreadable record has `error` set and a null payload; index errors
    are passed through. File system errors fail the task so that Spark retries it.
    """
    distribute_package(index.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (package, error), entries in groupby(
            _rows(batches), key=lambda row: (row["package"], row["error"])
        ):
            if error:
                yield pa.RecordBatch.from_pylist(list(entries), schema)
                continue
            with open_file(package) as file:
                for request in _coalesce_range_requests(entries):
                    yield pa.RecordBatch.from_pylist(
                        list(_fetch_records(file, request)), schema
                    )

    entries = index.select("package", "offset", "length", "error")
    entries = entries.repartition(
        get_shuffle_partitions(index), "package", F.floor(F.col("offset") / split_bytes)
    )
    return entries.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the payload of each revisit in the output of `read_records` from a record with the same digest.

    The payload stays null if `records` has no match. Other columns pass through. The plan scans
    `records` several times, so materialize it first if reading the packages is expensive.
    """
    input_cols = ("package", "offset", "record_type", "payload_digest", "payload")
    df = alias_passthrough_columns(records, input_cols)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = df.where(is_revisit).drop("payload")
    # Salt the join key to avoid skew when many pages share a payload. The payload is replicated once per salt.
    revisits = revisits.withColumn(
        "salt",
        F.pmod(F.xxhash64("package", "offset"), F.lit(get_shuffle_partitions(records))),
    )
    payloads = (
        df.select("payload_digest", "payload")
        .dropna()
        .dropDuplicates(["payload_digest"])
    )
    salted_payloads = (
        revisits.select("payload_digest", "salt")
        .distinct()
        .join(payloads, "payload_digest")
    )
    resolved = revisits.join(salted_payloads, ["payload_digest", "salt"], "left").drop(
        "salt"
    )
    return restore_passthrough_columns(
        df.where(~is_revisit).unionByName(resolved), records, [], input_cols
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_package(
    package: str, pages: Iterator[dict], package_bytes: int, captured_at: datetime
) -> int:
    """Write pages until the WARC file reaches `package_bytes` or the input ends, and return the record count."""
    file_system, path = resolve_filesystem(package)
    file_system.create_dir(str(PurePosixPath(path).parent))
    lines, offset, checksum = [], 0, hashlib.sha256()
    with file_system.open_output_stream(
        path, None, _REQUEST_BYTES
    ) as stream, zipfile.ZipFile(stream, "w") as archive:
        with archive.open(_WARC_NAME, "w", force_zip64=True) as member:
            for page in pages:
                record, entry = warc.format_record(page, captured_at)
                location = {
                    "offset": str(offset),
                    "length": str(len(record)),
                    "filename": _WARC_NAME.rpartition("/")[2],
                }
                lines.append(warc.format_index_line(entry | location, captured_at))
                checksum.update(record)
                offset += member.write(record)
                if offset >= package_bytes:
                    break
        index = "".join(sorted(lines)).encode()
        archive.writestr(_INDEX_NAME, index)
        resources = [
            {
                "name": PurePosixPath(name).name,
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": n_bytes,
            }
            for name, digest, n_bytes in (
                (_WARC_NAME, checksum, offset),
                (_INDEX_NAME, hashlib.sha256(index), len(index)),
            )
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(descriptor))
    return len(lines)


def _read_index_entries(package: str) -> Iterator[dict]:
    with open_file(package) as file:
        try:
            members = list(zip_directory.iter_members(file))
            warc_ranges = {
                PurePosixPath(member.name).name: (
                    member.data_offset(file),
                    member.stored_bytes,
                )
                for member in members
                if member.name.endswith((".warc", ".warc.gz"))
                and member.method == zip_directory.STORED
            }
            indexes = [
                member
                for member in members
                if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
            ]
            if not indexes:
                raise ArchiveError("the package has no CDXJ index")
            for member in indexes:
                blocks = member.blocks(file)
                for line in _iter_index_lines(
                    _gunzip(blocks) if member.name.endswith(".gz") else blocks
                ):
                    yield _resolve_package_offset(
                        warc.parse_index_line(line), warc_ranges
                    ) | {"package": package}
        except (ArchiveError, zlib.error) as error:
            yield {"package": package, "error": str(error)}


def _resolve_package_offset(
    entry: dict, warc_ranges: dict[str, tuple[int, int]]
) -> dict:
    name = entry["filename"].rpartition("/")[2]
    if name not in warc_ranges:
        raise ArchiveError(
            f"{name} is missing, or compressed so that it can't be read by range"
        )
    start, size = warc_ranges[name]
    if not 0 <= entry["offset"] <= entry["offset"] + entry["length"] <= size:
        raise ArchiveError(f"the index points outside {name}")
    return entry | {"offset": start + entry["offset"]}


def _gunzip(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress any number of concatenated gzip members, yielding blocks of bounded size."""
    inflater = None
    for block in blocks:
        while block:
            inflater = inflater or zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield inflater.decompress(block, _REQUEST_BYTES)
            block, inflater = (
                (inflater.unused_data, None)
                if inflater.eof
                else (inflater.unconsumed_tail, inflater)
            )
    if inflater:
        raise ArchiveError("a gzipped index is cut off")


def _iter_index_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the lines of an index, skipping blank and header lines."""
    remainder = b""
    for block in chain(blocks, [b"\n"]):
        *lines, remainder = (remainder + block).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )


def _coalesce_range_requests(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby entries so each group needs one range read. `entries` must be sorted by offset."""
    request: list[dict] = []
    for entry in entries:
        if request and (
            entry["offset"] - request[0]["offset"] > _REQUEST_BYTES
            or entry["offset"] - request[-1]["offset"] - request[-1]["length"]
            > _MAX_GAP_BYTES
        ):
            yield request
            request = []
        request.append(entry)
    yield request


def _fetch_records(file: pa.NativeFile, request: list[dict]) -> Iterator[dict]:
    start = request[0]["offset"]
    data = zip_directory.read_range(
        file, start, max(entry["offset"] + entry["length"] for entry in request) - start
    )
    for entry in request:
        pos = entry["offset"] - start
        try:
            yield entry | warc.parse_record(data[pos : pos + entry["length"]])
        except ArchiveError as error:
            yield entry | {"error": str(error)}
