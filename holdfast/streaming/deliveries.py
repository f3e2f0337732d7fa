"""Streaming ingestion of CSV files and feed records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.operators.records import first_per_customer
from holdfast.schema import RECORD_COLUMNS
from holdfast.session import checkpoint
from holdfast.settings import StreamSettings
from holdfast.sources.deliveries import Deliveries, list_folder
from holdfast.sources.files import LISTING_SCHEMA
from holdfast.storage import Folder
from holdfast.streaming.runner import RunningStream, start_upsert_stream, start
from holdfast.streaming.tables import AppendTable, KeyedTable

_RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_COLUMNS)
FEED_SCHEMA = (
    f"source_name string, line_no bigint, received_at timestamp_ntz, {_RECORD_SCHEMA}"
)
FILE_SCHEMA = "file_path string, received_at timestamp_ntz, file_bytes binary"

_RAW_SCHEMA = f"file_path string, source_name string, record_no bigint, {_RECORD_SCHEMA}, extra_fields map<string,string>"
_AUDIT_SCHEMA = (
    "file_path string, status string, encoding string, n_records bigint, n_columns int"
)


def upsert_first_records(
    records: DataFrame, out_dir: Folder, settings: StreamSettings = StreamSettings()
) -> RunningStream:
    """Upsert each customer's first record in delivery order; a late-arriving record may replace it."""
    return start_upsert_stream(
        first_per_customer(records), ["customer_id"], out_dir / "customers", settings
    )


def ingest_file_stream(
    files: DataFrame, out_dir: Folder, settings: StreamSettings = StreamSettings()
) -> RunningStream:
    """Parse a stream of (file_path, file_bytes) rows and append the records to the raw table."""
    sink = _RawTableSink(out_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(Deliveries.from_table(batch_df), batch_id)

    return RunningStream(
        sink.records, (start(files, write_batch, sink.records.folder, settings),)
    )


def watch_folder(
    landing_dir: Folder, out_dir: Folder, settings: StreamSettings = StreamSettings()
) -> RunningStream:
    """Poll `landing_dir` for new CSV files and append their records to the raw table.

    Producers must move files in only once fully written. Every file gets an audit status, regardless of name,
    size or age. Spark's file source can't guarantee that, so a rate stream only triggers the polling. Each
    trigger registers new files in the `claims` table, in batches, and loads each batch under its batch ID.
    That table is compacted, so a trigger reads few of its directories however long the watcher has run.
    """
    if not landing_dir.exists():
        raise FileNotFoundError(f"there is no folder {landing_dir.path}")
    sink = _RawTableSink(out_dir)
    claims = KeyedTable(
        out_dir / "claims",
        StructType.fromDDL(LISTING_SCHEMA),
        ["file_path"],
        settings.compact_every,
    )
    if sink.audit.n_batches() > claims.n_batches():
        raise ValueError(
            f"{out_dir.path} holds batches that this watcher has no claims for; choose another folder"
        )

    def load_pending_batches() -> None:
        for batch_id in range(sink.audit.n_batches(), claims.n_batches()):
            sink.append(
                Deliveries.from_listing(claims.changes.read_batch(batch_id)), batch_id
            )

    def poll_new_files(*_: object) -> None:
        load_pending_batches()
        new_files = list_folder(landing_dir).join(
            claims.read(["file_path"]), "file_path", "left_anti"
        )
        if n_batches := math.ceil(new_files.count() / settings.files_per_batch):
            new_files = checkpoint(new_files)
            for bucket in range(n_batches):
                batch_df = new_files.filter(
                    F.pmod(F.xxhash64("file_path"), F.lit(n_batches)) == bucket
                )
                claims.append(batch_df, claims.n_batches())
                load_pending_batches()

    rate_stream = landing_dir.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return RunningStream(
        sink.records,
        (
            start(
                rate_stream,
                poll_new_files,
                Folder.fresh(landing_dir.spark, "clock"),
                settings,
            ),
        ),
    )


class _RawTableSink:
    """Sink that writes parsed records to `records` and per-file status, including skip reasons, to `files`."""

    def __init__(self, out_dir: Folder) -> None:
        self.records = AppendTable(out_dir / "records", StructType.fromDDL(_RAW_SCHEMA))
        self.audit = AppendTable(out_dir / "files", StructType.fromDDL(_AUDIT_SCHEMA))

    def append(self, deliveries: Deliveries, batch_id: int) -> None:
        parsed_files = deliveries.parse()
        self.records.write(
            parsed_files.records().select(self.records.schema.names), batch_id
        )
        self.audit.write(parsed_files.audit(), batch_id)
