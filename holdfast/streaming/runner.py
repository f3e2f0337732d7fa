"""Helpers for starting streaming queries. Each query checkpoints next to its tables and resumes from there on restart.

Late rows are never dropped. State therefore grows with the number of keys, and is stored in RocksDB
rather than on the executor heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.settings import StreamSettings
from holdfast.storage import Folder, escape_glob
from holdfast.streaming.tables import AppendTable, KeyedTable

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark ignores files more than a week older than the latest one, and a moved file keeps its timestamp.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class RunningStream:
    """Active streaming queries and their output table, which can be read while they run."""

    table: AppendTable | KeyedTable
    queries: tuple[StreamingQuery, ...]

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def read_stream(
    spark: SparkSession, path: str, schema: str, settings: StreamSettings
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    # The file source only accepts a single file if it is given as a glob pattern.
    source = (
        f"{escape_glob(path[:-1])}[{path[-1]}]"
        if Folder(spark, path).is_file()
        else escape_glob(path)
    )
    reader = spark.readStream.options(
        maxFilesPerTrigger=settings.files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # If the glob has escaped brackets, Spark reads each file several times unless the lookup is recursive.
    return reader.schema(schema).parquet(source, recursiveFileLookup=source != path)


def without_copies(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, assuming that rows with the same key are identical."""
    # Streaming deduplication shuffles all duplicates of a row to one task, so pre-deduplicate in each input task.
    is_duplicate = F.pandas_udf(
        lambda keys: keys.duplicated(), "boolean"
    ).asNondeterministic()
    return rows.where(~is_duplicate(key)).dropDuplicates([key])


def start(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: Folder,
    settings: StreamSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` on each micro-batch of `rows`, checkpointing under `output_dir`."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode(mode).foreachBatch(write_batch).trigger(**trigger)
    )
    # A query copies the session config when it starts. Don't override values set by the caller.
    conf = rows.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_CONFIG if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_STORE_CONFIG[key])
        return writer.start(checkpointLocation=(output_dir / "_checkpoint").path)
    finally:
        for key in unset_keys:
            conf.unset(key)


def start_upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], output_dir: Folder, settings: StreamSettings
) -> RunningStream:
    """Start a query that upserts a streaming aggregation into a keyed table in `output_dir`."""
    table = KeyedTable(output_dir, agg_df.schema, keys, settings.compact_every)
    return RunningStream(
        table, (start(agg_df, table.write, output_dir, settings, "update"),)
    )
