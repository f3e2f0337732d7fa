"""Parquet tables with exactly-once writes for streams and recurring batch jobs.

Each batch is committed atomically as one directory, numbered from 0. On restart Spark replays the
last batch with the same ID, and an existing directory is left unchanged.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.literals import create_literal_df, sql_name
from holdfast.storage import Folder


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table partitioned by `batch_id`."""

    folder: Folder
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        batch_dir = self._batch_folder(batch_id)
        if batch_dir.exists():
            # A replayed batch must still be computed, or the stream's state wouldn't advance.
            df.write.format("noop").mode("append").save()
        else:
            batch_dir.create(lambda staging_dir: df.write.parquet(staging_dir.path))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write a new batch, using the next ID by default. If two jobs race for the same ID, one fails."""
        self._batch_folder(
            self.n_batches() if batch_id is None else batch_id
        ).write_table(df)

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_literal_df(self.folder.spark, [], self.schema)
        return self.folder.read_table(self.schema).drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._batch_folder(batch_id).read_table(self.schema)

    def has_batch(self, batch_id: int) -> bool:
        return self._batch_folder(batch_id).exists()

    def n_batches(self, at_least: int = 0) -> int:
        """Count the batches by exponential search, avoiding a directory listing that grows with the table."""
        bound = 1
        while self.has_batch(at_least + bound - 1):
            bound *= 2
        return bisect_left(
            range(at_least + bound - 1),
            True,
            at_least,
            key=lambda batch_id: not self.has_batch(batch_id),
        )

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"batch_id={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    A batch writes only its changed rows, so its cost doesn't grow with the table. A full snapshot is
    written every `compact_every` batches, which bounds how much a reader has to merge.
    Data older than the latest snapshot is no longer needed.
    """

    def __init__(
        self,
        table_dir: Folder,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int,
    ) -> None:
        self.keys = keys
        self.compact_every = compact_every
        self.changes = AppendTable(table_dir / "changes", schema)
        self.snapshots = AppendTable(table_dir / "snapshots", schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must have at most one row per key."""
        self.changes.write(df, batch_id)
        self._compact(batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Like `write`, but fail if the batch exists."""
        self.changes.append(df, batch_id)
        self._compact(batch_id)

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the latest row for each key, optionally selecting `columns`, which must include the keys."""
        columns = list(columns or self.changes.schema.names)
        base_df, *deltas = (
            layer.select(*map(sql_name, columns))
            for layer in self._layers() or [self.changes.read()]
        )
        if not deltas:
            return base_df
        changes_df = reduce(
            DataFrame.union,
            (df.withColumn("_layer", F.lit(index)) for index, df in enumerate(deltas)),
        )
        if len(deltas) > 1:
            latest_row = F.max_by(F.struct(*map(sql_name, columns)), "_layer").alias(
                "_newest"
            )
            deltas = [
                changes_df.groupBy(*self.keys).agg(latest_row).select("_newest.*")
            ]
        # Anti-join the large base against only the changed keys, which Spark broadcasts if there are few enough.
        changed_keys_df = changes_df.select(F.struct(*self.keys).alias("_key"))
        return base_df.join(
            changed_keys_df, F.struct(*self.keys) == F.col("_key"), "left_anti"
        ).union(deltas[0])

    def n_batches(self) -> int:
        return self.changes.n_batches(at_least=self._last_compacted() + 1)

    def _last_compacted(self) -> int:
        return max(
            (
                int(name.removeprefix("batch_id="))
                for name in self.snapshots.folder.names()
            ),
            default=-1,
        )

    def _layers(self) -> list[DataFrame]:
        """Return the latest snapshot, if any, followed by the change batches written after it."""
        snapshot_id = self._last_compacted()
        snapshot = [self.snapshots.read_batch(snapshot_id)] if snapshot_id >= 0 else []
        return [
            *snapshot,
            *map(
                self.changes.read_batch,
                range(snapshot_id + 1, self.changes.n_batches(snapshot_id + 1)),
            ),
        ]

    def _compact(self, batch_id: int) -> None:
        if (batch_id + 1) % self.compact_every == 0 and not self.snapshots.has_batch(
            batch_id
        ):
            self.snapshots.write(self.read(), batch_id)
