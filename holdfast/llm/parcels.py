"""Shuffle fixed-width records in compressed batches, with many records per Spark row.

With one row per record, billions of tiny records would take several times their raw size. A parcel is
a batch of all records from one source to one destination group, byte-transposed and compressed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from holdfast.llm.arrays import run_start_mask
from holdfast.llm.frames import group_round_robin

PARCEL_SCHEMA = "group int, lane long, n_records long, parcel binary"


@dataclass(frozen=True)
class ParcelShuffle:
    """Batched shuffle for records of `dtype`, whose `to` field selects one of `n_groups` destination groups.

    Each source emits at most `fan_out` parcels, which avoids tiny batches. With more groups than that, the
    shuffle is multi-stage: a parcel is first sent to a range of groups, where it is repartitioned together
    with the other parcels in its `lane`. A lane covers as many sources as there are ranges, so each
    repartitioning call holds about one source's worth of records.
    """

    dtype: np.dtype
    n_groups: int
    fan_out: int = 2048

    def pack(self, records: np.ndarray, source_id: int) -> pa.Table:
        return self._pack(records, source_id, self._spans()[0])

    def unpack(self, parcels: pa.Table) -> np.ndarray:
        codec = pa.Codec("zstd")
        record_size = self.dtype.itemsize
        byte_planes = [
            np.frombuffer(
                codec.decompress(parcel, n_records * record_size), np.uint8
            ).reshape(record_size, n_records)
            for n_records, parcel in zip(
                parcels["n_records"].to_pylist(), parcels["parcel"].to_pylist()
            )
        ]
        return np.frombuffer(
            np.hstack(byte_planes).T.tobytes() if byte_planes else b"", self.dtype
        )

    def deliver(self, parcels_df: DataFrame) -> GroupedData:
        """Shuffle packed rows and group them by the `to` field of their records."""
        for groups_per_key in self._spans()[1:]:
            parcels_df = self._split(parcels_df, groups_per_key)
        return group_round_robin(parcels_df, "group")

    def _split(self, parcels_df: DataFrame, groups_per_key: int) -> DataFrame:
        def repack(key: tuple, table: pa.Table) -> pa.Table:
            return self._pack(self.unpack(table), key[1].as_py(), groups_per_key)

        return parcels_df.groupBy("group", "lane").applyInArrow(repack, PARCEL_SCHEMA)

    def _branches(self) -> int:
        """Return the smallest branching factor that reaches every group in as few shuffles as `fan_out` allows."""
        n_shuffles = next(n for n in count(1) if self.fan_out**n >= self.n_groups)
        return next(n for n in count(1) if n**n_shuffles >= self.n_groups)

    def _spans(self) -> list[int]:
        """Return the number of destination groups per shuffle key at each stage."""
        spans, branching_factor = [1], self._branches()
        while spans[0] * branching_factor < self.n_groups:
            spans.insert(0, spans[0] * branching_factor)
        return spans

    def _pack(
        self, records: np.ndarray, source_id: int, groups_per_key: int
    ) -> pa.Table:
        groups = records["to"].astype(np.int64) // groups_per_key
        order = np.argsort(groups, kind="stable")
        groups = groups[order]
        record_bytes = (
            records.view(np.uint8).reshape(-1, self.dtype.itemsize).take(order, axis=0)
        )
        offsets = np.append(np.flatnonzero(run_start_mask(groups)), len(groups))
        codec = pa.Codec("zstd", 1)
        parcels = [
            codec.compress(record_bytes[start:end].T.tobytes(), asbytes=True)
            for start, end in pairwise(offsets)
        ]
        return pa.table(
            {
                "group": groups[offsets[:-1]].astype(np.int32),
                "lane": np.full(len(parcels), source_id // self._branches()),
                "n_records": np.diff(offsets),
                "parcel": pa.array(parcels, pa.binary()),
            }
        )
