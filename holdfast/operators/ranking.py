"""Scalable row numbering and running totals.

A window would move the whole table, or its largest group, into a single task. Instead, rows are range-partitioned
into partitions of similar size, each partition is processed locally, and only the partition totals are combined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.literals import collection_literal, create_literal_df
from holdfast.session import checkpoint

# Use a plain window when the largest group is known to have at most this many rows.
WINDOW_ROWS = 200_000

# Broadcast offsets for up to this many (group, partition) pairs; above that, use a regular join.
MAX_BROADCAST_OFFSETS = 200_000

SortOrder = Sequence[Column | str]


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "rank_no"
) -> DataFrame:
    """Add consecutive row numbers starting at 1 and return the rows sorted. `order_by` must have no ties."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.count("*"), F.min("_serial")).collect()
    )
    # Per-partition offsets that convert `_serial` to a global rank. Empty partitions have no stats row.
    offsets, next_rank = [], 1
    for partition_id, n_rows, first_row_id in partition_stats:
        offsets += [None] * (partition_id - len(offsets)) + [next_rank - first_row_id]
        next_rank += n_rows
    rank = F.col("_serial") + F.get(
        collection_literal(offsets, "array<bigint>"), "_slice"
    )
    return partitioned_df.withColumn(output_col, rank).drop("_slice", "_serial")


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str = "rank_no",
    largest_group: int | None = None,
) -> DataFrame:
    """Add row numbers starting at 1 within each group. Pass the maximum group size as `largest_group` if known."""
    if largest_group is not None and largest_group <= WINDOW_ROWS:
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*group_cols).orderBy(*order_by))
            .cast("long"),
        )
    numbered_df = _range_partition_and_sort(df, [*group_cols, *order_by]).withColumn(
        output_col, F.col("_serial")
    )
    return _add_partition_offsets(
        numbered_df, group_cols, {output_col: F.lit(1)}
    ).select(*df.columns, output_col)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    sum_cols: dict[str, Column | str],
) -> DataFrame:
    """Add a running total `<name>` and a group total `<name>_total` for each integer expression in `sum_cols`.

    `group_cols` must be non-null, and `order_by` must have no ties within a group.
    """
    totals_df = _add_partition_offsets(
        _range_partition_and_sort(df, [*group_cols, *order_by], sum_cols),
        group_cols,
        sum_cols,
    )
    return totals_df.select(
        *df.columns, *sum_cols, *(f"{name}_total" for name in sum_cols)
    )


def _add_partition_offsets(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    sum_cols: dict[str, Column | str],
) -> DataFrame:
    """Convert running totals from per-partition to per-group. Broadcasting the offsets avoids shuffling the rows."""
    join_keys = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    partition_totals = partitioned_df.groupBy(*join_keys).agg(
        *(F.sum(value).alias(f"{name}_part") for name, value in sum_cols.items()),
        *(F.max_by(name, "_serial").alias(name) for name in sum_cols),
    )
    running_window = group_window.orderBy("_slice")
    offsets = partition_totals.select(
        *join_keys,
        *(
            (F.sum(f"{name}_part").over(running_window) - F.col(name)).alias(
                f"{name}_offset"
            )
            for name in sum_cols
        ),
        *(
            F.sum(f"{name}_part").over(group_window).alias(f"{name}_total")
            for name in sum_cols
        ),
    )
    if (
        len(offset_rows := offsets.limit(MAX_BROADCAST_OFFSETS + 1).collect())
        <= MAX_BROADCAST_OFFSETS
    ):
        offsets = F.broadcast(
            create_literal_df(partitioned_df.sparkSession, offset_rows, offsets.schema)
        )
    return partitioned_df.join(offsets, join_keys).withColumns(
        {name: F.col(name) + F.col(f"{name}_offset") for name in sum_cols}
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: SortOrder, sum_cols: dict[str, Column | str] | None = None
) -> DataFrame:
    """Range-partition and sort, adding the partition ID `_slice` and per-partition row IDs `_serial` and running sums.

    The result is checkpointed because range boundaries are sampled and could differ between evaluations.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    if sum_cols:
        sorted_df = (
            sorted_df.withColumn("_sums", _partition_running_sums(sum_cols))
            .select("*", "_sums.*")
            .drop("_sums")
        )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def _partition_running_sums(sum_cols: dict[str, Column | str]) -> Column:
    """Return a struct of per-partition running sums, avoiding the extra shuffle and sort of a window."""
    names = list(sum_cols)

    @F.arrow_udf(", ".join(f"{name} long" for name in names))
    def accumulate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_totals = np.zeros((len(names), 1), np.int64)
        for batch in batches:
            values = np.stack(
                [column.fill_null(0).to_numpy() for column in batch.flatten()]
            )
            yield pa.StructArray.from_arrays(
                list(running_totals + values.cumsum(axis=1)), names
            )
            running_totals += values.sum(axis=1, keepdims=True)

    return accumulate.asNondeterministic()(F.struct(*sum_cols.values()))
