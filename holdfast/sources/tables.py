"""Stored tables: one Parquet file or directory per table, named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition a scan to the default parallelism ahead of expensive per-row work.

    A scan with at least one partition per core is returned unchanged, so large inputs aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *partition_keys)
    )


def collect_small_table(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising `ValueError` if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows
