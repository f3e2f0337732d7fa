"""Shared Spark helpers for the corpus operators: running NumPy code on text columns and handling skewed keys."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from holdfast.llm.arrays import run_start_mask
from holdfast.session import checkpoint
from holdfast.storage import Folder

CHUNK_BYTES = 1 << 20
BLOOM_FILTER_BITS = 1 << 26

_CODE_ARCHIVE_NAME = "holdfast-corpus-code.zip"
_N_SALTS = 64


def distribute_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_CODE_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    staging_dir = Folder.fresh(spark, "code")
    staging_dir.write_file(_CODE_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile((staging_dir / _CODE_ARCHIVE_NAME).qualified())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Inputs of at least 8 MB per core are not shuffled.

    Uses the input size rather than the split count, because a file with a single row group has only one non-empty split.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return (
        df.repartition(n_cores)
        if 2 * CHUNK_BYTES < size_bytes < n_cores * (8 << 20)
        else df
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and have Spark delete its upstream shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = conf.get(conf_key)
    conf.set(conf_key, "true")
    try:
        # A DataFrame reads this setting when it is created.
        df = df.select("*")
    finally:
        conf.set(conf_key, original_value)
    return checkpoint(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE from coalescing small but costly partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by a column of consecutive ids, assigned to partitions round-robin. Hashing so few keys would cause skew."""
    return df.repartitionById(get_shuffle_partitions(df), id_col).groupBy(id_col)


def alias_passthrough_columns(
    df: DataFrame, input_cols: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Give all columns except `input_cols` temporary aliases to avoid collisions with intermediate columns."""
    return df.toDF(*_passthrough_aliases(df, input_cols))


def restore_passthrough_columns(
    result_df: DataFrame,
    source_df: DataFrame,
    added_cols: Sequence[str],
    input_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Undo `alias_passthrough_columns(source_df)` in `result_df`. `added_cols` come last and replace same-named columns."""
    alias_pairs = zip(_passthrough_aliases(source_df, input_cols), source_df.columns)
    return result_df.select(
        *(
            F.col(alias).alias(name)
            for alias, name in alias_pairs
            if name.lower() not in added_cols
        ),
        *added_cols,
    )


def _passthrough_aliases(df: DataFrame, input_cols: Sequence[str]) -> list[str]:
    return [
        name if name in input_cols else f"_aside{i}"
        for i, name in enumerate(df.columns)
    ]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `chunk_bytes` bytes of `text`. A longer text is never split."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"].cast(pa.large_binary()))
            .fill_null(0)
            .to_numpy()
            + 1
        )
        chunk_starts = np.flatnonzero(
            run_start_mask((np.cumsum(lengths) - lengths) // chunk_bytes)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow would otherwise retain each worker's peak allocation.
        pa.default_memory_pool().release_unused()


def with_text_annotations(
    docs_df: DataFrame,
    annotate: Callable[[pa.Array], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` to `docs_df` by applying `annotate` to each chunk of the `text` column."""
    distribute_package(docs_df.sparkSession)
    input_df = repartition_if_small(alias_passthrough_columns(docs_df))
    added_schema = StructType.fromDDL(schema)
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in added_schema}

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, chunk_bytes):
            columns = annotate(chunk["text"])
            for name, arrow_type in arrow_types.items():
                chunk = chunk.append_column(name, pa.array(columns[name], arrow_type))
            yield chunk

    return restore_passthrough_columns(
        input_df.mapInArrow(
            annotate_batches, StructType(input_df.schema.fields + added_schema.fields)
        ),
        docs_df,
        added_schema.names,
    )


def join_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    salt_by: Sequence[str],
    having: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add aggregates over `keys` to each row, like a window function, without requiring a group to fit in one task.

    Uses a salted join in which each group's aggregate is replicated only for the salts present in that group.
    A hot key is joined across many tasks, which Spark may split further, while small groups cost nothing extra.
    Groups that fail `having` and rows with a null key are unmatched in the join.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_by), F.lit(_N_SALTS)).cast("int")
    )
    agg_df = salted_df.groupBy(*keys).agg(
        F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_N_SALTS - 1)),
        lambda salt: F.getbit("_salts", salt) == 1,
    )
    if having is not None:
        agg_df = agg_df.where(having)
    agg_df = agg_df.select(*keys, F.explode(used_salts).alias("_salt"), *aggregates)
    return salted_df.join(agg_df, [*keys, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    n_bits: int = BLOOM_FILTER_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `keys` may be in `lookup_df` and rows whose keys definitely are not.

    Only the first part has to be shuffled for a join. The filter is a bitmap of the lookup keys' hashes, so its
    broadcast has at most `n_bits` / 64 rows. The false positive rate grows with the number of keys.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(n_bits))
    word_index = F.shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("_bits")
    bloom_df = F.broadcast(lookup_df.groupBy(word_index.alias("_word")).agg(bitmask))
    might_contain = (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1)
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
