"""Ordinal encoding for string columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.profiling import (
    ColumnStats,
    profile_string_columns,
    value_counts,
)
from holdfast.operators.ranking import with_group_row_number
from holdfast.session import checkpoint

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 64

# Limits skew in non-broadcast joins: each salted key gets at most about 1 / _JOIN_SALT_BUCKETS of the rows.
_JOIN_SALT_BUCKETS = 4096


def fit_category_codes(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, ColumnStats]]:
    """Return the code lookup table (feature, category, code, n_customers) and statistics for string columns.

    A value's code is its index among the column's distinct values in code point order.
    """
    counts_df = checkpoint(value_counts(df, columns))
    stats = profile_string_columns(counts_df, columns)
    max_cardinality = max(column_stats.n_distinct for column_stats in stats.values())
    ranked_df = with_group_row_number(
        counts_df.dropna(subset="category"),
        ["feature"],
        ["category"],
        largest_group=max_cardinality,
    )
    return (
        ranked_df.selectExpr(
            "feature", "category", "rank_no - 1 AS code", "n_customers"
        ),
        stats,
    )


def with_category_code(
    df: DataFrame,
    output_column: str,
    category: Column,
    codes_df: DataFrame,
    row_key: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add `output_column` with the code for `category` from one feature's lookup table, or null if unmatched.

    The table is broadcast if its measured size is within `broadcast_bytes`. Otherwise the join is salted:
    each category is replicated in proportion to its frequency, and rows are salted by a hash of `row_key`.
    """
    size_bytes, n_customers = codes_df.agg(
        F.sum(F.octet_length("category") + _BYTES_PER_ENTRY), F.sum("n_customers")
    ).first()
    lookup_columns = [
        F.col("category").alias("_category"),
        F.col("code").alias(output_column),
    ]
    keyed_df = df.withColumn("_category", category)
    if (size_bytes or 0) <= broadcast_bytes:
        return keyed_df.join(
            F.broadcast(codes_df.select(*lookup_columns)), "_category", "left"
        ).drop("_category")

    codes_df = codes_df.select(
        *lookup_columns,
        F.ceil(F.col("n_customers") / n_customers * _JOIN_SALT_BUCKETS).alias(
            "_repeats"
        ),
    )
    category_hash = F.xxhash64("_category").alias("_digest")
    # Safe to broadcast: fewer than _JOIN_SALT_BUCKETS categories can need more than one salt bucket.
    skewed_keys_df = (
        codes_df.filter("_repeats > 1")
        .groupBy(category_hash)
        .agg(F.max("_repeats").alias("_repeats"))
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.select("*", category_hash)
            .join(F.broadcast(skewed_keys_df), "_digest", "left")
            .fillna({"_repeats": 1})
        )

    lookup_df = with_salt_count(codes_df.drop("_repeats"))
    lookup_df = lookup_df.selectExpr(
        "*", "explode(sequence(0, _repeats - 1)) AS _salt"
    ).drop("_digest", "_repeats")
    salted_df = with_salt_count(keyed_df).withColumn(
        "_salt", F.pmod(F.xxhash64(*row_key), "_repeats")
    )
    return salted_df.join(lookup_df, ["_category", "_salt"], "left").drop(
        "_category", "_salt", "_digest", "_repeats"
    )
