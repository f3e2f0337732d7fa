"""Compute exact medians, modes and null counts, sharing each scan across columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_double, sql_name
from holdfast.session import run_in_parallel

# The first pass of the median search uses log-scale bins, this many per factor of e.
# Later passes split the bin containing the median into equal-width sub-bins.
_BINS_PER_MAGNITUDE = 256
_SUBBINS_PER_BIN = 16_384


@dataclass(frozen=True)
class ColumnStats:
    """Column statistics used for cleaning. `fill` is the median (numeric) or mode (string)."""

    n_rows: int = 0
    n_missing: int = 0
    fill: float | str | None = None
    n_distinct: int = 0


def profile(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnStats]:
    """Compute statistics for `columns`, which must be strings or doubles."""
    dtypes = dict(df.dtypes)
    string_columns = [name for name in columns if dtypes[name] == "string"]
    numeric_columns = [name for name in columns if dtypes[name] != "string"]
    string_stats, numeric_stats = run_in_parallel(
        df.sparkSession,
        lambda: (
            profile_string_columns(value_counts(df, string_columns), string_columns)
            if string_columns
            else {}
        ),
        lambda: profile_numeric_columns(df, numeric_columns),
    )
    stats = string_stats | numeric_stats
    return {name: stats[name] for name in columns}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (feature, category, n_customers) for each distinct value of the string columns, including null."""
    unpivoted_df = df.unpivot(
        [], [sql_name(name) for name in columns], "feature", "category"
    )
    return unpivoted_df.groupBy("feature", "category").agg(
        F.count("*").alias("n_customers")
    )


def profile_string_columns(
    counts_df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute statistics from the output of `value_counts`. Ties for the mode resolve to the smallest value."""
    summary_df = counts_df.groupBy("feature").agg(
        F.sum("n_customers"),
        F.expr("sum(if(category IS NULL, n_customers, 0))"),
        F.expr(
            "min_by(category, struct(-n_customers, category)) FILTER (WHERE category IS NOT NULL)"
        ),
        F.count("category"),
    )
    stats = {name: ColumnStats(*fields) for name, *fields in summary_df.collect()}
    return {name: stats.get(name, ColumnStats()) for name in columns}


def profile_numeric_columns(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute statistics for double columns, including exact medians.

    Spark's built-in `median` holds all distinct values of a column in one task. Instead, build a
    bounded histogram and repeatedly refine the bin containing the middle values until they are
    isolated. Monetary amounts take two passes, regardless of row count.
    """
    stats = dict.fromkeys(columns, ColumnStats())
    bin_exprs = {name: _log_scale_bins(sql_name(name)) for name in columns}
    while bin_exprs:
        median_bins = _find_median_bins(df, bin_exprs)
        bin_exprs = {}
        for name, (lower, upper) in median_bins.items():
            if lower.bin == upper.bin and lower.least != lower.greatest:
                bin_exprs[name] = _equal_width_bins(
                    sql_name(name), lower.least, lower.greatest
                )
            else:
                median = (
                    lower.greatest / 2 + upper.least / 2
                    if lower.bin != upper.bin
                    else lower.least
                )
                stats[name] = ColumnStats(
                    lower.n_rows, lower.n_rows - lower.n_present, median
                )
    return stats


def _log_scale_bins(value_sql: str) -> str:
    """Return SQL for order-preserving log-scale bins. No double has a logarithm below -745, and ln(0) is null."""
    return f"floor(sign({value_sql}) * coalesce(ln(abs({value_sql})) + 745, 0) * {_BINS_PER_MAGNITUDE})"


def _equal_width_bins(value_sql: str, min_value: float, max_value: float) -> str:
    """Return SQL for equal-width bins from `min_value` to `max_value`, plus underflow and overflow bins."""
    min_sql = sql_double(min_value)
    max_sql = sql_double(max_value)
    return f"""CASE WHEN {value_sql} < {min_sql} THEN -1 WHEN {value_sql} > {max_sql} THEN {_SUBBINS_PER_BIN + 1}
               ELSE floor(({value_sql} - {min_sql}) / ({max_sql} - {min_sql}) * {_SUBBINS_PER_BIN}) END"""


def _find_median_bins(
    df: DataFrame, bin_exprs: dict[str, str]
) -> dict[str, tuple[Row, Row]]:
    """Return the bins containing each column's lower and upper median, or the null bin for an all-null column."""
    columns = list(bin_exprs)
    stack_args = ", ".join(
        f"{index}, {sql_name(name)}, {bin_exprs[name]}"
        for index, name in enumerate(columns)
    )
    column_window = Window.partitionBy("column_no")
    median_bins_df = (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_no, value, bin)")
        .groupBy("column_no", "bin")
        .agg(
            F.count("*").alias("n_cells"),
            F.count("value").alias("n_values"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .select(
            "*",
            F.sum("n_values").over(column_window.orderBy("bin")).alias("last_rank"),
            F.sum("n_values").over(column_window).alias("n_present"),
            F.sum("n_cells").over(column_window).alias("n_rows"),
        )
        .filter(
            "last_rank >= (n_present + 1) div 2 AND last_rank - n_values <= n_present div 2"
        )
    )
    bins_by_column: dict[str, list[Row]] = {}
    for row in sorted(median_bins_df.collect(), key=lambda row: row.last_rank):
        bins_by_column.setdefault(columns[row.column_no], []).append(row)
    return {name: (bins[0], bins[-1]) for name, bins in bins_by_column.items()}
