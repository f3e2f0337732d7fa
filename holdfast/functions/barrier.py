"""Optimization barrier that isolates expensive column expressions from downstream operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.literals import sql_name


def with_optimization_barrier(df: DataFrame, *col_names: str) -> DataFrame:
    """Pass the given columns through a single-row generator, leaving their values unchanged.

    Otherwise Spark inlines their expressions into downstream filters, and whole-stage codegen fuses them
    with later operators into a method too large for the JVM to compile. Either doubles the cost of scoring.
    """
    passthrough_cols = [sql_name(name) for name in df.columns if name not in col_names]
    barrier_cols_sql = ", ".join(map(sql_name, col_names))
    return df.selectExpr(
        *passthrough_cols,
        f"inline(array(struct({barrier_cols_sql}))) AS ({barrier_cols_sql})",
    )
