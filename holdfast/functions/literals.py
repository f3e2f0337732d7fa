"""Helpers for embedding small Python values in queries as literals.

Per-feature expressions are built as SQL strings because each Column API call is a round trip
to the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Return a SQL string literal. `$` is also escaped to prevent Spark's `${...}` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_string_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(sql_text, values))})"


def sql_double(value: float) -> str:
    return f"double('{float(value)!r}')"


def collection_literal(value: Sequence | dict, data_type: str) -> Column:
    """Build an array or map of any size that the optimizer constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of fitted values or fixed keys, embedded in the query plan so Spark knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
