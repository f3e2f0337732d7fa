"""Test helpers for loading expected results with DuckDB and Arrow and comparing them with Spark output."""

from __future__ import annotations

import codecs
import csv
import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.functions.literals import create_literal_df
from holdfast.plans import sql


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_files(target_dir: Path, files: dict[str, bytes]) -> str:
    target_dir.mkdir(parents=True, exist_ok=True)
    for name, data in files.items():
        (target_dir / name).parent.mkdir(exist_ok=True)
        (target_dir / name).write_bytes(data)
    return str(target_dir)


def write_tables(
    source_dir: str, target_dir: Path, tables: dict[str, list[dict]]
) -> str:
    """Write each table as four Parquet files with its schema from `source_dir`, and copy the risk policies."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(4):
            pq.write_table(
                pa.Table.from_pylist(rows[part::4], schema),
                target_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return write_files(
        target_dir,
        {
            "risk_policies.parquet": Path(
                source_dir, "risk_policies.parquet"
            ).read_bytes()
        },
    )


def read_export_rows(export_dir: Path) -> list[dict]:
    """Read a CSV export's rows in file order, asserting that every part file starts with a UTF-8 BOM."""
    rows = []
    for part in sorted(export_dir.glob("part-*.csv")):
        assert part.read_bytes().startswith(codecs.BOM_UTF8)
        with part.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str,
) -> dict:
    """Apply a column function to the values and return a dict mapping each input to its result."""
    df = create_literal_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(2)
    return dict(df.select("value", function(df.value)).collect())


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, statement_name: str
) -> None:
    """Assert that the column names, types and rows match the result of the named SQL statement."""
    expected = run_sql(data_dir, sql.render_statement(statement_name))
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(
        actual_df.collect(), [row.values() for row in expected.to_pylist()]
    )


def assert_rows(actual_df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the rows match the expected rows, comparing only the columns in `actual_df`."""
    columns = actual_df.columns
    assert_same_rows(
        actual_df.collect(), [[row[column] for column in columns] for row in expected]
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted
