"""Data cleaning: cast numeric columns to double and impute missing values with the median or mode."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdfast.functions.literals import create_literal_df, sql_name
from holdfast.functions.numbers import cast_to_double
from holdfast.operators.profiling import ColumnStats, profile
from holdfast.schema import FEATURES, NUMERIC_FEATURES, get_extra_columns
from holdfast.storage import Folder

_IMPUTATION_REPORT_SCHEMA = "column_name string, n_rows bigint, n_missing bigint, fill_number double, fill_text string"


@dataclass(frozen=True)
class CleaningResult:
    """A cleaned customer table and statistics for the cleaned columns."""

    customers: DataFrame
    facts: dict[str, ColumnStats]

    @classmethod
    def load(cls, folder: Folder) -> CleaningResult:
        stats = {
            name: ColumnStats(**fields)
            for name, fields in folder.read_json("fills.json").items()
        }
        return cls((folder / "customers").read_table(), stats)

    def save(self, folder: Folder) -> None:
        """Write the `customers` table, and save each column's fill value and missing count to `fills.json`."""
        (folder / "customers").write_table(self.customers)
        folder.write_json(
            "fills.json", {name: asdict(stats) for name, stats in self.facts.items()}
        )

    def fill_report(self) -> DataFrame:
        """Return the missing count and imputed value for each column."""
        rows = []
        for name, stats in self.facts.items():
            fill_values = (
                (None, stats.fill)
                if isinstance(stats.fill, str)
                else (stats.fill, None)
            )
            rows.append((name, stats.n_rows, stats.n_missing, *fill_values))
        return create_literal_df(
            self.customers.sparkSession, rows, _IMPUTATION_REPORT_SCHEMA
        )


def clean(
    customers_df: DataFrame, columns: Sequence[str] | None = None
) -> CleaningResult:
    """Cast and impute `columns`, which default to the features, churn and any extra columns.

    IDs, contact details and staff notes are excluded because imputing them would be meaningless.
    """
    if columns is None:
        columns = [*FEATURES, "churn", *get_extra_columns(customers_df.columns)]
    customers_df = cast_columns(customers_df, columns)
    stats = profile(customers_df, columns)
    imputed_columns = {
        name: F.coalesce(sql_name(name), F.lit(stats[name].fill)) for name in columns
    }
    return CleaningResult(customers_df.withColumns(imputed_columns), stats)


def cast_columns(customers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of `columns` to double if it is numeric, or to string otherwise."""
    numeric_columns = get_numeric_columns(customers_df, columns)
    dtypes = dict(customers_df.dtypes)
    other_columns = [
        name
        for name in columns
        if name not in numeric_columns and dtypes[name] != "string"
    ]
    string_casts = {
        name: F.col(sql_name(name)).cast("string") for name in other_columns
    }
    return cast_to_double(
        customers_df.withColumns(string_casts) if string_casts else customers_df,
        numeric_columns,
    )


def get_numeric_columns(customers_df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of `columns` that are numeric features or have a numeric type."""
    schema = customers_df.schema
    return [
        name
        for name in columns
        if name in NUMERIC_FEATURES or isinstance(schema[name].dataType, NumericType)
    ]
