"""Upsert incoming records into the stored customer table.

Each stored row tracks its source delivery and follows the same precedence rule as incoming records.
This makes the merge idempotent and independent of how deliveries are batched or ordered.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_name
from holdfast.functions.numbers import cast_to_double
from holdfast.schema import RECORD_COLUMNS, RECORD_KEY

# Total charges is excluded because the stored table keeps it as a string until cleaning.
_NUMERIC_COLUMNS = ("senior_citizen", "tenure", "monthly_charges")
_LINEAGE_COLUMNS = ("change", *RECORD_KEY)


class MergePrecedence(Enum):
    """The rule for choosing among a customer's records. Records that predate all deliveries have a null source name."""

    FIRST = "first"
    NEWEST = "newest"

    def best(self, record_column: str) -> Column:
        """Return an aggregate that selects the highest-precedence struct in `record_column`."""
        return (F.min_by if self is MergePrecedence.FIRST else F.max_by)(
            record_column, self._order(record_column)
        )

    def beats(self, record_column: str, other_column: str) -> Column:
        sort_key = self._order(record_column)
        other_sort_key = self._order(other_column)
        return (
            sort_key < other_sort_key
            if self is MergePrecedence.FIRST
            else sort_key > other_sort_key
        )

    def _order(self, record_column: str) -> Column:
        line_no = F.col(record_column)["line_no"]
        line_order = (
            line_no if self is MergePrecedence.FIRST else F.bitwise_not(line_no)
        )
        return F.struct(
            F.col(record_column)["source_name"].alias("delivery"),
            line_order.alias("line"),
        )


def prepare_merge_target(target_df: DataFrame) -> DataFrame:
    """Conform the stored table to the merge schema, which includes each row's `change` and source delivery.

    `change` is "kept", "updated" or "inserted", relative to the table before any delivery was merged.
    """
    defaults = dict.fromkeys(
        (*RECORD_COLUMNS, "source_name"), F.lit(None).cast("string")
    )
    defaults |= {"change": F.lit("kept"), "line_no": F.lit(None).cast("long")}
    columns = target_df.columns
    target_df = target_df.withColumns(
        {name: value for name, value in defaults.items() if name not in columns}
    )
    ordered_columns = [
        *RECORD_COLUMNS,
        *_LINEAGE_COLUMNS,
        *_passthrough_columns(columns),
    ]
    return cast_to_double(target_df, _NUMERIC_COLUMNS).select(
        *map(sql_name, ordered_columns)
    )


def get_merge_columns(columns: list[str]) -> list[str]:
    """Return the target columns `compute_upserts` needs: the ID, lineage, and columns not supplied by any feed."""
    return ["customer_id", *_LINEAGE_COLUMNS, *_passthrough_columns(columns)]


def compute_upserts(
    target_df: DataFrame, records_df: DataFrame, precedence: MergePrecedence
) -> DataFrame:
    """Return the rows to upsert into a table from `prepare_merge_target`. Records with a null ID are ignored.

    An update overwrites the entire customer record. Passthrough columns keep their existing values.
    """
    incoming_df = records_df.dropna(subset="customer_id")
    incoming_df = incoming_df.select(
        "customer_id", F.struct(*RECORD_KEY, *RECORD_COLUMNS[1:]).alias("record")
    )
    deduplicated_df = incoming_df.groupBy("customer_id").agg(
        precedence.best("record").alias("record")
    )
    passthrough_columns = _passthrough_columns(target_df.columns)
    existing_df = target_df.select(
        "customer_id",
        F.struct(*_LINEAGE_COLUMNS, *map(sql_name, passthrough_columns)).alias("known"),
    )
    changes_df = deduplicated_df.join(existing_df, "customer_id", "left").filter(
        F.isnull("known") | precedence.beats("record", "known")
    )
    upserts_df = changes_df.select(
        "customer_id",
        *(f"record.{name}" for name in RECORD_COLUMNS[1:]),
        F.when(F.col("known.change") != "inserted", "updated")
        .otherwise("inserted")
        .alias("change"),
        *(f"record.{name}" for name in RECORD_KEY),
        *(f"known.{sql_name(name)}" for name in passthrough_columns),
    )
    return cast_to_double(upserts_df, _NUMERIC_COLUMNS)


def _passthrough_columns(columns: list[str]) -> list[str]:
    return [
        name for name in columns if name not in (*RECORD_COLUMNS, *_LINEAGE_COLUMNS)
    ]
