"""List, compare and backtest the exports of previous runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.labels import churn_label
from holdfast.functions.numbers import safe_divide
from holdfast.functions.risk import parse_risk_level
from holdfast.settings import RISK_LEVELS
from holdfast.sources.exports import FULL_LIST, newest_names

_TIMESTAMPED_FILE_PATTERN = r"(?s)\A(.*)_((?!0000)[0-9]{8}_[0-9]{6})\.csv\z"


def build_export_inventory(exports_df: DataFrame) -> DataFrame:
    """Return each file's export kind, timestamp and counts, and whether it is the latest of its kind."""
    files_df = exports_df.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
    )
    kind, timestamp = (
        F.regexp_extract("file_name", _TIMESTAMPED_FILE_PATTERN, group)
        for group in (1, 2)
    )
    iso_timestamp = F.regexp_replace(
        timestamp, "(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    exported_at = F.col("exported_at")
    latest_exported_at = F.max(exported_at).over(Window.partitionBy("export_kind"))
    return (
        files_df.withColumn("exported_at", iso_timestamp.try_cast("timestamp_ntz"))
        .withColumn("export_kind", F.when(exported_at.isNotNull(), kind))
        .withColumn(
            "is_newest", F.coalesce(exported_at == latest_exported_at, F.lit(False))
        )
        .select(
            "file_name",
            "export_kind",
            "exported_at",
            "n_rows",
            "n_customers",
            "is_newest",
        )
    )


def compare_latest_lists(exports_df: DataFrame) -> DataFrame:
    """Compare each customer's rank and risk level across the two latest full-list exports."""
    new_name, old_name = (*newest_names(exports_df, FULL_LIST, 2), None, None)[:2]

    def get_top_ranked_entry(file_name: str | None) -> Column:
        return F.min(
            F.when(
                F.col("file_name") == file_name,
                F.struct("rank_no", _exported_risk_level().alias("level")),
            )
        )

    customers_df = (
        exports_df.filter(
            F.col("file_name").isin(new_name, old_name)
            & F.col("customer_id").isNotNull()
        )
        .groupBy("customer_id")
        .agg(
            get_top_ranked_entry(old_name).alias("old"),
            get_top_ranked_entry(new_name).alias("new"),
        )
    )
    old_level_position, new_level_position = (
        F.array_position(F.lit(list(RISK_LEVELS)), F.col(level))
        for level in ("old.level", "new.level")
    )
    movement = (
        F.when(F.isnull("old"), "new")
        .when(F.isnull("new"), "gone")
        .when(new_level_position < old_level_position, "up")
        .when(new_level_position > old_level_position, "down")
        .otherwise("same")
    )
    return customers_df.withColumn("movement", movement).selectExpr(
        "customer_id",
        "old.rank_no AS old_rank",
        "old.level AS old_level",
        "new.rank_no AS new_rank",
        "new.level AS new_level",
        "movement",
    )


def backtest(exports_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Compute actual churn per full-list export and risk level, and each level's share of that export's churn."""
    predictions_df = (
        exports_df.filter(FULL_LIST.matches("file_name"))
        .groupBy("file_name", "customer_id")
        .agg(F.min_by(_exported_risk_level(), "rank_no").alias("risk_level"))
    )
    level_counts_df = (
        predictions_df.join(
            customers_df.select("customer_id", churn_label()), "customer_id"
        )
        .groupBy("file_name", "risk_level")
        .agg(F.count("*").alias("n_customers"), F.sum("label").alias("n_churned"))
    )
    total_churned = F.sum("n_churned").over(Window.partitionBy("file_name"))
    return level_counts_df.withColumns(
        {
            "churn_rate": safe_divide("n_churned", "n_customers"),
            "caught_share": safe_divide("n_churned", total_churned),
        }
    )


def _exported_risk_level() -> Column:
    return parse_risk_level(F.col("risk_label"))
