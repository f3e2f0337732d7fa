"""Random train/validation/test splits and cross-validation folds.

Assignments use a seeded hash of the customer ID, so they are independent of the physical row layout
and deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.functions.literals import create_literal_df, sql_text
from holdfast.settings import TrainingSettings

SPLIT_NAMES = ("test", "val", "train")


def stratified_split(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> Column:
    """Return a `split_name` column for `labelled_df`, with exact split proportions within each label."""
    test_share = Fraction(settings.test_share)
    val_share = Fraction(settings.val_share)
    return _split_name(
        _stratified_split_index(
            labelled_df,
            [test_share, test_share + val_share],
            _customer_hash_sql("split", settings.seed),
        )
    )


def stratified_folds(labelled_df: DataFrame, n_folds: int, seed: int) -> Column:
    """Return a `fold_no` column for `labelled_df`. Within a label, fold sizes differ by at most one row."""
    quantiles = [Fraction(fold, n_folds) for fold in range(1, n_folds)]
    return _stratified_split_index(
        labelled_df, quantiles, _customer_hash_sql("folds", seed)
    ).alias("fold_no")


def hash_split(settings: TrainingSettings = TrainingSettings()) -> Column:
    """Derive `split_name` from the customer ID alone. Proportions are approximate, but assignments are stable."""
    normalised_hash = F.expr(_customer_hash_sql("split", settings.seed)) / 2.0**64 + 0.5
    thresholds = (settings.test_share, settings.test_share + settings.val_share)
    return _split_name(
        sum((normalised_hash >= threshold).cast("int") for threshold in thresholds)
    )


def part_sizes(split_df: DataFrame) -> DataFrame:
    """Count customers per `split_name` and label."""
    return split_df.groupBy("split_name", "label").agg(
        F.count("*").alias("n_customers")
    )


def compute_class_weights(labelled_df: DataFrame) -> DataFrame:
    """Return the customer count, share and balanced class weight for each label."""
    counts = labelled_df.selectExpr(
        "array(count_if(label = 0), count_if(label = 1)) AS sizes", "count(*) AS total"
    )
    return (
        counts.selectExpr("*", "posexplode(sizes) AS (label, n_customers)")
        .filter("n_customers > 0")
        .selectExpr(
            "label",
            "n_customers",
            "n_customers / total AS share",
            "total / (size(array_remove(sizes, 0)) * n_customers) AS class_weight",
        )
    )


def _customer_hash_sql(salt: str, seed: int) -> str:
    return f"xxhash64(customer_id, {sql_text(salt)}, {seed}L)"


def _split_name(split_index: Column) -> Column:
    return F.get(F.lit(list(SPLIT_NAMES)), split_index).alias("split_name")


def _stratified_split_index(
    labelled_df: DataFrame, quantiles: Sequence[Fraction], hash_sql: str
) -> Column:
    """Return the number of split boundaries at or before each customer, ordering by hash within each label.

    Avoids a full ranking by comparing each customer with the boundary row for each quantile.
    """
    boundary_checks = [
        f"""int(label = {boundary.label} AND ({hash_sql} > {boundary.lot}L
                OR {hash_sql} = {boundary.lot}L AND customer_id >= {sql_text(boundary.customer_id)}))"""
        for boundary in _find_split_boundaries(labelled_df, quantiles, hash_sql)
    ]
    return F.expr(" + ".join(["0", *boundary_checks]))


def _find_split_boundaries(
    labelled_df: DataFrame, quantiles: Sequence[Fraction], hash_sql: str
) -> list[Row]:
    """Return the first customer after each quantile, per label. Only buckets containing a boundary are sorted."""
    if not quantiles:
        return []
    # Hashes are uniform, so their leading bits divide n customers into about sqrt(n) buckets of sqrt(n) rows each.
    bucket_bits = labelled_df.count().bit_length() // 2 + 1
    hashed_df = labelled_df.selectExpr(
        "label",
        "customer_id",
        f"{hash_sql} AS lot",
        f"shiftright({hash_sql}, {64 - bucket_bits}) AS bucket",
    )
    label_window = Window.partitionBy("label")
    bucket_counts = hashed_df.groupBy("label", "bucket").count()
    bucket_counts = bucket_counts.select(
        "*",
        (F.sum("count").over(label_window.orderBy("bucket")) - F.col("count")).alias(
            "n_before"
        ),
        F.sum("count").over(label_window).alias("n_label"),
    )
    positions_sql = ", ".join(
        f"{_rounded_share_sql('n_label', quantile)} - n_before + 1"
        for quantile in quantiles
    )
    boundaries_df = bucket_counts.selectExpr(
        "label", "bucket", "count", f"explode(array({positions_sql})) AS place"
    )
    boundaries_df = boundaries_df.filter("place BETWEEN 1 AND count").drop("count")
    boundary_rows = boundaries_df.collect()

    bucket_window = Window.partitionBy("label", "bucket").orderBy("lot", "customer_id")
    return (
        hashed_df.filter(
            F.col("bucket").isin([boundary.bucket for boundary in boundary_rows])
        )
        .withColumn("place", F.row_number().over(bucket_window))
        .join(
            create_literal_df(
                labelled_df.sparkSession, boundary_rows, boundaries_df.schema
            ),
            boundaries_df.columns,
        )
        .collect()
    )


def _rounded_share_sql(total_col: str, share: Fraction) -> str:
    """Return SQL that rounds `total_col * share` to the nearest integer using integer arithmetic."""
    share = share.limit_denominator(100_000)
    return f"({total_col} * {share.numerator} + {share.denominator // 2}) div {share.denominator}"
