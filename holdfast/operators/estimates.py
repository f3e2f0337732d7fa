"""Approximate aggregates from fixed-size sketches, for when an exact result isn't worth the sort or shuffle."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.literals import collection_literal
from holdfast.functions.numbers import cast_to_double
from holdfast.schema import RECORD_KEY, SCALED_FEATURES

# A distribution is summarized by the midpoint quantiles of this many equal-frequency bins, with a rank
# error of 1 / _ACCURACY. Any fraction derived from them has an error of at most 1/2000 + 1/5000 = 0.0007.
_N_QUANTILES = 1000
_QUANTILES = [(index + 0.5) / _N_QUANTILES for index in range(_N_QUANTILES)]
_ACCURACY = 5000

# A sketch of 2**14 hashes gives distinct counts with a standard error of 0.8%, and is exact below that size.
_SKETCH_BITS = 14


def approx_medians(
    records_df: DataFrame, columns: Sequence[str] = SCALED_FEATURES
) -> DataFrame:
    """Return exact counts and an approximate median (rank error 0.0002) per numeric column of incoming records."""
    numeric_df = cast_to_double(
        records_df.select(*RECORD_KEY, *columns), columns
    ).distinct()
    stack_args = ", ".join(
        f"'{name}', count({name}), count_if({name} IS NULL), percentile_approx({name}, 0.5, {_ACCURACY})"
        for name in columns
    )
    return numeric_df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, n_present, n_missing, median_estimate)"
    )


def approx_auc(scored_df: DataFrame) -> DataFrame:
    """Estimate each model's AUC to within 0.0014 without sorting all scores.

    The estimate is the exact AUC between the score quantiles of churned and retained customers.
    Unlike fixed-width bins, quantiles adapt to ties and narrow score ranges.
    """
    quantiles = F.percentile_approx(
        "churn_proba", collection_literal(_QUANTILES, "array<double>"), _ACCURACY
    )
    label_quantiles_df = scored_df.groupBy("model_name", "label").agg(
        F.count("*").alias("n_label"), quantiles.alias("scores")
    )
    score_counts_df = (
        label_quantiles_df.select("*", F.explode("scores").alias("score"))
        .repartition("model_name")
        .groupBy("model_name", "score")
        .agg(
            F.expr("count_if(label = 1) AS n_left"),
            F.expr("count_if(label = 0) AS n_stayed"),
            F.expr("max(label * n_label) AS all_left"),
            F.expr("max((1 - label) * n_label) AS all_stayed"),
        )
        .withColumn(
            "n_above",
            F.sum("n_left").over(
                Window.partitionBy("model_name").orderBy(F.desc("score"))
            ),
        )
    )
    return score_counts_df.groupBy("model_name").agg(
        F.max("all_left").alias("n_churned"),
        F.max("all_stayed").alias("n_stayed"),
        F.expr(
            "try_divide(sum(n_stayed * (n_above - n_left / 2)), sum(n_left) * sum(n_stayed)) AS auc_estimate"
        ),
    )


def approx_customers_by_day(records_df: DataFrame) -> DataFrame:
    """Return the row count and approximate daily and cumulative distinct customers per received date.

    A theta sketch union keeps the smallest hashes, so the estimates are unaffected by duplicates
    or row order. The window processes only one sketch per calendar day.
    """
    # Hash first so that an empty ID is counted; the sketch ignores empty strings.
    customer_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    daily_df = records_df.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(customer_hash, _SKETCH_BITS).alias("sketch"),
    )
    cumulative_window = Window.orderBy("received_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_df.select(
        "received_date",
        "n_rows",
        F.theta_sketch_estimate(F.theta_union("sketch", "sketch", _SKETCH_BITS)).alias(
            "day_customers"
        ),
        F.theta_sketch_estimate(
            F.theta_union_agg("sketch", _SKETCH_BITS).over(cumulative_window)
        ).alias("total_customers"),
    )


def with_top_share(scored_df: DataFrame) -> DataFrame:
    """Add `top_share`, the fraction of customers with a higher `churn_proba` (within 0.0007), without a shuffle."""
    quantiles = scored_df.approxQuantile("churn_proba", _QUANTILES, 1 / _ACCURACY) or [
        0.0
    ]
    edges = [-math.inf, *sorted(set(quantiles))]
    bucket_shares = [
        1 - bisect_right(quantiles, edge) / len(quantiles) for edge in edges
    ]
    bucketizer = Bucketizer(
        splits=[*edges, math.inf], inputCol="churn_proba", outputCol="top_share"
    )
    top_share = F.get(
        collection_literal(bucket_shares, "array<double>"),
        F.col("top_share").cast("int"),
    )
    return bucketizer.transform(scored_df).withColumn("top_share", top_share)
