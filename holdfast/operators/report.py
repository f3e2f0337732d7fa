"""Build the churn warning report: scored customers with their risk level, rank and details.

Risk levels use the exact probability, while ranks use the four-decimal value shown in the report,
with ties broken by customer ID. Details are always joined on customer ID, never by row position.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import round_proba
from holdfast.functions.reasons import build_warning_reason
from holdfast.functions.risk import reason_weight, risk_level, spend_weight
from holdfast.operators.ranking import with_global_row_number
from holdfast.schema import OPTIONAL_HEADINGS, SCALED_FEATURES, SEGMENT_FEATURES
from holdfast.settings import (
    RiskThresholds,
    validate_count,
    validate_grading_method,
    validate_risk_level,
)
from holdfast.wording import Policies

DETAIL_COLUMNS = (*SCALED_FEATURES, *SEGMENT_FEATURES, *OPTIONAL_HEADINGS)


def with_risk_level(
    scores: DataFrame, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Add `risk_level` and round `churn_proba`, keeping the unrounded value as `exact_proba`."""
    return scores.withColumns(
        {
            "exact_proba": F.col("churn_proba"),
            "risk_level": risk_level(limits=thresholds),
            "churn_proba": round_proba("churn_proba"),
        }
    )


def rank_scores(
    scores: DataFrame, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Apply `with_risk_level` to all scores and add `rank_no` in descending order of risk."""
    return with_risk_rank(with_risk_level(scores, thresholds))


def with_risk_rank(graded_scores: DataFrame) -> DataFrame:
    """Add `rank_no` in descending order of risk and return the rows sorted by rank."""
    return with_global_row_number(graded_scores, _risk_sort_order())


def apply_grading_method(
    graded_scores: DataFrame,
    customers: DataFrame,
    grading: str,
    thresholds: RiskThresholds,
) -> DataFrame:
    """Set `risk_level` using the given grading method. Composite grading adds `composite_score`; ranks are unchanged."""
    if validate_grading_method(grading) == "probability":
        return graded_scores
    weighted_df = with_composite_score(
        with_customer_details(graded_scores, customers), "exact_proba"
    )
    regraded_df = weighted_df.withColumn(
        "risk_level", risk_level("composite_score", thresholds)
    )
    return regraded_df.select(*graded_scores.columns, "composite_score")


def get_top_risk_customers(
    scores: DataFrame, count: int, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Return the first `count` rows of `rank_scores` without a full sort."""
    top_df = (
        with_risk_level(scores, thresholds)
        .orderBy(*_risk_sort_order())
        .limit(validate_count(count))
    )
    return top_df.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(*_risk_sort_order())).cast("long")
    )


def get_top_risk_customers_by_level(
    graded_scores: DataFrame, levels: Sequence[str], count: int
) -> DataFrame:
    """Return the `count` highest-risk customers in each of `levels`, with their global ranks.

    Only customers who share a rounded probability with a selected customer are sorted; the rest are just
    counted. Four decimals allow 10,001 distinct probabilities, which bounds the window and broadcast sizes.
    """
    levels, count = [validate_risk_level(level) for level in levels], validate_count(
        count
    )
    proba_window = Window.orderBy(F.desc("churn_proba"))
    n_preceding_in_level = F.sum("count").over(
        proba_window.partitionBy("risk_level")
    ) - F.col("count")
    candidate_probas = (
        graded_scores.groupBy("churn_proba", "risk_level")
        .count()
        .withColumn(
            "is_needed",
            F.col("risk_level").isin(levels) & (n_preceding_in_level < count),
        )
        .groupBy("churn_proba")
        .agg(F.bool_or("is_needed").alias("is_needed"), F.sum("count").alias("count"))
        .withColumn(
            "n_unsorted", F.sum(F.expr("if(is_needed, 0, count)")).over(proba_window)
        )
        .filter("is_needed")
        .select("churn_proba", "n_unsorted")
    )
    ranked_df = with_global_row_number(
        graded_scores.join(F.broadcast(candidate_probas), "churn_proba"),
        _risk_sort_order(),
    )
    ranked_df = ranked_df.withColumn(
        "rank_no", F.col("rank_no") + F.col("n_unsorted")
    ).drop("n_unsorted")
    top_per_level = [
        ranked_df.filter(F.col("risk_level") == level).orderBy("rank_no").limit(count)
        for level in levels
    ]
    return reduce(DataFrame.union, top_per_level)


def with_customer_details(graded_scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each customer's `DETAIL_COLUMNS`, falling back to a rule-based churn reason if staff recorded none."""
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in OPTIONAL_HEADINGS
        if name not in customers.columns
    }
    details = customers.withColumns(missing_cols).select("customer_id", *DETAIL_COLUMNS)
    return with_churn_reason(graded_scores.join(details, "customer_id", "left"))


def with_churn_reason(df: DataFrame) -> DataFrame:
    """Fill in `churn_reason` for graded rows that already include `DETAIL_COLUMNS`."""
    return df.withColumn("churn_reason", build_warning_reason())


def build_warning_report(
    graded_scores: DataFrame,
    customers: DataFrame,
    policies: Policies,
    report_time: datetime,
) -> DataFrame:
    """Build the report rows, including `rank_no` and `composite_score` if present in the scores."""
    score_cols = [
        name
        for name in ("rank_no", "churn_proba", "composite_score")
        if name in graded_scores.columns
    ]
    return with_customer_details(graded_scores, customers).select(
        "customer_id",
        *score_cols,
        "risk_level",
        policies.label().alias("risk_label"),
        policies.strategy().alias("strategy"),
        report_time_column(report_time),
        *DETAIL_COLUMNS,
    )


def report_time_column(report_time: datetime) -> Column:
    return (
        F.lit(f"{report_time:%Y-%m-%d %H:%M:%S}")
        .cast("timestamp_ntz")
        .alias("report_time")
    )


def with_composite_score(df: DataFrame, proba_col: str = "churn_proba") -> DataFrame:
    """Weight the probability by monthly spend and churn reason when both are non-null."""
    charges = F.col("monthly_charges")
    reason = F.col("churn_reason")
    has_weight_inputs = charges.isNotNull() & reason.isNotNull()
    weighted_df = df.withColumns(
        {
            "spend_weight": F.when(has_weight_inputs, spend_weight(charges)).otherwise(
                1.0
            ),
            "reason_weight": F.when(has_weight_inputs, reason_weight(reason)).otherwise(
                1.0
            ),
        }
    )
    return weighted_df.withColumn(
        "composite_score",
        F.expr(f"least({proba_col} * spend_weight * reason_weight, 1D)"),
    )


def _risk_sort_order() -> list[Column | str]:
    return [F.desc("churn_proba"), "customer_id"]
