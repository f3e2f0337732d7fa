"""Jobs that build the warning report and its summaries from the current risk scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import risk_level
from holdfast.operators import estimates, report, summaries
from holdfast.plans.inputs import load_graded_scores, load_policies
from holdfast.settings import RiskThresholds
from holdfast.sources.tables import read_table, spread
from holdfast.storage import Folder


def build_full_report(
    spark: SparkSession,
    data_dir: str,
    limits: RiskThresholds,
    report_time: datetime,
    grading: str = "probability",
) -> DataFrame:
    """Build the warning report with all columns, in rank order. Details are joined first so only one sort is needed."""
    customers = _load_customers(spark, data_dir)
    scores = spread(load_graded_scores(spark, data_dir, limits), "customer_id")
    graded_scores = report.apply_grading_method(scores, customers, grading, limits)
    report_df = report.build_warning_report(
        graded_scores, customers, load_policies(spark, data_dir), report_time
    )
    return report.with_risk_rank(report_df).select(
        "customer_id", "rank_no", *report_df.columns[1:]
    )


def warning_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: RiskThresholds = RiskThresholds(),
    grading: str = "probability",
) -> DataFrame:
    """Rank all scored customers, adding risk level, strategy and churn reason. Writes `report`, with contact details."""
    # The output table need not be ordered, so sort only the narrow scores DataFrame.
    ranked_scores = spread(
        report.with_risk_rank(load_graded_scores(spark, data_dir, limits, grading)),
        "customer_id",
    )
    report_df = report.build_warning_report(
        ranked_scores,
        _load_customers(spark, data_dir),
        load_policies(spark, data_dir),
        datetime.now(),
    )
    return (
        (Folder.output(spark, out_dir, "report") / "report")
        .write_table(report_df)
        .select(
            "customer_id",
            "rank_no",
            "churn_proba",
            "risk_level",
            "risk_label",
            "strategy",
            "tenure",
            "monthly_charges",
            "contract",
            "churn_reason",
        )
    )


def top_risk_customers(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    limits: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Return the customers most likely to churn."""
    top_df = report.get_top_risk_customers(
        read_table(spark, data_dir, "risk_scores"), count, limits
    )
    return top_df.select("customer_id", "rank_no", "churn_proba", "risk_level")


def approx_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's percentile rank by risk, for campaigns that target the top N percent."""
    return estimates.with_top_share(read_table(spark, data_dir, "risk_scores"))


def composite_risk(
    spark: SparkSession, data_dir: str, limits: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Assign risk levels using churn probability weighted by monthly spend and recorded churn reasons."""
    scored_customers = read_table(spark, data_dir, "risk_scores").join(
        _load_customers(spark, data_dir), "customer_id", "left"
    )
    level_col = risk_level("composite_score", limits).alias("risk_level")
    return report.with_composite_score(scored_customers).select(
        "customer_id", "spend_weight", "reason_weight", "composite_score", level_col
    )


def composite_level_shift(
    spark: SparkSession, data_dir: str, limits: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Count the customers whose risk level would change under composite grading."""
    graded_scores = spread(load_graded_scores(spark, data_dir, limits), "customer_id")
    return summaries.composite_shift(
        graded_scores, _load_customers(spark, data_dir), limits
    )


def risk_summary(
    spark: SparkSession, data_dir: str, limits: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Compute the customer count, share and mean churn probability per risk level and overall."""
    return summaries.level_summary(load_graded_scores(spark, data_dir, limits))


def risk_histogram(
    spark: SparkSession, data_dir: str, limits: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Compute a histogram of churn probabilities for each risk level."""
    return summaries.level_histograms(load_graded_scores(spark, data_dir, limits))


def risk_by_segment(
    spark: SparkSession, data_dir: str, limits: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Compare predicted risk with actual churn by contract, internet service, payment method and gender."""
    return summaries.by_segment(
        load_graded_scores(spark, data_dir, limits), _load_customers(spark, data_dir)
    )


def revenue_at_risk_by_region(
    spark: SparkSession, data_dir: str, limits: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Aggregate high-risk customer counts and expected monthly revenue loss by city and province."""
    return summaries.revenue_by_region(
        load_graded_scores(spark, data_dir, limits), _load_customers(spark, data_dir)
    )


def reason_frequency(
    spark: SparkSession, data_dir: str, limits: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Count the report's most frequent churn reasons in each risk level."""
    graded_scores = spread(load_graded_scores(spark, data_dir, limits), "customer_id")
    return summaries.reason_frequency(graded_scores, _load_customers(spark, data_dir))


def city_call_lists(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    limits: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """List the highest-risk contactable customers in each city, with masked phone numbers."""
    return summaries.call_lists(
        load_graded_scores(spark, data_dir, limits),
        _load_customers(spark, data_dir),
        count,
    )


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")
