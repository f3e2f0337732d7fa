"""Batch scoring and feature attribution using a fixed rule or a saved model, without training."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.risk import propensity, risk_level
from holdfast.models.forest import with_forest_proba
from holdfast.operators import answering, attribution, report
from holdfast.operators.encoding import find_unseen_categories
from holdfast.plans.inputs import load_saved_model, load_policies, load_table_model
from holdfast.schema import RECORD_KEY
from holdfast.session import checkpoint, run_in_parallel
from holdfast.settings import RiskThresholds
from holdfast.sinks.versions import Versions
from holdfast.sources.tables import read_table, spread
from holdfast.storage import Folder


def rule_propensity(
    spark: SparkSession, data_dir: str, limits: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Compute each customer's rule-based propensity and risk level, for use before a model is trained."""
    scores = read_table(spark, data_dir, "subscribers").select(
        "customer_id", propensity().alias("propensity")
    )
    return scores.withColumn("risk_level", risk_level("propensity", limits))


def encode_with_saved_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode every feed record with the saved encoders and scaler."""
    encoder = load_saved_model(spark, data_dir, model_dir).encoder
    encoded = encoder.with_encoded(read_table(spark, data_dir, "feed_rows"))
    deduped = encoded.select(
        *RECORD_KEY, "customer_id", *(feature.encoded for feature in encoder.features)
    ).distinct()
    return deduped.select(
        *RECORD_KEY, "customer_id", encoder.as_array().alias("features")
    )


def score_with_saved_logistic(
    spark: SparkSession, data_dir: str, limits: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Score every feed record with the saved logistic regression model and assign a risk level."""
    scored = load_table_model(spark, data_dir).score(
        read_table(spark, data_dir, "feed_rows")
    )
    # Deduplicate after scoring, so only four columns are shuffled.
    deduped = scored.select(*RECORD_KEY, "customer_id", "churn_proba").distinct()
    return deduped.withColumn("risk_level", risk_level(limits=limits))


def rescore_with_saved_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    limits: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Score and rank all stored customers with the saved random forest and publish a new version of `scores`.

    The forest is loaded from the `forest_nodes` table, unless `model_dir` points to a model from a training job.
    """
    model = load_saved_model(spark, data_dir, model_dir)
    customers = spread(read_table(spark, data_dir, "subscribers"))
    if model_dir is None:
        encoded = model.encoder.with_encoded(customers)
        features = encoded.select(
            "customer_id", model.encoder.as_array().alias("features")
        )
        scored = with_forest_proba(
            features, read_table(spark, data_dir, "forest_nodes")
        )
    else:
        scored = model.score(customers)
    # Ranking samples its input before sorting, so checkpoint to avoid running inference twice.
    result = report.rank_scores(
        checkpoint(scored.select("customer_id", "churn_proba")), limits
    ).select(
        "customer_id",
        "rank_no",
        F.col("exact_proba").alias("churn_proba"),
        "risk_level",
        F.lit(
            attribution.format_top_features(model.importances, model.display_names)
        ).alias("top_risk_factors"),
    )
    return (
        Versions(Folder.output(spark, out_dir, "rescore") / "scores")
        .next()
        .write_table(result)
    )


def customer_warning_on_request(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    limits: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Return the churn probability, risk level, top factors and retention strategies for each request.

    Writes `rejected_requests` and `answers`, which also includes a rule-based plan and the report time.
    """
    model = load_saved_model(spark, data_dir, model_dir)
    output_path = Folder.output(spark, out_dir, "requests")
    requests = read_table(spark, data_dir, "score_requests").distinct()

    def write_answers() -> DataFrame:
        answers = answering.answers(
            requests, model, load_policies(spark, data_dir), limits
        )
        return (output_path / "answers").write_table(
            answers.select("*", report.report_time_column(datetime.now()))
        )

    answers, _ = run_in_parallel(
        spark,
        write_answers,
        lambda: (output_path / "rejected_requests").write_table(
            answering.get_rejected_requests(requests, model)
        ),
    )
    return answers.drop("descriptions", "analysis_text", "plan_text", "report_time")


def unseen_category_audit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find unseen categories in the requests, which the saved encoders silently encode as 0."""
    return find_unseen_categories(
        read_table(spark, data_dir, "score_requests"),
        load_saved_model(spark, data_dir, model_dir).encoder,
    )


def attribution_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five risk factors, based on feature importance and how atypical each value is."""
    model = load_table_model(spark, data_dir)
    encoded = model.encoder.with_encoded(read_table(spark, data_dir, "subscribers"))
    factors = attribution.with_top_factors(encoded, model.contributions_by_importance())
    exploded = attribution.explode_factors(factors, model.encoder)
    return exploded.select(
        "customer_id", "reason_no", "feature", "encoded_value", "contribution"
    )


def attribution_by_zeroing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five risk factors, based on the probability change when each feature is zeroed."""
    model = load_table_model(spark, data_dir)
    scored = model.score(read_table(spark, data_dir, "subscribers"))
    exploded = attribution.explode_factors(
        attribution.with_top_factors(scored, model.contributions()), model.encoder
    )
    return exploded.select(
        "customer_id", "reason_no", "feature", "contribution", "churn_proba"
    )


def attribution_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate descriptions and a summary sentence for each scored customer's top risk factors."""
    customers = spread(read_table(spark, data_dir, "subscribers"), "customer_id")
    scored = customers.join(read_table(spark, data_dir, "risk_scores"), "customer_id")
    return (
        load_table_model(spark, data_dir)
        .describe(scored)
        .select("customer_id", "descriptions", "analysis_text")
    )


def churn_drivers_by_level(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    limits: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Aggregate the saved model's feature contributions by risk level."""
    model = load_saved_model(spark, data_dir, model_dir)
    scored = model.score(read_table(spark, data_dir, "subscribers")).withColumn(
        "risk_level", risk_level(limits=limits)
    )
    return attribution.aggregate_drivers_by_level(
        scored, model.encoder, model.contributions()
    )
