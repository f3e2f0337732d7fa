"""Build responses to single-customer requests in batch or streaming mode. Each request is handled independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_name, sql_text
from holdfast.functions.risk import risk_level
from holdfast.models.scorer import Scorer
from holdfast.operators.attribution import (
    factor_names,
    with_descriptions,
    with_top_factors,
)
from holdfast.operators.report import with_risk_level
from holdfast.operators.retention import (
    prefer_service_plan,
    with_prompt,
    with_rule_plan,
)
from holdfast.settings import RiskThresholds
from holdfast.wording import Policies

# Placeholder used in prompts and plans when a request has no customer ID.
ANONYMOUS_CUSTOMER_ID = "DEMO"


def get_rejected_requests(requests_df: DataFrame, model: Scorer) -> DataFrame:
    """Return requests with null features, listing those features in `missing_features`."""
    feature_names = model.encoder.names
    missing_sql = ", ".join(
        f"if({sql_name(name)} IS NULL, {sql_text(name)}, NULL)"
        for name in feature_names
    )
    return requests_df.filter(~_is_complete(feature_names)).selectExpr(
        "*", f"array_compact(array({missing_sql})) AS missing_features"
    )


def score_valid_requests(
    requests_df: DataFrame, model: Scorer, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Score requests with no null features, adding the unrounded `churn_proba` and `risk_level`."""
    valid_df = requests_df.filter(_is_complete(model.encoder.names))
    return model.score(valid_df).withColumn("risk_level", risk_level(limits=thresholds))


def answers(
    requests_df: DataFrame,
    model: Scorer,
    policies: Policies,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Build the response to each valid request: risk level, top factors, strategies and a rule-based plan."""
    explained_df = with_top_factors(
        score_valid_requests(requests_df, model, thresholds), model.contributions()
    )
    described_df = with_descriptions(explained_df, model.encoder, model.display_names)
    return _with_rule_plan(described_df, policies, thresholds).select(
        "request_id",
        "customer_id",
        "churn_proba",
        "risk_level",
        policies.label().alias("risk_label"),
        policies.strategies().alias("strategies"),
        factor_names(model.encoder).alias("top_features"),
        "descriptions",
        "analysis_text",
        "plan_text",
    )


def build_prompts(
    requests_df: DataFrame,
    model: Scorer,
    policies: Policies,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Build the `prompt` and `analysis_text` for each valid request, quoting the raw value of every factor."""
    feature_names = model.encoder.names
    explained_df = with_top_factors(
        score_valid_requests(requests_df, model, thresholds), model.contributions()
    )
    described_df = with_descriptions(
        explained_df, model.encoder, model.display_names, feature_names
    )
    with_ids_df = described_df.withColumns(
        {
            "asked_id": F.col("customer_id"),
            "customer_id": F.coalesce("customer_id", F.lit(ANONYMOUS_CUSTOMER_ID)),
        }
    )
    output_columns = [
        "request_id",
        "asked_id",
        "customer_id",
        "churn_proba",
        "analysis_text",
        "prompt",
    ]
    return with_prompt(with_ids_df, model.display_names, policies).select(
        *output_columns, *map(sql_name, feature_names)
    )


def service_plans(
    responses_df: DataFrame,
    policies: Policies,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Build plans from `build_prompts` rows with service responses, falling back to a rule-based plan on `failure`."""
    return prefer_service_plan(
        _with_rule_plan(responses_df, policies, thresholds)
    ).select(
        "request_id",
        F.col("asked_id").alias("customer_id"),
        "churn_proba",
        "risk_level",
        "analysis_text",
        "prompt",
        "plan_source",
        "service_plan",
        "plan_text",
        "failure",
    )


def _with_rule_plan(
    described_df: DataFrame, policies: Policies, thresholds: RiskThresholds
) -> DataFrame:
    # Requests have no contact details or staff notes, so use the analysis text in place of the notes.
    null_string = F.lit(None).cast("string")
    detail_columns = {
        "churn_reason": F.col("analysis_text"),
        "customer_name": null_string,
        "phone": null_string,
    }
    return with_rule_plan(
        with_risk_level(described_df, thresholds).withColumns(detail_columns), policies
    )


def _is_complete(feature_names: Sequence[str]) -> Column:
    return F.expr(
        " AND ".join(f"{sql_name(name)} IS NOT NULL" for name in feature_names)
    )
