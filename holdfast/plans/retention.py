"""Jobs that generate retention plans using rules or a text service, and clean the service's responses."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.cleanup import clean_reply, dashboard_line
from holdfast.functions.literals import create_literal_df, sql_name
from holdfast.functions.risk import risk_level
from holdfast.operators import answering, report, retention
from holdfast.plans.inputs import (
    load_graded_scores,
    load_saved_model,
    load_policies,
    load_table_model,
)
from holdfast.session import checkpoint
from holdfast.settings import RiskThresholds
from holdfast.sinks.spreadsheets import export_plans
from holdfast.sources.tables import read_table, spread
from holdfast.sources.text_service import (
    TextService,
    service_name,
    stored_answers,
    with_service_answer,
)
from holdfast.storage import Folder
from holdfast.wording import DEFAULT_POLICIES, Policies


def rule_retention_plans(
    spark: SparkSession,
    data_dir: str,
    limits: RiskThresholds = RiskThresholds(),
    grading: str = "probability",
) -> DataFrame:
    """Generate a personalised, rule-based retention plan for every scored customer."""
    customers = read_table(spark, data_dir, "subscribers")
    graded_scores = report.apply_grading_method(
        spread(load_graded_scores(spark, data_dir, limits), "customer_id"),
        customers,
        grading,
        limits,
    )
    enriched_df = report.with_customer_details(graded_scores, customers)
    plans = retention.with_rule_plan(enriched_df, load_policies(spark, data_dir))
    return plans.select(
        "customer_id",
        "risk_level",
        "reasons",
        "masked_phone",
        "measures",
        "strategies",
        "plan_text",
    )


def retention_prompts(
    spark: SparkSession, data_dir: str, limits: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Build a text service prompt requesting a retention plan for each high-risk customer."""
    return _build_high_risk_prompts(spark, data_dir, DEFAULT_POLICIES, limits).select(
        "customer_id", "prompt"
    )


def generate_plans_by_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: TextService | None = None,
    limits: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Generate a plan for each high-risk customer, falling back to rules if `service` fails or isn't set.

    Writes `plans`. Raw responses are persisted to `answers` first, so resuming an interrupted run with the
    same `out_dir` doesn't repeat those paid service calls.
    """
    policies = load_policies(spark, data_dir)
    output_path = Folder.output(spark, out_dir, "service-plans")
    inputs = _read_tables(
        spark, data_dir, "risk_scores", "subscribers", "model_features", "risk_policies"
    )
    output_path.start_or_resume(limits, service=service_name(service), **inputs)

    def build_prompts() -> DataFrame:
        prompts = _build_high_risk_prompts(spark, data_dir, policies, limits)
        return prompts.select(
            "customer_id", "churn_proba", *report.DETAIL_COLUMNS, "prompt"
        )

    def build_plans() -> DataFrame:
        responses = report.with_churn_reason(
            report.with_risk_level(
                stored_answers(build_prompts, "customer_id", service, output_path),
                limits,
            )
        )
        selected_plans = retention.prefer_service_plan(
            retention.with_rule_plan(responses, policies)
        )
        return selected_plans.select(
            "customer_id", "churn_proba", "plan_source", "failure", "plan_text"
        )

    return (output_path / "plans").ensure_table(build_plans)


def request_plans_by_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: TextService | None = None,
    model_dir: str | None = None,
    limits: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Generate an analysis and a plan for each request, falling back to rules if `service` fails or isn't set.

    Writes `plans`, which also records the report time and failure reasons, and `rejected_requests`, which
    are never sent. As in `generate_plans_by_service`, reruns reuse persisted `answers` to avoid repeating paid calls.
    """
    model = load_saved_model(spark, data_dir, model_dir)
    policies = load_policies(spark, data_dir)
    output_path = Folder.output(spark, out_dir, "request-plans")
    inputs = _read_tables(spark, data_dir, "score_requests", "risk_policies")
    model_source = model_dir or read_table(spark, data_dir, "model_features")
    started_at = output_path.start_or_resume(
        limits, service=service_name(service), model=model_source, **inputs
    )
    requests_df = inputs["score_requests"].distinct()
    (output_path / "rejected_requests").ensure_table(
        lambda: answering.get_rejected_requests(requests_df, model)
    )

    def build_plans() -> DataFrame:
        responses = stored_answers(
            lambda: answering.build_prompts(requests_df, model, policies, limits),
            "request_id",
            service,
            output_path,
        )
        return answering.service_plans(responses, policies, limits).select(
            "*", report.report_time_column(started_at)
        )

    return (
        (output_path / "plans")
        .ensure_table(build_plans)
        .drop("churn_proba", "failure", "report_time")
    )


def plan_for_request(
    spark: SparkSession,
    data_dir: str,
    request: Mapping[str, object],
    service: TextService | None = None,
    model_dir: str | None = None,
    limits: RiskThresholds = RiskThresholds(),
) -> Row:
    """Return the `request_plans_by_service` result for a single customer's features and optional `customer_id`."""
    model = load_saved_model(spark, data_dir, model_dir)
    policies = load_policies(spark, data_dir)
    if missing_features := [
        name for name in model.encoder.names if request.get(name) is None
    ]:
        raise ValueError(f"the request lacks {', '.join(missing_features)}")
    column_names = ["customer_id", *model.encoder.names]
    values = [
        None if request.get(name) is None else str(request[name])
        for name in column_names
    ]
    schema = ", ".join(
        ["request_id long", *(f"{sql_name(name)} string" for name in column_names)]
    )
    request_df = create_literal_df(
        spark, [[request.get("request_id"), *values]], schema
    )
    prompts = answering.build_prompts(request_df, model, policies, limits)
    (plan,) = answering.service_plans(
        with_service_answer(prompts, service), policies, limits
    ).collect()
    return plan


def retention_plan_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level: str = "HIGH",
    count: int = 10,
    limits: RiskThresholds = RiskThresholds(),
    grading: str = "probability",
) -> DataFrame:
    """Export plans for the highest-risk customers in `level`, using the latest service plan or a rule-based fallback."""
    policies = load_policies(spark, data_dir)
    now = datetime.now()
    target_customers = checkpoint(
        report.get_top_risk_customers_by_level(
            load_graded_scores(spark, data_dir, limits, grading), [level], count
        )
    )

    def read_target_rows(table_name: str) -> DataFrame:
        """Prefilter a large table with a semi join, which, unlike an outer join, can broadcast the small target set."""
        return read_table(spark, data_dir, table_name).join(
            target_customers, "customer_id", "left_semi"
        )

    responses = retention.with_answer(read_target_rows("plan_replies"))
    latest_responses = responses.groupBy("customer_id").agg(
        retention.newest_answer()["answer"].alias("answer")
    )
    report_df = report.build_warning_report(
        target_customers, read_target_rows("subscribers"), policies, now
    )
    plans = retention.prefer_service_plan(
        retention.with_rule_plan(
            report_df.join(latest_responses, "customer_id", "left"), policies
        )
    )
    plan_cols = ["reason_summary", "plan_source", "service_plan", "plan_text"]
    plans = checkpoint(
        plans.withColumn("reason_summary", F.col("churn_reason")).select(
            *report_df.columns, *plan_cols
        )
    )
    export_plans(
        plans.drop("service_plan"), Folder.output(spark, out_dir, "plans"), now, level
    )
    return plans.select("customer_id", "rank_no", "churn_proba", *plan_cols)


def plan_coverage(
    spark: SparkSession, data_dir: str, limits: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Report generated plan coverage, rule-based fallbacks and failed service calls per risk level."""
    return retention.coverage(
        load_graded_scores(spark, data_dir, limits),
        read_table(spark, data_dir, "plan_replies"),
    )


def clean_reply_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plan from each valid response and clean up role lines, garbled text and malformed numbering."""
    responses = read_table(spark, data_dir, "plan_replies").filter("http_status = 200")
    deduplicated_df = spread(
        responses.select("reply_id", "http_status", "reply_body"), "reply_id"
    ).distinct()
    valid_df = retention.with_answer(deduplicated_df).filter("answer IS NOT NULL")
    return valid_df.select("reply_id", clean_reply("answer").alias("clean_text"))


def clean_plan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored plan to one clean line for the dashboard."""
    plans = spread(read_table(spark, data_dir, "plan_exports"))
    return plans.select(
        "file_name", "rank_no", dashboard_line("plan_text").alias("clean_text")
    )


def _build_high_risk_prompts(
    spark: SparkSession, data_dir: str, policies: Policies, limits: RiskThresholds
) -> DataFrame:
    """Return the high-risk customers with a `prompt` column."""
    model = load_table_model(spark, data_dir)
    scores = read_table(spark, data_dir, "risk_scores").filter(
        F.col("churn_proba") >= limits.high
    )
    customers = spread(read_table(spark, data_dir, "subscribers"), "customer_id").join(
        scores, "customer_id"
    )
    enriched_df = model.describe(
        customers.withColumn("risk_level", risk_level(limits=limits))
    )
    return retention.with_prompt(enriched_df, model.display_names, policies)


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in table_names}
