"""Streaming jobs that read new Parquet files from the stored tables' directories.

By default a job processes the available data, stops and returns its table. Rerun it with the same
`out_dir` to resume from its checkpoint, or set a trigger interval in `stream` to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.inputs import load_saved_model, load_policies
from holdfast.schema import RECORD_KEY
from holdfast.settings import RiskThresholds, StreamSettings
from holdfast.sources.tables import table_path
from holdfast.storage import Folder
from holdfast.streaming.deliveries import (
    FEED_SCHEMA,
    FILE_SCHEMA,
    upsert_first_records,
    ingest_file_stream,
)
from holdfast.streaming.replies import REPLY_SCHEMA, upsert_latest_plans
from holdfast.streaming.requests import REQUEST_SCHEMA, RequestStream
from holdfast.streaming.runner import read_stream

_CHARGES_AND_CHURN = ("monthly_charges", "total_charges", "churn")


def stream_customer_warnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    limits: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Score incoming requests and append each warning exactly once; incomplete requests are quarantined."""
    requests = _build_request_stream(
        spark, data_dir, out_dir, model_dir, stream, limits
    )
    return requests.warnings(load_policies(spark, data_dir)).result()


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    limits: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Upsert each customer's latest risk score; a late-arriving older request never overwrites it."""
    return (
        _build_request_stream(spark, data_dir, out_dir, model_dir, stream, limits)
        .latest_risk()
        .result()
    )


def stream_daily_risk_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    limits: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Maintain a daily risk summary by event time; a late-arriving request updates its original date."""
    return (
        _build_request_stream(spark, data_dir, out_dir, model_dir, stream, limits)
        .daily_summary()
        .result()
    )


def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    limits: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Aggregate high-risk requests into one alert per customer."""
    return (
        _build_request_stream(spark, data_dir, out_dir, model_dir, stream, limits)
        .high_risk_alerts()
        .result()
    )


def stream_feed_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Deduplicate incoming records into the customer table, keeping each customer's first in delivery order."""
    records = read_stream(spark, table_path(data_dir, "feed_rows"), FEED_SCHEMA, stream)
    customers = upsert_first_records(
        records, Folder.output(spark, out_dir, "stream"), stream
    ).result()
    return customers.select(
        "customer_id", *RECORD_KEY, "tenure", "contract", *_CHARGES_AND_CHURN
    )


def stream_folder_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Append each incoming CSV file's records to the raw table exactly once, and report skipped files."""
    files = read_stream(
        spark, table_path(data_dir, "customer_files"), FILE_SCHEMA, stream
    )
    records = ingest_file_stream(
        files, Folder.output(spark, out_dir, "stream"), stream
    ).result()
    return records.select(
        "source_name",
        "record_no",
        "customer_id",
        "tenure",
        "contract",
        "payment_method",
        *_CHARGES_AND_CHURN,
    )


def stream_retention_plans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert each customer's latest generated retention plan; invalid replies are quarantined."""
    replies = read_stream(
        spark, table_path(data_dir, "plan_replies"), REPLY_SCHEMA, stream
    )
    return upsert_latest_plans(
        replies, Folder.output(spark, out_dir, "stream"), stream
    ).result()


def _build_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    model_dir: str | None,
    stream: StreamSettings,
    limits: RiskThresholds,
) -> RequestStream:
    requests = read_stream(
        spark, table_path(data_dir, "score_requests"), REQUEST_SCHEMA, stream
    )
    model = load_saved_model(spark, data_dir, model_dir)
    output_path = Folder.output(spark, out_dir, "stream")
    return RequestStream(requests, model, output_path, stream, limits)
