"""Streaming upserts of retention plans from the text generation service's replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.cleanup import clean_reply
from holdfast.operators.retention import newest_answer, with_answer
from holdfast.settings import StreamSettings
from holdfast.storage import Folder
from holdfast.streaming.runner import (
    RunningStream,
    start_upsert_stream,
    start,
    without_copies,
)
from holdfast.streaming.tables import AppendTable

REPLY_SCHEMA = "reply_id bigint, customer_id string, replied_at timestamp_ntz, http_status int, reply_body string"


def upsert_latest_plans(
    replies: DataFrame, out_dir: Folder, settings: StreamSettings = StreamSettings()
) -> RunningStream:
    """Upsert each customer's latest valid plan and failed call count, and quarantine invalid replies."""
    parsed_replies = with_answer(replies)
    plans = (
        parsed_replies.select("reply_id", "customer_id", "replied_at", "answer")
        .transform(without_copies, "reply_id")
        .groupBy("customer_id")
        .agg(
            newest_answer().alias("newest"),
            F.count_if(F.isnull("answer")).alias("n_failed"),
        )
        .select(
            "customer_id",
            "newest.reply_id",
            clean_reply("newest.answer").alias("plan_text"),
            F.isnull("newest").alias("needs_rule_plan"),
            "n_failed",
        )
    )
    invalid_replies = without_copies(
        parsed_replies.filter("answer IS NULL").drop("answer"), "reply_id"
    )
    quarantine = AppendTable(out_dir / "unusable_replies", invalid_replies.schema)

    plans_stream = start_upsert_stream(
        plans, ["customer_id"], out_dir / "plans", settings
    )
    try:
        quarantine_query = start(
            invalid_replies, quarantine.write, quarantine.folder, settings
        )
    except Exception:
        plans_stream.stop()
        raise
    return RunningStream(plans_stream.table, (*plans_stream.queries, quarantine_query))
