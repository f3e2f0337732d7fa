"""Tables maintained from the stream of scoring requests.

They use streaming aggregations, which partially aggregate within each task before the shuffle,
so a customer with a large share of the requests doesn't cause data skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.scorer import Scorer
from holdfast.operators import answering
from holdfast.schema import FEATURES
from holdfast.settings import RiskThresholds, StreamSettings
from holdfast.storage import Folder
from holdfast.streaming.runner import (
    RunningStream,
    start_upsert_stream,
    start,
    without_copies,
)
from holdfast.streaming.tables import AppendTable
from holdfast.wording import Policies

_NUMERIC_TYPES = {
    "senior_citizen": "int",
    "tenure": "int",
    "monthly_charges": "double",
    "total_charges": "double",
}
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, customer_id string, "
    + (", ".join(f"{name} {_NUMERIC_TYPES.get(name, 'string')}" for name in FEATURES))
)


@dataclass(frozen=True)
class RequestStream:
    """A request stream and its scoring model. Each public method starts a query that writes under `folder`."""

    arriving: DataFrame
    model: Scorer
    folder: Folder
    settings: StreamSettings = StreamSettings()
    limits: RiskThresholds = RiskThresholds()

    def warnings(self, policies: Policies) -> RunningStream:
        """Append one warning per valid request, and quarantine incomplete requests."""

        def build_warnings(df: DataFrame) -> DataFrame:
            return self._scored(df).withColumn("strategy", policies.strategy())

        def get_rejected(df: DataFrame) -> DataFrame:
            return answering.get_rejected_requests(df, self.model)

        table = AppendTable(
            self.folder / "warnings", build_warnings(self.arriving).schema
        )
        quarantine = AppendTable(
            self.folder / "rejected_requests", get_rejected(self.arriving).schema
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                table.write(build_warnings(batch_df), batch_id)
                quarantine.write(get_rejected(batch_df), batch_id)
            finally:
                batch_df.unpersist()

        deduped = without_copies(self.arriving, "request_id")
        return RunningStream(
            table, (start(deduped, write_batch, table.folder, self.settings),)
        )

    def latest_risk(self) -> RunningStream:
        """Upsert each customer's latest score. Duplicates don't affect the max, so no deduplication is needed."""
        latest = F.max(
            F.struct("requested_at", "request_id", "churn_proba", "risk_level")
        ).alias("latest")
        customers = (
            self._scored(self.arriving.dropna(subset="customer_id"))
            .groupBy("customer_id")
            .agg(latest)
        )
        latest_scores = customers.select(
            "customer_id",
            "latest.request_id",
            "latest.requested_at",
            "latest.churn_proba",
            "latest.risk_level",
        )
        return start_upsert_stream(
            latest_scores, ["customer_id"], self.folder / "latest_risk", self.settings
        )

    def daily_summary(self) -> RunningStream:
        """Upsert the request count and mean churn probability per request date and risk level."""
        summary = (
            self._scored(self.arriving)
            .drop("customer_id")
            .transform(without_copies, "request_id")
            .groupBy(F.to_date("requested_at").alias("request_date"), "risk_level")
            .agg(
                F.count("*").alias("n_requests"),
                F.avg("churn_proba").alias("avg_proba"),
            )
        )
        return start_upsert_stream(
            summary,
            ["request_date", "risk_level"],
            self.folder / "daily_summary",
            self.settings,
        )

    def high_risk_alerts(self) -> RunningStream:
        """Upsert one alert per customer who has ever been scored high-risk."""
        alerts = (
            self._scored(self.arriving.dropna(subset="customer_id"))
            .filter("risk_level = 'HIGH'")
            .transform(without_copies, "request_id")
            .groupBy("customer_id")
            .agg(
                F.min(F.struct("requested_at", "request_id"))["request_id"].alias(
                    "first_request_id"
                ),
                F.min("requested_at").alias("first_high_at"),
                F.max("requested_at").alias("last_high_at"),
                F.count("*").alias("n_high"),
                F.max("churn_proba").alias("max_proba"),
            )
        )
        return start_upsert_stream(
            alerts, ["customer_id"], self.folder / "high_risk_alerts", self.settings
        )

    def _scored(self, requests: DataFrame) -> DataFrame:
        scored = answering.score_valid_requests(requests, self.model, self.limits)
        return scored.select(
            "request_id", "customer_id", "requested_at", "churn_proba", "risk_level"
        )
