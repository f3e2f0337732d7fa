"""Churn label expressions: strict parsing for training, lenient parsing for validating deliveries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def churn_label() -> Column:
    """Return the `label` column: 1 where churn is exactly "Yes", otherwise 0."""
    return F.expr("int(churn <=> 'Yes') AS label")


def is_churned() -> Column:
    """Return whether churn is "yes", "1" or "true" (case-insensitive), or null for null input."""
    return F.col("churn").rlike(r"(?i)\A(?:yes|1|true)\z")


def predicted_label() -> Column:
    """Return the `predicted` column: 1 where the churn probability exceeds 0.5, otherwise 0."""
    return F.expr("int(churn_proba > 0.5D) AS predicted")
