"""Customer churn analytics on Spark: CSV ingestion, churn warnings and retention plans."""

__version__ = "0.1.0"
