"""Exploratory analysis jobs that compare churned and retained customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.reasons import build_churn_tags
from holdfast.operators import exploration
from holdfast.operators.cleaning import clean, get_numeric_columns
from holdfast.schema import (
    FEATURES,
    SCALED_FEATURES,
    SEGMENT_FEATURES,
    get_extra_columns,
)
from holdfast.sources.tables import read_table


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned customers by churn value."""
    return exploration.churn_distribution(
        clean(read_table(spark, data_dir, "subscribers"), ["churn"])
    )


def categorical_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by contract, internet service, payment method and gender."""
    cleaned = clean(
        read_table(spark, data_dir, "subscribers"), [*SEGMENT_FEATURES, "churn"]
    )
    return exploration.churn_rate_by_category(cleaned)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of tenure and charges between retained and churned customers."""
    cleaned = clean(
        read_table(spark, data_dir, "subscribers"), [*SCALED_FEATURES, "churn"]
    )
    return exploration.histograms_by_outcome(cleaned)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between all numeric columns of the cleaned customer data."""
    customers = read_table(spark, data_dir, "subscribers")
    numeric_cols = get_numeric_columns(
        customers, [*FEATURES, *get_extra_columns(customers.columns)]
    )
    return exploration.correlations(clean(customers, numeric_cols))


def churn_reason_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each churned customer with up to three likely reasons."""
    return read_table(spark, data_dir, "subscribers").select(
        "customer_id", build_churn_tags().alias("reason_tags")
    )
