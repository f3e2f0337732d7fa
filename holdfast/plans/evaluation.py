"""Jobs that evaluate models using their scores on the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import estimates, evaluation
from holdfast.sources.tables import read_table


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall, F1 and exact AUC."""
    return evaluation.metrics(_load_holdout_scores(spark, data_dir)).select(
        "model_name", "n_customers", *evaluation.METRICS
    )


def metrics_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models on each metric."""
    return evaluation.comparison(
        evaluation.metrics(_load_holdout_scores(spark, data_dir))
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 for retained and churned customers, with averages."""
    return evaluation.class_report(_load_holdout_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return evaluation.confusion_matrix(_load_holdout_scores(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return evaluation.roc_points(_load_holdout_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flagged customers and detected churners at each warning threshold, to help tune the risk thresholds."""
    return evaluation.threshold_sweep(_load_holdout_scores(spark, data_dir))


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC within 0.002 without sorting its scores."""
    return estimates.approx_auc(_load_holdout_scores(spark, data_dir))


def _load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, customers = (
        read_table(spark, data_dir, name) for name in ("holdout_scores", "subscribers")
    )
    return evaluation.with_outcomes(scores, customers)
