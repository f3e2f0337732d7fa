"""Loaders for shared job inputs: the saved model, retention policies and graded risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.candidates import TrainedModel
from holdfast.models.scorer import Scorer, TableModel
from holdfast.operators.report import with_risk_level, apply_grading_method
from holdfast.settings import RiskThresholds
from holdfast.sources.tables import read_table, spread
from holdfast.storage import Folder
from holdfast.wording import Policies


def load_table_model(spark: SparkSession, data_dir: str) -> TableModel:
    """Load the model from the `model_features` table."""
    return TableModel.from_table(read_table(spark, data_dir, "model_features"))


def load_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Scorer:
    """Load the trained model from `model_dir`, falling back to `load_table_model` if no directory is given."""
    return (
        load_table_model(spark, data_dir)
        if model_dir is None
        else TrainedModel.load(Folder(spark, model_dir))
    )


def load_policies(spark: SparkSession, data_dir: str) -> Policies:
    """Load the retention policies from the `risk_policies` table."""
    return Policies.from_table(read_table(spark, data_dir, "risk_policies"))


def load_graded_scores(
    spark: SparkSession,
    data_dir: str,
    thresholds: RiskThresholds,
    grading: str = "probability",
) -> DataFrame:
    """Load `risk_scores` and assign risk levels. The `subscribers` table is only read for composite grading."""
    scores = with_risk_level(read_table(spark, data_dir, "risk_scores"), thresholds)
    if grading == "probability":
        return scores
    return apply_grading_method(
        spread(scores, "customer_id"),
        read_table(spark, data_dir, "subscribers"),
        grading,
        thresholds,
    )
