"""The scoring interface and a linear model loaded from a feature table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_double
from holdfast.operators import attribution
from holdfast.operators.encoding import FeatureSpec, FeatureEncoder
from holdfast.sources.tables import collect_small_table

_MAX_FEATURES = 1000


class Scorer(Protocol):
    """A model paired with the feature encoder used to train it."""

    encoder: FeatureEncoder
    display_names: dict[str, str]
    importances: dict[str, float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the encoded features and `churn_proba` to batch or streaming customer records."""

    def contributions(self) -> list[str]:
        """Return a SQL expression for each feature's contribution to a scored row (see `attribution`)."""


@dataclass(frozen=True)
class TableModel:
    """A linear model with no intercept, along with its encoders, scaler and feature importances."""

    encoder: FeatureEncoder
    display_names: dict[str, str]
    coefficients: list[float]
    importances: dict[str, float]

    @classmethod
    def from_table(cls, model_features_df: DataFrame) -> TableModel:
        """Load the model from a table with one row per feature."""
        rows = sorted(
            collect_small_table(model_features_df, _MAX_FEATURES, "features"),
            key=lambda row: row.feature_no,
        )
        features = tuple(
            FeatureSpec(
                row.feature,
                row.feature_kind,
                None,
                row.categories,
                row.center,
                row.spread,
            )
            for row in rows
        )
        return cls(
            FeatureEncoder(features),
            {row.feature: row.display_name for row in rows},
            [row.coefficient for row in rows],
            {row.feature: row.importance for row in rows},
        )

    def score(self, df: DataFrame) -> DataFrame:
        return with_linear_proba(
            self.encoder.with_encoded(df), self.encoder, self.coefficients
        )

    def contributions(self) -> list[str]:
        return attribution.ablation_contributions(self.encoder, self.coefficients)

    def contributions_by_importance(self) -> list[str]:
        """Return importance-based contributions, which don't use this model's score and so apply to any model."""
        return attribution.importance_contributions(
            self.encoder, list(self.importances.values())
        )

    def describe(self, scored_df: DataFrame) -> DataFrame:
        """Add the top factors and their descriptions to customer records that have a `churn_proba`."""
        explained_df = attribution.with_top_factors(
            self.encoder.with_encoded(scored_df), self.contributions_by_importance()
        )
        return attribution.with_descriptions(
            explained_df, self.encoder, self.display_names
        )


def with_linear_proba(
    encoded_df: DataFrame,
    encoder: FeatureEncoder,
    coefficients: Sequence[float],
    intercept: float = 0.0,
) -> DataFrame:
    """Add a logistic model's `margin` and `churn_proba` to encoded rows."""
    terms = (
        f"{sql_double(weight)} * {feature.encoded}"
        for feature, weight in zip(encoder.features, coefficients)
    )
    margin = F.expr(" + ".join([sql_double(intercept), *terms]))
    return encoded_df.withColumn("margin", margin).withColumn(
        "churn_proba", F.expr("1 / (1 + exp(-margin))")
    )
