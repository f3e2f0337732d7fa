"""Candidate model definitions, and a wrapper for saving and scoring with a trained model."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml import Estimator, Model, classification
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.literals import collection_literal, create_literal_df
from holdfast.models.forest import saved_boosting_proba, saved_forest_proba
from holdfast.models.scorer import with_linear_proba
from holdfast.operators import attribution
from holdfast.operators.encoding import FeatureEncoder
from holdfast.settings import TrainingSettings
from holdfast.storage import Folder
from holdfast.wording import DISPLAY_NAMES

MAX_CHART_FEATURES = 15

_MAX_PARTITION_ROWS = 2_000_000

# Bytes cached per row during a fit: a fixed overhead, a cost per feature and, for forests, a cost per tree.
# The per-tree cost covers the row's bootstrap sample count and its node ids on the last three levels.
_ROW_BYTES = 150
_FEATURE_BYTES = 8
_TREE_BYTES = 16

# Declaring both classes saves a forest one pass, and keeps it binary if only one class occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Candidate:
    """Specification of a model to train.

    If `balanced` is set, both classes get the same total weight. `rows_for_one_task` is the row count up to
    which a second task isn't worth its overhead. It is low for a forest, which processes every tree in each pass.
    """

    name: str
    estimator: Callable[..., Estimator]
    balanced: bool
    rows_for_one_task: int = 7_000

    def fit(
        self,
        examples: DataFrame,
        encoder: FeatureEncoder,
        labels: Mapping[int, int] | None = None,
        **overrides: object,
    ) -> TrainedModel:
        """Fit on `examples`. If they are already partitioned by `laid_out`, pass the label counts as `labels`."""
        is_prepared = labels is not None
        labels = (
            labels if is_prepared else dict(examples.groupBy("label").count().collect())
        )
        if not (n_rows := sum(labels.values())):
            raise ValueError(f"there are no customers to train {self.name!r} on")
        examples = examples if is_prepared else self.laid_out(examples, n_rows)
        estimator = self.estimator(**overrides)
        class_weights = {
            label: n_rows / (len(labels) * count) for label, count in labels.items()
        }
        if isinstance(estimator, LogisticRegression):
            # Spark regularizes the mean loss, so a unit penalty on the summed loss corresponds to 1/n.
            estimator.setRegParam(1 / n_rows)
        else:
            examples = examples.withMetadata("label", _BINARY_LABEL_METADATA)
            # Multiples of 2**-16 sum exactly, so summation order can't break ties between equally good splits.
            class_weights = {
                label: round(weight * 2**16) / 2**16
                for label, weight in class_weights.items()
            }
        if self.balanced:
            weight = F.when(F.col("label") == 1, class_weights.get(1)).otherwise(
                class_weights.get(0)
            )
            examples = examples.withColumn("weight", weight)
            estimator.setWeightCol("weight")
        return TrainedModel(self.name, estimator.fit(examples), encoder)

    def cached_bytes(self, n_rows: int, n_features: int, **overrides: object) -> int:
        """Estimate the bytes of executor memory that a fit holds while it runs."""
        estimator = self.estimator(**overrides)
        n_trees = (
            estimator.getNumTrees()
            if isinstance(estimator, RandomForestClassifier)
            else 0
        )
        return n_rows * (
            _ROW_BYTES + _FEATURE_BYTES * n_features + _TREE_BYTES * n_trees
        )

    def n_partitions(self, n_rows: int) -> int:
        """Return the partition count. Each pass has a fixed cost per partition, so count and size grow together."""
        return math.ceil(
            max(
                1,
                math.sqrt(n_rows / self.rows_for_one_task),
                n_rows / _MAX_PARTITION_ROWS,
            )
        )

    def laid_out(self, examples: DataFrame, n_rows: int) -> DataFrame:
        """Repartition and sort by `customer_id` to get a deterministic row layout.

        Trees sample rows by partition and position, so this makes sampling reproducible across
        clusters, input file layouts and task retries.
        """
        return examples.repartition(
            self.n_partitions(n_rows), "customer_id"
        ).sortWithinPartitions("customer_id")


def build_candidate(
    name: str, settings: TrainingSettings = TrainingSettings()
) -> Candidate:
    """Build the candidate for one of `MODEL_NAMES`, with hyperparameters from `settings`."""
    logistic = partial(LogisticRegression, maxIter=1000, standardization=False)
    forest = partial(
        RandomForestClassifier,
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        maxBins=settings.tree_bins,
        cacheNodeIds=True,
        # Lost node ids are cheap to recompute; checkpointing would write one per row and tree.
        checkpointInterval=-1,
        seed=settings.seed,
    )
    boosting = partial(
        GBTClassifier,
        maxIter=settings.boosting_rounds,
        stepSize=settings.boosting_rate,
        maxBins=settings.tree_bins,
        seed=settings.seed,
    )
    specs = {
        "logistic": (logistic, True),
        "forest": (forest, True, 1_100),
        "boosting": (partial(boosting, maxDepth=settings.boosting_depth), False),
        "boosting_deep": (
            partial(boosting, maxDepth=settings.deep_boosting_depth),
            False,
        ),
        "boosting_deep_balanced": (
            partial(boosting, maxDepth=settings.deep_boosting_depth),
            True,
        ),
    }
    return Candidate(name, *specs[name])


@dataclass(frozen=True)
class TrainedModel:
    """A fitted Spark model, its encoder and the folder they are saved in, if any. Implements `Scorer`."""

    name: str
    model: Model
    encoder: FeatureEncoder
    folder: Folder | None = None

    @classmethod
    def load(cls, folder: Folder) -> TrainedModel:
        metadata = folder.read_json("model.json")
        model = getattr(classification, metadata["class"]).load(
            (folder / "model").pattern
        )
        return cls(metadata["name"], model, FeatureEncoder.load(folder), folder)

    def save(self, folder: Folder) -> None:
        """Save the model with its encoders, scaler and feature order."""
        self.model.save((folder / "model").path)
        self.encoder.save(folder)
        folder.write_json(
            "model.json", {"name": self.name, "class": type(self.model).__name__}
        )

    @property
    def display_names(self) -> dict[str, str]:
        return {name: DISPLAY_NAMES.get(name, name) for name in self.encoder.names}

    @property
    def is_linear(self) -> bool:
        return isinstance(self.model, LogisticRegressionModel)

    @cached_property
    def importances(self) -> dict[str, float]:
        """Feature importances: normalized impurity decrease, or absolute coefficients for a linear model."""
        values = (
            self.model.coefficients if self.is_linear else self.model.featureImportances
        )
        return dict(
            zip(self.encoder.names, abs(values.toArray()).tolist(), strict=True)
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add `churn_proba` to a DataFrame that already has a `features` vector column."""
        if not self.is_linear:
            return examples.withColumn("churn_proba", self._tree_proba)
        predictions = self.model.transform(examples).withColumn(
            "churn_proba", vector_to_array("probability")[1]
        )
        return predictions.drop("rawPrediction", "probability", "prediction")

    def score(self, df: DataFrame) -> DataFrame:
        encoded = self.encoder.with_encoded(df)
        if self.is_linear:
            return with_linear_proba(
                encoded,
                self.encoder,
                self.model.coefficients.toArray(),
                self.model.intercept,
            )
        return self.predict(
            encoded.withColumn("features", array_to_vector(self.encoder.as_array()))
        ).drop("features")

    def contributions(self) -> list[str]:
        if self.is_linear:
            return attribution.ablation_contributions(
                self.encoder, self.model.coefficients.toArray()
            )
        return attribution.importance_contributions(
            self.encoder, list(self.importances.values())
        )

    def factor_table(self, customers: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one row per customer and top risk factor, including `passthrough_cols` from `customers`.

        `model_weight` is the feature's importance, or its signed coefficient for a linear model.
        """
        weights = (
            self.model.coefficients.toArray().tolist()
            if self.is_linear
            else list(self.importances.values())
        )
        explained = attribution.with_top_factors(
            self.score(customers), self.contributions()
        )
        return attribution.explode_factors(explained, self.encoder).select(
            "customer_id",
            "reason_no",
            *passthrough_cols,
            F.lit(self.name).alias("model_name"),
            "churn_proba",
            "feature",
            "encoded_value",
            F.get(
                collection_literal(weights, "array<double>"), "factor.feature_no"
            ).alias("model_weight"),
            "contribution",
        )

    @cached_property
    def _tree_proba(self) -> Column:
        """The churn probability expression for a tree ensemble.

        Spark ML only exposes tree nodes through a saved model, so an unsaved one is written to shared storage.
        """
        model_path = (
            self.folder or Folder.fresh(SparkSession.active(), "trees")
        ) / "model"
        if self.folder is None:
            self.model.save(model_path.path)
        if isinstance(self.model, RandomForestClassificationModel):
            return saved_forest_proba(model_path, vector_to_array("features"))
        return saved_boosting_proba(
            model_path, self.model.treeWeights, vector_to_array("features")
        )


def build_importance_table(
    spark: SparkSession, models: Iterable[TrainedModel]
) -> DataFrame:
    """Return each model's features ranked by importance."""
    rows = []
    for model in models:
        ranked = sorted(
            model.importances.items(), key=lambda entry: (-entry[1], entry[0])
        )
        rows += [
            (model.name, *entry, rank, rank <= MAX_CHART_FEATURES)
            for rank, entry in enumerate(ranked, 1)
        ]
    schema = "model_name string, feature string, importance double, rank_no int, in_top15 boolean"
    return create_literal_df(spark, rows, schema).coalesce(1)
