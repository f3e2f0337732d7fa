"""Training datasets and cross-validation folds."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.labels import churn_label
from holdfast.functions.literals import sql_name
from holdfast.models.candidates import Candidate, TrainedModel
from holdfast.operators.encoding import FeatureEncoder
from holdfast.operators.splits import stratified_folds, stratified_split
from holdfast.schema import FEATURES
from holdfast.session import get_storage_memory_bytes, checkpoint, run_in_parallel
from holdfast.settings import TrainingSettings
from holdfast.sources.tables import spread
from holdfast.storage import Folder

MAX_CONCURRENT_FITS = 8


def split_feature_table(
    customers: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    feature_cols: Sequence[str] = FEATURES,
) -> tuple[FeatureEncoder, DataFrame]:
    """Return a fitted encoder and a table of each customer's id, label, `split_name` and encoded features."""
    labelled = customers.select(
        "customer_id", churn_label(), *map(sql_name, feature_cols)
    )
    if settings.fit_on == "train":
        split = stratified_split(labelled, settings)
        encoder = FeatureEncoder.fit(labelled.filter(split == "train"), feature_cols)
    else:
        split, encoder = run_in_parallel(
            customers.sparkSession,
            lambda: stratified_split(labelled, settings),
            lambda: FeatureEncoder.fit(labelled, feature_cols),
        )
    return encoder, encoder.with_encoded(labelled).select(
        "customer_id", "label", split, *encoder.as_columns()
    )


def assemble_examples(
    feature_table: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Assemble the `feature_cols` of a materialized table into a `features` vector column.

    The vectors are computed lazily, so counting labels and assigning folds don't read the feature columns.
    """
    features = array_to_vector(F.array(*map(sql_name, feature_cols)))
    return (
        spread(feature_table, "customer_id")
        .withColumn("features", features)
        .drop(*feature_cols)
    )


def materialize_examples(
    feature_table: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Write `feature_table` to columnar storage for reuse across fits, then apply `assemble_examples`."""
    return assemble_examples(
        Folder.fresh(feature_table.sparkSession, "features").write_table(feature_table),
        feature_cols,
    )


@dataclass(frozen=True)
class Dataset:
    """Examples (customer_id, label, split_name, features), with their encoder, settings and source table."""

    examples: DataFrame
    encoder: FeatureEncoder
    settings: TrainingSettings
    source: DataFrame

    @classmethod
    def build(
        cls,
        customers: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
        feature_cols: Sequence[str] = FEATURES,
    ) -> Dataset:
        encoder, feature_table = split_feature_table(customers, settings, feature_cols)
        source = customers.select("customer_id", "churn", *map(sql_name, feature_cols))
        return cls(
            materialize_examples(feature_table, feature_cols), encoder, settings, source
        )

    def part(self, *split_names: str) -> DataFrame:
        return self.examples.filter(F.col("split_name").isin(*split_names))


class StratifiedFolds:
    """Stratified folds of a dataset's training split, shared across concurrent fits.

    Labels are counted once. Rows are repartitioned, sorted and checkpointed once per partition count
    that a model requires, so each fit only has to filter them.
    """

    def __init__(self, data: Dataset, count: int) -> None:
        self.count = count
        self._encoder = data.encoder
        train_df = data.part("train")
        self._rows = train_df.withColumn(
            "fold_no", stratified_folds(train_df, count, data.settings.seed)
        )
        self._sizes = self._rows.groupBy("fold_no", "label").count().collect()
        self._n_rows = sum(size for _, _, size in self._sizes)
        self._layouts: dict[int, DataFrame] = {}
        self._lock = Lock()

    def held_out(self, fold_no: int) -> DataFrame:
        return self._rows.filter(F.col("fold_no") == fold_no)

    def fit(
        self, model: Candidate, held_out_fold: int | None = None, **overrides: object
    ) -> TrainedModel:
        """Fit on the training split, excluding `held_out_fold` if given."""
        label_counts: Counter[int] = Counter()
        for fold_no, label, size in self._sizes:
            label_counts[label] += size * (fold_no != held_out_fold)
        train_df = self._laid_out(model).filter(
            ~F.col("fold_no").eqNullSafe(held_out_fold)
        )
        return model.fit(train_df, self._encoder, +label_counts, **overrides)

    def cached_bytes(self, model: Candidate, **overrides: object) -> int:
        """Estimate the maximum number of bytes cached by one fit of `model`."""
        return model.cached_bytes(self._n_rows, len(self._encoder.names), **overrides)

    def side_by_side(
        self, fits: Sequence[Callable[[], DataFrame]], cached_bytes: Sequence[int]
    ) -> list[DataFrame]:
        """Run fits concurrently, limited by their `cached_bytes` and storage memory, and return results in order.

        At higher concurrency, fits would evict each other's cached rows to disk and reread them on every pass.
        """
        spark, results = self._rows.sparkSession, {}
        storage_bytes = get_storage_memory_bytes(spark)
        concurrency_limits = [
            max(1, min(MAX_CONCURRENT_FITS, storage_bytes // max(1, size)))
            for size in cached_bytes
        ]
        for limit in dict.fromkeys(concurrency_limits):
            batch = {
                idx: fit
                for idx, fit in enumerate(fits)
                if concurrency_limits[idx] == limit
            }
            results.update(
                zip(batch, run_in_parallel(spark, *batch.values(), at_once=limit))
            )
        return [results[idx] for idx in range(len(fits))]

    def _laid_out(self, model: Candidate) -> DataFrame:
        with self._lock:
            if (n_partitions := model.n_partitions(self._n_rows)) not in self._layouts:
                self._layouts[n_partitions] = checkpoint(
                    model.laid_out(self._rows, self._n_rows)
                )
            return self._layouts[n_partitions]
