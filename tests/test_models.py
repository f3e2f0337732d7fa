"""Training tests using holdout accuracy and NumPy reference checks. Most ensembles are small to keep the tests fast."""

import math
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from holdfast import storage
from holdfast.functions.literals import create_literal_df
from holdfast.models.candidates import Candidate, TrainedModel, build_candidate
from holdfast.models.dataset import Dataset, StratifiedFolds
from holdfast.models.forest import with_forest_proba
from holdfast.plans import inputs, sql, streams
from holdfast.schema import FEATURES
from holdfast.settings import TrainingSettings
from holdfast.sources.tables import read_table
from tests.support import assert_same_rows

SMALL_TRAINING_SETTINGS = TrainingSettings(forest_trees=15, boosting_rounds=6, folds=3)


def filter_test_split(rows):
    return [row for row in rows if row.split_name == "test"]


def build_node_table(model, model_dir):
    """Save a trained forest to `model_dir` and return its nodes in the `forest_nodes` schema."""
    model.save(model_dir.path)
    return (
        (model_dir / "data")
        .read_table()
        .select("treeID", "nodeData.*")
        .selectExpr(
            "bigint(treeID) AS tree_no",
            "bigint(id) AS node_no",
            "leftChild < 0 AS is_leaf",
            "bigint(split.featureIndex) AS feature_no",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "bigint(leftChild) AS left_no",
            "bigint(rightChild) AS right_no",
            "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D) AS churn_share",
        )
    )


@pytest.fixture(scope="module")
def data(spark, medium_data):
    return Dataset.build(
        read_table(spark, medium_data, "subscribers"), SMALL_TRAINING_SETTINGS
    )


@pytest.fixture
def overlaps(monkeypatch):
    """Record which candidates are training concurrently just after each `Candidate.fit` call starts."""
    active_fits = []
    snapshots = []
    original_fit = Candidate.fit

    def tracked_fit(self, *args, **kwargs):
        active_fits.append(self.name)
        time.sleep(0.2)
        snapshots.append(tuple(active_fits))
        try:
            return original_fit(self, *args, **kwargs)
        finally:
            active_fits.remove(self.name)

    monkeypatch.setattr(Candidate, "fit", tracked_fit)
    return snapshots


def test_candidates_have_expected_default_hyperparameters(spark):
    forest = build_candidate("forest").estimator()
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        200,
        8,
        42,
    )
    for name, depth in (
        ("boosting", 4),
        ("boosting_deep", 5),
        ("boosting_deep_balanced", 5),
    ):
        gbt = build_candidate(name).estimator()
        assert (gbt.getMaxIter(), gbt.getStepSize(), gbt.getMaxDepth()) == (
            200,
            0.05,
            depth,
        )


def test_counting_training_labels_prunes_feature_columns(data, capsys):
    data.part("train").groupBy("label").count().explain("formatted")
    read_schemas = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert (
        len(read_schemas) == 1
        and "label" in read_schemas[0]
        and not any(name in read_schemas[0] for name in FEATURES)
    )


def test_forest_is_independent_of_input_partitioning(spark, medium_data, data):
    repartitioned = Dataset.build(
        read_table(spark, medium_data, "subscribers").repartition(5, "city"),
        SMALL_TRAINING_SETTINGS,
    )
    first, second = (
        build_candidate("forest", SMALL_TRAINING_SETTINGS).fit(
            dataset.part("train"), dataset.encoder
        )
        for dataset in (data, repartitioned)
    )
    assert first.importances == second.importances


@pytest.mark.parametrize("name", ["logistic", "forest", "boosting"])
def test_model_trained_without_churners_predicts_low_risk(data, name):
    non_churners_df = data.part("train").filter("label = 0")
    scored_df = (
        build_candidate(name, SMALL_TRAINING_SETTINGS)
        .fit(non_churners_df, data.encoder)
        .predict(data.part("test"))
    )
    assert scored_df.agg(F.max("churn_proba")).first()[0] < 0.2


def test_forest_fit_via_stratified_folds_matches_direct_fit(data):
    forest = build_candidate("forest", SMALL_TRAINING_SETTINGS)
    assert (
        StratifiedFolds(data, 3).fit(forest).importances
        == forest.fit(data.part("train"), data.encoder).importances
    )


def test_saved_forest_computes_attributions_in_batches_without_shared_storage(
    data, out, capsys, monkeypatch
):
    out.create(
        build_candidate("forest", SMALL_TRAINING_SETTINGS)
        .fit(data.part("train"), data.encoder)
        .save
    )
    monkeypatch.setattr(
        storage, "shared_root", lambda _: pytest.fail("the forest was saved again")
    )
    factors_df = TrainedModel.load(out).factor_table(data.source)
    factors_df.explain()
    assert capsys.readouterr().out.count("walk(") == 1
    assert len(factors_df.collect()) == 5 * data.source.count()


def test_node_table_scores_match_source_forest(data, out):
    forest = build_candidate("forest", SMALL_TRAINING_SETTINGS).fit(
        data.part("train"), data.encoder
    )
    expected = (
        forest.predict(data.part("test")).select("customer_id", "churn_proba").collect()
    )
    test_df = data.part("test").withColumn("features", vector_to_array("features"))
    nodes_df = build_node_table(forest.model, out)
    for max_broadcast_nodes in (10**6, nodes_df.count() // 3):
        scored_df = with_forest_proba(
            test_df, nodes_df, broadcast_nodes=max_broadcast_nodes
        )
        assert_same_rows(
            scored_df.select("customer_id", "churn_proba").collect(), expected
        )


@pytest.mark.parametrize("customers", ["true", "label = 0", "label = 1"])
def test_vectorized_forest_scoring_matches_spark_ml_exactly(
    data, out, capsys, customers
):
    trained = build_candidate("forest", SMALL_TRAINING_SETTINGS).fit(
        data.part("train").filter(customers), data.encoder
    )
    expected = (
        trained.model.transform(data.examples)
        .select("customer_id", vector_to_array("probability")[1])
        .collect()
    )
    for forest in (trained, TrainedModel.load(out.create(trained.save))):
        scored_df = forest.predict(data.examples)
        assert scored_df.columns == [*data.examples.columns, "churn_proba"]
        assert dict(scored_df.select("customer_id", "churn_proba").collect()) == dict(
            expected
        )
        scored_df.explain()
        assert capsys.readouterr().out.count("walk(") == 1


@pytest.mark.parametrize(
    ("name", "customers"),
    [("boosting_deep_balanced", "true"), ("boosting_deep", "label = 1")],
)
def test_vectorized_gbt_scoring_matches_spark_ml(data, out, capsys, name, customers):
    trained = build_candidate(name, SMALL_TRAINING_SETTINGS).fit(
        data.part("train").filter(customers), data.encoder
    )
    expected = (
        trained.model.transform(data.examples)
        .select("customer_id", vector_to_array("probability")[1])
        .collect()
    )
    for gbt in (trained, TrainedModel.load(out.create(trained.save))):
        scored_df = gbt.predict(data.examples)
        assert scored_df.columns == [*data.examples.columns, "churn_proba"]
        assert dict(
            scored_df.select("customer_id", "churn_proba").collect()
        ) == pytest.approx(dict(expected), abs=1e-14)
        scored_df.explain()
        assert capsys.readouterr().out.count("walk(") == 1


def test_value_equal_to_split_threshold_takes_left_branch(spark):
    schema = (
        "tree_no long, node_no long, is_leaf boolean, feature_no long, threshold double,"
        " left_no long, right_no long, churn_share double"
    )
    nodes = [
        (0, 0, False, 0, 1.0, 7, 3, 0.5),
        (0, 7, False, 1, 0.0, 8, 9, 0.25),
        (0, 3, True, -1, 0.0, -1, -1, 0.75),
        (0, 8, True, -1, 0.0, -1, -1, 0.0),
        (0, 9, True, -1, 0.0, -1, -1, 1.0),
        (1, 0, True, -1, 0.0, -1, -1, 0.5),
    ]
    df = create_literal_df(
        spark,
        [("left", [1.0, 0.1]), ("right", [1.1, 0.0])],
        "id string, features array<double>",
    )
    scored_df = with_forest_proba(df, create_literal_df(spark, nodes, schema)).drop(
        "features"
    )
    assert_same_rows(scored_df.collect(), [("left", 0.75), ("right", 0.625)])


def test_scoring_fails_on_missing_feature_column(spark, small_data):
    with pytest.raises(
        ValueError, match="lacks feature columns of the model: contract"
    ):
        inputs.load_table_model(spark, small_data).score(
            read_table(spark, small_data, "subscribers").drop("contract")
        )
