"""Tests for random splits: exact proportions, independence from data layout, and no leakage from holdout data."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.operators import splits
from holdfast.plans import preparation, sql
from holdfast.schema import SCALED_FEATURES
from holdfast.settings import TrainingSettings
from tests.support import assert_same_rows, run_sql

SPLIT_FRACTIONS = {"train": 0.7, "val": 0.1, "test": 0.2}


def customers(spark, count):
    return spark.range(count).selectExpr(
        "format_string('C%06d', id) AS customer_id", "int(id % 4 = 1) AS label"
    )


def collect_assignments(df, column):
    return dict(df.select("customer_id", column).collect())


@pytest.mark.parametrize("count", [0, 1, 3, 11, 200_003])
def test_split_and_fold_proportions_are_exact_per_label(spark, count):
    df = customers(spark, count)
    assignments = df.select(
        "label", splits.stratified_split(df), splits.stratified_folds(df, 5, 42)
    ).collect()
    for label, label_count in Counter(row.label for row in assignments).items():
        split_sizes = Counter(
            row.split_name for row in assignments if row.label == label
        )
        assert all(
            abs(split_sizes[name] - fraction * label_count) < 1
            for name, fraction in SPLIT_FRACTIONS.items()
        )
        fold_sizes = Counter(row.fold_no for row in assignments if row.label == label)
        assert {fold_sizes[fold] for fold in range(5)} <= {
            label_count // 5,
            math.ceil(label_count / 5),
        }


def test_stratified_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    df = customers(spark, 4000)
    assignments = collect_assignments(df, splits.stratified_split(df))
    shuffled_df = df.repartition(7).sortWithinPartitions(F.desc("customer_id"))
    assert (
        collect_assignments(shuffled_df, splits.stratified_split(shuffled_df))
        == assignments
    )
    assert (
        collect_assignments(df, splits.stratified_split(df, TrainingSettings(seed=1)))
        != assignments
    )
    assert (
        150
        < [
            assignments[customer_id] for customer_id in sorted(assignments)[:1000]
        ].count("test")
        < 250
    )


def test_hash_split_preserves_assignments_when_table_grows(spark):
    before, after = (
        collect_assignments(customers(spark, count), splits.hash_split())
        for count in (500, 2000)
    )
    assert before.items() <= after.items()


def test_hash_split_proportions_are_within_tolerance(spark, data_dir):
    rows = preparation.approx_split(spark, data_dir).collect()
    for label, label_count in Counter(row.label for row in rows).items():
        split_sizes = Counter(row.split_name for row in rows if row.label == label)
        for name, fraction in SPLIT_FRACTIONS.items():
            assert (
                abs(split_sizes[name] - fraction * label_count)
                <= 4 * math.sqrt(fraction * (1 - fraction) * label_count) + 1
            )


def test_stratified_split_writes_partitions_and_row_counts(spark, small_data, out):
    rows = preparation.stratified_split(spark, small_data, out.path).collect()
    split_sizes = Counter((row.split_name, row.label) for row in rows)
    assert_same_rows(
        (out / "part_sizes").read_table().collect(),
        [(*key, size) for key, size in split_sizes.items()],
    )
    assert (out / "parts").names() == [
        "split_name=test",
        "split_name=train",
        "split_name=val",
    ]


def test_customers_are_assigned_to_balanced_folds(spark, small_data):
    fold_sizes = Counter(
        row.fold_no for row in preparation.stratified_folds(spark, small_data).collect()
    )
    assert (
        sorted(fold_sizes) == [0, 1, 2, 3, 4]
        and max(fold_sizes.values()) - min(fold_sizes.values()) <= 2
    )


def test_scaler_is_fit_on_training_split_only(spark, data_dir):
    scaled_by_id = {
        row.customer_id: row
        for row in preparation.scale_fitted_on_train(spark, data_dir).collect()
    }
    source_rows = run_sql(
        data_dir, sql.render_statement("typed_subscribers")
    ).to_pylist()
    for name in SCALED_FEATURES:
        train_values = [
            row[name]
            for row in source_rows
            if scaled_by_id[row["customer_id"]].split_name == "train"
        ]
        median = statistics.median(value for value in train_values if value is not None)
        imputed_values = [median if value is None else value for value in train_values]
        mean, stddev = statistics.fmean(imputed_values), statistics.pstdev(
            imputed_values
        )
        expected = [
            ((median if row[name] is None else row[name]) - mean) / stddev
            for row in source_rows
        ]
        assert [
            scaled_by_id[row["customer_id"]][name] for row in source_rows
        ] == pytest.approx(expected, abs=1e-10)
