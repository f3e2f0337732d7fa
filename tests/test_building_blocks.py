"""Tests for ranking, medians and category code lookups on skewed, multi-partition data."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.functions.literals import create_literal_df
from holdfast.operators.categories import fit_category_codes, with_category_code
from holdfast.operators.cleaning import clean
from holdfast.operators.encoding import FeatureEncoder, find_unseen_categories
from holdfast.operators.profiling import profile_numeric_columns
from holdfast.operators.ranking import (
    with_group_row_number,
    with_global_row_number,
    with_running_totals,
)
from holdfast.plans import preparation
from holdfast.schema import OPTIONAL_HEADINGS
from holdfast.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one group key and score."""
    return spark.range(0, 6000, 1, 5).selectExpr(
        "id",
        "if(id < 3000, 'hot', string(id div 7)) AS kind",
        "if(id < 3000, 1, abs(hash(id)) div 99999999) AS score",
    )


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_global_row_number_matches_window_and_spreads_ties_across_partitions(skewed):
    order_by = [F.desc("score"), "id"]
    ranked_df = with_global_row_number(skewed, order_by)
    assert_same_rows(
        ranked_df.collect(),
        skewed.withColumn(
            "n", F.row_number().over(Window.orderBy(*order_by))
        ).collect(),
    )
    assert max_partition_size(ranked_df) < 1500


def test_global_row_number_is_stable_after_shuffle_file_loss(spark, skewed):
    ranked_df = with_global_row_number(
        skewed.withColumn("draw", F.expr("reflect('java.lang.Math', 'random')")),
        ["draw", "id"],
    )
    expected = ranked_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(ranked_df.select("*").collect(), expected)


def test_group_row_number_matches_window(skewed):
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("id")))
    ).collect()
    for max_group_size in (None, 3000):
        ranked_df = with_group_row_number(
            skewed, ["kind"], [F.desc("id")], largest_group=max_group_size
        )
        assert_same_rows(ranked_df.collect(), expected)


def test_running_totals_match_window(skewed):
    window = Window.partitionBy("kind")
    expected_df = skewed.select(
        "*", F.sum("score").over(window.orderBy("id")), F.sum("score").over(window)
    )
    assert_same_rows(
        with_running_totals(skewed, ["kind"], ["id"], {"so_far": "score"}).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("n_rows", [1, 2, 1000, 1001])
def test_medians_are_exact(spark, n_rows):
    rng = random.Random(n_rows)
    generators = {
        "amounts": lambda: round(rng.uniform(0, 9000), 2),
        "clustered": lambda: 1000 + rng.random() * 1e-9,
        "tiny": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-40, -20),
        "huge": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
        "tied": lambda: rng.choice([0.0, -0.0, 1.0]),
        "sparse": lambda: rng.choice([None, None, rng.gauss(0, 1)]),
        "absent": lambda: None,
    }
    columns = {
        name: [generate() for _ in range(n_rows)]
        for name, generate in generators.items()
    }
    df = create_literal_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    for name, profile in profile_numeric_columns(df, list(columns)).items():
        non_null_values = [value for value in columns[name] if value is not None]
        assert profile.fill == (
            statistics.median(non_null_values) if non_null_values else None
        ), name
        assert (profile.n_rows, profile.n_missing) == (
            n_rows,
            n_rows - len(non_null_values),
        )


def test_salted_join_avoids_skew_when_code_table_is_too_large_to_broadcast(
    skewed, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    codes, _ = fit_category_codes(skewed.filter("id < 5000"), ["kind"])
    categories = sorted({row.kind for row in skewed.filter("id < 5000").collect()})
    expected = [
        (*row, categories.index(row.kind) if row.kind in categories else None)
        for row in skewed.collect()
    ]
    broadcast_df, salted_df = (
        with_category_code(skewed, "code", F.col("kind"), codes, ["id"], threshold)
        for threshold in (2**20, 0)
    )
    assert_same_rows(broadcast_df.collect(), expected)
    assert_same_rows(salted_df.collect(), expected)
    assert max_partition_size(salted_df.checkpoint()) < 1500


def test_cleaning_is_idempotent_and_preserves_contact_columns(spark, awkward_data):
    raw_df = read_table(spark, awkward_data, "subscribers")
    cleaned_df = clean(raw_df).customers
    assert_same_rows(clean(cleaned_df).customers.collect(), cleaned_df.collect())
    contact_columns = ["customer_id", *OPTIONAL_HEADINGS]
    assert_same_rows(
        cleaned_df.select(contact_columns).collect(),
        raw_df.select(contact_columns).collect(),
    )


def test_saved_encoder_reproduces_feature_table(spark, awkward_data, out):
    features_df = preparation.build_feature_table(spark, awkward_data, out.path).drop(
        "label"
    )
    encoder = FeatureEncoder.load(out / "encoder")
    assert [feature.name for feature in encoder.features if feature.needs_table] == [
        "payment_method"
    ]
    encoded_df = encoder.with_encoded(read_table(spark, awkward_data, "subscribers"))
    assert_same_rows(
        encoded_df.select("customer_id", *encoder.as_columns()).collect(),
        features_df.collect(),
    )


def test_encoder_handles_arbitrary_column_names_and_types(spark):
    schema = "customer_id string, `a.b c` string, flag boolean, amount float"
    rows = [
        ("1", "D2", True, 1.0),
        ("2", "D10", None, float("nan")),
        ("3", None, False, 2.0),
    ]
    df = create_literal_df(spark, rows, schema)
    encoder = FeatureEncoder.fit(df, df.columns[1:])
    encoded_df = encoder.with_encoded(df).select("customer_id", *encoder.as_columns())
    assert_same_rows(
        encoded_df.collect(),
        [("1", 1.0, 1.0, 1.0), ("2", 0.0, 0.0, 1.5), ("3", 0.0, 0.0, 2.0)],
    )


def test_finds_unseen_categories_in_high_cardinality_feature(skewed):
    encoder = FeatureEncoder.fit(skewed.filter("id < 5999"), ["kind"])
    requests_df = skewed.selectExpr("id AS request_id", "id AS requested_at", "kind")
    assert_same_rows(
        find_unseen_categories(requests_df, encoder).collect(),
        [("kind", "857", 1, 1 / 6000, 5999)],
    )
