"""Edge cases with hand-computed expected results, using synthetic multi-file tables."""

from datetime import datetime

import pytest

from holdfast.plans import evaluation, exploration, preparation
from tests.support import assert_same_rows, write_tables

NOW = datetime(2025, 3, 1)


@pytest.fixture
def tables(small_data, tmp_path):
    return lambda **rows_by_table: write_tables(small_data, tmp_path, rows_by_table)


def make_rows(column_names, *values):
    return [
        dict(zip(column_names.split(), row, strict=True), received_at=NOW)
        for row in values
    ]


def assert_columns(df, column_names, *expected):
    assert_same_rows(df.select(*column_names.split()).collect(), expected)


def test_constant_column_scales_to_zero_and_has_undefined_correlation(spark, tables):
    customers = [(f"c{i}", i % 70, 63.7, str(i * 3), "No") for i in range(4000)]
    data_dir = tables(
        subscribers=make_rows(
            "customer_id tenure monthly_charges total_charges churn", *customers
        )
    )
    for job in (preparation.build_feature_table, preparation.scale_fitted_on_train):
        assert_columns(
            job(spark, data_dir).select("monthly_charges").distinct(),
            "monthly_charges",
            (0.0,),
        )
    correlations_df = exploration.correlation_matrix(spark, data_dir).dropna()
    assert_columns(correlations_df, "column_a column_b", ("total_charges", "tenure"))


def test_tied_scores_get_half_credit_in_auc(spark, tables):
    outcomes = {
        "a": (0.9, "Yes"),
        "b": (0.5, "Yes"),
        "c": (0.5, "No"),
        "d": (0.5, "yes"),
        "e": (0.1, None),
    }
    data_dir = tables(
        subscribers=make_rows(
            "customer_id churn",
            *((customer_id, churn) for customer_id, (_, churn) in outcomes.items()),
        ),
        holdout_scores=make_rows(
            "model_name customer_id churn_proba",
            *(
                ("m", customer_id, proba)
                for customer_id, (proba, _) in outcomes.items()
            ),
        ),
    )
    assert_columns(
        evaluation.model_metrics(spark, data_dir),
        "accuracy precision recall auc",
        (0.8, 1.0, 0.5, 5 / 6),
    )
    assert_columns(
        evaluation.roc_points(spark, data_dir),
        "threshold tpr fpr",
        (0.9, 0.5, 0.0),
        (0.5, 1.0, 2 / 3),
        (0.1, 1.0, 1.0),
    )


def test_imputation_interpolates_median_and_breaks_mode_ties_by_lowest_value(
    spark, tables
):
    raw_rows = [
        ("a", "1", "b"),
        ("b", "2", "b"),
        ("c", "5", "B"),
        ("d", "1e2", "B"),
        ("e", "1,204.00", None),
    ]
    cleaned_df = preparation.clean_customers(
        spark,
        tables(subscribers=make_rows("customer_id total_charges contract", *raw_rows)),
    )
    assert_columns(
        cleaned_df.filter("customer_id = 'e'"), "total_charges contract", (3.5, "B")
    )
