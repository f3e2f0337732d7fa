"""Tests for the physical plan properties that let jobs scale to large inputs."""

import re

import pytest

from holdfast.plans import evaluation, exploration, preparation, reporting, scoring


@pytest.fixture
def plan_of(spark, small_data, spark_settings, capsys):
    """Return a function that captures a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(job) -> str:
        job(spark, small_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        scoring.rule_propensity,
        scoring.attribution_by_importance,
        scoring.attribution_by_zeroing,
        exploration.churn_reason_tags,
        preparation.stratified_folds,
        preparation.scale_fitted_on_train,
        reporting.approx_risk_rank,
        reporting.top_risk_customers,
    ],
)
def test_per_customer_jobs_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not re.search("Exchange|Python|Arrow", plan_of(job))


def test_roc_curve_avoids_redundant_shuffles_and_sorts(plan_of):
    assert not re.search(
        r"Exchange \w+partitioning|Sort|Window", plan_of(evaluation.roc_points)
    )
    assert (
        len(
            re.findall(
                r"Exchange \w+partitioning|Sort|Window",
                plan_of(evaluation.model_metrics),
            )
        )
        == 1
    )


def test_city_call_lists_apply_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"hashpartitioning\(city.*\n.*WindowGroupLimit.*Partial",
        plan_of(reporting.city_call_lists),
    )


def test_threshold_sweep_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<customer_id:string,churn:string>" in plan_of(
        evaluation.threshold_sweep
    )
