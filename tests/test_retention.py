"""Tests for rule-based and service-generated retention plans, using stub services with synthetic responses."""

import io
import json
from pathlib import Path

import pytest

from holdfast.plans import retention, sql, streams
from tests.brute_force import round_half_even
from tests.support import assert_matches_sql, assert_same_rows, run_sql, read_table_rows

HEADINGS = [
    "【风险概览】",
    "【流失原因分析】",
    "【针对性挽留措施】",
    "【通用挽留措施】",
    "【执行建议】",
]


def collect_rule_plans(spark, data_dir):
    return {
        row.customer_id: row.plan_text
        for row in retention.rule_retention_plans(spark, data_dir).collect()
    }


def test_rule_plan_sections_contain_expected_content(spark, data_dir):
    plans_df = retention.rule_retention_plans(spark, data_dir)
    assert_matches_sql(plans_df.drop("plan_text"), data_dir, "rule_plan_parts")
    risk_labels = {
        row["risk_level"]: row["risk_label"]
        for row in read_table_rows(data_dir, "risk_policies")
    }
    for plan in plans_df.collect():
        heading_offsets = [plan.plan_text.index(heading) for heading in HEADINGS]
        sections = [
            plan.plan_text[start:end]
            for start, end in zip([0, *heading_offsets], heading_offsets)
        ]
        phone = [plan.masked_phone] if plan.masked_phone else []
        expected = [
            [plan.customer_id],
            [risk_labels[plan.risk_level]],
            plan.reasons,
            plan.measures + phone,
            plan.strategies,
        ]
        assert all(
            fragment in section
            for section, fragments in zip(sections, expected)
            for fragment in fragments
        )


def test_failed_service_call_falls_back_to_rule_plan(spark, awkward_data, out):
    def stub_service(prompt):
        outcome = len(prompt) % 3
        if outcome == 0:
            raise TimeoutError
        return (
            None if outcome == 1 else f"assistant\n方案方案：{prompt.splitlines()[0]}。"
        )

    prompts = dict(retention.retention_prompts(spark, awkward_data).collect())
    rule_plans = collect_rule_plans(spark, awkward_data)
    plans = retention.generate_plans_by_service(
        spark, awkward_data, out.path, stub_service
    ).collect()
    assert sorted(plan.customer_id for plan in plans) == sorted(prompts)
    for plan in plans:
        if len(prompts[plan.customer_id]) % 3 == 2:
            assert plan[2:] == ("service", None, f"方案：客户ID: {plan.customer_id}。")
        else:
            assert (plan.plan_source, plan.plan_text) == (
                "rule",
                rule_plans[plan.customer_id],
            ) and plan.failure

    assert_same_rows(
        retention.generate_plans_by_service(
            spark, awkward_data, out.path, stub_service
        ).collect(),
        plans,
    )


def test_each_request_gets_its_own_prompt_and_plan(spark, awkward_data, out):
    def stub_service(prompt):
        if len(prompt) % 2:
            raise TimeoutError
        return f"assistant\n{prompt.splitlines()[0]}。"

    requests = {
        row["request_id"]: row
        for row in read_table_rows(awkward_data, "score_requests")
    }
    display_names = {
        row["feature"]: row["display_name"]
        for row in read_table_rows(awkward_data, "model_features")
    }
    risk_labels = {
        row["risk_level"]: row["risk_label"]
        for row in read_table_rows(awkward_data, "risk_policies")
    }
    scores = {
        row["request_id"]: row
        for row in run_sql(
            awkward_data, sql.render_statement("scored_requests")
        ).to_pylist()
    }
    plans = retention.request_plans_by_service(
        spark, awkward_data, out.path, stub_service
    ).collect()
    assert sorted(plan.request_id for plan in plans) == sorted(scores)
    assert (out / "rejected_requests").read_table().count() == len(requests) - len(
        scores
    )
    for plan in plans:
        request, score = requests[plan.request_id], scores[plan.request_id]
        display_id = (
            "DEMO" if request["customer_id"] is None else request["customer_id"]
        )
        percent, top_features = (
            f"{100 * round_half_even(score['churn_proba'], 3):.1f}%",
            score["top_features"],
        )
        descriptions = [
            f"{display_names[feature]}：{request[feature]}" for feature in top_features
        ]
        assert (plan.customer_id, plan.risk_level) == (
            request["customer_id"],
            score["risk_level"],
        )
        assert (
            plan.analysis_text
            == f"该客户流失概率为 {percent}，主要风险因素为：{'、'.join(descriptions[:3])}。"
        )
        assert plan.prompt.startswith(
            f"客户ID: {display_id}\n流失概率: {percent}  风险等级: {risk_labels[plan.risk_level]}\n\n"
        )
        assert all(
            f"\n  {rank}. {text}（贡献度: 0." in plan.prompt
            for rank, text in enumerate(descriptions, 1)
        )
        if len(plan.prompt) % 2:
            assert (plan.plan_source, plan.service_plan) == ("rule", None)
            assert all(
                fragment in plan.plan_text
                for fragment in (display_id, plan.analysis_text, *HEADINGS)
            )
        else:
            assert plan[-3:] == (
                "service",
                f"客户ID: {display_id}。",
                f"客户ID: {display_id}。",
            )
    assert (
        (out / "plans")
        .read_table()
        .filter("(failure IS NULL) != (plan_source = 'service')")
        .isEmpty()
    )

    request = requests[plans[0].request_id]
    assert (
        retention.plan_for_request(spark, awkward_data, request, stub_service)
        .asDict()
        .items()
        >= plans[0].asDict().items()
    )
    with pytest.raises(ValueError, match="lacks tenure"):
        retention.plan_for_request(
            spark, awkward_data, request | {"tenure": None}, stub_service
        )


def test_all_plans_are_rule_based_without_service(spark, small_data):
    assert {
        plan.plan_source
        for plan in retention.generate_plans_by_service(spark, small_data).collect()
    } == {"rule"}
