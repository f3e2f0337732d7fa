"""Tests for linking tool calls to their results. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from holdfast.functions.literals import create_literal_df
from holdfast.llm import json_values
from holdfast.llm.json_schema import SchemaValidator
from holdfast.llm.tool_calls import link_tool_calls, topological_sort_calls

TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}
TURN_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"


def call(call_id, name="add", **arguments):
    return {"id": call_id, "name": name, "arguments": arguments}


def make_tool_call_turn(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def result(turn, call_id, conv_id=1):
    return conv_id, turn, "tool", f"result {turn}", None, call_id


def collect_linked_calls(spark, turns, **options):
    turns_df = (
        create_literal_df(spark, turns, TURN_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS place", "2 AS message", "3 AS call_id")
    )
    return (
        link_tool_calls(turns_df, TOOL_SCHEMAS, **options)
        .orderBy("conv_id", "position")
        .collect()
    )


def test_results_follow_calls_in_dependency_order(spark):
    nested_call = {
        "function": {"arguments": '{"y": "é", "x": 2.0}', "name": "add"},
        "id": "a",
        "type": "function",
    }
    turns = [
        (1, 0, "user", "Add.", None, None),
        make_tool_call_turn(1, call("b", x={"$result": "a"}), nested_call),
        result(2, "b"),
        (1, 3, "user", "Well?", None, None),
        result(4, "a"),
        make_tool_call_turn(5, call("c", x={"$result": "b"})),
        result(6, "c"),
    ]
    rows = collect_linked_calls(spark, turns * 2)
    assert [(row.turn, row.n_calls) for row in rows] == [
        (0, 0),
        (1, 2),
        (4, 0),
        (2, 0),
        (3, 0),
        (5, 1),
        (6, 0),
    ]
    assert not any(row.problems for row in rows)
    assert [row.message for row in rows[:3]] == [
        '{"content":"Add.","role":"user"}',
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{"x":2,"y":"é"},"id":"a","name":"add"},'
        '{"arguments":{"x":{"$result":"a"}},"id":"b","name":"add"}]}',
        '{"content":"result 4","name":"add","role":"tool","tool_call_id":"a"}',
    ]


@pytest.mark.parametrize("work", [{}, {"sieve_bits": 1}])
def test_reports_all_problems_without_dropping_turns(spark, work):
    expected_problems = {
        result(0, "a"): ["early_result a"],
        make_tool_call_turn(1, call("a", x="one")): ["invalid_arguments a $.x: type"],
        result(2, "a"): ["duplicate_result a"],
        make_tool_call_turn(3, call("a", x=1)): ["duplicate_call a"],
        make_tool_call_turn(4, call("b", "subtract")): [
            "unanswered_call b",
            "unknown_tool b",
        ],
        make_tool_call_turn(5, call("c", x={"$result": "c"})): ["circular_reference c"],
        result(6, "c"): [],
        make_tool_call_turn(7, call("d", x={"$result": "e"})): [
            "unanswered_call d",
            "unknown_reference e",
        ],
        make_tool_call_turn(8, {"id": "e", "name": "add", "arguments": "{oops"}): [
            "malformed_arguments e",
            "unanswered_call e",
        ],
        make_tool_call_turn(9, {"name": "add"}): ["malformed_calls"],
        (1, 10, "assistant", "", "[{", None): ["malformed_calls"],
        (1, 11, "assistant", "", "[]", None): [],
        result(12, None): ["orphan_result"],
        result(13, "b", conv_id=2): ["orphan_result b"],
        (1, 14, "narrator", None, None, None): ["unknown_role"],
        (None, None, None, None, None, None): [
            "no_conversation",
            "no_turn_number",
            "unknown_role",
        ],
    }
    rows = collect_linked_calls(
        spark, [*expected_problems, *list(expected_problems)[::3]], **work
    )
    assert len(rows) == len(expected_problems)
    assert {row.turn: row.problems for row in rows} == {
        turn[1]: problems for turn, problems in expected_problems.items()
    }
    assert all(
        row.message == json_values.canonical(json.loads(row.message)) for row in rows
    )


def test_messages_are_canonical_json_and_tied_turns_get_unique_positions(spark):
    texts = [
        "".join(map(chr, range(256))),
        "\\u001F \\\x1f 😀 ",
        "",
        None,
        "long \\" * 200_000 + "\x0b",
    ]
    rows = collect_linked_calls(
        spark, [(1, 0, "user", text, None, None) for text in texts]
    )
    assert {row.message for row in rows} == {
        json_values.canonical({"role": "user", "content": text}) for text in texts
    }
    assert len({row.position for row in rows}) == len(texts)


def test_reused_call_id_does_not_cause_row_explosion(spark):
    rows = collect_linked_calls(
        spark,
        [
            result(turn, "a") if turn % 2 else make_tool_call_turn(turn, call("a", x=1))
            for turn in range(3000)
        ],
    )
    assert len(rows) == 3000 and [row.turn for row in rows if not row.problems] == [
        0,
        1,
    ]


def test_handles_missing_tool_columns_and_empty_input(spark):
    turns_df = create_literal_df(
        spark,
        [(1, 0, "user", "Hi")],
        "conv_id long, turn int, role string, text string",
    )
    assert (
        link_tool_calls(turns_df, {}).first().message
        == '{"content":"Hi","role":"user"}'
    )
    assert collect_linked_calls(spark, []) == []


def test_accepts_tool_calls_as_array_column(spark):
    turns_df = create_literal_df(
        spark, [make_tool_call_turn(0, call("a", x=1)), result(1, "a")], TURN_SCHEMA
    )
    calls_schema = "array<struct<id: string, name: string, arguments: struct<x: int>>>"
    typed_df = turns_df.withColumn(
        "tool_calls", F.from_json("tool_calls", calls_schema)
    ).selectExpr("*", "1 AS ROLE")
    expected_df, actual_df = (
        link_tool_calls(df, TOOL_SCHEMAS).orderBy("position").drop("position")
        for df in (turns_df, typed_df)
    )
    assert (rows := actual_df.collect()) == expected_df.collect() and not any(
        row.problems for row in rows
    )


def test_topological_sort_respects_dependencies():
    rng = random.Random(1)
    for _ in range(50):
        ids = [str(i) for i in rng.sample(range(10), 10)]
        dependencies = [
            {other_id for other_id in ids if other_id < call_id and rng.random() < 0.3}
            for call_id in ids
        ]
        order, unresolved = topological_sort_calls(ids, dependencies)
        assert sorted(order) == list(range(10)) and not unresolved
        assert all(
            dependencies[i] <= {ids[j] for j in order[:position]}
            for position, i in enumerate(order)
        )
    assert topological_sort_calls(
        ["a", "b", "c", "d"], [{"b"}, {"a"}, set(), {"a"}]
    ) == ([2], [0, 1, 3])


@pytest.mark.parametrize(
    ("schema", "good", "bad", "violation"),
    [
        ({"type": ["integer", "null"]}, None, True, "$: type"),
        ({"type": "number", "exclusiveMaximum": 2}, 1.5, 2, "$: exclusiveMaximum"),
        ({"enum": [1, "a"]}, 1, True, "$: enum"),
        ({"const": None}, None, 0, "$: const"),
        ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, 3, 2, "$: anyOf"),
        ({"allOf": [{"maxLength": 1}]}, "😀", "ab", "$: maxLength"),
        ({"pattern": "^a"}, "ab", "ba", "$: pattern"),
        (
            {"items": {"required": ["k"]}},
            [{"k": 1}],
            [{"k": 1}, {}],
            "$[1].k: required",
        ),
        (
            {"properties": {"k": True}, "additionalProperties": False},
            {"k": 1},
            {"j": 1},
            "$.j: not allowed",
        ),
        ({"enum": [[1.0]]}, [1], [True], "$: enum"),
        ({"multipleOf": 0.1}, 0.3, 0.35, "$: multipleOf"),
        (
            {"uniqueItems": True},
            [1, True],
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            "$: uniqueItems",
        ),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            ["a"],
            ["a", 1],
            "$[1]: not allowed",
        ),
        (
            {"patternProperties": {"^x": True}, "additionalProperties": False},
            {"xy": 1},
            {"y": 1},
            "$.y: not allowed",
        ),
        ({"oneOf": [{"minimum": 1}, {"maximum": 2}]}, 3, 2, "$: oneOf"),
        (
            {"oneOf": [{"items": {"const": 1}}, {"items": {"const": 2}}]},
            [{"$result": "a"}],
            [3],
            "$: oneOf",
        ),
        ({"not": {"items": {"const": 1}}}, [{"$result": "a"}], [1], "$: not"),
        (
            {"items": {"$ref": "#/$defs/a~1b"}, "$defs": {"a/b": {"type": "string"}}},
            ["a"],
            [1],
            "$[0]: type",
        ),
        ({"type": "array", "items": {"$ref": "#"}}, [[[]]], [[1]], "$[0][0]: type"),
    ],
)
def test_schema_keywords(schema, good, bad, violation):
    assert [
        list(SchemaValidator(schema).violations(value)) for value in (good, bad)
    ] == [[], [violation]]


@pytest.mark.parametrize(
    "schema",
    [
        {"properties": {"a": {"if": True}}},
        {"items": [True]},
        {"pattern": "("},
        {"$ref": "#/$defs/absent"},
        {"$ref": "other.json"},
        {"anyOf": [{"$ref": "#/$defs/a"}], "$defs": {"a": {"$ref": "#"}}},
        {
            "allOf": [{"items": {"$ref": "#/$defs/a"}}, {"$ref": "#/$defs/a"}],
            "$defs": {"a": {"$ref": "#"}},
        },
    ],
)
def test_rejects_invalid_or_unsupported_schema(schema):
    with pytest.raises(ValueError, match="schema"):
        SchemaValidator(schema)


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", '"\\ud800"', "[" * 70 + "]" * 70, "[" * 100_000, "{} x"],
    ids=range(6),
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)
