"""Normalize chat logs with tool use into canonical messages, ordering each result directly after its call.

Logged results may be late, out of order, duplicated or missing. Calls and results are
hash-joined on conversation and call id. A call may reference another call's result with
`{"$result": id}` in its arguments, so the calls in a turn are sorted topologically.

Conversations are never collected: sort keys define the order, and tasks process turns individually.
Linking and cross-turn validation use a projection without text. Text is shuffled only for results and
for potentially invalid or duplicate turns; all other turns are converted to messages map-side.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from holdfast.llm import json_values
from holdfast.llm.frames import (
    BLOOM_FILTER_BITS,
    checkpoint_and_release,
    alias_passthrough_columns,
    distribute_package,
    split_by_bloom_filter,
)
from holdfast.llm.json_schema import SchemaValidator

ROLES = ("system", "user", "assistant", "tool")

_CALL_SUMMARY_SCHEMA = "parsed struct<calls: array<struct<call_id: string, name: string>>, needs: array<string>>"
_VALIDATED_CALLS_SCHEMA = (
    "parsed struct<json: string, n_calls: long, problems: array<string>>"
)
_CALL_KEY = ["conv_id", "call_id"]


def link_tool_calls(
    turns: DataFrame, schemas: Mapping[str, dict], sieve_bits: int = BLOOM_FILTER_BITS
) -> DataFrame:
    """Build a canonical JSON `message` for each distinct row of `turns`, with its `position` and `problems`.

    `turns` requires `conv_id`, `turn`, `role` and `text`. Optional columns are `tool_calls` (an array or JSON array
    string of objects with id, name and arguments; the last two may be nested in "function") and, for results,
    `tool_call_id`. Other columns are ignored. `schemas` maps each tool to a JSON Schema for its arguments;
    a schema that `SchemaValidator` doesn't support raises ValueError before any turn is read.

    Returns `conv_id`, `position`, `turn`, `role`, `message`, `n_calls` and `problems`. Sorting a conversation by
    `position` gives its canonical order. Only exact duplicates are dropped; other issues are listed in `problems`:

    - on any turn: `no_conversation`, `no_turn_number` (sorted last), `unknown_role`
    - on a turn with calls: `malformed_calls`, `malformed_arguments`, `unknown_tool`, `invalid_arguments`,
      `duplicate_call` (the first use of an id gets the result), `unanswered_call`, `circular_reference`,
      `unknown_reference` (no earlier call has the id)
    - on a result: `orphan_result`, `early_result` (logged before its call), `duplicate_result` (all but the first)

    Null text becomes null content. Ties on turn number are broken by a content hash.
    `sieve_bits`, the Bloom filter size, only affects performance; set it well above the invalid and duplicate turn count.
    """
    validate = partial(
        _validate_calls,
        schemas={name: SchemaValidator(schema) for name, schema in schemas.items()},
    )
    df = _with_log_position(turns)
    is_result = F.col("role").eqNullSafe("tool")
    metadata = _with_parsed_calls(
        df.select("conv_id", "place", "call_id", "tool_calls"),
        _summarize_calls,
        _CALL_SUMMARY_SCHEMA,
    )
    metadata = checkpoint_and_release(metadata)
    links = checkpoint_and_release(_link_calls_to_results(metadata))
    invalid_turns = checkpoint_and_release(_find_invalid_turns(metadata, links))

    df = df.withColumn("key", F.struct("conv_id", "place"))
    flagged, unflagged = split_by_bloom_filter(df, invalid_turns, ["key"], sieve_bits)
    flagged = flagged.dropDuplicates(["key"]).join(invalid_turns, "key", "left")
    linked = flagged.unionByName(
        unflagged.where(is_result), allowMissingColumns=True
    ).drop("key")
    linked = linked.join(links.hint("shuffle_hash"), _CALL_KEY, "left")
    df = linked.unionByName(
        unflagged.where(~is_result).drop("key"), allowMissingColumns=True
    )
    return _build_messages(_with_parsed_calls(df, validate, _VALIDATED_CALLS_SCHEMA))


def _extract_calls(metadata: DataFrame) -> DataFrame:
    calls = metadata.select(
        "conv_id", "place", F.posexplode("parsed.calls").alias("step", "call")
    )
    calls = calls.select(
        "conv_id", "call.call_id", F.struct("place", "step", "call.name").alias("call")
    )
    return calls.dropna(subset=_CALL_KEY)


def _link_calls_to_results(metadata: DataFrame) -> DataFrame:
    """Return the `first_call` and `first_result` for each call id in a conversation."""
    # Aggregate both sides to one row per join key first, so a heavily reused id can't cause join fan-out.
    first_calls = (
        _extract_calls(metadata)
        .groupBy(*_CALL_KEY)
        .agg(F.min("call").alias("first_call"))
    )
    first_results = (
        metadata.dropna(subset=_CALL_KEY)
        .groupBy(*_CALL_KEY)
        .agg(F.min("place").alias("first_result"))
    )
    return first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")


def _find_invalid_turns(metadata: DataFrame, links: DataFrame) -> DataFrame:
    """Return the `key` and `faults` of each turn that is duplicated or fails cross-turn validation."""
    call_problem = (
        F.when(F.col("call") != F.col("first_call"), _format_problem("duplicate_call"))
        .when(F.col("first_result").isNull(), _format_problem("unanswered_call"))
        .alias("problem")
    )
    invalid_calls = (
        _extract_calls(metadata)
        .join(links, _CALL_KEY)
        .select("conv_id", "call.place", call_problem)
        .dropna()
    )
    references = metadata.select(
        "conv_id", "place", F.explode("parsed.needs").alias("call_id")
    ).dropna()
    is_unresolved = F.col("first_call").isNull() | (
        F.col("first_call.place") > F.col("place")
    )
    unresolved = references.join(links, _CALL_KEY, "left").where(is_unresolved)
    unresolved = unresolved.select(
        "conv_id", "place", _format_problem("unknown_reference").alias("problem")
    )
    duplicates = (
        metadata.groupBy("conv_id", "place")
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    problems = invalid_calls.union(unresolved).unionByName(
        duplicates, allowMissingColumns=True
    )
    return problems.groupBy(F.struct("conv_id", "place").alias("key")).agg(
        F.collect_set("problem").alias("faults")
    )


def topological_sort_calls(
    ids: list[str | None], dependencies: list[set[str]]
) -> tuple[list[int], list[int]]:
    """Sort calls with Kahn's algorithm, breaking ties by log order. Return the sorted and cycle-blocked indices."""
    first_index_by_id = {
        call_id: index for index, call_id in reversed(list(enumerate(ids)))
    }
    dependents = defaultdict(list)
    in_degree = [0] * len(ids)
    for index, dependency_ids in enumerate(dependencies):
        for call_id in dependency_ids & first_index_by_id.keys():
            dependents[first_index_by_id[call_id]].append(index)
            in_degree[index] += 1
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for index in dependents[order[-1]]:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)
    return order, [index for index, degree in enumerate(in_degree) if degree]


def _with_log_position(turns: DataFrame) -> DataFrame:
    """Add `place`, a log position shared only by exact duplicates, and the `call_id` of each tool result."""
    turns = alias_passthrough_columns(
        turns, ("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    )
    if "tool_calls" in turns.columns and isinstance(
        turns.schema["tool_calls"].dataType, ArrayType
    ):
        turns = turns.withColumn("tool_calls", F.to_json("tool_calls"))
    optional_cols = (
        (F.col(name) if name in turns.columns else F.lit(None))
        .cast("string")
        .alias(name)
        for name in ("tool_calls", "tool_call_id")
    )
    df = turns.select(
        "conv_id", F.col("turn").cast("long"), "role", "text", *optional_cols
    )
    content_hash = F.xxhash64(
        F.to_json(F.struct("role", "text", "tool_calls", "tool_call_id"))
    )
    log_position = F.struct(
        F.coalesce("turn", F.lit(2**63 - 1)).alias("turn"), content_hash.alias("tie")
    )
    return df.withColumns(
        {
            "place": log_position,
            "call_id": F.when(F.col("role") == "tool", F.col("tool_call_id")),
        }
    )


def _with_parsed_calls(
    df: DataFrame, parser: Callable[[str], dict], schema: str
) -> DataFrame:
    """Replace `tool_calls` with a `parsed` column by applying `parser` to each non-null value."""
    distribute_package(df.sparkSession)
    parsed_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(parsed_schema["parsed"].dataType)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [
                None if text is None else parser(text)
                for text in batch["tool_calls"].to_pylist()
            ]
            yield batch.append_column("parsed", pa.array(parsed, arrow_type))

    return df.mapInArrow(
        parse_batches, StructType(df.schema.fields + parsed_schema.fields)
    ).drop("tool_calls")


def _summarize_calls(text: str) -> dict:
    """Return a turn's calls in topological order and the ids they reference outside the turn."""
    calls, _, external_ids = _resolve_call_order(_parse_calls(text) or [])
    return {
        "calls": [{"call_id": call["id"], "name": call["name"]} for call in calls],
        "needs": sorted(external_ids),
    }


def _validate_calls(text: str, schemas: Mapping[str, SchemaValidator]) -> dict:
    """Return a turn's sorted calls as canonical JSON, with any problems detectable within the turn."""
    if (parsed_calls := _parse_calls(text)) is None:
        return {
            "json": json_values.canonical(text),
            "n_calls": 0,
            "problems": ["malformed_calls"],
        }
    calls, blocked_ids, _ = _resolve_call_order(parsed_calls)
    problems = [problem for call in calls for problem in _validate_call(call, schemas)]
    return {
        "json": json_values.canonical(calls) if calls else None,
        "n_calls": len(calls),
        "problems": problems
        + [f"circular_reference {call_id}" for call_id in blocked_ids],
    }


def _parse_calls(text: str) -> list[dict] | None:
    """Parse a JSON array of tool calls, returning None for any other input."""
    try:
        raw_calls = json_values.parse(text)
    except ValueError:
        return None
    calls = (
        [_normalize_call(call) for call in raw_calls]
        if isinstance(raw_calls, list)
        else [None]
    )
    return None if None in calls else calls


def _resolve_call_order(calls: list[dict]) -> tuple[list[dict], list[str], set[str]]:
    """Return the calls in topological order, the ids blocked by a cycle, and the ids of external dependencies."""
    ids = [call["id"] for call in calls]
    dependencies = [
        set(json_values.iter_references(call["arguments"])) for call in calls
    ]
    runnable, blocked = topological_sort_calls(ids, dependencies)
    external_ids = set().union(*dependencies) - set(ids)
    return (
        [calls[index] for index in runnable + blocked],
        [ids[index] for index in blocked],
        external_ids,
    )


def _normalize_call(call: object) -> dict | None:
    """Normalize a call to id, name and arguments, parsing JSON string arguments. Return None if it isn't a call."""
    function = call.get("function", call) if isinstance(call, dict) else None
    if (
        not isinstance(function, dict)
        or not isinstance(call.get("id"), str)
        or not isinstance(function.get("name"), str)
    ):
        return None
    arguments = function.get("arguments", {})
    if isinstance(arguments, str):
        with suppress(ValueError):
            arguments = json_values.parse(arguments)
    return {"id": call["id"], "name": function["name"], "arguments": arguments}


def _validate_call(call: dict, schemas: Mapping[str, SchemaValidator]) -> list[str]:
    if not isinstance(call["arguments"], dict):
        return [f"malformed_arguments {call['id']}"]
    if call["name"] not in schemas:
        return [f"unknown_tool {call['id']}"]
    violations = schemas[call["name"]].violations(call["arguments"])
    return [f"invalid_arguments {call['id']} {violation}" for violation in violations]


def _format_problem(problem_type: str) -> Column:
    return F.concat_ws(" ", F.lit(problem_type), "call_id")


def _build_messages(df: DataFrame) -> DataFrame:
    is_result = F.col("role") == "tool"
    call = F.col("first_call")
    is_first_result = F.col("place") == F.col("first_result")
    sort_key = F.when(is_first_result, call["place"]).otherwise(F.col("place"))
    step = F.when(is_first_result, call["step"] + 1).otherwise(0)
    problems = F.array(
        F.when(F.col("conv_id").isNull(), "no_conversation"),
        F.when(F.col("turn").isNull(), "no_turn_number"),
        F.when(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), "unknown_role"),
        F.when(is_result & call.isNull(), _format_problem("orphan_result"))
        .when(~is_first_result, _format_problem("duplicate_result"))
        .when(
            F.col("place.turn") < call["place"]["turn"], _format_problem("early_result")
        ),
    )
    empty = F.array().cast("array<string>")
    problems = F.concat(
        F.array_compact(problems),
        F.coalesce("parsed.problems", empty),
        F.coalesce("faults", empty),
    )
    # Fields are sorted by key. concat_ws omits any that evaluate to null.
    json_fields = [
        F.concat(
            F.lit('"content":'), F.coalesce(_quoted(F.col("text")), F.lit("null"))
        ),
        F.concat(F.lit('"name":'), _quoted(call["name"])),
        F.concat(F.lit('"role":'), F.coalesce(_quoted(F.col("role")), F.lit("null"))),
        F.concat(F.lit('"tool_call_id":'), _quoted(F.col("tool_call_id"))),
        F.concat(F.lit('"tool_calls":'), F.col("parsed.json")),
    ]
    return df.select(
        "conv_id",
        F.struct(
            sort_key["turn"].alias("turn"),
            sort_key["tie"].alias("tie"),
            step.alias("step"),
        ).alias("position"),
        "turn",
        "role",
        F.concat(F.lit("{"), F.concat_ws(",", *json_fields), F.lit("}")).alias(
            "message"
        ),
        F.coalesce("parsed.n_calls", F.lit(0)).alias("n_calls"),
        F.array_sort(F.array_distinct(problems)).alias("problems"),
    )


def _quoted(text: Column) -> Column:
    """JSON-encode a non-null string like `json_values.canonical`, lowercasing Spark's control character escapes."""
    json_array = F.to_json(F.array(text))
    quoted = spark_quoted = F.substring(json_array, 2, F.length(json_array) - 2)
    for digit in "ABCDEF":
        quoted = F.regexp_replace(
            quoted, rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}", f"$1{digit.lower()}"
        )
    return F.when(text.rlike(r"[\x0B\x0E\x0F\x1A-\x1F]"), quoted).when(
        text.isNotNull(), spark_quoted
    )
