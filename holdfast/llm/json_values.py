"""Strict parsing and canonical serialization of the JSON in tool calls."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

_MAX_DEPTH = 64


def parse(text: str) -> object:
    """Parse a JSON string, converting whole numbers to integers.

    Raises ValueError for malformed JSON and for values that can't be canonicalized or traversed safely:
    non-finite numbers, lone surrogates, and nesting beyond 64 levels.
    """
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    level = [value]
    for _ in range(_MAX_DEPTH):
        if not (
            level := [child for parent in level for child in _get_children(parent)]
        ):
            return value
    raise ValueError("nested too deeply")


def canonical(value: object) -> str:
    """Serialize `value` to canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def iter_references(value: object) -> Iterator[str]:
    """Recursively yield the id in every `{"$result": id}` reference to another call's result."""
    if is_reference(value):
        yield value["$result"]
    else:
        for child in _get_children(value):
            yield from iter_references(child)


def is_reference(value: object) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$result"), str)
    )


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) < 1 << 53 else number


def _get_children(value: object) -> list:
    return (
        list(value.values())
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )
