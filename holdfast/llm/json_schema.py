"""Validate tool call arguments against JSON Schemas (draft 2020-12)."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from fractions import Fraction
from urllib.parse import unquote

from holdfast.llm.json_values import canonical, is_reference, parse, iter_references

Subschema = dict | bool

_TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "boolean": bool,
    "null": type(None),
    "integer": int,
}
_NUMBER_RULES = {
    "minimum": operator.ge,
    "maximum": operator.le,
    "exclusiveMinimum": operator.gt,
    "exclusiveMaximum": operator.lt,
    "multipleOf": lambda number, divisor: Fraction(str(number)) % Fraction(str(divisor))
    == 0,
}
_SIZE_KEYWORDS = {
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
    dict: ("minProperties", "maxProperties"),
}
_UNSUPPORTED_KEYWORDS = {
    "$dynamicRef",
    "contains",
    "dependencies",
    "dependentRequired",
    "dependentSchemas",
    "if",
    "propertyNames",
    "unevaluatedItems",
    "unevaluatedProperties",
}


class SchemaValidator:
    """Validates values against a JSON Schema.

    Supports type, enum, const, allOf, anyOf, oneOf, not, local $ref, numeric and size bounds,
    multipleOf, pattern, prefixItems, items, uniqueItems, required, properties, patternProperties and
    additionalProperties. Annotations such as description and format are ignored. A schema with any other
    constraint raises ValueError on construction, rather than accepting invalid values later.
    """

    def __init__(self, root: Subschema):
        self._root = parse(canonical(root))
        self._vet(self._root, (), set())

    def violations(self, value: object) -> Iterator[str]:
        """Yield each violation in a parsed `value` as "path: keyword". `$result` references are treated as wildcards."""
        return self._violations(value, self._root, "$")

    def _vet(
        self, schema: Subschema, ref_chain: tuple[str, ...], visited: set[int]
    ) -> None:
        """Reject invalid or unsupported schemas. `ref_chain` holds the refs followed without descending into the value."""
        if isinstance(schema, bool):
            return
        if not isinstance(schema, dict):
            raise ValueError(f"{schema!r} is not a schema")
        if unsupported := sorted(_UNSUPPORTED_KEYWORDS & schema.keys()):
            raise ValueError(f"the schema keywords {unsupported} are not supported")
        for pattern in [
            schema.get("pattern", ""),
            *schema.get("patternProperties", {}),
        ]:
            try:
                re.compile(pattern)
            except re.error as error:
                raise ValueError(
                    f"the schema pattern {pattern!r} is not supported: {error}"
                ) from error
        if (pointer := schema.get("$ref")) in ref_chain:
            raise ValueError(f"the schema at {pointer} is defined by itself")
        if pointer is not None:
            self._vet(self._at(pointer), (*ref_chain, pointer), visited)
        for subschema in [
            *schema.get("allOf", []),
            *schema.get("anyOf", []),
            *schema.get("oneOf", []),
            schema.get("not", True),
        ]:
            self._vet(subschema, ref_chain, visited)
        if id(schema) in visited:
            return
        visited.add(id(schema))
        property_schemas = [
            *schema.get("properties", {}).values(),
            *schema.get("patternProperties", {}).values(),
        ]
        item_schemas = [*schema.get("prefixItems", []), schema.get("items", True)]
        for subschema in [
            *property_schemas,
            schema.get("additionalProperties", True),
            *item_schemas,
        ]:
            self._vet(subschema, (), visited)

    def _at(self, pointer: str) -> Subschema:
        prefix, *tokens = unquote(pointer).split("/")
        try:
            node = {"#": self._root}[prefix]
            for token in tokens:
                node = node[
                    (
                        int(token)
                        if isinstance(node, list)
                        else token.replace("~1", "/").replace("~0", "~")
                    )
                ]
        except (LookupError, TypeError, ValueError) as error:
            raise ValueError(f"{pointer} points to nothing in the schema") from error
        return node

    def _violations(self, value: object, schema: Subschema, path: str) -> Iterator[str]:
        if schema is False:
            yield f"{path}: not allowed"
        if isinstance(schema, bool) or is_reference(value):
            return
        yield from (
            f"{path}: {keyword}" for keyword in _find_violated_keywords(value, schema)
        )
        yield from (
            f"{path}: {keyword}" for keyword in self._broken_choices(value, schema)
        )
        for subschema in schema.get("allOf", []) + (
            [self._at(schema["$ref"])] if "$ref" in schema else []
        ):
            yield from self._violations(value, subschema, path)
        if isinstance(value, list):
            prefix_schemas = schema.get("prefixItems", [])
            for i, item in enumerate(value):
                subschema = (
                    prefix_schemas[i]
                    if i < len(prefix_schemas)
                    else schema.get("items", True)
                )
                yield from self._violations(item, subschema, f"{path}[{i}]")
        if isinstance(value, dict):
            yield from (
                f"{path}.{name}: required"
                for name in schema.get("required", [])
                if name not in value
            )
            for name in sorted(value):
                for subschema in _get_property_schemas(name, schema):
                    yield from self._violations(
                        value[name], subschema, f"{path}.{name}"
                    )

    def _broken_choices(self, value: object, schema: dict) -> Iterator[str]:
        def count_matches(subschemas: list[Subschema]) -> int:
            return sum(
                not any(self._violations(value, subschema, "$"))
                for subschema in subschemas
            )

        if "anyOf" in schema and not count_matches(schema["anyOf"]):
            yield "anyOf"
        # A value containing `$result` references may match more subschemas than it will once they are resolved.
        if (
            "oneOf" in schema
            and (count := count_matches(schema["oneOf"])) != 1
            and not (count and list(iter_references(value)))
        ):
            yield "oneOf"
        if (
            "not" in schema
            and count_matches([schema["not"]])
            and not list(iter_references(value))
        ):
            yield "not"


def _get_property_schemas(name: str, schema: dict) -> list[Subschema]:
    subschemas = [
        subschema
        for pattern, subschema in schema.get("patternProperties", {}).items()
        if re.search(pattern, name)
    ]
    if name in schema.get("properties", {}):
        subschemas.append(schema["properties"][name])
    return subschemas or [schema.get("additionalProperties", True)]


def _find_violated_keywords(value: object, schema: dict) -> Iterator[str]:
    value_type = type(value)
    is_number = type(value) in (int, float)
    type_names = (
        [schema["type"]] if isinstance(schema.get("type"), str) else schema.get("type")
    )
    if type_names and not any(
        is_number if name == "number" else value_type is _TYPES.get(name)
        for name in type_names
    ):
        yield "type"
    for keyword, allowed_values in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        if keyword in schema and canonical(value) not in map(canonical, allowed_values):
            yield keyword
    if is_number:
        yield from (
            name
            for name, predicate in _NUMBER_RULES.items()
            if name in schema and not predicate(value, schema[name])
        )
    for keyword, predicate in zip(
        _SIZE_KEYWORDS.get(value_type, ()), (operator.ge, operator.le)
    ):
        if keyword in schema and not predicate(len(value), schema[keyword]):
            yield keyword
    if (
        value_type is str
        and "pattern" in schema
        and not re.search(schema["pattern"], value)
    ):
        yield "pattern"
    if (
        value_type is list
        and schema.get("uniqueItems")
        and len(set(map(canonical, value))) < len(value)
    ):
        yield "uniqueItems"
