"""Tests for JSON Schema validation: individual keywords, schema composition and ``$ref`` resolution."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import parse_json
from pyspark.sql.types import StructType

from farehouse.llm.json_schema import find_schema_violations
from farehouse.operators.projection import create_local_df

INTEGER, TEXT, NOTHING = ({"type": name} for name in ("integer", "string", "null"))
ROUTE = {
    "$defs": {
        "stop": {
            "properties": {"zone": INTEGER, "next": {"$ref": "#/$defs/stop"}},
            "type": "object",
        }
    },
    "properties": {
        "first": {"$ref": "#/$defs/stop"},
        "last": {"anyOf": [{"$ref": "#/$defs/stop"}, NOTHING]},
    },
}

# Maps each case name to (schema, value, expected violations).
CASES = {
    "constant": ({"const": {"a": 1, "b": 2}}, {"b": 2.0, "a": 1}, []),
    "constant null": ({"const": None}, 0, ["$ const"]),
    "null among options": ({"enum": ["a", None]}, None, []),
    "flag is no number": (
        {"type": ["integer", "number"], "minimum": 5},
        True,
        ["$ type"],
    ),
    "digits are no number": ({"minimum": 5, "multipleOf": 2}, "3", []),
    "open bounds": (
        {"exclusiveMinimum": 1, "exclusiveMaximum": 1},
        1,
        ["$ exclusiveMinimum", "$ exclusiveMaximum"],
    ),
    "cents": (
        {"items": {"multipleOf": 0.01}},
        [0.07, 19.99, 0.075],
        ["$[2] multipleOf"],
    ),
    "pattern anywhere": (
        {"items": {"pattern": r"\d{2}"}},
        ["zone 12", "zone 1", 1],
        ["$[1] pattern"],
    ),
    "short list": (
        {"minItems": 3, "uniqueItems": True},
        [1, 1.0],
        ["$ minItems", "$ uniqueItems"],
    ),
    "long list": ({"maxItems": 1, "uniqueItems": True}, [1, "1"], ["$ maxItems"]),
    "few fields": ({"minProperties": 1}, {}, ["$ minProperties"]),
    "many fields": ({"maxProperties": 0}, {"a": 1}, ["$ maxProperties"]),
    "tuple": (
        {"prefixItems": [INTEGER, TEXT], "items": False},
        [1, 2, 3],
        ["$[2] items", "$[1] type"],
    ),
    "all of": (
        {"allOf": [{"required": ["a"]}, {"required": ["b"]}]},
        {"a": 1},
        ["$.b required"],
    ),
    "any of": (
        {"items": {"anyOf": [INTEGER, NOTHING]}},
        [1, "x", None],
        ["$[1] anyOf"],
    ),
    "one of": (
        {"items": {"oneOf": [INTEGER, {"minimum": 2}]}},
        [1, 2.5, 3, 1.5],
        ["$[3] oneOf", "$[2] oneOf"],
    ),
    "not": ({"items": {"not": TEXT}}, [1, "x"], ["$[1] not"]),
    "choice in a choice": (
        {"items": {"not": {"anyOf": [TEXT, {"not": INTEGER}]}}},
        [1, 1.5],
        ["$[1] not"],
    ),
    "two choices at one value": (
        {"allOf": [{"anyOf": [TEXT]}, {"anyOf": [INTEGER]}]},
        1,
        ["$ anyOf"],
    ),
    "sound route": (
        ROUTE,
        {"first": {"zone": 1, "next": {"zone": 2}}, "last": None},
        [],
    ),
    "deep in a route": (
        ROUTE,
        {"first": {"next": {"next": {"zone": "x"}}}},
        ["$.first.next.next.zone type"],
    ),
    "reference in a choice": (
        ROUTE,
        {"last": {"next": {"zone": "x"}}},
        ["$.last anyOf"],
    ),
    "whole schema": (
        {"type": "array", "items": {"$ref": "#"}},
        [[[[[[1]]]]]],
        ["$[0][0][0][0][0][0] type"],
    ),
    "escaped name": (
        {"$ref": "#/$defs/a~1b/allOf/0", "$defs": {"a/b": {"allOf": [TEXT]}}},
        1,
        ["$ type"],
    ),
    "cycle": ({"allOf": [{"$ref": "#"}, {"$ref": "#"}]}, 1, []),
    "lost reference": ({"$ref": "#/$defs/none"}, 1, ["$ $ref"]),
    "remote reference": ({"$ref": "https://example.com/stop.json"}, 1, ["$ $ref"]),
    "nothing allowed": (False, 1, ["$ schema"]),
    "anything allowed": (True, {"a": [1]}, []),
    "unknown keyword": ({"format": "date"}, "x", []),
}


@pytest.fixture(scope="module")
def violations(spark) -> dict[str, list[str]]:
    rows = [
        (name, json.dumps(schema), json.dumps(value))
        for name, (schema, value, _) in CASES.items()
    ]
    rows += [("no schema", None, "1"), ("no value", json.dumps(TEXT), None)]
    cases_df = create_local_df(
        spark, rows, StructType.fromDDL("name string, schema string, value string")
    ).repartition(2)
    return dict(
        cases_df.select(
            "name", find_schema_violations(parse_json("value"), parse_json("schema"))
        ).collect()
    )


@pytest.mark.parametrize("name", CASES)
def test_reports_expected_violations(violations, name):
    assert violations[name] == CASES[name][2]


def test_null_schema_or_value_has_no_violations(violations):
    assert violations["no schema"] == violations["no value"] == []
