"""Tests for tool call linking, ordering, validation and canonical serialization. All chats and tools are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import lit, parse_json
from pyspark.sql.types import StructType

from farehouse.llm.__main__ import main
from farehouse.llm.chat import format_chats, format_conversations
from farehouse.llm.json_schema import find_schema_violations
from farehouse.operators.projection import create_local_df
from farehouse.sources.tables import table_path
from tests.llm.texts import assert_no_python_udfs

FARE_SCHEMA = {
    "type": "object",
    "properties": {
        "miles": {"type": "number", "minimum": 0, "maximum": 100},
        "color": {"enum": ["green", "yellow"]},
        "note": {"type": ["string", "null"], "minLength": 2, "maxLength": 5},
        "stops": {
            "type": "array",
            "items": {
                "properties": {"zone": {"type": "integer"}},
                "required": ["zone"],
            },
        },
    },
    "required": ["miles"],
    "additionalProperties": False,
}
TOOLS = [("fare", json.dumps(FARE_SCHEMA)), ("any", None), ("any", None), (None, None)]


def call(call_id, name="any", arguments=None, needs=None) -> str:
    fields = {
        "name": name,
        "id": call_id,
        "depends_on": needs,
        "arguments": arguments or {},
    }
    return f"<tool_call>{json.dumps(fields, indent=1)}</tool_call>"


def result(call_id, content="ok") -> str:
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


TURNS = [
    (1, 3, "assistant", "It costs 9.5."),
    (1, 0, " User", 'How "much"?\n'),
    (
        1,
        1,
        "assistant",
        "Wait. "
        + call("b", "fare", {"miles": 2.50, "color": "green"}, ["a"])
        + call("a"),
    ),
    (1, 2, "tool", result("b", {"total": 9.5, "currency": "USD"}) + "\n" + result("a")),
    (2, 0, "tool", "".join(map(result, "abcd"))),
    (
        2,
        1,
        "assistant",
        call("d", needs=["b", "c"])
        + call("c", needs=["a"])
        + call("b", needs=["a"])
        + call("a"),
    ),
    (
        3,
        0,
        "assistant",
        call("x", needs=["y"])
        + call("y", needs=["x"])
        + call("z", needs=["later", "never"]),
    ),
    (
        3,
        1,
        "assistant",
        call("later", needs=["z"]) + "".join(map(result, ["x", "y", "z", "later"])),
    ),
    (
        4,
        0,
        "assistant",
        call("a", "fare", '{"miles": -1}') + call("b", "teleport") + "<tool_call>{oops",
    ),
    (
        4,
        1,
        "tool",
        result("a")
        + result("a", "again")
        + result("stray")
        + "<tool_result>oops</tool_result>",
    ),
    (4, 2, "assistant", call("a")),
    (5, None, None, None),
    (5, 0, "user", "twice"),
    (5, 0, "user", "twice"),
    (5, 0, "assistant", ""),
    (5, 1, "user", "long " * 200_000),
    (None, 0, "user", "no id"),
    *((6, 7 * turn, "user", str(turn)) for turn in range(25)),
    *((7, 0, "user", str(i)) for i in range(100)),
]


def run_format_chats(spark, turns, tools):
    turns = create_local_df(
        spark,
        turns,
        StructType.fromDDL("conv_id bigint, turn bigint, role string, text string"),
    )
    turns_with_conflicting_cols = turns.withColumns(
        {name: lit(0) for name in ("slot", "calls", "id", "json", "part")}
    )
    return format_chats(
        turns_with_conflicting_cols,
        create_local_df(
            spark, tools, StructType.fromDDL("name string, parameters string")
        ),
        10,
    )


@pytest.fixture(scope="module")
def chats(spark):
    chats_df = run_format_chats(spark, TURNS, TOOLS)
    assert_no_python_udfs(chats_df)
    return {(row.conv_id, row.part): row for row in chats_df.collect()}


def parse_messages(row) -> list[dict]:
    return json.loads(row.json)["messages"]


def test_valid_chat_is_serialized_as_canonical_json(chats):
    fare_call = {
        "id": "b",
        "name": "fare",
        "arguments": {"miles": 2.5, "color": "green"},
        "depends_on": ["a"],
    }
    expected = [
        {"role": "user", "content": 'How "much"?\n'},
        {
            "role": "assistant",
            "content": "Wait.",
            "tool_calls": [{"id": "a", "name": "any", "arguments": {}}, fare_call],
        },
        {"role": "tool", "tool_call_id": "a", "name": "any", "content": "ok"},
        {
            "role": "tool",
            "tool_call_id": "b",
            "name": "fare",
            "content": '{"currency":"USD","total":9.5}',
        },
        {"role": "assistant", "content": "It costs 9.5."},
    ]
    canonical_json = json.dumps(
        {"messages": expected}, sort_keys=True, separators=(",", ":")
    )
    assert tuple(chats[1, 0]) == (1, 0, 5, 2, [], True, canonical_json)


def test_calls_are_topologically_sorted_and_results_follow_call_order(chats):
    assistant_message, *tool_messages = parse_messages(chats[2, 0])
    assert (
        [call["id"] for call in assistant_message["tool_calls"]]
        == [message["tool_call_id"] for message in tool_messages]
        == [*"acbd"]
    )
    assert chats[2, 0].valid


def test_cycles_and_unmet_dependencies_are_reported(chats):
    assert [call["id"] for call in parse_messages(chats[3, 0])[0]["tool_calls"]] == [
        "z",
        "x",
        "y",
    ]
    assert chats[3, 0].issues == [
        "unmet_dependency z later",
        "unmet_dependency z never",
        "cyclic_dependency x",
        "cyclic_dependency y",
    ]


def test_invalid_calls_and_results_are_reported_and_preserved(chats):
    assert sorted(chats[4, 0].issues) == [
        "duplicate_call a",
        "duplicate_result a",
        "invalid_arguments a $.miles minimum",
        "malformed_call",
        "malformed_result",
        "missing_result b",
        "orphan_result stray",
        "unknown_tool b teleport",
    ]
    assert [message["content"] for message in parse_messages(chats[4, 0])] == [
        "",
        "ok",
        "again",
        "ok",
        "oops",
        "",
    ]
    assert parse_messages(chats[4, 0])[0]["tool_calls"][2] == {"arguments": "{oops"}


def test_handles_nulls_ties_duplicates_and_long_texts(chats):
    roles_and_lengths = [
        (message["role"], len(message["content"]))
        for message in parse_messages(chats[5, 0])
    ]
    assert roles_and_lengths == [
        ("unknown", 0),
        ("assistant", 0),
        ("user", 5),
        ("user", 1_000_000),
    ]
    assert parse_messages(chats[None, 0]) == [{"content": "no id", "role": "user"}]


def test_long_conversation_is_split_into_bounded_parts_without_data_loss(chats):
    parts = [
        [int(message["content"]) for message in parse_messages(chats[6, part])]
        for part in range(3)
    ]
    assert parts == [list(range(10)), list(range(10, 20)), list(range(20, 25))]
    tied_part_sizes = [
        row.n_messages for (conv_id, _), row in chats.items() if conv_id == 7
    ]
    assert sum(tied_part_sizes) == 100 and max(tied_part_sizes) <= 20


def test_empty_input_returns_no_chats(spark):
    assert run_format_chats(spark, [], []).collect() == []


def test_cli_validates_conversations_against_tools_file(spark, tmp_path):
    text = call("a", "fare", {"miles": -1}) + call("b") + result("a") + result("b")
    turns = spark.createDataFrame(
        [(1, 0, "assistant", text)],
        "conv_id bigint, turn int, role string, text string",
    )
    turns.write.parquet(table_path(str(tmp_path), "conversations"))
    tools = [
        {"type": "function", "function": {"name": "fare", "parameters": FARE_SCHEMA}},
        {"name": "any"},
    ]
    (tmp_path / "tools.jsonl").write_text("\n\n".join(map(json.dumps, tools)))
    main(
        [
            "format_conversations",
            str(tmp_path),
            str(tmp_path / "out"),
            "--tools",
            str(tmp_path / "tools.jsonl"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().issues == [
        "invalid_arguments a $.miles minimum"
    ]
    assert format_conversations(spark, str(tmp_path)).first().issues == [
        "unknown_tool a fare",
        "unknown_tool b any",
    ]


def test_arguments_are_validated_at_every_nesting_level(spark):
    cases = [
        ({"miles": 0, "note": None, "stops": [{"zone": 1.0}]}, []),
        ({"miles": "3", "color": "red"}, ["$.color enum", "$.miles type"]),
        (
            {"tip": 1, "note": "x"},
            ["$.miles required", "$.tip additionalProperties", "$.note minLength"],
        ),
        ({"miles": 101, "note": "too long"}, ["$.miles maximum", "$.note maxLength"]),
        (
            {"miles": 1, "stops": [{}, {"zone": 1.5}]},
            ["$.stops[0].zone required", "$.stops[1].zone type"],
        ),
        ([True], ["$ type"]),
    ]
    values_df = create_local_df(
        spark,
        [(json.dumps(value),) for value, _ in cases],
        StructType.fromDDL("value string"),
    )
    violations_df = values_df.select(
        find_schema_violations(
            parse_json("value"), parse_json(lit(json.dumps(FARE_SCHEMA)))
        )
    )
    assert [row[0] for row in violations_df.collect()] == [
        violations for _, violations in cases
    ]
