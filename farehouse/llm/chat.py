"""Convert tool-use chat logs to canonical JSON transcripts without running Python on the executors.

The text of a turn (``conv_id``, ``turn``, ``role``, ``text``) may contain any number of these tags::

    <tool_call>{"id": "b", "name": "fare", "arguments": {"miles": 2}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": 9.5}</tool_result>

Calls and results are linked by a hash join on conversation and id. A turn's calls are sorted topologically, and each
result becomes a ``tool`` message right after the turn of its call, regardless of where it was logged. Arguments are
validated against the tools' JSON Schemas. JSON is serialized with sorted keys and no whitespace, so transcripts that
differ only in formatting compare equal as strings. Invalid records are kept and reported in ``issues``:

``malformed_call``, ``malformed_result``
    The markup is not valid JSON, or lacks an id or a name.
``unknown_tool``, ``invalid_arguments``
    No tool has that name, or the arguments violate its schema.
``duplicate_call``, ``duplicate_result``, ``missing_result``, ``orphan_result``
    The first call for an id is linked to its first result. Any others stay where they were logged.
``unmet_dependency``, ``cyclic_dependency``
    A call depends on one that is missing or in a later turn, or it is in or downstream of a cycle. Calls blocked by a
    cycle are placed last, in their original order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    parse_json,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from farehouse.llm.json_schema import find_schema_violations
from farehouse.llm.tables import read_conversations, text_or_empty
from farehouse.operators.lookup import lookup_join
from farehouse.operators.projection import with_columns_computed_once, union_all
from farehouse.operators.running import with_running_aggregate
from farehouse.sources.workspace import materialize

# Longer conversations are split into parts of about this many turns to bound row and task size.
TURNS_PER_PART = 1_000

_CALL, _RESULT = (
    rf"(?s)<{tag}>(.*?)(?:</{tag}>|\z)" for tag in ("tool_call", "tool_result")
)
_CALLS_SCHEMA = (
    "array<struct<id: string, name: string, arguments: string, needs: array<string>>>"
)
_SORT_STATE_SCHEMA = (
    f"struct<done: {_CALLS_SCHEMA}, waiting: {_CALLS_SCHEMA}, stuck: boolean>"
)


def _get_variant_field(
    variant: Column | str, name: str, data_type: str = "string"
) -> Column:
    return try_variant_get(variant, f"$.{name}", data_type)


def _issue_when(condition: Column, issue_type: str, *details: Column | str) -> Column:
    return when(condition, concat_ws(" ", lit(issue_type), *details))


def _prepare_turns(turns: DataFrame) -> DataFrame:
    """Normalize turns and add ``slot``, a sort key within the conversation that is equal for duplicate rows."""
    role = coalesce(lower(trim(col("role").cast("string"))), lit("unknown"))
    turn_number = col("turn").cast("bigint").alias("turn")
    sort_key = struct(
        turn_number, role.alias("role"), xxhash64(text_or_empty()).alias("digest")
    )
    return turns.select(
        col("conv_id").cast("bigint"),
        sort_key.alias("slot"),
        text_or_empty().alias("text"),
    )


def _parse_call(markup: Column, call: Column) -> Column:
    """Parse a call whose arguments are JSON or a JSON-encoded string. Unparseable markup is kept as the arguments."""
    arguments = coalesce(
        try_parse_json(_get_variant_field(call, "arguments")),
        _get_variant_field(call, "arguments", "variant"),
    )
    arguments = when(call.isNull(), markup.cast("variant")).otherwise(arguments)
    dependencies = array_compact(
        coalesce(_get_variant_field(call, "depends_on", "array<string>"), array())
    )
    return struct(
        _get_variant_field(call, "id"),
        _get_variant_field(call, "name"),
        coalesce(to_json(arguments), lit("{}")),
        dependencies,
    )


def _with_sorted_calls(turns: DataFrame) -> DataFrame:
    """Add ``calls`` in topological order (Kahn's algorithm) and ``n_sorted``, the number not blocked by a cycle."""

    def sort_step(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return arrays_overlap(call.needs, array_compact(state.waiting.id))

        ready_calls = F.filter(state.waiting, lambda call: ~is_blocked(call))
        next_state = struct(
            concat(state.done, ready_calls),
            F.filter(state.waiting, is_blocked),
            size(ready_calls) == 0,
        )
        return when(state.stuck, state).otherwise(next_state.cast(_SORT_STATE_SCHEMA))

    turns = with_columns_computed_once(
        turns, markups=regexp_extract_all("text", lit(_CALL))
    )
    parsed_calls = zip_with(
        "markups", transform("markups", try_parse_json), _parse_call
    )
    initial_state = struct(array(), parsed_calls, lit(False)).cast(_SORT_STATE_SCHEMA)
    turns = with_columns_computed_once(
        turns, sorting=aggregate("markups", initial_state, sort_step)
    )
    return turns.withColumns(
        {
            "calls": concat("sorting.done", "sorting.waiting"),
            "n_sorted": size("sorting.done"),
        }
    )


def _extract_tool_calls(turns: DataFrame) -> DataFrame:
    """Return one row per call. ``at`` holds the turn's slot and the call's 1-based rank within the turn."""
    turns_with_calls = _with_sorted_calls(
        turns.where(col("text").contains("<tool_call>"))
    )
    calls = turns_with_calls.select(
        "conv_id", "slot", "n_sorted", posexplode("calls").alias("rank", "call")
    )
    position = struct("slot", (col("rank") + 1).alias("rank")).alias("at")
    return calls.select(
        "conv_id", position, "call.*", (col("rank") >= col("n_sorted")).alias("cyclic")
    ).distinct()


def _extract_tool_results(turns: DataFrame) -> DataFrame:
    """Return one row per result. ``at`` holds the turn's slot and a negative rank, to sort before the turn's text."""
    results = turns.select(
        "conv_id", "slot", regexp_extract_all("text", lit(_RESULT)).alias("markups")
    )
    results = results.select("*", posexplode("markups").alias("rank", "markup"))
    result = try_parse_json("markup")
    position = struct("slot", (col("rank") - size("markups")).alias("rank")).alias("at")
    content = when(result.isNull(), col("markup")).otherwise(
        coalesce(_get_variant_field(result, "content"), lit(""))
    )
    return results.select(
        "conv_id",
        position,
        _get_variant_field(result, "id").alias("id"),
        content.alias("content"),
    ).distinct()


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call's position and ``tool`` and the first result's position, per conversation and call id."""
    first_calls = calls.groupBy("conv_id", "id").agg(
        F.min("at").alias("call_at"), min_by("name", "at").alias("tool")
    )
    first_results = results.groupBy("conv_id", "id").agg(F.min("at").alias("result_at"))
    return first_calls.join(
        first_results.hint("shuffle_hash"), ["conv_id", "id"], "left"
    )


def _build_turn_events(turns: DataFrame) -> DataFrame:
    """Build one message per turn, skipping turns that contain only tool results."""

    def format_call(call: Column) -> Column:
        dependencies = when(
            size(call.needs) > 0, array_sort(array_distinct(call.needs))
        )
        arguments = try_parse_json(call.arguments)
        fields = {
            "arguments": arguments,
            "depends_on": dependencies,
            "id": call.id,
            "name": call["name"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    has_calls = size("calls") > 0
    has_results = col("text").contains("<tool_result>")
    stripped_text = btrim(
        regexp_replace("text", f"{_CALL}|{_RESULT}", ""), lit(" \t\r\n")
    )
    content = when(has_calls | has_results, stripped_text).otherwise(col("text"))
    tool_calls = when(has_calls, transform("calls", format_call)).alias("tool_calls")
    return (
        with_columns_computed_once(_with_sorted_calls(turns), content=content)
        .where(has_calls | ~has_results | (col("content") != ""))
        .select(
            "conv_id",
            struct("slot", lit(0).alias("rank")).alias("at"),
            to_json(
                struct("content", "slot.role", tool_calls), {"ignoreNullFields": "true"}
            ).alias("message"),
            size("calls").alias("n_calls"),
        )
    )


def _build_result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    """Build one message per result, positioned at its linked call if there is one."""
    is_first = col("at") == col("result_at")
    message = struct(
        "content",
        col("tool").alias("name"),
        lit("tool").alias("role"),
        col("id").alias("tool_call_id"),
    )
    issue = coalesce(
        _issue_when(isnull("id"), "malformed_result"),
        _issue_when(isnull("call_at"), "orphan_result", "id"),
        _issue_when(~is_first, "duplicate_result", "id"),
    )
    return results.join(links, ["conv_id", "id"], "left").select(
        "conv_id",
        when(is_first, col("call_at")).otherwise(col("at")).alias("at"),
        to_json(message, {"ignoreNullFields": "true"}).alias("message"),
        issue.alias("issue"),
    )


def _find_call_issues(
    calls: DataFrame, links: DataFrame, tools: DataFrame
) -> DataFrame:
    schemas = tools.groupBy("name").agg(
        coalesce(F.min("parameters"), lit("{}")).alias("parameters")
    )
    violations = find_schema_violations(
        try_parse_json("arguments"), try_parse_json("parameters")
    )
    issues = array(
        _issue_when(isnull("id") | isnull("name"), "malformed_call", "id"),
        _issue_when(
            isnotnull("name") & isnull("parameters"), "unknown_tool", "id", "name"
        ),
        _issue_when(col("at") != col("call_at"), "duplicate_call", "id"),
        _issue_when(isnotnull("id") & isnull("result_at"), "missing_result", "id"),
        _issue_when(col("cyclic"), "cyclic_dependency", "id"),
    )
    argument_issues = transform(
        violations,
        lambda violation: _issue_when(lit(True), "invalid_arguments", "id", violation),
    )
    enriched_calls = lookup_join(calls, schemas, ["name"], "left").join(
        links, ["conv_id", "id"], "left"
    )
    return enriched_calls.select(
        "conv_id",
        "at",
        explode(concat(array_compact(issues), argument_issues)).alias("issue"),
    )


def _find_dependency_issues(calls: DataFrame, links: DataFrame) -> DataFrame:
    dependencies = calls.select(
        "conv_id", "at", col("id").alias("dependent"), explode("needs").alias("id")
    )
    is_unmet = isnull("call_at") | (col("call_at.slot") > col("at.slot"))
    issue = _issue_when(is_unmet, "unmet_dependency", "dependent", "id").alias("issue")
    return (
        dependencies.join(links, ["conv_id", "id"], "left")
        .where(is_unmet)
        .select("conv_id", "at", issue)
    )


def _with_part(events: DataFrame, turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each event's ``part`` from a running turn count, without moving a whole conversation into one task."""
    turn_counts = turns.groupBy("conv_id", "slot.turn").agg(
        count_distinct("slot").alias("ties")
    )
    running_counts = with_running_aggregate(
        turn_counts,
        ["conv_id"],
        "turn",
        floor(col("turn") / turns_per_part),
        F.sum,
        "ties",
    )
    long_conv_turns = running_counts.where(col("overall") > turns_per_part)
    long_conv_turns = long_conv_turns.select(
        struct("conv_id", "turn").alias("number"), "ties", "running"
    )
    position = col("running") - col("ties") + pmod("at.slot.digest", col("ties"))
    events = lookup_join(
        events.withColumn("number", struct("conv_id", "at.slot.turn")),
        long_conv_turns,
        ["number"],
        "left",
    )
    return events.withColumn("part", coalesce(floor(position / turns_per_part), lit(0)))


def format_chats(
    turns: DataFrame, tools: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``n_messages``, ``n_calls``, ``issues``, ``valid`` and ``json`` for each conversation and ``part``.

    ``tools`` has a ``name`` and a JSON Schema string in ``parameters``. A null or unparseable schema accepts any
    arguments; if a tool has several schemas, the lexicographically first is used. Turns are ordered by number, nulls
    first, with ties broken by role and text hash. Duplicate rows count once. Null text is treated as empty and a null
    role as ``unknown``. Turns with a null ``conv_id`` are grouped together, but their calls and results are not linked.
    """
    turns = _prepare_turns(turns)
    calls = materialize(_extract_tool_calls(turns), "calls")
    results = materialize(_extract_tool_results(turns), "results")
    links = materialize(_link_calls_to_results(calls, results), "links").hint(
        "shuffle_hash"
    )
    events = union_all(
        [
            _build_turn_events(turns),
            _build_result_events(results, links),
            _find_call_issues(calls, links, tools),
            _find_dependency_issues(calls, links),
        ]
    )
    sorted_events = sort_array(collect_set(struct("at", "message", "issue", "n_calls")))
    parts = (
        _with_part(events, turns, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(sorted_events.alias("events"))
    )
    messages = array_compact("events.message")
    issues = array_compact("events.issue")
    n_calls = aggregate(
        array_compact("events.n_calls"), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return parts.select(
        "conv_id",
        "part",
        size(messages).cast("bigint").alias("n_messages"),
        n_calls.alias("n_calls"),
        issues.alias("issues"),
        (size(issues) == 0).alias("valid"),
        concat(lit('{"messages":['), array_join(messages, ","), lit("]}")).alias(
            "json"
        ),
    )


def read_tools(spark: SparkSession, path: str) -> DataFrame:
    """Read ``name`` and ``parameters`` from JSON Lines, one tool per line, optionally nested under ``function``."""
    record = parse_json("value")
    tool = coalesce(_get_variant_field(record, "function", "variant"), record)
    lines = spark.read.text(path).where(trim("value") != "")
    return lines.select(
        *(_get_variant_field(tool, name).alias(name) for name in ("name", "parameters"))
    )


def format_conversations(
    spark: SparkSession, data_dir: str, tools_path: str | None = None
) -> DataFrame:
    """Format all conversations as canonical transcripts. Without ``tools_path``, every tool is reported as unknown."""
    empty_tools = spark.range(0).select(
        lit("").alias("name"), lit("").alias("parameters")
    )
    return format_chats(
        read_conversations(spark, data_dir),
        read_tools(spark, tools_path) if tools_path else empty_tools,
    )
