"""Validate JSON values against JSON Schemas (draft 2020-12) using column expressions over Spark's variant type.

A *node* pairs part of the value with a subschema that applies to it. Nodes are traversed breadth-first, so a single
expression handles any schema. Each subschema of an ``anyOf``, ``oneOf`` or ``not`` is a *branch* that collects its own
violations; after the traversal, these combinators are evaluated from innermost to outermost.

Only the keywords in :data:`KEYWORD_TYPES` are validated. Others, such as ``format``, ``if`` and ``contains``, are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    least,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    parse_json,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    replace,
    reverse,
    rint,
    size,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

KEYWORD_TYPES = {
    **dict.fromkeys(["type", "pattern", "$ref"], "string"),
    **dict.fromkeys(
        ["minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "multipleOf"],
        "double",
    ),
    **dict.fromkeys(
        [
            "minLength",
            "maxLength",
            "minItems",
            "maxItems",
            "minProperties",
            "maxProperties",
        ],
        "bigint",
    ),
    **dict.fromkeys(["const", "items", "additionalProperties", "not"], "variant"),
    **dict.fromkeys(
        ["enum", "prefixItems", "allOf", "anyOf", "oneOf"], "array<variant>"
    ),
    "uniqueItems": "boolean",
    "required": "array<string>",
    "properties": "map<string, variant>",
}

# Maximum nesting depth supported by Spark's JSON parser.
_MAX_DEPTH = 1000

# Tolerance for treating a floating-point quotient as an integer in multipleOf checks.
_FLOAT_TOLERANCE = 1e-9

# Branch ID for violations outside any anyOf, oneOf or not subschema.
_ROOT_BRANCH = 0

_RULES_TYPE = (
    "struct<"
    + ", ".join(f"`{name}`: {data_type}" for name, data_type in KEYWORD_TYPES.items())
    + ">"
)
_LOCATION_TYPE = "struct<id: bigint, branch: bigint, path: string, keyword: string>"
_NODE_TYPE = f"""struct<
    at: {_LOCATION_TYPE}, followed: array<string>, value: variant, kind: string, rules: {_RULES_TYPE}, allowed: boolean
>"""
_VIOLATION_TYPE = "struct<branch: bigint, text: string>"
_COMBINATOR_TYPE = (
    f"struct<keyword: string, options: array<bigint>, fault: {_VIOLATION_TYPE}>"
)
_TRAVERSAL_STATE_TYPE = f"struct<nodes: array<{_NODE_TYPE}>, faults: array<{_VIOLATION_TYPE}>, choices: array<{_COMBINATOR_TYPE}>>"


def _read(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def _concat_arrays(*arrays: Column) -> Column:
    return concat(*(coalesce(array, F.array()) for array in arrays))


def _make_pending_node(
    location: Column, visited_refs: Column, value: Column, schema: Column
) -> Column:
    """Build an unparsed node. ``visited_refs`` lists the references already followed for this value."""
    visited_refs = visited_refs.cast("array<string>").alias("followed")
    return struct(
        location.cast(_LOCATION_TYPE).alias("at"),
        visited_refs,
        value.alias("value"),
        schema.alias("schema"),
    )


def _parse_node(step: Column) -> Column:
    """Parse a pending node, extracting its value's JSON type and its schema keywords so each is read only once."""
    json_types = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_by_first_char = map_from_arrays(
        lit(list(json_types)), lit(list(json_types.values()))
    )
    json_type = coalesce(
        try_element_at(type_by_first_char, to_json(step.value).substr(1, 1)),
        lit("number"),
    )
    return struct(
        step.at,
        step.followed,
        step.value,
        json_type,
        _read(step.schema, _RULES_TYPE),
        _read(step.schema, "boolean"),
    )


def _make_violation(
    node: Column, keyword: Column | str, *path_segments: Column
) -> Column:
    message = concat_ws(" ", concat_ws(".", node.at.path, *path_segments), lit(keyword))
    return struct(node.at.branch.alias("branch"), message.alias("text"))


def _find_local_violations(node: Column) -> Column:
    """Return the violations for the node's own value, excluding nested values and subschemas."""

    def collect_violations(**conditions: Column) -> Column:
        return array_compact(
            F.array(
                *(
                    when(is_violated, _make_violation(node, keyword))
                    for keyword, is_violated in conditions.items()
                )
            )
        )

    def to_json_strings(values: Column) -> Column:
        return transform(values, lambda value: to_json(value))

    rules = node.rules
    number = _read(node.value, "double")
    text = _read(node.value, "string")
    elements = _read(node.value, "array<variant>")
    property_names = map_keys(_read(node.value, "map<string, variant>"))
    quotient = try_divide(number, rules.multipleOf)
    is_integer = (node.kind == "number") & (number % 1 == 0)
    generic_violations = collect_violations(
        type=~(
            rules.type.contains(node.kind)
            | (rules.type.contains("integer") & is_integer)
        ),
        enum=~array_contains(to_json_strings(rules.enum), to_json(node.value)),
        const=to_json(rules.const) != to_json(node.value),
    )
    violations_by_type = {
        "number": collect_violations(
            minimum=rules.minimum > number,
            maximum=rules.maximum < number,
            exclusiveMinimum=rules.exclusiveMinimum >= number,
            exclusiveMaximum=rules.exclusiveMaximum <= number,
            multipleOf=F.abs(quotient - rint(quotient)) > _FLOAT_TOLERANCE,
        ),
        "string": collect_violations(
            minLength=rules.minLength > length(text),
            maxLength=rules.maxLength < length(text),
            pattern=~regexp_like(text, rules.pattern),
        ),
        "array": collect_violations(
            minItems=rules.minItems > size(elements),
            maxItems=rules.maxItems < size(elements),
            uniqueItems=when(
                rules.uniqueItems,
                size(array_distinct(to_json_strings(elements))) < size(elements),
            ),
        ),
        "object": _concat_arrays(
            collect_violations(
                minProperties=rules.minProperties > size(property_names)
            ),
            collect_violations(
                maxProperties=rules.maxProperties < size(property_names)
            ),
            transform(
                array_except(rules.required, property_names),
                lambda name: _make_violation(node, "required", name),
            ),
        ),
    }
    return _concat_arrays(
        generic_violations,
        coalesce(
            *(
                when(node.kind == json_type, violations)
                for json_type, violations in violations_by_type.items()
            )
        ),
    )


def _get_child_nodes(node: Column) -> Column:
    """Return pending nodes for the object properties or array elements of a node's value."""

    def make_child_node(
        path: Column,
        value: Column,
        specific_rule: tuple[str, Column],
        fallback_keyword: str,
    ) -> Column:
        keyword = when(specific_rule[1].isNull(), fallback_keyword).otherwise(
            specific_rule[0]
        )
        location = struct(xxhash64(node.at.id, path), node.at.branch, path, keyword)
        return _make_pending_node(
            location,
            F.array(),
            value,
            coalesce(specific_rule[1], node.rules[fallback_keyword]),
        )

    def make_property_node(entry: Column) -> Column:
        specific_rule = "properties", try_element_at(node.rules.properties, entry.key)
        return make_child_node(
            concat_ws(".", node.at.path, entry.key),
            entry.value,
            specific_rule,
            "additionalProperties",
        )

    def make_element_node(value: Column, index: Column) -> Column:
        path = concat(node.at.path, lit("["), index.cast("string"), lit("]"))
        return make_child_node(
            path, value, ("prefixItems", get(node.rules.prefixItems, index)), "items"
        )

    properties = map_entries(_read(node.value, "map<string, variant>"))
    elements = _read(node.value, "array<variant>")
    return coalesce(
        transform(properties, make_property_node),
        transform(elements, make_element_node),
    )


def _get_combinator_schemas(node: Column) -> dict[str, Column]:
    negated_schemas = when(node.rules["not"].isNotNull(), F.array(node.rules["not"]))
    return {
        "anyOf": node.rules.anyOf,
        "oneOf": node.rules.oneOf,
        "not": negated_schemas,
    }


def _make_branch_id(node: Column, keyword: str, index: Column) -> Column:
    return xxhash64(node.at.id, lit(keyword), index)


def _resolve_ref(root_schema: Column, ref: Column) -> Column:
    """The part of the schema that a reference such as ``#/$defs/stop`` names, or else one that allows nothing."""

    def resolve_segment(schema: Column, segment: Column) -> Column:
        key = replace(replace(segment, lit("~1"), lit("/")), lit("~0"), lit("~"))
        element = get(_read(schema, "array<variant>"), segment.try_cast("int"))
        return coalesce(
            try_element_at(_read(schema, "map<string, variant>"), key), element
        )

    segments = regexp_extract_all(ref, lit("/([^/]*)"))
    return coalesce(
        when(ref.rlike("^#(/|$)"), aggregate(segments, root_schema, resolve_segment)),
        parse_json(lit("false")),
    )


def _get_subschema_nodes(node: Column, root_schema: Column) -> Column:
    """Return pending nodes for subschemas that apply to the same value. Circular references are followed only once."""

    def make_nodes(
        keyword: str, schemas: Column, visited_refs: Column, starts_branch: bool
    ) -> Column:
        def make_node(schema: Column, index: Column) -> Column:
            node_id = _make_branch_id(node, keyword, index)
            location = struct(
                node_id,
                node_id if starts_branch else node.at.branch,
                node.at.path,
                lit(keyword),
            )
            return _make_pending_node(location, visited_refs, node.value, schema)

        return transform(schemas, make_node)

    ref = node.rules["$ref"]
    ref_schemas = when(
        ~array_contains(node.followed, ref), F.array(_resolve_ref(root_schema, ref))
    )
    return _concat_arrays(
        make_nodes("$ref", ref_schemas, array_append(node.followed, ref), False),
        make_nodes("allOf", node.rules.allOf, node.followed, False),
        *(
            make_nodes(keyword, schemas, node.followed, True)
            for keyword, schemas in _get_combinator_schemas(node).items()
        ),
    )


def _build_combinators(node: Column) -> Column:
    def make_combinator(keyword: str, schemas: Column) -> Column:
        branch_ids = transform(
            schemas, lambda _, index: _make_branch_id(node, keyword, index)
        )
        return when(
            schemas.isNotNull(),
            struct(lit(keyword), branch_ids, _make_violation(node, keyword)).cast(
                _COMBINATOR_TYPE
            ),
        )

    return array_compact(
        F.array(
            *(
                make_combinator(keyword, schemas)
                for keyword, schemas in _get_combinator_schemas(node).items()
            )
        )
    )


def _resolve_violations(walk: Column) -> Column:
    def evaluate_combinator(violations: Column, combinator: Column) -> Column:
        n_valid = size(array_except(combinator.options, violations.branch))
        is_satisfied = (
            when(combinator.keyword == "anyOf", n_valid > 0)
            .when(combinator.keyword == "oneOf", n_valid == 1)
            .otherwise(n_valid == 0)
        )
        return when(is_satisfied, violations).otherwise(
            array_append(violations, combinator.fault)
        )

    violations = aggregate(reverse(walk.choices), walk.faults, evaluate_combinator)
    return F.filter(violations, lambda violation: violation.branch == _ROOT_BRANCH).text


def find_schema_violations(value: Column, schema: Column) -> Column:
    """The rules that a variant ``value`` breaks, such as ``$.stops[1].zone type``: outermost first, choices last.

    A null schema or value breaks none. Nothing is fetched, so a ``$ref`` that leads nowhere within the schema counts
    as broken. A ``pattern`` must be a regular expression that Java understands, or Spark stops with an error.
    """

    def expand_node(node: Column) -> Column:
        return F.filter(
            _concat_arrays(_get_child_nodes(node), _get_subschema_nodes(node, schema)),
            lambda step: step.schema.isNotNull(),
        )

    def visit_level(walk: Column, _: Column) -> Column:
        next_nodes = transform(flatten(transform(walk.nodes, expand_node)), _parse_node)
        rejected = F.filter(walk.nodes, lambda node: ~node.allowed)
        rejected = transform(
            rejected, lambda node: _make_violation(node, node.at.keyword)
        )
        violations = concat(
            walk.faults,
            rejected,
            flatten(transform(walk.nodes, _find_local_violations)),
        )
        combinators = concat(
            walk.choices, flatten(transform(walk.nodes, _build_combinators))
        )
        return when(size(walk.nodes) == 0, walk).otherwise(
            struct(next_nodes, violations, combinators).cast(_TRAVERSAL_STATE_TYPE)
        )

    def count_brackets(variant: Column, pattern: str) -> Column:
        return coalesce(regexp_count(to_json(variant), lit(pattern)), lit(0))

    # At each depth of the value, the traversal visits each subschema at most once before and once after a reference.
    max_levels = (2 * count_brackets(schema, r"\{") + 1) * (
        least(count_brackets(value, r"[\[{]"), lit(_MAX_DEPTH)) + 1
    )
    root_node = _make_pending_node(
        struct(lit(_ROOT_BRANCH), lit(_ROOT_BRANCH), lit("$"), lit("schema")),
        F.array(),
        value,
        schema,
    )
    initial_nodes = transform(
        F.filter(F.array(root_node), lambda step: step.value.isNotNull()), _parse_node
    )
    initial_state = struct(initial_nodes, F.array(), F.array()).cast(
        _TRAVERSAL_STATE_TYPE
    )
    return aggregate(
        array_repeat(lit(0), max_levels),
        initial_state,
        visit_level,
        _resolve_violations,
    )
