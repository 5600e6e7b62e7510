"""Profile the observed schema of raw JSON to detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    flatten,
    inline,
    lit,
    map_values,
    posexplode,
    regexp_count,
    schema_of_variant,
    sequence,
    size,
    struct,
    transform,
    transform_values,
    when,
)

from pendopo.functions.json_text import allow_duplicate_json_keys, parse_members
from pendopo.operators.projection import parse_and_drop_nulls, with_costly_columns

_FIELD_ARRAY_TYPE = "array<struct<path string, json_type string>>"

# Maps Spark scalar type names to JSON types. All other scalars are numbers.
_SCALAR_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def build_field_inventory(documents: DataFrame) -> DataFrame:
    """Return occurrences, document counts and first/last seen times by source, path and JSON type.

    `documents` has the columns `source`, `seen_at` and `text`. Values that aren't JSON objects are
    skipped, using the same parser that rejects them at landing. For duplicate keys, the last value
    is kept. Paths have the form `data[].cuaca[][].t`.

    Each document is traversed within its row, so only the counts per task and path are shuffled.
    """
    allow_duplicate_json_keys(documents.sparkSession)
    parsed_df = parse_and_drop_nulls(documents, {"members": parse_members(col("text"))})
    fields_df = with_costly_columns(
        parsed_df, {"fields": _collect_nested_fields(col("members"))}
    )
    # Emit all fields to count occurrences, then the distinct fields to count documents.
    field_lists = posexplode(array("fields", array_distinct("fields"))).alias(
        "distinct", "fields"
    )
    return (
        fields_df.select("source", "seen_at", field_lists)
        .select("source", "seen_at", "distinct", inline("fields"))
        .groupBy("source", "path", "json_type")
        .agg(
            count_if(col("distinct") == 0).alias("occurrences"),
            count_if(col("distinct") == 1).alias("documents"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )


def _collect_nested_fields(members: Column) -> Column:
    """Collect each value's path and type breadth-first. The bracket count bounds the depth."""

    def make_state(collected_fields: Column, level_nodes: Column) -> Column:
        return struct(collected_fields.alias("found"), level_nodes.alias("level"))

    def visit_level(acc: Column, _: Column) -> Column:
        level_nodes = acc["level"]
        fields = arrays_zip(level_nodes["path"], level_nodes["json_type"]).cast(
            _FIELD_ARRAY_TYPE
        )
        next_state = make_state(
            concat(acc["found"], fields), flatten(transform(level_nodes, _child_nodes))
        )
        return when(size(level_nodes) > 0, next_state).otherwise(acc)

    initial_state = make_state(
        array().cast(_FIELD_ARRAY_TYPE), _members_to_nodes(lit(""), members)
    )
    steps = sequence(lit(1), regexp_count("text", lit(r"[{\[]")))
    return aggregate(steps, initial_state, visit_level)["found"]


def _child_nodes(node: Column) -> Column:
    path = node["path"]
    json_type = node["json_type"]
    value = node["value"]
    members = _members_to_nodes(
        concat(path, lit(".")), value.cast("map<string, variant>")
    )
    elements = transform(
        value.cast("array<variant>"),
        lambda element: _build_node(concat(path, lit("[]")), element),
    )
    return (
        when(json_type == "object", members)
        .when(json_type == "array", elements)
        .otherwise(array())
    )


def _members_to_nodes(prefix: Column, members: Column) -> Column:
    nodes = transform_values(
        members, lambda name, value: _build_node(concat(prefix, name), value)
    )
    return map_values(nodes)


def _build_node(path: Column, value: Column) -> Column:
    """Build a node, detecting containers by shallow casts to avoid recursive schema inference."""
    scalar_type_map = create_map(
        *[lit(item) for entry in _SCALAR_TYPES.items() for item in entry]
    )
    json_type = (
        when(value.try_cast("map<string, variant>").isNotNull(), "object")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .otherwise(coalesce(scalar_type_map[schema_of_variant(value)], lit("number")))
    )
    return struct(
        path.alias("path"), json_type.alias("json_type"), value.alias("value")
    )
