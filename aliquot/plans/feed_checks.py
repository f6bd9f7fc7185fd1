"""Data quality checks on bus messages. Each takes the message log, including redeliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    get,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructField, StructType

from aliquot.consumers import JSON_KINDS
from aliquot.functions.text import normalize_text
from aliquot.operators.evaluation import with_column_once
from aliquot.operators.strict_json import from_json_sql, truncate_depth_sql
from aliquot.operators.timeline import Timeline, max_value, nearest_non_null
from aliquot.plans.messages import (
    SAMPLE_KINDS,
    UPDATE_KINDS,
    accepted,
    decode,
    explode_writes,
)
from aliquot.schemas import REQUEST, SAMPLE


def find_field_changes(messages: DataFrame) -> DataFrame:
    """Find the top-level fields that differ between the last two records of each sample update.

    Both records are normalized, so explicit defaults and UUID formatting don't count as changes.
    Arrays and structs are compared as a whole, and their values are omitted from the output.
    """

    def field_diff_sql(field: StructField) -> str:
        old = f"old.{field.name}"
        new = f"new.{field.name}"
        value_exprs = (
            (old, new) if isinstance(field.dataType, AtomicType) else ("NULL", "NULL")
        )
        return f"""if({old} <=> {new}, NULL, struct('{field.name}' AS field,
            CAST({value_exprs[0]} AS STRING) AS old_value, CAST({value_exprs[1]} AS STRING) AS new_value))"""

    updates = accepted(decode(messages, ["sample_update"], history_fields=SAMPLE.names))
    return (
        updates.where("history_length > 1")
        .selectExpr(
            "seq", "element_at(history, -2) AS old", "element_at(history, -1) AS new"
        )
        .selectExpr(
            "seq",
            "new.primaryId AS primary_id",
            f"inline(array_compact(array({', '.join(map(field_diff_sql, SAMPLE))})))",
        )
        .select("seq", "field", "primary_id", "old_value", "new_value")
        .distinct()
    )


def find_parent_mismatches(messages: DataFrame) -> DataFrame:
    """Find samples in new requests whose request ID doesn't match their parent request."""
    parent_id = get("writes", 0)["record_id"].alias("parent_id")
    sample_request_id = col("request_id")
    mismatch_type = (
        when(sample_request_id.isNull(), "absent")
        .when(sample_request_id == "", "empty")
        .when(
            normalize_text(sample_request_id) == normalize_text("parent_id"), "spelling"
        )
        .otherwise("other_request")
    )
    return (
        explode_writes(decode(messages, ["new_request"]), parent_id)
        .where("NOT request_id <=> parent_id")
        .select(
            "seq",
            "pos",
            col("record_id").alias("primary_id"),
            "parent_id",
            sample_request_id.alias("own_id"),
            mismatch_type.alias("problem"),
        )
        .distinct()
    )


def find_stale_overwrites(messages: DataFrame) -> DataFrame:
    """Find updates with a shorter history than an earlier update to the same object key."""
    updates = explode_writes(decode(messages, UPDATE_KINDS), "history_length")
    history_lengths = updates.select("seq", "object_key", "history_length").distinct()
    # Invert the bits of seq so that max breaks ties on history length by the earliest message.
    sort_key = struct("history_length", bitwise_not("seq").alias("inverted_seq"))
    return (
        Timeline.of(history_lengths, ["object_key"], ["seq"])
        .look_back(longest=max_value(sort_key))
        .look_ahead(next_seq=nearest_non_null(col("seq")))
        .rows.where("history_length < longest.history_length")
        .selectExpr(
            "seq",
            "object_key",
            "history_length",
            "longest.history_length AS longest_before",
            "~longest.inverted_seq AS longest_seq",
            "next_seq IS NULL AS is_last",
        )
    )


def _wrap_as_request_arrays(messages: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return the accepted messages with ``text`` wrapped as a JSON array of requests."""
    wrap_expr = """CASE kind WHEN 'request_update' THEN text
                           WHEN 'new_request' THEN '[' || text || ']'
                           ELSE '[{"samples":' || text || '}]' END AS wrapped"""
    payloads = accepted(decode(messages, kinds)).selectExpr(
        "seq", "ts", "kind", wrap_expr
    )
    return with_column_once(payloads, "text", F.expr(truncate_depth_sql("wrapped")))


def _unknown_keys_sql(
    expr: str, data_type: DataType, parent_path: str, depth: int
) -> tuple[str, str] | None:
    """Build the schema and SQL for finding unknown keys in objects nested ``depth`` levels deep.

    Return a SQL type that parses those objects as maps and an expression that lists the
    (parent, field) of each unknown key, or None if there are no objects at that depth.
    """
    if isinstance(data_type, ArrayType):
        item = f"item{depth}"
        if not (
            nested := _unknown_keys_sql(item, data_type.elementType, parent_path, depth)
        ):
            return None
        unknown_keys = f"flatten(transform({expr}, {item} -> {nested[1]}))"
        return f"array<{nested[0]}>", f"coalesce({unknown_keys}, array())"
    if not isinstance(data_type, StructType):
        return None
    parent_path = "sample" if data_type == SAMPLE else parent_path
    if depth == 0:
        known_keys = ", ".join(f"'{name}'" for name in data_type.names)
        unknown_keys = f"""transform(
            array_distinct(filter(map_keys({expr}), name -> name NOT IN ({known_keys}))),
            name -> named_struct('parent', '{parent_path}', 'field', name))"""
        return "map<string, string>", f"coalesce({unknown_keys}, array())"
    field_defs, nested_exprs = [], []
    for name, field in zip(data_type.names, data_type):
        if nested := _unknown_keys_sql(
            f"{expr}.{name}", field.dataType, f"{parent_path}.{name}", depth - 1
        ):
            field_defs.append(f"{name}: {nested[0]}")
            nested_exprs.append(nested[1])
    return (
        (f"struct<{', '.join(field_defs)}>", f"concat({', '.join(nested_exprs)})")
        if field_defs
        else None
    )


def find_unknown_fields(messages: DataFrame) -> DataFrame:
    """Find payload keys that aren't in the schemas, across all records of accepted messages."""
    level_exprs = []
    while level := _unknown_keys_sql(
        "read", ArrayType(REQUEST), "request", len(level_exprs)
    ):
        level_exprs.append(
            f"transform(array({from_json_sql('text', level[0])}), read -> {level[1]})[0]"
        )
    return (
        _wrap_as_request_arrays(messages, JSON_KINDS)
        .selectExpr(
            "seq", "ts", f"posexplode(concat({', '.join(level_exprs)})) AS (pos, found)"
        )
        .distinct()
        .groupBy("found.parent", "found.field")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("seq").alias("messages"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def profile_field_completeness(messages: DataFrame) -> DataFrame:
    """Count missing, null, empty and filled values per field in the payloads of written samples."""
    states = ("missing", "null", "empty", "filled")
    requests = from_json_sql(
        "text", "array<struct<samples: array<map<string, string>>>>"
    )
    written_samples = f"if(kind = 'new_request', {requests}[0].samples, slice({requests}[0].samples, -1, 1))"
    nested_fields = ", ".join(
        f"'{f.name}'" for f in SAMPLE if not isinstance(f.dataType, AtomicType)
    )
    state_expr = rf"""CASE
        WHEN value IS NULL THEN 'null'
        WHEN value = '' OR (name IN ({nested_fields}) AND value RLIKE r'\A.\s*.\z') THEN 'empty'
        ELSE 'filled' END"""
    state_map = f"transform_values(sample, (name, value) -> {state_expr})"
    field_names = f"array({', '.join(map(repr, SAMPLE.names))})"
    state_array = f"transform({field_names}, name -> coalesce(try_element_at(sent, name), 'missing'))"
    # Most samples share the same pattern of states, so aggregate by pattern before exploding.
    pattern_counts = (
        _wrap_as_request_arrays(messages, SAMPLE_KINDS)
        .selectExpr("seq", "kind", f"posexplode({written_samples}) AS (pos, sample)")
        .selectExpr(
            "seq",
            "pos",
            "kind",
            f"transform(array({state_map}), sent -> {state_array})[0] states",
        )
        .distinct()
        .groupBy("kind", "states")
        .agg(count("*").alias("samples"))
    )
    return (
        pattern_counts.selectExpr(
            "*", f"explode(map_from_arrays({field_names}, states)) AS (field, state)"
        )
        .groupBy("kind", "field")
        .agg(
            *(
                F.expr(f"sum(if(state = '{state}', samples, 0)) AS n_{state}")
                for state in states
            )
        )
    )
