"""Field-level validation errors for messages that failed to decode."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, size, transform, when
from pyspark.sql.types import ArrayType, DataType, StructType

from aliquot.functions.text import sql_string
from aliquot.functions.uuids import valid_uuid_sql
from aliquot.operators.strict_json import unquote, variant_sql
from aliquot.plans.messages import PAYLOAD_TYPES
from aliquot.schemas import REQUEST, SAMPLE, UUID_FIELDS, UuidNames

CAUSES_SCHEMA = (
    "array<struct<path: string, expected: string, found: string, found_text: string>>"
)

# Every payload type occurs at some path within the schema of an array of requests.
_ROOT_TYPE = ArrayType(REQUEST)
_PATH_BY_TYPE = {_ROOT_TYPE: "", REQUEST: "[]", ArrayType(SAMPLE): "[]/samples"}
_SCALAR_TYPE_NAMES = {
    "string": "text",
    "boolean": "boolean",
    "double": "number",
    "bigint": "integer",
}


def _iter_schema_paths(
    data_type: DataType, uuid_names: UuidNames, path: str = ""
) -> Iterator[tuple[str, str]]:
    """Yield each path in a schema, such as ``[]/samples[]/sex``, with its expected type."""
    if isinstance(data_type, StructType):
        yield path, "object"
        for field in data_type:
            child_path = f"{path}/{uuid_names.in_json(field.name)}"
            if field.name in UUID_FIELDS:
                yield child_path, "uuid"
            else:
                yield from _iter_schema_paths(field.dataType, uuid_names, child_path)
    elif isinstance(data_type, ArrayType):
        yield path, "array"
        yield from _iter_schema_paths(data_type.elementType, uuid_names, f"{path}[]")
    else:
        yield path, _SCALAR_TYPE_NAMES[data_type.simpleString()]


def _validation_errors_sql(text: str, uuid_names: UuidNames) -> str:
    """Build SQL that traverses a JSON value breadth-first and collects its invalid values."""
    types_by_path = dict(_iter_schema_paths(_ROOT_TYPE, uuid_names))
    max_depth = max(path.count("/") + path.count("[]") for path in types_by_path)
    type_lookup = sql_string(
        "\n".join(f"{path}\t{type_name}" for path, type_name in types_by_path.items())
    )
    expected_type = (
        rf"try_element_at(str_to_map({type_lookup}, '\n', '\t'), node.place)"
    )
    variant_type = "regexp_extract(schema_of_variant(node.value), '[A-Z]+', 0)"
    actual_type = f"""decode({variant_type}, 'OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'text',
                                    'BOOLEAN', 'boolean', 'number')"""
    string_value = "CAST(node.value AS STRING)"
    is_valid = f"""CASE due
        WHEN 'integer' THEN {variant_type} = 'BIGINT'
        WHEN 'uuid' THEN {variant_type} = 'STRING'
            AND (reason = 'bad_json' OR {valid_uuid_sql(string_value)})
        ELSE {actual_type} = due END"""

    def node_sql(json_path: str, schema_path: str, value: str) -> str:
        return f"named_struct('path', {json_path}, 'place', {schema_path}, 'value', {value})"

    field_node = node_sql(
        "node.path || '.' || field.key", "node.place || '/' || field.key", "field.value"
    )
    element_node = node_sql(
        "concat(node.path, '[', number, ']')", "node.place || '[]'", "element"
    )
    entries = "map_entries(try_cast(node.value AS map<string, variant>))"
    fields = f"filter({entries}, field -> NOT field.key RLIKE r'[/\\[]')"
    elements = "try_cast(node.value AS array<variant>)"
    children = f"""CASE
        WHEN due IS NULL OR node.value IS NULL OR is_variant_null(node.value) THEN array()
        WHEN due = 'object' THEN transform({fields}, field -> {field_node})
        WHEN due = 'array' THEN transform({elements}, (element, number) -> {element_node})
        WHEN {is_valid} THEN array() END"""
    next_nodes = f"transform(array({expected_type}), due -> coalesce({children}, array(node)))[0]"

    root_paths = ", ".join(
        f"'{kind}', '{_PATH_BY_TYPE[data_type]}'"
        for kind, data_type in PAYLOAD_TYPES.items()
    )
    root = node_sql("'$'", f"decode(kind, {root_paths})", variant_sql(text))
    invalid_nodes = f"""aggregate(sequence(0, {max_depth}), array({root}),
                           (nodes, level) -> flatten(transform(nodes, node -> {next_nodes})))"""
    return f"""transform({invalid_nodes}, node ->
        struct(node.path, {expected_type}, {actual_type}, if({variant_type} = 'STRING', {string_value}, NULL)))"""


def with_reject_causes(
    rejects: DataFrame, uuid_names: UuidNames = UuidNames()
) -> DataFrame:
    """Add ``causes``: the type mismatches for ``bad_json``, or the invalid UUIDs for ``bad_uuid``.

    A cause has a ``path`` such as ``$[0].libraries[1].runs``, the ``expected`` and ``found`` types,
    and ``found_text`` for strings. A message with no field errors gets one cause with an empty path.
    """
    is_parse_error = "reason IN ('bad_json', 'bad_uuid')"
    errors = expr(
        f"if({is_parse_error}, {_validation_errors_sql('text', uuid_names)}, NULL)"
    ).cast(CAUSES_SCHEMA)
    fallback = expr("array(struct('', NULL, NULL, NULL))").cast(CAUSES_SCHEMA)
    causes = transform(
        array(errors), lambda errs: when(size(errs) > 0, errs).otherwise(fallback)
    )[0]
    return (
        rejects.withColumn("text", unquote("data"))
        .withColumn("causes", causes)
        .drop("text")
    )
