"""Schema-driven SQL expressions for nested records.

A record is referenced by a SQL expression such as ``"request"`` or ``"history[0]"``. The helpers
build SQL strings, which take one JVM call where the Column API would take hundreds.

Records may be typed, with string fields as strings, or *raw*, with string fields as variants that
preserve the original JSON type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NullType,
    StringType,
    StructType,
)

from aliquot.functions.text import quote_identifier, sql_string
from aliquot.functions.uuids import canonical_uuid_sql, valid_uuid_sql
from aliquot.schemas import NON_NULL_STRUCTS, UUID_FIELDS, UuidNames

_DEFAULTS = {"string": "''", "boolean": "false", "bigint": "0L", "double": "0D"}


def type_sql(
    data_type: DataType, string_type: str, names: UuidNames = UuidNames()
) -> str:
    """Render a type as DDL, using ``string_type`` for strings and the feed's UUID field names."""
    if isinstance(data_type, StructType):
        fields = (
            f"{quote_identifier(names.in_json(field.name))}: {type_sql(field.dataType, string_type, names)}"
            for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType, string_type, names)}>"
    return (
        string_type if isinstance(data_type, StringType) else data_type.simpleString()
    )


def normalize_sql(
    value: str, data_type: DataType, depth: int = 0, names: UuidNames = UuidNames()
) -> str:
    """Build SQL that recursively canonicalizes UUIDs and fills missing scalars with defaults.

    Null arrays and optional structs stay null to distinguish them from empty ones.
    """
    if isinstance(data_type, StructType):
        fields = (
            f"{sql_string(names.in_json(name))}, {normalize_field_sql(value, data_type, name, depth, names)}"
            for name in data_type.names
        )
        struct_sql = f"named_struct({', '.join(fields)})"
        return (
            struct_sql
            if data_type in NON_NULL_STRUCTS
            else f"if({value} IS NULL, NULL, {struct_sql})"
        )
    if isinstance(data_type, ArrayType):
        item = f"item{depth}"
        normalized_item = normalize_sql(item, data_type.elementType, depth + 1, names)
        return f"transform({value}, {item} -> {normalized_item})"
    if isinstance(data_type, NullType):
        return "NULL"
    if isinstance(data_type, StringType):
        value = f"CAST({value} AS STRING)"
    if isinstance(data_type, DoubleType):
        # Adding zero turns -0.0 into 0.0, so that equal records serialize to identical JSON.
        value = f"{value} + 0D"
    return f"coalesce({value}, {_DEFAULTS[data_type.simpleString()]})"


def normalize_field_sql(
    record: str,
    schema: StructType,
    name: str,
    depth: int = 0,
    names: UuidNames = UuidNames(),
) -> str:
    """Build SQL that normalizes a single field of a record."""
    if name in UUID_FIELDS:
        return canonical_uuid_sql(f"CAST({record}.{name} AS STRING)")
    return normalize_sql(f"{record}.{name}", schema[name].dataType, depth, names)


def document_sql(
    record: str, schema: StructType, names: UuidNames = UuidNames()
) -> str:
    """Build SQL that serializes a record as normalized compact JSON in schema order, with nulls."""
    return f"to_json({normalize_sql(record, schema, names=names)}, map('ignoreNullFields', 'false'))"


def _string_checks_sql(
    value: str,
    data_type: DataType,
    build_check: Callable[[str, str], str | None],
    name: str = "",
    depth: int = 0,
) -> str | None:
    """Combine ``build_check(value, name)`` for every string field with AND, skipping ``None``."""
    if isinstance(data_type, StructType):
        checks = (
            _string_checks_sql(
                f"{value}.{f.name}", f.dataType, build_check, f.name, depth
            )
            for f in data_type
        )
        return " AND ".join(filter(None, checks)) or None
    if isinstance(data_type, ArrayType):
        item = f"item{depth}"
        item_check = _string_checks_sql(
            item, data_type.elementType, build_check, name, depth + 1
        )
        return item_check and f"forall({value}, {item} -> {item_check})"
    return build_check(value, name) if isinstance(data_type, StringType) else None


def mistyped_text_sql(record: str, schema: DataType) -> str:
    """Build a SQL predicate that detects type mismatches in a raw record's string fields."""

    def is_string(value: str, _name: str) -> str:
        return f"schema_of_variant({value}) IN ('STRING', 'VOID')"

    return f"({_string_checks_sql(record, schema, is_string) or 'true'}) IS FALSE"


def invalid_uuid_sql(record: str, schema: DataType) -> str:
    """Build a SQL predicate that detects invalid UUIDs at any depth. Missing UUIDs are allowed."""

    def is_uuid(value: str, name: str) -> str | None:
        return (
            valid_uuid_sql(f"CAST({value} AS STRING)") if name in UUID_FIELDS else None
        )

    return f"({_string_checks_sql(record, schema, is_uuid) or 'true'}) IS FALSE"
