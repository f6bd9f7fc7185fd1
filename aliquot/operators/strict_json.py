"""Strict JSON decoding on top of Spark's lenient ``from_json``, usually in one parse per input.

``from_json`` has two lenient behaviors that would let invalid records through:

* It ignores trailing content after the first value. To detect this, the text is wrapped in an
  envelope, ``{"<tag>": text, "<tag>.": null}``, whose tag is a hash of the text. The text can't
  contain its own hash, so the parsed envelope has exactly these two keys only if the text was a
  single value.
* It coerces any JSON value to a string. To detect this, string fields are parsed as variants and
  then type-checked.

The parser also rejects long strings, long field names and deep nesting, all of which are valid.
This module raises or works around those limits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_validate_utf8
from pyspark.sql.types import ArrayType, DataType

from aliquot.functions.records import invalid_uuid_sql, mistyped_text_sql, type_sql
from aliquot.functions.text import sql_string
from aliquot.schemas import UuidNames

CORRUPT_RECORD_COLUMN = "_unparsed"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

# Variants are built recursively, so deeper nesting could overflow the stack.
MAX_VARIANT_DEPTH = 1_000

# The parser's limit of 50,000 UTF-16 code units per field name is not configurable.
MAX_NAME_CHARS = 25_000
_CHARACTER = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_LONG_NAME = rf'(?<!\\)("{_CHARACTER}{{{MAX_NAME_CHARS}}}+){_CHARACTER}++(?="\s*:)'


def _truncate_names_sql(text: str) -> str:
    """Build SQL that truncates overlong field names. No known field is long enough to be affected."""
    truncated = f"regexp_replace({text}, {sql_string(_LONG_NAME)}, '$1')"
    is_unparsable = f"json_array_length(concat('[', {text}, ']')) IS NULL"
    return f"if(octet_length({text}) > {2 * MAX_NAME_CHARS} AND {is_unparsable}, {truncated}, {text})"


def _parse_sql(text: str, schema: str, **overrides: object) -> str:
    options = ", ".join(
        f"'{key}', '{value}'"
        for key, value in (STRICT_JSON_OPTIONS | overrides).items()
    )
    return f"from_json({text}, {sql_string(schema)}, map({options}))"


def from_json_sql(text: str, schema: str) -> str:
    """Build a ``from_json`` SQL expression that accepts standard JSON of any size and depth."""
    return _parse_sql(_truncate_names_sql(text), schema)


def truncate_depth_sql(text: str, max_depth: int = 100) -> str:
    """Build SQL that empties containers beyond ``max_depth`` in a valid but overly deep JSON array.

    Spark can skip nesting of any depth, but can't return values deeper than 1,000 levels as text.
    """
    segment_pattern = sql_string(r"""(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)*+[\[\]{}]""")
    depth_delta = "if(right(run, 1) IN ('[', '{'), 1, -1)"
    crosses_limit = f"2 * so_far.depth + {depth_delta} = {2 * max_depth + 1}"
    crossings = f"""aggregate(runs, struct(0 AS depth, 0 AS n, array_repeat(0, 0) AS at),
        (so_far, run) -> struct(so_far.depth + {depth_delta}, so_far.n + 1,
            so_far.at || array_repeat(so_far.n, int({crosses_limit}))))"""
    retained_segment = """CASE WHEN size(filter(crossings, at -> at < n)) % 2 = 0 THEN run
                   WHEN array_contains(crossings, n) THEN right(run, 1) END"""
    segments = f"""transform(array(regexp_extract_all({text}, {segment_pattern}, 0)), runs ->
        transform(array({crossings}.at), crossings -> transform(runs, (run, n) -> {retained_segment}))[0])[0]"""
    return f"if(json_array_length({text}) IS NULL, array_join({segments}, ''), {text})"


def _wrap_in_envelope_sql(field_name_sql: str, text: str) -> str:
    tag = f"string(xxhash64({text}))"
    return f"""concat('{{"', {field_name_sql}, '":{{"', {tag}, '":', {text}, ',"', {tag}, '.":null}}}}')"""


def _envelope_keys_sql(text: str) -> str:
    tag = f"string(xxhash64({text}))"
    return f"array({tag}, {tag} || '.')"


def _envelope_type(value_types: Mapping[str, str]) -> str:
    fields = "".join(
        f"{name}: map<string, {value_type}>, "
        for name, value_type in value_types.items()
    )
    return f"struct<{fields}{CORRUPT_RECORD_COLUMN}: string>"


def _parse_single_value_sql(
    text: str, field: str, value_type: str, **overrides: object
) -> str:
    """Build SQL that parses ``text`` if it is exactly one JSON value, and returns null otherwise."""
    envelope = _parse_sql(
        _wrap_in_envelope_sql(f"'{field}'", text),
        _envelope_type({field: value_type}),
        **overrides,
    )
    is_valid = f"frame.{CORRUPT_RECORD_COLUMN} IS NULL AND map_keys(frame.{field}) = {_envelope_keys_sql(text)}"
    return f"transform(array({envelope}), frame -> if({is_valid}, {parsed_value_sql(field)}, NULL))[0]"


def variant_sql(text: str) -> str:
    """Build SQL that parses exactly one JSON value as a variant (null beyond ``MAX_VARIANT_DEPTH``)."""
    value = _parse_single_value_sql(
        "whole", "anything", "variant", maxNestingDepth=MAX_VARIANT_DEPTH
    )
    return f"transform(array({_truncate_names_sql(text)}), whole -> {value})[0]"


def _parse_raw_envelope_sql(
    envelope_json: str, schemas: Mapping[str, DataType], uuid_names: UuidNames
) -> str:
    """Build SQL that parses an envelope, with string fields as variants and default UUID field names.

    Input with many brackets is first parsed with plain strings, which needs no recursion and
    fails if a string field is deeply nested. Unknown fields are skipped at any depth.
    """

    def build_schema(text_type: str, field_names: UuidNames) -> str:
        return _envelope_type(
            {name: type_sql(schemas[name], text_type, field_names) for name in schemas}
        )

    bracket_count = f"octet_length({envelope_json}) - octet_length(replace(replace({envelope_json}, '['), '{{'))"
    is_corrupt = f"{_parse_sql(envelope_json, build_schema('string', uuid_names))}.{CORRUPT_RECORD_COLUMN} IS NOT NULL"
    safe_json = f"if({bracket_count} > {MAX_VARIANT_DEPTH} AND {is_corrupt}, NULL, {envelope_json})"
    envelope = _parse_sql(safe_json, build_schema("variant", uuid_names))
    if uuid_names == UuidNames():
        return envelope
    return f"CAST({envelope} AS {build_schema('variant', UuidNames())})"


def utf8_text(binary_col: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return try_validate_utf8(col(binary_col).cast("string"))


def unquote(binary_col: str) -> Column:
    """Decode a binary column holding exactly one JSON string literal, returning null otherwise."""
    literal = f"string({binary_col})"
    content = _parse_single_value_sql(literal, "literal", "string")
    is_quoted = f"""startswith({literal}, '"') AND endswith({literal}, '"')"""
    return expr(f"if({is_quoted} AND is_valid_utf8({literal}), {content}, NULL)")


def parsed_value_sql(schema_name: str) -> str:
    """Build SQL that references the raw parsed value in the ``outputs`` of ``parse_strictly``."""
    return f"get(map_values(frame.{schema_name}), 0)"


def parse_strictly(
    df: DataFrame,
    text: str,
    schema_name_col: str,
    schemas: Mapping[str, DataType],
    outputs: Mapping[str, str],
    uuid_names: UuidNames = UuidNames(),
) -> DataFrame:
    """Parse the ``text`` column with the entry in ``schemas`` selected by ``schema_name_col``.

    Adds ``reason``, which is null for valid input and otherwise ``bad_json`` or ``bad_uuid``. A SQL
    null is ``bad_json``, but the JSON literal ``null`` is valid.

    Also adds ``outputs``, which are SQL expressions over ``parsed_value_sql(schema_name)`` and are
    undefined for rejected rows. The entire value is validated, but only the outputs are copied
    into the row.
    """
    envelope_keys = []
    bad_type_checks = []
    bad_uuid_checks = []
    for name, data_type in schemas.items():
        envelope_keys.append(f"map_keys(frame.{name})")
        bad_type_checks.append(
            mistyped_text_sql(f"map_values(frame.{name})", ArrayType(data_type))
        )
        bad_uuid_checks.append(
            invalid_uuid_sql(f"map_values(frame.{name})", ArrayType(data_type))
        )
    reason = f"""CASE
        WHEN frame.{CORRUPT_RECORD_COLUMN} IS NOT NULL
          OR NOT (coalesce({", ".join(envelope_keys)}) <=> _frame_keys)
          OR {" OR ".join(bad_type_checks)} THEN 'bad_json'
        WHEN {" OR ".join(bad_uuid_checks)} THEN 'bad_uuid' END"""
    new_cols = {"reason": reason, **outputs}
    result = f"named_struct({', '.join(f'{name!r}, {sql}' for name, sql in new_cols.items())})"

    envelope_json = _truncate_names_sql(_wrap_in_envelope_sql(schema_name_col, text))
    envelope = _parse_raw_envelope_sql("whole", schemas, uuid_names)
    envelopes = f"transform(array({envelope_json}), whole -> {envelope})"
    tagged = df.selectExpr("*", f"{_envelope_keys_sql(text)} AS _frame_keys")
    passthrough_cols = [name for name in df.columns if name not in new_cols]
    # Spark doesn't push filters down through a generator's output, so each input is parsed only once.
    return tagged.selectExpr(
        *passthrough_cols, f"inline(transform({envelopes}, frame -> {result}))"
    )
