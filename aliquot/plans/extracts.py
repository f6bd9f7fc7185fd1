"""Flattened record projections (extracts) used by the jobs.

An extract always has ``entity``, ``record_id`` (the ID used in the record's file name) and
``request_id`` (a request's own ID, or the request ID that a sample references, which is null if
the sample has no ``additionalProperties``). Each job selects the additional ``fields`` it needs:

* ``body``, the record's JSON document,
* ``uuid``, the record's UUID,
* ``sample_count``, the length of a request's ``samples``,
* any top-level field of a request or sample, normalized.

Fields that a record doesn't have are null. Selecting fields up front keeps rows narrow, since
Spark can't prune nested columns in arrays built by an expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from aliquot.functions.keys import object_key
from aliquot.functions.records import document_sql, normalize_field_sql
from aliquot.operators.strict_json import parse_strictly, parsed_value_sql
from aliquot.schemas import (
    CLINICAL,
    LAB,
    REQUEST,
    REQUESTS,
    SAMPLE,
    SAMPLES,
    Entity,
    UuidNames,
)

_REQUIRED_FIELDS = ("entity", "record_id", "request_id")
_FIELD_TYPES = {
    field.name: field.dataType.simpleString() for field in (*REQUEST, *SAMPLE)
}
_FIELD_TYPES |= dict.fromkeys((*_REQUIRED_FIELDS, "uuid", "body"), "string") | {
    "sample_count": "int"
}


def _struct_sql(field_exprs: Mapping[str, str], fields: Sequence[str]) -> str:
    pairs = (
        f"'{name}', {field_exprs.get(name) or f'CAST(NULL AS {_FIELD_TYPES[name]})'}"
        for name in (*_REQUIRED_FIELDS, *fields)
    )
    return f"named_struct({', '.join(pairs)})"


def extracts_type(fields: Sequence[str]) -> str:
    """Return the SQL type of an array of extracts."""
    return f"array<struct<{', '.join(f'{n}: {_FIELD_TYPES[n]}' for n in (*_REQUIRED_FIELDS, *fields))}>>"


def extract_sql(
    record: str,
    entity: Entity,
    fields: Sequence[str],
    schema: StructType | None = None,
    uuid_names: UuidNames = UuidNames(),
) -> str:
    """Build SQL for a request or sample extract. ``schema`` overrides the entity's schema."""
    schema = schema or entity.schema
    record_id = normalize_field_sql(record, schema, entity.id_field)
    field_exprs = {
        name: normalize_field_sql(record, schema, name)
        for name in fields
        if name in schema.names
    }
    field_exprs |= {
        "entity": f"'{entity.name}'",
        "record_id": record_id,
        "request_id": record_id,
        "uuid": normalize_field_sql(record, schema, entity.uuid_field),
        "body": document_sql(record, schema, uuid_names),
    }
    if entity is SAMPLES:
        field_exprs["request_id"] = (
            f"{normalize_field_sql(record, schema, 'additionalProperties')}.igoRequestId"
        )
    elif schema is REQUEST:
        field_exprs["sample_count"] = f"array_size({record}.samples)"
    return _struct_sql(field_exprs, fields)


def extracts_sql(
    records: str,
    entity: Entity,
    fields: Sequence[str],
    uuid_names: UuidNames = UuidNames(),
) -> str:
    """Build SQL that maps an array of records to an array of extracts."""
    extract_expr = extract_sql("record", entity, fields, uuid_names=uuid_names)
    return f"transform({records}, record -> {extract_expr})"


def request_and_samples_sql(
    request: str,
    fields: Sequence[str],
    schema: StructType,
    uuid_names: UuidNames = UuidNames(),
) -> str:
    """Build SQL for an array of a request's extract (using ``schema``), then its sample extracts."""
    sample_extracts = extracts_sql(f"{request}.samples", SAMPLES, fields, uuid_names)
    request_extract = extract_sql(request, REQUESTS, fields, schema, uuid_names)
    return f"concat(array({request_extract}), coalesce({sample_extracts}, array()))"


def clinical_extracts_sql(batch: str, fields: Sequence[str]) -> str:
    """Build SQL for the extracts of a decoded clinical batch.

    A missing body falls back to a JSON object with only ``primaryId`` and ``cmoSampleName``.
    """
    field_exprs = {
        "entity": "'clinical'",
        "record_id": "record.primaryId",
        "cmoSampleName": "record.cmoSampleName",
        "body": "coalesce(record.body, to_json(struct(record.primaryId, record.cmoSampleName)))",
    }
    return f"transform({batch}, record -> {_struct_sql(field_exprs, fields)})"


def extract_object_key_column() -> Column:
    """Return the object key for each row's extract."""
    return object_key("record_id", col("entity"))


def extract_destination_column() -> Column:
    """Return the destination for each row's extract."""
    return when(col("entity") == "clinical", CLINICAL).otherwise(LAB)


def parse_documents(
    df: DataFrame,
    entities: Sequence[Entity],
    fields: Sequence[str] = (),
    uuid_names: UuidNames = UuidNames(),
) -> DataFrame:
    """Parse each row's JSON ``body``, replacing it with the extract columns and a ``reason``.

    With multiple entities, the ``entity`` column selects the schema for each row. If the body is
    malformed, ``reason`` holds the error and the extract columns are null.
    """
    entity_col = col("entity") if len(entities) > 1 else lit(entities[0].name)
    when_clauses = " ".join(
        f"WHEN '{e.name}' THEN {extracts_sql(f'array({parsed_value_sql(e.name)})', e, fields, uuid_names)}"
        for e in entities
    )
    parsed = parse_strictly(
        df.withColumn("entity", entity_col),
        "body",
        "entity",
        {entity.name: entity.schema for entity in entities},
        {"_extract": f"get(CASE entity {when_clauses} END, 0)"},
        uuid_names,
    )
    passthrough_cols = [name for name in df.columns if name not in ("entity", "body")]
    extract_exprs = (
        f"if(reason IS NULL, _extract.{n}, NULL) AS {n}"
        for n in (*_REQUIRED_FIELDS[1:], *fields)
    )
    return parsed.selectExpr(*passthrough_cols, "reason", "entity", *extract_exprs)
