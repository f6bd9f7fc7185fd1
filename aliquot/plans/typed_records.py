"""Documents from typed request records, which are handed in as rows instead of messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from aliquot.functions.records import invalid_uuid_sql
from aliquot.functions.uuids import canonical_uuid_sql, detect_uuid_format
from aliquot.plans.extracts import (
    extract_destination_column,
    extract_object_key_column,
    request_and_samples_sql,
)
from aliquot.schemas import FILE_KEY, REQUEST, REQUEST_HEADER


def has_invalid_uuid() -> Column:
    """Check ``request`` and its samples for an invalid UUID, which invalidates the whole row."""
    return expr(invalid_uuid_sql("request", REQUEST))


def uuid_fields(records: DataFrame) -> DataFrame:
    """Return each UUID field with its format and normalized value. The request has ``pos`` 0."""
    request_sql = "array(struct(0 AS pos, 'requestUuid' AS field, request.requestUuid AS raw_value))"
    # Referencing the two UUID arrays directly lets the scan prune all other sample fields.
    sample_exprs = (
        f"""coalesce(transform(request.samples.{name}, (uuid, index) ->
            struct(index + 1 AS pos, '{name}' AS field, uuid AS raw_value)), array())"""
        for name in ("sampleUuid", "patientUuid")
    )
    normalized = when(
        col("spelling") != "invalid", expr(canonical_uuid_sql("raw_value"))
    )
    return (
        records.selectExpr(
            "record_id", f"inline(concat({request_sql}, {', '.join(sample_exprs)}))"
        )
        .withColumn("spelling", detect_uuid_format(col("raw_value")))
        .withColumn("normalized", normalized)
    )


def get_latest_valid_documents(
    records: DataFrame, fields: Sequence[str] = ("body",), embed_samples: bool = False
) -> DataFrame:
    """Return the latest request or sample for each key, considering only valid rows.

    The result has the key, the latest document's ``record_id``, ``pos``, ``entity`` and ``fields``,
    and the number of ``candidates``. Requests include their samples only with ``embed_samples``.
    """
    request_schema = REQUEST if embed_samples else REQUEST_HEADER
    extracts_sql = request_and_samples_sql("request", fields, request_schema)
    candidates = (
        records.where(~has_invalid_uuid())
        .selectExpr(
            "record_id AS handed_in", f"posexplode({extracts_sql}) AS (pos, extract)"
        )
        .select("handed_in", "pos", "extract.*")
        .withColumns(
            {
                "destination": extract_destination_column(),
                "object_key": extract_object_key_column(),
            }
        )
    )
    document = struct(col("handed_in").alias("record_id"), "pos", "entity", *fields)
    latest = candidates.groupBy(*FILE_KEY).agg(
        F.max(document).alias("winner"), count("*").alias("candidates")
    )
    return latest.select(*FILE_KEY, "winner.*", "candidates")
