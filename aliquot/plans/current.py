"""The current state of the landing zone, derived from its full version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aliquot.functions.keys import matches_entity
from aliquot.operators.latest import latest_per_key
from aliquot.plans.extracts import extract_object_key_column, parse_documents
from aliquot.plans.tables import FILE_ORDER
from aliquot.schemas import FILE_KEY, LAB, REQUESTS, SAMPLES, Entity, UuidNames


def get_latest_versions(landed: DataFrame) -> DataFrame:
    """Return the latest version of each file."""
    return latest_per_key(landed, FILE_KEY, FILE_ORDER)


def get_latest_lab_versions(landed: DataFrame) -> DataFrame:
    """Return the latest version of each file in the lab destination."""
    return latest_per_key(
        landed.where(col("destination") == LAB), ["object_key"], FILE_ORDER
    )


def _current(
    landed: DataFrame, entity: Entity, fields: tuple[str, ...], uuid_names: UuidNames
) -> DataFrame:
    latest_versions = get_latest_lab_versions(
        landed.where(matches_entity(entity, "object_key"))
    )
    files = latest_versions.select("object_key", "modified_at", "body")
    records = parse_documents(files, [entity], fields, uuid_names)
    return records.where(
        (col("record_id") != "") & (col("object_key") == extract_object_key_column())
    )


def get_current_samples(
    landed: DataFrame, *fields: str, uuid_names: UuidNames = UuidNames()
) -> DataFrame:
    """Return one row per sample whose latest file is well-formed and named after its non-empty ID.

    The result has ``primary_id``, the sample's own ``request_id``, the file's ``modified_at`` and
    the requested extract ``fields``. Superseded versions are dropped before parsing.
    """
    return _current(landed, SAMPLES, fields, uuid_names).select(
        col("record_id").alias("primary_id"), "request_id", "modified_at", *fields
    )


def get_current_requests(
    landed: DataFrame, *fields: str, uuid_names: UuidNames = UuidNames()
) -> DataFrame:
    """Return one row per request, using the same rules as ``get_current_samples``.

    The result has ``request_id`` and the requested ``fields``, which may include ``modified_at``.
    """
    extract_fields = tuple(name for name in fields if name != "modified_at")
    return _current(landed, REQUESTS, extract_fields, uuid_names).select(
        "request_id", *fields
    )
