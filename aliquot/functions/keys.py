"""Expressions for object keys, the file names of documents in the landing zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    endswith,
    lit,
    octet_length,
    rlike,
    when,
)

from aliquot.schemas import ENTITIES, Entity

MAX_KEY_BYTES = 200


def object_key(record_id: Column | str, entity: Column | str) -> Column:
    """``<id>_request.json``, ``<id>_sample.json`` or ``<id>_clinical.json``.

    ``entity`` is one of those three words, or a column that holds one.
    """
    return concat(record_id, lit("_"), lit(entity), lit(".json"))


def is_safe_key(key: Column | str) -> Column:
    """Check whether a key is a valid, non-hidden file name with no path. Null returns false."""
    has_valid_length = octet_length(key).between(1, MAX_KEY_BYTES)
    return coalesce(
        has_valid_length & ~rlike(key, lit(r"\A[_.]|[/\\:\x00-\x1f]")), lit(False)
    )


def matches_entity(entity: Entity, key: Column | str) -> Column:
    """Check whether a key ends with ``<entity>.json`` (case-sensitive, no underscore required)."""
    return endswith(key, lit(f"{entity.name}.json"))


def entity_for_key(key: Column | str) -> Column:
    """Return the name of the entity matching the key's suffix, or null if none matches."""
    return coalesce(
        *(when(matches_entity(entity, key), entity.name) for entity in ENTITIES)
    )
