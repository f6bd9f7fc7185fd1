"""Resolve read and delete calls against the landing zone's version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    struct,
    substring_index,
    when,
)

from aliquot.functions.keys import is_safe_key
from aliquot.functions.text import byte_size
from aliquot.operators.joins import never_broadcast, bitmap_prefilter, skew_join
from aliquot.operators.timeline import Timeline, nearest_non_null
from aliquot.plans.current import get_latest_versions
from aliquot.plans.extracts import parse_documents
from aliquot.plans.tables import is_loadable, build_silver_rows
from aliquot.schemas import DESTINATIONS, ENTITIES, FILE_KEY, LAB


def _filter_read_calls(calls: DataFrame) -> DataFrame:
    read_verbs = [f"get_{entity.name}" for entity in ENTITIES]
    entity = substring_index("verb", "_", -1)
    return calls.where(col("verb").isin(read_verbs)).withColumn("entity", entity)


def _filter_delete_calls(calls: DataFrame) -> DataFrame:
    return calls.where("verb = 'delete'")


def count_delete_calls(calls: DataFrame) -> DataFrame:
    """Count ``delete_calls`` per file, omitting files with none."""
    return (
        _filter_delete_calls(calls)
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("delete_calls"))
    )


def build_deletion_manifest(calls: DataFrame, landed: DataFrame) -> DataFrame:
    """List the existing files targeted by delete calls, with their latest version and byte size."""
    valid_versions = landed.where(
        col("destination").isin(*DESTINATIONS) & is_safe_key("object_key")
    )
    files = get_latest_versions(valid_versions.withColumn("bytes", byte_size("body")))
    return files.join(count_delete_calls(calls), list(FILE_KEY)).select(
        *FILE_KEY, "version_id", "bytes", "delete_calls"
    )


def look_up_documents(calls: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the latest file version for each read call, parsed as the requested entity type.

    Each file is parsed once per type, however many calls request it. Unrequested files aren't
    shuffled.
    """
    reads = _filter_read_calls(calls)
    lookup_keys = [*FILE_KEY, "entity"]
    versions = bitmap_prefilter(
        landed, [landed[name] for name in FILE_KEY], reads.select(*FILE_KEY)
    )
    files = never_broadcast(get_latest_versions(versions).select(*FILE_KEY, "body"))
    matched_files = files.join(reads.select(*lookup_keys).distinct(), list(FILE_KEY))
    documents = parse_documents(
        matched_files, ENTITIES, ["uuid", "genePanel", "body"]
    ).selectExpr(
        *lookup_keys,
        "if(reason IS NULL, 'ok', 'malformed') AS status",
        "record_id AS entity_id",
        "uuid",
        "genePanel AS gene_panel",
        "body",
    )
    results = skew_join(
        reads.select("call_id", *lookup_keys), documents, lookup_keys, "left"
    )
    return results.drop(*lookup_keys).fillna({"status": "not_found"})


def get_versions_at_call_time(calls: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the version served as of each read call, and when that version was replaced.

    Versions, deletes and reads are unioned into one timeline per file, with timestamp ties broken
    in that order. This avoids joining every call with every version.
    """
    versions = landed.selectExpr(
        *FILE_KEY, "modified_at AS time", "0 AS turn", "version_id AS id"
    )
    deletes = _filter_delete_calls(calls).selectExpr(
        *FILE_KEY, "called_at", "1", "call_id"
    )
    reads = _filter_read_calls(calls).selectExpr(*FILE_KEY, "called_at", "2", "call_id")
    is_version, is_delete, is_read = (
        col("turn") == event_type for event_type in range(3)
    )
    resolved_reads = (
        Timeline.of(
            versions.union(deletes).union(reads), FILE_KEY, ["time", "turn", "id"]
        )
        .look_back(
            version=nearest_non_null(when(is_version, struct("time", "id"))),
            deleted_at=nearest_non_null(when(is_delete, col("time"))),
        )
        .look_ahead(replaced_at=nearest_non_null(when(is_version, col("time"))))
        .rows.where(is_read)
    )
    status = """CASE WHEN version IS NULL THEN 'absent'
                     WHEN deleted_at > version.time THEN 'deleted'
                     ELSE 'served' END"""
    return resolved_reads.withColumn("status", expr(status)).selectExpr(
        "id AS call_id",
        "status",
        "if(status = 'served', version.id, NULL) AS version_id",
        "if(status = 'served', replaced_at, NULL) AS replaced_at",
    )


def find_orphaned_rows(calls: DataFrame, landed: DataFrame) -> DataFrame:
    """Count the raw and silver rows of each lab file that was deleted after its latest version."""
    is_lab_file = col("destination") == LAB
    file_stats = (
        landed.where(is_lab_file)
        .groupBy("object_key")
        .agg(
            F.max("modified_at").alias("last_written"),
            count_if(is_loadable()).alias("raw_rows"),
            F.sum(byte_size("body")).alias("raw_bytes"),
        )
        .where("raw_rows > 0")
    )
    purged = (
        skew_join(
            _filter_delete_calls(calls).where(is_lab_file), file_stats, ["object_key"]
        )
        .where("called_at > last_written")
        .groupBy("object_key", "raw_rows", "raw_bytes")
        .agg(F.min("called_at").alias("purged_at"))
    )
    silver_counts = (
        build_silver_rows(landed)
        .groupBy("object_key")
        .agg(count("*").alias("silver_rows"))
    )
    return purged.join(silver_counts, "object_key", "left").selectExpr(
        "object_key",
        "purged_at",
        "raw_rows",
        "raw_bytes",
        "zeroifnull(silver_rows) AS silver_rows",
    )
