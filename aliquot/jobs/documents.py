"""Jobs that put, get and delete documents in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    flatten,
    when,
    zeroifnull,
)

from aliquot.functions.keys import is_safe_key
from aliquot.functions.text import digest
from aliquot.plans import calls
from aliquot.plans.extracts import parse_documents
from aliquot.plans.typed_records import (
    has_invalid_uuid,
    uuid_fields,
    get_latest_valid_documents,
)
from aliquot.schemas import ENTITIES, FILE_KEY, LAB
from aliquot.session import run_concurrently
from aliquot.sources.dataset import read_for_parsing, read_table
from aliquot.sources.landing import LandingZone, StagingZone
from aliquot.workspace import materialize, new_scratch_path, scratch, write_run


def normalize_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalize each UUID in the typed records, showing which cause a rejection."""
    return uuid_fields(read_table(spark, data_dir, "request_records"))


def export_records(records: DataFrame, landing_folder: str, output: str) -> DataFrame:
    """Write typed requests as header and sample files, and return the status of each object key.

    Writes the ``report`` and ``rejects`` (rows with an invalid UUID) tables under ``output``.
    """
    spark = records.sparkSession
    status = when(is_safe_key("object_key"), "written").otherwise("unsafe_key")
    latest_documents = get_latest_valid_documents(
        records, ["uuid", "genePanel", "body"]
    ).withColumn("status", status)
    report, _ = run_concurrently(
        spark,
        lambda: write_run(latest_documents, f"{output}/report"),
        lambda: write_run(records.where(has_invalid_uuid()), f"{output}/rejects"),
    )
    LandingZone(spark, {LAB: landing_folder}).put(report)
    return report.selectExpr(
        "object_key",
        "record_id",
        "pos",
        "candidates",
        "status",
        "uuid",
        "genePanel AS gene_panel",
        "body",
    )


def document_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a landing folder from the typed request records, one JSON file per key."""
    output = output or new_scratch_path(spark, "document_export")
    records = read_for_parsing(spark, data_dir, "request_records")
    return export_records(records, f"{output}/landing/{LAB}", output)


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each record through the document store: write, read back, compare and delete.

    Equal records serialize to identical JSON, so each parsed record is serialized again and
    compared with the document that was written.
    """
    records = read_for_parsing(spark, data_dir, "request_records")
    with scratch(spark) as persist_result:
        return persist_result(_put_get_and_delete(records, StagingZone(spark, [LAB])))


def _put_get_and_delete(records: DataFrame, zone: StagingZone) -> DataFrame:
    latest_documents = get_latest_valid_documents(records, embed_samples=True)
    safe_documents = materialize(latest_documents.where(is_safe_key("object_key")))
    zone.put(safe_documents)

    files = zone.with_body(
        safe_documents.select(*FILE_KEY, "entity", digest("body").alias("as_put"))
    )
    parsed = parse_documents(files, ENTITIES, ["uuid", "samples", "libraries", "body"])
    embedded_libraries = flatten(array_compact("samples.libraries"))
    libraries = array_compact(coalesce("libraries", embedded_libraries))
    runs = flatten(array_compact(libraries["runs"]))
    fastqs = flatten(array_compact(runs["fastqs"]))
    sample_count = when(col("entity") == "sample", 1).otherwise(array_size("samples"))
    comparison = materialize(
        parsed.select(
            *FILE_KEY,
            "uuid",
            zeroifnull(sample_count).alias("samples"),
            zeroifnull(array_size(libraries)).alias("libraries"),
            zeroifnull(array_size(fastqs)).alias("fastqs"),
            digest("body").eqNullSafe(col("as_put")).alias("unchanged"),
        )
    )

    zone.delete(comparison)
    after_delete = zone.with_size(comparison)
    return after_delete.selectExpr(
        "* EXCEPT (destination, size)", "size IS NULL AS deleted"
    )


def purge_staged(
    zone: StagingZone, files: DataFrame, object_calls: DataFrame
) -> DataFrame:
    """Delete staged ``files`` targeted by delete calls, and report each file's remaining size."""
    delete_counts = calls.count_delete_calls(object_calls)
    joined = files.select(*FILE_KEY).join(delete_counts, list(FILE_KEY), "left")
    files_with_counts = materialize(joined.fillna({"delete_calls": 0}))
    zone.delete(files_with_counts.where("delete_calls > 0"))
    return zone.with_size(files_with_counts, "bytes_left")


def purge_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deletion manifest of landed files for the landing zone's owner to apply."""
    landed = read_table(spark, data_dir, "landed_files")
    return calls.build_deletion_manifest(
        read_table(spark, data_dir, "object_calls"), landed
    )


def document_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch requests and samples by key as typed records, reporting missing and malformed ones."""
    landed = read_table(spark, data_dir, "landed_files")
    return calls.look_up_documents(read_table(spark, data_dir, "object_calls"), landed)


def document_version_at_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the file version as of each read call, and when that version was superseded."""
    landed = read_table(spark, data_dir, "landed_files")
    return calls.get_versions_at_call_time(
        read_table(spark, data_dir, "object_calls"), landed
    )


def purge_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows orphaned by file deletions, which don't cascade to the tables."""
    landed = read_for_parsing(spark, data_dir, "landed_files")
    return calls.find_orphaned_rows(read_table(spark, data_dir, "object_calls"), landed)
