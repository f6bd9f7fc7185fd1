"""Jobs that build and maintain the raw, bronze and silver tables from landed file versions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aliquot.functions.keys import matches_entity
from aliquot.operators.evaluation import repartition_small_scan
from aliquot.plans import table_checks
from aliquot.plans.tables import (
    RAW_SCHEMA,
    to_entity_table,
    bronze_from_raw,
    build_bronze_rows,
    raw_from_versions,
    build_silver_rows,
)
from aliquot.schemas import ENTITIES, REQUESTS, SAMPLES, Entity
from aliquot.session import run_concurrently
from aliquot.sources.dataset import (
    read_for_parsing,
    read_table,
    stream_parquet,
    stream_table,
)
from aliquot.streaming.lab_tables import (
    FILE_TIEBREAK,
    merge_into_silver,
    seed_silver,
    open_silver_table,
)
from aliquot.streaming.runner import append_to_table, for_each_batch
from aliquot.workspace import new_scratch_path, write_run


def bronze_raw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every loadable file version to the raw table, with its lineage and ingest time."""
    raw = raw_from_versions(stream_table(spark, data_dir, "landed_files"))
    return append_to_table(
        raw, output or new_scratch_path(spark, "bronze_raw"), "bronze_raw"
    ).selectExpr(
        "* EXCEPT (fileMetadata)",
        "fileMetadata.file_size AS fileSize",
        "fileMetadata.file_modification_time AS fileModified",
    )


def _append_bronze(bronze: DataFrame, entity: Entity, output: str | None) -> DataFrame:
    rows = to_entity_table(bronze, entity, ["version_id"]).select(
        "version_id", *entity.columns
    )
    table_name = f"bronze_{entity.name}s"
    return append_to_table(
        rows, output or new_scratch_path(bronze.sparkSession, table_name), table_name
    )


def bronze_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every landed request document to a history table, with its request ID."""
    bronze = build_bronze_rows(stream_table(spark, data_dir, "landed_files"))
    return _append_bronze(bronze, REQUESTS, output)


def bronze_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every landed sample document to a history table, with six identifier columns."""
    bronze = build_bronze_rows(stream_table(spark, data_dir, "landed_files"))
    return _append_bronze(bronze, SAMPLES, output)


def bronze_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw table, then load each bronze table from it in a separate streaming query."""
    output = output or new_scratch_path(spark, "bronze_append")
    bronze_raw(spark, data_dir, output)
    bronze = bronze_from_raw(stream_parquet(spark, f"{output}/bronze_raw", RAW_SCHEMA))
    tables = run_concurrently(
        spark, *(partial(_append_bronze, bronze, e, output) for e in ENTITIES)
    )
    requests, samples = (
        table.select(
            "version_id", lit(entity.name).alias("entity"), *entity.keys, "INGEST_TIME"
        )
        for entity, table in zip(ENTITIES, tables)
    )
    return samples.unionByName(requests, allowMissingColumns=True)


def _stream_to_silver(
    spark: SparkSession, data_dir: str, entity: Entity, output: str | None
) -> DataFrame:
    output = output or new_scratch_path(spark, f"silver_{entity.name}s")
    table = open_silver_table(spark, output, entity)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            to_entity_table(
                build_bronze_rows(repartition_small_scan(batch_df)),
                entity,
                list(FILE_TIEBREAK),
            ),
            batch_id,
        )

    landed = stream_table(spark, data_dir, "landed_files")
    for_each_batch(
        landed.where(matches_entity(entity, "object_key")),
        f"{table.path}_stream",
        upsert_batch,
    )
    return table.read().select(*entity.columns)


def silver_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the stream of landed files, keeping the latest document per request."""
    return _stream_to_silver(spark, data_dir, REQUESTS, output)


def silver_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the stream of landed files, keeping the latest document per (request, sample) key."""
    return _stream_to_silver(spark, data_dir, SAMPLES, output)


def _merge_silver(
    spark: SparkSession, data_dir: str, entity: Entity, output: str | None
) -> DataFrame:
    table = open_silver_table(
        spark, output or new_scratch_path(spark, "silver_merge"), entity
    )
    seed_silver(table, entity, read_table(spark, data_dir, f"stored_{entity.name}s"))
    landed = read_for_parsing(spark, data_dir, "landed_files")
    return merge_into_silver(table, entity, build_bronze_rows(landed))


def silver_requests_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge landed requests into a copy of the stored table without overwriting newer rows."""
    return _merge_silver(spark, data_dir, REQUESTS, output)


def silver_samples_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge landed samples into a copy of the stored table without overwriting newer rows."""
    return _merge_silver(spark, data_dir, SAMPLES, output)


def raw_retention(
    spark: SparkSession, data_dir: str, output: str | None = None, days: int = 90
) -> DataFrame:
    """Write a pruned copy of the raw table and return a retention summary.

    Rows needed to rebuild either silver table are retained regardless of age.
    """
    output = output or new_scratch_path(spark, "raw_retention")
    raw = raw_from_versions(read_for_parsing(spark, data_dir, "landed_files"))
    retention_flags = table_checks.flag_retained_rows(raw, days)
    write_run(table_checks.retained(raw, retention_flags), f"{output}/bronze_raw")
    return table_checks.summarize_retention(retention_flags)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed files that are skipped during ingestion, unreadable or misnamed."""
    return table_checks.audit_landing_files(read_table(spark, data_dir, "landed_files"))


def moved_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples that are duplicated in the silver table because their request ID changed."""
    landed = read_for_parsing(spark, data_dir, "landed_files")
    return table_checks.find_moved_samples(build_silver_rows(landed, SAMPLES))


def request_sample_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both silver tables by request, flagging empty requests and orphan samples."""
    landed = read_for_parsing(spark, data_dir, "landed_files")
    return table_checks.build_request_rollup(build_silver_rows(landed))
