"""Jobs that analyze the version history of landed requests and samples."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aliquot.functions.keys import matches_entity
from aliquot.operators.joins import never_broadcast
from aliquot.plans import history
from aliquot.plans.tables import build_bronze_rows
from aliquot.schemas import SAMPLES, Entity
from aliquot.sources.dataset import read_for_parsing, read_table
from aliquot.workspace import new_scratch_path, write_run

DEFAULT_FREEZES = (date(2024, 3, 31), date(2024, 6, 30), date(2024, 9, 30))


def _read_bronze(
    spark: SparkSession, data_dir: str, entity: Entity | None = None
) -> DataFrame:
    return build_bronze_rows(read_for_parsing(spark, data_dir, "landed_files"), entity)


def sample_history_scd2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 sample history and return it without the JSON document column."""
    output = output or new_scratch_path(spark, "sample_history")
    versions = read_table(spark, data_dir, "landed_files").where(
        matches_entity(SAMPLES, "object_key")
    )
    documents = never_broadcast(
        versions.selectExpr("version_id", "body AS SAMPLE_JSON")
    )
    periods = history.build_sample_history(_read_bronze(spark, data_dir, SAMPLES))
    table = periods.join(documents, "version_id")
    return write_run(table, f"{output}/sample_history").select(*periods.columns)


def samples_as_of(
    spark: SparkSession, data_dir: str, freezes: Sequence[date] = DEFAULT_FREEZES
) -> DataFrame:
    """Return a snapshot of the sample table as of the end of each freeze date."""
    return history.get_samples_as_of(
        _read_bronze(spark, data_dir, SAMPLES), freezes
    ).select(
        "as_of",
        *SAMPLES.keys,
        "version_id",
        "CMO_SAMPLE_NAME",
        "CMO_PATIENT_ID",
        "INGEST_TIME",
    )


def silver_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily inserts, updates and no-op rewrites in both silver tables."""
    return history.count_daily_changes(_read_bronze(spark, data_dir))


def silver_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver rows left ambiguous or stale by ordering on second-precision ingest times."""
    return history.find_ordering_conflicts(_read_bronze(spark, data_dir))


def sample_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's turnaround time and the number of times it was reopened."""
    return history.compute_turnaround(_read_bronze(spark, data_dir, SAMPLES))
