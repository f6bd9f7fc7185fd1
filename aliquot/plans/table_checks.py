"""Landing zone and table checks for misnamed files and duplicate, orphaned or expired rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from aliquot.functions.keys import entity_for_key, is_safe_key
from aliquot.functions.text import byte_size, null_if_empty
from aliquot.functions.times import stamp_date
from aliquot.operators.joins import skew_join
from aliquot.operators.latest import latest_per_key
from aliquot.plans.current import get_latest_lab_versions
from aliquot.plans.extracts import extract_object_key_column, parse_documents
from aliquot.plans.tables import LOAD_ORDER, SILVER_KEY, documents_from_raw, with_ids
from aliquot.schemas import ENTITIES, SAMPLES, Entity
from aliquot.workspace import materialize


def audit_landing_files(landed: DataFrame) -> DataFrame:
    """Find lab files whose latest version is skipped by the load, unparseable or misnamed."""
    files = get_latest_lab_versions(landed).select(
        "object_key",
        "version_id",
        "body",
        entity_for_key("object_key").alias("entity"),
        (col("body") == "").alias("is_empty"),
    )
    problem = (
        when(~is_safe_key("object_key"), "unsafe_key")
        .when(col("is_empty"), "empty")
        .when(isnull("entity"), "unclaimed")
        .when(isnotnull("reason"), col("reason"))
        .when(col("record_id") == "", "no_id")
        .when(col("object_key") != extract_object_key_column(), "misnamed")
    )
    expected_key = when(col("problem") == "misnamed", extract_object_key_column())
    return (
        parse_documents(files, ENTITIES)
        .withColumn("problem", problem)
        .where("problem IS NOT NULL")
        .select(
            "object_key", "version_id", "problem", expected_key.alias("expected_key")
        )
    )


def find_moved_samples(silver_samples: DataFrame) -> DataFrame:
    """Return the rows of samples that appear under multiple requests, flagging the latest row."""
    identified = silver_samples.where("IGO_PRIMARY_ID != ''")
    samples = materialize(identified.select(*SAMPLES.keys, *LOAD_ORDER))
    latest = F.max(struct(*LOAD_ORDER, "IGO_REQUEST_ID"))
    moved = (
        samples.groupBy("IGO_PRIMARY_ID")
        .agg(count("*").alias("rows"), latest.alias("last"))
        .where("rows > 1")
    )
    return skew_join(samples, moved, ["IGO_PRIMARY_ID"]).selectExpr(
        "IGO_PRIMARY_ID",
        "IGO_REQUEST_ID",
        "INGEST_TIME",
        "version_id = last.version_id AS is_latest",
        "last.IGO_REQUEST_ID AS latest_request_id",
    )


def build_request_rollup(silver: DataFrame) -> DataFrame:
    """Aggregate silver request and sample rows into one row per request ID."""
    totals = silver.groupBy("IGO_REQUEST_ID").agg(
        expr("bool_or(entity = 'request') AS has_request"),
        expr("count_if(entity = 'sample') AS samples"),
        count_distinct(null_if_empty("CMO_PATIENT_ID")).alias("patients"),
        count(null_if_empty("CFDNA2DBARCODE")).alias("barcoded"),
        F.max("INGEST_TIME").alias("last_ingest_time"),
    )
    return totals.selectExpr(
        "IGO_REQUEST_ID",
        """CASE WHEN NOT has_request THEN 'no_request' WHEN samples = 0 THEN 'no_samples'
                ELSE 'matched' END AS status""",
        "* EXCEPT (IGO_REQUEST_ID, has_request)",
    )


def flag_retained_rows(raw: DataFrame, retention_days: int) -> DataFrame:
    """Return each raw row's ``version_id``, ``ingest_date`` and ``size`` with a ``kept`` flag.

    Rows within ``retention_days`` of the latest ingest date are retained, as are older rows that
    are still current in a silver table. The documents are scanned only once.
    """
    metadata = stamp_date("INGEST_TIME").alias("ingest_date"), byte_size("body").alias(
        "size"
    )
    rows = materialize(
        with_ids(documents_from_raw(raw)).select(*SILVER_KEY, *LOAD_ORDER, *metadata)
    )
    max_ingest_date = rows.agg(F.max("ingest_date")).first()[0]
    is_recent = datediff(lit(max_ingest_date), "ingest_date") <= retention_days
    latest = latest_per_key(rows.dropna(subset="entity"), SILVER_KEY, LOAD_ORDER)
    flagged = rows.join(
        latest.selectExpr("version_id", "true AS wins"), "version_id", "left"
    )
    is_retained = (is_recent | isnotnull("wins")).alias("kept")
    return materialize(flagged.select("version_id", "ingest_date", "size", is_retained))


def retained(raw: DataFrame, retention_flags: DataFrame) -> DataFrame:
    """Return the retained raw rows. Dates after the last expired row skip the join's shuffle."""
    max_expired_date = (
        retention_flags.where("NOT kept").agg(F.max("ingest_date")).first()[0]
    )
    if max_expired_date is None:
        return raw
    is_old = col("ingestDate") <= max_expired_date
    retained_old = raw.where(is_old).join(
        retention_flags.where("kept"), "version_id", "left_semi"
    )
    return raw.where(~is_old).unionByName(retained_old)


def summarize_retention(retention_flags: DataFrame) -> DataFrame:
    """Count rows and bytes per ingest date, before and after applying retention."""
    return retention_flags.groupBy("ingest_date").agg(
        expr("count(*) AS rows_before"),
        expr("sum(size) AS bytes_before"),
        expr("count_if(kept) AS rows_kept"),
        expr("sum(if(kept, size, 0)) AS bytes_kept"),
    )


def classify_merge_outcomes(
    target: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    """Classify the outcome of upserting ``changes`` into ``target`` for every key in either."""
    ingest_times = target.selectExpr(*entity.keys, "INGEST_TIME AS stored").unionByName(
        changes.selectExpr(*entity.keys, "INGEST_TIME AS offered"),
        allowMissingColumns=True,
    )
    outcome = """CASE WHEN max(stored) IS NULL THEN 'inserted'
                      WHEN max(offered) IS NULL THEN 'untouched'
                      WHEN max(offered) >= max(stored) THEN 'updated' ELSE 'stale' END"""
    return ingest_times.groupBy(*entity.keys).agg(expr(outcome).alias("outcome"))
