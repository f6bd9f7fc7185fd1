"""Queries over the bronze version history, which the latest-only tables don't retain.

Bodies are compared by digest, so full documents are shuffled only when they are in the output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, struct

from aliquot.functions.text import digest
from aliquot.functions.times import stamp_date, seconds_between
from aliquot.operators.latest import latest_per_key
from aliquot.operators.strict_json import from_json_sql
from aliquot.operators.timeline import Timeline, nearest_non_null, total
from aliquot.plans.tables import FILE_ORDER, LOAD_ORDER, SILVER_KEY
from aliquot.schemas import SAMPLES


def build_sample_history(bronze_samples: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history for each sample key.

    Consecutive versions (in load order) with the same body collapse into one row, which takes its
    values from the first of them.
    """
    versions = bronze_samples.select(
        *SAMPLES.keys, *LOAD_ORDER, "CMO_SAMPLE_NAME", digest("body").alias("digest")
    )
    row_count = total(lit(1))
    return (
        Timeline.of(versions, SAMPLES.keys, LOAD_ORDER)
        .look_back(previous=nearest_non_null(col("digest")))
        .look_ahead(rows_after=row_count)
        .where(expr("NOT digest <=> previous"))
        .look_ahead(following=nearest_non_null(struct("INGEST_TIME", "rows_after")))
        .look_back(periods_before=row_count)
        .rows.selectExpr(
            *SAMPLES.keys,
            "periods_before + 1 AS period_no",
            "version_id",
            "CMO_SAMPLE_NAME",
            "INGEST_TIME AS valid_from",
            "following.INGEST_TIME AS valid_to",
            "rows_after - coalesce(following.rows_after, -1) AS versions",
        )
    )


def get_samples_as_of(
    bronze_samples: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return an end-of-day snapshot of the silver sample rows for each ``as_of`` date."""
    versions = bronze_samples.withColumn("as_of", explode(lit(list(snapshot_dates))))
    versions_as_of = versions.where(stamp_date("INGEST_TIME") <= col("as_of"))
    return latest_per_key(versions_as_of, ["as_of", *SAMPLES.keys], LOAD_ORDER)


def count_daily_changes(bronze: DataFrame) -> DataFrame:
    """Count inserts, updates, no-op rewrites and total table rows per entity and day."""
    versions = bronze.select(*SILVER_KEY, *LOAD_ORDER, digest("body").alias("digest"))
    day = stamp_date("INGEST_TIME")
    daily_counts = (
        Timeline.of(versions, SILVER_KEY, LOAD_ORDER)
        .look_back(
            previous=nearest_non_null(col("digest")), previous_day=nearest_non_null(day)
        )
        .rows.groupBy("entity", day.alias("ingest_date"))
        .agg(
            expr("count_if(previous IS NULL) AS inserts"),
            expr("count_if(previous != digest) AS updates"),
            expr("count_if(previous = digest) AS rewrites"),
            count_if(~day.eqNullSafe(col("previous_day"))).alias("keys_touched"),
        )
    )
    # Window partitions stay small, with only one row per calendar day.
    cumulative_window = Window.partitionBy("entity").orderBy("ingest_date")
    return daily_counts.withColumn(
        "table_rows", F.sum("inserts").over(cumulative_window)
    )


def find_ordering_conflicts(bronze: DataFrame) -> DataFrame:
    """Find keys whose last loaded version is ambiguous or stale.

    A key is reported if its latest ingest second has multiple distinct bodies, or if the last body
    in load order differs from the newest in file order.
    """
    per_body = bronze.groupBy(
        *SILVER_KEY, "INGEST_TIME", digest("body").alias("digest")
    ).agg(F.max(struct(*FILE_ORDER)).alias("place"))
    per_second = per_body.groupBy(*SILVER_KEY, "INGEST_TIME").agg(
        F.max(struct("place", "digest")).alias("last"), count("*").alias("bodies")
    )
    per_key = per_second.groupBy(*SILVER_KEY).agg(
        F.max(struct("INGEST_TIME", "last", "bodies")).alias("winner"),
        F.max("last").alias("newest"),
    )
    return per_key.selectExpr(
        *SILVER_KEY,
        "winner.bodies AS tied_bodies",
        "winner.last.place.version_id AS winner_version",
        "newest.place.version_id AS newest_version",
        "winner.last.digest != newest.digest AS stale",
    ).where("tied_bodies > 1 OR stale")


def compute_turnaround(bronze_samples: DataFrame) -> DataFrame:
    """Compute the time from first version to completion and the reopen count per primary ID.

    Versions are evaluated in file order.
    """
    is_complete = expr(
        f"{from_json_sql('body', 'igoComplete boolean')}.igoComplete <=> true"
    )
    versions = bronze_samples.where("IGO_PRIMARY_ID != ''").select(
        col("IGO_PRIMARY_ID").alias("primary_id"),
        *FILE_ORDER,
        is_complete.alias("complete"),
    )
    samples = (
        Timeline.of(versions, ["primary_id"], FILE_ORDER)
        .look_back(was_complete=nearest_non_null(col("complete")))
        .rows.groupBy("primary_id")
        .agg(
            expr("count(*) AS versions"),
            expr("min(modified_at) AS first_seen"),
            expr("min(modified_at) FILTER (WHERE complete) AS completed_at"),
            expr("count_if(was_complete AND NOT complete) AS reopened"),
        )
    )
    turnaround_seconds = seconds_between("first_seen", "completed_at").alias(
        "turnaround_seconds"
    )
    return samples.select(
        "primary_id",
        "versions",
        "first_seen",
        "completed_at",
        turnaround_seconds,
        "reopened",
    )
