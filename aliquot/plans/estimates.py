"""One-pass estimates from mergeable sketches, whose size doesn't grow with the data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    to_json,
)

from aliquot.functions.text import null_if_empty
from aliquot.functions.times import utc_month, seconds_between
from aliquot.schemas import FILE_KEY

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# Pre-merge sketches in this many groups, so that no single task has to merge thousands of them.
MERGE_GROUPS = 256

_COUNTED_IDS = {
    "samples": "IGO_PRIMARY_ID",
    "patients": "CMO_PATIENT_ID",
    "requests": "IGO_REQUEST_ID",
}


def _merge_group() -> Column:
    """Return the partition's merge group. Error bounds hold even if a retry redistributes rows."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def estimate_distinct_entities(bronze_samples: DataFrame) -> DataFrame:
    """Count versions and estimate distinct samples, patients and requests, by month and for ``all``."""
    month = substring("INGEST_TIME", 1, 7).alias("month")
    sketches = bronze_samples.groupBy(month, _merge_group()).agg(
        count("*").alias("versions"),
        *(
            hll_sketch_agg(null_if_empty(id_col), HLL_PRECISION).alias(name)
            for name, id_col in _COUNTED_IDS.items()
        ),
    )
    return (
        sketches.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("versions").alias("versions"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _COUNTED_IDS
            ),
        )
    )


def compute_ingest_lag(landed: DataFrame) -> DataFrame:
    """Compute approximate percentiles of write-to-scan lag in seconds, per destination and month."""
    lag = seconds_between("modified_at", "scanned_at")
    lag_stats = landed.groupBy(
        "destination", utc_month("modified_at").alias("period")
    ).agg(
        count("*").alias("versions"),
        percentile_approx(lag, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("p"),
        F.max(lag).alias("max_lag"),
    )
    return lag_stats.selectExpr(
        "destination",
        "period",
        "versions",
        "p[0] AS p50",
        "p[1] AS p90",
        "p[2] AS p99",
        "max_lag",
    )


def find_hot_files(landed: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all files with at least ``min_share`` of the versions, and none with less than half that.

    A frequent-items sketch that tracks ``16 / min_share`` files has an error below
    ``min_share / 4``, so a cutoff of ``0.75 * min_share`` separates the two groups.
    """
    max_items_tracked = math.ceil(16 / min_share)
    cutoff = 0.75 * min_share
    files = landed.select(to_json(array(*FILE_KEY)).alias("file"), _merge_group())
    merged = (
        files.groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(file, {max_items_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rows").alias("rows"),
        )
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))", "rows"
        )
        .where(col("count") >= cutoff * col("rows"))
        .withColumn("file", from_json("item", "array<string>"))
        .selectExpr(
            "file[0] AS destination",
            "file[1] AS object_key",
            "count AS versions",
            "rows AS total_versions",
        )
    )
