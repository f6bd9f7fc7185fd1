"""Gap-based merging of time intervals (sessionization)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from aliquot.functions.times import MICROS_PER_SECOND, floor_divide


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, summed: Sequence[str]
) -> DataFrame:
    """Merge each key's spans (``start``, ``end``) that are at most ``gap_seconds`` apart.

    The result can be merged again with new spans to incorporate late-arriving events. Spans that
    start in the same ``gap_seconds``-wide time bucket always merge, so they are aggregated before
    the shuffle. The window therefore sees at most one row per time bucket, even for a hot key.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    aggregations = [F.min("start").alias("start"), F.max("end").alias("end")]
    aggregations += [F.sum(name).alias(name) for name in summed]
    time_bucket = floor_divide(unix_micros("start"), gap_micros)
    bucketed = spans.groupBy(*keys, time_bucket.alias("tick")).agg(*aggregations)

    window = Window.partitionBy(*keys).orderBy("tick")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_new_span = unix_micros("start") - unix_micros(prev_max_end) > gap_micros
    flagged = bucketed.withColumn("opens", starts_new_span)
    with_span_id = flagged.withColumn("span", count_if("opens").over(window))
    return with_span_id.groupBy(*keys, "span").agg(*aggregations).drop("span")
