"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order`` per key. Null is a valid key, and sorts lowest.

    Spark plans this as a window group limit before and after the shuffle, so each task emits one
    row per key, regardless of how many versions a hot key has.
    """
    newest_first = Window.partitionBy(*keys).orderBy(
        *(desc(column) for column in order)
    )
    ranked = rows.withColumn("_rank", row_number().over(newest_first))
    return ranked.where("_rank = 1").drop("_rank")
