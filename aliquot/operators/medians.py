"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull

from aliquot.operators.timeline import Timeline, total


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median``, ignoring nulls and averaging the middle two for even counts.

    Spark's built-in ``median`` collects a group's distinct values in one task. This instead counts
    each value and selects those with at most half of the group on either side.
    """
    counts = (
        df.where(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    running_count = total(col("copies"))
    cumulative = (
        Timeline.of(counts, keys, [value_col])
        .look_back(below=running_count)
        .look_ahead(above=running_count)
    )
    middle_values = cumulative.rows.where("abs(below - above) <= copies")
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))
