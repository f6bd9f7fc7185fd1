"""Helpers that control where and how often expensive expressions are evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    but Spark does not push down filters on the output of a generator.
    """
    return df.select("*", explode(array(expr)).alias(name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions. Large scans are unchanged.

    Documents compress so well that a file too small to be split can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
