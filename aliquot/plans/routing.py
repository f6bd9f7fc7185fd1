"""Routing of bus messages to consumers. No payloads are decoded here."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    nvl2,
    substring_index,
    when,
    zeroifnull,
)

from aliquot.consumers import IGNORED, KINDS
from aliquot.functions.subjects import matches_subject_filter
from aliquot.functions.text import byte_size, digest
from aliquot.operators.joins import skew_join
from aliquot.session import run_concurrently
from aliquot.workspace import materialize


def _match_subscriptions(subjects: DataFrame, consumers: DataFrame) -> DataFrame:
    """Join distinct subjects to every consumer whose filter matches them.

    The first token is the join key, so a filter is evaluated only against subjects that share it.
    Filters that start with a wildcard are evaluated against all subjects.
    """
    first_token = substring_index("subject_filter", ".", 1)
    filters = consumers.withColumn(
        "head", when(first_token == ">", "*").otherwise(first_token)
    )
    join_keys = array_distinct(array(substring_index("subject", ".", 1), lit("*")))
    candidates = skew_join(
        subjects.withColumn("head", explode(join_keys)), filters, ["head"]
    )
    return candidates.where(
        matches_subject_filter(col("subject"), col("subject_filter"))
    )


def fan_out_to_consumers(messages: DataFrame, consumers: DataFrame) -> DataFrame:
    """Return one row per consumer and message that matches its subject filter."""
    subscriptions = _match_subscriptions(
        messages.select("subject").distinct(), consumers
    )
    return skew_join(messages, subscriptions.select("consumer", "subject"), ["subject"])


def count_routed_messages(messages: DataFrame, consumers: DataFrame) -> DataFrame:
    """Count the messages routed to each consumer and kind, and how many its filter delivers.

    This avoids a cross join of consumers and subjects. A consumer ignores all messages outside its
    five routes, so its first ignored message must be the first message of one of the six earliest
    subjects. The same reasoning applies to its last ignored message.
    """
    subject_stats = materialize(
        messages.groupBy("subject").agg(
            count_distinct("seq").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    (total_messages,), earliest, latest = run_concurrently(
        messages.sparkSession,
        lambda: subject_stats.agg(zeroifnull(F.sum("messages"))).first(),
        lambda: subject_stats.orderBy(asc("first_seq")).take(len(KINDS) + 1),
        lambda: subject_stats.orderBy(desc("last_seq")).take(len(KINDS) + 1),
    )
    boundary_subjects = [row.subject for row in earliest + latest]
    subject_col = explode(array_distinct(array(*KINDS, *map(lit, boundary_subjects))))
    candidates = skew_join(
        consumers.withColumn("subject", subject_col), subject_stats, ["subject"]
    )

    route = coalesce(*(when(col("subject") == col(name), name) for name in KINDS))
    kind = coalesce(route, lit(IGNORED))
    routed_count = nvl2(route, "messages", lit(0))
    seq_range = col("first_seq"), col("last_seq")

    def to_counts(df: DataFrame, *values: Column | str | int | None) -> DataFrame:
        columns = "consumer", "kind", "messages", "delivered", "first_seq", "last_seq"
        return df.select("consumer", *map(lit, values)).toDF(*columns)

    partial_counts = [
        to_counts(consumers, IGNORED, total_messages, 0, None, None),
        to_counts(candidates, IGNORED, -routed_count, 0, None, None),
        to_counts(candidates, kind, routed_count, 0, *seq_range),
        to_counts(
            _match_subscriptions(subject_stats, consumers),
            kind,
            0,
            col("messages"),
            *seq_range,
        ),
    ]
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy("consumer", "kind")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("delivered").alias("delivered"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
        .where("messages > 0")
    )


def find_duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Find groups of two or more rows with the same subject and payload bytes.

    Each distinct ``seq`` counts as a publication; rows that repeat a ``seq`` are redeliveries.
    """
    groups = messages.groupBy(
        "subject", digest("data"), byte_size("data").alias("size")
    ).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        count_distinct("seq").alias("publications"),
        count("*").alias("copies"),
    )
    return groups.where("copies > 1").selectExpr(
        "first_seq",
        "last_seq",
        "subject",
        "publications",
        "copies - publications AS redeliveries",
        "(copies - 1) * coalesce(size, 0) AS wasted_bytes",
    )
