"""Reassemble full requests from their header and sample files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    collect_list,
    concat,
    concat_ws,
    greatest,
    lit,
    struct,
    substring_index,
    zeroifnull,
)

from aliquot.operators.joins import never_broadcast, skew_join
from aliquot.plans.current import get_current_requests, get_current_samples
from aliquot.schemas import REQUEST, UuidNames
from aliquot.workspace import materialize

# Quotes inside JSON strings are escaped, so these delimiters occur only around the samples array.
_BEFORE_SAMPLES = ',"samples":'
_AFTER_SAMPLES = f',"{REQUEST.names[REQUEST.names.index("samples") + 1]}":'


def reassemble_requests(
    landed: DataFrame, uuid_names: UuidNames = UuidNames()
) -> tuple[DataFrame, DataFrame]:
    """Return the current requests joined with their current samples, and the orphaned samples.

    In each request's ``body``, the matching samples, sorted by ID, replace any embedded in the
    request's file. Samples are collected only for requests that exist, where they have to fit in a
    single output row.
    """
    requests = get_current_requests(
        landed, "modified_at", "body", uuid_names=uuid_names
    )
    headers = materialize(
        requests.select(
            "request_id",
            "modified_at",
            substring_index("body", _BEFORE_SAMPLES, 1).alias("opening"),
            substring_index("body", _AFTER_SAMPLES, -1).alias("closing"),
        )
    )
    request_ids = headers.select("request_id", lit(True).alias("is_member"))
    samples = get_current_samples(landed, "body", uuid_names=uuid_names)
    samples = materialize(skew_join(samples, request_ids, ["request_id"], "left"))

    sorted_samples = array_sort(collect_list(struct("primary_id", "body"))).alias(
        "members"
    )
    grouped_samples = samples.where("is_member").groupBy("request_id")
    grouped_samples = never_broadcast(
        grouped_samples.agg(sorted_samples, F.max("modified_at").alias("latest"))
    )
    samples_json_parts = (
        lit(f"{_BEFORE_SAMPLES}["),
        concat_ws(",", "members.body"),
        lit("]"),
    )
    reassembled = headers.join(grouped_samples, "request_id", "left").select(
        "request_id",
        zeroifnull(array_size("members")).cast("bigint").alias("samples"),
        concat_ws(",", "members.primary_id").alias("primary_ids"),
        greatest("modified_at", "latest").alias("last_modified"),
        concat("opening", *samples_json_parts, lit(_AFTER_SAMPLES), "closing").alias(
            "body"
        ),
    )
    return reassembled, samples.where("is_member IS NULL").drop("is_member")
