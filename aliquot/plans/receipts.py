"""Processing outcomes and notifications for decoded messages, sent to operators and subscribers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    create_map,
    element_at,
    get,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from aliquot.consumers import CLINICAL_KINDS, IGNORED, JSON_KINDS
from aliquot.plans.messages import accepted, written_sample_count

NOTIFICATION_PREFIXES = {
    "new_request": "A new request has landed: ",
    "request_update": "A request has been revised: ",
    "sample_update": "A sample has been revised: ",
    "clinical": "Clinical samples have landed: ",
}


def _first_written_id() -> Column:
    return get("writes", 0)["record_id"]


def sample_name_list() -> Column:
    """Return a clinical batch's sample names, comma-separated, keeping order and duplicates.

    Requires the field ``cmoSampleName``.
    """
    return array_join("writes.cmoSampleName", ", ", "")


def outcomes(decoded: DataFrame) -> DataFrame:
    """Return the status of each routed message. Requires the history field ``sampleName``.

    An update is labelled by the first record in its history, since that is how the sender
    identifies it. ``written_id`` is the ID it was written under, and the two differ after a rename.
    """
    is_ok = isnull("reason")
    oldest_record = when(is_ok, get("history", 0))
    is_new_request = col("kind") == "new_request"
    return decoded.where(col("kind") != IGNORED).select(
        "seq",
        "kind",
        when(is_ok, "ok").otherwise("error").alias("status"),
        "reason",
        when(is_new_request, _first_written_id())
        .otherwise(oldest_record["request_id"])
        .alias("request_id"),
        oldest_record["sampleName"].alias("sample_name"),
        when(col("kind").isin(*JSON_KINDS), _first_written_id()).alias("written_id"),
        written_sample_count().alias("samples_written"),
    )


def notices(decoded: DataFrame) -> DataFrame:
    """Build a JSON chat notification per accepted message. Requires the field ``cmoSampleName``."""
    is_clinical = col("kind").isin(*CLINICAL_KINDS)
    notice_type = when(is_clinical, "clinical").otherwise(col("kind"))
    record_label = when(is_clinical, sample_name_list()).otherwise(_first_written_id())
    prefix_map = create_map(
        *(lit(item) for pair in NOTIFICATION_PREFIXES.items() for item in pair)
    )
    text = concat(element_at(prefix_map, col("notice_type")), "mention")
    return (
        accepted(decoded)
        .select("seq", notice_type.alias("notice_type"), record_label.alias("mention"))
        .withColumn("notice", to_json(struct(text.alias("text"))))
    )
