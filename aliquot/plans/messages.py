"""Decode bus messages into the writes they produce.

``decode`` routes and validates messages without a shuffle, and the downstream helpers take its
output. It doesn't remove redeliveries: callers deduplicate on ``seq`` either before decoding or,
when that shuffles less data, after selecting the few columns they need.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import ArrayType

from aliquot.consumers import CLINICAL_KINDS, IGNORED, KINDS, Consumer
from aliquot.functions.protobuf import decode_batch
from aliquot.operators.evaluation import with_column_once
from aliquot.operators.strict_json import parse_strictly, parsed_value_sql, unquote
from aliquot.plans.extracts import (
    clinical_extracts_sql,
    extract_destination_column,
    extracts_sql,
    extracts_type,
    extract_object_key_column,
    request_and_samples_sql,
)
from aliquot.schemas import (
    REQUEST,
    REQUEST_HEADER,
    REQUESTS,
    SAMPLE,
    SAMPLES,
    UuidNames,
)
from aliquot.session import default_settings
from aliquot.workspace import materialize

# A new request's payload is one request. An update's payload is a record history, newest last.
PAYLOAD_TYPES = {
    "new_request": REQUEST,
    "request_update": ArrayType(REQUEST),
    "sample_update": ArrayType(SAMPLE),
}
UPDATED_ENTITY = {"request_update": REQUESTS, "sample_update": SAMPLES}
UPDATE_KINDS = tuple(UPDATED_ENTITY)
SAMPLE_KINDS = ("new_request", "sample_update")
WRITE_ORDER = ("seq", "pos")


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Drop redeliveries by ``seq``. Duplicates within a task are dropped before the shuffle."""
    return df.dropDuplicates(["seq"])


def route_messages(
    messages: DataFrame, kinds: Sequence[str] = KINDS, consumer: Consumer = Consumer()
) -> DataFrame:
    """Filter to the consumer's messages of the given kinds and add a ``kind`` column."""
    subject = col("subject")
    return messages.where(consumer.takes(subject, kinds)).withColumn(
        "kind", consumer.kind_of(subject)
    )


def decode(
    messages: DataFrame,
    kinds: Sequence[str] = KINDS,
    fields: Sequence[str] = (),
    history_fields: Sequence[str] | None = None,
    consumer: Consumer = Consumer(),
) -> DataFrame:
    """Route messages, validate their full payloads and derive their writes.

    Malformed payloads never fail the job. Ignored messages are kept only if ``kinds`` lists them.
    Adds these columns:

    * ``kind``, and the unquoted JSON ``text``.
    * ``reason``: the rejection reason, or null. It is the first of ``bad_quoting``, ``bad_json``,
      ``bad_uuid`` and ``empty_history`` that applies, or ``bad_protobuf``.
    * ``writes``: extracts with ``fields``, null unless the message is accepted. A new request
      writes its header and then each sample, an update writes the last record of its history, and
      a clinical batch writes every sample.
    * ``history_length`` and, if ``history_fields`` is given, the extracts of the full ``history``.

    JSON and clinical messages are read in separate branches, each with its own filter, so only
    clinical messages go through Python.
    """
    column_types = {
        "text": "string",
        "reason": "string",
        "writes": extracts_type(fields),
    }
    column_types |= {
        "history_length": "int",
        "history": extracts_type(history_fields or ()),
    }
    null_cols = {
        name: lit(None).cast(data_type) for name, data_type in column_types.items()
    }
    branches = []
    if json_kinds := [kind for kind in kinds if kind in PAYLOAD_TYPES]:
        json_messages = route_messages(messages, json_kinds, consumer).withColumn(
            "text", unquote("data")
        )
        uuid_names = consumer.uuid_names
        branches.append(
            decode_texts(json_messages, json_kinds, fields, history_fields, uuid_names)
        )
    if clinical_kinds := [kind for kind in kinds if kind in CLINICAL_KINDS]:
        batches = route_messages(messages, clinical_kinds, consumer).withColumns(
            null_cols
        )
        branches.append(_decode_clinical(batches, fields, consumer))
    if IGNORED in kinds:
        branches.append(
            route_messages(messages, [IGNORED], consumer).withColumns(null_cols)
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), branches)


def _kind_filter_sql(kinds: Sequence[str]) -> str:
    return f"kind IN ({', '.join(map(repr, kinds))})"


def _decode_clinical(
    batches: DataFrame, fields: Sequence[str], consumer: Consumer
) -> DataFrame:
    include_body = consumer.clinical_schema is not None and "body" in fields
    batch = decode_batch("data", consumer.clinical_schema, include_body)
    return with_column_once(batches, "batch", batch).selectExpr(
        "* EXCEPT (batch, reason, writes)",
        "if(batch IS NULL, 'bad_protobuf', NULL) AS reason",
        f"{clinical_extracts_sql('batch', fields)} AS writes",
    )


def decode_texts(
    routed: DataFrame,
    kinds: Sequence[str],
    fields: Sequence[str] = (),
    history_fields: Sequence[str] | None = None,
    uuid_names: UuidNames = UuidNames(),
) -> DataFrame:
    """Run the parsing step of ``decode`` on routed messages whose JSON is already in ``text``."""

    def case_by_kind_sql(exprs: Mapping[str, str]) -> str:
        when_clauses = (
            f"WHEN '{kind}' THEN {exprs.get(kind, 'NULL')}" for kind in kinds
        )
        return f"CASE kind {' '.join(when_clauses)} END"

    request_writes = request_and_samples_sql(
        parsed_value_sql("new_request"), fields, REQUEST_HEADER, uuid_names
    )
    writes = {"new_request": request_writes}
    lengths = {}
    histories = {}
    for kind, entity in UPDATED_ENTITY.items():
        writes[kind] = extracts_sql(
            f"slice({parsed_value_sql(kind)}, -1, 1)", entity, fields, uuid_names
        )
        lengths[kind] = f"coalesce(array_size({parsed_value_sql(kind)}), 0)"
        histories[kind] = extracts_sql(
            parsed_value_sql(kind), entity, history_fields or (), uuid_names
        )
    outputs = {
        "writes": case_by_kind_sql(writes),
        "history_length": f"CAST({case_by_kind_sql(lengths)} AS INT)",
    }
    if history_fields is not None:
        outputs["history"] = case_by_kind_sql(histories)

    schemas = {kind: PAYLOAD_TYPES[kind] for kind in kinds}
    reason = f"""CASE WHEN NOT {_kind_filter_sql(kinds)} THEN NULL
                      WHEN text IS NULL THEN 'bad_quoting'
                      WHEN reason IS NOT NULL THEN reason
                      WHEN history_length = 0 THEN 'empty_history' END"""
    return parse_strictly(
        routed, "text", "kind", schemas, outputs, uuid_names
    ).selectExpr(
        f"* EXCEPT (reason, {', '.join(outputs)})",
        f"{reason} AS reason",
        *(f"if({reason} IS NULL, {name}, NULL) AS {name}" for name in outputs),
    )


def materialize_decoded(decoded: DataFrame) -> DataFrame:
    """Materialize decoded messages so that multiple readers don't repeat the decoding.

    Adds ``payload_bytes`` to every row and keeps ``data`` only for rejected messages.
    """
    pruned = decoded.selectExpr(
        "* EXCEPT (data, text)",
        "octet_length(data) AS payload_bytes",
        "if(reason IS NULL, NULL, data) AS data",
    )
    # Allow small partitions: Spark sizes tasks by compressed bytes, and each compressed megabyte
    # takes about a second to parse.
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
    }
    with default_settings(decoded.sparkSession, small_partition_conf):
        return materialize(pruned)


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that are neither rejected nor ignored."""
    return decoded.where(f"reason IS NULL AND kind != '{IGNORED}'")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that failed decoding, with their kind and rejection reason."""
    return decoded.where("reason IS NOT NULL").select(
        "seq", "ts", "subject", "data", "kind", "reason"
    )


def write_count() -> Column:
    """Return the number of writes that a decoded message produces."""
    return expr("coalesce(array_size(writes), 0)")


def written_sample_count() -> Column:
    """Return the sample count of an accepted new request or clinical batch, otherwise null."""
    sample_count = expr("array_size(writes) - if(kind = 'new_request', 1, 0)")
    return when(~col("kind").isin(*UPDATE_KINDS), sample_count)


def explode_writes(decoded: DataFrame, *carried: Column | str) -> DataFrame:
    """Explode to one row per write, indexed by ``pos``, with its extract, destination and object key.

    The message's ``seq``, ``ts`` and ``kind`` and the ``carried`` columns are passed through.
    """
    return (
        decoded.select("seq", "ts", "kind", *carried, "writes")
        .selectExpr("* EXCEPT (writes)", "posexplode(writes) AS (pos, write)")
        .selectExpr("* EXCEPT (write)", "write.*")
        .withColumns(
            {
                "destination": extract_destination_column(),
                "object_key": extract_object_key_column(),
            }
        )
    )
