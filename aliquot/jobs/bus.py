"""Jobs that consume and process bus messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aliquot.consumers import CLINICAL_KINDS, JSON_KINDS, Consumer
from aliquot.functions.protobuf import ClinicalSchema
from aliquot.functions.text import byte_size
from aliquot.operators.strict_json import from_json_sql
from aliquot.plans import reconcile, routing
from aliquot.plans.causes import with_reject_causes
from aliquot.plans.messages import (
    accepted,
    decode,
    explode_writes,
    deduplicate_messages,
    get_rejected_messages,
    route_messages,
    written_sample_count,
    materialize_decoded,
)
from aliquot.plans.receipts import sample_name_list
from aliquot.plans.tables import SILVER_KEY
from aliquot.schemas import CLINICAL, DESTINATIONS, SAMPLES, UuidNames
from aliquot.session import run_concurrently
from aliquot.sources.dataset import (
    read_latest_clinical_schema,
    read_for_parsing,
    read_table,
    stream_table,
)
from aliquot.streaming.bus_service import (
    NotificationOutbox,
    OutcomeLog,
    land_messages,
    load_messages,
)
from aliquot.streaming.consumer import consume, log_deliveries
from aliquot.workspace import materialize, new_scratch_path, scratch, write_run


def bus_to_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream messages to the landing zone as one JSON file per record, and return the files."""
    output = output or new_scratch_path(spark, "bus_to_landing")
    folders = {
        destination: f"{output}/landing/{destination}" for destination in DESTINATIONS
    }
    files = land_messages(
        stream_table(spark, data_dir, "bus_messages"), folders, output
    ).read()
    ids_sql = from_json_sql(
        "body", "requestUuid string, sampleUuid string, cmoSampleName string"
    )
    return files.selectExpr(
        "*", f"inline(array({ids_sql})) AS (request, sample, name)"
    ).selectExpr(
        *files.columns, "coalesce(request, sample) AS uuid", "name AS cmo_sample_name"
    )


def clinical_full_decode(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schema: ClinicalSchema | None = None,
) -> DataFrame:
    """Write clinical samples with all protobuf fields to the landing zone, and return the files.

    ``schema`` defaults to the latest in ``clinical_schemas``, falling back to the two-field schema.
    """
    output = output or new_scratch_path(spark, "clinical_full_decode")
    schema = schema or read_latest_clinical_schema(spark, data_dir)
    batches = route_messages(
        stream_table(spark, data_dir, "bus_messages"), CLINICAL_KINDS
    )
    folders = {CLINICAL: f"{output}/landing/{CLINICAL}"}
    files = land_messages(
        batches, folders, output, Consumer(clinical_schema=schema)
    ).read()
    return files.drop("destination")


def bus_to_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert requests and samples from the message stream into silver, and return current rows."""
    output = output or new_scratch_path(spark, "bus_to_silver")
    current = load_messages(
        stream_table(spark, data_dir, "bus_messages"), output
    ).read()
    return current.select(*SILVER_KEY, *SAMPLES.labels, "INGEST_TIME", "seq", "body")


def _ingest(
    messages: DataFrame,
    kinds: Sequence[str],
    fields: Sequence[str],
    to_documents: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    """Decode messages once, write ``documents`` and ``rejects``, and return ``documents``."""
    spark = messages.sparkSession
    output = output or new_scratch_path(spark, "ingest")
    deduplicated = deduplicate_messages(route_messages(messages, kinds))
    with scratch(spark):
        decoded = materialize_decoded(decode(deduplicated, kinds, [*fields, "body"]))
        documents, _ = run_concurrently(
            spark,
            lambda: write_run(to_documents(decoded), f"{output}/documents"),
            lambda: write_run(
                with_reject_causes(get_rejected_messages(decoded)), f"{output}/rejects"
            ),
        )
    return documents


def new_request_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each new request into a header document and one document per sample."""

    def to_documents(decoded: DataFrame) -> DataFrame:
        return explode_writes(
            decoded, written_sample_count().alias("samples_written")
        ).select(
            "seq", "pos", "object_key", "uuid", "request_id", "samples_written", "body"
        )

    messages = read_table(spark, data_dir, "bus_messages")
    return _ingest(messages, ["new_request"], ["uuid"], to_documents, output)


def request_update_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest version in each request history as a document with embedded samples."""

    def to_documents(decoded: DataFrame) -> DataFrame:
        return explode_writes(decoded, "history_length").selectExpr(
            "seq",
            "object_key",
            "uuid AS request_uuid",
            "genePanel AS gene_panel",
            "isCmoRequest AS is_cmo_request",
            "sample_count AS embedded_samples",
            "history_length",
            "body",
        )

    messages = read_table(spark, data_dir, "bus_messages")
    fields = ["uuid", "genePanel", "isCmoRequest", "sample_count"]
    return _ingest(messages, ["request_update"], fields, to_documents, output)


def sample_update_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest version in each sample history as a document."""

    def to_documents(decoded: DataFrame) -> DataFrame:
        return explode_writes(decoded, "history_length").selectExpr(
            "seq",
            "object_key",
            "request_id",
            "uuid AS sample_uuid",
            "patientUuid AS patient_uuid",
            "cmoSampleName AS cmo_sample_name",
            "igoComplete AS igo_complete",
            "history_length",
            "body",
        )

    messages = read_table(spark, data_dir, "bus_messages")
    fields = ["uuid", "patientUuid", "cmoSampleName", "igoComplete"]
    return _ingest(messages, ["sample_update"], fields, to_documents, output)


def clinical_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each clinical release and update into one document per sample."""

    def to_documents(decoded: DataFrame) -> DataFrame:
        return explode_writes(decoded).selectExpr(
            "seq",
            "pos",
            "kind",
            "record_id AS primary_id",
            "cmoSampleName AS cmo_sample_name",
            "object_key",
            "body",
        )

    messages = read_table(spark, data_dir, "bus_messages")
    return _ingest(messages, CLINICAL_KINDS, ["cmoSampleName"], to_documents, output)


def _quarantine(
    spark: SparkSession, data_dir: str, output: str | None, uuid_names: UuidNames
) -> DataFrame:
    messages = read_for_parsing(spark, data_dir, "bus_messages")
    rejects = deduplicate_messages(
        get_rejected_messages(
            decode(messages, consumer=Consumer(uuid_names=uuid_names))
        )
    )
    output = output or new_scratch_path(spark, "quarantine")
    return write_run(with_reject_causes(rejects, uuid_names), f"{output}/rejects")


def reject_undecodable(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and quarantine undecodable messages with their reject reason and raw payload."""
    return _quarantine(spark, data_dir, output, UuidNames()).select(
        "seq", "ts", "kind", "reason", byte_size("data").alias("payload_bytes")
    )


def reject_causes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    uuid_names: UuidNames = UuidNames(),
) -> DataFrame:
    """Report the fields that caused each message to be rejected, so the producer can fix them."""
    causes = _quarantine(spark, data_dir, output, uuid_names).selectExpr(
        "*", "inline(causes)"
    )
    return causes.select(
        "seq", "path", "kind", "reason", "expected", "found", "found_text"
    )


def rejects_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay messages rejected for missing outer quotes, without overwriting newer documents.

    Writes the recovered ``documents`` that aren't superseded and the still-quarantined ``rejects``.
    """
    output = output or new_scratch_path(spark, "rejects_replay")
    messages = read_for_parsing(spark, data_dir, "bus_messages")
    with scratch(spark) as persist_result:
        decoded = materialize_decoded(decode(messages, JSON_KINDS))
        retried = materialize(
            reconcile.decode_rejects_as_bare_json(
                deduplicate_messages(get_rejected_messages(decoded))
            )
        )
        applied_writes = explode_writes(decoded)
        replay_writes, _ = run_concurrently(
            spark,
            lambda: write_run(
                reconcile.select_replay_writes(retried, applied_writes),
                f"{output}/documents",
            ),
            lambda: write_run(get_rejected_messages(retried), f"{output}/rejects"),
        )
        return persist_result(
            reconcile.summarize_replay_outcomes(retried, replay_writes)
        )


def message_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log success or error for each routed message, with record IDs for troubleshooting."""
    output = output or new_scratch_path(spark, "message_outcomes")
    log = OutcomeLog(spark, output)
    consume(stream_table(spark, data_dir, "bus_messages"), output, [log])
    return log.read()


def notification_outbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Queue one chat notification for each accepted message, without sending it."""
    output = output or new_scratch_path(spark, "notification_outbox")
    outbox = NotificationOutbox(spark, output)
    consume(stream_table(spark, data_dir, "bus_messages"), output, [outbox])
    return outbox.read()


def clinical_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample count and sample names for each clinical batch."""
    messages = read_table(spark, data_dir, "bus_messages")
    summaries = accepted(decode(messages, CLINICAL_KINDS, ["cmoSampleName"])).select(
        "seq",
        "kind",
        written_sample_count().alias("samples_written"),
        sample_name_list().alias("sample_names"),
    )
    return summaries.distinct()


def message_log_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log one delivery per consumer for each message that matches its subject filter."""
    output = output or new_scratch_path(spark, "message_log_scan")
    messages = stream_table(spark, data_dir, "bus_messages")
    return log_deliveries(
        messages, read_table(spark, data_dir, "bus_consumers"), output
    )


def route_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per consumer and route, before and after subject filtering."""
    messages = read_table(spark, data_dir, "bus_messages")
    return routing.count_routed_messages(
        messages, read_table(spark, data_dir, "bus_consumers")
    )
