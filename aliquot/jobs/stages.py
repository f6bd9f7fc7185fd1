"""Individual pipeline stages as jobs, for tracing a record or running one step in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_size, col, expr
from pyspark.sql.types import AtomicType

from aliquot.consumers import CLINICAL_KINDS, JSON_KINDS
from aliquot.functions import times
from aliquot.functions.keys import entity_for_key, is_safe_key, object_key
from aliquot.functions.records import document_sql, normalize_field_sql
from aliquot.functions.text import byte_size
from aliquot.operators.strict_json import unquote
from aliquot.plans import messages
from aliquot.plans.extracts import parse_documents
from aliquot.plans.messages import (
    accepted,
    decode,
    explode_writes,
    deduplicate_messages,
    route_messages,
)
from aliquot.plans.tables import raw_from_versions
from aliquot.plans.typed_records import has_invalid_uuid
from aliquot.schemas import ENTITIES, FILE_KEY, REQUEST, REQUESTS, SAMPLES, Entity
from aliquot.sources.dataset import read_for_parsing, read_table


def unquote_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON text from each quoted payload, or null if the quoting is malformed."""
    deduplicated = deduplicate_messages(
        route_messages(read_table(spark, data_dir, "bus_messages"), JSON_KINDS)
    )
    return deduplicated.select("seq", "kind", unquote("data").alias("text"))


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each JSON message as a dry run and report its reject reason or write count."""
    decoded = decode(read_for_parsing(spark, data_dir, "bus_messages"), JSON_KINDS)
    write_count = messages.write_count().alias("writes")
    return decoded.select(
        "seq", "kind", "reason", "history_length", write_count
    ).distinct()


def decode_protobuf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each clinical batch as a dry run and report its reject reason or write count."""
    decoded = decode(read_table(spark, data_dir, "bus_messages"), CLINICAL_KINDS)
    payload_bytes = byte_size("data").alias("payload_bytes")
    write_count = messages.write_count().alias("writes")
    return decoded.select(
        "seq", "kind", "reason", payload_bytes, write_count
    ).distinct()


def _flatten_writes(
    spark: SparkSession, data_dir: str, kind: str, entity: Entity
) -> DataFrame:
    scalar_fields = [
        field.name for field in entity.schema if isinstance(field.dataType, AtomicType)
    ]
    bus_messages = read_for_parsing(spark, data_dir, "bus_messages")
    writes = explode_writes(decode(bus_messages, [kind], scalar_fields))
    parent_keys = ["request_id"] if entity is SAMPLES else []
    rows = writes.where(col("entity") == entity.name).select(
        "seq", "pos", *parent_keys, *scalar_fields
    )
    return rows.distinct()


def request_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header of each new request, with one column per scalar field."""
    return _flatten_writes(spark, data_dir, "new_request", REQUESTS).drop("pos")


def request_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples of each new request, with one column per scalar field."""
    return _flatten_writes(spark, data_dir, "new_request", SAMPLES)


def request_last_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last version in each request history, with one column per scalar field."""
    return _flatten_writes(spark, data_dir, "request_update", REQUESTS).drop("pos")


def sample_last_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last version in each sample history, with one column per scalar field."""
    return _flatten_writes(spark, data_dir, "sample_update", SAMPLES).drop("pos")


def clinical_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode clinical batches into one row per sample, with its publish timestamp."""
    decoded = decode(
        read_table(spark, data_dir, "bus_messages"), CLINICAL_KINDS, ["cmoSampleName"]
    )
    samples = explode_writes(decoded).selectExpr(
        "seq", "pos", "kind", "ts", "record_id AS primaryId", "cmoSampleName"
    )
    return samples.distinct()


def samples_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples and distinct sample files for each new request and clinical batch."""
    kinds = ["new_request", *CLINICAL_KINDS]
    samples = F.filter("writes", lambda write: write["entity"] != "request")
    counts = accepted(
        decode(read_for_parsing(spark, data_dir, "bus_messages"), kinds)
    ).select(
        "seq",
        "kind",
        messages.written_sample_count().alias("samples_written"),
        array_size(array_distinct(samples["record_id"])).alias("files"),
    )
    return counts.distinct()


def document_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination and object key of each write, and whether the key is safe to use."""
    writes = explode_writes(decode(read_for_parsing(spark, data_dir, "bus_messages")))
    is_safe = is_safe_key("object_key").alias("is_safe")
    return writes.select("seq", "pos", *FILE_KEY, is_safe).distinct()


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the documents in the stored tables, reporting a reason for any that fail."""
    requests = read_for_parsing(spark, data_dir, "stored_requests").selectExpr(
        "'request' AS entity",
        "igo_request_id",
        "NULL AS igo_primary_id",
        "request_json AS body",
    )
    samples = read_for_parsing(spark, data_dir, "stored_samples").selectExpr(
        "'sample'", "igo_request_id", "igo_primary_id", "sample_json"
    )
    return parse_documents(requests.union(samples), ENTITIES, ["body"]).select(
        "entity", "igo_request_id", "igo_primary_id", "reason", "body"
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid typed request, including its embedded samples, to a JSON document."""
    request_id = expr(normalize_field_sql("request", REQUEST, REQUESTS.id_field))
    return (
        read_for_parsing(spark, data_dir, "request_records")
        .where(~has_invalid_uuid())
        .select(
            "record_id",
            object_key(request_id, REQUESTS.name).alias("object_key"),
            expr(document_sql("request", REQUEST)).alias("body"),
        )
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's file lineage: source, path, name, size and modification time."""
    raw = raw_from_versions(read_table(spark, data_dir, "landed_files"))
    return raw.select("version_id", "datasource", "fileMetadata.*")


def split_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity each raw row is routed to by file suffix, or null if neither matches."""
    raw = raw_from_versions(read_table(spark, data_dir, "landed_files"))
    return raw.select(
        "version_id", "inputFileName", entity_for_key("inputFileName").alias("entity")
    )


def ingest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan time, ingest timestamp, ingest date and version count of each load."""
    loads = read_table(spark, data_dir, "landed_files").groupBy("scanned_at").count()
    ingest_time = times.ingest_stamp("scanned_at")
    return loads.select(
        "scanned_at",
        ingest_time.alias("ingestTime"),
        times.stamp_date(ingest_time).alias("ingestDate"),
        col("count").alias("versions"),
    )
