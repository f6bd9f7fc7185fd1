"""Streaming services that write bus messages to landing folders, a log or tables."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aliquot.consumers import CLINICAL_KINDS, JSON_KINDS, Consumer
from aliquot.functions.keys import is_safe_key
from aliquot.functions.times import ingest_stamp
from aliquot.operators.evaluation import repartition_small_scan
from aliquot.operators.latest import latest_per_key
from aliquot.plans.causes import CAUSES_SCHEMA, with_reject_causes
from aliquot.plans.messages import WRITE_ORDER, explode_writes, get_rejected_messages
from aliquot.plans.receipts import notices, outcomes
from aliquot.plans.tables import LABEL_FIELDS, bronze_from_writes
from aliquot.schemas import CLINICAL, FILE_KEY, LAB, UuidNames
from aliquot.session import run_concurrently
from aliquot.sources.landing import LandingZone
from aliquot.sources.stored import AppendTable, MergedTable
from aliquot.streaming.consumer import Sink, consume
from aliquot.streaming.lab_tables import MESSAGE_TIEBREAK, LabTables

KINDS_BY_DESTINATION = {LAB: JSON_KINDS, CLINICAL: CLINICAL_KINDS}


class _LogSink(Sink):
    """Base sink that appends the result of ``rows`` for each batch to the table ``name``."""

    name: str
    schema: str
    # Rebalance output that is a small fraction of its batch, to avoid one small file per task.
    is_sparse = True

    def __init__(self, spark: SparkSession, folder: str):
        self.table = AppendTable(spark, f"{folder}/{self.name}", self.schema)

    @abstractmethod
    def rows(self, decoded_df: DataFrame) -> DataFrame:
        """Return the rows to append for a batch."""

    def write(self, decoded_df: DataFrame, batch_id: int) -> None:
        log_df = self.rows(decoded_df).select(*self.table.schema.names)
        self.table.append(
            log_df.hint("rebalance") if self.is_sparse else log_df, batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()


class QuarantineSink(_LogSink):
    """Stores messages that fail decoding, with their reason, causes and raw payload."""

    name = "rejects"
    schema = f"""seq bigint, ts timestamp, subject string, data binary, kind string, reason string,
                 causes {CAUSES_SCHEMA}"""

    def __init__(
        self, spark: SparkSession, folder: str, uuid_names: UuidNames = UuidNames()
    ):
        super().__init__(spark, folder)
        self.uuid_names = uuid_names

    def rows(self, decoded_df: DataFrame) -> DataFrame:
        return with_reject_causes(get_rejected_messages(decoded_df), self.uuid_names)


class OutcomeLog(_LogSink):
    """Logs a success or error status for every routed message."""

    name = "outcomes"
    schema = """seq bigint, kind string, status string, reason string, request_id string,
                sample_name string, written_id string, samples_written int"""
    history_fields = ("sampleName",)
    rows = staticmethod(outcomes)


class NotificationOutbox(_LogSink):
    """Queues one chat notification per accepted message for a downstream sender."""

    name = "outbox"
    schema = "seq bigint, notice_type string, mention string, notice string"
    fields = ("cmoSampleName",)
    rows = staticmethod(notices)


class DocumentLog(_LogSink):
    """Logs every document write from the bus, including those with unsafe keys."""

    name = "documents"
    schema = """seq bigint, pos int, kind string, ts timestamp, destination string,
                object_key string, body string"""
    fields = ("body",)
    is_sparse = False
    rows = staticmethod(explode_writes)


class UnsafeKeyLog(_LogSink):
    """Logs writes skipped because their key would create a hidden file or escape the folder."""

    name = "unsafe_keys"
    schema = "seq bigint, pos int, destination string, object_key string, body string"
    fields = ("body",)

    def rows(self, decoded_df: DataFrame) -> DataFrame:
        return explode_writes(decoded_df).where(~is_safe_key("object_key"))


class LandingSink(Sink):
    """Maintains one file per key containing the latest write, regardless of arrival order.

    An index tracks the current write for each file, so a stale write never overwrites it.
    """

    fields = ("body",)

    def __init__(
        self, spark: SparkSession, folder: str, landing_folders: Mapping[str, str]
    ):
        self.spark = spark
        self.zone = LandingZone(spark, landing_folders)
        schema = "destination string, object_key string, seq bigint, pos int"
        self.index = MergedTable.latest(
            spark, f"{folder}/landed", schema, FILE_KEY, WRITE_ORDER
        )

    def write(self, decoded_df: DataFrame, batch_id: int) -> None:
        has_folder = col("destination").isin(*self.zone.folders)
        writes_df = explode_writes(decoded_df).where(
            has_folder & is_safe_key("object_key")
        )
        existing_df = self.index.lookup(
            writes_df.select(*FILE_KEY).distinct(), before=batch_id
        )
        # Index rows get a null body in the union, so files that are up to date aren't rewritten.
        incoming_df = writes_df.select(*existing_df.columns, "body")
        candidates_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
        updates_df = latest_per_key(candidates_df, FILE_KEY, WRITE_ORDER).where(
            "body IS NOT NULL"
        )
        run_concurrently(
            self.spark,
            lambda: self.zone.put(updates_df),
            lambda: self.index.upsert(writes_df, batch_id),
        )

    def read(self) -> DataFrame:
        """Read the existing files, each with the ``seq`` and ``pos`` of its latest write."""
        return self.zone.with_body(repartition_small_scan(self.index.read())).where(
            "body IS NOT NULL"
        )


class DirectTableSink(Sink):
    """Loads bus documents directly into bronze and silver tables, using ``ts`` as ingest time."""

    kinds = JSON_KINDS
    fields = ("body", *LABEL_FIELDS)

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = LabTables(spark, folder, MESSAGE_TIEBREAK)

    def write(self, decoded_df: DataFrame, batch_id: int) -> None:
        writes_df = explode_writes(decoded_df).withColumn(
            "INGEST_TIME", ingest_stamp("ts")
        )
        self.tables.append_bronze(bronze_from_writes(writes_df), batch_id)
        self.tables.upsert_silver(batch_id)

    def read(self) -> DataFrame:
        return self.tables.current()


def land_messages(
    messages_df: DataFrame,
    landing_folders: Mapping[str, str],
    output_path: str,
    consumer: Consumer = Consumer(),
    every: str | None = None,
) -> LandingSink:
    """Write a stream of messages as files in each destination's landing folder.

    ``output_path`` stores the checkpoint and the reject, unsafe key, outcome and notification
    tables. A message gets its outcome and notification, and is marked as consumed, only after all
    its files are written. Messages for a destination without a folder are left to another service.
    Rerun with the same ``output_path`` to resume.
    """
    spark = messages_df.sparkSession
    landing_sink = LandingSink(spark, output_path, landing_folders)
    sinks = [
        landing_sink,
        QuarantineSink(spark, output_path, consumer.uuid_names),
        UnsafeKeyLog(spark, output_path),
    ]
    receipt_sinks = [
        OutcomeLog(spark, output_path),
        NotificationOutbox(spark, output_path),
    ]
    kinds = [
        kind
        for destination in landing_folders
        for kind in KINDS_BY_DESTINATION[destination]
    ]
    consume(messages_df, output_path, sinks, receipt_sinks, consumer, every, kinds)
    return landing_sink


def log_documents(
    messages_df: DataFrame,
    output_path: str,
    consumer: Consumer = Consumer(),
    every: str | None = None,
) -> DocumentLog:
    """Append each document write in a message stream to a log in ``output_path`` exactly once."""
    spark = messages_df.sparkSession
    document_log = DocumentLog(spark, output_path)
    sinks = [document_log, QuarantineSink(spark, output_path, consumer.uuid_names)]
    consume(messages_df, output_path, sinks, consumer=consumer, every=every)
    return document_log


def load_messages(
    messages_df: DataFrame,
    output_path: str,
    consumer: Consumer = Consumer(),
    every: str | None = None,
) -> DirectTableSink:
    """Stream messages into bronze and silver tables in ``output_path``, bypassing landing files."""
    spark = messages_df.sparkSession
    table_sink = DirectTableSink(spark, output_path)
    sinks = [table_sink, QuarantineSink(spark, output_path, consumer.uuid_names)]
    consume(messages_df, output_path, sinks, consumer=consumer, every=every)
    return table_sink
