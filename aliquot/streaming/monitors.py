"""Streaming monitors for the message feed and the landing zone.

Data can arrive weeks late and must not be dropped, so no watermark is used. Each monitor persists
only the columns it needs in a state table and recomputes only the keys affected by a batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from aliquot.consumers import IGNORED, JSON_KINDS, KINDS
from aliquot.functions.text import byte_size
from aliquot.functions.times import HOUR, MICROS_PER_SECOND, utc_hour, seconds_between
from aliquot.operators.intervals import merge_spans
from aliquot.operators.joins import skew_join
from aliquot.operators.timeline import Timeline, nearest_non_null
from aliquot.plans.extracts import parse_documents
from aliquot.plans.messages import (
    SAMPLE_KINDS,
    WRITE_ORDER,
    explode_writes,
    write_count,
)
from aliquot.schemas import FILE_KEY, REQUESTS
from aliquot.sources.stored import MergedTable
from aliquot.streaming.consumer import Sink
from aliquot.streaming.runner import for_each_batch
from aliquot.workspace import materialize


class HourlyHealth(Sink):
    """Aggregates message, reject, write and byte counts by message kind and UTC publish hour."""

    kinds = (*KINDS, IGNORED)
    _FIGURES = ("messages", "rejected", "writes", "payload_bytes")

    def __init__(self, spark: SparkSession, folder: str):
        metrics_ddl = ", ".join(f"{name} bigint" for name in self._FIGURES)
        schema = f"hour_start timestamp, kind string, {metrics_ddl}"
        self.table = MergedTable(spark, f"{folder}/hourly_health", schema, self._add_up)

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start", "kind").agg(
            *(F.sum(c).alias(c) for c in self._FIGURES)
        )

    def write(self, decoded: DataFrame, batch_id: int) -> None:
        metrics = decoded.select(
            utc_hour("ts").alias("hour_start"),
            "kind",
            lit(1).alias("messages"),
            isnotnull("reason").cast("int").alias("rejected"),
            write_count().alias("writes"),
            zeroifnull("payload_bytes").alias("payload_bytes"),
        )
        self.table.upsert(metrics, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class ReleaseLatency(Sink):
    """Tracks each sample's first clinical release within ``within_days`` of its first order.

    All releases are kept in state, because a late-arriving earlier order can shift the window.
    """

    kinds = ("new_request", "clinical_release")

    def __init__(self, spark: SparkSession, folder: str, within_days: int = 30):
        self.window_micros = within_days * 24 * HOUR * MICROS_PER_SECOND
        schema = "primary_id string, is_order boolean, ts timestamp"
        self.events = MergedTable(
            spark, f"{folder}/release_events", schema, lambda e: e.distinct()
        )
        schema = "primary_id string, ordered_at timestamp, released_at timestamp, batch_id bigint"
        self.table = MergedTable.latest(
            spark, f"{folder}/release_latency", schema, ["primary_id"], ["batch_id"]
        )

    def write(self, decoded: DataFrame, batch_id: int) -> None:
        new_events = (
            explode_writes(decoded.where(col("kind").isin(*self.kinds)))
            .where("entity != 'request' AND record_id != ''")
            .selectExpr(
                "record_id AS primary_id", "entity = 'sample' AS is_order", "ts"
            )
        )
        self.events.upsert(new_events, batch_id)

        events = self.events.lookup(new_events.select("primary_id").distinct())
        orders = (
            events.where("is_order")
            .groupBy("primary_id")
            .agg(F.min("ts").alias("ordered_at"))
        )
        latency_micros = unix_micros("ts") - unix_micros("ordered_at")
        in_window = skew_join(
            events.where("NOT is_order"), orders, ["primary_id"]
        ).where(latency_micros.between(0, self.window_micros))
        latencies = (
            orders.unionByName(in_window, allowMissingColumns=True)
            .groupBy("primary_id", "ordered_at")
            .agg(F.min("ts").alias("released_at"))
        )
        self.table.upsert(latencies.withColumn("batch_id", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        latency_seconds = seconds_between("ordered_at", "released_at")
        return (
            self.table.read()
            .drop("batch_id")
            .withColumn("wait_seconds", latency_seconds)
        )


class RequestProgress(Sink):
    """Counts total and completed samples per request, based on each sample's latest write."""

    kinds = SAMPLE_KINDS
    fields = ("igoComplete",)

    def __init__(self, spark: SparkSession, folder: str):
        schema = "record_id string, request_id string, igoComplete boolean, seq bigint, pos int"
        self.states = MergedTable.latest(
            spark, f"{folder}/sample_states", schema, ["record_id"], WRITE_ORDER
        )
        schema = """request_id string, samples bigint, complete bigint, last_seq bigint,
                    batch_id bigint"""
        self.table = MergedTable.latest(
            spark, f"{folder}/request_progress", schema, ["request_id"], ["batch_id"]
        )

    def write(self, decoded: DataFrame, batch_id: int) -> None:
        updates = explode_writes(decoded).where("entity = 'sample' AND record_id != ''")
        self.states.upsert(updates, batch_id)

        prev_states = self.states.lookup(
            updates.select("record_id").distinct(), before=batch_id
        )
        request_ids = updates.select("request_id").union(
            prev_states.select("request_id")
        )
        affected_requests = materialize(request_ids.distinct())
        # A request with no remaining samples still needs a row to overwrite its previous one.
        samples = self.states.search(affected_requests, ["record_id"]).unionByName(
            affected_requests, allowMissingColumns=True
        )
        progress = samples.groupBy("request_id").agg(
            count("record_id").alias("samples"),
            count_if("igoComplete").alias("complete"),
            F.max("seq").alias("last_seq"),
        )
        self.table.upsert(progress.withColumn("batch_id", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        with_samples = self.table.read().where("samples > 0")
        return with_samples.selectExpr(
            "request_id",
            "samples",
            "complete",
            "samples = complete AS all_complete",
            "last_seq",
        )


class UpdateRecipients(Sink):
    """Resolves the investigator to notify for each sample update, as of that update.

    The recipient comes from the latest request write before the update, falling back to
    ``stored_requests``. A late-arriving request write corrects the updates that follow it.
    """

    kinds = JSON_KINDS
    fields = ("investigatorEmail",)

    def __init__(self, spark: SparkSession, folder: str, stored_requests: DataFrame):
        documents = stored_requests.selectExpr("igo_request_id", "request_json AS body")
        self.fallback = materialize(
            parse_documents(
                documents.where("igo_request_id != ''"), [REQUESTS], self.fields
            )
            .where("reason IS NULL")
            .selectExpr(
                "igo_request_id AS request_id", "investigatorEmail AS stored_email"
            )
        )
        schema = "request_id string, seq bigint, investigatorEmail string"
        self.requests = MergedTable(spark, f"{folder}/request_contacts", schema)
        schema = """seq bigint, primary_id string, request_id string, origin string,
                    request_seq bigint, recipient string"""
        self.table = MergedTable.latest(
            spark, f"{folder}/update_recipients", schema, ["seq"], ["request_seq"]
        )

    def write(self, decoded: DataFrame, batch_id: int) -> None:
        writes = explode_writes(decoded)
        requests = writes.where("entity = 'request' AND request_id != ''")
        self.requests.upsert(requests, batch_id)

        first_changes = requests.groupBy("request_id").agg(
            F.min("seq").alias("changed_at")
        )
        prev_updates = skew_join(
            self.table.scan(before=batch_id), first_changes, ["request_id"]
        )
        columns = ["seq", "primary_id", "request_id"]
        updates = (
            writes.where("kind = 'sample_update'")
            .withColumnRenamed("record_id", "primary_id")
            .select(*columns)
            .union(prev_updates.where("seq > changed_at").select(*columns).distinct())
        )
        self.table.upsert(self._address(updates), batch_id)

    def _address(self, updates: DataFrame) -> DataFrame:
        contacts = self.requests.lookup(updates.select("request_id").distinct())
        is_update = isnotnull("primary_id")
        contact = when(~is_update, struct("seq", "investigatorEmail"))
        events = updates.unionByName(contacts, allowMissingColumns=True)
        timeline = Timeline.of(events, ["request_id"], ["seq"])
        filled = timeline.look_back(contact=nearest_non_null(contact)).rows
        return skew_join(
            filled.where(is_update), self.fallback, ["request_id"], "left"
        ).selectExpr(
            "seq",
            "primary_id",
            "request_id",
            """CASE WHEN contact IS NOT NULL THEN 'bus'
                    WHEN stored_email IS NOT NULL THEN 'stored' ELSE 'none' END AS origin""",
            "contact.seq AS request_seq",
            "coalesce(contact.investigatorEmail, stored_email) AS recipient",
        )

    def read(self) -> DataFrame:
        return self.table.read()


def monitor_write_bursts(
    landed: DataFrame,
    output: str,
    gap_seconds: int = 600,
    min_versions: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each file's versions into bursts with no gap longer than ``gap_seconds``.

    Bursts below ``min_versions`` are stored too, since a late version may extend or merge them.
    """
    schema = """destination string, object_key string, start timestamp, end timestamp,
                versions bigint, body_bytes bigint"""
    merge = partial(
        merge_spans,
        keys=FILE_KEY,
        gap_seconds=gap_seconds,
        summed=["versions", "body_bytes"],
    )
    bursts = MergedTable(landed.sparkSession, f"{output}/write_bursts", schema, merge)
    spans = landed.select(
        *FILE_KEY,
        col("modified_at").alias("start"),
        col("modified_at").alias("end"),
        lit(1).alias("versions"),
        byte_size("body").alias("body_bytes"),
    )
    for_each_batch(spans, output, bursts.upsert, every)
    qualifying_bursts = bursts.read().where(col("versions") >= min_versions)
    return qualifying_bursts.withColumnsRenamed(
        {"start": "burst_start", "end": "burst_end"}
    )
