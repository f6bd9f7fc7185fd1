"""Shared consumer loop for bus services: deduplicate messages, decode once and write to sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2

from aliquot.consumers import KINDS, Consumer
from aliquot.functions.text import byte_size
from aliquot.plans.messages import decode, deduplicate_messages, materialize_decoded
from aliquot.plans.routing import fan_out_to_consumers
from aliquot.session import run_concurrently
from aliquot.sources.stored import AppendTable, MergedTable
from aliquot.streaming.runner import for_each_batch
from aliquot.workspace import materialize


class Sink(ABC):
    """Base class for outputs that are updated from the bus.

    The attributes declare what the sink needs from ``decode``. It may receive more if other sinks
    require it. Each message appears in only one batch, but that batch is replayed after a failure.
    """

    kinds: Sequence[str] = KINDS
    fields: Sequence[str] = ()
    history_fields: Sequence[str] = ()

    @abstractmethod
    def write(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Write a batch of decoded messages."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the data stored so far."""


def _ordered_union(groups: Iterable[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(name for group in groups for name in group))


class ConsumedMessageLog(MergedTable):
    """Tracks the ``seq`` of every message that a service has consumed.

    Redeliveries can arrive arbitrarily late, so no watermark could safely expire this state. Spark's
    streaming deduplication would also shuffle all copies of a message, with payloads, to one task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/consumed", "seq bigint", self._pack)

    @staticmethod
    def _pack(consumed_df: DataFrame) -> DataFrame:
        return consumed_df.hint("rebalance").sortWithinPartitions("seq")

    def unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch and drop messages already consumed in earlier batches.

        ``seq`` increases over time, so range filters let the scan skip most of the log. Messages
        are bucketed by log2 of their distance from the highest ``seq``, with one range per bucket,
        so an old message only adds its own range to the scan.
        """
        if batch_id == 0:
            return deduplicate_messages(batch_df)
        max_seq = lit(batch_df.agg(F.max("seq")).first()[0]).cast("double")
        age_bucket = floor(log2(max_seq - col("seq") + 1))
        seq_ranges = (
            batch_df.groupBy(age_bucket).agg(F.min("seq"), F.max("seq")).collect()
        )
        range_filters = (col("seq").between(low, high) for _, low, high in seq_ranges)
        consumed_df = self.scan(before=batch_id).where(
            reduce(or_, range_filters, lit(False))
        )
        return deduplicate_messages(batch_df).join(consumed_df, "seq", "left_anti")


def log_deliveries(
    messages_df: DataFrame,
    consumers_df: DataFrame,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Log each message in a stream once per consumer it is routed to, and return the log."""
    spark = messages_df.sparkSession
    schema = "consumer string, seq bigint, ts timestamp, subject string, payload_bytes bigint"
    delivery_log = AppendTable(spark, f"{folder}/deliveries", schema)
    consumed_log = ConsumedMessageLog(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_messages_df = materialize(consumed_log.unseen(batch_df, batch_id))
        run_concurrently(
            spark,
            partial(
                delivery_log.append,
                fan_out_to_consumers(new_messages_df, consumers_df),
                batch_id,
            ),
            partial(consumed_log.upsert, new_messages_df, batch_id),
        )

    metadata_df = messages_df.select(
        "seq", "ts", "subject", byte_size("data").alias("payload_bytes")
    )
    for_each_batch(metadata_df, folder, process_batch, every)
    return delivery_log.read()


def consume(
    messages_df: DataFrame,
    folder: str,
    sinks: Sequence[Sink],
    then: Sequence[Sink] = (),
    consumer: Consumer = Consumer(),
    every: str | None = None,
    kinds: Sequence[str] | None = None,
) -> None:
    """Write each batch of messages to ``sinks`` and, once those succeed, to the sinks in ``then``.

    ``messages_df`` is any stream with ``seq``, ``ts``, ``subject`` and ``data``. The checkpoint and
    consumed message log are stored in ``folder``. ``kinds`` can restrict processing to a subset of
    the kinds that the sinks accept.
    """
    spark = messages_df.sparkSession
    all_sinks = [*sinks, *then]
    kinds = kinds or _ordered_union(sink.kinds for sink in all_sinks)
    fields = _ordered_union(sink.fields for sink in all_sinks)
    history_fields = _ordered_union(sink.history_fields for sink in all_sinks) or None
    consumed_log = ConsumedMessageLog(spark, folder)
    stages = [[sink.write for sink in stage] for stage in (sinks, then) if stage]
    # A replay reads the log's pre-batch snapshot, so the log can be written alongside the sinks.
    stages[-1].append(consumed_log.upsert)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_messages_df = consumed_log.unseen(batch_df, batch_id)
        decoded_df = materialize_decoded(
            decode(new_messages_df, kinds, fields, history_fields, consumer)
        )
        for writers in stages:
            run_concurrently(
                spark, *(partial(write, decoded_df, batch_id) for write in writers)
            )

    for_each_batch(
        messages_df.where(consumer.takes(col("subject"), kinds)),
        folder,
        process_batch,
        every,
    )
