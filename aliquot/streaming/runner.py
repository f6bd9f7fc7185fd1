"""Helpers that run a streaming query until all available data is processed or it is stopped."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from aliquot.workspace import scratch

# PySpark initializes callbacks from the JVM on first use, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


def _run_query(writer: DataStreamWriter, checkpoint: str, every: str | None) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        # Poll in Python: a sleep can be interrupted cleanly, but a blocking JVM call cannot.
        while every and query.isActive:
            time.sleep(1)
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch of a stream, checkpointing under ``folder``.

    The checkpoint advances only after ``process_batch`` returns. A failed batch is replayed on the
    next run with the same ID and rows. If ``every`` is a trigger interval such as ``"1 minute"``,
    the query runs until interrupted; otherwise it stops once all available data is processed.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.foreachBatch(process_with_cleanup)
    _run_query(writer, f"{folder}/checkpoint", every)


def append_to_table(
    stream: DataFrame, folder: str, name: str, every: str | None = None
) -> DataFrame:
    """Append a stream exactly once to the Parquet table ``folder/name``, and return that table.

    Downstream queries can stream from the table and see only committed data.
    """
    spark = stream.sparkSession
    path = f"{folder}/{name}"
    _run_query(
        stream.writeStream.format("parquet").option("path", path),
        f"{path}_checkpoint",
        every,
    )
    return spark.read.schema(stream.schema).parquet(path)
