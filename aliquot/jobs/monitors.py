"""Jobs that refresh a streaming view and return its contents."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aliquot.sources.dataset import read_table, stream_table
from aliquot.streaming import monitors
from aliquot.streaming.consumer import Sink, consume
from aliquot.workspace import new_scratch_path


def _run_bus_stream(
    spark: SparkSession,
    data_dir: str,
    view: Callable[[SparkSession, str], Sink],
    output: str | None,
) -> DataFrame:
    output = output or new_scratch_path(spark, "monitor")
    sink = view(spark, output)
    consume(stream_table(spark, data_dir, "bus_messages"), output, [sink])
    return sink.read()


def stream_hourly_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the feed's hourly traffic, rejects and writes per message kind."""
    return _run_bus_stream(spark, data_dir, monitors.HourlyHealth, output)


def stream_release_latency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each sample's latency from order to clinical release, within a 30-day window."""
    return _run_bus_stream(spark, data_dir, monitors.ReleaseLatency, output)


def stream_request_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain completed sample counts per request, adjusting for reopened or moved samples."""
    return _run_bus_stream(spark, data_dir, monitors.RequestProgress, output)


def stream_update_recipients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each sample update with its request's investigator as of the time of the update."""
    stored_requests = read_table(spark, data_dir, "stored_requests")
    view = partial(monitors.UpdateRecipients, stored_requests=stored_requests)
    return _run_bus_stream(spark, data_dir, view, output)


def stream_write_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of writes to the same file, such as those caused by a stuck producer."""
    landed = stream_table(spark, data_dir, "landed_files")
    return monitors.monitor_write_bursts(
        landed, output or new_scratch_path(spark, "write_bursts")
    )
