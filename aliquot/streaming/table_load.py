"""Load landed files into the raw table, two bronze tables and two silver tables."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from aliquot.functions.keys import is_safe_key
from aliquot.functions.text import byte_size, sql_string
from aliquot.functions.times import stamp_date
from aliquot.plans.tables import (
    RAW_SCHEMA,
    bronze_from_raw,
    raw_from_files,
    raw_from_versions,
)
from aliquot.schemas import LAB
from aliquot.sources.landing import (
    LandingZone,
    list_files,
    file_path_column,
    stream_files,
)
from aliquot.sources.stored import AppendTable, MergedTable
from aliquot.streaming.lab_tables import FILE_TIEBREAK, LabTables
from aliquot.streaming.runner import for_each_batch
from aliquot.streaming.views import publish_views
from aliquot.workspace import materialize, scratch


def _open_raw_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(
        spark, f"{output}/bronze_raw", RAW_SCHEMA, partition_by=["ingestDate"]
    )


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    return (
        spark.sql(f"SELECT INTERVAL {sql_string(interval)}").first()[0].total_seconds()
    )


def _for_each_raw_batch(
    spark: SparkSession,
    landing_folder: str,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    interval = _interval_to_seconds(spark, every) if every else 0
    while True:
        next_poll_at = time.monotonic() + interval
        # Skip files already in the raw table, which may predate the arrivals log.
        loaded = _open_raw_table(spark, output).read().select("inputFileName")
        files = stream_files(spark, landing_folder, f"{output}/arrivals", skip=loaded)
        for_each_batch(raw_from_files(files, landing_folder), output, process_batch)
        if not every:
            return
        time.sleep(max(next_poll_at - time.monotonic(), 0))


def archive_folder(
    spark: SparkSession, landing_folder: str, output: str, every: str | None = None
) -> DataFrame:
    """Stream each new file's full contents into the raw table only, and return that table."""
    raw = _open_raw_table(spark, output)
    _for_each_raw_batch(spark, landing_folder, output, raw.append, every)
    return raw.read()


class FolderScanner:
    """Appends the new and overwritten files of a folder to a raw table, one batch per scan.

    Updates always arrive as overwrites, which a file stream misses because it reads each path only
    once. The scanner compares each file's name, modification time and size with the last ingested
    version. Content is not compared, so only changed files are opened, and a file rewritten with
    identical content is ingested again.
    """

    def __init__(self, spark: SparkSession, landing_folder: str, output: str):
        self.spark = spark
        self.folder = landing_folder
        self.raw = _open_raw_table(spark, output)
        schema = "object_key string, modified_at timestamp, size bigint, scan_id bigint"
        self.seen = MergedTable.latest(
            spark, f"{output}/scanned", schema, ["object_key"], ["scan_id"]
        )

    def ingest(self, listing: DataFrame | None = None) -> int:
        """Append the next scan's rows to the raw table and return its batch ID.

        Repeated calls return the same batch until the scan is committed. If no files changed,
        nothing is written and the ID is reused. Pass ``listing`` (``object_key``, ``modified_at``,
        ``size``), such as an object store's inventory report, to avoid listing the folder.
        """
        scan_id = self.seen.next_batch_id()
        if self.is_pending(scan_id):
            return scan_id
        files = list_files(self.spark, self.folder) if listing is None else listing
        join_keys = ["object_key", "modified_at", "size"]
        loadable = files.select(*join_keys).where(
            is_safe_key("object_key") & (col("size") > 0)
        )
        with scratch(self.spark):
            changed = materialize(
                loadable.join(self.seen.read(), join_keys, "left_anti")
            )
            if changed.isEmpty():
                return scan_id
            # Rows are small but each triggers a storage request, so repartition across all cores.
            to_fetch = changed.repartition(
                self.spark.sparkContext.defaultParallelism, "object_key"
            )
            location = {
                "destination": lit(LAB),
                "path": file_path_column(self.spark, self.folder),
            }
            zone = LandingZone(self.spark, {LAB: self.folder})
            fetched = zone.with_body(to_fetch.withColumns(location))
            self.raw.append(raw_from_files(fetched, self.folder), scan_id)
        return scan_id

    def is_pending(self, scan_id: int) -> bool:
        """Return whether the scan has written a batch to the raw table."""
        return self.raw.next_batch_id() > scan_id

    def commit(self, scan_id: int) -> None:
        """Mark a scan's files as ingested so that later scans skip them."""
        if not self.is_pending(scan_id):
            return
        ingested = self.raw.read_batch(scan_id).select(
            col("inputFileName").alias("object_key"),
            col("fileMetadata.file_modification_time").alias("modified_at"),
            col("fileMetadata.file_size").alias("size"),
            lit(scan_id).cast("bigint").alias("scan_id"),
        )
        self.seen.upsert(ingested, scan_id)


class TableLoader:
    """Loads the five raw, bronze and silver tables in one output folder.

    Use only one ingestion mode per output folder: version stream, file stream or folder rescan.

    Each table is loaded from the persisted table upstream and skips batches it already has, so a
    load that crashed between two writes resumes from that point when rerun.

    If ``database`` is set, views are published there on initialization and after each completed
    batch.
    """

    def __init__(self, spark: SparkSession, output: str, database: str | None = None):
        self.spark = spark
        self.output = output
        self.database = database
        self.raw = _open_raw_table(spark, output)
        self.tables = LabTables(spark, output, FILE_TIEBREAK)
        self._publish()

    def follow_versions(self, landed: DataFrame, every: str | None = None) -> None:
        """Load a stream of landed versions."""
        for_each_batch(raw_from_versions(landed), self.output, self._load_batch, every)

    def follow_folder(self, landing_folder: str, every: str | None = None) -> None:
        """Load a folder as a file stream. Use this when files are never overwritten."""
        _for_each_raw_batch(
            self.spark, landing_folder, self.output, self._load_batch, every
        )

    def rescan_folder(
        self, landing_folder: str, listing: DataFrame | None = None
    ) -> int:
        """Load files added or overwritten since the last scan, and return the batch ID."""
        return self._rescan(
            FolderScanner(self.spark, landing_folder, self.output), listing
        )

    def watch_folder(
        self,
        landing_folder: str,
        every: str,
        inventory: str | None = None,
        goes_on: Callable[[], bool] = lambda: True,
    ) -> None:
        """Poll a folder at an interval such as ``"1 minute"``, loading new and overwritten files.

        Runs until interrupted or until ``goes_on``, called after each poll, returns False.
        ``inventory`` is a Parquet table that each poll reads instead of listing the folder.
        """
        interval = _interval_to_seconds(self.spark, every)
        scanner = FolderScanner(self.spark, landing_folder, self.output)
        while True:
            next_poll_at = time.monotonic() + interval
            self._rescan(
                scanner, self.spark.read.parquet(inventory) if inventory else None
            )
            # Ingest timestamps have one-second resolution and must increase between polls.
            next_poll_at = max(next_poll_at, time.monotonic() + 1 - time.time() % 1)
            if not goes_on():
                return
            time.sleep(max(next_poll_at - time.monotonic(), 0))

    def daily_totals(self) -> DataFrame:
        """Return the row count, document bytes and latest ingest time per table and ingest date."""
        tables = [("bronze_raw", self.raw.read(), "ingestTime", "value")]
        for layer, layer_tables in (
            ("bronze", self.tables.bronze),
            ("silver", self.tables.silver),
        ):
            tables += [
                (
                    f"{layer}_{entity.name}s",
                    table.read(),
                    "INGEST_TIME",
                    entity.body_column,
                )
                for entity, table in layer_tables.items()
            ]
        size_dfs = (
            df.select(lit(name), time_col, byte_size(body_col)).toDF(
                "table_name", "time", "size"
            )
            for name, df, time_col, body_col in tables
        )
        return (
            reduce(DataFrame.union, size_dfs)
            .groupBy("table_name", stamp_date("time").alias("ingest_date"))
            .agg(
                count("*").alias("row_count"),
                F.sum("size").alias("body_bytes"),
                F.max("time").alias("last_ingest_time"),
            )
        )

    def _rescan(self, scanner: FolderScanner, listing: DataFrame | None) -> int:
        scan_id = scanner.ingest(listing)
        if scanner.is_pending(scan_id):
            self._pass_on(scan_id)
            scanner.commit(scan_id)
        return scan_id

    def _load_batch(self, raw_df: DataFrame, batch_id: int) -> None:
        self.raw.append(raw_df, batch_id)
        self._pass_on(batch_id)

    def _pass_on(self, batch_id: int) -> None:
        self.tables.append_bronze(
            bronze_from_raw(self.raw.read_batch(batch_id)), batch_id
        )
        self.tables.upsert_silver(batch_id)
        self._publish()

    def _publish(self) -> None:
        if self.database:
            publish_views(self.database, self.raw, self.tables)
