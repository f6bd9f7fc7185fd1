"""Landing folders: one flat folder per destination, one JSON file per object key."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Iterator, Tuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_if,
    lit,
    timestamp_millis,
    when,
)

from aliquot.functions.keys import is_safe_key
from aliquot.schemas import DESTINATIONS
from aliquot.session import small_arrow_batches
from aliquot.sources import file_actions
from aliquot.sources.dataset import UNLIMITED_FILE_AGE
from aliquot.sources.folders import ensure_folder, exists, qualify_path
from aliquot.workspace import materialize, new_scratch_path, scratch

cloudpickle.register_pickle_by_value(file_actions)

# File names that Spark's built-in readers treat as hidden files or in-progress copies.
_HIDDEN_NAME_PATTERN = r"\A\.|\A_[^=]*\z|\._COPYING_\z"

_ARRIVALS_SCHEMA = "object_key string, modified_at timestamp"
_ARROW_TYPES = {"boolean": pa.bool_(), "bigint": pa.int64(), "binary": pa.binary()}


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", ensure_folder(spark, folder))


def _make_file_udf(
    action: Callable, uris: Mapping[str, str], result_type: str
) -> Callable:
    """Build a UDF for ``action`` that takes a ``uris`` key, a file name and any extra arguments."""
    arrow_type = _ARROW_TYPES[result_type]
    apply_action = file_actions.apply

    def process_files(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return apply_action(action, uris, arrow_type, batches)

    return arrow_udf(process_files, result_type).asNondeterministic()


class LandingZone:
    """Bulk file access by key. Executors access files directly, without listing any folder.

    Every method takes rows with ``destination`` and ``object_key``. Rows with an unknown
    destination or an unsafe key never resolve to a file, which prevents path traversal.
    """

    def __init__(self, spark: SparkSession, folders: Mapping[str, str]):
        self.folders = dict(folders)
        self._uris = {
            name: _arrow_uri(spark, folder) for name, folder in folders.items()
        }

    def put(self, documents_df: DataFrame) -> int:
        """Write each row's ``body``, overwriting any existing file, and return the file count.

        Keys must be unique. Writes are idempotent, so failed tasks can be retried.
        """
        is_written = self._per_file(
            file_actions.write, "boolean", col("body").cast("binary")
        )
        with small_arrow_batches(documents_df.sparkSession):
            return _count_true(documents_df, is_written)

    def with_body(self, keys: DataFrame, name: str = "body") -> DataFrame:
        """Add a column with the text of each row's file, or null if the file is missing."""
        return keys.withColumn(
            name, self._per_file(file_actions.read, "binary").cast("string")
        )

    def with_size(self, keys: DataFrame, name: str = "size") -> DataFrame:
        """Add a column with the size of each row's file, or null if the file is missing."""
        return keys.withColumn(name, self._per_file(file_actions.size, "bigint"))

    def _per_file(self, action: Callable, result_type: str, *args: Column) -> Column:
        is_valid_path = col("destination").isin(*self._uris) & is_safe_key("object_key")
        file_udf = _make_file_udf(action, self._uris, result_type)
        return file_udf("destination", when(is_valid_path, col("object_key")), *args)


class StagingZone(LandingZone):
    """A landing zone backed by new scratch folders, and the only kind that supports deletes.

    It only contains files from the current run, so incorrect keys can't delete unrelated data.
    """

    def __init__(self, spark: SparkSession, destinations: Iterable[str] = DESTINATIONS):
        root = new_scratch_path(spark, "landing")
        super().__init__(spark, {name: f"{root}/{name}" for name in destinations})

    def delete(self, keys: DataFrame) -> int:
        """Delete the files for the given keys and return the count. Missing files are ignored."""
        return _count_true(keys, self._per_file(file_actions.delete, "boolean"))


def _count_true(df: DataFrame, condition: Column) -> int:
    return df.select(condition.alias("done")).agg(count_if("done")).first()[0]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``object_key``, ``modified_at`` and ``size``, using the executors."""
    num_shards = spark.sparkContext.defaultParallelism
    list_shards = partial(
        file_actions.list_shares, _arrow_uri(spark, folder), num_shards
    )
    files_df = spark.range(num_shards, numPartitions=num_shards).mapInArrow(
        list_shards, "object_key string, millis bigint, size bigint"
    )
    return files_df.select(
        "object_key", timestamp_millis("millis").alias("modified_at"), "size"
    )


def file_path_column(spark: SparkSession, folder: str) -> Column:
    """Return a column with the fully qualified path of ``object_key`` under ``folder``."""
    return concat(lit(qualify_path(spark, folder).rstrip("/") + "/"), "object_key")


def _log_new_files(
    spark: SparkSession, folder: str, log_path: str, skip: DataFrame | None
) -> None:
    """Log a folder's visible, non-empty files, excluding those already logged or in ``skip``.

    Each poll writes to its own folder, so files missed by a failed poll are logged by the next.
    """
    ensure_folder(spark, log_path)
    known_df = (
        spark.read.schema(_ARRIVALS_SCHEMA)
        .parquet(log_path, recursiveFileLookup=True)
        .select("object_key")
    )
    known_df = known_df if skip is None else known_df.union(skip)
    files_df = list_files(spark, folder).where("size > 0").drop("size")
    visible_df = files_df.where(~col("object_key").rlike(_HIDDEN_NAME_PATTERN))
    with scratch(spark):
        new_files_df = materialize(visible_df.join(known_df, "object_key", "left_anti"))
        if not new_files_df.isEmpty():
            new_files_df.hint("rebalance").write.parquet(
                f"{log_path}/poll-{uuid.uuid4().hex}"
            )


def stream_files(
    spark: SparkSession,
    folder: str,
    log_path: str | None = None,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Stream each visible file's ``path``, ``object_key``, ``modified_at`` and full ``body``.

    Streaming the folder directly would make the driver list, check and track every file. Instead,
    executors list the folder and append new names to the table at ``log_path``. The stream reads
    that table, and executors load the files it references.

    Each call polls the folder once. Call again with the same ``log_path`` to pick up later files.
    Each file name is emitted once, as soon as the file is non-empty, unless it is in ``skip``.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no landing folder {folder}")
    log_path = log_path or new_scratch_path(spark, "arrivals")
    _log_new_files(spark, folder, log_path, skip)
    reader = spark.readStream.schema(_ARRIVALS_SCHEMA).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    arrivals_df = reader.parquet(log_path, recursiveFileLookup=True)
    read_udf = _make_file_udf(
        file_actions.read, {folder: _arrow_uri(spark, folder)}, "binary"
    )
    files_df = arrivals_df.repartition(
        spark.sparkContext.defaultParallelism, "object_key"
    ).select(
        file_path_column(spark, folder).alias("path"),
        "object_key",
        "modified_at",
        read_udf(lit(folder), "object_key").cast("string").alias("body"),
    )
    return files_df.where("body IS NOT NULL")
