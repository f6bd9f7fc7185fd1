"""Shared storage for intermediate results and for outputs with no explicit path."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aliquot.sources.folders import is_file, list_names, remove_folder

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary folder is created and then
    deleted at process exit.
    """
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="aliquot-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, cleaned up by any enclosing ``scratch`` block."""
    return f"{_scratch_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    df.write.mode("errorifexists").options(**SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _runs(spark: SparkSession, path: str) -> list[int]:
    matches = (re.fullmatch(r"run=(\d+)", name) for name in list_names(spark, path))
    return sorted(int(match[1]) for match in matches if match)


def write_run(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to the next ``run=<n>`` folder under ``path`` and read it back.

    Earlier runs are left untouched, so a job can be safely rerun after success or failure.
    """
    return write_table(
        df, f"{path}/run={max(_runs(df.sparkSession, path), default=0) + 1}"
    )


def read_last_run(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of the latest successful ``write_run``."""
    for run_number in reversed(_runs(spark, path)):
        if is_file(spark, f"{path}/run={run_number}/_SUCCESS"):
            return spark.read.parquet(f"{path}/run={run_number}")
    raise FileNotFoundError(f"No run has completed {path}")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet to truncate its lineage and survive executor loss.

    Unlike a checkpoint, a written table also gives the optimizer accurate sizes for choosing join
    strategies and allows column pruning in downstream reads.
    """
    return _write_step(df, _scratch_folder.get())


def _write_step(df: DataFrame, parent_folder: str | None) -> DataFrame:
    parent_folder = parent_folder or get_shared_folder(df.sparkSession)
    return write_table(df, f"{parent_folder}/step-{uuid.uuid4().hex}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Store DataFrames materialized within the block in a new folder that is deleted on exit.

    Yields a function that materializes a result outside that folder, so it survives the cleanup.
    """
    outer_folder = _scratch_folder.get()
    folder = new_scratch_path(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield lambda df: _write_step(df, outer_folder)
    finally:
        _scratch_folder.reset(token)
        remove_folder(spark, folder)
