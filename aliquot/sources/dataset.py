"""Readers for the input tables, each stored as ``<name>.parquet`` in one data directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aliquot.functions.protobuf import ClinicalSchema
from aliquot.operators.evaluation import repartition_small_scan
from aliquot.schemas import INPUT_TABLES
from aliquot.sources.folders import is_file, list_names

MAX_BATCH_BYTES = 64 * 2**30

# By default, a file stream skips any file that is a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with enough partitions to parse its payloads on every core."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet file or a growing Parquet directory in size-limited micro-batches."""
    if is_file(spark, path):
        # A file stream requires a directory or a glob, so convert a single file's path to a glob.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table with its declared schema."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def read_latest_clinical_schema(
    spark: SparkSession, data_dir: str
) -> ClinicalSchema | None:
    """Read the latest ``clinical_schemas`` revision, or None if the table is missing or empty."""
    if "clinical_schemas.parquet" not in list_names(spark, data_dir):
        return None
    revisions = read_table(spark, data_dir, "clinical_schemas")
    latest = revisions.orderBy("schema_id", ascending=False).first()
    return latest and ClinicalSchema.of_batch(
        bytes(latest.descriptor_set), latest.batch_message
    )
