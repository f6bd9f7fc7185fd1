"""Publish the five tables as views in the session catalog so they can be queried by name.

Each view references its table's fully written parts and is replaced after each batch. Views are as
durable as the catalog: with a metastore, they persist after the load and are visible to other
applications.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct, zeroifnull

from aliquot.functions.text import byte_size, quote_identifier, sql_string
from aliquot.schemas import ENTITIES
from aliquot.sources.stored import AppendTable
from aliquot.streaming.lab_tables import LabTables


def publish_views(database: str, raw: AppendTable, tables: LabTables) -> None:
    """Create or replace views over the current snapshot of the raw, bronze and silver tables."""

    def create_view(name: str, description: str, query: str) -> None:
        view_clause = (
            f"{quote_identifier(database)}.{name} COMMENT {sql_string(description)}"
        )
        raw.spark.sql(f"CREATE OR REPLACE VIEW {view_clause} AS {query}")

    raw.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    create_view(
        "bronze_raw",
        "Every loaded version of every landed file, whole, with its origin and ingest time",
        f"SELECT * EXCEPT (version_id) FROM ({raw.scan_sql()})",
    )
    order_by = ", ".join(
        f"{column} DESC" for column in ("INGEST_TIME", *tables.tiebreak)
    )
    for entity in ENTITIES:
        columns = ", ".join(entity.columns)
        keys = ", ".join(entity.keys)
        create_view(
            f"bronze_{entity.name}s",
            f"Every loaded version of every {entity.name} document, with its identifying fields",
            f"SELECT {columns} FROM ({tables.bronze[entity].scan_sql()})",
        )
        row_number_sql = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})"
        ranked_sql = f"SELECT *, {row_number_sql} AS age FROM ({tables.silver[entity].scan_sql()})"
        create_view(
            f"silver_{entity.name}s",
            f"The latest {entity.name} document for each {keys}",
            f"SELECT {columns} FROM ({ranked_sql}) WHERE age = 1",
        )


def summarize_views(spark: SparkSession, database: str) -> DataFrame:
    """Return each view's columns, row and distinct key counts, bytes and latest ingest time."""
    specs = {"bronze_raw": (["inputFileName"], "value", "ingestTime")}
    for entity in ENTITIES:
        spec = entity.keys, entity.body_column, "INGEST_TIME"
        specs |= {f"{layer}_{entity.name}s": spec for layer in ("bronze", "silver")}

    def summarize(name: str) -> DataFrame:
        df, (keys, body_col, time_col) = (
            spark.table(f"{quote_identifier(database)}.{name}"),
            specs[name],
        )
        return df.agg(
            lit(name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
            count_distinct(struct(*keys)).alias("distinct_keys"),
            zeroifnull(F.sum(byte_size(body_col))).alias("body_bytes"),
            F.max(time_col).alias("last_ingest_time"),
        )

    return reduce(DataFrame.union, map(summarize, specs))
