"""Persistent bronze and silver tables for requests and samples."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aliquot.operators.joins import skew_join
from aliquot.plans.table_checks import classify_merge_outcomes
from aliquot.plans.tables import to_entity_table
from aliquot.schemas import ENTITIES, Entity
from aliquot.session import run_concurrently
from aliquot.sources.stored import AppendTable, MergedTable
from aliquot.workspace import materialize, scratch

# INGEST_TIME has one-second precision, so the tables also store tiebreaker columns.
FILE_TIEBREAK = {
    "modified_at": "timestamp",
    "version_id": "bigint",
    "object_key": "string",
}
MESSAGE_TIEBREAK = {"seq": "bigint", "pos": "int"}


def _schema_ddl(entity: Entity, tiebreak: Mapping[str, str]) -> str:
    column_types = dict.fromkeys(entity.columns, "string") | dict(tiebreak)
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def open_silver_table(
    spark: SparkSession,
    folder: str,
    entity: Entity,
    tiebreak: Mapping[str, str] = FILE_TIEBREAK,
) -> MergedTable:
    """Open an entity's silver table, which keeps the latest row per key by ``INGEST_TIME``."""
    path = f"{folder}/silver_{entity.name}s"
    order_columns = ["INGEST_TIME", *tiebreak]
    return MergedTable.latest(
        spark, path, _schema_ddl(entity, tiebreak), entity.keys, order_columns
    )


def seed_silver(table: MergedTable, entity: Entity, seed_df: DataFrame) -> None:
    """Initialize an empty silver table from rows with exactly the entity's columns, in order.

    Seed rows have null tiebreakers, so an update with the same ``INGEST_TIME`` replaces them.
    """
    if table.next_batch_id() == 0:
        aligned_df = seed_df.toDF(*entity.columns).unionByName(
            table.read(), allowMissingColumns=True
        )
        table.upsert(aligned_df, 0)


def merge_into_silver(
    table: MergedTable, entity: Entity, bronze_df: DataFrame
) -> DataFrame:
    """Upsert bronze rows as the next batch, and return the table with each key's ``outcome``."""
    with scratch(table.spark) as retain:
        changes_df = materialize(
            table.merge(to_entity_table(bronze_df, entity, list(FILE_TIEBREAK)))
        )
        outcomes_df, _ = run_concurrently(
            table.spark,
            partial(retain, classify_merge_outcomes(table.read(), changes_df, entity)),
            partial(table.upsert, changes_df, table.next_batch_id()),
        )
    return skew_join(
        table.read().select(*entity.columns), outcomes_df, entity.keys, match_nulls=True
    )


class LabTables:
    """Manages ``bronze_requests``, ``bronze_samples``, ``silver_requests`` and ``silver_samples``."""

    def __init__(self, spark: SparkSession, folder: str, tiebreak: Mapping[str, str]):
        self.spark = spark
        self.tiebreak = tiebreak
        self.bronze = {
            entity: AppendTable(
                spark, f"{folder}/bronze_{entity.name}s", _schema_ddl(entity, tiebreak)
            )
            for entity in ENTITIES
        }
        self.silver = {
            entity: open_silver_table(spark, folder, entity, tiebreak)
            for entity in ENTITIES
        }

    def append_bronze(self, bronze_df: DataFrame, batch_id: int) -> None:
        """Split a batch by entity and append the rows to the matching bronze tables."""

        def append_entity(entity: Entity) -> None:
            self.bronze[entity].append(
                to_entity_table(bronze_df, entity, list(self.tiebreak)), batch_id
            )

        run_concurrently(
            self.spark, *(partial(append_entity, entity) for entity in ENTITIES)
        )

    def upsert_silver(self, batch_id: int) -> None:
        """Upsert a committed bronze batch into the silver tables."""

        def upsert_entity(entity: Entity) -> None:
            self.silver[entity].upsert(
                self.bronze[entity].read_batch(batch_id), batch_id
            )

        run_concurrently(
            self.spark, *(partial(upsert_entity, entity) for entity in ENTITIES)
        )

    def current(self) -> DataFrame:
        """Union both silver tables, with an ``entity`` column and the document as ``body``."""
        silver_dfs = (
            table.read()
            .withColumnRenamed(entity.body_column, "body")
            .withColumn("entity", lit(entity.name))
            for entity, table in self.silver.items()
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), silver_dfs
        )
