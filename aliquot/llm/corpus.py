"""Corpus table schemas, and helpers to look up documents without shuffling the whole corpus.

Operators work on narrow rows keyed by ``doc_id`` and ``text_key``, a hash of the text. Including
the hash ensures that a null or duplicate ID never applies one text's result to a different text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    row_number,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from aliquot.operators.joins import never_broadcast, bitmap_prefilter, skew_join

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
ROW_KEY_COLUMNS = ["doc_id", "text_key"]


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is all ASCII."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _row_key_columns(docs: DataFrame) -> list[Column]:
    text_key = xxhash64(coalesce(docs["text"], lit("")))
    return [docs["doc_id"].cast("bigint"), text_key]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``doc_id``, ``text_key`` and full sanitized ``text``."""
    return docs.select(*_row_key_columns(docs), sanitize_text()).toDF(
        *ROW_KEY_COLUMNS, "text"
    )


def first_row_key(largest_id: bool = False) -> Column:
    """Aggregate to the row key with the smallest or largest ID, ranking null IDs last."""
    if largest_id:
        return F.max(struct(*ROW_KEY_COLUMNS))
    return F.min(struct(isnull("doc_id").alias("no_id"), *ROW_KEY_COLUMNS)).dropFields(
        "no_id"
    )


def join_texts(keyed_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto ``keyed_rows`` by row key, returning one row per match in ``docs``."""
    candidates = select_keyed_texts(
        bitmap_prefilter(
            docs, _row_key_columns(docs), keyed_rows.select(*ROW_KEY_COLUMNS)
        )
    )
    return skew_join(
        never_broadcast(candidates), keyed_rows, ROW_KEY_COLUMNS, match_nulls=True
    )


def _anti_join(docs: DataFrame, drop_keys: DataFrame) -> DataFrame:
    doc_id, text_key = _row_key_columns(docs)
    join_condition = [
        drop_keys["text_key"] == text_key,
        drop_keys["doc_id"].eqNullSafe(doc_id),
    ]
    return docs.join(drop_keys, join_condition, "left_anti")


def _split_by_candidate_keys(docs: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Split ``docs`` into rows that definitely do not match ``keys`` and rows that might."""
    join_types = ("left_anti", "left_semi")
    return [
        bitmap_prefilter(
            docs, _row_key_columns(docs), keys.select(*ROW_KEY_COLUMNS), how
        )
        for how in join_types
    ]


def drop_documents(docs: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """Remove the rows of ``docs`` whose row key is in ``drop_keys``, preserving all columns."""
    unmatched, candidates = _split_by_candidate_keys(docs, drop_keys)
    return unmatched.union(_anti_join(candidates, drop_keys))


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to the rows that ``groups`` marks as ``kept``, preserving all columns.

    ``groups`` holds the ``ROW_KEY_COLUMNS`` and ``group_size`` of every row. If several kept rows
    have the same ID and text, only the one whose other columns sort first as JSON is retained.
    """
    duplicates = groups.where("group_size > 1")
    unique_docs, candidates = _split_by_candidate_keys(docs, duplicates)
    retained = _anti_join(candidates, duplicates.where("NOT kept"))
    dedup_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy(
        to_json(col("row").dropFields("text"))
    )
    keyed_rows = retained.select(*_row_key_columns(retained), struct("*")).toDF(
        *ROW_KEY_COLUMNS, "row"
    )
    deduplicated = keyed_rows.withColumn(
        "place", row_number().over(dedup_window)
    ).where("place = 1")
    return unique_docs.union(deduplicated.select("row.*"))
