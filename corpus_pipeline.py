"""Convert raw documents to training tokens with four filter stages followed by tokenization.

Each stage takes a session, the remaining documents, and the data folder containing the labels and
the benchmark. Filters return the retained rows unchanged, preserving all columns regardless of
name. Null text is treated as empty, a null or duplicate ID never causes one text's filter result to
be applied to another, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aliquot.llm.corpus import (
    ROW_KEY_COLUMNS,
    ascii_lower,
    drop_documents,
    keep_one_per_group,
    read_corpus,
)
from aliquot.llm.decontamination import find_benchmark_matches
from aliquot.llm.exact_dedup import find_exact_duplicates
from aliquot.llm.jaccard import find_near_duplicates
from aliquot.llm.jobs import load_piece_model, toxicity_model
from aliquot.llm.pieces import encode_documents
from aliquot.llm.toxicity import drop_toxic
from aliquot.operators.evaluation import repartition_small_scan
from aliquot.workspace import materialize, scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the data folder's labels."""
    return drop_toxic(repartition_small_scan(docs), toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the smallest ID per group."""
    return keep_one_per_group(docs, find_exact_duplicates(docs, normalize=ascii_lower))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest ID per cluster.

    Documents are clustered by Jaccard similarity of five-word shingles, with a threshold of 0.8.
    """
    return keep_one_per_group(docs, find_near_duplicates(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the data folder's benchmark."""
    matches = find_benchmark_matches(docs, read_corpus(spark, sf_dir, "benchmark"))
    return drop_documents(docs, matches.select(*ROW_KEY_COLUMNS).distinct())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece, returning ``doc_id``, ``ids`` and ``n_pieces``."""
    return encode_documents(docs, load_piece_model(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on a data folder's documents, materializing the output of each stage."""
    *filters, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir, "documents")
    with scratch(spark) as persist_result:
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
