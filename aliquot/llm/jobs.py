"""Jobs that run each operator on a data directory's tables, with reference SQL where possible."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from aliquot.llm.corpus import ascii_lower, read_corpus
from aliquot.llm.decontamination import find_benchmark_matches, summarize_contamination
from aliquot.llm.exact_dedup import find_exact_duplicates
from aliquot.llm.jaccard import find_near_duplicates
from aliquot.llm.language import identify_languages, train_profiles
from aliquot.llm.licenses import scan_licenses, train_license_model
from aliquot.llm.pieces import PieceModel, encode_documents
from aliquot.llm.pseudonyms import pseudonymize
from aliquot.llm.sharding import assign_shards, rendezvous_shard
from aliquot.llm.suffix_tree import score_texts, train_suffix_tree
from aliquot.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from aliquot.operators.evaluation import repartition_small_scan

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SECRET_SETTING = "spark.aliquot.pseudonym.secret"
RECORD_OVERHEAD_BYTES = 16


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out one of five folds."""
    labels = read_corpus(spark, data_dir, "labels").where(~_in_fold(0, 5))
    return train_toxicity(_read_documents(spark, data_dir), labels)


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``path``, or the default model from ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return PieceModel.load(
        spark, path or f"file:{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    docs = _read_documents(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return summarize_contamination(
        docs, find_benchmark_matches(repartition_small_scan(docs), benchmark)
    )


EXACT_COPIES_SQL = """
WITH normalized AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag each group's largest ID as kept."""
    return find_exact_duplicates(
        _read_documents(spark, data_dir),
        normalize=ascii_lower,
        keep_largest_id=True,
        digests={"text_sha256": lambda content: sha2(content, 256)},
    ).drop("text_key")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document and classify them by license family."""
    docs = _read_documents(spark, data_dir)
    return scan_licenses(repartition_small_scan(docs), train_license_model(docs))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document, keyed by ``page_id`` or ``doc_id``.

    Language profiles are trained on the documents' own labels. Documents are treated as pages with
    no markup, using their source as the host.
    """
    docs, pages = (
        repartition_small_scan(read_corpus(spark, data_dir, name))
        for name in ("documents", "pages")
    )
    docs_as_pages = docs.selectExpr(
        "doc_id", "'//' || source AS url", "replace(text, '<', ' ') AS html"
    )
    all_pages = pages.unionByName(docs_as_pages, allowMissingColumns=True)
    keyed_pages = all_pages.withColumn("page_id", struct("page_id", "doc_id"))
    predictions = identify_languages(keyed_pages, train_profiles(docs))
    return predictions.select("page_id.*", *predictions.columns[1:])


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and verify that they decode to its text."""
    model = load_piece_model(spark, model_path)
    return encode_documents(
        repartition_small_scan(_read_documents(spark, data_dir)), model, verify=True
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to equally weighted shards, and report their shard if one more is added."""
    content = coalesce("text", lit("")).cast("binary")
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = rendezvous_shard(col("doc_id"), [1.0] * (shards + 1))
    return assign_shards(records, [1.0] * shards).withColumn(
        "grown_shard", scaled_out_shard
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a suffix tree trained on six of seven folds."""
    docs = repartition_small_scan(_read_documents(spark, data_dir))
    held_out = _in_fold(2, 7)
    tree = train_suffix_tree(docs.where(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        repartition_small_scan(_read_documents(spark, data_dir))
    ).drop("text_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and report its toxic sentences."""
    scored = score_toxicity(
        repartition_small_scan(_read_documents(spark, data_dir)),
        toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def pseudonymous_texts(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Replace PII in each document with format-preserving pseudonyms.

    ``secret`` defaults to the session's ``spark.aliquot.pseudonym.secret``. If neither is set, the
    job warns and falls back to a public secret, which is only suitable for testing.
    """
    if not (secret := secret or spark.conf.get(SECRET_SETTING, None)):
        warnings.warn(f"{SECRET_SETTING} is unset, so anyone can undo these pseudonyms")
    pseudonymized = pseudonymize(
        _read_documents(spark, data_dir), secret or "public trial secret"
    )
    return pseudonymized.withColumn("n_replaced", size("pseudonyms").cast("bigint"))
