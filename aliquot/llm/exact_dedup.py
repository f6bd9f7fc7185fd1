"""Exact duplicate detection by 128-bit hash with byte-for-byte verification, all on the JVM."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, md5, nullif, struct, unhex

from aliquot.llm.corpus import (
    ROW_KEY_COLUMNS,
    first_row_key,
    select_keyed_texts,
    join_texts,
)
from aliquot.operators.joins import never_broadcast, skew_join
from aliquot.workspace import materialize, scratch

TextFunction = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Collisions are harmless, as hash matches are always verified."""
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction = lambda text: text,
    keep_largest_id: bool = False,
    content_hash: TextFunction = md5_bytes,
    digests: Mapping[str, TextFunction] | None = None,
) -> DataFrame:
    """Group documents whose texts are byte-identical after ``normalize``.

    Returns one row per input row: ``doc_id``, ``text_key``, ``keep_id``, ``group_size``, ``kept``
    and any ``digests`` of the normalized text. Each group keeps its smallest ID, or its largest
    with ``keep_largest_id``.

    Null and empty texts form one group. A null ID is kept only if its group has no non-null ID.
    Identical rows each count towards ``group_size`` and get the same result.

    Only texts that share their hash with another row are shuffled. Each is compared with its
    group's canonical text, using a skew join that spreads large groups across tasks.
    """
    content = normalize(col("text")).cast("binary").alias("content")
    canonical_key = first_row_key(keep_largest_id).alias("keeper")
    group_size = count("*").alias("group_size")
    hash_functions = {"hash": content_hash, **(digests or {})}

    with scratch(docs.sparkSession) as keep_result:
        hashed = materialize(
            select_keyed_texts(docs)
            .select(*ROW_KEY_COLUMNS, content)
            .select(
                *ROW_KEY_COLUMNS,
                *(
                    hash_fn(col("content")).alias(name)
                    for name, hash_fn in hash_functions.items()
                ),
            )
        )
        duplicate_hashes = (
            hashed.groupBy("hash")
            .agg(canonical_key, group_size)
            .where("group_size > 1")
        )
        candidates = (
            skew_join(hashed, duplicate_hashes, ["hash"])
            .select(*ROW_KEY_COLUMNS, "hash", "keeper")
            .distinct()
        )
        texts = join_texts(materialize(candidates), docs).select(
            *ROW_KEY_COLUMNS, "hash", "keeper", content
        )
        verified = materialize(_detect_hash_collisions(materialize(texts)))

        group_keys = ["hash", "other_content"]
        groups = verified.groupBy(*group_keys).agg(canonical_key, group_size)
        assignments = skew_join(
            verified.distinct(), groups, group_keys, match_nulls=True
        )
        joined = skew_join(
            hashed,
            assignments.drop(*group_keys),
            ROW_KEY_COLUMNS,
            "left",
            match_nulls=True,
        )
        retained_key = coalesce("keeper", struct(*ROW_KEY_COLUMNS))
        return keep_result(
            joined.select(
                *ROW_KEY_COLUMNS,
                retained_key["doc_id"].alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                retained_key.eqNullSafe(struct(*ROW_KEY_COLUMNS)).alias("kept"),
                *(digests or {}),
            )
        )


def _detect_hash_collisions(texts: DataFrame) -> DataFrame:
    """Compute ``other_content``: null for a true duplicate, or the content on a hash collision."""
    canonical_rows = texts.where(col("keeper").eqNullSafe(struct(*ROW_KEY_COLUMNS)))
    canonical_texts = canonical_rows.select(
        "hash", col("content").alias("model")
    ).dropDuplicates(["hash"])
    joined = skew_join(
        never_broadcast(texts.drop("keeper")),
        never_broadcast(canonical_texts),
        ["hash"],
    )
    return joined.select(
        *ROW_KEY_COLUMNS, "hash", nullif("content", "model").alias("other_content")
    )
