"""Joins that are robust to data skew and inaccurate size estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

# The bitmap that prefilters rows before a join has at most 2**20 64-bit words.
BITMAP_ADDRESS_BITS = 20


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed join keys in ``left``.

    Adaptive query execution (AQE) splits a skewed join partition into many tasks, but only if both
    inputs come directly from a shuffle and nothing downstream relies on the join's partitioning. A
    plain join next to an aggregate or window on the same key meets neither condition, and sends the
    hot key to one task. Joining on the keys and their hash gives the join its own partitioning, so
    both conditions always hold. Spark still broadcasts a side that it finds to be small.
    """
    right_keys = [f"_right_{key}" for key in keys]
    key_conditions = [
        col(a).eqNullSafe(col(b)) if match_nulls else col(a) == col(b)
        for a, b in zip(keys, right_keys)
    ]
    hash_condition = xxhash64(*keys) == xxhash64(*right_keys)
    renamed_right = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    return left.join(renamed_right, [hash_condition, *key_conditions], how).drop(
        *right_keys
    )


def bitmap_prefilter(
    df: DataFrame, key: Sequence[Column], lookup_keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key may be in ``lookup_keys``, or all other rows with ``left_anti``.

    Broadcasts a fixed-size bitmap, so ``df`` is not shuffled. There are no false negatives, but
    false positives increase as the bitmap fills up, so an exact join must follow.
    """

    def get_bit_address(columns) -> tuple[Column, Column]:
        hashed = xxhash64(*columns)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(hashed, 64).cast("int")
        )
        return shiftrightunsigned(hashed, 64 - BITMAP_ADDRESS_BITS), bit_mask

    word_index, bit_mask = get_bit_address(lookup_keys.columns)
    bitmap = lookup_keys.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    word_index, bit_mask = get_bit_address(key)
    is_bit_set = (bitmap["word"] == word_index) & (
        bitmap["bits"].bitwiseAND(bit_mask) != 0
    )
    return df.join(broadcast(bitmap), is_bit_set, how)


def never_broadcast(documents: DataFrame) -> DataFrame:
    """Hint a sort-merge join for documents, whose size Spark would estimate from compressed bytes."""
    return documents.hint("merge")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, salt_count_col: str, by: str
) -> DataFrame:
    """Perform an inner join that spreads each key's output across as many tasks as it has salts.

    AQE does not detect skew when a join has few input rows but very many output rows. Instead,
    ``left`` is salted by the hash of the column ``by``, and ``right`` is replicated for each salt.
    Both sides must have the column ``salt_count_col``, with one value per key.
    """
    spark = left.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    salted = left.withColumn("_salt", pmod(xxhash64(by), col(salt_count_col)))
    salt_values = explode(sequence(lit(0), col(salt_count_col).cast("bigint") - 1))
    replicated = right.withColumn("_salt", salt_values).drop(salt_count_col)
    salted, replicated = (
        side.repartition(n_partitions, key, "_salt") for side in (salted, replicated)
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")
