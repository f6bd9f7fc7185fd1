"""Weighted rendezvous hashing of records into shards, entirely on the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    xxhash64,
)

# Rows are numbered in about this many buckets, or one per shard if there are more shards.
NUMBERING_PARTS = 2**15


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key. Shard ``n`` receives keys in proportion to ``weights[n]``.

    Each shard is scored by hashing the key with the shard index, and the highest score wins. Adding
    a shard or raising its weight therefore only moves keys to it, and lowering its weight (to 0 to
    drain it) only moves keys off it. Keys are hashed as strings, and null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    key_hash = xxhash64(key.cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / float(
            2**52
        )
        return struct(
            try_divide(log(uniform), weight).alias("draw"), shard.alias("shard")
        )

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the ``order_by`` columns, giving a deterministic pseudorandom
    order. Rows that tie on those columns, such as duplicates or null IDs, get adjacent slots in
    arbitrary order. All columns are kept, but an existing ``shard`` or ``slot`` is replaced.

    Rows are numbered within a fixed number of hash buckets per shard, and the bucket offsets are
    broadcast. This spreads a shard or a hot ``key`` across tasks, to the extent that its rows have
    distinct ``order_by`` values.
    """
    order_hash = xxhash64(*order_by)
    bucketed_df = df.select(
        struct("*").alias("row"),
        rendezvous_shard(col(key), weights).alias("shard"),
        pmod(order_hash, math.ceil(NUMBERING_PARTS / len(weights))).alias("part"),
        struct(order_hash, *order_by).alias("rank"),
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
    counts_df = bucketed_df.groupBy("shard", "part").count()
    offsets_df = counts_df.select(
        "shard", "part", (running_total - col("count")).alias("offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy("rank")
    )
    numbered_df = bucketed_df.withColumn("place", row_number)
    joined_df = numbered_df.join(broadcast(offsets_df), ["shard", "part"], "left")
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return joined_df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        "shard",
        (col("offset") + col("place") - 1).alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, path: str, slots_per_task: int = 100_000
) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    repartitioned_df = sharded_df.repartition(
        "shard", floor(col("slot") / slots_per_task)
    )
    repartitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
