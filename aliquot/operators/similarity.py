"""An exact self-join of sets on their Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, least, lit, struct, xxhash64

from aliquot.operators.joins import salted_join, skew_join
from aliquot.operators.timeline import Timeline, total
from aliquot.workspace import materialize

# Maximum number of tasks that share the pairs from a frequent item or a set with many owners.
MAX_SALTS = 256
SETS_PER_SALT = 50


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``.

    Takes (``owner``, ``item``) rows. Returns ``owner_a`` < ``owner_b``, the number of ``shared``
    items and the ``similarity``.

    Identical sets are deduplicated before comparison and expanded to their owners in the result.
    Sets are never collected into arrays, so a very large one is split like any other hot key.
    """
    members = materialize(members.distinct())
    owners = materialize(_owners_by_set(members, min_size))
    distinct_sets = owners.where("owner = set_id")
    items = skew_join(members, distinct_sets, ["owner"]).drop("owner")
    self_pairs = distinct_sets.where("salts > 1").selectExpr(
        "set_id", "set_id AS other", "salts", "2 * size AS both_sizes", "size AS shared"
    )
    return _expand_to_owner_pairs(
        _find_similar_pairs(items, threshold).unionByName(self_pairs), owners
    )


def _owners_by_set(members: DataFrame, min_size: int) -> DataFrame:
    """Return each owner with its set's ``size`` and ``set_id`` (the smallest owner of that set).

    Sets are identified by a 128-bit fingerprint that is independent of item order.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "item")) for seed in ("first", "second"))
    owners = (
        members.groupBy("owner")
        .agg(count("*").alias("size"), struct(*hashes).alias("fingerprint"))
        .where(col("size") >= min_size)
    )
    distinct_sets = owners.groupBy("size", "fingerprint").agg(
        F.min("owner").alias("set_id"), least(count("*"), lit(MAX_SALTS)).alias("salts")
    )
    return skew_join(owners, distinct_sets, ["size", "fingerprint"]).drop("fingerprint")


def _meets_ratio(number: Column, ratio: Fraction, whole: Column) -> Column:
    return number * ratio.denominator >= whole * ratio.numerator


def _find_similar_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return similar pairs (``set_id``, ``other``) of distinct sets, with the latter's ``salts``.

    Items are sorted by ascending frequency, and two similar sets must share an item in their
    prefixes (the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). Only prefix items generate candidate pairs, which excludes a set's
    most frequent items.
    """
    frequencies = items.groupBy("item").agg(count("*").alias("frequency"))
    shared_items = skew_join(items, frequencies.where("frequency > 1"), ["item"])
    item_salts = f"least(ceil(frequency / {SETS_PER_SALT}), {MAX_SALTS}) AS item_salts"
    ranked = materialize(
        Timeline.of(shared_items, ["set_id"], ["frequency", "item"])
        .look_ahead(after=total(lit(1)))
        .rows.selectExpr(
            "set_id", "item", "size", "1 + after AS rest", "salts", item_salts
        )
    )

    # From the first shared item on, each set needs enough items left to reach the required overlap.
    min_overlap_ratio = threshold / (1 + threshold)
    size, remaining = col("size"), col("rest")
    smaller_set_prefixes = ranked.where(
        _meets_ratio(remaining, 2 * min_overlap_ratio, size)
    ).drop("salts")
    larger_set_prefixes = ranked.where(_meets_ratio(remaining, threshold, size)).toDF(
        "other", "item", "other_size", "other_rest", "salts", "item_salts"
    )
    combined_size = size + col("other_size")
    candidates = (
        salted_join(
            larger_set_prefixes, smaller_set_prefixes, "item", "item_salts", by="other"
        )
        .where("size < other_size OR (size = other_size AND set_id < other)")
        .where(
            _meets_ratio(
                least(remaining, "other_rest"), min_overlap_ratio, combined_size
            )
        )
        .select("set_id", "other", "salts", combined_size.alias("both_sizes"))
        .distinct()
    )

    candidate_items = skew_join(ranked.select("set_id", "item"), candidates, ["set_id"])
    other_items = ranked.selectExpr("set_id AS other", "item")
    return (
        skew_join(candidate_items, other_items, ["other", "item"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .where(_meets_ratio(col("shared"), min_overlap_ratio, col("both_sizes")))
    )


def _expand_to_owner_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand pairs of sets into pairs of their owners."""
    left_owners = skew_join(owners.select("set_id", "owner"), pairs, ["set_id"])
    right_owners = owners.selectExpr("set_id AS other", "owner AS other_owner", "salts")
    return (
        salted_join(left_owners, right_owners, "other", "salts", by="owner")
        .where("set_id != other OR owner < other_owner")
        .selectExpr(
            "least(owner, other_owner) AS owner_a",
            "greatest(owner, other_owner) AS owner_b",
            "shared",
            "shared / (both_sizes - shared) AS similarity",
        )
    )
