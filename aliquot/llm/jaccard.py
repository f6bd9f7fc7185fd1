"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A corpus does not fit in one tree, so shingle sets are first assigned to blocks such that any two
similar sets share a block. Each block is split into tiles of bounded size, and tasks search tile
pairs with a ``CountTree``, which prunes by overlap bounds and verifies the remaining candidates.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
width yields one shingle, and a text with no words yields an empty set, which matches nothing.
Shingles are compared as 64-bit hashes, and identical sets are detected by a 128-bit digest.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from aliquot.llm.arrays import (
    GOLDEN_RATIO,
    Words,
    sizes_to_offsets,
    distinct,
    mix64,
    sliced_udf,
    iter_slices,
    build_struct_array,
)
from aliquot.llm.corpus import (
    ROW_KEY_COLUMNS,
    first_row_key,
    select_keyed_texts,
    join_texts,
)
from aliquot.llm.count_tree import CountTree
from aliquot.operators.graph import connected_components
from aliquot.operators.joins import never_broadcast, bitmap_prefilter, skew_join
from aliquot.workspace import materialize, scratch

SUMMARY_SCHEMA = (
    "struct<digest: binary, n_shingles: bigint, window: array<bigint>, spare: bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching ``words``-word shingle sets at a Jaccard similarity >= ``percent``.

    The other settings only affect performance. Count vectors have ``groups`` dimensions, and a tile
    holds about ``tile_shingles`` shingles, with each set counting as at least ``lightest_set``.
    """

    words: int = 5
    percent: int = 80
    groups: int = 256
    tile_shingles: int = 500_000
    lightest_set: int = 500

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100"
            )

    def least_overlap(self, size):
        """Return the minimum overlap with any similar set, also a lower bound on its size."""
        return -(-size * self.percent // 100)


def _prefix_slack(size):
    """Return how far a prefix extends past the allowed mismatches, given the minimum overlap."""
    return np.minimum(size, 24 + size // 10)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.between_spaces(texts)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    shingles = mix64(rolling_hashes).view(np.int64)
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return [
        distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, whole: bool = False
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``digest``, ``n_shingles``, ``window`` and ``spare``.

    ``window`` is the full set if ``whole`` is true. Otherwise it is a prefix of the sorted hashes,
    as long as the number of elements a similar set may be missing, plus some slack. The windows of
    two similar sets share more than ``spare`` elements.
    """

    def summarize(texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, similarity.words)
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlaps = similarity.least_overlap(sizes)
        prefix_lengths = (
            sizes if whole else sizes - min_overlaps + _prefix_slack(min_overlaps)
        )
        min_prefix_overlaps = (
            min_overlaps
            if whole
            else _prefix_slack(similarity.least_overlap(min_overlaps))
        )
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        )
        return build_struct_array(
            digest=pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
            ),
            n_shingles=sizes,
            window=pa.ListArray.from_arrays(
                pa.array(sizes_to_offsets(prefix_lengths), pa.int32()), prefixes
            ),
            spare=min_prefix_overlaps - 1,
        )

    summary = sliced_udf(lambda: summarize, SUMMARY_SCHEMA)("text").alias("summary")
    passthrough_columns = texts.drop("text").columns
    return texts.select(*passthrough_columns, summary).select(
        *passthrough_columns, "summary.*"
    )


def _assign_blocking_keys(summaries: DataFrame, key: str) -> DataFrame:
    """Compute blocking keys (``routes``) for each candidate set. Similar sets share at least one.

    Similar sets share more than ``spare`` window elements. The rarest shared element cannot be
    among the ``spare`` most frequent in either window, so those are excluded from the keys. This
    prevents boilerplate from putting unrelated documents in the same block.
    """
    shingle = explode("window").alias("shingle")
    shared_shingles = materialize(
        summaries.select(shingle).groupBy("shingle").count().where("count > 1")
    )
    postings = summaries.select(key, "n_shingles", "spare", shingle)
    prefiltered = bitmap_prefilter(
        postings, [postings["shingle"]], shared_shingles.select("shingle")
    )
    rarest_first = array_sort(collect_set(struct("count", "shingle")))["shingle"]
    return (
        skew_join(prefiltered, shared_shingles, ["shingle"])
        .groupBy(key, "n_shingles", "spare")
        .agg(rarest_first.alias("shared"))
        .where("size(shared) > spare")
        .selectExpr(
            key, "n_shingles", "slice(shared, 1, size(shared) - spare) AS routes"
        )
    )


def _build_nodes(summaries: DataFrame) -> DataFrame:
    """Assign a node ID and a representative row to each distinct set that has blocking keys."""
    keyed_sets = _assign_blocking_keys(summaries, "digest")
    representatives = summaries.groupBy("digest").agg(first_row_key().alias("example"))
    node_id = monotonically_increasing_id().alias("node")
    return materialize(
        keyed_sets.join(representatives, "digest").select(
            node_id, *keyed_sets.columns, "example.*"
        )
    )


def _assign_blocks(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each ``node`` to the block (``hub``) of each of its keys, and count ``tiles``.

    A key's block ID is the smallest node ID with that key. Near-duplicates share most of their
    keys, so they are replicated to a few blocks rather than once per key.
    """
    node_keys = nodes.select("node", "n_shingles", explode("routes").alias("route"))
    key_blocks = node_keys.groupBy("route").agg(
        F.min("node").alias("hub"), F.count("*").alias("count")
    )
    assignments = skew_join(node_keys, key_blocks.where("count > 1"), ["route"])
    members = materialize(assignments.select("hub", "node", "n_shingles").distinct())
    tile_counts = members.groupBy("hub").agg(_tile_count(similarity).alias("tiles"))
    return materialize(skew_join(members, tile_counts, ["hub"]))


def _split_skewed_blocks(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Reassign members of oversized blocks using the rarest shingles of their full sets.

    This costs more than prefix blocking, but separates documents dominated by a long template.
    """
    skewed_members = members.where("tiles > 2")
    if skewed_members.isEmpty():
        return members
    skewed_texts = texts.join(skewed_members, "node", "left_semi")
    full_summaries = materialize(
        _summarize_shingle_sets(skewed_texts, similarity, whole=True)
    )
    reassigned = _assign_blocks(
        materialize(_assign_blocking_keys(full_summaries, "node")), similarity
    )
    return members.where("tiles <= 2").union(
        reassigned.withColumn("hub", bitwise_not("hub"))
    )


def _tile_count(
    similarity: SimilarityConfig, condition: Column | bool = True
) -> Column:
    """Build an aggregate for the number of tiles needed by members matching ``condition``."""
    weight = greatest("n_shingles", lit(similarity.lightest_set))
    tile_fraction = least(weight / similarity.tile_shingles, lit(1))
    return ceil(F.sum(when(lit(condition), tile_fraction).otherwise(0)))


def _tile_id(count: str) -> Column:
    return pmod(xxhash64("hub", "node"), col(count))


def _pair_consecutive_tiles(members: DataFrame) -> DataFrame:
    """Group each tile with the next one. This covers all pairs in blocks of up to two ``tiles``."""
    tile = _tile_id("tiles")
    pair_ids = sequence(greatest(tile - 1, lit(0)), tile)
    assignments = members.withColumn("left", explode(pair_ids)).where(
        "left = 0 OR left < tiles - 1"
    )
    return assignments.selectExpr(
        "hub", "left", "left AS right", "node", "node AS label", "left AS tile"
    )


def _all_tile_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each tile of ``loose`` members with every tile in its block, skipping other pairs."""
    tile_counts = members.groupBy("hub").agg(
        _tile_count(similarity, col("loose")).alias("n_loose"),
        _tile_count(similarity, ~col("loose")).alias("n_settled"),
    )
    tile = when(col("loose"), _tile_id("n_loose")).otherwise(
        col("n_loose") + _tile_id("n_settled")
    )
    other_tiles = expr("sequence(0, n_loose + if(loose, n_settled, 0) - 1)")
    assignments = skew_join(
        members, tile_counts.where("n_loose > 0"), ["hub"]
    ).withColumn("tile", tile)
    return assignments.withColumn("other", explode(other_tiles)).selectExpr(
        "hub",
        "least(tile, other) AS left",
        "greatest(tile, other) AS right",
        "node",
        "label",
        "tile",
    )


def _search(
    placed: DataFrame, texts: DataFrame, similarity: SimilarityConfig, spanning: bool
):
    """Index each pair's right tile, probe it with the left tile, and return similarity edges."""

    def search_tile_pair(tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.sort_by([("tile", "ascending"), ("node", "ascending")])
        nodes, labels, tiles = (
            tile_pair[name].to_numpy() for name in ("node", "label", "tile")
        )
        left = tile_pair["left"][0].as_py()
        right = tile_pair["right"][0].as_py()
        queries = np.flatnonzero(tiles == left)
        indexed = np.flatnonzero(tiles == right)
        pairs = []
        if len(queries) and len(indexed):
            text_array = tile_pair["text"].combine_chunks()
            set_chunks = (
                shingle_sets(text_array[chunk], similarity.words)
                for chunk in iter_slices(text_array)
            )
            tree = CountTree(sum(set_chunks, []), similarity.percent, similarity.groups)
            pairs = list(tree.search(queries, indexed, labels, spanning))
        return pa.table(
            list(nodes[np.array(pairs, np.int64).reshape(-1, 2).T]), ["node", "other"]
        )

    with_texts = skew_join(placed, never_broadcast(texts), ["node"])
    tile_pairs = with_texts.groupBy("hub", "left", "right")
    return tile_pairs.applyInArrow(search_tile_pair, "node bigint, other bigint")


def _prepare_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Return per-row summaries, candidate nodes, block memberships and the members' texts."""
    summaries = materialize(
        _summarize_shingle_sets(select_keyed_texts(docs), similarity)
    )
    nodes = _build_nodes(summaries)
    members = _assign_blocks(nodes, similarity)
    candidate_keys = nodes.select("node", *ROW_KEY_COLUMNS).join(
        members.select("node").distinct(), "node"
    )
    texts = materialize(
        join_texts(candidate_keys, docs).select("node", "text").dropDuplicates(["node"])
    )
    return (
        summaries.drop("window"),
        nodes,
        _split_skewed_blocks(members, texts, similarity),
        texts,
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(df, components, ["node"], "left")
    return joined.withColumn("label", coalesce("component", "node")).drop("component")


def _find_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find connected components in two passes, without comparing all pairs of near-duplicates.

    The first pass compares consecutive tiles, which connects a near-duplicate cluster of any size.
    The second compares the remaining tile pairs, except within each block's largest component.
    """
    components = connected_components(
        _search(_pair_consecutive_tiles(members), texts, similarity, True)
    )

    unresolved = materialize(
        _with_component_labels(members.where("tiles > 2"), components)
    )
    if unresolved.isEmpty():
        return components
    component_sizes = unresolved.groupBy("hub", "label").count()
    largest = component_sizes.groupBy("hub").agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    flagged = skew_join(unresolved, largest, ["hub"]).withColumn(
        "loose", expr("label != largest")
    )
    extra_edges = _search(
        _all_tile_pairs(materialize(flagged), similarity), texts, similarity, True
    )
    return connected_components(components.union(extra_edges))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of the similarity graph.

    Returns one row per input row: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` (the
    group's smallest ID), ``group_size``, and ``kept``, which flags the row with that ID.

    A text with no words forms its own group. ``component_id`` is null only if every ID in the group
    is null. Duplicate rows each count towards ``group_size`` and get the same result.
    """
    with scratch(docs.sparkSession) as retain:
        summaries, nodes, members, texts = _prepare_candidates(docs, similarity)
        components = _find_components(members, texts, similarity)
        labels = _with_component_labels(
            nodes.select("digest", "node"), components
        ).drop("node")
        empty_text_key = when(
            col("n_shingles") == 0, to_json(struct(*ROW_KEY_COLUMNS)).cast("binary")
        )
        group_key = coalesce(
            empty_text_key, col("label").cast("string").cast("binary"), "digest"
        )
        joined = skew_join(summaries, labels, ["digest"], "left")
        grouped = materialize(
            joined.select(*ROW_KEY_COLUMNS, "n_shingles", group_key.alias("group"))
        )
        group_size = F.count("*").alias("size")
        group_stats = grouped.groupBy("group").agg(
            first_row_key().alias("first"), group_size
        )
        return retain(
            skew_join(grouped, group_stats, ["group"]).select(
                *ROW_KEY_COLUMNS,
                "n_shingles",
                col("first.doc_id").alias("component_id"),
                col("size").alias("group_size"),
                col("first").eqNullSafe(struct(*ROW_KEY_COLUMNS)).alias("kept"),
            )
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each row to its set.

    Returns the unique pairs (``digest``, ``other_digest``), and one row per input row with its
    ``doc_id``, ``n_shingles`` and ``digest``. Identical sets share a digest and are not paired.
    Unlike ``find_near_duplicates``, the output is quadratic in the size of a near-duplicate group.
    """
    with scratch(docs.sparkSession) as retain:
        summaries, nodes, members, texts = _prepare_candidates(docs, similarity)
        all_members = members.selectExpr("*", "node AS label", "true AS loose")
        edges = _search(
            _all_tile_pairs(all_members, similarity), texts, similarity, spanning=False
        )
        for endpoint in edges.columns:
            edges = skew_join(
                edges,
                nodes.select("node", "digest").toDF(endpoint, f"{endpoint}_set"),
                [endpoint],
            )
        ordered_digests = least("node_set", "other_set"), greatest(
            "node_set", "other_set"
        )
        pairs = edges.select(*ordered_digests).toDF("digest", "other_digest").distinct()
        return retain(pairs), retain(summaries.select("doc_id", "n_shingles", "digest"))
