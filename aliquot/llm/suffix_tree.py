"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A node is a context of preceding words, and its parent is that context without its oldest word. Each
node has a next-token distribution, smoothed towards its parent's:

    P(token | root) = (count + 1) / (N + V + 1)
    P(token | node) = (max(count - 1, 0) + 2 * n_types * P(token | parent)) / (total + n_types)

where ``total`` tokens, ``n_types`` of them distinct, have followed the context. A context is a
candidate if it is frequent, and is retained if its distribution diverges from its parent's. Each
token is scored by its state: the longest retained context that is a suffix of the preceding text.

Contexts and distributions both grow with the corpus, so they are stored in an n-gram table. The
table holds the log ratio between each node and its parent, so a state's log probability is a sum
along its path, and scoring a text is a join and a sum. Counting and joining process several n-grams
per word, so they shuffle packed records, with the bucket count scaled to the corpus.

Tokens and n-grams are 64-bit hashes. With a hundred million distinct values, the probability of any
hash collision is 1 in 3,700.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from aliquot.llm.arrays import Words, mix64, offsets_to_parent_indices, iter_slices
from aliquot.llm.buckets import (
    PACKED_SCHEMA,
    Bucket,
    RecordType,
    bucket_count,
    map_buckets,
)
from aliquot.llm.corpus import ROW_KEY_COLUMNS, select_keyed_texts, sanitize_text
from aliquot.session import small_arrow_batches
from aliquot.workspace import materialize, scratch

# End-of-text token. It also serves as the context for a text's first word.
END = 0x6A09E667F3BCC908

# The bitmap that prefilters keys before a shuffle has 2**21 64-bit words.
SCREEN_ADDRESS_BITS = 21

# Suffixes this frequent are broadcast, so the n-grams ending in them can be spread across buckets.
HOT_COUNT = 2**17

# Texts are scored in a few sequential shards, so only one shard's shuffle is on disk at a time.
MAX_SHARES = 3
MIN_SHARE_BYTES = 2**25

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# An n-gram's ``node`` omits its last token, and its ``suffix`` omits its first.
TOKEN_RECORD = RecordType(0, key=np.int64)
SUFFIX_RECORD = RecordType(0, key=np.int64, p=float, is_context=bool)
CONTINUATION_RECORD = RecordType(1, node=np.int64, suffix=np.int64, count=np.int32)
CONTEXT_RECORD = RecordType(0, key=np.int64, count=np.int64)
REPEATED_RECORD = RecordType(
    1, node=np.int64, count=np.int64, goes_on=bool, parent_p=float, key=np.int64
)
ENTRY_RECORD = RecordType(0, key=np.int64, weight=float, backoff=float, at_root=bool)
LOOKUP_RECORD = RecordType(1, key=np.int64, row=np.int64)
SUM_RECORD = RecordType(
    2, row=np.int64, n_tokens=np.int64, n_known=np.int64, base_score=float, score=float
)

LEVEL_SCHEMA = "key bigint, count bigint, is_context boolean, p double, weight double, backoff double"
SCORE_SCHEMA = (
    "row bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def _sequence_keys(nodes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute the hash keys of multi-token n-grams. A single token is its own key."""
    return mix64(nodes).view(np.int64) + suffixes


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens after one leading ``END``, and per-text offsets that exclude it."""
    words = Words.between_spaces(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds, END)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in iter_slices(batch["text"]))


class _BitmapFilter:
    """A broadcast Bloom filter over a table's ``key`` column, with no false negatives.

    False positives increase as the bitmap fills up, so an exact join must follow.
    """

    def __init__(self, df: DataFrame):
        self._shift = 64 - SCREEN_ADDRESS_BITS
        bits = expr(
            "bit_or(shiftleft(1L, int(key & 63)) | shiftleft(1L, int((key >> 6) & 63)))"
        )
        nonzero_words = (
            df.groupBy(shiftrightunsigned("key", self._shift)).agg(bits).toArrow()
        )
        words = np.zeros(2**SCREEN_ADDRESS_BITS, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        self.words = df.sparkSession.sparkContext.broadcast(words)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be in the table."""
        words = self.words.value[
            (keys.view(np.uint64) >> np.uint64(self._shift)).view(np.int64)
        ]
        return ((words >> (keys & 63)) & (words >> ((keys >> 6) & 63)) & 1).astype(bool)


class _RecordIndex:
    """An index of records by ``key``. On a hash collision, the first record is kept."""

    def __init__(self, records: np.ndarray):
        self.records = records
        self.keys = pd.Index(records["key"].copy())
        if not self.keys.is_unique:
            self.records, self.keys = (
                records[~self.keys.duplicated()],
                self.keys.unique(),
            )

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in ``records``, or -1 if it is missing."""
        return self.keys.get_indexer(np.ascontiguousarray(keys))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that were found, and the matching records."""
        positions = self.places(keys)
        found = positions >= 0
        return found, self.records.take(positions.compress(found))


@dataclass(frozen=True)
class SuffixTree:
    """A trained model whose longest contexts have ``depth`` words.

    ``entries`` has one row per n-gram ``key``, with its ``count`` and an ``at_root`` flag. Where
    ``is_context`` is true, ``backoff`` is the node's log10 ratio to its parent for tokens without
    an entry, or 0 if the node was pruned. ``weight`` is what the n-gram's last token adds to the
    backoff of its context. The root's backoff is ``unseen``.
    """

    entries: DataFrame
    depth: int
    unseen: float
    n_tokens: int


@contextmanager
def _low_footprint_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files after each step."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with small_arrow_batches(spark):
            yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of each distinct token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            TOKEN_RECORD.of(_tokenize(batch["text"])[0][1:])
            for batch in _slice_batches(batches)
        )
        for tokens in TOKEN_RECORD.gathered(chunks):
            yield pa.record_batch(
                [*np.unique(tokens["key"], return_counts=True)], ["key", "count"]
            )

    partial_counts = texts.mapInArrow(count_partition, "key bigint, count bigint")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_sequences(
    continuations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a representative continuation record, key and total count per distinct n-gram."""
    group_ids, keys = pd.factorize(
        _sequence_keys(continuations["node"], continuations["suffix"])
    )
    record_indices = np.empty(len(keys), np.int64)
    record_indices[group_ids] = np.arange(len(group_ids))
    return (
        continuations.take(record_indices),
        keys,
        np.bincount(group_ids, continuations["count"]),
    )


def _count_repeated_continuations(
    texts: DataFrame, above: DataFrame, depth: int, n_buckets: int, node_buckets: int
) -> tuple[DataFrame, list[Broadcast]]:
    """Return packed ``REPEATED_RECORD`` data for contexts at ``depth``, and the broadcasts it uses.

    N-grams are bucketed by suffix and joined to the suffix's probability from the parent level,
    ``above``. Hot suffixes are broadcast instead, and their n-grams are bucketed by key.
    """
    context_filter = _BitmapFilter(above.where("is_context"))
    is_hot = col("count") >= HOT_COUNT
    hot_suffixes = SUFFIX_RECORD.broadcast(above.where(is_hot))

    def extract_continuations(batch: pa.RecordBatch) -> np.ndarray:
        keys, _ = _tokenize(batch["text"])
        for _ in range(depth - 1):
            keys = _sequence_keys(keys[:-1], keys[1:])
        positions = np.flatnonzero(context_filter(keys[:-1]))
        return CONTINUATION_RECORD.of(keys[positions], keys[positions + 1], 1)

    def combine_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = _RecordIndex(hot_suffixes.value)
        for continuations in CONTINUATION_RECORD.gathered(
            map(extract_continuations, _slice_batches(batches))
        ):
            continuations, keys, counts = _count_sequences(continuations)
            continuations["count"], suffixes = counts, continuations["suffix"]
            bucket_keys = np.where(hot_index.places(suffixes) >= 0, keys, suffixes)
            yield CONTINUATION_RECORD.pack(continuations, n_buckets, bucket_keys)

    def count_bucket(bucket: Bucket) -> Iterator[pa.RecordBatch]:
        suffix_index = _RecordIndex(
            SUFFIX_RECORD.concat([hot_suffixes.value, bucket.whole(SUFFIX_RECORD)])
        )
        continuations, keys, counts = _count_sequences(
            bucket.whole(CONTINUATION_RECORD)
        )
        repeated = np.flatnonzero(counts > 1)
        found, suffixes = suffix_index.find(continuations["suffix"][repeated])
        repeated = repeated[found]
        is_extendable = suffixes["is_context"] & (suffixes["key"] != END)
        columns = (
            continuations["node"][repeated],
            counts[repeated],
            is_extendable,
            suffixes["p"],
            keys[repeated],
        )
        yield REPEATED_RECORD.pack(REPEATED_RECORD.of(*columns), node_buckets)

    packed = texts.mapInArrow(combine_and_pack, PACKED_SCHEMA).union(
        SUFFIX_RECORD.pack_rows(above.where(~is_hot), n_buckets)
    )
    return map_buckets(packed, n_buckets, count_bucket), [
        context_filter.words,
        hot_suffixes,
    ]


def _judge(
    bucket: Bucket, min_count: int, min_divergence: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``LEVEL_SCHEMA`` rows for each repeated n-gram, then each retained node's ``backoff``.

    A node is retained if its Kullback-Leibler divergence from its parent reaches
    ``min_divergence``. The estimate is leave-one-out. Otherwise a context would appear to diverge
    merely because most words are too rare to have followed it.
    """
    contexts = _RecordIndex(bucket.whole(CONTEXT_RECORD))
    repeated = bucket.whole(REPEATED_RECORD)
    nodes = contexts.places(repeated["node"])
    repeated = repeated.compress(nodes >= 0)
    nodes = nodes[nodes >= 0]
    total = contexts.records["count"]
    count = repeated["count"]
    parent_p = repeated["parent_p"]
    sum_by_node = partial(np.bincount, nodes, minlength=len(total))

    # Most continuations occur once. Count them by subtracting repeated ones from the node's total.
    n_singletons = total - sum_by_node(count)
    n_types = n_singletons + sum_by_node()
    backoff = 2 * n_types / (total + n_types)
    pseudocount = 2 * n_types[nodes] * parent_p
    denominator = (total + n_types)[nodes]
    gain = sum_by_node(
        count * np.log((count - 2 + pseudocount) / (denominator - 1) / parent_p)
    )
    retained = (gain + n_singletons * np.log(backoff)) / total >= min_divergence

    p = (count - 1 + pseudocount) / denominator
    ngrams = {
        "key": repeated["key"].copy(),
        "count": count.copy(),
        "is_context": (count >= min_count) & repeated["goes_on"],
        "p": np.where(retained[nodes], p, parent_p),
        "weight": np.where(retained[nodes], np.log10(p / backoff[nodes] / parent_p), 0),
    }
    backoffs = {
        "key": contexts.records["key"][retained],
        "backoff": np.log10(backoff[retained]),
    }
    tables = [pa.table(ngrams), pa.table(backoffs)]
    yield from pa.concat_tables(tables, promote_options="default").to_batches(2**16)


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 20,
    min_divergence: float = 0.01,
) -> SuffixTree:
    """Train on every row of ``docs``, including duplicates, with one pass per depth.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. Every
    context that occurs at least ``min_count`` times is a candidate, regardless of corpus size.
    ``min_divergence`` is in nats.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text().alias("text"))
    evaluate_contexts = partial(
        _judge, min_count=min_count, min_divergence=min_divergence
    )
    with scratch(spark) as persist, _low_footprint_config(spark):
        counts = materialize(_count_tokens(texts))
        n_tokens, vocab_size = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        denominator = n_tokens + vocab_size + 1
        ngrams = level = counts.selectExpr(
            "key",
            "count",
            f"count >= {min_count} AS is_context",
            f"(count + 1) / {denominator} AS p",
            "log10(count + 1) AS weight",
            "true AS at_root",
        )
        depth, backoffs = 0, level.selectExpr("key", "0D AS backoff").limit(0)

        while depth < max_depth:
            level_stats = level.selectExpr(
                "sum(count) FILTER (WHERE is_context)", "count(*)"
            )
            n_continuations, n_parent_rows = level_stats.first()
            if not n_continuations:
                break
            depth, n_buckets = depth + 1, bucket_count(
                spark, n_continuations + n_parent_rows
            )
            # There is at most one repeated n-gram per two continuations, and far fewer in prose.
            node_buckets = bucket_count(spark, n_continuations // 4)
            repeated, broadcasts = _count_repeated_continuations(
                texts, level, depth, n_buckets, node_buckets
            )
            packed = repeated.union(
                CONTEXT_RECORD.pack_rows(level.where("is_context"), node_buckets)
            )
            evaluated = materialize(
                map_buckets(packed, node_buckets, evaluate_contexts, LEVEL_SCHEMA)
            )
            for broadcast in broadcasts:
                broadcast.destroy()
            level = evaluated.where("count > 0").selectExpr(
                "* EXCEPT (backoff)", "false AS at_root"
            )
            ngrams = ngrams.union(level)
            backoffs = backoffs.union(
                evaluated.where("backoff != 0").select("key", "backoff")
            )

        contexts = ngrams.where("is_context").join(backoffs, "key", "left")
        non_contexts = ngrams.where("NOT is_context AND weight != 0")
        entries = contexts.unionByName(non_contexts, allowMissingColumns=True)
        columns = (
            "key",
            "count",
            "at_root",
            "is_context",
            "weight",
            "nvl(backoff, 0) AS backoff",
        )
        return SuffixTree(
            persist(entries.selectExpr(*columns)),
            depth,
            -math.log10(denominator),
            n_tokens,
        )


def _add_entries(
    sums: np.ndarray, text_indices: np.ndarray, entries: np.ndarray
) -> None:
    """Accumulate each entry into its text's ``SUM_RECORD``, in place."""
    at_root = np.flatnonzero(entries["at_root"])
    weights = entries["weight"]
    sums["n_known"] += np.bincount(text_indices[at_root], minlength=len(sums))
    sums["base_score"] += np.bincount(
        text_indices[at_root], weights[at_root], len(sums)
    )
    sums["score"] += np.bincount(text_indices, weights + entries["backoff"], len(sums))


def _make_common_entry_lookup(tree: SuffixTree, common_share: float, n_buckets: int):
    """Build a ``mapInArrow`` function that scores common entries and emits lookups for the rest."""
    common_entries = ENTRY_RECORD.broadcast(
        tree.entries.where(col("count") >= common_share * tree.n_tokens)
    )
    retained_filter = _BitmapFilter(tree.entries.where("backoff != 0"))
    depth = tree.depth
    unseen = tree.unseen

    def iter_ngrams(
        keys: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield keys[1:], text_indices
        retained = retained_filter(keys)
        for shift in range(depth):
            # An n-gram has a weight only if its node was retained, and a backoff only if the
            # n-gram itself was.
            keys = _sequence_keys(keys[:-1], keys[1:])
            node_retained = retained[:-1]
            retained = retained_filter(keys) if shift + 1 < depth else False
            positions = np.flatnonzero(node_retained | retained)
            yield keys[positions], text_indices[positions + shift]

    def look_up_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_index = _RecordIndex(common_entries.value)
        pending_sums = []

        def iter_misses() -> Iterator[np.ndarray]:
            for batch in _slice_batches(batches):
                (tokens, offsets), row_ids = (
                    _tokenize(batch["text"]),
                    batch["row"].to_numpy(),
                )
                n_tokens = np.diff(offsets)
                sums = SUM_RECORD.of(
                    row_ids, n_tokens, 0, n_tokens * unseen, n_tokens * unseen
                )
                for keys, text_indices in iter_ngrams(
                    tokens, offsets_to_parent_indices(offsets)
                ):
                    found, entries = common_index.find(keys)
                    _add_entries(sums, text_indices.compress(found), entries)
                    misses = np.flatnonzero(~found)
                    yield LOOKUP_RECORD.of(keys[misses], row_ids[text_indices[misses]])
                pending_sums.append(sums)

        for lookups in LOOKUP_RECORD.gathered(iter_misses()):
            yield LOOKUP_RECORD.pack(lookups, n_buckets)
            yield SUM_RECORD.pack(SUM_RECORD.concat(pending_sums), n_buckets)
            pending_sums.clear()
        yield SUM_RECORD.pack(SUM_RECORD.concat(pending_sums), n_buckets)

    return look_up_entries


def _resolve_lookups(bucket: Bucket, row_buckets: int) -> Iterator[pa.RecordBatch]:
    """Resolve a bucket's lookups into packed partial sums, and forward its existing sums."""
    entry_index = _RecordIndex(bucket.whole(ENTRY_RECORD))
    for lookups in bucket.stream(LOOKUP_RECORD):
        found, entries = entry_index.find(lookups["key"])
        text_indices, row_ids = pd.factorize(lookups["row"].compress(found))
        sums = SUM_RECORD.of(row_ids, 0, 0, 0, 0)
        _add_entries(sums, text_indices, entries)
        yield SUM_RECORD.pack(sums, row_buckets)
    for sums in bucket.stream(SUM_RECORD):
        yield SUM_RECORD.pack(sums, row_buckets)


def _add_up(bucket: Bucket) -> Iterator[pa.RecordBatch]:
    """Aggregate partial sums by row ID into ``SCORE_SCHEMA`` rows."""
    sums = bucket.whole(SUM_RECORD)
    text_indices, row_ids = pd.factorize(sums["row"].copy())
    totals = {
        name: np.bincount(text_indices, sums[name]).astype(sums.dtype[name])
        for name in sums.dtype.names[1:]
    }
    yield pa.record_batch({"row": row_ids, **totals})


def score_texts(
    docs: DataFrame, tree: SuffixTree, common_share: float = 5e-7
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

    The scores are the text's log10 probability under the root alone and under the full tree. A
    token is known if it occurred in training. An empty text has only its end token. Null and
    duplicate IDs are scored like any other, and a model trained on no data returns 0.

    Entries whose count is at least ``common_share`` of the training tokens are broadcast, which is
    at most ``1 / common_share`` entries per depth. The rest are shuffle-joined and have no hot keys.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs).withColumn("row", xxhash64(*ROW_KEY_COLUMNS))
    with scratch(spark) as persist, _low_footprint_config(spark):
        row_metadata = persist(
            texts.select(*ROW_KEY_COLUMNS, "row", octet_length("text").alias("size"))
        )
        n_texts, n_bytes = row_metadata.selectExpr(
            "count(*)", "coalesce(sum(size), 0)"
        ).first()
        n_shards = min(max(n_bytes // MIN_SHARE_BYTES, 1), MAX_SHARES)
        n_buckets = bucket_count(spark, 2 * tree.entries.count())
        # A text gets a partial sum from each bucket that matches one of its n-grams.
        n_sums = n_texts + min(n_texts * n_buckets, n_bytes // 4)
        row_buckets = bucket_count(spark, n_sums // n_shards)
        look_up_entries = _make_common_entry_lookup(tree, common_share, n_buckets)
        entries = ENTRY_RECORD.pack_rows(tree.entries, n_buckets)
        if n_shards > 1:
            entries = materialize(entries)

        def score_shard(shard: int) -> DataFrame:
            shard_texts = texts.where(pmod("row", n_shards) == shard).select(
                "row", "text"
            )
            packed = shard_texts.mapInArrow(look_up_entries, PACKED_SCHEMA).union(
                entries
            )
            sums = map_buckets(
                packed, n_buckets, partial(_resolve_lookups, row_buckets=row_buckets)
            )
            return persist(map_buckets(sums, row_buckets, _add_up, SCORE_SCHEMA))

        totals = reduce(DataFrame.union, map(score_shard, range(n_shards)))

    # Rows with the same ID and text accumulate into the same totals, so divide by their count.
    scores = (
        row_metadata.join(totals, "row")
        .groupBy(*ROW_KEY_COLUMNS, *totals.columns)
        .count()
    )
    return scores.withColumn("copy", expr("explode(sequence(1, count))")).selectExpr(
        "doc_id",
        *(f"{name} DIV count AS {name}" for name in ("n_tokens", "n_known")),
        *(f"{name} / count AS {name}" for name in ("base_score", "score")),
    )
