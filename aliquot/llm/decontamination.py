"""Detect benchmark passages in documents using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q * (k + 1)`` q-grams with the text, all on ``k + 1`` adjacent diagonals. Counting
shared q-grams in overlapping bands of diagonals therefore has no false negatives, and only bands
that reach the threshold are aligned (Rasmussen, Stoye and Myers, 2006).

The same bound applies to excerpts. When a passage has no full match, an excerpt-length window
slides along each band and is aligned at every position where it contains enough shared q-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from aliquot.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    expand_runs,
    keep_low_bytes,
    uint64_windows,
    sliced_udf,
    iter_slices,
)
from aliquot.llm.corpus import ROW_KEY_COLUMNS, select_keyed_texts, sanitize_text
from aliquot.operators.evaluation import with_column_once
from aliquot.operators.joins import skew_join
from aliquot.workspace import materialize

MATCH_SCHEMA = (
    "doc_id bigint, text_key bigint, item_id bigint, passage int, "
    "start bigint, end bigint, edits bigint"
)
MAX_QGRAM_LENGTH = 8
HIT_BATCH_SIZE = 2**20
BAND_BATCH_SIZE = 2**12


class _TextNormalizer:
    """Lowercases texts and collapses each run of non-alphanumeric characters to one space."""

    def __init__(self):
        self._table = np.zeros(0, np.uint32)

    def __call__(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalized code points, each text's bounds in them, and their source positions.

        The texts are concatenated, each followed by a space.
        """
        codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        if new_chars := [
            chr(code) for code in range(len(self._table), codes.max() + 1)
        ]:
            new_entries = [
                ord(char.lower()[0] if char.isalnum() else " ") for char in new_chars
            ]
            self._table = np.concatenate(
                [self._table, np.array(new_entries, np.uint32)]
            )
        normalized = self._table.take(codes)
        text_bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        keep_mask = normalized != ord(" ")
        keep_mask[1:] |= keep_mask[:-1].copy()
        source_positions = np.flatnonzero(keep_mask)
        return (
            normalized.take(source_positions),
            np.searchsorted(source_positions, text_bounds),
            source_positions,
        )


def _max_edits(length, error_rate: float):
    """Return the maximum edit distance allowed for a match of this length."""
    return np.int64(length * error_rate + 1e-9)


def _min_shared_qgrams(length, error_rate: float, q: int):
    """Return the minimum number of q-grams a match of this length shares with the text."""
    return length + 1 - q * (_max_edits(length, error_rate) + 1)


class _PassageIndex:
    """A q-gram index of passages with the same ``q``, stored as a hash table with chaining."""

    def __init__(
        self,
        passages: Sequence[str],
        lengths: np.ndarray,
        error_rate: float,
        excerpt_chars: int,
        q: int,
    ):
        self.q = q
        self.lengths = lengths
        self.error_rate = error_rate
        self.excerpt = excerpt_chars
        self.spans = np.array([len(passage) for passage in passages])
        match_lengths = np.stack(
            [lengths, np.where(self.spans >= excerpt_chars, excerpt_chars, lengths)]
        )
        self.needed = _min_shared_qgrams(match_lengths, error_rate, q).min(axis=0)
        self.reach = int(_max_edits(match_lengths.max(), error_rate))
        self.letters = np.array(passages).view(np.uint32).reshape(len(passages), -1)

        passage_ids, offsets = expand_runs(self.spans - q + 1)
        qgrams = self._grams(self.letters.ravel())[
            passage_ids * self.letters.shape[1] + offsets
        ]
        bits = min((32 * len(qgrams)).bit_length(), 23)
        self._shift = np.uint64(64 - bits)
        order = np.argsort(qgrams)
        self._entries = qgrams[order], *(
            column[order].astype(np.int32) for column in (passage_ids, offsets)
        )
        sizes = np.bincount(self._slots(qgrams), minlength=2**bits)
        self._chains = sizes_to_offsets(sizes).astype(np.int32)
        self._is_used = sizes > 0

    def _grams(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions can only increase a band's count."""
        return (
            keep_low_bytes(uint64_windows(codes.astype(np.uint8)), self.q)
            * GOLDEN_RATIO
        )

    def _slots(self, qgrams: np.ndarray) -> np.ndarray:
        return (qgrams >> self._shift).view(np.int64)

    def _hits(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of shared q-grams as (text positions, passage IDs, passage offsets)."""
        qgrams = self._grams(codes)
        slots = self._slots(qgrams)
        positions = np.flatnonzero(self._is_used.take(slots))
        chain_starts = self._chains[slots[positions]]
        chain_sizes = self._chains[slots[positions] + 1] - chain_starts
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(chain_sizes) // HIT_BATCH_SIZE)) + 1
        )
        indexed_qgrams, passage_ids, offsets = self._entries
        for start, end in pairwise([0, *split_points, len(positions)]):
            probe_ids, chain_offsets = expand_runs(chain_sizes[start:end])
            hit_positions = positions[start + probe_ids]
            entries = chain_starts[start + probe_ids] + chain_offsets
            is_match = indexed_qgrams[entries] == qgrams[hit_positions]
            yield hit_positions[is_match], passage_ids[entries[is_match]], offsets[
                entries[is_match]
            ]

    def bands(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return (text, passage, first diagonal, count) for each band with enough shared q-grams.

        Hits are counted in bins of ``reach + 1`` diagonals, and a band is two consecutive bins.
        """
        bin_width = self.reach + 1
        max_length = self.letters.shape[1]
        bin_offsets = sizes_to_offsets((np.diff(bounds) + max_length) // bin_width + 2)
        partial_counts = []
        for positions, passage_ids, offsets in self._hits(codes):
            text_ids = np.searchsorted(bounds, positions, "right") - 1
            bins = (
                bin_offsets[text_ids]
                + (positions - bounds[text_ids] - offsets + max_length) // bin_width
            )
            partial_counts.append(
                np.unique(passage_ids * bin_offsets[-1] + bins, return_counts=True)
            )
        bin_keys, counts = map(np.concatenate, zip(*partial_counts))
        if len(partial_counts) > 1:
            bin_keys, inverse = np.unique(bin_keys, return_inverse=True)
            counts = np.bincount(inverse, counts)
        counts[:-1] += counts[1:] * (np.diff(bin_keys) == 1)
        passage_ids, bins = np.divmod(bin_keys, bin_offsets[-1])
        meets_threshold = counts >= self.needed[passage_ids]
        passage_ids = passage_ids[meets_threshold]
        bins = bins[meets_threshold]
        text_ids = np.searchsorted(bin_offsets, bins, "right") - 1
        diagonals = (
            bounds[text_ids] + (bins - bin_offsets[text_ids]) * bin_width - max_length
        )
        return np.column_stack(
            [text_ids, passage_ids, diagonals, counts[meets_threshold].astype(np.int64)]
        )

    def wholes(self, bands: np.ndarray) -> np.ndarray:
        """Return (text, passage, diagonal, offset, length) for each full-passage candidate."""
        lengths = self.lengths[bands[:, 1]]
        regions = np.column_stack([bands[:, :3], np.zeros_like(lengths), lengths])
        return regions[
            bands[:, 3] >= _min_shared_qgrams(lengths, self.error_rate, self.q)
        ]

    def excerpts(self, codes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return regions, as in ``wholes``, for each sliding window with enough shared q-grams.

        Uses q-grams half as long as the index's, so a few common words don't reach the threshold.
        """
        text_ids, passage_ids, diagonals, _ = bands.T
        q = (self.q + 1) // 2
        width = 3 * self.reach + 1
        max_length = self.letters.shape[1]

        def encode_qgrams(chars: np.ndarray) -> np.ndarray:
            packed = keep_low_bytes(uint64_windows(chars.astype(np.uint8).ravel()), q)
            return packed.astype(np.uint32).reshape(chars.shape)

        positions = (diagonals - self.reach)[:, None] + np.arange(max_length + width)
        passage_qgrams = encode_qgrams(self.letters[passage_ids])
        text_qgrams = encode_qgrams(codes.take(positions, mode="clip"))
        is_shared = np.zeros(passage_qgrams.shape, bool)
        for shift in range(width):
            is_shared |= passage_qgrams == text_qgrams[:, shift : shift + max_length]
        prefix_sums = np.pad(is_shared.cumsum(axis=1, dtype=np.int32), ((0, 0), (1, 0)))
        counts = (
            prefix_sums[:, self.excerpt - q + 1 :]
            - prefix_sums[:, : q - 1 - self.excerpt]
        )
        band_ids, offsets = np.nonzero(
            counts >= _min_shared_qgrams(self.excerpt, self.error_rate, q)
        )
        window_columns = (
            diagonals[band_ids] + offsets,
            offsets,
            np.full(len(band_ids), self.excerpt),
        )
        regions = np.column_stack(
            [text_ids[band_ids], passage_ids[band_ids], *window_columns]
        )
        return regions[offsets + self.excerpt <= self.spans[passage_ids[band_ids]]]

    def align(
        self, codes: np.ndarray, bounds: np.ndarray, regions: np.ndarray
    ) -> np.ndarray:
        """Return (text, passage, edits, start, end) for each region's best alignment.

        Alignments that exceed the maximum edit distance are dropped.
        """
        text_ids, passage_ids, diagonals, offsets, lengths = regions.T
        width = 3 * self.reach + 1
        pattern_starts = passage_ids * self.letters.shape[1] + offsets
        patterns = self.letters.take(
            pattern_starts[:, None] + np.arange(lengths.max()), mode="clip"
        )
        window_starts = diagonals - self.reach
        text_starts = bounds[text_ids]
        text_ends = bounds[text_ids + 1] - 1
        positions = window_starts[:, None] + np.arange(lengths.max() + width)
        in_bounds = (positions >= text_starts[:, None]) & (
            positions < text_ends[:, None]
        )
        window = np.where(in_bounds, codes.take(positions, mode="clip"), 0)

        # Each DP cell encodes edits * width + the starting diagonal of its alignment.
        row = np.tile(np.arange(width), (len(regions), 1))
        insertion_costs = np.arange(width) * width
        last_row = np.empty_like(row)
        for step, chars in enumerate(patterns.T):
            next_row = row + width * (window[:, step : step + width] != chars[:, None])
            np.minimum(next_row[:, :-1], row[:, 1:] + width, out=next_row[:, :-1])
            row = (
                np.minimum.accumulate(next_row - insertion_costs, axis=1)
                + insertion_costs
            )
            np.copyto(last_row, row, where=(lengths == step + 1)[:, None])
        edits, start_diagonals = np.divmod(last_row.min(axis=1), width)
        starts = np.maximum(window_starts + start_diagonals, text_starts)
        ends = np.minimum(window_starts + last_row.argmin(axis=1) + lengths, text_ends)
        alignments = np.column_stack([text_ids, passage_ids, edits, starts, ends])
        return alignments[edits <= _max_edits(lengths, self.error_rate)]


def _iter_band_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + BAND_BATCH_SIZE]
        for start in range(0, len(rows), BAND_BATCH_SIZE)
    )


class _PassageSearcher:
    """Searches texts for a block of passages, each with the largest ``q`` that misses no match."""

    def __init__(
        self,
        passages: Sequence[str],
        lengths: np.ndarray,
        error_rate: float,
        excerpt_chars: int,
    ):
        has_excerpts = np.array([len(passage) >= excerpt_chars for passage in passages])
        match_lengths = np.stack(
            [lengths, np.where(has_excerpts, excerpt_chars, lengths)]
        )
        qgram_lengths = np.minimum(
            match_lengths // (_max_edits(match_lengths, error_rate) + 1),
            MAX_QGRAM_LENGTH,
        ).min(axis=0)
        self._fold, self._indexes = _TextNormalizer(), []
        for q in np.unique(qgram_lengths):
            passage_ids = np.flatnonzero(qgram_lengths == q)
            index_passages = [passages[i] for i in passage_ids]
            index = _PassageIndex(
                index_passages, lengths[passage_ids], error_rate, excerpt_chars, q
            )
            self._indexes.append((passage_ids, index))

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return (text, passage, start, end, edits) arrays of the best match per text and passage."""
        codes, bounds, source_positions = self._fold(texts)
        matches = [np.zeros((0, 5), np.int64)]
        for block_passage_ids, index in self._indexes:
            bands = index.bands(codes, bounds)
            alignments = [
                index.align(codes, bounds, batch)
                for batch in _iter_band_batches(index.wholes(bands))
            ]
            full_matches = np.concatenate([matches[0], *alignments])
            key_strides = [len(block_passage_ids), 1]
            unmatched = bands[
                ~np.isin(bands[:, :2] @ key_strides, full_matches[:, :2] @ key_strides)
            ]
            windows = (
                index.excerpts(codes, batch) for batch in _iter_band_batches(unmatched)
            )
            excerpt_matches = [
                index.align(codes, bounds, batch)
                for regions in windows
                for batch in _iter_band_batches(regions)
            ]
            matches.append(np.concatenate([full_matches, *excerpt_matches]))
            matches[-1][:, 1] = block_passage_ids[matches[-1][:, 1]]
        sorted_matches = np.unique(np.concatenate(matches), axis=0)
        _, best_indices = np.unique(sorted_matches[:, :2], axis=0, return_index=True)
        text_ids, passage_ids, edits, starts, ends = sorted_matches[best_indices].T
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])[text_ids]
        return (
            text_ids,
            passage_ids,
            source_positions[starts] - offsets,
            source_positions[ends - 1] + 1 - offsets,
            edits,
        )


def split_benchmark_passages(
    benchmark: DataFrame, passage_chars: int, min_chars: int, excerpt_chars: int
) -> DataFrame:
    """Split each item's normalized ``text`` into equal-length passages with 50% overlap.

    Passages are numbered by ``passage`` and are ``length`` characters long. Their ``text`` is
    extended as needed to cover every excerpt that starts before the next passage.
    """

    def make_splitter():
        normalize = _TextNormalizer()
        passage_type = pa.struct([("text", pa.string()), ("length", pa.int64())])

        def split_item(item: str) -> list[tuple[str, int]]:
            text = normalize([item])[0].tobytes().decode("utf-32-le").strip()
            if len(text) < max(min_chars, 1):
                return []
            n_halves = 2 * math.ceil(len(text) / passage_chars)
            bounds = [i * len(text) // n_halves for i in range(n_halves + 1)]
            return [
                (text[start : max(end, middle + excerpt_chars - 1)], end - start)
                for start, middle, end in zip(bounds, bounds[1:], bounds[2:])
            ]

        return lambda items: pa.array(
            map(split_item, items.to_pylist()), pa.list_(passage_type)
        )

    passage_array = sliced_udf(
        make_splitter, "array<struct<text: string, length: bigint>>"
    )(sanitize_text())
    items = with_column_once(
        benchmark.select("item_id", "text"), "parts", passage_array
    )
    passages = posexplode("parts").alias("passage", "part")
    exploded = items.select(col("item_id").cast("bigint"), passages)
    return exploded.select("item_id", "passage", "part.*").distinct()


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    passage_chars: int = 200,
    min_chars: int = 20,
    passages_per_block: int = 10_000,
    excerpt_chars: int = 80,
) -> DataFrame:
    """Find approximate matches of benchmark items (``item_id``, ``text``) in documents.

    Matching is case-insensitive and treats any run of non-alphanumeric characters as one space.
    Items are split into overlapping passages of at most ``passage_chars``, and a passage matches
    with up to ``error_rate`` edits per character. An item that occurs within that rate is always
    found, as is any excerpt of ``excerpt_chars`` at any offset. Null items and items shorter than
    ``min_chars`` are not evidence of contamination and never match. Duplicate items count once.

    Returns the best match of each passage in each row, regardless of its ID: ``doc_id``,
    ``text_key``, ``item_id``, ``passage``, ``edits``, and ``start`` and ``end`` as character offsets
    in the original text. This is the full passage if it matches, and otherwise its closest excerpt.

    Documents are never shuffled. They are scanned once for each block of ``passages_per_block``,
    and only one block is collected and broadcast at a time.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and less than 0.5")
    if excerpt_chars < 1:
        raise ValueError("excerpt_chars must be at least 1")
    spark = docs.sparkSession

    def search_block(block: Sequence[tuple]) -> DataFrame:
        block_broadcast = spark.sparkContext.broadcast(list(zip(*block)))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, passage_numbers, passages, lengths = block_broadcast.value
            passage_keys = pa.array(item_ids, pa.int64()), pa.array(
                passage_numbers, pa.int32()
            )
            searcher = _PassageSearcher(
                passages, np.array(lengths), error_rate, excerpt_chars
            )
            column_names = [
                *ROW_KEY_COLUMNS,
                "item_id",
                "passage",
                "start",
                "end",
                "edits",
            ]
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"])
            ):
                text_ids, passage_ids, *match_columns = searcher(
                    rows["text"].to_pylist()
                )
                matched_keys = [column.take(passage_ids) for column in passage_keys]
                yield pa.record_batch(
                    [
                        *rows.select(ROW_KEY_COLUMNS).take(text_ids),
                        *matched_keys,
                        *match_columns,
                    ],
                    column_names,
                )

        matches = materialize(
            select_keyed_texts(docs).mapInArrow(search_partition, MATCH_SCHEMA)
        )
        block_broadcast.destroy()
        return matches

    passages = split_benchmark_passages(
        benchmark, passage_chars, min_chars, excerpt_chars
    )
    block_matches = list(
        map(search_block, batched(passages.toLocalIterator(), passages_per_block))
    )
    return reduce(
        DataFrame.union, block_matches or [spark.createDataFrame([], MATCH_SCHEMA)]
    )


def summarize_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_benchmark_matches`` to one row per row of ``docs``.

    Returns ``doc_id``, ``contaminated``, ``n_items`` (distinct item IDs), and the ``item_id``,
    ``start``, ``end`` and ``edits`` of the closest match, which are null for a clean document.
    """
    closest = F.min(struct("edits", "start", "end", "item_id")).alias("closest")
    per_item = matches.groupBy(*ROW_KEY_COLUMNS, "item_id").agg(closest)
    per_doc = per_item.groupBy(*ROW_KEY_COLUMNS).agg(
        count("*").alias("n"), F.min("closest").alias("closest")
    )
    joined = skew_join(
        select_keyed_texts(docs).select(*ROW_KEY_COLUMNS),
        per_doc,
        ROW_KEY_COLUMNS,
        "left",
        match_nulls=True,
    )
    return joined.select(
        "doc_id",
        isnotnull("n").alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        *(f"closest.{name}" for name in ("item_id", "start", "end", "edits")),
    )
