"""Toxicity detection by multiple-instance learning: train on document labels, score sentences.

A sentence is toxic with probability ``sigmoid(bias + sum of its cue weights)``, where a cue is a
word or stem feature. A document is toxic if any sentence is, so its score is the noisy-OR of those
probabilities. Weights are non-negative, so harmless words cannot offset an insult. Sentences
without cues contribute nothing, so length alone never raises a text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aliquot.llm.arrays import (
    Segments,
    Words,
    sizes_to_offsets,
    distinct_pairs,
    shift_mask_right,
    is_sentence_terminator,
    build_list_array,
    offsets_to_parent_indices,
    sliced_udf,
    iter_slices,
    build_struct_array,
)
from aliquot.llm.corpus import sanitize_text
from aliquot.llm.fitting import sample_text_keys, collect_texts, minimize, text_sizes
from aliquot.operators.joins import skew_join
from aliquot.workspace import materialize, scratch

PREDICTION_SCHEMA = (
    "struct<score: double, n_sentences: bigint, "
    "offending: array<struct<start: bigint, end: bigint, score: double>>>"
)
THRESHOLD = 0.5
STEM_SIZES = range(4, 9)
SENTENCE_BIAS = -5.0

# Critical value of the G-test at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83


def _split_sentences(texts: pa.Array) -> Segments:
    """Split texts at line breaks and at whitespace that follows a sentence terminator."""
    return Segments(
        texts,
        lambda data: (data == 10)
        | ((data <= 32) & shift_mask_right(is_sentence_terminator(data))),
    )


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every occurrence, for words and then for each stem size."""
    words = Words.alphanumeric(texts)
    text_indices = offsets_to_parent_indices(words.bounds)
    yield text_indices, words.hashes()
    for size in STEM_SIZES:
        long_enough, stems = words.stems(size)
        yield text_indices[long_enough], stems


def _find_cue_occurrences(
    texts: pa.Array, cue_index: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of texts with cues, their match counts, and the cue IDs sorted by text."""
    matches = []
    for text_indices, keys in _extract_features(texts):
        cue_ids = cue_index.get_indexer(keys)
        matches.append(text_indices[cue_ids >= 0] << 32 | cue_ids[cue_ids >= 0])
    sorted_matches = np.sort(np.concatenate(matches))
    return (
        *np.unique(sorted_matches >> 32, return_counts=True),
        sorted_matches & 0xFFFFFFFF,
    )


def _hazards(
    weights: np.ndarray, cue_counts: np.ndarray, cue_ids: np.ndarray
) -> np.ndarray:
    """Return ``-log P(not toxic)`` for each sentence that has cues."""
    return np.logaddexp(
        0,
        SENTENCE_BIAS
        + np.add.reduceat(weights[cue_ids], sizes_to_offsets(cue_counts)[:-1]),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Cues, their weights, and ``leak``: the probability that a text without cues is toxic."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1), ``n_sentences`` and the ``offending`` sentences.

        Each offending sentence has ``start`` and ``end`` character offsets and a ``score``. All
        sentences that reach the threshold are reported. If only the text as a whole reaches it,
        its highest-scoring sentences are reported instead.
        """

        def make_predictor():
            cue_index = pd.Index(self.cues)
            return lambda texts: self._judge(texts, cue_index)

        return sliced_udf(make_predictor, PREDICTION_SCHEMA)(sanitize_text(text))

    def _judge(self, texts: pa.Array, cue_index: pd.Index) -> pa.StructArray:
        sentences = _split_sentences(texts)
        sentence_indices, cue_counts, cue_ids = _find_cue_occurrences(
            sentences.texts, cue_index
        )
        text_indices = sentences.owners[sentence_indices]
        hazards = _hazards(self.weights, cue_counts, cue_ids)
        text_scores = 1 - (1 - self.leak) * np.exp(
            -np.bincount(text_indices, hazards, len(texts))
        )

        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_indices, sentence_scores)
        is_offending = sentence_scores >= np.minimum(
            max_scores[text_indices], THRESHOLD
        )
        is_offending &= text_scores[text_indices] >= THRESHOLD
        start, end = sentences.spans(sentence_indices[is_offending])
        offending = build_struct_array(
            start=start, end=end, score=sentence_scores[is_offending]
        )
        return build_struct_array(
            score=text_scores,
            n_sentences=np.diff(sentences.bounds),
            offending=build_list_array(
                text_indices[is_offending], len(texts), offending
            ),
        )


def _document_frequencies(texts: pa.Array) -> pd.Series:
    """Count the texts that contain each word and stem."""
    totals = pd.Series([], pd.Index([], np.uint64), np.float64)
    for chunk in iter_slices(texts):
        text_indices, keys = map(np.concatenate, zip(*_extract_features(texts[chunk])))
        feature_ids, unique_keys = pd.factorize(keys, sort=True)
        counts = pd.Series(
            np.bincount(distinct_pairs(text_indices, feature_ids)[1]), unique_keys
        )
        totals = totals.add(counts, fill_value=0)
    return totals


def _select_candidate_cues(
    texts: pa.Array, is_toxic: np.ndarray, max_cues: int
) -> np.ndarray:
    """Select features that are significantly more common in toxic texts and occur in at least two."""

    def log_likelihood(hits, trials):
        return sum(n * np.log(np.maximum(n, 1) / trials) for n in (hits, trials - hits))

    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    toxic_counts = _document_frequencies(texts.filter(is_toxic)).loc[
        lambda counts: counts > 1
    ]
    clean_counts = _document_frequencies(texts.filter(~is_toxic)).reindex(
        toxic_counts.index, fill_value=0
    )
    per_class_loglik = log_likelihood(toxic_counts, n_toxic) + log_likelihood(
        clean_counts, n_clean
    )
    g_statistic = 2 * (
        per_class_loglik - log_likelihood(toxic_counts + clean_counts, len(is_toxic))
    )
    is_candidate = (g_statistic >= SIGNIFICANCE_THRESHOLD) & (
        toxic_counts * n_clean > clean_counts * n_toxic
    )
    return g_statistic[is_candidate].nlargest(max_cues).index.to_numpy()


def fit_noisy_or(
    texts: pa.Array,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    max_cues: int,
    penalty: float,
) -> ToxicityModel:
    """Maximize the log-likelihood of the document labels, with an L1 ``penalty`` on the weights."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    candidates = _select_candidate_cues(texts, is_toxic, max_cues)
    cue_index, matches = pd.Index(candidates), []
    for chunk in iter_slices(texts):
        sentences = _split_sentences(texts[chunk])
        sentence_indices, cue_counts, cue_ids = _find_cue_occurrences(
            sentences.texts, cue_index
        )
        matches.append(
            (chunk.start + sentences.owners[sentence_indices], cue_counts, cue_ids)
        )
    text_indices, cue_counts, cue_ids = map(np.concatenate, zip(*matches))

    def gradient(params: np.ndarray) -> np.ndarray:
        leak_hazard = np.exp(params[0])
        weights = params[1:]
        hazards = _hazards(weights, cue_counts, cue_ids)
        totals = leak_hazard + np.bincount(text_indices, hazards, len(is_toxic))
        grad_totals = sample_weights * np.where(
            is_toxic, np.exp(-totals) / np.expm1(-totals), 1
        )
        grad_logits = grad_totals[text_indices] * -np.expm1(-hazards)
        grad_weights = (
            np.bincount(cue_ids, np.repeat(grad_logits, cue_counts), len(weights))
            + penalty
        )
        return np.concatenate([[grad_totals.sum() * leak_hazard], grad_weights])

    initial_params = np.concatenate(
        [[np.log(is_toxic.mean() / 10)], np.ones(len(candidates))]
    )
    lower_bounds = np.concatenate([[np.log(1e-4)], np.zeros(len(candidates))])
    solution = minimize(
        gradient, initial_params, steps=300, step_size=0.5, lowest=lower_bounds
    )
    nonzero = solution[1:] > 0
    return ToxicityModel(
        candidates[nonzero],
        solution[1:][nonzero],
        float(-np.expm1(-np.exp(solution[0]))),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 24 * 2**20,
    max_cues: int = 5_000,
    penalty: float = 0.2,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The model is fitted on a sample of distinct, untruncated texts, capped at ``max_rows`` and
    ``max_bytes``. Each class gets up to half of that budget and is reweighted to its true
    proportion. Null labels and IDs are ignored, and an ID with both labels counts as toxic. Unless
    both classes have examples, the model scores every text as 0.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    )
    with scratch(docs.sparkSession):
        labelled = materialize(skew_join(text_sizes(docs), doc_labels, ["doc_id"]))
        class_counts = dict(labelled.groupBy("toxic").count().collect())
        sampled_keys = [
            sample_text_keys(
                labelled.where(col("toxic") == label), max_rows // 2, max_bytes // 2
            )
            for label in (False, True)
        ]
    sample_sizes = [len(keys) for keys in sampled_keys]
    class_weights = [
        class_counts.get(bool(label), 1) / max(size, 1)
        for label, size in enumerate(sample_sizes)
    ]
    sample_weights = np.repeat(class_weights, sample_sizes) / min(class_weights)
    texts = collect_texts(docs, np.concatenate(sampled_keys))
    return fit_noisy_or(
        texts, np.repeat([False, True], sample_sizes), sample_weights, max_cues, penalty
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the fields of ``model.judge`` for every input row, regardless of ID.

    An empty text has no sentences, and its score is the model's leak. No shuffle is required.
    """
    return docs.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows whose text scores below the threshold, preserving all columns."""
    return docs.where(model.judge("text")["score"] < THRESHOLD)
