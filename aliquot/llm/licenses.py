"""Detect licence notices with a trained paragraph classifier and confirm them against templates.

The classifier is a logistic regression on the word unigrams and bigrams in a paragraph. Its classes
are the licence families, ``none`` for ordinary prose, and ``unknown`` for a notice of any other
licence. It is trained on templates augmented with noise and embedded in prose from the corpus, and
its probabilities are calibrated on held-out examples.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    lit,
    struct,
    transform,
)

from aliquot.llm.arrays import (
    Segments,
    Words,
    distinct,
    distinct_pairs,
    shift_mask_right,
    is_sentence_terminator,
    build_list_array,
    offsets_to_parent_indices,
    sliced_udf,
    build_struct_array,
)
from aliquot.llm.corpus import sanitize_text
from aliquot.llm.fitting import sample_text_keys, collect_texts, minimize, text_sizes
from aliquot.llm.license_templates import NAMES, NOTICES, PHRASES
from aliquot.operators.evaluation import with_column_once

CLASSES = ["none", "unknown", *NAMES]
NONE, UNKNOWN = 0, 1
PLACEHOLDER_WORD = "something"
MIN_PROBABILITY_WITHOUT_TEMPLATE = 0.9
TEMPLATES = [
    (CLASSES.index(family), text)
    for family, names in NAMES.items()
    for text in (*names, *NOTICES.get(family, ()))
]
FINDINGS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, family: string, predicted: string, "
    "probability: double, similarity: double>>"
)


def _split_paragraphs(texts: pa.Array) -> Segments:
    """Split at blank lines and at line breaks that end a sentence, ignoring line wrapping."""

    def find_ends(data: np.ndarray) -> np.ndarray:
        is_newline = data == ord("\n")
        after_terminator = shift_mask_right(is_sentence_terminator(data) | is_newline)
        return is_newline & (
            after_terminator | shift_mask_right(after_terminator & (data == ord("\r")))
        )

    return Segments(texts, find_ends)


class _NgramVocabulary:
    """Indexes the word unigrams and bigrams of the templates. Only these are used as features."""

    def __init__(self):
        phrases = [
            phrase.format(name)
            for phrase in PHRASES
            for name in sum(NAMES.values(), ())
        ]
        texts = pa.array([*phrases, *(text for _, text in TEMPLATES)])
        self._words = pd.Index(distinct(Words.alphanumeric(texts).hashes()))
        self._index = pd.Index(distinct(self._spell(texts)[1]))
        self.count = len(self._index)

    def _spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.alphanumeric(texts)
        word_ids = self._words.get_indexer(words.hashes()) + 1
        positions = np.flatnonzero(word_ids)
        rows = offsets_to_parent_indices(words.bounds)[positions]
        word_ids = word_ids[positions]
        starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigrams = word_ids[starts] << 32 | word_ids[starts + 1]
        return np.concatenate([rows, rows[starts]]), np.concatenate([word_ids, bigrams])

    def __call__(self, texts: pa.Array) -> _FeatureMatrix:
        rows, ngram_keys = self._spell(texts)
        columns = self._index.get_indexer(ngram_keys)
        return _FeatureMatrix(
            *distinct_pairs(rows[columns >= 0], columns[columns >= 0]), len(texts)
        )


@dataclass(frozen=True)
class _FeatureMatrix:
    """A sparse binary matrix of ``height`` texts by n-grams, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self.rows, column[self.columns], self.height)
            for column in dense.T
        ]
        return np.column_stack(sums)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _TemplateMatcher:
    """Measures containment: the fraction of a template's n-grams found in a paragraph."""

    def __init__(self, vocabulary: _NgramVocabulary):
        features = vocabulary(pa.array([text for _, text in TEMPLATES]))
        self._grams = vocabulary
        self._shares = np.zeros((vocabulary.count, len(TEMPLATES)))
        ngram_counts = np.bincount(features.rows)
        self._shares[features.columns, features.rows] = 1 / ngram_counts[features.rows]

    def similarities(self, texts: pa.Array) -> np.ndarray:
        """Return the highest template containment score for each text and class."""
        best_scores = np.zeros((len(texts), len(CLASSES)))
        for (family, _), scores in zip(
            TEMPLATES, (self._grams(texts) @ self._shares).T
        ):
            best_scores[:, family] = np.maximum(best_scores[:, family], scores.round(6))
        return best_scores


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated ``weights`` for each n-gram and class, and each class's bias."""

    weights: np.ndarray
    biases: np.ndarray

    def findings(
        self, text: Column | str, min_probability: float, min_similarity: float
    ) -> Column:
        """Return the paragraphs more likely to be notices than prose, with their character spans.

        ``family`` is the ``predicted`` class if its ``probability`` and its ``similarity`` to a
        template of that class meet the given thresholds. Otherwise it is ``unknown``, and the
        paragraph is kept only if its total probability of being a notice is at least
        ``MIN_PROBABILITY_WITHOUT_TEMPLATE``.
        """

        def make_scanner():
            vocabulary = _NgramVocabulary()
            class_names = pa.array(CLASSES)
            matcher = _TemplateMatcher(vocabulary)

            def scan(texts: pa.Array) -> pa.ListArray:
                paragraphs = _split_paragraphs(texts)
                probs = _softmax(
                    vocabulary(paragraphs.texts) @ self.weights + self.biases
                )
                candidates = np.flatnonzero(probs[:, NONE] < 0.5)
                predicted = UNKNOWN + probs[candidates, UNKNOWN:].argmax(axis=1)
                probability = probs[candidates, predicted]
                similarities = matcher.similarities(paragraphs.texts.take(candidates))
                similarity = similarities[np.arange(len(candidates)), predicted]
                is_confirmed = (probability >= min_probability) & (
                    similarity >= min_similarity
                )
                start, end = paragraphs.spans(candidates)
                notices = build_struct_array(
                    start=start,
                    end=end,
                    family=class_names.take(np.where(is_confirmed, predicted, UNKNOWN)),
                    predicted=class_names.take(predicted),
                    probability=probability,
                    similarity=similarity,
                )
                keep_mask = is_confirmed | (
                    1 - probs[candidates, NONE] >= MIN_PROBABILITY_WITHOUT_TEMPLATE
                )
                parent_indices = paragraphs.owners[candidates[keep_mask]]
                return build_list_array(
                    parent_indices, len(texts), notices.filter(keep_mask)
                )

            return scan

        return sliced_udf(make_scanner, FINDINGS_SCHEMA)(sanitize_text(text))


def _generate_training_examples(
    prose: list[str], per_class: int, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Generate labelled paragraphs: notices of every class, prose, and prose with fragments."""
    rng = random.Random(seed)
    known_names = sum(NAMES.values(), ())
    normalized_names = {" ".join(re.findall(r"\w+", name)) for name in known_names}
    notice_words = re.findall(
        r"\w+", " ".join([*PHRASES * 3, *sum(NOTICES.values(), ())])
    )
    lowercase_words = [word for word in notice_words if word.islower()]
    tokenized = [re.findall(r"\w+", text) for _, text in TEMPLATES]
    ngrams = (
        " ".join(w[i : i + n]) for w in tokenized for n in (1, 2) for i in range(len(w))
    )
    fragments = [
        ngram for ngram in (*notice_words, *ngrams) if ngram not in normalized_names
    ]

    def mask_words(text: str, rate: float) -> str:
        mask = (rng.random() < rate and "{}" not in word for word in text.split())
        return " ".join(
            PLACEHOLDER_WORD if masked else word
            for word, masked in zip(text.split(), mask)
        )

    def generate_notice(label: int) -> str:
        if label == UNKNOWN:
            random_name = "".join(rng.choices(ascii_lowercase, k=8))
            suffix = rng.choice(
                ["", " License", " Public License", " Software License"]
            )
            version = rng.choice(
                ["", "", " 1.0", " 4.0", ", Version 2.0", ", version 3"]
            )
            return rng.choice(PHRASES).format(random_name + suffix + version)
        text = rng.choice([text for family, text in TEMPLATES if family == label])
        if text in known_names:
            return mask_words(rng.choice(PHRASES), rng.choice([0, 0.5, 1])).format(text)
        return mask_words(text, 0.05 if text.count(" ") > 6 else 0)

    def generate_noise(terms: list[str]) -> str:
        sampled = rng.choices(terms, k=rng.choice([0, 1, 2, 4, 8, 12]))
        return "".join(
            f"{term}{' the' * (rng.random() < 0.3)} {PLACEHOLDER_WORD} "
            for term in sampled
        )

    def embed_in_prose(text: str) -> str:
        before, after = (rng.choice(prose) * (rng.random() < 0.3) for _ in range(2))
        return f"{before} {generate_noise(lowercase_words)} {text} {after}"

    labels = [*range(UNKNOWN, len(CLASSES)), UNKNOWN] * per_class
    texts = [embed_in_prose(generate_notice(label)) for label in labels]
    texts += [embed_in_prose(generate_noise(fragments)) for _ in labels]
    texts += rng.choices(prose, k=len(labels) // 2)
    return pa.array(texts), np.array(labels + [NONE] * (len(texts) - len(labels)))


def train_license_model(
    docs: DataFrame,
    max_rows: int = 1_000,
    max_bytes: int = 2 * 2**20,
    examples_per_class: int = 150,
    penalty: float = 0.1,
) -> LicenseModel:
    """Fit the classifier, with prose from at most ``max_rows`` and ``max_bytes`` of ``docs``.

    Sampled paragraphs that resemble a template are excluded from the prose. An empty table gives
    a model trained on the templates alone. ``penalty`` is the L2 regularization strength.
    """
    vocabulary = _NgramVocabulary()
    sample = _split_paragraphs(
        collect_texts(docs, sample_text_keys(text_sizes(docs), max_rows, max_bytes))
    )
    is_prose = _TemplateMatcher(vocabulary).similarities(sample.texts).max(axis=1) < 0.5
    prose = ["", *sample.texts.filter(is_prose).to_pylist()]

    texts, labels = _generate_training_examples(prose, examples_per_class, seed=0)
    features = vocabulary(texts)
    targets = np.eye(len(CLASSES))[labels]
    transposed = _FeatureMatrix(features.columns, features.rows, vocabulary.count)

    def gradient(params: np.ndarray) -> np.ndarray:
        errors = _softmax(features @ params[1:] + params[0]) - targets
        return np.vstack(
            [errors.sum(axis=0), transposed @ errors + penalty * params[1:]]
        )

    fitted_params = minimize(
        gradient,
        np.zeros((1 + vocabulary.count, len(CLASSES))),
        steps=100,
        step_size=0.3,
    )

    texts, labels = _generate_training_examples(prose, examples_per_class // 2, seed=1)
    logits = vocabulary(texts) @ fitted_params[1:] + fitted_params[0]

    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels]
        ).mean()

    fitted_params /= min(np.geomspace(0.25, 4, 25), key=log_loss)
    return LicenseModel(fitted_params[1:], fitted_params[0])


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``families`` and ``notices`` per input row, regardless of ID.

    ``notices`` holds ``model.findings``, and ``families`` their sorted distinct families.
    ``license`` is the family of the most probable confirmed notice, with ties going to the first.
    It is ``unknown`` if no notice is confirmed, and ``none`` if there are none, as for empty text.
    """
    findings = model.findings("text", min_probability, min_similarity)
    scanned_df = with_column_once(docs.select("doc_id", "text"), "notices", findings)

    def build_sort_key(notice: Column) -> Column:
        order = (
            notice["family"] != CLASSES[UNKNOWN],
            notice["probability"],
            -notice["start"],
        )
        return struct(*order, notice["family"].alias("family"))

    best_family = array_max(transform("notices", build_sort_key))["family"]
    return scanned_df.select(
        "doc_id",
        coalesce(best_family, lit(CLASSES[NONE])).alias("license"),
        array_sort(array_distinct("notices.family")).alias("families"),
        "notices",
    )
