"""Helpers for training small classifiers on a size-bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length

from aliquot.llm.corpus import select_keyed_texts


def text_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and text ``size`` in bytes."""
    return select_keyed_texts(docs).select(
        "doc_id", "text_key", octet_length("text").alias("size")
    )


def sample_text_keys(sizes: DataFrame, max_rows: int, max_bytes: int) -> np.ndarray:
    """Sample distinct text keys in hash order, up to ``max_rows`` and ``max_bytes`` in total.

    Texts larger than ``max_bytes`` are skipped rather than truncated.
    """
    eligible = (
        sizes.where(col("size") <= max_bytes).select("text_key", "size").distinct()
    )
    sample = eligible.orderBy("text_key").limit(max_rows).toArrow()
    return sample["text_key"].to_numpy()[
        np.cumsum(sample["size"].to_numpy()) <= max_bytes
    ]


def collect_texts(docs: DataFrame, text_keys: np.ndarray) -> pa.Array:
    """Collect the texts for keys from ``sample_text_keys``, in the order of ``text_keys``."""
    keys = docs.sparkSession.createDataFrame(pa.table({"text_key": text_keys}))
    sampled = select_keyed_texts(docs).join(broadcast(keys), "text_key", "left_semi")
    collected = (
        sampled.select("text_key", "text").distinct().toArrow().sort_by("text_key")
    )
    indices = np.searchsorted(collected["text_key"].to_numpy(), text_keys)
    return collected["text"].take(indices).combine_chunks()


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    step_size: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping parameters to at least ``lowest``."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(
            params - step_size * (1 - (step - 1) / steps) * direction, lowest
        )
    return params
