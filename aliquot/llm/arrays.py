"""Vectorized NumPy and Arrow helpers to slice, tokenize, segment and hash text on executors."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are many times larger than the input text. This size keeps them in CPU cache.
SLICE_SIZE = 2**19

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_ALPHANUMERIC = bytes(code >= 0x80 or chr(code).isalnum() for code in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers. Zero maps to zero."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element, given the run offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    offsets = sizes_to_offsets(sizes)
    parent_indices = offsets_to_parent_indices(offsets)
    return parent_indices, np.arange(offsets[-1]) - offsets[parent_indices]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of non-negative 32-bit integers."""
    packed = distinct(left.astype(np.int64) << 32 | right)
    return packed >> 32, packed & 0xFFFFFFFF


def build_list_array(
    parent_indices: np.ndarray, num_lists: int, values: pa.Array
) -> pa.ListArray:
    """Group values into ``num_lists`` lists. The values must be sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_SIZE`` text bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    _, starts = np.unique(
        sizes_to_offsets(sizes + 1)[:-1] // SLICE_SIZE, return_index=True
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def sliced_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes each batch in slices.

    Each task calls ``make_transform`` once and applies the returned function to every slice.
    """

    @arrow_udf(return_type)
    def transform_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield transform(batch[row_slice])

    return transform_slices


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, num_bytes) -> np.ndarray:
    """Mask integers from ``uint64_windows`` to their first (lowest) ``num_bytes`` bytes."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def to_padded_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_utf8_buffer``, but prepend a space to each text so that no word spans two texts."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    return to_utf8_buffer(pc.binary_join_element_wise(empty, texts, space))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to letters or digits.

    All non-ASCII characters count as alphanumeric, except for the symbol ranges U+0080 to U+00BF
    and U+2000 to U+2FFF.
    """
    mask = np.frombuffer(bytearray(data).translate(_ALPHANUMERIC), bool)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


class Words:
    """Word tokens for a batch of texts. Text ``n`` contains words ``bounds[n]:bounds[n + 1]``."""

    def __init__(
        self, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ):
        boundaries = np.flatnonzero(np.diff(word_mask, append=False)) + 1
        self._starts = boundaries[::2].copy()
        self._octets = uint64_windows(data)
        self._heads = self._octets[self._starts]
        self.lengths = boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, text_offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace (U+0020 and U+0009 to U+000D), lowercasing only A to Z."""
        data, offsets = to_padded_utf8_buffer(pc.ascii_lower(texts))
        return cls(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase runs of letters and digits."""
        data, offsets = to_padded_utf8_buffer(pc.utf8_lower(texts))
        return cls(data, offsets, is_alphanumeric(data))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each word."""
        sums = mix64(keep_low_bytes(self._heads, self.lengths))
        sums += self.lengths.view(np.uint64) * GOLDEN_RATIO
        long_words = np.flatnonzero(self.lengths > 8)
        parent_indices, positions = expand_runs((self.lengths[long_words] - 1) // 8)
        word_indices = long_words[parent_indices]
        offsets = 8 * (positions + 1)
        blocks = self._octets[self._starts[word_indices] + offsets]
        np.add.at(
            sums,
            word_indices,
            mix64(
                keep_low_bytes(blocks, self.lengths[word_indices] - offsets)
                + mix64(offsets)
            ),
        )
        return mix64(sums)

    def stems(self, num_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and first ``num_bytes`` bytes of each word at least that long."""
        word_indices = np.flatnonzero(self.lengths >= num_bytes)
        return word_indices, keep_low_bytes(self._heads[word_indices], num_bytes)


class Segments:
    """A batch of texts, split losslessly after each byte flagged by ``find_ends``."""

    def __init__(self, texts: pa.Array, find_ends: Callable[[np.ndarray], np.ndarray]):
        data, text_offsets = to_utf8_buffer(texts)
        segment_offsets = distinct(
            np.concatenate([np.flatnonzero(find_ends(data)) + 1, text_offsets])
        )
        self.texts = pa.LargeStringArray.from_buffers(
            len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(data)
        )
        self.bounds = np.searchsorted(segment_offsets, text_offsets)
        self.owners = offsets_to_parent_indices(self.bounds)

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of the selected segments.

        Offsets are relative to the parent text and exclude leading and trailing whitespace.
        """
        offsets = sizes_to_offsets(pc.utf8_length(self.texts).to_numpy())
        text_starts = offsets[self.bounds[self.owners[indices]]]
        left_trimmed = pc.utf8_ltrim_whitespace(self.texts.take(indices))
        starts = (
            offsets[indices + 1] - text_starts - pc.utf8_length(left_trimmed).to_numpy()
        )
        return (
            starts,
            starts + pc.utf8_length(pc.utf8_rtrim_whitespace(left_trimmed)).to_numpy(),
        )


def shift_mask_right(mask: np.ndarray) -> np.ndarray:
    """Shift a boolean mask right by one position, filling with False."""
    return np.concatenate([[False], mask])[:-1]


def is_sentence_terminator(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are periods, exclamation marks or question marks."""
    return (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
