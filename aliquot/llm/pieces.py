"""SentencePiece encoding with streaming Viterbi search, and decoding.

For each character boundary, the search keeps one backpointer: the last piece of the best path that
ends there. A path can only be extended from the last few boundaries, no further back than the
longest piece. Once the paths to all of those converge at one boundary, the pieces before it are
final, so they are emitted and dropped from the buffer.

The best path depends on the model. In a unigram model it has the highest total score. In a BPE
model, a transition from one piece to the next is valid only if merging their characters would give
these two pieces. Exactly one path uses only valid transitions, and it matches the result of merging
the whole text. Both model types therefore produce the same IDs as SentencePiece, except that
SentencePiece breaks unigram ties through 32-bit rounding, as in a run of one repeated character.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, size
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from aliquot.llm.arrays import (
    Segments,
    sizes_to_offsets,
    offsets_to_parent_indices,
    sliced_udf,
    to_utf8_buffer,
)
from aliquot.llm.corpus import sanitize_text
from aliquot.operators.evaluation import with_column_once
from aliquot.sources.folders import get_filesystem_and_path

SPACE = "▁"

# Unigram scoring: the penalty subtracted from the lowest score for an unknown piece, and the bonus
# a user-defined piece gets for each byte after its first.
UNKNOWN_PENALTY = 10.0
USER_PIECE_BONUS = 0.1

MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_STEPS = 1_000_000
MAX_CACHED_WORD_LENGTH = 48


class _BoundedCache(dict):
    """Memoizes a function for short keys, and evicts all entries when full."""

    __slots__ = ["_compute"]

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class StreamingViterbi:
    """Splits text into vocabulary pieces. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: dict[str, float], merges: bool):
        self._scores, self._merges = scores, merges
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._longest = max(map(len, scores))
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece))
        }
        self._states = _BoundedCache(
            lambda prefix: _BoundedCache(lambda char: self._move(prefix + char))
        )
        self._endings, self._histories = _BoundedCache(self._ending), _BoundedCache(
            self._history
        )
        self._steps_known = 0

    def split(self, text) -> Iterator[list[str]]:
        """Split any iterable of characters, yielding batches of pieces as they become final.

        In a long run of one character, paths may not converge until its end. The window then grows
        by 25% between convergence checks, which keeps the running time linear.
        """
        state = self._states[""]
        is_bpe = self._merges
        window = self._longest
        backpointers, path_scores = [""], [0.0]
        for char in text:
            state, lookback, candidates = state[char]
            if is_bpe:
                for piece, offset, can_follow in candidates:
                    if can_follow[backpointers[offset]]:
                        break
            else:
                piece, offset, score = max(
                    candidates, key=partial(self._total, path_scores)
                )
                path_scores.append(path_scores[offset] + score)
            backpointers.append(piece)
            if len(backpointers) > window:
                converged_at = self._meeting_point(backpointers, lookback)
                yield self._path(backpointers, converged_at)
                del backpointers[:converged_at], path_scores[:converged_at]
                window = max(self._longest, len(backpointers) * 5 // 4)
        yield self._path(backpointers, len(backpointers) - 1)

    @staticmethod
    def _total(path_scores: list[float], candidate: tuple[str, int, float]) -> float:
        return path_scores[candidate[1]] + candidate[2]

    @staticmethod
    def _meeting_point(backpointers: list[str], lookback: int) -> int:
        """Return the latest boundary shared by all paths to the last ``lookback + 1`` positions."""
        active = set(range(len(backpointers) - 1 - lookback, len(backpointers)))
        while len(active) > 1:
            latest = max(active)
            active.remove(latest)
            active.add(latest - len(backpointers[latest]))
        return active.pop()

    @staticmethod
    def _path(backpointers: list[str], boundary: int) -> list[str]:
        pieces = []
        while boundary:
            pieces.append(piece := backpointers[boundary])
            boundary -= len(piece)
        return pieces[::-1]

    def _move(self, context: str) -> tuple[_BoundedCache, int, list[tuple]]:
        """Return the next state, the longest partial match's length, and the pieces ending here."""
        suffixes = [context[start:] for start in range(len(context) + 1)]
        partial_match = next(s for s in suffixes if s in self._beginnings)
        candidates = [
            self._endings[s] for s in suffixes if s in self._scores or len(s) == 1
        ]
        return self._states[partial_match], len(partial_match), candidates

    def _ending(self, piece: str) -> tuple[str, int, _BoundedCache | float]:
        """Return the piece, the offset to its start, and its score or valid-predecessor cache."""
        score = self._scores.get(piece, self._unknown_score)
        can_follow = _BoundedCache(partial(self._may_follow, piece))
        return piece, -len(piece), can_follow if self._merges else score

    def _history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return a piece's BPE merge steps as (first part, last part, next merge score) tuples.

        Return None if merging the piece's characters doesn't produce the piece.
        """
        parts, steps = list(piece), []
        while True:
            pair_scores = [
                self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
            ]
            best_score = max(pair_scores, default=-math.inf)
            steps.append((parts[0], parts[-1], best_score))
            if best_score == -math.inf:
                return None if pair_scores else steps
            i = pair_scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, piece: str, previous: str) -> bool:
        """Return whether two adjacent pieces both form before any merge crosses their boundary."""
        self._steps_known += 1
        if self._steps_known % MAX_CACHED_STEPS == 0:
            for _, _, can_follow in self._endings.values():
                can_follow.clear()
        if (right := self._histories[piece]) is None or not previous:
            return right is not None
        left = self._histories[previous]
        left_index = 0
        right_index = 0
        while True:
            (_, end, left_score), (start, _, right_score) = (
                left[left_index],
                right[right_index],
            )
            cross_score = self._scores.get(end + start, -math.inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score < right_score:
                right_index += 1
            elif left_score > -math.inf:
                left_index += 1
            else:
                return True


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model with column functions that encode and decode without a shuffle.

    The user-defined pieces of a BPE model are ``frozen``: they are split out first, never merged.
    """

    serialized: bytes
    merges: bool
    scores: dict[str, float]
    frozen: frozenset[str]
    surfaces: list[bytes]
    adds_space: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PieceModel:
        """Load a model file from any path Spark can read. Executors don't need access to it."""
        file_system, location = get_filesystem_and_path(spark, path)
        with closing(file_system.open(location)) as stream:
            return cls.parse(bytes(stream.readAllBytes()))

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized SentencePiece model."""
        model = ModelProto.FromString(serialized)
        piece_types = ModelProto.SentencePiece
        spec = model.trainer_spec
        if spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("Only unigram and BPE models can be used")
        if spec.treat_whitespace_as_suffix or any(
            p.type == piece_types.UNUSED for p in model.pieces
        ):
            raise ValueError(
                "Models with unused pieces or with spaces as suffixes can't be used"
            )

        def get_surface(entry) -> bytes:
            if entry.type == piece_types.BYTE:
                return bytes.fromhex(entry.piece[3:5])
            if entry.type in (piece_types.NORMAL, piece_types.USER_DEFINED):
                return entry.piece.replace(SPACE, " ").encode()
            return (
                spec.unk_surface.encode() if entry.type == piece_types.UNKNOWN else b""
            )

        is_bpe = spec.model_type == TrainerSpec.BPE
        scores = {
            get_surface(p).decode(): p.score
            for p in model.pieces
            if p.type == piece_types.NORMAL
        }
        user_pieces = [
            get_surface(p).decode()
            for p in model.pieces
            if p.type == piece_types.USER_DEFINED
        ]
        bonuses = {
            piece: USER_PIECE_BONUS * (len(piece.encode()) - 1) for piece in user_pieces
        }
        return cls(
            serialized,
            is_bpe,
            scores=scores if is_bpe else scores | bonuses,
            frozen=frozenset(user_pieces if is_bpe else ()),
            surfaces=[get_surface(entry) for entry in model.pieces],
            adds_space=model.normalizer_spec.add_dummy_prefix,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as IDs, without BOS or EOS tokens. Null or empty text gives no IDs."""
        settings = self.serialized, self.scores, self.frozen, self.merges
        return sliced_udf(lambda: _make_encoder(*settings), "array<int>")(
            sanitize_text(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode IDs to text, treating a null array as empty and skipping null or out-of-range IDs.

        As in SentencePiece, a U+2581 in the original text decodes to a space.
        """
        settings = self.surfaces, self.adds_space
        ids_or_empty = coalesce(ids, F.array().cast("array<int>"))
        return sliced_udf(lambda: _make_decoder(*settings), "string")(ids_or_empty)


def _make_boundary_detector(
    pieces: Iterable[str],
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that marks the character boundaries that no piece can span.

    All paths converge there, so the words between them can be searched and cached independently.
    """
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        joinable[pair] = True
    return lambda data: ~joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])


def _make_encoder(
    serialized: bytes, scores: dict[str, float], frozen: frozenset[str], merges: bool
):
    # SentencePiece supplies the model's text normalization and its piece-to-ID mapping.
    processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    unknown_id = processor.unk_id()
    byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    viterbi = StreamingViterbi(scores, merges)
    frozen_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(frozen, reverse=True)))})"
    )

    def split_around_frozen(word: str) -> Iterator[list[str]]:
        for i, part in enumerate(frozen_pattern.split(word)):
            yield from [[part]] if i % 2 else viterbi.split(part)

    def pack_piece(piece: str) -> bytes:
        if piece in scores or piece in frozen:
            return array(
                "i", [processor.piece_to_id(piece.replace(" ", SPACE))]
            ).tobytes()
        return array("i", [byte_ids[byte] for byte in piece.encode()]).tobytes()

    def pack_word(word: str) -> bytes:
        return b"".join(
            [piece_cache[piece] for batch in split(word) for piece in batch]
        )

    split = split_around_frozen if frozen else viterbi.split
    piece_cache = _BoundedCache(pack_piece)
    word_cache = _BoundedCache(pack_word)
    find_ends = _make_boundary_detector([*scores, *frozen])

    def encode(texts: pa.Array) -> pa.ListArray:
        normalized = [
            processor.normalize(text).replace(SPACE, " ") for text in texts.to_pylist()
        ]
        segments = Segments(pa.array(normalized, pa.large_string()), find_ends)
        dict_encoded = segments.texts.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(map(word_cache.__getitem__, unique_words), pa.large_binary())
        data, offsets = to_utf8_buffer(packed.take(dict_encoded.indices))
        ids = data.view(np.int32)
        id_offsets = offsets[segments.bounds] // 4
        if (is_unknown := ids == unknown_id).any():
            is_repeat = (
                is_unknown[1:]
                & is_unknown[:-1]
                & (np.diff(offsets_to_parent_indices(id_offsets)) == 0)
            )
            keep_mask = np.concatenate([[True], ~is_repeat])
            ids = ids[keep_mask]
            id_offsets = sizes_to_offsets(keep_mask)[id_offsets]
        return pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids)

    return encode


def _make_decoder(surfaces: list[bytes], adds_space: bool):
    surface_table = pa.array([*surfaces, b""], pa.binary())

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        parts = surface_table.take(
            np.where((ids >= 0) & (ids < len(surfaces)), ids, len(surfaces))
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, parts), b""
        ).to_pylist()
        texts = (
            data.removeprefix(b" " * adds_space).decode(errors="replace")
            for data in joined
        )
        return pa.array(texts, pa.string())

    return decode


def encode_documents(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_pieces`` per input row, regardless of ID.

    ``verify`` decodes the IDs and adds ``round_trip``: whether the result matches the input text.
    """
    encoded_df = with_column_once(
        docs.select("doc_id", "text"), "ids", model.encode("text")
    )
    checks = (
        [(model.decode("ids") == sanitize_text()).alias("round_trip")] if verify else []
    )
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("bigint").alias("n_pieces"), *checks
    )
