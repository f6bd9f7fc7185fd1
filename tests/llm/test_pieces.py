import os
import random
from operator import length_hint
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from aliquot.llm import jobs
from aliquot.llm.pieces import PieceModel, StreamingViterbi, encode_documents
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def serialized():
    return Path(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE).read_bytes()


def to_unigram_model(serialized):
    """Convert to a unigram model with no byte pieces and scores that sum exactly in float32."""
    model = ModelProto.FromString(serialized)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    del model.pieces[3:259]
    for index, piece in enumerate(model.pieces[3:]):
        piece.score = -1 - index % 13 / 2
    return model.SerializeToString()


def edge_case_rows():
    rng = random.Random(5)
    fragments = [
        " ",
        "  ",
        " " * 9,
        "\n",
        *"a aa the ing = -- é 漢 🙂 \U0010ffff".split(),
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)
    ]
    indented_texts = [" " * n + "x" for n in range(40)]
    return [
        *enumerate([*random_texts, "<s> <unk> <0x41>", *indented_texts]),
        *EDGE_CASE_ROWS,
    ]


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, serialized):
    rows = edge_case_rows()
    reference = SentencePieceProcessor(model_proto=serialized)
    encoded = encode_documents(
        make_documents_df(spark, rows), PieceModel.parse(serialized), verify=True
    )
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    assert_rows(encoded, [(doc_id, ids, len(ids), True) for doc_id, ids in expected])


def test_unigram_ids_match_sentencepiece(spark, serialized):
    rows = edge_case_rows()
    unigram = to_unigram_model(serialized)
    reference = SentencePieceProcessor(model_proto=unigram)
    encoded = encode_documents(
        make_documents_df(spark, rows), PieceModel.parse(unigram)
    )
    assert_rows(
        encoded.drop("n_pieces"),
        [(n, reference.encode(text or "")) for n, text in rows],
    )


@pytest.mark.parametrize("unigram", [False, True])
def test_user_defined_pieces_are_not_split(spark, serialized, unigram):
    # Synthetic user-defined symbols, some of which overlap or are prefixes of others.
    symbols = ["<turn>", "<turn>>", "<tu", "rn>x", "▁<mask>", "\n\n", "\t"]
    model_proto = ModelProto.FromString(
        to_unigram_model(serialized) if unigram else serialized
    )
    for symbol in symbols:
        model_proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    model_bytes = model_proto.SerializeToString()
    rng = random.Random(6)
    fragments = [
        " ",
        "\n",
        *"the ing x < > é".split(),
        *(s.replace("▁", " ") for s in symbols),
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 30)))) for n in range(300)
    ]
    reference = SentencePieceProcessor(model_proto=model_bytes)
    piece_model = PieceModel.parse(model_bytes)
    encoded = encode_documents(make_documents_df(spark, rows), piece_model)
    results = (
        encoded.orderBy("doc_id").select("ids", piece_model.decode("ids")).collect()
    )
    for (_, text), (ids, decoded) in zip(rows, results, strict=True):
        assert decoded == reference.decode(ids)
        if unigram and "\n\n\n" in text:
            # A lone newline is an unknown token, and scores the same at any position in the run.
            assert list(filter(None, ids)) == list(filter(None, reference.encode(text)))
        else:
            assert ids == reference.encode(text)


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-4, 0), min_size=1
    ),
    st.text("ab", max_size=40),
)
def test_viterbi_matches_greedy_bpe_for_any_vocabulary(scores, text):
    pieces = list(text)
    while merge_candidates := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in scores
    ]:
        _, index = min(merge_candidates)
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
    assert sum(StreamingViterbi(scores, merges=True).split(text), []) == pieces


@pytest.mark.parametrize("merges", [True, False])
def test_streaming_emits_pieces_with_bounded_lookahead(serialized, merges):
    text = generate_text(1, 2_000).replace(" ", "")
    emitted = ""
    char_stream = iter(text)
    for pieces in StreamingViterbi(PieceModel.parse(serialized).scores, merges).split(
        char_stream
    ):
        assert len(text) - length_hint(char_stream) - len(emitted) <= 32
        emitted += "".join(pieces)
    assert emitted == text


def test_decode_skips_null_control_and_out_of_range_ids(spark, serialized):
    rows = [(1, None), (2, []), (3, [1, 22557, None, -5, 99_999, 2]), (4, [258])]
    ids_df = spark.createDataFrame(rows, "n int, ids array<int>")
    decoded = ids_df.select("n", PieceModel.parse(serialized).decode("ids"))
    assert_rows(decoded, [(1, ""), (2, ""), (3, "Hello"), (4, "�")])


def test_empty_table(spark, serialized):
    assert not encode_documents(
        make_documents_df(spark, []), PieceModel.parse(serialized), True
    ).collect()


def test_job_matches_sentencepiece(spark, lab_dir, serialized):
    reference = SentencePieceProcessor(model_proto=serialized)
    texts = collect_rows(
        pq.read_table(f"{lab_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [(doc_id, reference.encode(text), True) for doc_id, text in texts]
    assert_rows(jobs.piece_ids(spark, lab_dir).drop("n_pieces"), expected)
