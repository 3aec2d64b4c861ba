"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from campusworks.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from campusworks.llm.queries import encoded_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    records,
    read_table_rows,
)
from tests.support.compare import assert_rows, rows
from tests.support.data import make_df


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


def build_toy_model(path, model_type, extra_type=ModelProto.SentencePiece.CONTROL):
    """Build a model with a synthetic vocabulary and random scores, so a piece can score higher than its substrings."""
    rng = random.Random(model_type)
    proto = ModelProto()
    proto.trainer_spec.model_type = model_type
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    proto.pieces.add(piece="<s>", type=extra_type)
    pieces = {
        *"abc▁",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 5))) for _ in range(150)),
    }
    for piece in sorted(pieces):
        proto.pieces.add(piece=piece, score=-rng.randint(1, 12))
    path.write_bytes(proto.SerializeToString())
    return load_piece_model(str(path))


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.one_of(st.text(max_size=40), st.text("a tehn=-.\n▁é", max_size=80)),
        max_size=4,
    )
)
def test_encode_and_decode_match_sentencepiece(model, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [model.normaliser.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        model.normaliser.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_ties_and_unknown_characters_match_sentencepiece(tmp_path, kind):
    toy_model = build_toy_model(tmp_path / "toy.model", kind)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabbcc ?", k=rng.randint(0, 40))) for _ in range(1000)
    ]
    texts += ["".join(rng.choices("abc", k=3000)), "b" + "a" * 2000, "abcabbc" * 300]
    assert toy_model.encode(pa.array(texts)).to_pylist() == toy_model.normaliser.encode(
        texts
    )


def test_very_long_words_match_sentencepiece(model):
    rng = random.Random(1)
    runs = "".join(rng.choice("al") * rng.randint(100, 900) for _ in range(10))
    texts = [
        "a" * 100_001,
        "xy " + "=" * 50_000,
        " " * 5003,
        "".join(rng.choices("acgt", k=50_000)),
        runs,
    ]
    assert model.encode(pa.array(texts)).to_pylist() == model.normaliser.encode(texts)


def test_rejects_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        build_toy_model(
            tmp_path / "toy.model",
            TrainerSpec.BPE,
            ModelProto.SentencePiece.USER_DEFINED,
        )


def test_edge_case_rows_round_trip(spark, model):
    corpus = [*EDGE_CASE_ROWS, (1, "  two  spaces" + " " * 70)]
    results = records(
        decode_pieces(
            encode_pieces(
                make_documents_df(spark, corpus, "token_ids", "decoded_text"), model
            ),
            model,
        )
    )
    assert sort_rows(
        (row["doc_id"], row["decoded_text"]) for row in results
    ) == sort_rows(corpus)
    for row in results:
        assert row["token_ids"] == (
            None if row["text"] is None else model.normaliser.encode(row["text"])
        )
        assert row["n_tokens"] == len(row["token_ids"] or [])


def test_decode_handles_control_tokens_and_invalid_ids(spark, model):
    hello_ids = model.normaliser.encode("Hello")
    token_rows = [
        ([1, *hello_ids, 2],),
        ([None, -5, 10**6],),
        ([model.normaliser.piece_to_id("<0xFF>")],),
    ]
    decoded_df = decode_pieces(
        make_df(spark, "token_ids array<int>", token_rows), model
    )
    assert_rows(
        decoded_df.select("decoded_text"), [("Hello",), (" ⁇ " * 3,), ("\ufffd",)]
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        records(encode_pieces(make_documents_df(spark, []), model, decode=True)) == []
    )


def test_sample_corpus_matches_sentencepiece(spark, sample_dir, model):
    corpus = read_table_rows(sample_dir, "documents", "doc_id", "text")
    encoded = [(doc_id, model.normaliser.encode(text)) for doc_id, text in corpus]
    assert sorted(rows(encoded_documents(spark, sample_dir))) == sorted(
        (doc_id, len(ids), ids, True) for doc_id, ids in encoded
    )
