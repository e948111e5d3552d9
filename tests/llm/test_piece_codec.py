"""The piece encoder against the sentencepiece library."""

import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from keyedflow.llm.piece_codec import PieceCodec, encode_texts, model_bytes, piece_digests

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
CODEC = PieceCodec(model_bytes(MODEL))
ODD = ["", " ", "   ", "a", " a ", "  two   gaps  ", "a\nb\r\n\tc", "\n", " \n ", "x▁y", "▁", "é é", "ﬁ",
       "　x", "\x00a", "\U0001F600\U00010348", "<s></s><unk><0x0A>", " " * 1000 + "a", "ab" * 5000, "1234567 3.14",
       "Ünïcödé straße ЖЖЖ 漢字かな", "a" * 3000, "    def f(x):\n        return x", "The thhe thlyin"]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(text):
    ids = CODEC.encode(text)
    assert ids == LIBRARY.encode(text)
    assert CODEC.decode(ids) == LIBRARY.decode(ids)
    assert CODEC.digest(text) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                  hashlib.sha256(LIBRARY.decode(ids).encode()).hexdigest())


@settings(max_examples=600, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" ▁\nthe andingéäñ.,1"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_random_texts(text):
    ids = CODEC.encode(text)
    assert ids == LIBRARY.encode(text)
    assert CODEC.decode(ids) == LIBRARY.decode(ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(3, 31_999), max_size=12))
def test_decode_any_ids(ids):
    assert CODEC.decode(ids) == LIBRARY.decode(ids)


def test_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    got = {r.doc_id: (r.n_tokens, r.ids_sha256) for r in piece_digests(docs, model_bytes(MODEL)).collect()}
    for r in docs.collect():
        ids = LIBRARY.encode(r.text)
        assert got[r.doc_id] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())


def test_columns_and_odd_rows(spark):
    rows = [(1, None, [9]), (None, "a b", None), (1, None, [9])]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    assert sorted((r.n_tokens, r.doc_id) for r in piece_digests(df, model_bytes(MODEL)).collect()
                  if r.doc_id) == [(0, 1), (0, 1)]
    encoded = encode_texts(df, model_bytes(MODEL))
    assert encoded.columns == ["doc_id", "text", "ids"]
    assert [r.ids for r in encoded.where("text is not null").collect()] == [LIBRARY.encode("a b")]
    assert piece_digests(df.limit(0), model_bytes(MODEL)).collect() == []
