"""Piece encoding against the library, text by text, and round trips."""

import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from aidmart.llm.piece_trie import PieceTrie, decode_documents, encode_documents
from aidmart.llm.queries import tokenizer_file
from aidmart.sources.tables import read_table

MODEL = tokenizer_file("piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
with open(MODEL, "rb") as model_file:
    TRIE = PieceTrie(model_file.read())


@settings(max_examples=600, deadline=None)
@given(st.lists(st.text(st.sampled_from("abehinorst  .\n1é日😀▁<s>"), max_size=30), min_size=1, max_size=4))
def test_ids_are_the_library_s(texts):
    ids, bounds = TRIE.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == LIBRARY.encode(texts)


def test_documents_and_round_trip(spark, data_root):
    own = [(-1, None, 1), (None, "", 1), (-2, "  two  spaces ", 1), (-2, "  two  spaces ", 1), (-3, "long " * 20_000 + "x" * 3_000, 1), (-4, "a▁b", 1)]
    real = read_table(spark, os.path.join(data_root, "sf0.001"), "documents").selectExpr("doc_id", "text", "1")
    docs = spark.createDataFrame(own, "doc_id long, text string, ids int").union(real)
    rows = encode_documents(docs, MODEL).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == len(own) + real.count()
    assert all(r.ids == LIBRARY.encode(texts[r.doc_id]) and r.n_tokens == len(r.ids) for r in rows)
    assert [r.doc_id for r in rows if not r.restored] == [-4]
    decoded = decode_documents(encode_documents(docs.where("doc_id >= 0"), MODEL), MODEL)
    assert all(r.text == texts[r.doc_id] for r in decoded.collect())
    assert encode_documents(docs.limit(0), MODEL).collect() == []


def test_double_spaces_are_encoded_by_words():
    text = "an  indented   line \n" * 3_000
    TRIE.encode(pa.array([text]))
    known = len(TRIE._words._keys)
    ids, _ = TRIE.encode(pa.array([text + text, " " + text]))
    assert ids.tolist() == LIBRARY.encode(text + text) + LIBRARY.encode(" " + text)
    assert len(TRIE._words._keys) <= known + 2
