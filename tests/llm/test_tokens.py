"""Token counts and token files against the tokenizer libraries, text by text."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from aidmart.llm.queries import tokenizer_file
from aidmart.llm.token_counts import count_tokens, split_safely
from aidmart.llm.token_files import describe_token_files, write_token_files
from aidmart.sources.tables import read_table

TEXTS = [
    "", None, " ", "  two  spaces ", "a\n \nb \n c", "tab\t x", "x <|endoftext|> y<|endoftext|>", "<s> </s> <unk> ▁ a ▁", "é ß 日本 😀   z",
    "I'll don't  we've\r\n", "word " * 30_000, "w" * 70_000, " x  y", " lead", "trail ", "a \x1c b", "0 1  22   333",
]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    rows = [(k if k != 3 else None, t, "x") for k, t in enumerate(TEXTS)] + [(5, TEXTS[5], "x")]
    own = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    real = read_table(spark, os.path.join(data_root, "sf0.001"), "documents").selectExpr("doc_id + 100", "text", "'x'")
    return own.union(real).repartition(4)


def test_counts_are_the_library_s(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    wanted = [(i, len(t.encode()), len(model.encode(t)), len(model.encode(t)) > 10) for i, t in texts]
    assert sorted(map(tuple, count_tokens(docs, path, 10).collect()), key=str) == sorted(wanted, key=str)


def test_parts_keep_the_tokens(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for text in filter(None, TEXTS):
        assert [i for p in split_safely(text, 5) for i in model.encode(p)] == model.encode(text)


def test_files_hold_the_library_s_ids(spark, docs, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    write_token_files(docs, str(tmp_path / "tokens"), path, end_id=2)
    found = describe_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    texts, start = {r.doc_id: r.text or "" for r in docs.collect()}, 0
    for row in found:
        ids = np.array([*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids)), repr(texts[row.doc_id][:40])
        start += len(ids)


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, tokenizer_file("piece_bpe_32k.model")).collect() == []
    write_token_files(none, str(tmp_path / "tokens"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert describe_token_files(spark, str(tmp_path / "tokens")).collect() == []
