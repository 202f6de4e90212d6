"""Token counts of whole texts with a SentencePiece model, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmart.llm.words import by_bytes

# Texts longer than this are encoded in parts, so one long text costs no more memory than many short ones.
PART_CHARS = 50_000
# A single space between other characters: the model starts a piece there and no piece reaches across it.
_SAFE = re.compile(r"(?<=[!-~]) (?=[!-~])")


@lru_cache(maxsize=2)
def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def split_safely(text: str, size: int = PART_CHARS) -> list[str]:
    """Parts whose tokens, one after the other, are those of the text.

    The space at a cut is left out: the model puts one before every text it is given. A text
    without safe places stays whole.
    """
    parts, start = [], 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def _count(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_model(model)
        for batch in by_bytes(batches, "text", 1 << 20):
            texts = pc.fill_null(batch.column("text"), "")
            parts = [split_safely(t) for t in texts.to_pylist()]
            lengths = np.array([len(ids) for ids in encoder.encode([p for ps in parts for p in ps], num_threads=1)], np.int64)
            first = np.cumsum([0, *(len(ps) for ps in parts[:-1])])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": np.add.reduceat(lengths, first),
            })

    return run


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL text counts as
    empty: 0 bytes, 0 tokens. Repeated rows and rows without an id give a row each. The model
    file is read once, by the caller, and sent to the tasks.
    """
    counted = docs.select("doc_id", "text").mapInArrow(
        _count(Path(model_path).read_bytes()), "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
