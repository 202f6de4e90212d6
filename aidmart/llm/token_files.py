"""Token ids of a corpus as flat binary files for memory-mapped training readers.

A folder holds three little-endian files per partition, in ascending ``doc_id`` order:

* ``<part>.tokens``: all ids, as unsigned 16-bit integers if the vocabulary fits, else 32-bit;
* ``<part>.offsets``: unsigned 64-bit, where each document starts within the partition, plus the end;
* ``<part>.docs``: signed 64-bit document ids.

The ``bases`` table has one row per partition with the documents and tokens before it, from
prefix sums of the partitions' counts. A document's place in the corpus is its partition's base
plus its offset, so partitions are written independently and never rewritten.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aidmart.llm.word_ids import WordIds
from aidmart.llm.words import Words, by_bytes, split_words, text_bytes

# Stands for a missing document id in the files.
NO_ID = -(1 << 63)
# Bytes that can end or start a white-space character in UTF-8. Some also belong to letters.
_MAY_END_SPACE, _MAY_START_SPACE = np.zeros(256, bool), np.zeros(256, bool)
_MAY_END_SPACE[[*range(9, 14), *range(28, 33), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_MAY_START_SPACE[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_BASES = "part long, docs long, tokens long"


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The tokenizer splits a text before every lone space and never merges across a split, so a
    text's ids are those of its first word and of all others with the space before them. Texts
    where that does not hold go to the tokenizer whole.
    """

    def __init__(self, tokenizer: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        self._widths = np.zeros(self.size, np.int64)
        self._widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._words = WordIds(self._spaced)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _spaced(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that follow a space, from a few long texts made of them."""
        groups = [words[k : k + 4000] for k in range(0, len(words), 4000)]
        ids = np.concatenate(self._whole([" " + " ".join(g) for g in groups]))
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        return ids, np.diff(np.searchsorted(np.cumsum(self._widths[ids]), ends, "right"), prepend=0)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, without added special tokens."""
        words = split_words(texts, separators=b" ", match_case=True)
        data, offsets = text_bytes(texts)
        spaced = np.ones(len(words), bool)
        spaced[np.isin(words.starts, offsets)] = False
        known = Words(data, words.starts[spaced], words.ends[spaced], words.bounds, words.hashes[spaced])
        ids, lengths = self._words.look_up(known)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(spaced)])[words.bounds]]

        entangled = _entangled(data, offsets)
        leads = [
            data[a:b].tobytes().decode() if whole else data[a : words.ends[w]].tobytes().decode() if w < v and words.starts[w] == a else ""
            for a, b, w, v, whole in zip(offsets[:-1], offsets[1:], words.bounds[:-1], words.bounds[1:], entangled)
        ]
        for lead, start, end, whole in zip(self._whole(leads), ends[:-1], ends[1:], entangled):
            yield lead if whole else np.concatenate([lead, ids[start:end]])


def _entangled(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts with a space that touches another, ends the text or stands between white space."""
    found = np.zeros(len(offsets) - 1, bool)
    at = np.flatnonzero(data == 32)
    before, after = data[np.maximum(at - 1, 0)], data[np.minimum(at + 1, len(data) - 1)] if len(data) else at
    twice = (after == 32) & (at + 1 < len(data))
    at = at[twice | (_MAY_END_SPACE[before] & _MAY_START_SPACE[after])]
    found[np.searchsorted(offsets, at, "right") - 1] = True
    full = np.flatnonzero(np.diff(offsets))
    found[full[data[offsets[1:][full] - 1] == 32]] = True
    return found


@lru_cache(maxsize=1)
def _encoder(tokenizer: bytes) -> WordEncoder:
    return WordEncoder(tokenizer)


def _place(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


def _write_part(path: str, tokenizer: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _place(path)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        encoder = _encoder(tokenizer)
        kind = np.dtype("<u2") if max(encoder.size, end_id + 1) <= 1 << 16 else np.dtype("<u4")
        names = {k: f"{folder}/{part:08d}.{k}" for k in ("tokens", "offsets", "docs")}
        files = {k: store.open_output_stream(f"{name}.{attempt}") for k, name in names.items()}
        docs = tokens = 0
        files["offsets"].write(np.zeros(1, "<u8"))
        for batch in by_bytes(batches, "text"):
            found = [np.append(ids, end_id).astype(kind) for ids in encoder.encode(batch.column("text"))]
            ends = tokens + np.cumsum([len(ids) for ids in found])
            files["tokens"].write(np.concatenate(found))
            files["offsets"].write(ends.astype("<u8"))
            files["docs"].write(np.array([NO_ID if i is None else i for i in batch.column("doc_id").to_pylist()], "<i8"))
            docs, tokens = docs + len(found), int(ends[-1])
        for k, file in files.items():
            file.close()
            store.move(f"{names[k]}.{attempt}", names[k])
        yield pa.record_batch({"part": [part], "docs": [docs], "tokens": [tokens]})

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) into a new folder ``path``.

    ``end_id`` follows each document. Other columns are ignored; a NULL text is empty and holds
    the end id alone; repeated ids keep a document each; rows without an id come first. An
    empty table gives no documents. ``path`` must be reachable by all executors. A task writes
    under names of its own and renames them at the end, so a repeated task replaces its files whole.
    """
    store, folder = _place(path)
    store.create_dir(folder)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    counts = ordered.mapInArrow(_write_part(path, Path(tokenizer_path).read_bytes(), end_id), _BASES)
    counts.write.parquet(f"{path}/counts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = docs.sparkSession.read.schema(_BASES).parquet(f"{path}/counts").withColumns({
        "first_doc": F.coalesce(F.sum("docs").over(before), F.lit(0)),
        "first_token": F.coalesce(F.sum("tokens").over(before), F.lit(0)),
    })
    bases.write.parquet(f"{path}/bases")


def open_part(path: str, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, offsets and tokens of one partition; memory-mapped where the store is a local or mounted folder."""
    store, folder = _place(path)
    found = []
    for name, kind in (("docs", "<i8"), ("offsets", "<u8"), ("tokens", "")):
        file = f"{folder}/{part:08d}.{name}"
        size = store.get_file_info(file).size
        if name == "tokens":
            kind = f"<u{size // int(found[1][-1])}" if len(found[1]) > 1 else "<u2"
        if not size:
            found.append(np.zeros(0, kind))
        elif isinstance(store, pafs.LocalFileSystem):
            found.append(np.memmap(file, kind, "r"))
        else:
            with store.open_input_file(file) as opened:
                found.append(np.frombuffer(opened.read_buffer(), kind))
    return tuple(found)


def _describe(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            docs, offsets, tokens = open_part(path, row["part"])
            for a in range(0, len(docs), 10_000):
                ends = offsets[a : a + 10_001].astype(np.int64)
                yield pa.record_batch({
                    "doc_id": pa.array([None if i == NO_ID else i for i in docs[a : a + 10_000].tolist()], pa.int64()),
                    "start": ends[:-1] + row["first_token"],
                    "n_tokens": np.diff(ends),
                    "ids_crc32": pa.array([zlib.crc32(tokens[s:e].astype("<u4")) for s, e in zip(ends, ends[1:])], pa.int64()),
                })

    return run


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens before it in the corpus), ``n_tokens`` and ``ids_crc32`` of each document, read from the files.

    ``ids_crc32`` is the unsigned CRC-32 of the document's ids as little-endian unsigned 32-bit integers.
    """
    bases = spark.read.schema(f"{_BASES}, first_doc long, first_token long").parquet(f"{path}/bases")
    return bases.repartition(max(1, bases.count())).mapInArrow(
        _describe(path), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
