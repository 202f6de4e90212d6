"""SentencePiece encoding and decoding with a byte-pair model: one forward pass over a trie of words.

A forward pass keeps, for each prefix of a word, the best way to end it: its last piece and where
that piece starts. The state of a prefix depends on the prefix alone, so words sorted into a trie
share it, and a depth-first walk computes it once for each distinct prefix.

The pieces of a byte-pair model come from merges in a fixed order, not from the largest sum of
scores. The pass therefore admits a piece only where the merges would leave its border with the
piece before it standing; exactly one piece per prefix remains, and the result is the library's.
"""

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

from aidmart.llm.word_ids import WordIds
from aidmart.llm.words import by_bytes, spaced_units

MARK = "▁"
# Pairs of pieces whose border is remembered, at most.
KNOWN_BORDERS = 500_000
_BYTE = re.compile("<0x([0-9A-F]{2})>")


class PieceTrie:
    """Encoder and decoder for the vocabulary of one model.

    Texts are encoded in parts, each from a space that follows another character. The vocabulary
    must not hold pieces that reach over such a place.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
        plain = [i for i in range(len(pieces)) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self._ids = {pieces[i]: i for i in plain}
        if any(MARK in piece.lstrip(MARK) for piece in self._ids):
            raise ValueError("the model has pieces that join words")
        self._order = {pieces[i]: (-library.get_score(i), i) for i in plain}
        self._bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._longest = max(map(len, self._ids))
        self._stands: dict[tuple[str, str], bool] = {}
        spelled = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace(MARK, " ").encode() if p in self._ids else b"" for p in pieces]
        self._widths = np.array([len(s) for s in spelled], np.int64)
        self._spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self._starts = np.cumsum(self._widths) - self._widths
        self._words = WordIds(self._encode_words)

    def _border_stands(self, left: str, right: str) -> bool:
        """Whether the merges of ``left + right`` end with these two pieces."""
        if left + right in self._order:
            return False
        order, parts, border = self._order, [*left, *right], len(left)
        ranks = [order.get(a + b) for a, b in zip(parts, parts[1:])]
        while live := [(r, k) for k, r in enumerate(ranks) if r]:
            k = min(live)[1]
            if k == border - 1:
                return False
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            border -= k < border
            del ranks[k]
            if k:
                ranks[k - 1] = order.get(parts[k - 1] + parts[k])
            if k < len(ranks):
                ranks[k] = order.get(parts[k] + parts[k + 1])
        return True

    def _extend(self, word: str, pieces: list[str]) -> None:
        """Carry the forward pass on to the end of ``word``. ``pieces[d]`` is the last piece of its first ``d`` characters."""
        ids, stands = self._ids, self._stands
        for end in range(len(pieces), len(word) + 1):
            for start in range(max(0, end - self._longest), end):
                piece = word[start:end]
                if piece in ids:
                    if not start:
                        break
                    border = (pieces[start], piece)
                    if border not in stands:
                        stands[border] = self._border_stands(*border)
                    if stands[border]:
                        break
            pieces.append(word[start:end])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words with their mark, in the order given; words that share a prefix share its states."""
        found: list[list[int]] = [[]] * len(words)
        last, pieces = "", [""]
        if len(self._stands) > KNOWN_BORDERS:
            self._stands.clear()
        for at in sorted(range(len(words)), key=words.__getitem__):
            word = MARK + words[at].replace(" ", MARK)
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del pieces[shared + 1 :]
            self._extend(word, pieces)
            found[at] = self._trace(pieces)
            last = word
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _trace(self, pieces: list[str]) -> list[int]:
        """Ids along the best path, read from the end; a character without a piece gives its bytes."""
        ids, end = [], len(pieces) - 1
        while end:
            piece = pieces[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [self._bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in order, and where each text starts (plus the end)."""
        units = spaced_units(pc.replace_substring(texts, MARK, " "))
        ids, lengths = self._words.look_up(units)
        return ids, np.concatenate([[0], np.cumsum(lengths)])[units.bounds]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Texts of id sequences; the space that encoding puts before a text is left out."""
        widths = self._widths[ids]
        ends = np.cumsum(widths)
        data = self._spelled[np.repeat(self._starts[ids] - ends + widths, widths) + np.arange(ends[-1] if len(ends) else 0)]
        edges = np.concatenate([[0], ends])[bounds]
        lead = edges[:-1][np.diff(edges) > 0]
        kept = np.ones(len(data), bool)
        kept[lead[data[lead] == 32]] = False
        edges = np.concatenate([[0], np.cumsum(kept)])[edges]
        found = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data[kept])])
        return pa.array([t.decode(errors="replace") for t in found.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def load_trie(model: bytes) -> PieceTrie:
    return PieceTrie(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``restored`` for every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``ids`` are those of the
    SentencePiece library for the whole text, without begin or end. ``restored`` tells whether
    decoding them gives the text back; it fails only for texts that hold the mark ``▁`` itself.
    A NULL text is empty and has no ids. Repeated rows give a row each.
    """
    model = Path(model_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = load_trie(model)
        for batch in by_bytes(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "").cast(pa.string())
            ids, bounds = trie.encode(texts)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": np.diff(bounds),
                "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32)),
                "restored": pc.equal(trie.decode(ids, bounds), texts),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; NULL ids give an empty text."""
    model = Path(model_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = load_trie(model)
        for batch in batches:
            lists = pc.fill_null(batch.column("ids"), [])
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
            ids = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": trie.decode(ids, bounds)})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
