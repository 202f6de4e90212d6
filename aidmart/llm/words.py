"""Words of whole texts as 64-bit hashes, computed on Arrow buffers without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, unless other separators are given; A to Z count as a to z, unless the case
matters. A word's hash is a polynomial in its bytes,
read off one running sum over the buffer, so the cost is a few vector operations per
byte, however many words there are. Long words could be made to collide under a polynomial
modulo a power of two, so they get a BLAKE2 digest instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
_BLOCK = 1 << 19
LONG_WORD = 128
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit affects every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_CODES = _EXACT_CODES.copy()
_FOLDED_CODES[65:91] = _EXACT_CODES[97:123]
_FOLDED = bytes(range(256)).lower()


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return tuple(
        np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(length, np.uint64(b))]))
        for b in (_BASE, pow(_BASE, -1, 1 << 64))
    )


_POWERS = _powers(2 * _BLOCK)


@dataclass(frozen=True)
class Words:
    """Words of a column of texts: text ``i`` holds words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray  # all bytes of the texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any ascending byte spans, equal to the hash of a word of the same bytes when case does not matter."""
        return _hash_spans(self.data, starts, ends, _FOLDED_CODES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each text starts (plus the end). Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = max(at + 1, int(np.searchsorted(starts, first + _BLOCK)))
        last = ends[at:stop].max()
        power, inverse = _POWERS if last - first <= 2 * _BLOCK else _powers(int(last - first))
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(codes[data[first:last]] * power[: last - first], out=sums[1:])
        a, b = starts[at:stop] - first, ends[at:stop] - first
        hashes[at:stop] = (sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)
        at = stop
    hashes = mix(hashes)
    for k in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
        word = data[starts[k] : ends[k]].tobytes()
        digest = hashlib.blake2b(word.translate(_FOLDED) if codes is _FOLDED_CODES else word, digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, match_case: bool = False) -> Words:
    """Words of every text of an Arrow string column."""
    data, offsets = text_bytes(texts)
    outside = np.zeros(256, bool)
    outside[list(separators)] = True
    inside = ~outside[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last[:-1] &= ~inside[1:]
    inner = edges[edges > 0]
    last[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = _hash_spans(data, starts, ends, _EXACT_CODES if match_case else _FOLDED_CODES)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def spaced_units(texts: pa.Array) -> Words:
    """Parts of every text between lone or first spaces of a run; further spaces of the run begin the next part."""
    data, offsets = text_bytes(texts)
    split = data == 32
    split[1:] &= data[:-1] != 32
    full = np.diff(offsets) > 0
    split[offsets[:-1][full]] = False
    at = np.flatnonzero(split)
    starts = np.sort(np.concatenate([offsets[:-1][full], at + 1]))
    ends = np.sort(np.concatenate([at, offsets[1:][full]]))
    bounds = np.concatenate([[0], np.cumsum(full + np.diff(np.searchsorted(at, offsets)))])
    return Words(data, starts, ends, bounds, _hash_spans(data, starts, ends, _EXACT_CODES))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    runs = word_runs(words.hashes, size)
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        count = end - start
        if count >= size:
            found = np.sort(runs[start : end - size + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield word_runs(words.hashes[start:end], count) if count else runs[:0]


def word_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, np.uint64(size))
    for k in range(size):
        total = total * _STEP + hashes[k : k + count]
    return mix(total)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, whatever the length of its rows."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
