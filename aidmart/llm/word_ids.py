"""Token ids of texts put together from the ids of their distinct words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from aidmart.llm.words import Words


class WordIds:
    """Remembers the token ids of words, found by the words' 64-bit hashes.

    ``encode`` turns a list of distinct words into all their ids, one after the other, and the
    number of ids of each. Beyond ``capacity`` bytes the memory starts afresh, so a task's
    memory stays bounded on any corpus, also where texts without spaces count as one word each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], capacity: int = 64 << 20):
        self._encode, self._capacity = encode, capacity
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._starts = self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, lengths = self._encode(words)
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._starts = np.insert(self._starts, at, starts)
        self._lengths = np.insert(self._lengths, at, lengths)
        self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all words in order, and the number of ids of each word."""
        if sum(a.nbytes for a in (self._keys, self._starts, self._lengths, self._ids)) > self._capacity:
            self._forget()
        keys, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(keys, self._keys, assume_unique=True))
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(keys[new], [data[a:b].decode() for a, b in spans])
        at = np.searchsorted(self._keys, keys)
        lengths = self._lengths[at][inverse]
        shift = self._starts[at][inverse] - np.cumsum(lengths) + lengths
        return self._ids[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths
