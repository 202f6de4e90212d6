"""Word hashes and the memory of words. All words are made up for the test."""

import numpy as np
import pyarrow as pa

from aidmart.llm.word_ids import WordIds
from aidmart.llm.words import split_words


def _alternating(length: int, letters: str) -> str:
    return "".join(letters[bin(k).count("1") % 2] for k in range(length))


def test_alternating_patterns_do_not_collide():
    words = [_alternating(n, letters) for n in (64, 256, 1024, 4096) for letters in ("ab", "ba", "xy", "yx")]
    assert len(set(split_words(pa.array(words)).hashes.tolist())) == len(words)


def test_case_counts_only_where_asked():
    long = pa.array(["Ab" * 100, "aB" * 100])
    assert len(set(split_words(long).hashes.tolist())) == 1
    assert len(set(split_words(long, match_case=True).hashes.tolist())) == 2


def test_memory_is_bounded_by_ids():
    memory = WordIds(lambda words: (np.zeros(1000 * len(words), np.uint32), np.full(len(words), 1000)), capacity=50_000)
    for k in range(100):
        ids, lengths = memory.look_up(split_words(pa.array([f"word{k}"])))
        assert len(ids) == 1000 and lengths.tolist() == [1000]
        assert memory._ids.nbytes <= 60_000
