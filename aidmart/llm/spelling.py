"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Near words are found with a bit-sliced index: for each place and letter, one long integer whose bits
are the words that have the letter there. A query walks through its letters and keeps four sets as such
integers: words equal so far, and words with one letter replaced, missing or extra so far, the last two
with places shifted by one. One operation treats all words of the index at once.

An edit leaves either the first or the second half of a word as it was, so only words that share a half
meet in one index. Frequent halves are cut into parts of bounded size; every query visits all parts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmart.llm.words import by_bytes
from aidmart.operators.staging import Staging

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 5
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 400_000
# Code points of a text looked at in one go; pieces end between words.
PIECE = 1 << 20
# Words in one bit-sliced index.
INDEX_WORDS = 4096


def _pieces(text: str, gap: re.Pattern) -> Iterator[str]:
    start = 0
    while len(text) - start > PIECE:
        cut = gap.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def _count_words(slip_every: int | None):
    runs, gap = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in by_bytes(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                salt = crc32(b"" if doc_id is None else b"%d:" % doc_id)
                # Lower-casing bytes changes A to Z only.
                for piece in _pieces((text or "").encode().lower().decode(), gap):
                    for word, n in Counter(runs.findall(piece)).items():
                        if slip_every:
                            mark = crc32(word.encode(), salt)
                            if mark % slip_every == 0:
                                at = mark % len(word)
                                word = word[:at] + word[at + 1 :]
                        if len(word) >= LEAST_LETTERS:
                            held[word] += n
                    if len(held) >= HELD_WORDS:
                        yield pa.record_batch({"word": list(held), "n": list(held.values())})
                        held.clear()
        yield pa.record_batch({"word": pa.array(list(held), pa.string()), "n": pa.array(list(held.values()), pa.int64())})

    return count


def count_words(docs: DataFrame, least: int = 3, slip_every: int | None = None) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words of five letters or more that occur ``least`` times.

    Words are runs of Latin letters in whole texts, with A to Z as a to z. A NULL text has none. With
    ``slip_every`` a letter is dropped from about one in so many (document, word) pairs, always the same ones.
    """
    counted = docs.select("doc_id", "text").mapInArrow(_count_words(slip_every), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class SlicedIndex:
    """Words with counts, as one bit set per (place, letter)."""

    def __init__(self, words: list[str], counts: list[int], shorter: int):
        self.words, self.counts, self.shorter = words, counts, shorter
        self.slices: dict[tuple[int, str], int] = defaultdict(int)
        self.sizes: dict[int, int] = defaultdict(int)
        for k, word in enumerate(words):
            bit = 1 << k
            self.sizes[len(word)] |= bit
            for slot in enumerate(word):
                self.slices[slot] |= bit

    def near(self, query: str, skip_half: int | None) -> int:
        """Words at exactly one edit from ``query``, of which one has the shorter length.

        With ``skip_half`` words that share that many first letters with the query are left out.
        """
        held = self.slices.get
        same, changed, missing, extra = (1 << len(self.words)) - 1, 0, 0, 0
        skipped = 0
        for at, letter in enumerate(query):
            here, before, after = held((at, letter), 0), held((at - 1, letter), 0), held((at + 1, letter), 0)
            changed = changed & here | same & ~here
            missing = missing & before | same
            extra = (extra | same) & after
            same &= here
            if at + 1 == skip_half:
                skipped = same
        size, of_size = len(query), self.sizes.get
        found = missing & of_size(size - 1, 0) if size > self.shorter else changed & of_size(size, 0) | (extra | same) & of_size(size + 1, 0)
        return found & ~skipped


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each query the number of near words in its index, and the most frequent of them.

    Rows come sorted: those of an index first, then its queries.
    """
    block, words, counts, index = None, [], [], None
    for batch in batches:
        out = []
        for key, part, asks, half, shorter, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (key, part) != block:
                block, words, counts, index = (key, part), [], [], None
            if not asks:
                words.append(word)
                counts.append(n)
                continue
            if words == [word]:
                continue
            index = index or SlicedIndex(words, counts, shorter)
            found, near, best = index.near(word, half), 0, (0, "")
            while found:
                last = found.bit_length() - 1
                found ^= 1 << last
                near, best = near + 1, min(best, (-counts[last], words[last]))
            if near:
                out.append((word, near, -best[0], best[1]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["word", "n_near", "form_n", "form"])


def near_words(vocabulary: DataFrame, staging: Staging, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word ``form`` with ``form_n``; words without one are left out."""
    size, half = F.length("word"), F.floor(F.col("shorter") / 2).cast("int")
    bands = vocabulary.withColumn("shorter", F.explode(F.filter(F.array(size, size - 1), lambda m: m >= LEAST_LETTERS)))
    first = F.struct(F.concat(F.lit("<"), F.left("word", half)).alias("side"), F.lit(None).cast("int").alias("half"))
    last = F.struct(F.concat(F.lit(">"), F.right("word", F.col("shorter") - half)).alias("side"), half.alias("half"))
    sides = bands.withColumn("s", F.explode(F.array(first, last)))
    rows = sides.select(F.concat_ws(":", "shorter", "s.side").alias("key"), "s.half", "shorter", "word", "n")
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > index_words)
    crowded = staging.save(sizes.select("key", F.ceil(F.col("held") / index_words).alias("parts")), "crowded")
    rows = rows.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    places = F.array(F.struct(F.pmod(F.xxhash64("word"), "parts").alias("part"), F.lit(False).alias("asks")))
    visits = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.lit(True).alias("asks")))
    rows = rows.withColumn("p", F.explode(F.concat(places, visits))).select("key", "p.part", "p.asks", "half", "shorter", "word", "n")
    met = rows.repartition("key", "part").sortWithinPartitions("key", "part", "asks").mapInArrow(_meet, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select("word", "n_near", (-F.col("b.less")).alias("form_n"), "b.form")


def group_variants(vocabulary: DataFrame, staging: Staging | None = None, index_words: int = INDEX_WORDS) -> DataFrame:
    """Each word with its more frequent spelling, and the one at the end of that chain.

    ``vocabulary`` has distinct words ``word`` of at least five letters and counts ``n``. Near words differ by
    exactly one letter inserted, deleted or replaced. ``form`` is the most frequent near word (of several the
    first in code-point order) if it occurs at least twice as often, else NULL, and ``form_n`` its count.
    ``root`` is reached by following forms, the word itself without one. An empty vocabulary gives no rows.
    """
    staging = staging or Staging(vocabulary.sparkSession, "spelling")
    vocabulary = staging.save(vocabulary.select("word", "n"), "vocabulary")
    near = vocabulary.join(near_words(vocabulary, staging, index_words), "word", "left")
    leads = F.col("form_n") >= 2 * F.col("n")
    words = staging.save(near.select(
        "word", F.when(leads, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form_n")).alias("form_n"),
    ), "words")
    # Each step doubles the way, and counts double along it, so few steps reach every root.
    roots, step = words.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staging.save(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), f"roots_{step}")
        roots, step = moved.select("word", "root"), step + 1
        if not moved.where("further is not null").take(1):
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
