"""Benchmark items inside training documents: BM25 retrieval with block-max WAND, then an overlap check.

The test items are the indexed side and every passage of every document is a query. An item's
score for a passage is the BM25 weight of the terms they share, as a part of the item's full
weight, so one threshold fits all items; an item longer than a passage is indexed in parts. Three bounds keep nearly all passages from
being scored: terms that many items hold cannot reach the threshold by themselves; a passage's
remaining terms have a highest possible score; and so has each block of items, whose postings are
only read when it can reach the threshold. Many items are searched with several indexes, one after the
other; weights of terms always follow from all items, so that the number of indexes changes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmart.llm.words import by_bytes, shingle_sets, split_words, word_runs

PASSAGE_WORDS, STEP_WORDS = 96, 32
BLOCK_ITEMS = 8
# Items of one index, at most; more items are searched with several indexes, one after the other.
INDEX_ITEMS = 50_000
# Rows of numbers that one step of a search holds, about; more passages take more steps.
PART_ROWS = 1_000_000
_LAST_SENTENCE = re.compile(r"(?s)^(.*[.!?])\s+(\S.*)$")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    lengths = ends - starts
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


@dataclass(frozen=True)
class ItemIndex:
    """Postings of all terms by item, with the highest weight of each term overall and per block of items."""

    item_ids: np.ndarray  # of each entry; long items have several entries
    first: np.ndarray  # the item's first entry
    lengths: np.ndarray  # words of the whole item
    terms: np.ndarray  # sorted hashes
    bounds: np.ndarray  # postings of term t: bounds[t] to bounds[t + 1], by item
    spans: np.ndarray  # blocks of term t: spans[t] to spans[t + 1]
    blocks: np.ndarray
    block_weights: np.ndarray  # highest weight of the term in the block
    postings: np.ndarray  # postings of the term in its block k: postings[k] to postings[k + 1]
    items: np.ndarray
    weights: np.ndarray
    rare_weights: np.ndarray  # highest weight per term, 0 for terms that many items hold
    common_weight: float  # most that the other terms can add to any item
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    threshold: float

    def search(self, passages: np.ndarray, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Passages, items and scores of all pairs that reach the threshold, in parts of bounded size.

        The input lists the distinct terms of each passage, by ascending passage.
        """
        if not len(terms):
            return
        size = int(self.blocks.max()) + 1
        first = np.concatenate([[True], passages[1:] != passages[:-1]])
        starts = np.flatnonzero(first)
        part = np.cumsum(self.spans[terms + 1] - self.spans[terms] + size * first)[starts] // PART_ROWS
        cuts = [0, *starts[1:][np.diff(part) > 0].tolist(), len(terms)]
        for a, b in zip(cuts, cuts[1:]):
            at = _ranges(self.spans[terms[a:b]], self.spans[terms[a:b] + 1])
            slot = np.repeat(np.cumsum(first[a:b]) - 1, self.spans[terms[a:b] + 1] - self.spans[terms[a:b]]) * size + self.blocks[at]
            live = np.bincount(slot, self.block_weights[at]) >= self.threshold - 1e-9
            place = np.cumsum(live) - 1  # of each block that can reach the threshold, among those
            at, slot = at[live[slot]], slot[live[slot]]
            read = _ranges(self.postings[at], self.postings[at + 1])
            row = np.repeat(place[slot], self.postings[at + 1] - self.postings[at]) * BLOCK_ITEMS + self.items[read] % BLOCK_ITEMS
            total = np.bincount(row, self.weights[read])
            found = np.flatnonzero(total >= self.threshold)
            owner, block = np.divmod(np.flatnonzero(live)[found // BLOCK_ITEMS], size)
            yield passages[a:b][first[a:b]][owner], block * BLOCK_ITEMS + found % BLOCK_ITEMS, total[found]


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item: its last sentence is the answer; a single sentence is both."""
    found = _LAST_SENTENCE.match(text.strip())
    return (found[1], found[2]) if found else (text, text)


def _entries(items: Iterable[tuple[int, str]]) -> list[tuple[int, str, int, str, int]]:
    """Item id, text, words, part of the text and first entry of each part that is indexed."""
    entries: list[tuple[int, str, int, str, int]] = []
    for item_id, text in items:
        words, first = (text or "").split(), len(entries)
        for k in range(0, len(words), PASSAGE_WORDS - STEP_WORDS):
            entries.append((item_id, text, len(words), " ".join(words[k : k + PASSAGE_WORDS - STEP_WORDS]), first))
    return entries


def _postings(entries: list[tuple[int, str, int, str, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms, then term number, entry and count of each posting, and the entries' lengths."""
    words = split_words(pa.array([e[3] for e in entries], pa.string()))
    lengths = np.diff(words.bounds)
    terms, inverse = np.unique(words.hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(entries)), lengths)
    pairs, counts = np.unique(inverse * max(1, len(entries)) + owner, return_counts=True)
    return terms, *np.divmod(pairs, max(1, len(entries))), counts, lengths


@dataclass(frozen=True)
class TermStatistics:
    """What BM25 needs to know of all items: how many entries hold each term, their number and words."""

    terms: np.ndarray
    holders: np.ndarray
    entries: int
    words: int

    @staticmethod
    def of(parts: Iterable[list[tuple[int, str]]]) -> TermStatistics:
        terms, holders, entries, total = np.empty(0, np.uint64), np.empty(0, np.int64), 0, 0
        for items in parts:
            found, term, _, _, lengths = _postings(_entries(items))
            terms, at = np.unique(np.concatenate([terms, found]), return_inverse=True)
            held = np.concatenate([holders, np.bincount(term, minlength=len(found))])
            holders = np.bincount(at, held, len(terms)).astype(np.int64)
            entries, total = entries + len(lengths), total + int(lengths.sum())
        return TermStatistics(terms, holders, entries, total)


def build_index(
    items: list[tuple[int, str]], threshold: float, statistics: TermStatistics | None = None, k1: float = 1.2, b: float = 0.75
) -> ItemIndex:
    """Index (id, text) pairs; items without words are left out. ``statistics`` are those of all items, by default these."""
    statistics = statistics or TermStatistics.of([items])
    entries = _entries(items)
    terms, term, item, counts, lengths = _postings(entries)
    everywhere = statistics.holders[np.searchsorted(statistics.terms, terms)]
    rarity = np.log1p((statistics.entries - everywhere + 0.5) / (everywhere + 0.5))
    weights = rarity[term] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * lengths[item] / max(1.0, statistics.words / max(1, statistics.entries))))
    weights = weights / np.bincount(item, weights, minlength=max(1, len(entries)))[item]
    holders = np.bincount(term, minlength=len(terms))
    bounds = np.concatenate([[0], np.cumsum(holders)]).astype(np.int64)
    block = item // BLOCK_ITEMS
    starts = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (block[1:] != block[:-1])])) if len(term) else np.empty(0, np.int64)

    # The most frequent terms that together stay below half the threshold for every item.
    order = np.argsort(-holders, kind="stable")
    place = np.empty(len(terms), np.int64)
    place[order] = np.arange(len(terms))
    by_item = np.lexsort((place[term], item))
    sums = np.cumsum(weights[by_item]) - np.concatenate([[0], np.cumsum(np.bincount(item, weights, minlength=len(entries)))])[item[by_item]]
    too_much = place[term][by_item][sums > threshold / 2]
    common = place < (too_much.min() if len(too_much) else len(terms))
    highest = np.maximum.reduceat(weights, bounds[:-1]) if len(terms) else weights
    parts = [split_item(e[1]) for e in entries]
    questions, answers = (list(shingle_sets(split_words(pa.array([p[k] for p in parts], pa.string())), 3)) for k in (0, 1))
    return ItemIndex(
        np.array([e[0] for e in entries], np.int64), np.array([e[4] for e in entries], np.int64),
        np.array([e[2] for e in entries], np.int64), terms, bounds, np.searchsorted(starts, bounds), block[starts],
        np.maximum.reduceat(weights, starts) if len(starts) else weights, np.append(starts, len(term)), item, weights, np.where(common, 0.0, highest),
        threshold / 2, questions, answers, threshold,
    )


def _overlap(part: np.ndarray, found: np.ndarray) -> float:
    return float(np.isin(part, found, assume_unique=True).mean())


def find_items(texts: pa.Array, index: ItemIndex, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """(text number, item number, score, question overlap, answer overlap) of every item that a text holds."""
    if not len(index.terms):
        return
    words = split_words(texts)
    at = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[at] == words.hashes)
    term = at[known]
    rare = np.concatenate([[0.0], np.cumsum(index.rare_weights[term])])
    counts = np.diff(words.bounds)
    passages = np.where(counts > 0, np.maximum(0, -(-(counts - PASSAGE_WORDS) // STEP_WORDS)) + 1, 0)
    owner = np.repeat(np.arange(len(counts)), passages)
    number = np.arange(passages.sum()) - np.repeat(np.cumsum(passages) - passages, passages)
    start = words.bounds[owner] + number * STEP_WORDS
    end = np.minimum(start + PASSAGE_WORDS, words.bounds[owner + 1])
    low, high = np.searchsorted(known, start), np.searchsorted(known, end)
    open_ = np.flatnonzero(rare[high] - rare[low] >= index.threshold - index.common_weight - 1e-9)
    # A term counts where it first stands in its passage: where the same word before it lies outside.
    order = np.argsort(term, kind="stable")
    before = np.full(len(term), -1)
    before[order[1:]] = np.where(term[order[1:]] == term[order[:-1]], order[:-1], -1)
    word = _ranges(low[open_], high[open_])
    passage = np.repeat(open_, high[open_] - low[open_])
    distinct = before[word] < low[passage]
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for ks, items, scores in index.search(passage[distinct], term[word[distinct]]):
        for k, item, score in zip(ks.tolist(), items.tolist(), scores.tolist()):
            key = (int(owner[k]), int(index.first[item]))
            if key in best and best[key][0] >= score:
                continue
            reach = int(index.lengths[item])
            near = words.hashes[max(words.bounds[owner[k]], start[k] - reach) : min(words.bounds[owner[k] + 1], end[k] + reach)]
            region = np.unique(np.concatenate([word_runs(near, size) for size in (1, 2, 3)]))
            question, answer = _overlap(index.questions[item], region), _overlap(index.answers[item], region)
            if min(question, answer) >= overlap:
                best[key] = (score, question, answer)
    for (text, item), found in sorted(best.items()):
        yield (text, item, *found)


def _report(index: ItemIndex, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            found = list(find_items(batch.column("text"), index, overlap))
            if found:
                text, item, score, question, answer = zip(*found)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(text)), "item_id": index.item_ids[list(item)],
                    "score": pa.array(score), "question_overlap": pa.array(question), "answer_overlap": pa.array(answer),
                })

    return run


def _keep_clean(index: ItemIndex, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            clean = np.ones(batch.num_rows, bool)
            clean[[text for text, *_ in find_items(batch.column("text"), index, overlap)]] = False
            yield batch.filter(pa.array(clean))

    return run


def _indexes(items: DataFrame, threshold: float, index_items: int) -> Iterator[ItemIndex]:
    """Indexes of a bounded number of items each; benchmarks of usual size need one."""
    named = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    parts = -(-named.count() // index_items) or 1

    def rows(part: int) -> list[tuple[int, str]]:
        return sorted(map(tuple, named.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()))

    statistics = TermStatistics.of(map(rows, range(parts))) if parts > 1 else None
    for part in range(parts):
        yield build_index(rows(part), threshold, statistics)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.6, index_items: int = INDEX_ITEMS) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` per leaked item and document row.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns are
    ignored. Every passage of every whole text is searched. An item counts as leaked if a passage
    scores at least ``threshold`` and the text around it holds at least ``overlap`` of the three-word
    runs of both question and answer. NULL and empty texts hold nothing; items without an id or
    words are left out; repeated documents are reported each; without items the result is empty.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    source = docs.select("doc_id", "text")
    found = [source.mapInArrow(_report(index, overlap), schema) for index in _indexes(items, threshold, index_items)]
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.union(more)
    return leaks


def drop_leaked(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.6, index_items: int = INDEX_ITEMS) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text holds no item of ``items`` by the rule of :func:`find_leaks`."""
    for index in _indexes(items, threshold, index_items):
        docs = docs.mapInArrow(_keep_clean(index, overlap), docs.schema)
    return docs
