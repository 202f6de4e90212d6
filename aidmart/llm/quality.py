"""Document quality on an ordered scale: cumulative-link regression on hashed text.

All grades share one set of weights, and ordered thresholds cut the score into grades:
P(grade > k) = logistic(score - threshold k). A document gets its expected grade and the
probability of the top grade, by which documents are selected.

Features are the words of the whole text and their first five bytes, each hashed into slots of its own
for occurring once, twice and three times (insults come in numbers, look-alikes alone), and a few shares
that describe the text's shape.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmart.llm.words import Words, by_bytes, split_words

SLOTS = 1 << 18
STEM_BYTES = 5
SHAPES = 6
# Standard errors by which a word's share must differ between grades to get a weight.
CLEAR = 6.0
# Slot of a feature that occurs at least so many times: (times, factor, shift).
REPEATS = ((2, 7, 3), (3, 13, 5))
RIDGE = 1e-3
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_SIGN = np.zeros(256, bool)
_SIGN[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def _shares(words: Words) -> np.ndarray:
    """For each text: shares of repeated words, of words ending in two signs, of lone signs and of words
    in capitals, the share of distinct words, and 1 for a text with words."""
    if not len(words):
        return np.zeros((len(words.bounds) - 1, SHAPES))
    last, length = words.ends - 1, words.ends - words.starts
    signs = _SIGN[words.data[last]]
    flags = [
        np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]]),
        signs & (length > 2) & _SIGN[words.data[last - 1]],
        signs & (length == 1),
        _UPPER[words.data[words.starts]] & (length > 1) & _UPPER[words.data[np.minimum(words.starts + 1, last)]],
    ]
    count = np.maximum(np.diff(words.bounds), 1)
    sums = [np.concatenate([[0], np.cumsum(f)])[words.bounds] for f in flags]
    owner = np.repeat(np.arange(len(count)), np.diff(words.bounds))
    pairs = np.unique((words.hashes % np.uint64(SLOTS)).astype(np.int64) + owner * SLOTS)
    distinct = np.bincount(pairs // SLOTS, minlength=len(count))
    return np.column_stack([*(np.diff(s) / count for s in sums), distinct / count, np.diff(words.bounds) > 0])


def _slots(words: Words) -> np.ndarray:
    """Slots of all words, followed by those of their stems."""
    stems = words.span_hashes(words.starts, np.minimum(words.ends, words.starts + STEM_BYTES))
    return np.concatenate([words.hashes, stems * np.uint64(3)]) % np.uint64(SLOTS)


def _text_slots(words: Words, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of each distinct feature; with weights, those without any may be left out."""
    slots = _slots(words).astype(np.int64)
    owner = np.tile(np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)), 2)
    if weights is not None:
        every = np.arange(SLOTS)
        used = weights != 0
        for _, factor, shift in REPEATS:
            used = used | (weights[(every * factor + shift) % SLOTS] != 0)
        slots, owner = slots[used[slots]], owner[used[slots]]
    found, times = np.unique(owner * SLOTS + slots, return_counts=True)
    owner, slots = np.divmod(found, SLOTS)
    again = [(owner * SLOTS + (slots * factor + shift) % SLOTS)[times >= least] for least, factor, shift in REPEATS]
    return np.divmod(np.unique(np.concatenate([found, *again])), SLOTS)


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    shape_weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) of each text, one column for each k."""
        words = split_words(texts)
        owner, slots = _text_slots(words, self.weights)
        score = np.bincount(owner, self.weights[slots], len(texts)) + _shares(words) @ self.shape_weights
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds, -30, 30)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        words = split_words(batch.column("text"))
        owner, slots = _text_slots(words)
        offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        shares = pa.FixedSizeListArray.from_arrays(_shares(words).ravel(), SHAPES).cast(pa.list_(pa.float64()))
        yield pa.record_batch({
            "grade": batch.column("grade"), "shares": shares,
            "slots": pa.ListArray.from_arrays(offsets, slots.astype(np.int32)),
        })


def train_grades(docs: DataFrame, ratings: DataFrame, per_grade: int = 2500, steps: int = 500, least_docs: int = 5) -> GradeModel:
    """Fit the model on rated documents, at most ``per_grade`` of each grade, chosen by a hash of their id.

    ``ratings`` has ``doc_id`` and ``grade`` (0, 1, ...); rows with a NULL are left out. Features of
    fewer than ``least_docs`` of the chosen documents, or equally common in all grades, get no weight. Without ratings every document
    gets the top grade.
    """
    rated = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
    top = rated.agg(F.max("grade")).first()[0] or 0
    chosen = [rated.where(F.col("grade") == g).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_grade) for g in range(top + 1)]
    sample = chosen[0]
    for more in chosen[1:]:
        sample = sample.union(more)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "grade")
    rows = texts.mapInArrow(_features, "grade int, shares array<double>, slots array<int>").toArrow()
    grades = rows["grade"].to_numpy().astype(np.int64)
    if not top or not len(grades):
        return GradeModel(np.zeros(SLOTS), np.zeros(SHAPES), np.full(max(1, top), -30.0))
    slots = rows["slots"].combine_chunks()
    owner = np.repeat(np.arange(len(grades)), np.diff(slots.offsets.to_numpy()))
    slots = slots.flatten().to_numpy()
    known = _telling(owner, slots, grades, top, least_docs)
    owner, slots = owner[known[slots]], slots[known[slots]]
    shares = rows["shares"].combine_chunks().flatten().to_numpy().reshape(-1, SHAPES)
    return _fit(owner, slots, shares, grades, top, steps)


def _telling(owner: np.ndarray, slots: np.ndarray, grades: np.ndarray, top: int, least_docs: int) -> np.ndarray:
    """Slots in at least ``least_docs`` texts whose share differs clearly between one grade and the others."""
    held = np.bincount(slots, minlength=SLOTS)
    share = held / len(grades)
    telling = np.zeros(SLOTS, bool)
    for grade in range(top + 1):
        own = grades == grade
        inside = np.bincount(slots[own[owner]], minlength=SLOTS)
        n_own, n_other = max(1, own.sum()), max(1, (~own).sum())
        error = np.sqrt(share * (1 - share) * (1 / n_own + 1 / n_other)) + 1e-12
        telling |= np.abs(inside / n_own - (held - inside) / n_other) / error >= CLEAR
    return telling & (held >= least_docs)


def _fit(owner: np.ndarray, slots: np.ndarray, shares: np.ndarray, grades: np.ndarray, top: int, steps: int) -> GradeModel:
    """Maximum likelihood with a small ridge penalty, by gradient steps scaled per parameter that shrink to nothing.

    A grade weighs as the square root of its number of texts, so that rare grades are learned too.
    """
    weight = (1 / np.sqrt(np.maximum(np.bincount(grades), 1)))[grades]
    weight /= weight.mean()
    used, column = np.unique(slots, return_inverse=True)
    size, rows = len(used), np.arange(len(grades))
    # Weights, shape weights, the first threshold, and logarithms of the gaps between thresholds.
    values = np.concatenate([np.zeros(size + SHAPES + 1), np.zeros(top - 1)])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[size + SHAPES + 1 :])
        thresholds = values[size + SHAPES] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(owner, values[:size][column], len(grades)) + shares @ values[size : size + SHAPES]
        tails = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)))
        above = np.column_stack([np.ones(len(grades)), tails, np.zeros(len(grades))])
        high, low = above[rows, grades], above[rows, grades + 1]
        slope = weight * (1 - high - low)
        chance = np.maximum(high - low, 1e-9)
        moved = np.zeros((len(grades), top + 2))
        moved[rows, grades] -= weight * high * (1 - high) / chance
        moved[rows, grades + 1] += weight * low * (1 - low) / chance
        cuts = moved[:, 1:-1].sum(axis=0)
        gradient = np.concatenate([
            np.bincount(column, slope[owner], size), slope @ shares, [cuts.sum()], np.cumsum(cuts[::-1])[::-1][1:] * gaps,
        ]) / len(grades)
        gradient[:size] -= RIDGE * values[:size]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values += 0.2 * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(SLOTS)
    weights[used] = values[:size]
    gaps = np.exp(values[size + SHAPES + 1 :])
    return GradeModel(weights, values[size : size + SHAPES], values[size + SHAPES] + np.concatenate([[0], np.cumsum(gaps)]))


def grade_documents(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``top_probability`` and ``accepted`` (probability at least ``least``) per row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL text is graded as an
    empty one. Repeated rows give a row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            tails = model.tails(batch.column("text"))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "expected_grade": tails.sum(axis=1),
                "top_probability": tails[:, -1].copy(), "accepted": tails[:, -1] >= least,
            })

    schema = "doc_id long, expected_grade double, top_probability double, accepted boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_accepted(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, that :func:`grade_documents` accepts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            yield batch.filter(pa.array(model.tails(batch.column("text"))[:, -1] >= least))

    return docs.mapInArrow(run, docs.schema)
