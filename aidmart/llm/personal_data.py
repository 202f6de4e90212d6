"""Personal data in texts: fixed patterns, plus candidates that boosted trees accept by format and context.

The base finds email addresses, IP addresses, payment cards and international phone numbers by
exact rules, and its spans always stay. Loose generators then propose further spans of the same
kinds (a phone number without a country code, ``name at host dot org``). A model scores each by
its format and the words before it, and spans above their kind's threshold are added, best first,
where they overlap nothing.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmart.llm.boosting import LEVELS, BoostedTrees
from aidmart.llm.words import by_bytes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind number, end

_ANY = re.compile(r"[0-9@]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts, so trying the other digits of a long run is left out.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_CANDIDATES = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|[(\[]at[)\]]| at ) ?[\w-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]| dot ) ?[\w-]{1,63}+){1,6}"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:\.|, ?| \. )[0-9]{1,3}){3}(?![\w.]*[0-9])"),
    "card": re.compile(r"(?<!\w)[0-9](?:[ ./-]?[0-9]){12,18}(?!\w)"),
    "phone": re.compile(r"(?<![\w.+])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?!\w)"),
}
_SPELLED = re.compile(r"(?i)[(\[ ](?:at|dot)[)\] ]")
# Words before a span that speak for its kind, and words that speak for another meaning of a number.
CUES = {
    "email": ("mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "server", "host", "adresse"),
    "card": ("card", "visa", "credit", "payment", "karte", "tarjeta", "carte"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "llame"),
}
OTHER_CUES = ("version", "order", "invoice", "isbn", "page", "release", "section", "serial", "no.", "total", "look", "token")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each ``@`` outwards so that a long run of letters is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """Spans of the exact rules, by start and kind, as code points with an exclusive end."""
    if not _ANY.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def describe(text: str, start: int, kind: int, end: int) -> list[int]:
    """Features of a candidate: its format, and the words in the 40 characters before it."""
    span, before = text[start:end], text[max(0, start - 40) : start].lower()
    digits = _digits(span)
    groups = re.findall("[0-9]+", span)
    letters = re.findall(r"[^\W\d_]+", span)
    values = [
        kind, len(digits), len(groups), max(map(len, groups), default=0), len(set(re.sub(r"\w", "", span))),
        luhn(digits) if digits else 0, all(len(g) < 4 and int(g) < 256 for g in groups), "@" in span, len(letters[-1]) if letters else 0,
        "dot" in span or "." in span, before[-1:].isspace() or before[-1:] in ":(", any(c in before for c in OTHER_CUES),
        *(any(c in before for c in CUES[k]) for k in KINDS),
    ]
    return [min(int(v), LEVELS - 1) for v in values]


def candidates(text: str, taken: list[Span]) -> list[Span]:
    """Spans that the loose patterns propose outside those already found; they may overlap each other."""
    if not (_ANY.search(text) or _SPELLED.search(text)):
        return []
    proposed = [(m.start(), k, m.end()) for k, name in enumerate(KINDS) for m in _CANDIDATES[name].finditer(text)]
    return [c for c in proposed if all(c[2] <= a or b <= c[0] for a, _, b in taken)]


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with a logistic calibration and one threshold per kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: tuple[float, ...]

    def chances(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.trees.margins(features) + self.offset)))

    def added(self, text: str, base: list[Span]) -> list[Span]:
        """Accepted candidates, best first where they overlap."""
        proposed = candidates(text, base)
        if not proposed:
            return []
        chances = self.chances(np.array([describe(text, *c) for c in proposed]))
        kept: list[Span] = []
        for chance, span in sorted(zip(chances.tolist(), proposed), key=lambda x: (-x[0], x[1])):
            if chance >= self.thresholds[span[1]] and all(span[2] <= a or b <= span[0] for a, _, b in kept):
                kept.append(span)
        return kept


def _examples(texts: list[str], rng: random.Random, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Labelled candidates: base spans rewritten in other formats, after a cue of their kind or of another meaning.

    The texts give the surroundings and the values. Addresses and numbers reserved for examples
    stand in for kinds that the texts lack.
    """
    values = {0: ["jane.roe@example.org"], 1: ["192.0.2.17"], 2: ["4111 1111 1111 1111"], 3: ["+1 202 555 0143"]}
    for text in texts:
        for a, k, b in base_spans(text):
            values[k].append(text[a:b])
    features, labels = [], []
    for _ in range(count):
        kind = rng.randrange(4)
        value, good = rng.choice(values[kind]), rng.random() < 0.5
        if kind == 0:
            value = value.replace("@", rng.choice([" at ", " (at) ", "[at]", "@"])).replace(".", rng.choice([" dot ", "[dot]", "."]))
        elif kind == 1:
            value = value.replace(".", rng.choice([", ", " . ", "."]))
        else:
            digits = _digits(value)
            digits = digits if good or rng.random() < 0.5 else "".join(rng.choices("0123456789", k=len(digits)))
            step = rng.choice([3, 4, 20])
            value = rng.choice(" -./").join(digits[k : k + step] for k in range(0, len(digits), step))
        text = rng.choice(texts) if texts else ""
        at = rng.randrange(len(text) + 1)
        cue = rng.choice(CUES[KINDS[kind]] if good else (*OTHER_CUES, "", "", ""))
        lead = f"{text[max(0, at - 30) : at]} {cue}{rng.choice([' ', ': '])}"
        features.append(describe(lead + value, len(lead), kind, len(lead) + len(value)))
        labels.append(good)
    return np.array(features), np.array(labels, float)


def train_span_model(docs: DataFrame, sample_rows: int = 2000, examples: int = 8000, precision: float = 0.98) -> SpanModel:
    """Fit the model on ``examples`` candidates made from at most ``sample_rows`` texts.

    A third of the examples is held out: it calibrates the scores and sets, for each kind, the
    lowest threshold with at least ``precision`` correct among accepted spans.
    """
    texts = [r.text for r in docs.select("text").where("text is not null").limit(sample_rows).toLocalIterator()]
    features, labels = _examples(texts, random.Random(11), examples)
    held = np.arange(len(labels)) % 3 == 0
    trees = BoostedTrees().fit(features[~held], labels[~held])
    margin, truth = trees.margins(features[held]), labels[held]
    slope, offset = 1.0, 0.0
    for _ in range(200):
        error = truth - 1 / (1 + np.exp(-(slope * margin + offset)))
        slope, offset = slope + 0.05 * (error * margin).mean(), offset + 0.05 * error.mean()
    chances = 1 / (1 + np.exp(-(slope * margin + offset)))
    thresholds = []
    for kind in range(len(KINDS)):
        own = features[held][:, 0] == kind
        order = np.argsort(-chances[own])
        right = np.cumsum(truth[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        thresholds.append(max(0.5, float(chances[own][order][good[-1]])) if len(good) else 1.1)
    return SpanModel(trees, slope, offset, tuple(thresholds))


def _text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def _find(model: SpanModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            columns: dict[str, list] = {name: [] for name in (*(f"n_{k}" for k in KINDS), "base_sha256", "spans")}
            for text in batch.column("text").to_pylist():
                base = base_spans(text or "")
                for k, name in enumerate(KINDS):
                    columns[f"n_{name}"].append(sum(span[1] == k for span in base))
                columns["base_sha256"].append(hashlib.sha256(_text(base).encode()).hexdigest())
                columns["spans"].append(_text(sorted(base + model.added(text or "", base))))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **columns})

    return run


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id``, the number of base spans of each kind, ``base_sha256`` and ``spans`` for every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``spans`` lists base and
    added spans as ``kind:start:end`` by start and kind, in code points with an exclusive end;
    ``base_sha256`` is the hash of the same list of base spans alone. A NULL text is empty and has
    no spans. Repeated rows give a row each.
    """
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(_find(model), f"doc_id long, {counts}, base_sha256 string, spans string")


def _redact(model: SpanModel, text: str) -> str:
    base = base_spans(text)
    parts, done = [], 0
    for start, kind, end in sorted(base + model.added(text, base)):
        if end > done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
            done = end
    return "".join([*parts, text[done:]]) if parts else text


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets. Columns and rows stay; ``n_chars`` follows the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            texts = [t and _redact(model, t) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    clean = docs.mapInArrow(run, docs.schema)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
