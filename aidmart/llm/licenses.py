"""License notices in documents: fingerprints pick candidates, alignment decides.

Templates are reduced to winnowed fingerprints, the smallest hash of each few neighbouring
three-word runs, in an inverted index. Every run of a document is looked up there. Where one hits,
a banded alignment of the template with the words around it gives the matched words and their span,
so notices with changed, missing or added words are still reported with the part that matches. The
phrases that tell licenses apart, such as a version, may not be missing. Punctuation around words does
not count. Of several licenses that fit one place, the one with most matched words is reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aidmart.llm.words import Words, by_bytes, split_words, text_bytes, word_runs

RUN_WORDS, WINDOW = 3, 3
SHORT = 16  # templates with at most so many words have every run indexed
BAND = 6  # words that may be added or missing between two matching places

_GNU = (
    ("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", ("2",)),
    ("AGPL", "Affero General", ("3",)),
)
_GNU_HEADER = "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for name, kind, versions in _GNU:
        header = _GNU_HEADER.format("This library" if name == "LGPL" else "This program", ":", kind)
        yield name, header
        for version in versions:
            full = version if "." in version else f"{version}.0"
            yield f"{name}-{full}", f"This work is licensed under the GNU {kind} Public License, version {version}."
            yield f"{name}-{full}", f"Licensed under the GNU {kind} Public License v{full}."
            yield f"{name}-{full}", f"Licensed under the {name}v{version}."
            yield f"{name}-{full}", f"{header}; version {version} of the License."
            yield f"{name}-{full}", f"{header}, either version {version} of the License, or (at your option) any later version."


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, long in _CREATIVE_COMMONS.items():
        for version, edition in _CC_VERSIONS.items():
            yield f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {long} {version} {edition} License."
            yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}."


# Common license notices, by license name.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("All-rights-reserved", "All rights reserved."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Released under the BSD License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    # Headings of full license texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    *_gnu_notices(),
    *_creative_commons_notices(),
)

# Phrases that tell licenses apart: a template that has one fits only where the text has it too.
TELLING = (
    "MIT License", "BSD License", "ISC License", "Apache License", "Boost Software License", "Mozilla Public License", "v. 2.0",
    "Eclipse Public License 2.0", "Eclipse Public License v1.0", "Version 1.0", "Version 1.1", "Version 1.2", "Version 1.3", "Version 2.0", "public domain",
    *(f"GNU {kind} Public License" for _, kind, _ in _GNU),
    *(f"version {version}" for version in ("2", "2.1", "3")),
    *(f"License v{version}" for version in ("2.0", "2.1", "3.0")),
    *(f"the {name}v{version}" for name, _, versions in _GNU for version in versions),
    *(f"{kind} {version}" for pair in _CREATIVE_COMMONS.items() for kind in pair for version in _CC_VERSIONS),
)


@dataclass(frozen=True)
class TemplateIndex:
    names: list[str]
    words: list[np.ndarray]
    prints: np.ndarray  # sorted fingerprints
    templates: np.ndarray  # template and word position of each
    places: np.ndarray
    phrases: list[np.ndarray]  # telling phrases
    needed: list[list[int]]  # those of each template


def bare_words(texts: pa.Array) -> Words:
    """Words of every text, hashed without punctuation around them; words of punctuation alone are left out."""
    words = split_words(texts)
    data = words.data
    inner = (data >= 128) | ((data >= 48) & (data <= 57)) | ((data | 32) >= 97) & ((data | 32) <= 122)
    curly = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))  # typographic quotes, dashes and bullets
    inner[curly[:, None] + np.arange(3)] = False
    places = np.append(np.flatnonzero(inner), len(data))
    first = places[np.searchsorted(places, words.starts)]
    kept = first < words.ends
    last = places[np.searchsorted(places, words.ends[kept]) - 1]
    bounds = np.append(0, np.cumsum(kept))[words.bounds]
    return Words(data, words.starts[kept], words.ends[kept], bounds, words.span_hashes(first[kept], last + 1))


def phrase_places(words: np.ndarray, phrase: np.ndarray, runs: dict[int, np.ndarray]) -> np.ndarray:
    """Where a phrase begins among words; ``runs`` keeps the hashed runs of each length."""
    size = len(phrase)
    if size not in runs:
        runs[size] = word_runs(words, size)
    return np.flatnonzero(runs[size] == word_runs(phrase, size)[0])


def winnow(runs: np.ndarray, window: int = WINDOW) -> list[int]:
    """Positions of the smallest hash in each window of runs; any shared stretch as long as a window shares one."""
    if len(runs) <= window:
        return [int(np.argmin(runs))] if len(runs) else []
    return sorted({k + int(np.argmin(runs[k : k + window])) for k in range(len(runs) - window + 1)})


def build_templates(templates: Sequence[tuple[str, str]]) -> TemplateIndex:
    """Index (name, text) pairs; each needs at least three words."""
    words, phrases = (
        [split.hashes[a:b] for a, b in zip(split.bounds, split.bounds[1:])]
        for split in (bare_words(pa.array(texts, pa.string())) for texts in ([t for _, t in templates], TELLING))
    )
    entries = sorted(
        (int(runs[p]), t, p) for t, w in enumerate(words) for runs in [word_runs(w, RUN_WORDS)]
        for p in (range(len(runs)) if len(w) <= SHORT else winnow(runs))
    )
    prints, owners, places = (np.array(c, kind) for c, kind in zip(zip(*entries), (np.uint64, np.int64, np.int64)))
    needed = [[k for k, phrase in enumerate(phrases) if len(phrase_places(w, phrase, runs))] for w in words for runs in [{}]]
    return TemplateIndex([n for n, _ in templates], words, prints, owners, places, phrases, needed)


def align(template: np.ndarray, text: np.ndarray, first: int, begin: int = 0) -> tuple[int, int, int]:
    """Most words matched in order, and the span of text words that they take.

    Template word ``i`` may meet text words ``first + i`` to ``first + i + 2 * BAND``, from ``begin`` on.
    """
    width = 2 * BAND + 1
    best = np.zeros((len(template) + 1, width), np.int32)
    for i, word in enumerate(template):
        at = first + i + np.arange(width)
        inside = (at >= begin) & (at < len(text))
        same = inside & (text[np.clip(at, 0, len(text) - 1)] == word)
        skipped = np.append(best[i, 1:], 0)
        best[i + 1] = np.maximum.accumulate(np.maximum(skipped, best[i] + same))
    i, j, start, end = len(template), width - 1, 0, 0
    while i and best[i, j]:
        if j and best[i, j - 1] == best[i, j]:
            j -= 1
        elif j + 1 < width and best[i - 1, j + 1] == best[i, j]:
            i, j = i - 1, j + 1
        else:
            if best[i, j] > best[i - 1, j]:
                start = first + i - 1 + j
                end = end or start + 1
            i -= 1
    return int(best[-1, -1]), start, end


def find_notices(texts: pa.Array, index: TemplateIndex, coverage: float) -> Iterator[tuple[int, str, float, int, int]]:
    """(text number, license, matched part of the template, start, end) with the span in code points."""
    words = bare_words(texts)
    text_bounds = text_bytes(texts)[1]
    runs = word_runs(words.hashes, RUN_WORDS)
    first, last = (np.searchsorted(index.prints, runs, side) for side in ("left", "right"))
    hits = np.flatnonzero(last > first)
    owner = np.searchsorted(words.bounds, hits, "right") - 1
    whole = hits + RUN_WORDS <= words.bounds[owner + 1]
    hashed: dict[int, np.ndarray] = {}
    telling = [phrase_places(words.hashes, phrase, hashed) for phrase in index.phrases] if whole.any() else []

    def has_needed(template: int, begin: int, end: int) -> bool:
        for k in index.needed[template]:
            at = np.searchsorted(telling[k], begin)
            if at == len(telling[k]) or telling[k][at] + len(index.phrases[k]) > end:
                return False
        return True

    done: dict[tuple[int, int], int] = {}
    tried: set[tuple[int, int, int]] = set()
    found: dict[int, list[tuple[int, float, int, int, int]]] = {}
    for hit, text in zip(hits[whole].tolist(), owner[whole].tolist()):
        a, b = int(words.bounds[text]), int(words.bounds[text + 1])
        for entry in range(first[hit], last[hit]):
            template = int(index.templates[entry])
            wanted = index.words[template]
            begin_at = done.get((text, template), 0)
            start_at = hit - a - int(index.places[entry]) - BAND
            if hit - a < begin_at or (template, a + start_at, begin_at) in tried:
                continue
            tried.add((template, a + start_at, begin_at))
            if not has_needed(template, a + max(start_at, begin_at), min(b, a + start_at + len(wanted) + 2 * BAND)):
                continue
            matched, start, end = align(wanted, words.hashes[a:b], start_at, begin_at)
            if matched >= coverage * len(wanted) and has_needed(template, a + start, a + end):
                done[text, template] = end
                found.setdefault(text, []).append((matched, matched / len(wanted), start, end, template))
    for text, fits in found.items():
        a, begin = int(words.bounds[text]), int(text_bounds[text])
        points = np.cumsum((words.data[begin : text_bounds[text + 1]] & 0xC0) != 0x80)
        for _, part, start, end, template in best_fits(fits):
            yield text, index.names[template], part, int(points[words.starts[a + start] - begin]) - 1, int(points[words.ends[a + end - 1] - begin - 1])


def best_fits(fits: list[tuple[int, float, int, int, int]]) -> list[tuple[int, float, int, int, int]]:
    """Of (matched words, coverage, start, end, template), those not covered by half or more by a better one."""
    taken = np.zeros(max(fit[3] for fit in fits), bool)
    best = []
    for fit in sorted(fits, key=lambda fit: (-fit[0], -fit[1], fit[2:])):
        span = taken[fit[2] : fit[3]]
        if 2 * span.sum() < len(span):
            span[:] = True
            best.append(fit)
    return sorted(best, key=lambda fit: fit[2:])


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``coverage``, ``start`` and ``end`` for every notice in the whole texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``coverage`` is the part of the
    template's words that match in order, at least the given one; the span is in code points with an
    exclusive end and takes in the punctuation at its words. A document may hold several notices, also of one license. NULL and empty texts hold
    none; repeated rows are reported each.
    """
    index = build_templates(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            if found := list(find_notices(batch.column("text"), index, coverage)):
                text, names, parts, starts, ends = zip(*found)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(text)), "license": pa.array(names),
                    "coverage": pa.array(parts), "start": pa.array(starts, pa.int64()), "end": pa.array(ends, pa.int64()),
                })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, license string, coverage double, start long, end long")
