"""License notices in made-up texts, and every exact notice of the generated documents."""

import os

from aidmart.llm.licenses import TEMPLATES, scan_licenses
from aidmart.sources.tables import read_table


def test_exact_changed_and_repeated_notices(spark):
    gpl = TEMPLATES[5][1]
    changed = gpl.replace("free software", "really free software").replace(" and/or modify it", "")
    rows = [
        (1, f"é {TEMPLATES[0][1]}\nMore.\n{TEMPLATES[0][1].upper()}", 0), (2, f"Start. {changed} end", 0), (3, "All rights of the press", 0),
        (4, None, 0), (5, "", 0), (6, "license version 2.0.", 0), (None, "x All rights reserved. y", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = sorted(((r.doc_id, r.license, round(r.coverage, 2), r.start, r.end) for r in scan_licenses(docs).collect()), key=str)
    size = len(gpl.split())
    assert found == sorted([
        (1, "MIT", 1.0, 2, 33), (1, "MIT", 1.0, 40, 71), (2, "GPL", round((size - 3) / size, 2), 7, 7 + len(changed)),
        (None, "All-rights-reserved", 1.0, 2, 22),
    ], key=str)
    assert scan_licenses(docs.limit(0)).collect() == []


def names(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[] for _ in texts]
    for row in scan_licenses(docs).orderBy("start").collect():
        found[row.doc_id].append(row.license)
    return found


def test_tells_families_and_versions_apart(spark):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    expected = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        header.format("program", "General", "2"): ["GPL-2.0"],
        header.format("library", "Lesser General", "2.1"): ["LGPL-2.1"],
        header.format("program", "Affero General", "3").replace(" you can", "\n * you can"): ["AGPL-3.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Released under the Ruby License.": [],
    }
    assert dict(zip(expected, names(spark, list(expected)))) == expected


def test_every_template_is_reported_under_its_own_name(spark):
    assert names(spark, [text for _, text in TEMPLATES]) == [[name] for name, _ in TEMPLATES]


def test_punctuation_around_words_does_not_count(spark):
    texts = ["All rights reserved", "All rights reserved, 2024", "(All rights reserved by the press)", "“All rights reserved”", "Licensed under CC BY-NC 4.0", "Released under the MIT License, as is"]
    assert names(spark, texts) == [["All-rights-reserved"]] * 4 + [["CC-BY-NC-4.0"], ["MIT"]]


def test_finds_every_exact_notice(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    found = {(r.doc_id, r.start, r.end) for r in scan_licenses(docs).collect()}
    wanted = set()
    for row in docs.collect():
        for _, notice in TEMPLATES:
            at = row.text.find(notice)
            while at >= 0:
                wanted.add((row.doc_id, at, at + len(notice)))
                at = row.text.find(notice, at + 1)
    assert wanted and wanted <= found


def test_full_license_texts_are_known_by_their_headings(spark):
    texts = [
        "\n      Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n\n 1. Definitions.",
        "      GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n Everyone may copy this text.",
        "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n", "Mozilla Public License Version 2.0\n=====\n\n1. Definitions\n---",
        "Version 2.0, January 2004 of the house rules",
    ]
    assert names(spark, texts) == [["Apache-2.0"], ["GPL-3.0"], ["LGPL-2.1"], ["MPL-2.0"], []]
