"""The corpus pipeline: near-duplicates are judged row by row, and its result on a small corpus."""

import os

import corpus_pipeline
from aidmart.llm.ngram_join import keep_one_of_each
from aidmart.sources.tables import read_table


def test_one_row_of_each_group_stays(spark):
    long = "a b c d e f g h i j k l m n o p"
    rows = [(4, long), (2, long.upper()), (2, long), (7, long + " q"), (8, "other"), (9, None), (10, ""), (None, long), (None, long), (None, None)]
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, component_id int")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "").lower() for r in kept.collect()) == ["", "", "", long, "other"]
    assert keep_one_of_each(docs.limit(0)).collect() == []


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    first, second = " ".join(f"one{k}" for k in range(40)), " ".join(f"two{k}" for k in range(40))
    rows = [(1, first), (7, first + " more"), (7, second), (None, "alone"), (None, "apart")]
    kept = {r.text for r in keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert second in kept and {"alone", "apart"} <= kept and len(kept & {first, first + " more"}) == 1 and len(kept) == 4


def test_pipeline_result(spark, data_root, tmp_path):
    tables, small = os.path.join(data_root, "sf0.01"), str(tmp_path)
    given = read_table(spark, tables, "documents")
    clean = read_table(spark, tables, "labels").where("quality = 1 and toxic = 0")
    item = max((r.text for r in read_table(spark, tables, "benchmark").collect()), key=len)
    text = max((r.text for r in given.join(clean, "doc_id", "left_semi").where("length(text) < 4000").collect()), key=len)
    words = text.split()
    # Invented cases: copies of a given text under one id, with two other texts under it, a benchmark item, personal data, and rows without text or id.
    cases = [(-1, text), (-1, text + " end"), (-1, " ".join(reversed(words))), (-1, " ".join(words[::3])), (-2, f"{text[:300]} {item} {text[300:600]}"),
             (-3, " ".join(words[::2]) + " write to ann@example.org"), (-4, None), (-5, ""), (None, " ".join(words[1::2]))]
    added = spark.createDataFrame(cases, "doc_id long, text string")
    given.unionByName(added, allowMissingColumns=True).write.parquet(f"{small}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, tables, name).write.parquet(f"{small}/{name}.parquet")
    rows = corpus_pipeline.run(spark, small).where("doc_id < 0 or doc_id is null").collect()
    kept = [r.doc_id for r in rows]
    assert kept.count(-1) == 2 and -2 not in kept and kept.count(None) == 1 and kept.count(-3) == 1
    read_table(spark, small, "documents").limit(0).write.parquet(f"{small}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, tables, name).write.parquet(f"{small}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{small}/none").count() == 0
