"""Ordinal quality model: accuracy on held-out ratings, and defined results for odd rows."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from aidmart.llm.queries import document_ratings
from aidmart.llm.quality import grade_documents, keep_accepted, train_grades
from aidmart.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs, ratings = read_table(spark, tables, "documents"), document_ratings(read_table(spark, tables, "labels"))
    model = train_grades(docs, ratings.where("doc_id % 2 = 0"))
    rated = grade_documents(docs, model).join(ratings.where("doc_id % 2 = 1"), "doc_id")
    shares = {r.grade: r for r in rated.groupBy("grade").agg(F.avg(F.col("accepted").cast("int")).alias("kept"), F.avg("expected_grade").alias("mean")).collect()}
    print(shares)
    assert shares[2].kept > 0.97 and shares[1].kept < 0.1 and shares[0].kept < 0.05
    assert shares[0].mean < shares[1].mean < shares[2].mean


def test_grades_keep_their_order(spark):
    words = {0: "bad worse", 1: "fair middling", 2: "good better"}
    rows = [(k, f"text{k % 7} {words[k % 3]} more", "x") for k in range(300)] + [(None, "good better", "x"), (900, None, "x"), (901, "", "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade string")
    ratings = spark.createDataFrame([(k, k % 3) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, grade int")
    model = train_grades(docs, ratings)
    assert (np.diff(model.thresholds) > 0).all()
    tails = model.tails(pa.array([words[0], words[1], words[2], None]))
    assert (np.diff(tails.sum(axis=1)[:3]) > 0.5).all() and (tails[:, 0] >= tails[:, 1]).all()
    assert grade_documents(docs, model).count() == len(rows)
    kept = keep_accepted(docs, model)
    assert kept.columns == docs.columns and {r.doc_id % 3 for r in kept.where("doc_id < 300").collect()} == {2}
    unrated = train_grades(docs, ratings.limit(0))
    assert keep_accepted(docs, unrated).count() == len(rows) and keep_accepted(docs.limit(0), model).count() == 0
