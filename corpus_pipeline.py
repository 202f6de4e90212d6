"""Prepare a training corpus: five stages, each over all documents that the stage before it kept.

Low-quality and toxic documents go, one document of each group of near-duplicates stays, documents
that hold benchmark items go, personal data is replaced by its kind, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidmart.llm.decontamination import drop_leaked
from aidmart.llm.ngram_join import keep_one_of_each
from aidmart.llm.personal_data import redact, train_span_model
from aidmart.llm.piece_trie import encode_documents
from aidmart.llm.quality import keep_accepted, train_grades
from aidmart.llm.queries import document_ratings, tokenizer_file
from aidmart.operators.staging import Staging
from aidmart.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the rated ones, accepts."""
    return keep_accepted(docs, train_grades(docs, document_ratings(read_table(spark, sf_dir, "labels"))))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs, size=5, percent=75)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact(docs, train_span_model(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_items),
    ("personal data", hide_personal_data),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again by the next stage."""
    staging = Staging(spark, "corpus_pipeline")
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs = staging.save(stage(spark, docs, sf_dir), name.replace(" ", "_"))
        if before:
            staging.drop(before)
        before = name.replace(" ", "_")
    return docs
