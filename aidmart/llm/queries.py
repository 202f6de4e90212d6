"""The text operators applied to a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmart.llm import ngram_join
from aidmart.llm import token_files as token_file_format
from aidmart.llm.decontamination import find_leaks
from aidmart.llm.licenses import scan_licenses
from aidmart.llm.main_text import extract_text
from aidmart.llm.personal_data import find_personal_data, train_span_model
from aidmart.llm.piece_trie import encode_documents
from aidmart.llm.prefix_trie import prefix_trie, splice_prefixes, turns_in_order
from aidmart.llm.quality import grade_documents, train_grades
from aidmart.llm.spelling import count_words, group_variants
from aidmart.llm.token_counts import count_tokens
from aidmart.llm.url_filter import judge_urls
from aidmart.llm.vector_links import link_vectors
from aidmart.operators.staging import Staging
from aidmart.session import scratch_dir
from aidmart.sources.tables import read_table

# Which parts of the web the crawl keeps; the longest fitting rule wins.
CRAWL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a tokenizer's file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: five-word shingles, similarity of 0.75 or more."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"), size=5, percent=75)


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all documents as token files with a byte-level BPE tokenizer, and describe each document from the files."""
    out_dir = out_dir or scratch_dir(spark, "token_files")
    docs = read_table(spark, tables_dir, "documents")
    token_file_format.write_token_files(docs, out_dir, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return token_file_format.describe_token_files(spark, out_dir)


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(read_table(spark, tables_dir, "documents"), model, limit=4096)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the crawl rules, with decisions carried over to aliases."""
    return judge_urls(read_table(spark, tables_dir, "pages"), CRAWL_RULES)


def document_ratings(labels: DataFrame) -> DataFrame:
    """Graded ratings: 0 for low quality, 1 for good quality but toxic, 2 for good and clean."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good and clean enough to keep."""
    docs = read_table(spark, tables_dir, "documents")
    return grade_documents(docs, train_grades(docs, document_ratings(read_table(spark, tables_dir, "labels"))))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email and IP addresses, payment cards and phone numbers in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return find_personal_data(docs, train_span_model(docs))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return encode_documents(read_table(spark, tables_dir, "documents"), model)


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings: cosine of 0.9 or more."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.9)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents, with the part of the notice that matches and where it stands."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix trie of conversations that share openings.

    Twenty consecutive ids form a family: each conversation takes its first 0 to 3 turns from the family's first one.
    """
    staging = Staging(spark, "conversation_trie")
    turns = turns_in_order(read_table(spark, tables_dir, "conversations"))
    conv = F.col("conv_id")
    rebuilt = splice_prefixes(turns, conv - F.pmod(conv, F.lit(20)), F.crc32(conv.cast("string")) % 4, staging)
    return prefix_trie(rebuilt, staging)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents grouped by spelling, with a letter dropped here and there so that variants occur."""
    return group_variants(count_words(read_table(spark, tables_dir, "documents"), least=3, slip_every=97))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts, forms and comments."""
    return extract_text(read_table(spark, tables_dir, "pages"))
