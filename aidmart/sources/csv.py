"""Headed CSV files: raw field exports in, annotated copies out.

Raw CSV is read with every field as text (types are never inferred: the audits
decide what parses). Writers keep values exactly as they are: no trimming, quotes
doubled, an empty string written as a quoted empty field and a NULL as nothing, so
the two read back apart.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmart.operators.ordering import number_in_order

# An unquoted empty field is a missing cell (NULL) and a quoted one ("") an empty string:
# the NUL character, which never occurs in field text, is named as the NULL marker so
# Spark stops turning empty strings into NULLs.
# Line breaks inside quotes belong to the field.
_READ_OPTIONS = {
    "header": "true", "escape": '"', "inferSchema": "false", "mode": "PERMISSIVE", "nullValue": "\u0000", "multiLine": "true", "enforceSchema": "false",
}
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Keep timestamps to the microsecond (the default format stops at milliseconds).
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def _files_by_header(spark: SparkSession, path: str) -> list[str | list[str]]:
    """``path`` itself if all its files have one header line, else the files of each header.

    Takes one pass over the text; only file names and distinct headers reach the driver.
    """
    lines = spark.read.text(path).where("value <> '' and _metadata.file_block_start = 0")
    placed = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place"))
    headers = placed.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    layouts = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    if len(layouts) < 2:
        return [path]
    # File names come back as encoded URIs, while the reader takes plain paths in which these signs are wildcards.
    return [[re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(f)) for f in layout.files] for layout in layouts]


def csv_scan_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files as text, with the file name and a sortable ``ingest_seq`` that keeps file order.

    Columns are matched by each file's own header, so files may order them differently; a column
    that a file lacks is NULL there. ``source_file`` is the file's name unless the files carry that column.
    Spark refuses files with square brackets in their names.

    ``ingest_seq`` is (file path, byte offset of the split, increasing id within the
    split): sorting on it restores the order lines had in their files, however the
    files were split into tasks.
    """
    parts = []
    for files in _files_by_header(spark, path):
        df = spark.read.options(**_READ_OPTIONS).csv(files)
        position = F.struct(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_in_split"),
        )
        landed = {"ingest_seq": position, "landed_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz")}
        if "source_file" not in df.columns:
            landed["source_file"] = F.col("_metadata.file_name")
        parts.append(df.withColumns(landed))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a headed CSV copy of ``df`` to ``path``, by default in place of older output (also if ``df`` is empty)."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)
    return path


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV files as a raw feed: every field as text plus ``source_file``, ``line_no`` and ``received_at``.

    ``line_no`` is the 1-based position of the record in its file, numbered with
    :func:`aidmart.operators.ordering.number_in_order` over the split offsets, so it
    is exact however the files are split; ``received_at`` is the file's landing
    (modification) time. Files that carry these columns, or ``reported_at``, keep their own values.
    """
    raw = csv_scan_raw(spark, path)
    carried = {c: F.col(c).cast("timestamp_ntz") for c in ("received_at", "reported_at") if c in raw.columns}
    raw = raw.withColumns(carried or {"received_at": F.col("landed_at")}).drop("landed_at")
    if "line_no" not in raw.columns:
        raw = raw.withColumns({"_file": F.col("ingest_seq.file_path"), "_block": F.col("ingest_seq.block_start"), "_row": F.col("ingest_seq.row_in_split")})
        raw = number_in_order(raw, ["_block", "_row"], ["_file"], name="line_no").drop("_file", "_block", "_row")
    return raw.withColumn("line_no", F.col("line_no").cast("int")).drop("ingest_seq")
