"""Releases: tables that change together, each kept as a list of folders.

A load writes its new rows, and the parts that it had to rewrite, into folders of their own. Then
one small record names all folders of all tables at once. Readers take the newest record, so they
see the tables from before the load or from after it, never a mix, and a load that stops half-way
changes nothing. Untouched parts are carried over by name instead of being copied. A store has one
writer at a time; :func:`publish` refuses a release whose predecessor is no longer the newest.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECORDS = "_releases"
RECORD_SCHEMA = "version string, folders map<string,array<string>>, schemas map<string,string>, buckets map<string,int>"


@dataclass(frozen=True)
class Release:
    """Folders and schema (as JSON) of every table, and the bucket count of tables that are cut into buckets."""

    version: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str, folders: list[str] | None = None) -> DataFrame:
        """A table, or only those of its ``folders`` that are named."""
        schema = StructType.fromJson(json.loads(self.schemas[name]))
        chosen = self.folders[name] if folders is None else folders
        return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system its path names."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def latest_release(spark: SparkSession, store: str) -> Release | None:
    """The newest release of the store, or None where nothing has been released yet."""
    path = f"{store.rstrip('/')}/{RECORDS}"
    if not path_exists(spark, path):
        return None
    newest = spark.read.schema(RECORD_SCHEMA).parquet(path).orderBy(F.desc("version")).first()
    return Release(**newest.asDict()) if newest else None


def publish(spark: SparkSession, store: str, release: Release, previous: Release | None) -> Release:
    """Name ``release``, which was built on ``previous``, as the newest."""
    newest = latest_release(spark, store)
    if (newest and newest.version) != (previous and previous.version):
        raise RuntimeError(f"another load has released {newest.version} in {store}; run this one again")
    row = (release.version, release.folders, release.schemas, release.buckets)
    spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/{RECORDS}")
    return release
