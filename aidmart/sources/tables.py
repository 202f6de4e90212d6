"""The warehouse and feed tables, read from a folder of Parquet tables.

A tables folder holds one ``<name>.parquet`` file or folder per table, or the releases of a nightly load. Reads are
lazy: only the columns and row groups a plan needs are scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aidmart.sources.releases import RECORDS, latest_release, path_exists

# Dimensions with a fixed, small number of rows (sites, programs, donors).
DIMENSIONS = ("camps", "aid_programs", "donors")
# Typed warehouse tables that grow with the operation.
FACTS = ("aid_distributions", "health_visits", "funding_records")
VERSIONED = ("beneficiaries",)
# Raw landed feeds: every field a string, plus landing columns.
FEEDS = ("delivery_reports", "beneficiary_updates", "funding_reports")
WAREHOUSE = DIMENSIONS + VERSIONED + FACTS

# The arrival-time column of each feed; file order is (arrival, source_file, line_no).
ARRIVAL_COLUMN = {
    "delivery_reports": "received_at",
    "beneficiary_updates": "reported_at",
    "funding_reports": "received_at",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder, or of the newest release where the folder is a store that loads write to."""
    if path_exists(spark, f"{tables_dir.rstrip('/')}/{RECORDS}"):
        release = latest_release(spark, tables_dir)
        if release and name in release.folders:
            return release.table(spark, name)
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Warehouse:
    """The typed star schema: three dimensions, versioned beneficiaries and three facts."""

    camps: DataFrame
    aid_programs: DataFrame
    donors: DataFrame
    beneficiaries: DataFrame
    aid_distributions: DataFrame
    health_visits: DataFrame
    funding_records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Warehouse":
        return cls(**{name: read_table(spark, tables_dir, name) for name in WAREHOUSE})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


@dataclass(frozen=True)
class Feeds:
    """The three raw landed feeds."""

    delivery_reports: DataFrame
    beneficiary_updates: DataFrame
    funding_reports: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Feeds":
        return cls(**{name: read_table(spark, tables_dir, name) for name in FEEDS})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
