"""Integrity checks of the typed warehouse: the schema's constraints, re-aimed as queries that return violations.

Spark does not enforce NOT NULL, keys or column lengths on files, so these checks
report what a database would have rejected. Each check scans only the columns it
needs; key and foreign-key checks count per value before any join, so a repeated
value costs one row, not one row per occurrence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns the warehouse schema declares NOT NULL.
NOT_NULL = {
    "camps": ["location_sk", "location_id", "camp_name", "country"],
    "aid_programs": ["program_sk", "program_id", "program_name"],
    "donors": ["donor_sk", "donor_id", "donor_name"],
    "beneficiaries": ["beneficiary_sk", "beneficiary_id", "scd_start_date", "scd_end_date", "is_current"],
    "aid_distributions": ["distribution_sk", "distribution_id", "beneficiary_sk", "location_sk", "program_sk"],
    "health_visits": ["health_sk", "health_id", "beneficiary_sk", "location_sk", "program_sk"],
    "funding_records": ["funding_sk", "funding_id", "donor_sk", "program_sk", "location_sk"],
}

# Primary and unique keys (a person's id repeats across versions, so only its surrogate key is unique).
UNIQUE_KEYS = {
    "camps": ["location_sk", "location_id"],
    "aid_programs": ["program_sk", "program_id"],
    "donors": ["donor_sk", "donor_id"],
    "beneficiaries": ["beneficiary_sk"],
    "aid_distributions": ["distribution_sk", "distribution_id"],
    "health_visits": ["health_sk", "health_id"],
    "funding_records": ["funding_sk", "funding_id"],
}

# Foreign keys: (fact, column) -> (dimension, column).
FOREIGN_KEYS = {
    ("aid_distributions", "beneficiary_sk"): ("beneficiaries", "beneficiary_sk"),
    ("aid_distributions", "location_sk"): ("camps", "location_sk"),
    ("aid_distributions", "program_sk"): ("aid_programs", "program_sk"),
    ("health_visits", "beneficiary_sk"): ("beneficiaries", "beneficiary_sk"),
    ("health_visits", "location_sk"): ("camps", "location_sk"),
    ("health_visits", "program_sk"): ("aid_programs", "program_sk"),
    ("funding_records", "donor_sk"): ("donors", "donor_sk"),
    ("funding_records", "program_sk"): ("aid_programs", "program_sk"),
    ("funding_records", "location_sk"): ("camps", "location_sk"),
}

# Declared text lengths, in characters, checked on the tables that grow.
MAX_LENGTHS = {
    "aid_distributions": {
        "distribution_id": 20, "aid_type": 100, "delivery_status": 50, "transport_mode": 50,
        "distribution_point": 20, "staff_id": 20, "verification_method": 50, "notes": 500,
    },
    "beneficiaries": {
        "beneficiary_id": 20, "household_id": 20, "first_name": 100, "last_name": 100, "gender": 10,
        "nationality": 100, "vulnerability_status": 50, "program_enrolled": 100, "record_status": 20, "notes": 500,
    },
}
ROW_KEYS = {"aid_distributions": "distribution_sk", "beneficiaries": "beneficiary_sk"}


def _union(frames: list[DataFrame]) -> DataFrame:
    """Union of the per-table check results (only tables that were passed in are checked)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every NOT NULL column, one row per table and column (zero counts included)."""
    frames = []
    for name, columns in NOT_NULL.items():
        if name not in tables:
            continue
        wide = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        frames.append(
            wide.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)").select(
                F.lit(name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    return _union(frames)


def duplicate_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that occur in two or more rows, per table and key column (NULLs are not reported)."""
    frames = []
    for name, columns in UNIQUE_KEYS.items():
        if name not in tables:
            continue
        for column in columns:
            counts = (
                tables[name].where(F.col(column).isNotNull())
                .groupBy(F.col(column).cast("string").alias("key_value"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
            )
            frames.append(counts.select(F.lit(name).alias("table_name"), F.lit(column).alias("key_column"), "key_value", "occurrences"))
    return _union(frames)


def orphan_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact key values absent from the referenced dimension, with the number of fact rows carrying each."""
    frames = []
    for (fact, column), (dim, dim_column) in FOREIGN_KEYS.items():
        if fact not in tables or dim not in tables:
            continue
        per_value = tables[fact].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("fk_value")).agg(
            F.count(F.lit(1)).alias("orphan_rows")
        )
        known = tables[dim].select(F.col(dim_column).alias("fk_value"))
        orphans = per_value.join(known, "fk_value", "left_anti")
        frames.append(
            orphans.select(F.lit(fact).alias("fact_table"), F.lit(column).alias("fk_column"), F.col("fk_value").cast("bigint"), "orphan_rows")
        )
    return _union(frames)


def type_fit_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their declared length (white space counts), one row per table row and column."""
    frames = []
    for name, limits in MAX_LENGTHS.items():
        if name not in tables:
            continue
        df = tables[name]
        checks = F.array(*[
            F.when(F.length(c) > limit, F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length"), F.lit(limit).alias("max_length")))
            for c, limit in limits.items()
        ])
        too_long = df.select(F.col(ROW_KEYS[name]).alias("row_key"), F.explode(checks).alias("v")).where(F.col("v").isNotNull())
        frames.append(
            too_long.select(F.lit(name).alias("table_name"), "v.column_name", F.col("row_key").cast("bigint"), "v.length", "v.max_length")
        )
    return _union(frames)


def warehouse_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every integrity check as one violation count per check, table and column (passing checks included)."""
    catalogue = (
        [("not_null", t, c) for t, cols in NOT_NULL.items() for c in cols]
        + [("unique", t, c) for t, cols in UNIQUE_KEYS.items() for c in cols]
        + [("foreign_key", t, c) for (t, c) in FOREIGN_KEYS]
        + [("too_long", t, c) for t, limits in MAX_LENGTHS.items() for c in limits]
    )
    checks = spark.createDataFrame(catalogue, "check_name string, table_name string, column_name string")
    counts = _union([
        not_null_violations(tables).select(F.lit("not_null").alias("check_name"), "table_name", "column_name", F.col("null_rows").alias("violations")),
        duplicate_key_violations(tables).groupBy("table_name", F.col("key_column").alias("column_name"))
        .agg(F.sum(F.col("occurrences") - 1).alias("violations")).select(F.lit("unique").alias("check_name"), "table_name", "column_name", "violations"),
        orphan_foreign_keys(tables).groupBy(F.col("fact_table").alias("table_name"), F.col("fk_column").alias("column_name"))
        .agg(F.sum("orphan_rows").alias("violations")).select(F.lit("foreign_key").alias("check_name"), "table_name", "column_name", "violations"),
        type_fit_violations(tables).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("too_long").alias("check_name"), "table_name", "column_name", "violations"),
    ])
    result = checks.join(counts, ["check_name", "table_name", "column_name"], "left").withColumn(
        "violations", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    )
    return result.withColumn("passed", F.col("violations") == 0)
