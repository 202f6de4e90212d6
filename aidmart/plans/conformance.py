"""The whole warehouse written in its star-schema form, with a report of what does not fit.

Spark does not enforce declared text lengths or one-byte numbers on files, so values
that break them are kept and listed with their row's key instead of being cut.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from aidmart.plans.schema import conform_table, schema_of

# Columns that the star schema derives from others, and those that its date key replaces.
DERIVED = {
    "beneficiaries": "age smallint",
    "aid_distributions": "time_sk bigint, unit_cost_usd decimal(10,2), delay_days smallint",
    "health_visits": "time_sk bigint, referred_out boolean, malnutrition_flag boolean",
    "funding_records": "time_sk bigint, balance_usd decimal(18,2), utilisation_rate_pct decimal(5,2), fiscal_year smallint",
}
REPLACED = {"health_visits": "visit_date", "funding_records": "pledge_date"}

# Declared text lengths in characters. Other columns ending in _id take 20, all other text 100.
TEXT_LENGTHS = {
    3: ("currency",),
    10: ("gender", "location_id", "program_id", "donor_id"),
    20: ("distribution_point", "grant_code", "budget_code", "record_status", "status", "reporting_cycle",
         "reporting_requirement", "road_condition", "severity"),
    30: ("compliance_status",),
    50: ("vulnerability_status", "delivery_status", "transport_mode", "verification_method", "location_type", "donor_type",
         "donor_category", "funding_type", "visit_type", "outcome", "facility_type"),
    200: ("donor_name",),
    500: ("notes", "objective"),
}
_LENGTH_OF = {column: length for length, columns in TEXT_LENGTHS.items() for column in columns}


def star_schema_of(table: str) -> StructType:
    """Columns and types of ``table`` in the star schema."""
    kept = [f for f in schema_of(table).fields if f.name != REPLACED.get(table)]
    return StructType(kept + (StructType.fromDDL(DERIVED[table]).fields if table in DERIVED else []))


def _does_not_fit(column: str, is_text: bool) -> Column | None:
    if column == "household_size":
        return ~F.col(column).between(0, 255)
    if is_text:
        return F.length(column) > _LENGTH_OF.get(column, 20 if column.endswith("_id") else 100)
    return None


def misfits(df: DataFrame, table: str) -> DataFrame:
    """``table_name``, ``column_name``, ``row_key`` and ``value`` of every value that its declared type cannot hold."""
    tests = {f.name: _does_not_fit(f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields}
    found = F.array(*[
        F.when(test, F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")))
        for name, test in tests.items() if test is not None
    ])
    key = schema_of(table).fields[0].name
    listed = df.select(F.col(key).cast("bigint").alias("row_key"), F.explode(F.filter(found, lambda v: v.isNotNull())).alias("v"))
    return listed.select(F.lit(table).alias("table_name"), "v.column_name", "row_key", "v.value")


def conform_warehouse(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Write every table in star-schema form to ``out_dir/<table>`` and the misfits to ``out_dir/misfits``.

    Returns one row per table and column: ``state`` is ``given``, ``omitted`` (filled with the
    schema's default, else NULL) or ``undeclared`` (left out of the written table), and
    ``misfits`` counts the values that do not fit.
    """
    def write(table: str) -> None:
        conform_table(tables[table], table, now, star_schema_of(table)).write.parquet(f"{out_dir}/{table}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, tables))
    listed = reduce(DataFrame.unionByName, [misfits(df, table) for table, df in tables.items()])
    listed.write.parquet(f"{out_dir}/misfits")
    counts = spark.read.schema(listed.schema).parquet(f"{out_dir}/misfits").groupBy("table_name", "column_name").agg(F.count("*").alias("misfits"))

    states = []
    for table, df in tables.items():
        declared = star_schema_of(table).names
        states += [(table, c, "given" if c in declared else "undeclared") for c in df.columns]
        states += [(table, c, "omitted") for c in declared if c not in df.columns]
    columns = spark.createDataFrame(states, "table_name string, column_name string, state string")
    return columns.join(counts, ["table_name", "column_name"], "left").fillna(0, "misfits")
