"""Typed tables in star-schema form, and the values that do not fit it."""

import os

from aidmart import jobs
from aidmart.plans.conformance import conform_warehouse, star_schema_of
from aidmart.sources.tables import WAREHOUSE, read_table


def test_misfits_are_listed_and_kept(spark, tmp_path):
    # Made-up rows: a text one character too long, one that just fits, and numbers outside one byte.
    people = spark.createDataFrame(
        [(1, "x" * 20, 255, "é" * 500), (2, "x" * 21, 256, None), (3, None, -1, "é" * 501)],
        "beneficiary_sk bigint, beneficiary_id string, household_size smallint, notes string",
    )
    report = {r.column_name: (r.state, r.misfits) for r in conform_warehouse(spark, {"beneficiaries": people}, str(tmp_path)).collect()}
    assert report["beneficiary_id"] == ("given", 1)
    assert report["household_size"] == ("given", 2)
    assert report["notes"] == ("given", 1)
    assert report["age"] == ("omitted", 0)
    listed = spark.read.parquet(str(tmp_path / "misfits")).select("column_name", "row_key").collect()
    assert sorted(map(tuple, listed)) == [("beneficiary_id", 2), ("household_size", 2), ("household_size", 3), ("notes", 3)]
    written = spark.read.parquet(str(tmp_path / "beneficiaries"))
    assert written.schema == star_schema_of("beneficiaries")
    rows = {r.beneficiary_sk: r for r in written.collect()}
    assert rows[2].household_size == 256 and rows[2].notes is None and rows[2].is_current is True and rows[2].age is None


def test_every_table_is_written_whole(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    report = jobs.star_schema_conformance(spark, tables, str(tmp_path)).collect()
    assert {(r.table_name, r.column_name) for r in report if r.state == "undeclared"} == {
        ("health_visits", "visit_date"), ("funding_records", "pledge_date")}
    assert sum(r.state == "omitted" for r in report) == 11
    for table in WAREHOUSE:
        assert spark.read.parquet(str(tmp_path / table)).count() == read_table(spark, tables, table).count()
