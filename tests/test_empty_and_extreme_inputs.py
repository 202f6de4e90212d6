"""Jobs on empty tables and on values far outside the usual range."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aidmart.functions import double_text
from aidmart.plans import dashboards
from aidmart.sources.csv import csv_scan_raw
from aidmart.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_overall_rows_without_facts(spark, tables):
    aid, people, funding = (read_table(spark, tables, t) for t in ("aid_distributions", "beneficiaries", "funding_records"))
    assert [(r.year, r.people_reached) for r in dashboards.executive_kpis(aid.limit(0), people, funding.limit(0)).collect()] == [(None, 0)]
    rows = dashboards.regional_performance(aid.limit(0), read_table(spark, tables, "camps")).collect()
    assert [(r.level, r.reach) for r in rows] == [("all", 0)]


def test_line_breaks_inside_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines"\n2,one\n')
    assert [(r.id, r.note) for r in csv_scan_raw(spark, str(tmp_path)).orderBy("ingest_seq").collect()] == [("1", "two\nlines"), ("2", "one")]


def test_numbers_of_any_size_have_one_form(spark):
    values = [1e29, 1.5e300, 1.7976931348623157e308, 5e-324, 2.5e-8, 1e7, 12345678.9, 1e22, 123456789012345680.0, -1.25e-5, -3e10, 0.001, 0.0]
    texts = {r.x: r.t for r in spark.createDataFrame([(v,) for v in values], "x double").select("x", double_text(F.col("x")).alias("t")).collect()}
    assert all(float(t) == x and "E" not in t and "." in t for x, t in texts.items())
    assert texts[1e29] == "1" + "0" * 29 + ".0" and texts[2.5e-8] == "0.000000025" and texts[12345678.9] == "12345678.9"
