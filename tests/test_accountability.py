"""The donor and manager reports: hand-worked cases and reference SQL."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from aidmart import jobs
from aidmart.plans import accountability, quality, reference_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["funding_reports_first_per_id", "beneficiary_service_history", "program_fund_balance", "country_extracts"])
def test_report_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    assert_matches_sql(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


def test_longest_gap_spans_versions_and_kinds_of_service(spark):
    people = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "beneficiary_sk long, beneficiary_id string")
    march = [dt.date(2024, 3, d) for d in (1, 5, 20)]
    aid = spark.createDataFrame(
        [(1, march[0], Decimal(10)), (1, march[0], None), (2, march[2], Decimal(5)), (1, None, Decimal(99)), (8, march[0], Decimal(1))],
        "beneficiary_sk long, actual_date date, total_cost_usd decimal(18,2)",
    )
    health = spark.createDataFrame([(2, march[1]), (2, None)], "beneficiary_sk long, visit_date date")
    rows = {r[0]: tuple(r)[1:] for r in accountability.beneficiary_service_history(people, aid, health).collect()}
    assert rows == {"A": (3, Decimal(15), 2, march[0], march[2], 15), "B": (0, Decimal(0), 0, None, None, None)}


def test_balance_is_carried_into_the_next_fiscal_year(spark):
    first, second = dt.date(2023, 7, 1), dt.date(2024, 7, 1)
    funding = spark.createDataFrame(
        [(1, first, Decimal(100), None)], "program_sk long, pledge_date date, received_amount_usd decimal(18,2), utilised_amount_usd decimal(18,2)"
    )
    aid = spark.createDataFrame([(1, first, Decimal(30)), (1, second, Decimal(50))], "program_sk long, planned_date date, total_cost_usd decimal(18,2)")
    health = spark.createDataFrame([(1, second, Decimal(40))], "program_sk long, visit_date date, cost_per_patient_usd decimal(10,2)")
    programs = spark.createDataFrame([(2, "Other")], "program_sk long, program_name string")
    rows = accountability.program_fund_balance(funding, aid, health, programs).orderBy("fiscal_year").collect()
    assert [(r.fiscal_year, r.program_name, r.unexplained_usd, r.closing_balance_usd) for r in rows] == [(2023, None, -30, 70), (2024, None, -90, -20)]


def test_each_principal_gets_only_the_own_country(spark, tmp_path):
    camps = spark.createDataFrame([(1, "Sudan"), (2, "South Sudan")], "location_sk long, country string")
    funding = spark.createDataFrame([(1, 1, Decimal(5)), (2, 2, Decimal(7)), (3, 9, None)], "funding_sk long, location_sk long, received_amount_usd decimal(18,2)")

    def extracts(principal):
        out = str(tmp_path / principal)
        listed = accountability.country_extracts({"funding_records": funding}, camps, out, principal).collect()
        return out, {(r.country, r.row_count, r.people, r.amount_usd) for r in listed}

    out, found = extracts("Sudan")
    assert found == {("Sudan", 1, None, 5)}
    own = spark.read.parquet(f"{out}/funding_records/country=Sudan")
    assert own.columns == funding.columns and [tuple(r) for r in own.collect()] == [(1, 1, Decimal(5))]
    assert extracts("GlobalAdmin")[1] == {("Sudan", 1, None, 5), ("South Sudan", 1, None, 7), (None, 1, None, None)}
    assert extracts("sudan")[1] == set()


def test_first_funding_line_per_id_is_stable(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    lines = spark.createDataFrame(
        [("F1", "b.csv", 1, late), ("F1", "c.csv", 1, early), ("f1", "b.csv", 2, late), (None, "b.csv", 3, late), ("", "c.csv", 2, early)],
        "funding_id string, source_file string, line_no int, received_at timestamp_ntz",
    )
    kept = quality.first_funding_report_per_id(lines)
    assert {tuple(r)[:3] for r in kept.collect()} == {("F1", "c.csv", 1), ("f1", "b.csv", 2), ("", "c.csv", 2)}
    assert sorted(map(tuple, quality.first_funding_report_per_id(kept).collect())) == sorted(map(tuple, kept.collect()))
