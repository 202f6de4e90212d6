"""Per-row derivations against their reference SQL, plus hand-built edge rows."""

import datetime as dt
import os

import pytest

from aidmart import jobs
from aidmart.plans import derive, reference_sql
from tests.compare import assert_matches_sql

DERIVATIONS = [
    "aid_date_keys",
    "distribution_business_ids",
    "beneficiary_age",
    "standard_aid_cost",
    "delivery_delays",
    "funding_measures",
    "health_indicators",
    "calendar_dimension",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", DERIVATIONS)
def test_derivation_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    assert_matches_sql(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


def test_calendar_first_day_and_length(spark):
    cal = derive.calendar_dimension(spark, dt.date(2022, 1, 1), dt.date(2024, 12, 31))
    assert cal.count() == 1096
    first = cal.orderBy("time_sk").first()
    assert first.time_sk == 1 and first.day_of_week == "Saturday" and first.week_number == 52
    assert first.fiscal_year == 2021 and first.is_weekend and not first.is_month_end
    assert first.quarter_name == "Q1" and first.month_name == "January"


def test_business_id_keeps_long_keys(spark):
    df = spark.createDataFrame([(1, "DIST-000001"), (12345678, "DIST-1234567"), (7, None)], "distribution_sk long, distribution_id string")
    rows = {r.distribution_sk: r for r in derive.distribution_business_ids(df).collect()}
    assert rows[1].expected_id == "DIST-000001" and rows[1].id_matches
    assert rows[12345678].expected_id == "DIST-12345678" and not rows[12345678].id_matches
    assert rows[7].id_matches is False
