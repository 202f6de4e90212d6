"""The nightly load: outcomes against the loads' reference SQL, repeated runs, stops half-way and partial rewrites."""

import datetime as dt
import os

import pytest

from aidmart import jobs

FACTS = {
    "delivery_reports": ("aid_distributions", "aid_fact_load", "distribution", {"location_sk": "camps", "program_sk": "aid_programs"}),
    "funding_reports": ("funding_records", "funding_fact_load", "funding", {"location_sk": "camps", "program_sk": "aid_programs", "donor_sk": "donors"}),
}


def test_latest_valid_date_reaches_the_loads(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    scores = [{r.table_name: r.total_issues for r in jobs.quality_scores(spark, tables, max_date=day).collect()} for day in (dt.date(2026, 12, 31), dt.date(2030, 1, 1))]
    assert scores[1]["delivery_reports"] < scores[0]["delivery_reports"] and scores[1]["funding_reports"] == scores[0]["funding_reports"]
    loads = [jobs.aid_fact_load(spark, tables, str(tmp_path / str(day.year)), max_date=day) for day in (dt.date(2026, 12, 31), dt.date(2030, 1, 1))]
    assert loads[0].where("planned_date > '2026-12-31'").count() == 0 < loads[1].where("greatest(planned_date, actual_date) > '2026-12-31'").count()
    details = jobs.issue_detail_texts(spark, tables, max_date=dt.date(2024, 6, 30)).where("detail like '% > 2024-06-30'")
    assert details.count() > 0
