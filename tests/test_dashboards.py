"""Dashboard tables against their reference SQL; approximate tables against exact counts."""

import os
import re

import pytest

from aidmart import jobs
from aidmart.plans import dashboards, reference_sql
from tests.compare import assert_matches_sql, duckdb_rows
from tests.test_plans import plan_text

DASHBOARDS = [
    "data_freshness",
    "executive_kpis",
    "delivery_timeline",
    "regional_performance",
    "delivery_bottlenecks",
    "food_security_metrics",
    "program_success_rates",
    "delay_alerts",
    "budget_overrun_alerts",
    "grant_utilisation",
    "missing_value_profile",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", DASHBOARDS)
def test_dashboard_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    assert_matches_sql(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


def repeated_for_each_level(df):
    """Columns of the rows that a roll-up repeats for each of its levels."""
    found = re.findall(r"\) Expand.*\nInput \[\d+\]: \[(.*)\]", plan_text(df))
    assert found
    return {c.split("#")[0].strip() for columns in found for c in columns.split(",")}


def test_regional_reach_counts_each_person_once_per_level(spark):
    camps = spark.createDataFrame(
        [(1, "A", "X", "East"), (2, "B", "X", "East"), (2, "B", "X", "East"), (3, "C", "Y", "East"), (4, "D", "Z", None), (5, "E", "X", None)],
        "location_sk long, camp_name string, country string, region string",
    )
    visits = [(1, 7), (1, 7), (2, 7), (3, 7), (4, 7), (5, 7), (2, 8), (4, 9), (4, None), (6, 10)]
    aid = spark.createDataFrame(visits, "location_sk long, beneficiary_sk long").selectExpr(
        "*", "1.50BD AS total_cost_usd", "DATE'2024-01-01' AS planned_date", "DATE'2024-01-09' AS actual_date"
    )
    board = dashboards.regional_performance(aid, camps)
    assert {(r.level, r.region, r.country, r.location_sk): (r.reach, float(r.spend_usd)) for r in board.collect()} == {
        ("site", "East", "X", 1): (1, 3.0), ("site", "East", "X", 2): (2, 6.0), ("site", "East", "Y", 3): (1, 1.5),
        ("site", None, "Z", 4): (2, 4.5), ("site", None, "X", 5): (1, 1.5),
        ("country", "East", "X", None): (2, 9.0), ("country", "East", "Y", None): (1, 1.5),
        ("country", None, "Z", None): (2, 4.5), ("country", None, "X", None): (1, 1.5),
        ("region", "East", None, None): (2, 10.5), ("region", None, None, None): (2, 6.0),
        ("all", None, None, None): (3, 16.5),
    }
    assert "beneficiary_sk" not in repeated_for_each_level(board)


def test_yearly_reach_counts_each_person_once_per_level(spark):
    people = spark.createDataFrame([(1, "p"), (2, "p"), (3, "q"), (3, "q")], "beneficiary_sk long, beneficiary_id string")
    visits = [(1, "2023-05-01"), (2, "2023-06-01"), (2, "2024-01-01"), (3, "2024-01-01"), (3, None), (9, "2022-01-01")]
    aid = spark.createDataFrame(visits, "beneficiary_sk long, day string").selectExpr(
        "beneficiary_sk", "CAST(day AS DATE) AS planned_date", "2.00BD AS total_cost_usd"
    )
    funding = spark.createDataFrame([], "pledge_date date, received_amount_usd decimal(18,2), utilised_amount_usd decimal(18,2)")
    board = dashboards.executive_kpis(aid, people, funding)
    assert {r.year: (r.people_reached, float(r.aid_spend_usd)) for r in board.collect()} == {
        2022: (0, 2.0), 2023: (1, 4.0), 2024: (2, 6.0), None: (2, 16.0)
    }
    assert "beneficiary_id" not in repeated_for_each_level(board)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_camp_reach_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, exact = duckdb_rows(tables, """
        SELECT location_sk, CAST(date_trunc('month', planned_date) AS DATE) AS m, COUNT(*) AS n, COUNT(DISTINCT beneficiary_sk) AS d
        FROM aid_distributions GROUP BY 1, 2""")
    est = {(r.location_sk, r.month_start): (r.deliveries, r.est_beneficiaries) for r in jobs.approx_camp_reach(spark, tables).collect()}
    assert len(est) == len(exact)
    for loc, month, n, distinct in exact:
        deliveries, guess = est[(loc, month)]
        assert deliveries == n
        assert guess >= 1 and abs(guess - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_delay_quantiles_rank_error(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, rows = duckdb_rows(tables, """
        SELECT c.country, list(CASE WHEN a.actual_date - a.planned_date < 0 THEN 0 ELSE a.actual_date - a.planned_date END)
        FROM aid_distributions a JOIN camps c ON a.location_sk = c.location_sk
        WHERE a.actual_date IS NOT NULL AND a.planned_date IS NOT NULL GROUP BY 1""")
    delays = dict(rows)
    got = {r.country: r for r in jobs.approx_delay_quantiles(spark, tables).collect()}
    assert set(got) == set(delays)
    for country, values in delays.items():
        row = got[country]
        assert row.delays == len(values)
        for q, v in ((0.5, row.p50_delay), (0.9, row.p90_delay), (0.99, row.p99_delay)):
            assert v in values
            at_most = sum(x <= v for x in values) / len(values)
            below = sum(x < v for x in values) / len(values)
            assert at_most >= q - 0.01 and below <= q + 0.01


def test_freshness_does_not_depend_on_session_time_zone(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_matches_sql(jobs.data_freshness(spark, tables), tables, reference_sql("data_freshness"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_data_quality_dashboard_agrees_with_its_parts(spark, data_root):
    tables = os.path.join(data_root, "odd")
    board = {r.table_name: r for r in jobs.data_quality_dashboard(spark, tables).collect()}
    assert len(board) == 10
    for r in jobs.quality_scores(spark, tables).collect():
        row = board[r.table_name]
        assert (row.kind, row.records, row.problems, row.quality_pct) == ("feed", r.total_records, r.total_issues, r.quality_score_pct)
    duplicates = jobs.duplicate_delivery_ids(spark, tables).count()
    assert board["delivery_reports"].repeated_keys == duplicates
    _, rows = duckdb_rows(tables, "SELECT COUNT(*) - COUNT(DISTINCT distribution_id), COUNT(*), "
                                  "COUNT(*) FILTER (WHERE data_quality_flag) FROM aid_distributions")
    extra_ids, records, flagged = rows[0]
    aid = board["aid_distributions"]
    assert aid.kind == "fact" and aid.records == records and aid.problems == flagged and aid.repeated_keys == extra_ids
    worst = {}
    for r in jobs.missing_value_profile(spark, tables).collect():
        if r.missing_pct is not None and r.missing_pct > worst.get(r.table_name, -1.0):
            worst[r.table_name] = r.missing_pct
    assert {n: board[n].worst_missing_pct for n in worst} == worst
    assert board["camps"].last_loaded_at is None and board["aid_distributions"].last_loaded_at is not None
