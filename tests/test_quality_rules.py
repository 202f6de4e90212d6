"""Audit rules on hand-built lines: each rule has passing and failing rows, including odd values."""

import datetime as dt

from aidmart.functions import double_text, parse_date, parse_number
from aidmart.plans import quality

DELIVERY_COLUMNS = [
    "distribution_id", "beneficiary_sk", "location_sk", "program_sk", "aid_type", "quantity_distributed",
    "unit_cost_usd", "total_cost_usd", "planned_date", "actual_date", "delay_days", "delivery_status",
    "transport_mode", "distribution_point", "staff_id", "verification_method", "beneficiary_confirmed",
    "data_quality_flag", "notes", "source_file", "line_no", "received_at",
]

VALID = dict(
    distribution_id="DIST-000001", beneficiary_sk="1", location_sk="2", program_sk="3", aid_type="Food Ration",
    quantity_distributed="10", unit_cost_usd="45.00", total_cost_usd="450.00", planned_date="2024-01-05",
    actual_date="2024-01-07", delay_days="2", delivery_status="Completed", transport_mode="Truck",
    distribution_point="DP-01", staff_id="STF-001", verification_method="Biometric", beneficiary_confirmed="1",
    data_quality_flag="0", notes="",
)


def delivery_frame(spark, changes):
    rows = []
    for i, change in enumerate(changes, start=1):
        row = dict(VALID, distribution_id=f"DIST-{i:06d}")
        row.update(change)
        rows.append(tuple(row.get(c) for c in DELIVERY_COLUMNS[:-3]) + ("f.csv", i, dt.datetime(2024, 1, 10, 0, 0, i)))
    schema = ", ".join(f"{c} string" for c in DELIVERY_COLUMNS[:-2]) + ", line_no int, received_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def codes_by_line(df, column="quality_issue_codes"):
    return {r.line_no: r[column] for r in df.select("line_no", column).collect()}


def test_delivery_rules_edge_cases(spark):
    changes = [
        {},  # 1 valid
        {"distribution_id": "A"},  # 2
        {"distribution_id": "B"},  # 3
        {"distribution_id": "A"},  # 4 repeat of line 2
        {"distribution_id": "a"},  # 5 case differs: not a repeat
        {"distribution_id": None},  # 6 missing id
        {"distribution_id": ""},  # 7 empty equals missing: repeat
        {"location_sk": "\t"},  # 8
        {"beneficiary_sk": "abc"},  # 9 not blank: no code
        {"quantity_distributed": "0"},  # 10
        {"quantity_distributed": "2.5"},  # 11
        {"quantity_distributed": "1,000"},  # 12
        {"quantity_distributed": "1e3"},  # 13
        {"quantity_distributed": "1,001"},  # 14
        {"quantity_distributed": "-1"},  # 15
        {"quantity_distributed": "1d"},  # 16
        {"quantity_distributed": ""},  # 17
        {"total_cost_usd": "$5"},  # 18
        {"planned_date": "2024-1-5"},  # 19
        {"planned_date": "2026-12-31"},  # 20
        {"planned_date": "2027-01-01", "actual_date": "2024-02-30"},  # 21
        {"aid_type": ""},  # 22
        {"aid_type": "food ration"},  # 23
        {"delivery_status": ""},  # 24
        {"delivery_status": " "},  # 25
        {"quantity_distributed": "NaN", "total_cost_usd": "n/a"},  # 26
        {"quantity_distributed": " -0 "},  # 27
        {"actual_date": " 2023-06-11"},  # 28
        {"delivery_status": None, "aid_type": None},  # 29 missing cells count as blank
    ]
    audited = quality.audit_deliveries(delivery_frame(spark, changes), now=dt.datetime(2025, 1, 1))
    codes = codes_by_line(audited)
    expected = {
        1: "", 2: "", 3: "", 4: "duplicate", 5: "", 6: "", 7: "duplicate", 8: "null_location_sk", 9: "",
        10: "", 11: "", 12: "", 13: "", 14: "qty_outlier", 15: "bad_qty", 16: "bad_qty", 17: "bad_qty",
        18: "bad_cost", 19: "", 20: "", 21: "future_planned_date|bad_actual_date", 22: "null_aid_type|bad_aid_type",
        23: "bad_aid_type", 24: "null_delivery_status", 25: "null_delivery_status|bad_status",
        26: "bad_qty|bad_cost", 27: "", 28: "bad_actual_date", 29: "null_aid_type|null_delivery_status|bad_aid_type",
    }
    assert codes == expected
    rows = {r.line_no: r for r in audited.collect()}
    assert rows[21].issue_count == 2 and rows[21].data_quality_flag == 1 and rows[1].data_quality_flag == 0
    assert audited.count() == len(changes)
    assert audited.columns[: len(DELIVERY_COLUMNS)] == DELIVERY_COLUMNS
    assert {r.processed_at for r in audited.collect()} == {dt.datetime(2025, 1, 1)}


def test_delivery_detail_texts(spark):
    changes = [{}, {"quantity_distributed": "1,001"}, {"distribution_id": "DIST-000001"}, {"planned_date": "2027-01-01"},
               {"delivery_status": "Lost"}, {"location_sk": ""}]
    audited = quality.audit_deliveries(delivery_frame(spark, changes))
    log = quality.feed_issue_log(audited, "delivery_reports")
    details = {(r.line_no, r.position): (r.issue_type, r.detail) for r in log.collect()}
    assert details[(2, 1)] == ("quantity_outlier", "qty=1001.0 exceeds threshold 1000")
    assert details[(3, 1)] == ("duplicate_id", "ID DIST-000001 appears more than once")
    assert details[(4, 1)] == ("future_date_anomaly", "planned_date=2027-01-01 > 2026-12-31")
    assert details[(5, 1)] == ("invalid_status", "status='Lost'")
    assert details[(6, 1)] == ("null_critical_field", "Field 'location_sk' is empty")


def test_beneficiary_rules(spark):
    base = ("BEN-00001", "40", "4", "1990-01-01")
    cases = [
        base, (" BEN-00001 ", "40", "4", "1990-01-01"), ("BEN-100000", "40", "4", "1990-01-01"),
        ("ben-00001", "40", "4", "1990-01-01"), (None, "40", "4", "1990-01-01"), ("BEN-00002", "110", "4", "1990-01-01"),
        ("BEN-00003", "111", "4", "1990-01-01"), ("BEN-00004", "-1", "4", "1990-01-01"), ("BEN-00005", "", "0", "1990-01-01"),
        ("BEN-00006", "40", "31", "2099-01-01"), ("BEN-00007", "40", "x", "01/02/1990"), ("BEN-00008", "45.5", "30", "1990-13-01"),
    ]
    rows = [(b, a, h, d, "u.csv", i, dt.datetime(2024, 1, 1)) for i, (b, a, h, d) in enumerate(cases, start=1)]
    df = spark.createDataFrame(rows, "beneficiary_id string, age string, household_size string, date_of_birth string, source_file string, line_no int, reported_at timestamp_ntz")
    codes = codes_by_line(quality.audit_beneficiaries(df), "validation_codes")
    assert codes == {
        1: "", 2: "", 3: "bad_id_format", 4: "bad_id_format", 5: "bad_id_format", 6: "", 7: "age_range", 8: "bad_age",
        9: "bad_age|hh_size_anomaly", 10: "hh_size_anomaly", 11: "hh_size_anomaly|bad_dob", 12: "bad_dob",
    }


def test_funding_rules(spark):
    cases = [("100", "105", "100"), ("100", "106", "109"), ("0", "500", "100"), ("100", "0", "50"), ("100", "500", "x"),
             ("3.80", "3.99", "1"), (None, "1", "1"), ("1,250,000.00", "1,250,000.00", "0")]
    rows = [(f"FND-{i:05d}", p, r, u, "f.csv", i, dt.datetime(2024, 1, 1)) for i, (p, r, u) in enumerate(cases, start=1)]
    df = spark.createDataFrame(rows, "funding_id string, pledged_amount_usd string, received_amount_usd string, utilised_amount_usd string, source_file string, line_no int, received_at timestamp_ntz")
    audited = quality.audit_funding(df)
    codes = codes_by_line(audited, "validation_codes")
    assert codes == {1: "", 2: "received_gt_pledged|utilised_gt_received", 3: "", 4: "", 5: "bad_amounts",
                     6: "received_gt_pledged", 7: "bad_amounts", 8: ""}
    log = {(r.line_no, r.position): r.detail for r in quality.feed_issue_log(audited, "funding_reports").collect()}
    assert log[(2, 1)] == "rcvd=106.0>pledged=100.0" and log[(2, 2)] == "util=109.0>rcvd=106.0"
    assert log[(5, 1)] == "pledge=100" and log[(7, 1)] == "pledge="


def test_parsers_and_number_text(spark):
    df = spark.createDataFrame([(" 12 ",), ("1,001",), ("1e999",), ("-0",), (" 5　",), ("٣",), ("1 2",), (None,)], "s string")
    value, error = parse_number(df["s"])
    got = [(r.v, r.e) for r in df.select(value.alias("v"), error.alias("e")).collect()]
    assert got == [(12.0, None), (1001.0, None), (None, "non_numeric"), (0.0, None), (5.0, None),
                   (None, "non_numeric"), (None, "non_numeric"), (None, "non_numeric")]
    dates = spark.createDataFrame([("2024-1-5",), ("2024-02-30",), ("0000-01-01",), ("05/01/2024",), ("2024-02-29",)], "s string")
    assert [r.d for r in dates.select(parse_date(dates["s"]).alias("d")).collect()] == [
        dt.date(2024, 1, 5), None, None, None, dt.date(2024, 2, 29)]
    nums = spark.createDataFrame([(1001.0,), (2.5,), (12500000.0,), (1.0e-5,), (-3.25e8,), (1e22,)], "x double")
    assert [r.t for r in nums.select(double_text(nums["x"]).alias("t")).collect()] == [
        "1001.0", "2.5", "12500000.0", "0.00001", "-325000000.0", "10000000000000000000000.0"]


def test_quality_score_cases(spark):
    empty = spark.createDataFrame([], "issue_count int")
    one = spark.createDataFrame([(3,)], "issue_count int")
    assert quality.feed_score(empty, "x").first().quality_score_pct == 100.0
    assert quality.feed_score(one, "x").first().quality_score_pct == -200.0
    many = spark.createDataFrame([(1,)] * 507 + [(0,)] * 193, "issue_count int")
    assert quality.feed_score(many, "x").first().quality_score_pct == 27.57
