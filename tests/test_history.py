"""Beneficiary history: reference SQL comparisons and properties of the merge."""

import datetime as dt
import os

import pytest

from aidmart import jobs
from aidmart.sources.tables import read_table

HISTORY = [
    "current_beneficiaries",
    "beneficiary_history_checks",
    "aid_with_beneficiary_version",
    "health_with_beneficiary_version",
    "beneficiary_initial_versions",
]


def _versions(spark, rows):
    schema = ("beneficiary_sk long, beneficiary_id string, household_id string, vulnerability_status string, "
              "household_size short, program_enrolled string, record_status string, scd_start_date date, "
              "scd_end_date date, is_current boolean")
    return spark.createDataFrame(rows, schema)


def _updates(spark, rows):
    schema = ("beneficiary_id string, household_id string, vulnerability_status string, household_size string, "
              "program_enrolled string, record_status string, age string, date_of_birth string, registration_date string, "
              "first_name string, last_name string, gender string, nationality string, biometric_verified string, "
              "protection_flag string, notes string, source_file string, line_no int, reported_at timestamp_ntz")
    full = [r[:6] + ("30", "1990-01-01", "2022-01-01") + (None,) * 7 + r[6:] for r in rows]
    return spark.createDataFrame(full, schema)


def _python_merge(versions, updates):
    """The merge rules written out directly over Python rows."""
    import datetime as dt_
    import math
    import re

    number = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def num(raw):
        text = (raw or "").replace(",", "").strip()
        if not number.fullmatch(text):
            return None
        value = float(text)
        return None if math.isinf(value) or value < 0 else value

    def date(raw):
        if raw is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", raw):
            return None
        y, m, d = (int(p) for p in raw.split("-"))
        try:
            return dt_.date(y, m, d) if y >= 1 else None
        except ValueError:
            return None

    def clean(u):
        age, size = num(u["age"]), num(u["household_size"])
        return (re.fullmatch(r"BEN-[0-9]{5}", (u["beneficiary_id"] or "").strip()) is not None and age is not None and age <= 110
                and size is not None and 1 <= size <= 30 and date(u["date_of_birth"]) is not None)

    tracked = ["household_id", "vulnerability_status", "household_size", "program_enrolled", "record_status"]
    winners = {}
    for u in sorted((u for u in updates if clean(u)), key=lambda u: (u["reported_at"], u["source_file"], u["line_no"])):
        key = (u["beneficiary_id"].strip(), u["reported_at"].date())
        winners[key] = dict(u, household_size=int(num(u["household_size"])))
    latest = {}
    for v in versions:
        best = latest.get(v["beneficiary_id"])
        if best is None or (v["scd_start_date"], v["beneficiary_sk"]) > (best["scd_start_date"], best["beneficiary_sk"]):
            latest[v["beneficiary_id"]] = v
    opened = []
    for bid in sorted({k[0] for k in winners}):
        base = latest.get(bid)
        before = tuple(base[c] for c in tracked) if base else None
        for day in sorted(d for b, d in winners if b == bid):
            if base is not None and day <= base["scd_start_date"]:
                continue
            now = tuple(winners[(bid, day)][c] for c in tracked)
            if now != before:
                opened.append((bid, day, now))
            before = now
    result = {v["beneficiary_sk"]: (v["beneficiary_id"], v["scd_start_date"], v["scd_end_date"], v["is_current"]) for v in versions}
    by_person = {}
    for bid, day, now in opened:
        by_person.setdefault(bid, []).append((day, now))
    next_key = max(result) + 1
    new_rows = []
    for bid, items in by_person.items():
        if bid in latest:
            old = latest[bid]
            result[old["beneficiary_sk"]] = (bid, old["scd_start_date"], items[0][0], False)
        for i, (day, now) in enumerate(items):
            end = items[i + 1][0] if i + 1 < len(items) else dt_.date(9999, 12, 31)
            new_rows.append((day, bid, end))
    for day, bid, end in sorted(new_rows):
        result[next_key] = (bid, day, end, end == dt_.date(9999, 12, 31))
        next_key += 1
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_direct_rules(spark, data_root, folder, tmp_path):
    tables = os.path.join(data_root, folder)
    versions = [r.asDict() for r in read_table(spark, tables, "beneficiaries").collect()]
    updates = [r.asDict() for r in read_table(spark, tables, "beneficiary_updates").collect()]
    want = _python_merge(versions, updates)
    merged = jobs.beneficiary_history_merge(spark, tables, str(tmp_path / "merge"))
    got = {r.beneficiary_sk: (r.beneficiary_id, r.scd_start_date, r.scd_end_date, r.is_current) for r in merged.collect()}
    assert got == want
