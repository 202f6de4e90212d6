"""The labelled defect set and the published dashboard refresh."""

import os

from aidmart import jobs
from aidmart.plans import defects, quality, refresh
from aidmart.sources.tables import read_table


def test_defects_are_reproducible_and_trigger_their_rules(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    aid = read_table(spark, tables, "aid_distributions")
    first = jobs.defect_injection(spark, tables)
    rows = first.collect()
    assert len(rows) == 700
    assert sorted(map(tuple, rows)) == sorted(map(tuple, jobs.defect_injection(spark, tables).collect()))
    assert sorted(map(tuple, rows)) != sorted(map(tuple, jobs.defect_injection(spark, tables, seed=7).collect()))
    labelled = defects.inject_defects(aid)
    first_id = aid.orderBy("distribution_sk").first().distribution_id
    for r in labelled.where("injected_issue != 'none'").collect():
        if r.injected_issue == "missing_ben":
            assert r.beneficiary_sk == ""
        elif r.injected_issue == "negative_qty":
            assert r.quantity_distributed in (None, "0") or int(r.quantity_distributed) < 0
        elif r.injected_issue == "future_date":
            assert r.actual_date == "2027-01-15"
        elif r.injected_issue == "duplicate":
            assert r.distribution_id == first_id
        else:
            assert r.delivery_status == ""
    # Give the labelled lines a file position and audit them: each defect must raise its rule.
    lines = labelled.withColumns({"source_file": labelled.injected_issue, "line_no": labelled.distribution_sk.cast("int"),
                                  "received_at": labelled.inserted_at.cast("timestamp_ntz")})
    audited = quality.audit_deliveries(lines)
    expected = {"missing_ben": "null_beneficiary_sk", "future_date": "future_actual_date", "null_status": "null_delivery_status"}
    for label, code in expected.items():
        misses = audited.where(f"injected_issue = '{label}' AND NOT quality_issue_codes LIKE '%{code}%'").count()
        assert misses == 0, label
    assert audited.where("injected_issue = 'negative_qty' AND quantity_distributed <> '0' AND quantity_distributed IS NOT NULL "
                         "AND NOT quality_issue_codes LIKE '%bad_qty%'").count() == 0


def test_refresh_publishes_a_complete_run(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "dash")
    manifest = {r.table_name: r for r in jobs.dashboard_refresh(spark, tables, out).collect()}
    assert set(manifest) == set(refresh.report_builders())
    ranking = refresh.published_table(spark, out, "location_aid_ranking")
    assert ranking.count() == manifest["location_aid_ranking"].row_count
