"""The end-to-end quality job: report rows, the JSON document, annotated copies and reruns."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.errors import AnalysisException
from aidmart.plans import quality_run
from aidmart.sources.csv import csv_scan_raw, csv_sink
from aidmart.sources.tables import FEEDS, read_table


def test_written_outputs_and_rerun(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    feeds = {name: read_table(spark, tables, name) for name in FEEDS}
    now = dt.datetime(2025, 1, 1)
    out = str(tmp_path / "run")
    first = sorted(map(tuple, quality_run.run_quality(spark, feeds, out, now).collect()))
    doc_files = glob.glob(os.path.join(out, "quality_report.json", "part-*"))
    assert len(doc_files) == 1
    document = json.loads(open(doc_files[0]).read())
    assert [d["table"] for d in document] == ["delivery_reports", "beneficiary_updates", "funding_reports"]
    for entry in document:
        assert sum(entry["issue_breakdown"].values()) == entry["total_issues"]
        assert set(entry["sample_issues"]) == set(entry["issue_breakdown"])
        assert all(1 <= len(v) <= 3 for v in entry["sample_issues"].values())
    annotated = spark.read.parquet(os.path.join(out, "annotated", "delivery_reports"))
    assert annotated.count() == feeds["delivery_reports"].count()
    assert set(feeds["delivery_reports"].columns) <= set(annotated.columns)
    assert {r.processed_at for r in annotated.select("processed_at").distinct().collect()} == {now}
    second = sorted(map(tuple, quality_run.run_quality(spark, feeds, out, now).collect()))
    assert first == second


def test_clean_feed_has_empty_maps(spark, tmp_path):
    rows = [("FND-00001", "100", "100", "50", "f.csv", 1, dt.datetime(2024, 1, 1))]
    funding = spark.createDataFrame(rows, "funding_id string, pledged_amount_usd string, received_amount_usd string, utilised_amount_usd string, source_file string, line_no int, received_at timestamp_ntz")
    report = quality_run.run_quality(spark, {"funding_reports": funding}, str(tmp_path / "clean")).first()
    assert report.issue_breakdown == {} and report.distinct_issue_types == 0 and report.quality_score_pct == 100.0


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up field values with quotes, commas and outer spaces.
    rows = [("DIST-000001", ' 12 ', 'say "hi", ok'), ("DIST-000002", "", "plain")]
    df = spark.createDataFrame(rows, "distribution_id string, quantity_distributed string, notes string")
    path = csv_sink(df, str(tmp_path / "csv"))
    back = csv_scan_raw(spark, path).orderBy("ingest_seq").select("distribution_id", "quantity_distributed", "notes")
    assert [tuple(r) for r in back.collect()] == [("DIST-000001", " 12 ", 'say "hi", ok'), ("DIST-000002", "", "plain")]


def test_landed_csv_files_read_back_as_the_feed(spark, data_root, tmp_path):
    from aidmart.sources.csv import read_feed_csv

    feed = read_table(spark, os.path.join(data_root, "odd"), "funding_reports")
    landing = tmp_path / "landing"
    files = [r.source_file for r in feed.select("source_file").distinct().orderBy("source_file").limit(5).collect()]
    for name in files:
        part = feed.where(feed.source_file == name).orderBy("line_no").drop("source_file", "line_no", "received_at")
        folder = str(tmp_path / "parts" / name)
        csv_sink(part.coalesce(1), folder)
        landing.mkdir(exist_ok=True)
        written = [f for f in os.listdir(folder) if f.startswith("part-")][0]
        os.link(os.path.join(folder, written), landing / name)
    back = read_feed_csv(spark, str(landing))
    text_columns = [c for c in feed.columns if c not in ("received_at",)]
    want = sorted(map(tuple, feed.where(feed.source_file.isin(files)).select(*text_columns).collect()), key=repr)
    got = sorted(map(tuple, back.select(*text_columns).collect()), key=repr)
    assert got == want


def test_quality_job_on_landed_csv_matches_table_input(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    landing = tmp_path / "landing"
    subsets = {}
    for feed in ("delivery_reports", "funding_reports"):
        lines = read_table(spark, tables, feed)
        names = [r.source_file for r in lines.select("source_file").distinct().orderBy("source_file").limit(12).collect()]
        subsets[feed] = lines.where(lines.source_file.isin(names))
        for name in names:
            part = lines.where(lines.source_file == name).orderBy("line_no").drop("source_file", "line_no", "received_at", "reported_at")
            folder = str(tmp_path / "parts" / feed / name)
            csv_sink(part.coalesce(1), folder)
            (landing / feed).mkdir(parents=True, exist_ok=True)
            written = [f for f in os.listdir(folder) if f.startswith("part-")][0]
            os.link(os.path.join(folder, written), landing / feed / name)
    with pytest.raises(AnalysisException):
        quality_run.run_quality_on_csv(spark, str(landing), str(tmp_path / "out_absent"))
    from_csv = quality_run.run_quality_on_csv(spark, str(landing), str(tmp_path / "out_csv"), names=list(subsets))
    from_tables = quality_run.run_quality(
        spark, subsets, str(tmp_path / "out_tables"))
    key = ["table_name", "total_records", "total_issues", "quality_score_pct"]
    # Arrival order differs (landing time versus recorded time), so only order-free figures are compared
    # for the delivery feed; the funding feed has no order-dependent rule.
    assert sorted(map(tuple, from_csv.select(*key).collect())) == sorted(map(tuple, from_tables.select(*key).collect()))
    assert os.path.isdir(tmp_path / "out_csv" / "annotated_csv" / "delivery_reports")
