"""Streaming jobs on hand-built landing files: restarts, replays and batch splits give the batch answer."""

import datetime as dt

from pyspark.sql import functions as F

from aidmart.plans import quality
from aidmart.streaming import alerts, deliveries

COLUMNS = ["distribution_id", "beneficiary_sk", "location_sk", "program_sk", "aid_type", "quantity_distributed",
           "total_cost_usd", "planned_date", "actual_date", "delivery_status", "beneficiary_confirmed", "data_quality_flag"]
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS) + ", source_file string, line_no int, received_at timestamp_ntz"


def line(i, did, planned="2024-01-01", actual="2024-01-02", day=1, qty="5", loc="1"):
    return (did, "1", loc, "1", "Food Ration", qty, "10.00", planned, actual, "Completed", "1", "0",
            f"f{day:03d}.csv", i, dt.datetime(2024, 1, day, 8, 0, i % 60))


def lines_for(spark):
    rows = [
        line(1, "A", day=1), line(2, "B", day=1), line(3, "A", day=1),  # repeat inside one file
        line(1, "C", day=2, qty="abc"), line(2, "B", day=2),  # repeat of an earlier file
        line(1, None, day=3), line(2, "", day=3),  # missing id equals empty id
        line(1, "D", planned="2024-01-01", actual="2024-01-09", day=4),  # late
        line(1, "D", planned="2024-01-01", actual="2024-01-09", day=6),  # repeat within 7 days: no alert
        line(1, "D", planned="2024-01-01", actual="2024-01-20", day=20),  # more than 7 days later: alert
    ]
    return spark.createDataFrame(rows, SCHEMA)


def stage(df, landing, days):
    for d in days:
        df.where(F.dayofmonth("received_at") == d).coalesce(1).write.mode("append").parquet(landing)


def test_restart_and_split_give_batch_result(spark, tmp_path):
    df = lines_for(spark)
    camps = spark.createDataFrame([(1, "Sudan", "Camp 1")], "location_sk long, country string, camp_name string")
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    processor = deliveries.DeliveryBatchProcessor(out, camps=camps, now=dt.datetime(2025, 1, 1))
    stage(df, landing, [1, 2])
    deliveries.run_delivery_stream(deliveries.landing_stream(spark, landing, df.schema), processor, ckpt).awaitTermination()
    stage(df, landing, [3, 4, 6, 20])
    deliveries.run_delivery_stream(deliveries.landing_stream(spark, landing, df.schema), processor, ckpt).awaitTermination()
    streamed = deliveries.annotated_lines(spark, out)
    batch = quality.audit_deliveries(df, now=dt.datetime(2025, 1, 1))
    key = ["source_file", "line_no", "quality_issue_codes", "issue_count", "data_quality_flag"]
    assert sorted(map(tuple, streamed.select(*key).collect())) == sorted(map(tuple, batch.select(*key).collect()))
    assert streamed.count() == df.count()
    scores = deliveries.quality_score_by_day(spark, out).orderBy("received_day").collect()
    total_issues = batch.agg(F.sum("issue_count")).first()[0]
    assert scores[-1].cumulative_lines == df.count() and scores[-1].cumulative_issues == total_issues
    kpis = deliveries.daily_kpis(spark, out).agg(F.sum("deliveries")).first()[0]
    assert kpis == 5  # first lines of A, B, C, the empty id and D, all at a known site


def test_replayed_batch_replaces_its_own_output(spark, tmp_path):
    df = lines_for(spark)
    out = str(tmp_path / "out")
    processor = deliveries.DeliveryBatchProcessor(out, outputs=["lines"])
    first = df.where(F.dayofmonth("received_at") <= 2)
    second = df.where(F.dayofmonth("received_at") > 2)
    processor(first, 0)
    processor(second, 1)
    processor(second, 1)
    assert deliveries.annotated_lines(spark, out).count() == df.count()


def test_alerts_drop_repeats_within_window(spark, tmp_path):
    df = lines_for(spark)
    landing = str(tmp_path / "landing")
    stage(df, landing, [1, 2, 3, 4, 6, 20])
    camps = spark.createDataFrame([(1, "Sudan", "Camp 1")], "location_sk long, country string, camp_name string")
    programs = spark.createDataFrame([(1, "Food")], "program_sk long, program_name string")
    processor = alerts.AlertBatchProcessor(str(tmp_path / "out"), camps, programs)
    stream = deliveries.landing_stream(spark, landing, df.schema)
    alerts.run_alert_stream(stream, processor, str(tmp_path / "ckpt")).awaitTermination()
    got = alerts.raised_alerts(spark, str(tmp_path / "out")).orderBy("received_at").collect()
    assert [(r.source_file, r.delay_days, r.country, r.program_name) for r in got] == [
        ("f004.csv", 8, "Sudan", "Food"), ("f020.csv", 19, "Sudan", "Food")]


def test_alert_chain_within_one_batch(spark, tmp_path):
    # Three late lines of one id in a single batch: day 1 alerts, day 5 is a repeat, day 9 is more than 7 days after day 1.
    rows = [line(i, "E", planned="2024-01-01", actual="2024-01-30", day=d) for i, d in ((1, 1), (2, 5), (3, 9))]
    df = spark.createDataFrame(rows, SCHEMA)
    camps = spark.createDataFrame([(1, "Sudan", "Camp 1")], "location_sk long, country string, camp_name string")
    programs = spark.createDataFrame([(1, "Food")], "program_sk long, program_name string")
    processor = alerts.AlertBatchProcessor(str(tmp_path / "out"), camps, programs)
    processor(df, 0)
    processor(df.limit(0), 1)
    got = alerts.raised_alerts(spark, str(tmp_path / "out")).orderBy("received_at").collect()
    assert [r.source_file for r in got] == ["f001.csv", "f009.csv"]


def test_compacted_state_gives_the_same_repeats(spark, tmp_path):
    df = lines_for(spark)
    days = [1, 2, 3, 4, 6, 20]
    batches = [df.where(F.dayofmonth("received_at") == d) for d in days]
    plain = deliveries.DeliveryBatchProcessor(str(tmp_path / "plain"), outputs=["lines"], compact_every=1000)
    compacting = deliveries.DeliveryBatchProcessor(str(tmp_path / "compact"), outputs=["lines"], compact_every=2)
    for i, batch in enumerate(batches):
        plain(batch, i)
        compacting(batch, i)
    compacting(batches[4], 4)  # a replayed batch after a compaction
    key = ["source_file", "line_no", "quality_issue_codes"]
    a = sorted(map(tuple, deliveries.annotated_lines(spark, str(tmp_path / "plain")).select(*key).collect()))
    b = sorted(map(tuple, deliveries.annotated_lines(spark, str(tmp_path / "compact")).select(*key).collect()))
    assert a == b and len(a) == df.count()


def test_alert_stream_resumes_after_a_stop(spark, tmp_path):
    df = lines_for(spark)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    camps = spark.createDataFrame([(1, "Sudan", "Camp 1")], "location_sk long, country string, camp_name string")
    programs = spark.createDataFrame([(1, "Food")], "program_sk long, program_name string")
    processor = alerts.AlertBatchProcessor(out, camps, programs)
    stage(df, landing, [1, 2, 3, 4])
    alerts.run_alert_stream(deliveries.landing_stream(spark, landing, df.schema), processor, ckpt).awaitTermination()
    stage(df, landing, [6, 20])
    alerts.run_alert_stream(deliveries.landing_stream(spark, landing, df.schema), processor, ckpt).awaitTermination()
    got = alerts.raised_alerts(spark, out).orderBy("received_at").collect()
    assert [r.source_file for r in got] == ["f004.csv", "f020.csv"]


def test_daily_figures_do_not_depend_on_landing_order(spark, tmp_path):
    # Invented lines: the later line of an id lands first, with another day and cost; one first line has no valid date.
    rows = [line(1, "A", actual="2024-01-05", day=9, qty="99"), line(1, "B", day=8), line(1, "A", actual="2024-01-02", day=1),
            line(2, "B", actual="never", day=2), line(1, "C", day=3), line(1, "C", day=7)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("total_cost_usd", F.concat("line_no", F.dayofmonth("received_at")))
    camps = spark.createDataFrame([(1, "Sudan")], "location_sk long, country string")
    results = []
    for name, days in (("ordered", [1, 2, 3, 7, 8, 9]), ("reversed", [9, 8, 7, 3, 2, 1]), ("mixed", [8, 1, 9, 2, 3, 7])):
        processor = deliveries.DeliveryBatchProcessor(str(tmp_path / name), camps=camps, outputs=["kpis"], compact_every=2)
        for k, day in enumerate(days):
            processor(df.where(F.dayofmonth("received_at") == day), k)
        processor(df.where(F.dayofmonth("received_at") == days[-1]), len(days) - 1)  # a replay
        results.append(sorted(map(tuple, deliveries.daily_kpis(spark, str(tmp_path / name)).collect())))
    assert results[0] == results[1] == results[2] == [(dt.date(2024, 1, 2), "Sudan", 2, 24.0, 0)]
