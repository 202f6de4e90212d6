"""Plan checks: no Python UDFs, cartesian products or nested-loop joins in batch jobs; filters reach the scan."""

import contextlib
import io
import os

import pytest

from aidmart.cli import available_jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_batch_job_plan_has_no_slow_operators(spark, data_root, name, tmp_path):
    job = available_jobs()[name]
    tables = os.path.join(data_root, "sf0.001")
    kwargs = {"out_dir": str(tmp_path / name)} if "out_dir" in job.__code__.co_varnames else {}
    text = plan_text(job(spark, tables, **kwargs))
    assert not [op for op in FORBIDDEN if op in text], text


def test_year_filter_and_columns_reach_the_scan(spark, data_root):
    text = plan_text(available_jobs()["location_aid_ranking"](spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(planned_date,2024-01-01)" in text and "LessThan(planned_date,2025-01-01)" in text
    assert "ReadSchema: struct<beneficiary_sk:bigint,location_sk:bigint,total_cost_usd:decimal(18,2),planned_date:date>" in text
