"""The command-line runner writes a job's result."""

import datetime as dt
import os

import pytest

from aidmart.cli import available_jobs, job_parameters, main


def test_cli_writes_job_result(spark, data_root, tmp_path):
    assert "location_aid_ranking" in available_jobs() and "run_quality" in available_jobs()
    out = str(tmp_path / "ranking")
    assert main(["total_aid_rank", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["location", "total_aid", "aid_rank"] and written.count() > 0


def test_settings_become_typed_parameters():
    jobs = available_jobs()
    assert job_parameters(jobs["location_aid_ranking"], ["year=2023"]) == {"year": 2023}
    assert job_parameters(jobs["country_row_filter"], ["principal=a=b"]) == {"principal": "a=b"}
    assert job_parameters(jobs["audit_deliveries"], ["max_date=2027-06-30"]) == {"max_date": dt.date(2027, 6, 30)}
    assert job_parameters(jobs["dashboard_refresh"], ["out_dir=/shared/boards"]) == {"out_dir": "/shared/boards"}
    with pytest.raises(ValueError):
        job_parameters(jobs["total_aid_rank"], ["year=2023"])
