"""The command-line entry lists jobs and writes a job's result."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from termgrid import jobs
from termgrid.__main__ import job_names, main


def test_list_shows_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert len(out.strip().splitlines()) == len(job_names()) >= 70
    assert out.startswith("absence_reasons")


def test_run_writes_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "grid")
    assert main(["inactive_grid", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["row_id", "instructor_id", "term"] and written.count() > 0


def test_date_chooses_terms(spark, data_dir, tmp_path):
    out = str(tmp_path / "grid")
    source = os.path.join(data_dir, "sf0.001")
    assert main(["inactive_grid", source, "--as-of", "2027-02-01", "--out", out]) == 0
    terms = {r.term for r in spark.read.parquet(out).select("term").distinct().collect()}
    assert terms == {"Spring 2027", "Fall 2027", "Spring 2028", "Fall 2028", "Spring 2029"}
    with pytest.raises(SystemExit):
        main(["typed_load", source, "--as-of", "2027-02-01"])


def test_requests_for_past_terms_are_refused(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    now = jobs.run_add_absences(spark, source)
    later = jobs.run_add_absences(spark, source, as_of=dt.date(2027, 2, 1))
    assert now.where("term like '%2026%'").count() > 0
    assert later.where("term like '%2026%' or term = 'Spring 2027'").count() == 0
