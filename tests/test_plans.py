"""Physical plans: no Python evaluation, no whole table in one partition,
and filters pushed into the Parquet scan."""

from __future__ import annotations

import os

import pytest

from termgrid import jobs

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
JOBS = sorted(name[len("run_"):] for name in dir(jobs) if name.startswith("run_"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_single_partition_only_over_summaries(spark, small, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), name
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            # One row per group, bucket or partition reaches the single task.
            assert "Aggregate" in below, f"{name}: single-partition exchange over {below.strip()}"


def test_report_filters_reach_the_scan(spark, small):
    from termgrid.plans import schedule as S
    from termgrid.sources.tables import load_tables

    t = load_tables(spark, small)
    texts = S.assigned_texts(t["sections"], t["classes"], S.MatrixOptions())
    plan = _plan(texts)
    scan = next(line for line in plan.split("\n") if "sections.parquet" in line or "FileScan parquet" in line)
    assert "PushedFilters" in scan and "IsNull(deleted)" in scan and "In(term" in scan
    assert "notes" not in scan.split("ReadSchema")[-1]


def test_reports_of_many_terms_are_joined_with_no_more_columns(spark, small):
    from termgrid.plans import schedule as S
    from termgrid.sources.tables import load_tables

    t = load_tables(spark, small)
    tables = [t[n] for n in ("sections", "not_teaching", "instructors", "classes")]
    terms = [f"{season} {year}" for year in range(2016, 2031) for season in ("Spring", "Summer", "Fall")]
    one, all_terms = (S.build_schedule(*tables, S.MatrixOptions(terms=x)).rows for x in (terms[:1], terms))
    assert all_terms.columns == one.columns
