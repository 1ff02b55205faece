"""Every report with reference SQL returns exactly what DuckDB computes over the same tables.

The SQL restates each report's rules independently in DuckDB's dialect; the
comparison ignores row order and compares numbers to six decimal places.
"""

from __future__ import annotations

import os

import pytest
from frames import diff, duck_rows, duckdb_for, rows_of, spark_rows

from shoplens.plans import jobs
from shoplens.reference_sql import reference_names, reference_sql
from shoplens.streaming import jobs as stream_jobs

FOLDERS = ("odd", "sf0.001")


def job_for(name: str):
    return getattr(jobs, name, None) or getattr(stream_jobs, name, None)


REPORTS = [name for name in reference_names() if job_for(name)]


@pytest.fixture(scope="module")
def connections(data_root):
    return {folder: duckdb_for(os.path.join(data_root, folder)) for folder in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", REPORTS)
def test_matches_reference_sql(spark, data_root, connections, name, folder):
    data_dir = os.path.join(data_root, folder)
    cols, rows = spark_rows(job_for(name)(spark, data_dir))
    ref_cols, ref_rows = duck_rows(connections[folder], reference_sql(name))
    assert cols == ref_cols
    assert diff(rows_of(rows), rows_of(ref_rows)) == ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_active_users_within_five_percent(spark, data_root, connections, folder):
    data_dir = os.path.join(data_root, folder)
    approx = {(str(d), t): n for d, t, n in spark_rows(jobs.approx_daily_active_users(spark, data_dir))[1]}
    _, exact_rows = duck_rows(connections[folder], reference_sql("exact_daily_active_users"))
    exact = {(str(d), t): n for d, t, n in exact_rows}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key
