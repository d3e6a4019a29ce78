"""Tests comparing each job with its DuckDB reference query on sample, messy and empty tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import as_if_large, assert_matches_sql, run_sql
from vaultwright.cli import jobs

JOBS = jobs()

# These jobs have no fixed expected result or read CSV; other test modules cover them.
JOBS_WITHOUT_SQL = {
    "approx_category_orders",
    "approx_sales_quantiles",
    "declared_model_load",
    "feed_csv_to_category_sales",
    "import_deliveries",
    "import_extract",
}
JOB_ARGUMENTS = {"feed_run_load": {"run": "first"}}

parametrize_jobs = pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)


def get_reference_sql(job_name: str) -> str:
    package = JOBS[job_name].__module__.removesuffix(".jobs")
    return getattr(import_module(f"{package}.sql"), job_name.upper())


def compare_selected_jobs(request, spark, folder: str) -> dict[str, Future]:
    """Compare each job whose test uses the calling fixture with its reference SQL.

    Comparisons run concurrently to keep all cores busy.
    """

    def compare_job(name: str) -> None:
        result_df = JOBS[name](spark, folder, **JOB_ARGUMENTS.get(name, {}))
        assert_matches_sql(result_df, get_reference_sql(name), folder)

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compare_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_folder):
    return compare_selected_jobs(request, spark, sample_folder)


@pytest.fixture(scope="module")
def on_messy_tables(request, spark, messy_folder):
    with as_if_large(spark):
        return compare_selected_jobs(request, spark, messy_folder)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_folder):
    return compare_selected_jobs(request, spark, empty_folder)


@parametrize_jobs
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@parametrize_jobs
def test_matches_sql_on_messy_tables_with_large_skewed_data_plans(
    on_messy_tables, messy_folder, name
):
    assert run_sql(get_reference_sql(name), messy_folder)[
        1
    ], "the messy tables should give this job work"
    on_messy_tables[name].result()


@parametrize_jobs
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize(
    "other",
    [
        "SELECT 1 AS b, 0.5::DOUBLE AS x",
        "SELECT 2 AS a, 0.5::DOUBLE AS x",
        "SELECT 1 AS a, 0.51::DOUBLE AS x",
        "SELECT 1 AS a, NULL AS x",
        "SELECT 1 AS a, 0.5::DOUBLE AS x FROM range(2)",
    ],
)
def test_sql_comparison_detects_mismatches(spark, empty_folder, other):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS a, 0.5D AS x"), other, empty_folder)
