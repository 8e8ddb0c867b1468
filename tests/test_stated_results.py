"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pressgauge.cli import discover_jobs
from pressgauge.operators.series import ROWS_PER_TASK
from pressgauge.plans.statements import list_query_names, build_query
from pressgauge.settings import Settings
from tests.compare import assert_same_rows, run_sql

# These jobs run a second time with a low task_rows limit that splits their series into chunks.
TIME_SERIES_JOBS = (
    "backtest_direction_signals",
    "bar_returns",
    "build_forecast_table",
    "momentum_baseline_metrics",
    "news_between_bars",
    "news_return_lag_correlation",
    "trailing_return_quantiles",
    "stream_bar_indicators",
)
CASES = [
    (name, ROWS_PER_TASK) for name in discover_jobs() if name in list_query_names()
] + [(name, 40) for name in TIME_SERIES_JOBS]


@pytest.fixture(scope="module")
def results(spark, awkward_dir, request):
    """Run the selected cases in a thread pool, which also verifies that jobs can share a SparkSession."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, task_rows):
        return discover_jobs()[name](
            spark, awkward_dir, Settings(task_rows=task_rows)
        ).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["task_rows"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "task_rows"), CASES)
def test_job_matches_reference_sql(results, awkward_dir, name, task_rows):
    assert_same_rows(
        results[name, task_rows].result(), run_sql(build_query(name), awkward_dir)
    )
