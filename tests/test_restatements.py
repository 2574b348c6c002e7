"""Check that each job with a reference SQL query returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.cli import discover_jobs
from shelfcast.operators import collection, distribution
from shelfcast.restatements import list_reference_queries
from tests.comparing import assert_same_rows, run_reference_query

JOBS_WITH_REFERENCE_SQL = sorted(set(discover_jobs()) & list_reference_queries())


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures for the selected test cases, keyed by job and input fixture.

    On tables this small a job uses about one core, so several run concurrently ahead of their tests.
    """

    def run_job(job, input_dir):
        return discover_jobs()[job](spark, input_dir).toArrow()

    selected_tests = request.session.items
    cases = [
        item.callspec.params
        for item in selected_tests
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"])
def test_job_matches_reference_query(request, results, job, tables):
    expected = run_reference_query(job, request.getfixturevalue(tables))
    if tables == "awkward_tables":
        assert expected.num_rows > 0
    assert_same_rows(results[job, tables].result(), expected)


@pytest.mark.parametrize("job", sorted(set(discover_jobs()) - {"tune_weekly_model"}))
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_empty_input_returns_no_rows(results, job, tables):
    assert results[job, tables].result().num_rows == 0


@pytest.mark.parametrize(
    "name",
    [
        "forecast_responses",
        "future_forecast",
        "repair_series",
        "refresh_daily_features",
        "upsert_feature_documents",
    ],
)
def test_skew_and_non_broadcast_plans_match_reference_query(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(distribution, "HOT_FACTOR", 0)
    monkeypatch.setattr(distribution, "HOT_MIN_ROWS", 0)
    monkeypatch.setattr(collection, "HOT_MIN_ROWS", 0)
    monkeypatch.setattr(distribution, "BROADCAST_MAX_ROWS", 0)
    assert_same_rows(
        discover_jobs()[name](spark, awkward_tables),
        run_reference_query(name, awkward_tables),
    )


@pytest.mark.parametrize("name", ["encode_sku", "extend_sku_codes", "feature_drift"])
def test_running_totals_accumulate_across_partitions(spark, awkward_tables, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(
        discover_jobs()[name](session, awkward_tables),
        run_reference_query(name, awkward_tables),
    )
