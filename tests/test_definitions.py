"""Tests that each job matches its reference SQL on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martlet.definitions import has_definition
from martlet.plans.catalog import JOBS
from tests.support import (
    LARGE_DATA_SETTINGS,
    HIGH_HOT_KEY_THRESHOLD_SETTINGS,
    assert_matches_reference_sql,
    settings,
    write_tables,
)

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if has_definition(name)]

ROUTED_JOBS = [
    "order_ratings",
    "order_facts",
    "customer_features",
    "refresh_customer_features",
    "backfill_feature_snapshots",
    "duplicate_cost_inflation",
    "region_versus_rest",
    "monthly_region_trends",
    "payment_mix",
    "segment_history",
]


def run_selected_jobs(request, spark, source):
    """Run the jobs for the selected tests concurrently, since a single small job leaves most cores idle."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, source).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def empty_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def on_sample(request, spark, small_source):
    return run_selected_jobs(request, spark, small_source)


@pytest.fixture(scope="module")
def on_messy(request, spark, messy_source):
    with settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_jobs(request, spark, messy_source)


@pytest.fixture(scope="module")
def on_unnumbered(request, spark, unnumbered_source):
    with settings(spark, LARGE_DATA_SETTINGS | HIGH_HOT_KEY_THRESHOLD_SETTINGS):
        return run_selected_jobs(request, spark, unnumbered_source)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_source):
    return run_selected_jobs(request, spark, empty_source)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_sample_tables(on_sample, small_source, name):
    assert_matches_reference_sql(on_sample[name].result(), name, small_source)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_messy_tables_with_salted_joins(on_messy, messy_source, name):
    assert_matches_reference_sql(on_messy[name].result(), name, messy_source)


@pytest.mark.parametrize("name", ROUTED_JOBS)
def test_tables_with_many_null_order_ids(on_unnumbered, unnumbered_source, name):
    assert_matches_reference_sql(on_unnumbered[name].result(), name, unnumbered_source)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(on_empty, empty_source, name):
    result = on_empty[name].result()
    if has_definition(name):
        assert_matches_reference_sql(result, name, empty_source)
    elif name == "mart_integrity":
        assert set(result["violations"].to_pylist()) == {0}
    else:
        assert result.num_rows == 0
