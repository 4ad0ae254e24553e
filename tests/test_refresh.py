"""Tests for incremental mart refresh, which must match a full rebuild regardless of update order or interruptions."""

from unittest import mock

import pytest
from martlet.mart import jobs
from martlet.mart.refresh import mart_changes
from martlet.plans.mart_run import mart_and_reports_run
from martlet.reports.jobs import region_stats
from tests.messy import CANCELED, DELIVERED
from tests.support import to_text_rows, assert_matches_reference_sql, write_tables

BOUGHT = "2024-05-01 12:00:00"
CHANGED = "2025-01-02 12:00:00"


@pytest.fixture
def source(tmp_path):
    """Write source tables where the top regions A, B and C have five, three and two orders, and D has one."""
    buyers = [1, 1, 2, 2, 6, 3, 3, 3, 4, 4, 5]
    return write_tables(
        tmp_path / "source",
        users=[
            (1, 1, "A"),
            (2, 2, "A"),
            (3, 3, "B"),
            (4, 4, "C"),
            (5, 5, "D"),
            (6, None, "A"),
            (7, 7, "D"),
        ],
        orders=[
            (order, buyer, DELIVERED, BOUGHT) for order, buyer in enumerate(buyers)
        ],
        items=[(order, f"{order}.50", "1.00") for order in range(30)],
    )


def update(update_id, order_id, buyer_id, status=DELIVERED):
    return update_id, order_id, buyer_id, status, BOUGHT, buyer_id is None, CHANGED


def test_diff_is_limited_to_affected_customers_and_top_region_changes(spark, source):
    write_tables(
        source, updates=[update(1, 20, 7), update(2, 21, 7), update(3, 0, 1, CANCELED)]
    )
    with mock.patch(
        "martlet.mart.refresh.mart_changes", side_effect=mart_changes
    ) as mart_changes_spy:
        assert_matches_reference_sql(
            jobs.mart_changes(spark, source), "mart_changes", source
        )
    old_user_ids, new_user_ids = (
        sorted(to_text_rows(mart.select("user_id")))
        for mart in mart_changes_spy.call_args.args
    )
    assert (old_user_ids, new_user_ids) == (["1", "4"], ["1", "5", "7"])
