"""Tests for repairing source tables and purging inactive customers."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from martlet import Marketplace
from martlet.loading import jobs
from martlet.loading.repair import REPAIR_LOG, repair
from martlet.loading.retention import PurgeError
from martlet.operators.skew import HOT_KEY_ROWS_SETTING
from martlet.sources.scratch import Scratch
from martlet.sources.table import Table
from tests.example import make_market
from tests.messy import CANCELED, DELIVERED, PROMO
from tests.support import (
    SimulatedInterruption,
    to_text_rows,
    assert_matches_reference_sql,
    settings,
    stopping,
    to_tuples,
    write_tables,
)

OLD = "2022-12-31 23:59:59"
NEW = "2023-01-01 00:00:00"

# The second configuration lowers the hot key threshold so that no table is small enough to broadcast.
parametrize_hot_key_threshold = pytest.mark.parametrize(
    "changes", [{}, {HOT_KEY_ROWS_SETTING: "2"}], ids=["small", "large"]
)


def test_repair_logs_every_change_and_is_idempotent(spark, tmp_path):
    raw_market = make_market(
        spark,
        users=[
            (1, 7, "Tver"),
            (1, 7, "Tver"),
            (1, 8, "Omsk"),
            (2, 8, "Tver"),
            (3, 9, " TVER"),
            (None, 5, "Omsk"),
        ],
        orders=[
            (1, 1, CANCELED, OLD, OLD),
            (1, 2, DELIVERED, OLD, NEW),
            (2, 3, DELIVERED.lower(), OLD, OLD),
        ],
        payments=[(1, 1, PROMO), (2, 1, PROMO + " ")],
    )
    repaired_market = repair(raw_market, f"{tmp_path}/once")
    assert sorted(to_text_rows(repaired_market.users)) == [
        "1,7,Tver",
        "2,7,Tver",
        "3,9,Tver",
    ]
    assert sorted(to_text_rows(repaired_market.orders)) == [
        f"1,2,{DELIVERED},{OLD},{NEW}",
        f"2,3,{DELIVERED},{OLD},{OLD}",
    ]
    log_df = Table(spark, f"{tmp_path}/once/{REPAIR_LOG}").read()
    assert sorted(to_text_rows(log_df.drop("old_row"))) == [
        *[
            "market_orders,1,superseded,1",
            "market_orders,2,respelled,1",
            "market_users,,missing_id,1",
        ],
        *[
            "market_users,1,copy,1",
            "market_users,1,superseded,1",
            "market_users,2,merged_customer,1",
        ],
        *["market_users,3,respelled,1", "order_payments,2,respelled,1"],
    ]
    assert (
        log_df.filter("key_value = 3").first().old_row
        == '{"buyer_id":3,"user_id":9,"region":" TVER"}'
    )

    repair(Marketplace.at(spark, f"stored:{tmp_path}/once"), f"{tmp_path}/twice")
    assert Table(spark, f"{tmp_path}/twice/{REPAIR_LOG}").read().isEmpty()


@parametrize_hot_key_threshold
def test_repair_does_not_stage_clean_rows(spark, tmp_path, output, changes):
    source = write_tables(
        tmp_path / "source",
        users=[(buyer_id, buyer_id, "Tver") for buyer_id in range(1000)]
        + [(0, 0, "Omsk")],
        orders=[(order_id, order_id, DELIVERED, OLD, OLD) for order_id in range(1000)]
        + [(0, 0, CANCELED, OLD, NEW)],
    )
    original_stage = Scratch.stage
    staged_row_counts = []

    def stage_and_count(scratch, df, like=None):
        staged_df = original_stage(scratch, df, like)
        staged_row_counts.append(staged_df.count())
        return staged_df

    with settings(spark, changes), mock.patch.object(Scratch, "stage", stage_and_count):
        result_df = jobs.repair_sources(spark, source, output)
    assert max(staged_row_counts) < 50
    assert not [file for file in result_df.inputFiles() if source in file]
    assert_matches_reference_sql(result_df, "repair_sources", source)


@parametrize_hot_key_threshold
def test_repair_handles_and_logs_nulls_empty_strings_and_duplicates(
    spark, tmp_path, output, changes
):
    source = write_tables(
        tmp_path / "source",
        "string",
        users=[
            ("a", "1", "Tver"),
            ("a", "2", ""),
            ("b", "2", "Tver"),
            ("c", "3", ""),
            ("d", None, None),
        ]
        + [("e", "5", "tver"), (None, "2", "Tver"), (None, "2", "Tver")],
        orders=[("1", "a", DELIVERED, OLD, OLD)] * 2
        + [("1", "b", DELIVERED, OLD, NEW)] * 3
        + [
            ("2", None, None, None, OLD),
            ("3", "c", DELIVERED.upper(), None, OLD),
            ("", "d", "", None, OLD),
        ]
        + [(None, "a", DELIVERED, OLD, OLD)],
    )
    with settings(spark, changes):
        result_df = jobs.repair_sources(spark, source, output)
    actual_df = result_df.select(
        "order_id", "order_status", "user_id", "region", "source_rows"
    )
    assert sorted(to_text_rows(actual_df)) == [
        ",,,,1",
        f"1,{DELIVERED},1,Tver,5",
        "2,,,,1",
        f"3,{DELIVERED},3,,1",
    ]
    accounts = sorted(to_tuples(Marketplace.at(spark, f"stored:{output}").users))
    assert accounts == [
        ("a", "1", "Tver"),
        ("b", "1", "Tver"),
        ("c", "3", None),
        ("d", None, None),
        ("e", "5", "Tver"),
    ]
    assert sorted(
        to_text_rows(Table(spark, f"{output}/{REPAIR_LOG}").read().drop("old_row"))
    ) == [
        *[
            "market_orders,,missing_id,1",
            "market_orders,1,copy,1",
            "market_orders,1,copy,2",
        ],
        *[
            "market_orders,1,superseded,1",
            "market_orders,3,respelled,1",
            "market_users,,copy,1",
        ],
        *[
            "market_users,,missing_id,1",
            "market_users,a,superseded,1",
            "market_users,b,merged_customer,1",
        ],
        *["market_users,c,respelled,1", "market_users,e,respelled,1"],
    ]


def test_purge_retains_shared_records_and_hard_deletes_expired_records(
    spark, tmp_path, output
):
    # Customers 1 and 2 have expired, but 2 shares an account with 3, and 1 shares order 11 with 4.
    source = write_tables(
        tmp_path / "source",
        users=[
            (1, 1, "A"),
            (2, 2, "A"),
            (2, 3, "A"),
            (3, 3, "A"),
            (4, 4, "A"),
            (5, 5, "A"),
        ],
        orders=[
            (10, 1, DELIVERED, OLD),
            (11, 1, "open", OLD),
            (11, 4, "open", None),
            (20, 2, DELIVERED, OLD),
        ]
        + [(30, 3, DELIVERED, NEW)],
        items=[(order_id, "1.00", "0.00") for order_id in (10, 10, 11, 20, 99)],
    )
    with stopping(at_write=3), pytest.raises(SimulatedInterruption):
        jobs.purge_inactive_customers(spark, source, output)
    assert sorted(
        to_text_rows(jobs.purge_inactive_customers(spark, source, output))
    ) == [
        *[
            "market_orders,1,2",
            "market_users,1,1",
            "market_users,2,1",
            "order_items,10,2",
        ],
        *["product_user_features,1,1", "product_user_features,2,1"],
    ]
    stored_rows = [
        row
        for file in Path(output).rglob("part-*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert not [
        row
        for row in stored_rows
        if row.get("user_id") in (1, 2) or row.get("order_id") == 10
    ]

    assert jobs.purge_inactive_customers(spark, f"stored:{output}").isEmpty()
    with pytest.raises(PurgeError, match="new folder"):
        jobs.purge_inactive_customers(spark, source, output, cutoff=date(2024, 1, 1))
