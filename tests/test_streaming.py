"""Streaming results converge to batch results regardless of arrival order or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from martlet.sources.table import Table
from martlet.streaming.runner import TriggerConfig, await_all, read_stream
from martlet.streaming.sessions import OrderSessions
from tests.messy import DELIVERED
from tests.support import (
    SimulatedInterruption,
    to_text_rows,
    write_tables,
)

STREAMED_TABLES = ("orders", "items", "payments", "reviews", "updates")


def test_late_event_merges_two_sessions_in_running_stream(spark, tmp_path, output):
    source = tmp_path / "source"
    (source / "market_orders.parquet").mkdir(parents=True)
    sessions = OrderSessions(spark, output)
    query = sessions.start(
        read_stream(spark, str(source), "orders"),
        TriggerConfig(interval="100 milliseconds"),
    )
    try:
        write_tables(
            source,
            orders=[(1, 1, None, "2024-01-01 10:00"), (1, 1, None, "2024-01-01 11:00")],
        )
        query.processAllAvailable()
        assert sessions.read().count() == 2
        write_tables(source, orders=[(2, 1, None, "2024-01-01 10:30")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_text_rows(sessions.read()) == [
        "1,2024-01-01 10:00:00,2024-01-01 11:00:00,2"
    ]


def make_input_batch(start_id, count):
    """Generate orders for buyers 0 to 8, each with an item, a late payment, a review and an update."""
    orders = [
        (order_id, order_id % 9, DELIVERED, "2024-01-01")
        for order_id in range(start_id, start_id + count)
    ]
    return {
        "orders": orders,
        "items": [(order_id, "1.00", "0.00") for order_id, *_ in orders],
        "payments": [(order_id, 1, "card", 1, "2024-01-09") for order_id, *_ in orders],
        "reviews": [(order_id, 5) for order_id, *_ in orders],
        "updates": [(order[0], *order, False, "2025-01-01") for order in orders],
    }


def await_queries(queries):
    """Wait for the queries to terminate, then interrupt the job before it reads its result."""
    await_all(*queries)
    raise SimulatedInterruption
