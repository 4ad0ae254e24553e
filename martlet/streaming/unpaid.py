"""Detect orders without an on-time payment from two streams, either of which may lag far behind.

Time is bucketed into slots exactly as long as the payment window, so a window covers the end of one slot
and the start of the next. Only two timestamps per order and slot are needed: the slot's last payment and
the next slot's first. The state store keeps these with the purchases whose window starts in the slot,
so a batch touches only its own orders, and a purchase is never joined to every payment of its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martlet.functions.clock import time_bucket
from martlet.functions.expressions import named_exprs
from martlet.operators.joins import union_by_name
from martlet.sources.table import Table
from martlet.streaming.runner import (
    BATCH_TIME,
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start,
)


class UnpaidOrders:
    """Maintains ``unpaid_orders`` in ``output_dir``.

    A purchase is paid if its order has a payment from ``early_hours`` before to ``due_hours`` after
    it, inclusive. An unpaid purchase is inserted on arrival and deleted once a matching payment arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        early_hours: int = 1,
        due_hours: int = 24,
    ):
        self.table = Table(
            spark, f"{output_dir}/unpaid_orders", key=["order_id", "order_purchase_ts"]
        )
        self._checkpoint = f"{output_dir}/checkpoint"
        self._slot_seconds = (early_hours + due_hours) * 3600
        self._opens = f"(order_purchase_ts - INTERVAL {early_hours} HOURS)"
        self._due = f"order_purchase_ts + INTERVAL {due_hours} HOURS"

    def start(
        self,
        orders: DataFrame,
        payments: DataFrame,
        trigger: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start the query that matches ``orders`` with ``payments``."""
        slot = time_bucket("payment_ts", self._slot_seconds)
        payment_slots_expr = f"stack(2, {slot}, payment_ts, NULL, {slot} - 1, NULL, payment_ts) AS (slot, in_slot, in_next)"
        purchases = orders.select(
            *self.table.key,
            *named_exprs(slot=time_bucket(self._opens, self._slot_seconds)),
        )
        events = union_by_name(
            [
                purchases.select("*", *named_exprs(seen=BATCH_TIME)),
                payments.selectExpr("order_id", payment_slots_expr),
            ]
        )
        aggregations = named_exprs(
            purchases="collect_set(order_purchase_ts)",
            last_in_slot="max(in_slot)",
            first_in_next="min(in_next)",
            listed_before=f"min(seen) < {BATCH_TIME}",
        )
        slots = (
            events.dropna(subset=["order_id", "slot"])
            .groupBy("order_id", "slot")
            .agg(*aggregations)
        )
        return start(slots, self._apply, self._checkpoint, trigger, stateful=True)

    def _apply(self, batch: MicroBatch) -> None:
        is_paid = f"coalesce(last_in_slot >= {self._opens} OR first_in_next <= {self._due}, false)"
        purchases = batch.rows.select(
            "*", *named_exprs(order_purchase_ts="explode(purchases)")
        )
        unpaid = purchases.filter(f"NOT {is_paid}").select(
            *self.table.key, *named_exprs(due_ts=self._due)
        )
        self.table.merge(
            unpaid,
            remove=purchases.filter(f"{is_paid} AND listed_before"),
            version=batch.id,
        )
