"""Order sessionization that handles late-arriving rows, including those that merge two sessions.

Spark's ``session_window`` needs a watermark to emit updates and shuffles a buyer's rows to one task.
Instead, time is bucketed into slots as long as the session gap, so a buyer's rows within a slot always share a
session. Each batch merges its slots with the buyer's existing sessions; both are bounded by the time range.

A reseller's session may never end, so its distinct orders must not be recounted in every batch.
Each order is instead counted once, in the slot where it first arrived (``home_slot``). These counts are
summed when sessions merge. The few orders that span multiple slots are tracked in a separate table and
added to the count of any other session they appear in (``guests``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martlet.functions.clock import month_index, time_bucket
from martlet.functions.expressions import named_exprs
from martlet.operators.joins import semi_join
from martlet.sources.scratch import stage
from martlet.sources.table import Table
from martlet.streaming.runner import (
    BATCH_TIME,
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start,
)

_SESSION_COLUMNS = ("buyer_id", "session_start", "session_end", "home_orders")


class OrderSessions:
    """Maintains ``order_sessions`` in ``output_dir``. A session ends after more than ``gap_minutes`` of inactivity."""

    def __init__(self, spark: SparkSession, output_dir: str, gap_minutes: int = 30):
        self.table = Table(
            spark,
            f"{output_dir}/order_sessions",
            ["buyer_id", "session_start"],
            partition_by=["end_month"],
        )
        self._visitors = Table(
            spark, f"{output_dir}/orders_in_several_slots", key=["buyer_id", "order_id"]
        )
        self._checkpoint = f"{output_dir}/checkpoint"
        self._gap = f"INTERVAL {gap_minutes} MINUTES"
        self._slot_seconds = gap_minutes * 60

    def start(
        self, orders: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start sessionizing ``orders`` of any status. The state holds one row per buyer and slot, and one per order."""
        valid_orders = orders.select(
            "buyer_id", "order_id", "order_purchase_ts"
        ).dropna()
        slots_and_orders = (
            valid_orders.select(
                "*",
                *named_exprs(
                    slot=time_bucket("order_purchase_ts", self._slot_seconds),
                    seen=BATCH_TIME,
                ),
            )
            .groupingSets(
                [["buyer_id", "slot"], ["buyer_id", "order_id"]],
                "buyer_id",
                "slot",
                "order_id",
            )
            .agg(
                *named_exprs(
                    first_ts="min(order_purchase_ts)",
                    last_ts="max(order_purchase_ts)",
                    slots="collect_set(slot)",
                    home_slot="min(struct(seen, slot)).slot",
                    just_arrived="min(seen) = max(seen)",
                )
            )
        )
        return start(
            slots_and_orders, self._apply, self._checkpoint, trigger, stateful=True
        )

    def read(self) -> DataFrame:
        """Return each session's buyer, first and last purchase timestamps, and distinct order count."""
        return self.table.read().select(
            "buyer_id", "session_start", "session_end", "order_count"
        )

    def _apply(self, batch: MicroBatch) -> None:
        """Upsert sessions from the batch's updated state rows: slot rows (null ``order_id``) and order rows."""
        multi_slot_orders = batch.rows.filter("size(slots) > 1").select(
            "buyer_id", "order_id", "home_slot", "slots"
        )
        self._visitors.merge(multi_slot_orders, version=batch.id)

        spans = stage(self._spans_of_touched_sessions(batch))
        sessions = spans.groupBy("buyer_id", "session").agg(
            *named_exprs(
                session_start="min(session_start)",
                session_end="max(session_end)",
                home_orders="sum(home_orders)",
            )
        )
        sessions_with_counts = sessions.join(
            self._guests(sessions), ["buyer_id", "session"], "left"
        ).select(
            *_SESSION_COLUMNS,
            *named_exprs(
                order_count="home_orders + coalesce(guests, 0)",
                end_month=month_index("session_end"),
            ),
        )
        self.table.merge(
            sessions_with_counts, remove=spans.filter("NOT is_new"), version=batch.id
        )

    def _spans_of_touched_sessions(self, batch: MicroBatch) -> DataFrame:
        """Return the batch's slots and the existing sessions they merge with, labeled with a ``session`` number."""
        new_spans = batch.rows.groupBy("buyer_id", "home_slot").agg(
            *named_exprs(
                session_start="min(first_ts) FILTER (WHERE order_id IS NULL)",
                session_end="max(last_ts) FILTER (WHERE order_id IS NULL)",
                home_orders="count(order_id) FILTER (WHERE just_arrived)",
            )
        )
        spans = new_spans.filter("session_start IS NOT NULL").selectExpr(
            *_SESSION_COLUMNS, "true AS is_new"
        )
        if batch.previous is not None:
            spans = spans.union(
                self._sessions_in_reach(batch).selectExpr(
                    *_SESSION_COLUMNS, "false AS is_new"
                )
            )

        window_spec = "PARTITION BY buyer_id ORDER BY session_start, is_new"
        max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            spans.select(
                "*",
                *named_exprs(
                    after_pause=f"session_start - {max_previous_end} > {self._gap}"
                ),
            )
            .select(
                "*", *named_exprs(session=f"count_if(after_pause) OVER ({window_spec})")
            )
            .select(
                "*",
                *named_exprs(
                    touched="bool_or(is_new) OVER (PARTITION BY buyer_id, session)"
                ),
            )
            .filter("touched")
            .select(*_SESSION_COLUMNS, "session", "is_new")
        )

    def _sessions_in_reach(self, batch: MicroBatch) -> DataFrame:
        """Read existing sessions for the batch's buyers, pruning month partitions too old for its earliest row to affect."""
        first_month_expr = month_index(
            f"min(first_ts) FILTER (WHERE order_id IS NULL) - {self._gap}"
        )
        first_month = batch.rows.selectExpr(first_month_expr).first()[0]
        partition_filter = (
            "false" if first_month is None else f"end_month >= {first_month}"
        )
        existing_sessions = self.table.read(batch.previous).filter(partition_filter)
        return semi_join(
            existing_sessions, batch.rows.select("buyer_id").distinct(), ["buyer_id"]
        )

    def _guests(self, sessions: DataFrame) -> DataFrame:
        """Count the distinct orders in each session whose ``home_slot`` lies outside that session."""
        first_slot, last_slot = (
            time_bucket(column, self._slot_seconds)
            for column in ("session_start", "session_end")
        )
        # A session has no empty slots, so the explode is bounded by the session's row count.
        session_slots = sessions.select(
            "*", *named_exprs(slot=f"explode(sequence({first_slot}, {last_slot}))")
        )
        order_slots = self._visitors.read().select(
            "buyer_id", "order_id", "home_slot", *named_exprs(slot="explode(slots)")
        )
        cross_session_orders = session_slots.join(
            order_slots, ["buyer_id", "slot"]
        ).filter(f"home_slot NOT BETWEEN {first_slot} AND {last_slot}")
        return cross_session_orders.groupBy("buyer_id", "session").agg(
            *named_exprs(guests="count(DISTINCT order_id)")
        )
