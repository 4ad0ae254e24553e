"""Track the latest state of each order from a CDC feed with out-of-order and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.expressions import named_exprs
from martlet.functions.rules import is_canceled
from martlet.sources.table import Table
from martlet.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    QueryChain,
    TriggerConfig,
    deduplicate_stream,
)


class OrderState:
    """Maintains the ``order_state`` table in ``folder``: one fixed-size row per order, including deleted orders."""

    def __init__(
        self, spark: SparkSession, folder: str, config: MartConfig = DEFAULT_CONFIG
    ):
        self.table = Table(spark, f"{folder}/order_state", key=["order_id"])
        self._checkpoint = f"{folder}/checkpoint"
        self._config = config

    def start(
        self, updates: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start consuming the ``updates`` stream.

        The first query deduplicates events, and the second maintains per-order aggregates in the state
        store. Each micro-batch therefore updates only its own orders and never reads the target table.
        """
        events = updates.select(
            "order_id", "update_id", "changed_ts", "order_status", "is_deleted"
        )
        agg_exprs = named_exprs(
            latest="max(struct(changed_ts, update_id, order_status, is_deleted))",
            update_count="count(*)",
            first_canceled_ts=f"min(changed_ts) FILTER (WHERE NOT is_deleted AND {is_canceled(self._config)})",
        )
        with QueryChain(self._checkpoint, trigger) as chain:
            deduplicated_events = chain.relay(
                "news", deduplicate_stream(events), lambda df: df, stateful=True
            )
            return chain.end(
                deduplicated_events.groupBy("order_id").agg(*agg_exprs), self._apply
            )

    def read(self) -> DataFrame:
        """Return each order's latest status, update count and first cancellation time."""
        latest_columns = (
            "latest.order_status",
            "latest.is_deleted",
            "latest.changed_ts",
        )
        return self.table.read().select(
            "order_id", *latest_columns, "update_count", "first_canceled_ts"
        )

    def _apply(self, batch: MicroBatch) -> None:
        self.table.merge(batch.rows, version=batch.id)
