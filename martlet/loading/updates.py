"""Apply the order change data capture (CDC) feed, which contains out-of-order and duplicate updates.

Each update holds the full new state of an order. The latest update is chosen by ``changed_ts``, with ties
broken by the highest ``update_id``. Any update takes precedence over the initial load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.functions.expressions import named_exprs
from martlet.operators.joins import semi_join, anti_join, prefilter_by_keys
from martlet.sources.schemas import ORDER_COLUMNS
from martlet.sources.scratch import stage, transient
from martlet.sources.table import Table


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per order, using an aggregate so that hot keys are combined map-side."""
    latest_update_expr = "max(struct(changed_ts, update_id, is_deleted, buyer_id, order_status, order_purchase_ts))"
    return (
        updates.groupBy("order_id")
        .agg(*named_exprs(winner=latest_update_expr))
        .select("order_id", "winner.*")
    )


def apply_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` to ``orders``. Orders without an update are left unchanged, including duplicates."""
    latest_updates = get_latest_updates(updates)
    unchanged_orders = anti_join(
        orders.select(*ORDER_COLUMNS), latest_updates.select("order_id"), ["order_id"]
    )
    return unchanged_orders.union(
        latest_updates.filter("NOT is_deleted").select(*ORDER_COLUMNS)
    )


class OrderStore:
    """The ``orders`` table in ``folder``, maintained from the change feed.

    Each changed order records the last update applied to it, and deleted orders are kept as tombstones.
    Merges are therefore idempotent and independent of update order and batching.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/orders", key=["order_id"])

    def create_if_absent(self, orders: DataFrame) -> None:
        """Write the initial load if the table does not exist."""
        if not self.table.exists():
            cdc_defaults = named_exprs(
                changed_ts="CAST(NULL AS timestamp_ntz)",
                update_id="CAST(NULL AS bigint)",
                is_deleted="false",
            )
            self.table.replace(orders.select(*ORDER_COLUMNS, *cdc_defaults))

    def merge(self, updates: DataFrame) -> None:
        """Upsert and delete orders in a single merge, skipping stale and already applied updates."""
        with transient(self.table.spark):
            latest_updates = stage(get_latest_updates(updates))
            applied_updates = prefilter_by_keys(
                self.table.read().filter("update_id IS NOT NULL"),
                latest_updates,
                ["order_id"],
            )
            applied_updates = applied_updates.selectExpr(
                "order_id", "struct(changed_ts, update_id) AS applied"
            )
            pending_updates = stage(
                anti_join(
                    latest_updates,
                    applied_updates,
                    ["order_id"],
                    "applied >= struct(changed_ts, update_id)",
                )
            )
            if not pending_updates.isEmpty():
                self.table.merge(pending_updates)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted orders as of ``version``, which defaults to the latest."""
        return _drop_tombstones(self.table.read(version))

    def changes_after(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows as of ``version`` and the current rows for orders updated since that version."""
        order_ids, current_rows = self.table.merged_after(version)
        previous_rows = prefilter_by_keys(self.read(version), order_ids, ["order_id"])
        return semi_join(previous_rows, order_ids, ["order_id"]), _drop_tombstones(
            current_rows
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_deleted").select(*ORDER_COLUMNS)
