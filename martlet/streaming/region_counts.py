"""Exact distinct counts by region and time, and the cancellation alerts derived from them.

Structured Streaming does not support distinct aggregations, so each order row is unpivoted into
(group, measure, id) records. These are deduplicated in the state store, and each micro-batch adds its new
records to the stored counts. State is keyed by the whole record, so a hot region is spread across all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import day_of
from martlet.functions.decimals import fraction
from martlet.functions.expressions import named_exprs
from martlet.functions.rules import is_canceled, is_eligible
from martlet.mart.orders import get_weighted_orders
from martlet.sources.marketplace import Marketplace
from martlet.sources.schemas import ORDER_COLUMNS
from martlet.sources.table import Table
from martlet.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    QueryChain,
    TriggerConfig,
    deduplicate_stream,
)


def enrich_with_accounts(
    orders: DataFrame, market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Enrich a materialized batch of orders with the customer and region from the accounts in ``market``.

    Only buyers in the batch are joined. Hot buyers are detected per batch to handle new skew, such as a new reseller.
    """
    return get_weighted_orders(market.narrowed_to(orders), config).drop("copies")


def _build_enriched_stream(
    chain: QueryChain, orders: DataFrame, market: Marketplace, config: MartConfig
) -> DataFrame:
    valid_df = orders.filter(
        f"{is_eligible(config)} AND order_id IS NOT NULL AND order_purchase_ts IS NOT NULL"
    )
    return chain.relay(
        "located",
        valid_df.select(*ORDER_COLUMNS),
        lambda df: enrich_with_accounts(df, market, config),
    )


class DistinctCounts:
    """Maintains a table of per-key counts of the distinct non-null values of each of ``measures``."""

    def __init__(self, table: Table, **measures: str):
        self.table = table
        self._measures = measures

    def new_facts(self, df: DataFrame) -> DataFrame:
        """Unpivot ``df`` into a deduplicated stream of (key, measure, id) records, dropping null ids."""
        stack_args = ", ".join(
            f"{index}, {expr}" for index, expr in enumerate(self._measures.values())
        )
        unpivoted_df = df.selectExpr(
            *self.table.key,
            f"stack({len(self._measures)}, {stack_args}) AS (measure, id)",
        )
        return deduplicate_stream(unpivoted_df.filter("id IS NOT NULL"))

    def add(self, batch: MicroBatch) -> DataFrame:
        """Add a micro-batch of deduplicated records to the stored counts and return the updated rows."""
        indicators = {
            name: f"if(measure = {index}, 1L, 0L)"
            for index, name in enumerate(self._measures)
        }
        increments = batch.rows.select(*self.table.key, *named_exprs(**indicators))
        return batch.fold(
            self.table, increments, **{name: f"sum({name})" for name in self._measures}
        )


def _order_measures(config: MartConfig) -> dict[str, str]:
    return {
        "order_count": "order_id",
        "canceled_orders": f"if({is_canceled(config)}, order_id, NULL)",
    }


class DailyRegionOrders:
    """Maintains ``daily_region_orders`` in ``folder``: order, cancellation and customer counts per day and region."""

    def __init__(
        self, market: Marketplace, folder: str, config: MartConfig = DEFAULT_CONFIG
    ):
        self.table = Table(
            market.spark,
            f"{folder}/daily_region_orders",
            key=["purchase_date", "region"],
        )
        self._counts = DistinctCounts(
            self.table, **_order_measures(config), customers="user_id"
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._market = market
        self._config = config

    def start(
        self, orders: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start aggregating the ``orders`` stream. Late-arriving rows update the counts for their purchase date."""
        with QueryChain(self._checkpoint, trigger) as chain:
            enriched_df = _build_enriched_stream(
                chain, orders, self._market, self._config
            )
            dated_df = enriched_df.select(
                "*", *named_exprs(purchase_date=day_of("order_purchase_ts"))
            )
            return chain.end(self._counts.new_facts(dated_df), self._counts.add)


class CancelAlerts:
    """Maintains ``cancel_alerts`` in ``folder``: cancellation spikes by region and sliding window.

    Windows are ``days`` long and slide by one day. An alert is active while a window has at least ``min_canceled``
    canceled orders that make up at least ``min_percent`` percent of its orders; later rows can retract it.
    """

    def __init__(
        self,
        market: Marketplace,
        folder: str,
        days: int = 3,
        min_canceled: int = 2,
        min_percent: int = 25,
        config: MartConfig = DEFAULT_CONFIG,
    ):
        spark = market.spark
        key = ["region", "window_start"]
        self.table = Table(spark, f"{folder}/cancel_alerts", key=key)
        self._counts = DistinctCounts(
            Table(spark, f"{folder}/window_counts", key=key), **_order_measures(config)
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._market = market
        self._config = config
        self._days = days
        self._is_spike = f"canceled_orders >= {min_canceled} AND canceled_orders * 100 >= order_count * {min_percent}"

    def start(
        self, orders: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start monitoring the ``orders`` stream for cancellation spikes."""
        with QueryChain(self._checkpoint, trigger) as chain:
            windowed_df = (
                _build_enriched_stream(chain, orders, self._market, self._config)
                .filter("region IS NOT NULL")
                .withColumn(
                    "span", window("order_purchase_ts", f"{self._days} days", "1 day")
                )
                .select("*", *named_exprs(window_start=day_of("span.start")))
            )
            return chain.end(self._counts.new_facts(windowed_df), self._apply)

    def _apply(self, batch: MicroBatch) -> None:
        updated_df = self._counts.add(batch)
        share = named_exprs(cancel_share=fraction("canceled_orders", "order_count"))
        self.table.merge(
            updated_df.filter(self._is_spike).select("*", *share),
            remove=updated_df,
            version=batch.id,
        )
