"""Incrementally refresh the stored mart as orders change.

The mart records the version of the orders table it was built from. A refresh reads the changes since
that version and commits the mart once, at the end, so it is safe to retry after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.decimals import cast_money
from martlet.functions.expressions import named_exprs
from martlet.loading.updates import OrderStore, get_latest_updates
from martlet.mart.features import (
    FEATURE_COLUMNS,
    MART_KEY,
    compute_customer_totals,
    derive_features,
)
from martlet.mart.orders import (
    repartition_by_order,
    build_order_details,
    order_facts,
    get_weighted_orders,
)
from martlet.mart.regions import REGION_COUNTS, region_counts, region_shift
from martlet.mart.store import StoredMart
from martlet.operators.joins import (
    semi_join,
    anti_join,
    prefilter_by_keys,
    union_by_name,
)
from martlet.sources.marketplace import Marketplace
from martlet.sources.schemas import ORDER_COLUMNS
from martlet.sources.scratch import stage, transient
from martlet.sources.table import Table

_DETAIL_TABLES = ("items", "payments", "reviews")


class OrderChange:
    """The customers and regions affected by replacing orders' ``old_rows`` with the materialized ``new_rows``.

    ``customers`` holds the customers linked to a changed order before or after the change, and ``shift`` describes
    the change in the top regions. Tables are prefiltered to the affected rows before any shuffle.
    """

    def __init__(
        self,
        market: Marketplace,
        old_rows: DataFrame,
        new_rows: DataFrame,
        old_counts: DataFrame,
        config: MartConfig,
    ):
        self._market = market
        order_states = stage(old_rows), new_rows
        filtered_market = market.revised(
            users=stage(
                prefilter_by_keys(
                    market.users, union_by_name(order_states), ["buyer_id"]
                )
            )
        )
        old_orders, new_orders = (
            get_weighted_orders(filtered_market.revised(orders=df), config, keeping=())
            for df in order_states
        )
        changed_orders = stage(
            old_orders.selectExpr("*", "false AS is_new").union(
                new_orders.selectExpr("*", "true")
            )
        )
        self.counts = stage(
            region_counts(
                changed_orders.filter("is_new"),
                changed_orders.filter("NOT is_new"),
                old_counts,
            )
        )
        self.shift = region_shift(old_counts, self.counts, config)
        self.customers = (
            changed_orders.filter(self.shift.staying).select(*MART_KEY).distinct()
        )

    def accounts(self, region_filter: str) -> DataFrame:
        """Return the affected customers' accounts, plus all accounts matching the ``region_filter`` predicate."""
        affected_accounts = semi_join(
            prefilter_by_keys(self._market.users, self.customers, MART_KEY),
            self.customers,
            MART_KEY,
        )
        return stage(affected_accounts.union(self._market.users.filter(region_filter)))

    def part(self, accounts: DataFrame, orders: DataFrame) -> Marketplace:
        """Restrict the marketplace to ``accounts`` and the materialized ``orders``.

        Detail tables are only prefiltered by order id, so they may still contain rows of other orders.
        """
        details = {
            role: prefilter_by_keys(self._market.table(role), orders, ["order_id"])
            for role in _DETAIL_TABLES
        }
        return self._market.revised(users=accounts, orders=orders, **details)


class MartRefresher:
    """Keeps the mart in ``folder`` in sync with the stored ``orders``.

    Accounts, items, payments and reviews are read from ``market``. Changes to those tables are picked up
    only for customers that a refresh already recomputes.
    """

    def __init__(
        self,
        market: Marketplace,
        orders: OrderStore,
        folder: str,
        config: MartConfig = DEFAULT_CONFIG,
    ):
        self.mart = StoredMart(market.spark, folder, config)
        self._counts = Table(market.spark, f"{folder}/{REGION_COUNTS}")
        self._market = market
        self._orders = orders
        self._config = config

    def refresh(self) -> None:
        """Refresh the mart to the current version of the orders table.

        Only rows affected by the ``OrderChange`` since the last refresh are recomputed. The mart is fully
        rebuilt if it is missing, was not built from the order store, or was built with different rules.
        """
        origin = self.mart.table.origin() or {}
        version = self._orders.table.version()
        # Hot keys may be staged, so recompute them inside the transient block too.
        market = self._market.replacing()
        with transient(market.spark):
            if "orders" not in origin or self.mart.changed_rules():
                self._build(market.revised(orders=self._orders.read(version)), version)
            elif origin["orders"] < version:
                self._update(market, origin, version)

    def _build(self, market: Marketplace, version: int) -> None:
        self._counts.replace(
            region_counts(get_weighted_orders(market, self._config, keeping=()))
        )
        top_region_accounts = market.users.filter(
            region_shift(None, self._counts.read(), self._config).entering
        )
        features = _compute_features(
            market.revised(users=top_region_accounts), self._config
        )
        self.mart.write(
            features, replace=True, orders=version, region_counts=self._counts.version()
        )

    def _update(self, market: Marketplace, origin: dict, version: int) -> None:
        old_counts = self._counts.read(origin["region_counts"])
        change = OrderChange(
            market,
            *self._orders.changes_after(origin["orders"]),
            old_counts,
            self._config,
        )
        self._counts.replace(change.counts)
        accounts = change.accounts(change.shift.entering)
        market_subset = change.part(
            accounts,
            stage(
                prefilter_by_keys(self._orders.read(version), accounts, ["buyer_id"])
            ),
        )

        stale_keys = change.customers
        if change.shift.any_moved:
            stale_keys = stale_keys.union(
                self.mart.read().filter(change.shift.leaving).select(*MART_KEY)
            )
        self.mart.merge(
            _compute_features(market_subset, self._config),
            stale_keys,
            orders=version,
            region_counts=self._counts.version(),
        )


def compute_changes_from_updates(
    market: Marketplace, updates: DataFrame, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the ``mart_changes`` that ``updates`` would cause, computing only the affected customers' rows."""
    latest_updates = stage(get_latest_updates(updates))
    orders = market.orders.select(*ORDER_COLUMNS)
    updated_ids = latest_updates.select("order_id")
    new_rows = latest_updates.filter("NOT is_deleted").select(*ORDER_COLUMNS)
    old_rows = semi_join(
        prefilter_by_keys(orders, updated_ids, ["order_id"]), updated_ids, ["order_id"]
    )
    old_counts = stage(region_counts(get_weighted_orders(market, config, keeping=())))
    change = OrderChange(market, old_rows, new_rows, old_counts, config)

    accounts = change.accounts(f"{change.shift.entering} OR {change.shift.leaving}")
    old_orders = stage(prefilter_by_keys(orders, accounts, ["buyer_id"]))
    new_orders = anti_join(old_orders, updated_ids, ["order_id"]).unionByName(new_rows)
    market_subset = change.part(accounts, old_orders.unionByName(new_rows))
    old_market = market_subset.revised(
        users=accounts.filter(f"NOT {change.shift.entering}"), orders=old_orders
    )
    new_market = market_subset.revised(
        users=accounts.filter(f"NOT {change.shift.leaving}"), orders=new_orders
    )
    return mart_changes(
        _compute_features(old_market, config), _compute_features(new_market, config)
    )


def mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed between two marts, so consumers know what to reload."""
    old_rows, new_rows = (
        mart.selectExpr(
            f"struct({', '.join(MART_KEY)}) AS customer",
            f"struct({', '.join(FEATURE_COLUMNS)}) AS {alias}",
        )
        for alias, mart in (("was", old), ("now", new))
    )
    column_diff_exprs = ", ".join(
        f"if(was.{column} <=> now.{column}, NULL, '{column}')"
        for column in FEATURE_COLUMNS
    )
    return (
        old_rows.join(new_rows, "customer", "full")
        .filter("NOT (was <=> now)")
        .select(
            "customer.*",
            *named_exprs(
                change_type="CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END",
                changed_columns=f"if(was IS NULL OR now IS NULL, NULL, concat_ws(',', {column_diff_exprs}))",
                orders_delta="coalesce(now.total_orders, 0) - coalesce(was.total_orders, 0)",
                cost_delta=cast_money(
                    "coalesce(now.total_order_costs, 0) - coalesce(was.total_order_costs, 0)"
                ),
            ),
        )
    )


def _compute_features(market: Marketplace, config: MartConfig) -> DataFrame:
    """Compute mart rows for all accounts in ``market``, without filtering to the top regions."""
    orders = repartition_by_order(get_weighted_orders(market, config), market)
    facts = order_facts(orders, build_order_details(market, config), market.hot.orders)
    return derive_features(compute_customer_totals(facts, config))
