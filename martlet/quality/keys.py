"""Checks for duplicate, orphaned and shared ids, and their impact on the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.decimals import cast_money
from martlet.functions.expressions import literal, named_exprs
from martlet.functions.rules import ITEM_COST, is_delivered
from martlet.mart.features import MART_KEY
from martlet.mart.orders import get_mart_orders, order_costs, order_facts
from martlet.operators.components import connected_components
from martlet.operators.joins import salted_join, union_by_name
from martlet.operators.skew import find_hot_keys
from martlet.sources.marketplace import Marketplace
from martlet.sources.schemas import ORDER_COLUMNS, SCHEMAS
from martlet.sources.scratch import stage


def repeated_keys(market: Marketplace) -> DataFrame:
    """Return duplicate buyer and order ids. ``versions`` is 1 for exact duplicates and higher for conflicting records."""
    duplicate_buyers = _find_duplicate_keys(
        market, "users", "buyer_id", "user_id", "region"
    )
    return duplicate_buyers.union(
        _find_duplicate_keys(market, "orders", *ORDER_COLUMNS)
    )


def _find_duplicate_keys(
    market: Marketplace, role: str, key: str, *value_cols: str
) -> DataFrame:
    versions = (
        market.table(role)
        .filter(f"{key} IS NOT NULL")
        .groupBy(key, *value_cols)
        .agg(*named_exprs(copies="count(*)"))
    )
    return (
        versions.groupBy(
            *named_exprs(table_name=literal(SCHEMAS[role].name), key_value=key)
        )
        .agg(*named_exprs(row_count="sum(copies)", versions="count(*)"))
        .filter("row_count > 1")
    )


def orphan_order_rows(market: Marketplace) -> DataFrame:
    """Return order ids that have items, payments or reviews but no order row. Null ids are grouped into one row."""
    order_refs = union_by_name(
        [
            market.orders.filter("order_id IS NOT NULL").selectExpr(
                "order_id", "true AS is_order"
            ),
            market.items.selectExpr(
                "order_id", "true AS is_item", f"{ITEM_COST} AS cost"
            ),
            market.payments.selectExpr("order_id", "true AS is_payment"),
            market.reviews.selectExpr("order_id", "true AS is_review"),
        ]
    )
    agg_exprs = named_exprs(
        order_rows="count(is_order)",
        item_rows="count(is_item)",
        payment_rows="count(is_payment)",
        review_rows="count(is_review)",
        lost_cost=cast_money("sum(cost)"),
    )
    return (
        order_refs.groupBy("order_id")
        .agg(*agg_exprs)
        .filter("order_rows = 0")
        .drop("order_rows")
    )


def duplicate_cost_inflation(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the mart rows whose spend would change if identical order and account rows were deduplicated."""
    orders = get_mart_orders(market, config, fold_orders=True)
    facts = order_facts(
        orders.filter(is_delivered(config)),
        [order_costs(market.items)],
        market.hot.orders,
    )
    cost_exprs = named_exprs(
        reported_cost=cast_money("sum(order_total_cost * copies)"),
        deduplicated_cost=cast_money("sum(order_total_cost)"),
    )
    mismatches = (
        facts.groupBy(*MART_KEY)
        .agg(*cost_exprs)
        .filter("reported_cost != deduplicated_cost")
    )
    return mismatches.select(
        "*", *named_exprs(excess_cost=cast_money("reported_cost - deduplicated_cost"))
    )


def find_customer_roots(users: DataFrame) -> DataFrame:
    """Return ``user_id, root`` for each customer transitively linked to a smaller id by shared buyer accounts.

    An account's customers are linked to its smallest customer id rather than pairwise, so an account
    shared by n customers produces n - 1 edges.
    """
    account_links, owners = _get_account_links_and_owners(users)
    edges = salted_join(
        account_links,
        owners.filter("is_shared"),
        "buyer_id",
        hot_left=find_hot_keys(users, "buyer_id"),
    )
    return connected_components(edges.select("user_id", "owner")).toDF(
        "user_id", "root"
    )


def linked_customer_groups(users: DataFrame) -> DataFrame:
    """Assign each customer to a group linked by shared buyer accounts. Accounts count once, under their smallest user id."""
    (account_links, owners), roots = _get_account_links_and_owners(
        users
    ), find_customer_roots(users)
    user_refs = union_by_name(
        [
            account_links.select("user_id"),
            owners.selectExpr("owner AS user_id", "buyer_id"),
            roots,
        ]
    )
    members = stage(
        user_refs.groupBy("user_id").agg(
            *named_exprs(
                group_id="coalesce(min(root), user_id)", accounts="count(buyer_id)"
            )
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        *named_exprs(group_users="count(*)", group_buyers="sum(accounts)")
    )
    joined = salted_join(
        members, group_sizes, "group_id", hot_left=find_hot_keys(members, "group_id")
    )
    return joined.select("user_id", "group_id", "group_users", "group_buyers")


def _get_account_links_and_owners(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    account_links = users.filter("user_id IS NOT NULL").select("buyer_id", "user_id")
    by_account = account_links.filter("buyer_id IS NOT NULL").groupBy("buyer_id")
    return account_links, by_account.agg(
        *named_exprs(owner="min(user_id)", is_shared="min(user_id) < max(user_id)")
    )
