"""Repair the data quality issues that audits detect, so the mart can be built from consistent tables.

Labels are normalized to their canonical spelling, and customers who share accounts are merged. Accounts are then
deduplicated by buyer id and orders by order id. Every changed or dropped row is logged, and the repair is
idempotent.

Rows that have a unique id and need no changes are written directly to the repaired table. Only the remaining
rows are shuffled, deduplicated and compared with their original values for the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.expressions import literal, named_exprs
from martlet.mart.orders import payment_flags
from martlet.operators.joins import (
    join_lookups,
    join_stored_lookup,
    split_by_keys,
    union_by_name,
)
from martlet.quality.keys import find_customer_roots
from martlet.quality.values import LABEL_COLUMNS, label_variants
from martlet.sources.marketplace import STORED_PREFIX, Marketplace, get_stored_table
from martlet.sources.schemas import ORDER_COLUMNS, SCHEMAS
from martlet.sources.scratch import stage, transient
from martlet.sources.table import Table

REPAIR_LOG = "repair_log"

# Deduplication keeps the row with the highest sort key. The original spelling only affects which row is logged as dropped.
_ORDER_PRECEDENCE = (
    "loaded_ts, order_purchase_ts, buyer_id, order_status, old.order_status AS spelling"
)

# Conditions under which a row with a unique id needs no repair.
_IS_CLEAN_ACCOUNT = "buyer_id IS NOT NULL AND user_id <=> old.user_id AND nullif(region, '') <=> old.region"
_IS_CLEAN_ORDER = "order_id IS NOT NULL AND order_status <=> old.order_status"


def repair(market: Marketplace, folder: str) -> Marketplace:
    """Write repaired accounts, orders and payments to ``folder``; return ``market`` with those tables replaced.

    Also writes ``repair_log`` with columns ``table_name, key_value, reason, old_row, source_rows``. Each entry has
    a row's original values as JSON and the number of source rows it covers.
    """
    spark = market.spark
    market.table("orders", needing="loaded_ts")
    with transient(spark):
        variants = stage(label_variants(market))
        users, orders, payments = (
            _normalize_labels(market, role, variants)
            for role in ("users", "orders", "payments")
        )
        duplicate_buyer_ids = _find_duplicate_keys(market.users, "buyer_id")
        duplicate_order_ids = _find_duplicate_keys(market.orders, "order_id")
        # Only accounts with more than one row can link customers.
        _, duplicate_accounts = split_by_keys(
            market.users, duplicate_buyer_ids, "buyer_id"
        )
        users = join_stored_lookup(
            users, find_customer_roots(stage(duplicate_accounts)), "user_id"
        )
        users = users.selectExpr(
            "buyer_id", "coalesce(root, user_id) AS user_id", "region", "old"
        )

        clean_users, users = split_by_keys(
            users, duplicate_buyer_ids, "buyer_id", also=_IS_CLEAN_ACCOUNT
        )
        clean_orders, orders = split_by_keys(
            orders, duplicate_order_ids, "order_id", also=_IS_CLEAN_ORDER
        )
        users, orders = _deduplicate_with_counts(users), _deduplicate_with_counts(
            orders
        )
        resolved_accounts = stage(_resolve_accounts(users))
        latest_orders = stage(_get_latest_orders(orders, market.orders.columns))

        get_stored_table(spark, folder, "users").replace(
            clean_users.drop("old").unionByName(resolved_accounts.select("kept.*"))
        )
        get_stored_table(spark, folder, "orders").replace(
            clean_orders.drop("old").unionByName(latest_orders.select("kept.*"))
        )
        get_stored_table(spark, folder, "payments").replace(payments.drop("old"))
        changed_payments = _deduplicate_with_counts(
            payments.filter("payment_type != old.payment_type")
        )
        log_entries = [
            _build_log_entries(
                "users",
                "buyer_id",
                _assign_repair_reasons(users, resolved_accounts, "buyer_id"),
            ),
            _build_log_entries(
                "orders",
                "order_id",
                _assign_repair_reasons(orders, latest_orders, "order_id"),
            ),
            _build_log_entries(
                "payments",
                "order_id",
                changed_payments.select("*", *named_exprs(reason="'respelled'")),
            ),
        ]
        get_repair_log(spark, folder).replace(union_by_name(log_entries))
    repaired = Marketplace.at(spark, STORED_PREFIX + folder)
    return market.replacing(**{role: repaired.table(role) for role in LABEL_COLUMNS})


def get_repair_log(spark: SparkSession, folder: str) -> Table:
    """Return the repair log table in ``folder``."""
    return Table(spark, f"{folder}/{REPAIR_LOG}")


def enrich_repaired_orders(
    repaired: Marketplace, log: DataFrame, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Enrich each repaired order with its account, payment flags and source row count.

    The count includes the retained row and the rows that the repair ``log`` records as dropped.
    """
    orders_with_accounts = join_lookups(
        repaired.orders, repaired.users, on="buyer_id", hot=repaired.hot.buyers
    )
    dropped = log.filter(
        f"table_name = {literal(SCHEMAS['orders'].name)} AND reason IN ('superseded', 'copy')"
    )
    dropped_counts = dropped.groupBy(*named_exprs(order_id="key_value")).agg(
        *named_exprs(dropped_rows="sum(source_rows)")
    )
    enriched = join_lookups(
        orders_with_accounts,
        dropped_counts,
        payment_flags(repaired.payments, config),
        on="order_id",
    )
    enriched = enriched.select(
        "*", *named_exprs(source_rows="1 + coalesce(dropped_rows, 0)")
    )
    return enriched.select(
        *ORDER_COLUMNS,
        "user_id",
        "region",
        "source_rows",
        "used_money_transfer",
        "used_promocode",
    )


def _normalize_labels(market: Marketplace, role: str, variants: DataFrame) -> DataFrame:
    """Map labels in the ``role`` table to their canonical spelling, keeping each original row in ``old``."""
    df = market.table(role)
    label_column = LABEL_COLUMNS[role]
    spelling_lookup = variants.filter(
        f"column_name = {literal(label_column)}"
    ).selectExpr(f"spelling AS {label_column}", "usual_spelling")
    column_exprs = {column: column for column in df.columns} | {
        label_column: f"coalesce(usual_spelling, {label_column})"
    }
    return join_stored_lookup(df, spelling_lookup, label_column).select(
        *named_exprs(**column_exprs, old=f"struct({', '.join(df.columns)})")
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null ``key`` values that occur more than once."""
    return stage(
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .count()
        .filter("count > 1")
        .select(key)
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return stage(df.groupBy(*df.columns).agg(*named_exprs(source_rows="count(*)")))


def _resolve_accounts(users: DataFrame) -> DataFrame:
    """Return the surviving account for each buyer, with the original values of its source row."""
    buyer_regions = users.filter("buyer_id IS NOT NULL").groupBy(
        "buyer_id", *named_exprs(place="nullif(region, '')")
    )
    buyer_regions = buyer_regions.agg(
        *named_exprs(
            user_id="max(user_id)",
            votes="sum(source_rows)",
            origin="min(struct(old.user_id IS NULL, old.user_id, NOT (region <=> old.region), old)).old",
        )
    )
    most_frequent_expr = "min(struct(place IS NULL, -votes, place, origin))"
    account_expr = f"struct(buyer_id, max(user_id) AS user_id, {most_frequent_expr}.place AS region)"
    return buyer_regions.groupBy("buyer_id").agg(
        *named_exprs(kept=account_expr, origin=f"{most_frequent_expr}.origin")
    )


def _get_latest_orders(orders: DataFrame, columns: list[str]) -> DataFrame:
    """Return the latest row for each order id, with its original values."""
    latest_expr = (
        f"max(struct({_ORDER_PRECEDENCE}, struct({', '.join(columns)}) AS kept, old))"
    )
    agg_exprs = named_exprs(kept=f"{latest_expr}.kept", origin=f"{latest_expr}.old")
    return orders.filter("order_id IS NOT NULL").groupBy("order_id").agg(*agg_exprs)


def _assign_repair_reasons(
    df: DataFrame, surviving_rows: DataFrame, key: str
) -> DataFrame:
    """Assign a reason to each changed or dropped source row. Exact duplicates beyond the first are marked ``copy``."""
    merged_clause = (
        "WHEN NOT (old.user_id <=> kept.user_id) THEN 'merged_customer'"
        if "user_id" in df.columns
        else ""
    )
    reason_expr = f"""CASE WHEN {key} IS NULL THEN 'missing_id' WHEN NOT (old <=> origin) THEN 'superseded' {merged_clause}
        WHEN NOT (old <=> kept) THEN 'respelled' END"""
    stack_expr = (
        f"stack(2, {reason_expr}, 1L, 'copy', source_rows - 1) AS (reason, source_rows)"
    )
    classified_rows = join_stored_lookup(df, surviving_rows, key).selectExpr(
        key, "old", stack_expr
    )
    return classified_rows.filter("reason IS NOT NULL AND source_rows > 0")


def _build_log_entries(role: str, key: str, classified_rows: DataFrame) -> DataFrame:
    old_row_expr = "to_json(old, map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
    entry_exprs = named_exprs(
        table_name=literal(SCHEMAS[role].name),
        key_value=key,
        reason="reason",
        old_row=old_row_expr,
    )
    return classified_rows.select(*entry_exprs, "source_rows")
