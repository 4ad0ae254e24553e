"""Enforce a retention period by purging inactive customers from the marketplace tables and the mart.

Rows shared with a retained customer are kept: an order is purged only if every account that references its buyer
is purged, and an item, payment or review only if every row of its order is purged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import day_start
from martlet.functions.expressions import literal, named_exprs
from martlet.mart.features import customer_features
from martlet.mart.store import MART_NAME, StoredMart
from martlet.operators.joins import join_stored_lookup, salted_join, union_by_name
from martlet.sources.marketplace import Marketplace, get_stored_table
from martlet.sources.schemas import SCHEMAS
from martlet.sources.scratch import stage, transient
from martlet.sources.table import Table

PURGE_REPORT = "purge_report"

_PURGE_KEYS = {
    "users": "user_id",
    "orders": "buyer_id",
    "items": "order_id",
    "payments": "order_id",
    "reviews": "order_id",
}


class PurgeError(RuntimeError):
    """Raised when the output of a purge fails validation."""


def purge_inactive(
    market: Marketplace, folder: str, cutoff: date, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the sources and mart without customers whose orders all precede ``cutoff``, and return a purge report.

    Unpurged copies exist only in scratch space, which is deleted on exit, so no file or version in ``folder``
    ever contains a purged row. The mart's regions are not re-ranked. An interrupted purge resumes with the missing
    tables. The output supersedes the original tables, but their owner is responsible for deleting them.
    """
    spark = market.spark
    origin = {"purged_before": cutoff.isoformat()}
    mart = StoredMart(spark, folder, config)
    report = Table(spark, f"{folder}/{PURGE_REPORT}")
    targets = {role: get_stored_table(spark, folder, role) for role in _PURGE_KEYS}
    for table in (*targets.values(), mart.table, report):
        if table.exists() and not origin.items() <= (table.origin() or {}).items():
            raise PurgeError(
                f"{table.path} was not written by this purge and would keep erased rows; use a new folder"
            )

    if not report.exists():
        with transient(spark):
            keys_to_purge = _find_keys_to_purge(market.validate(), cutoff)
            table_reports = []
            for role, key in _PURGE_KEYS.items():
                retained_rows, purged_counts = _purge_rows(
                    market.table(role), keys_to_purge[key], key
                )
                if not targets[role].exists():
                    targets[role].replace(retained_rows, origin=origin)
                table_reports.append(
                    _reconcile_row_counts(
                        SCHEMAS[role].name,
                        market.table(role),
                        targets[role],
                        purged_counts,
                    )
                )

            features = stage(customer_features(market, config))
            retained_rows, purged_counts = _purge_rows(
                features, keys_to_purge["user_id"], "user_id"
            )
            if not mart.table.exists():
                mart.write(retained_rows, **origin)
            report.replace(
                union_by_name(
                    [
                        *table_reports,
                        _reconcile_row_counts(
                            MART_NAME, features, mart.table, purged_counts
                        ),
                    ]
                ),
                origin=origin,
            )
    return report.read()


def _find_keys_to_purge(market: Marketplace, cutoff: date) -> dict[str, DataFrame]:
    """Return the inactive user ids and the buyer and order ids to purge with them, keyed by column name."""
    expiry_exprs = named_exprs(
        erased=f"every(coalesce(order_purchase_ts < {day_start(cutoff)}, false))"
    )
    account_activity = salted_join(
        market.users,
        market.orders.groupBy("buyer_id").agg(*expiry_exprs),
        "buyer_id",
        market.hot.accounts,
    )
    purged_users = _find_fully_purged_keys(account_activity, "user_id")
    purged_buyers = _find_fully_purged_keys(
        join_stored_lookup(market.users, purged_users, "user_id"), "buyer_id"
    )
    flagged_orders = join_stored_lookup(
        market.orders.select("order_id", "buyer_id"), purged_buyers, "buyer_id"
    )
    return {
        "user_id": purged_users,
        "buyer_id": purged_buyers,
        "order_id": _find_fully_purged_keys(flagged_orders, "order_id"),
    }


def _find_fully_purged_keys(df: DataFrame, key: str) -> DataFrame:
    purge_flags = (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*named_exprs(erased="every(erased IS TRUE)"))
    )
    return stage(purge_flags.filter("erased"))


def _purge_rows(
    df: DataFrame, keys_to_purge: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the retained rows and the number of purged rows per key."""
    flagged_rows = join_stored_lookup(df, keys_to_purge, key)
    purged_counts = (
        flagged_rows.filter("erased")
        .groupBy(*named_exprs(key_value=key))
        .agg(*named_exprs(removed_rows="count(*)"))
    )
    return flagged_rows.filter("erased IS NULL").select(*df.columns), stage(
        purged_counts
    )


def _reconcile_row_counts(
    table_name: str, source: DataFrame, target: Table, purged_counts: DataFrame
) -> DataFrame:
    """Check that retained and purged row counts sum to the source count, and return the table's report rows."""
    signed_counts = [
        source.selectExpr("-1L AS removed_rows"),
        target.read().selectExpr("1L AS removed_rows"),
        purged_counts,
    ]
    if (
        count_diff := union_by_name(signed_counts)
        .selectExpr("sum(removed_rows)")
        .first()[0]
    ):
        raise PurgeError(
            f"{table_name}: the kept and removed rows are {count_diff:+} from the rows before"
        )
    return purged_counts.select(*named_exprs(table_name=literal(table_name)), "*")
