"""Build point-in-time snapshots of the mart, so that models can be trained without data leakage.

All dates in a batch share one scan of the sources and one set of joins. Each order is joined to a
compact summary of its state as of every date, and only then exploded to one row per snapshot date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import day_start, add_months
from martlet.functions.expressions import sql_literals, named_exprs
from martlet.functions.rules import payment_flag_conditions, rescaled_score
from martlet.mart.features import MART_KEY, compute_customer_totals, derive_features
from martlet.mart.orders import (
    REGION_SORT_ORDER,
    repartition_by_order,
    order_costs,
    order_facts,
    get_weighted_orders,
)
from martlet.operators.joins import union_by_name
from martlet.operators.routing import get_grouping_columns, with_shuffle_reuse
from martlet.sources.commits import Commit, CommitLog
from martlet.sources.marketplace import Marketplace

SNAPSHOT_KEY = ("snapshot_date", *MART_KEY)

_SNAPSHOT_TS = "CAST(snapshot_date AS timestamp_ntz)"


def quarter_starts(start_date: date, end_date: date) -> list[date]:
    """Return dates at three-month intervals from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the last snapshot date, {end_date}, is before the first, {start_date}"
        )
    dates = []
    while (day := add_months(start_date, 3 * len(dates))) <= end_date:
        dates.append(day)
    return dates


def build_feature_snapshots(
    market: Marketplace, dates: Sequence[date], config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build one mart snapshot per date from the orders, payments and reviews timestamped before that date.

    Rows with a null timestamp are excluded, order statuses use their current values, and the top
    regions are ranked separately for each date.
    """
    return build_snapshots_from_orders(
        get_orders_before(market, max(dates), config, len(dates)), market, dates, config
    )


def get_orders_before(
    market: Marketplace,
    cutoff: date,
    config: MartConfig = DEFAULT_CONFIG,
    date_count: int = 1,
) -> DataFrame:
    """Return weighted orders purchased before ``cutoff``, joined and shuffled once for all branches of a query plan.

    Partitions are sized for joining each order once and aggregating it for each of ``date_count`` dates.
    """
    orders = get_weighted_orders(
        market, config, where=f"order_purchase_ts < {day_start(cutoff)}"
    )
    return with_shuffle_reuse(
        repartition_by_order(orders, market, weight=(1 + date_count) / 2)
    )


def build_snapshots_from_orders(
    orders: DataFrame, market: Marketplace, dates: Sequence[date], config: MartConfig
) -> DataFrame:
    """Build feature snapshots from ``get_orders_before`` output, whose cutoff must be ``max(dates)`` or later."""
    dates, flag_conditions = sorted(set(dates)), payment_flag_conditions(config)
    payments = market.table("payments", needing="payment_ts")
    reviews = market.table("reviews", needing="review_ts")
    flag_start_times = payments.groupBy("order_id").agg(
        *named_exprs(
            **{
                f"{flag}_since": f"min(payment_ts) FILTER (WHERE {condition})"
                for flag, condition in flag_conditions.items()
            }
        )
    )
    mean_score_exprs = (
        f"avg({rescaled_score(reviews, config)}) FILTER (WHERE review_ts < {day_start(day)})"
        for day in dates
    )
    ratings = reviews.groupBy("order_id").agg(
        *named_exprs(score_by_date=f"array({', '.join(mean_score_exprs)})")
    )

    enriched_orders = order_facts(
        orders,
        [ratings, order_costs(market.items), flag_start_times],
        market.hot.orders,
    )
    # Safe to broadcast: at most ``region_count`` rows per date.
    top_regions = broadcast(_top_regions_by_date(orders, dates, config.region_count))
    flag_exprs = {
        flag: f"if({flag}_since < {_SNAPSHOT_TS}, 1, 0)" for flag in flag_conditions
    }
    facts = (
        _explode_by_snapshot_date(enriched_orders, dates)
        .join(top_regions, ["snapshot_date", "region"], "left_semi")
        .select(
            "*", *named_exprs(review_score="score_by_date[date_index]", **flag_exprs)
        )
    )
    return derive_features(
        compute_customer_totals(facts, config, SNAPSHOT_KEY), SNAPSHOT_KEY
    )


def _explode_by_snapshot_date(orders: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Explode each order row into one row per snapshot date after its purchase timestamp."""
    exploded = orders.selectExpr(
        "*", f"posexplode(array({sql_literals(dates)})) AS (date_index, snapshot_date)"
    )
    return exploded.filter(f"order_purchase_ts < {_SNAPSHOT_TS}")


def _top_regions_by_date(
    orders: DataFrame, dates: Sequence[date], limit: int
) -> DataFrame:
    grouped_orders = orders.groupBy("region", *get_grouping_columns(orders, "order_id"))
    first_seen = grouped_orders.agg(
        *named_exprs(order_purchase_ts="min(order_purchase_ts)")
    )
    return (
        _explode_by_snapshot_date(first_seen, dates)
        .groupBy("snapshot_date", "region")
        .agg(*named_exprs(order_count="count(order_id)"))
        .select(
            "*",
            *named_exprs(
                rank=f"row_number() OVER (PARTITION BY snapshot_date ORDER BY {REGION_SORT_ORDER})"
            ),
        )
        .filter(f"rank <= {limit}")
        .select("snapshot_date", "region")
    )


class SnapshotStore:
    """Snapshots stored under ``path``, partitioned by date. Reads use the latest commit for each date."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = CommitLog(spark, path)

    def finished_dates(self) -> set[date]:
        """Return the committed dates, including those whose snapshot is empty."""
        return set(self._commit_by_date())

    def write(self, snapshots: DataFrame, dates: Sequence[date]) -> None:
        """Write or overwrite the snapshots for ``dates``, leaving other dates unchanged."""
        metadata = {
            "dates": [day.isoformat() for day in dates],
            "schema": snapshots.schema.jsonValue(),
        }
        self._log.add(
            snapshots.write.partitionBy("snapshot_date").parquet, note=metadata
        )

    def read(self, dates: Sequence[date]) -> DataFrame:
        """Read the snapshots for ``dates``, scanning only their partitions."""
        commit_by_date = self._commit_by_date()
        dates_by_commit: dict[Commit, list[date]] = {}
        for day in dates:
            if day not in commit_by_date:
                raise FileNotFoundError(f"{self._log.path} holds no snapshot of {day}")
            dates_by_commit.setdefault(commit_by_date[day], []).append(day)
        return union_by_name(
            self._read_commit(commit, commit_dates)
            for commit, commit_dates in dates_by_commit.items()
        )

    def _read_commit(self, commit: Commit, dates: list[date]) -> DataFrame:
        schema = StructType.fromJson(self._log.note(commit)["schema"])
        df = self._spark.read.schema(schema).parquet(commit.folder)
        return df.filter(f"snapshot_date IN ({sql_literals(dates)})").selectExpr(
            *schema.names
        )

    def _commit_by_date(self) -> dict[date, Commit]:
        commits = reversed(list(self._log.newest_first()))
        return {
            date.fromisoformat(day): commit
            for commit in commits
            for day in self._log.note(commit)["dates"]
        }


def backfill(
    market: Marketplace,
    store: SnapshotStore,
    dates: Sequence[date],
    config: MartConfig = DEFAULT_CONFIG,
    replace: bool = False,
    dates_per_pass: int = 5,
) -> list[date]:
    """Backfill the missing snapshots for ``dates`` (all of them if ``replace`` is set) and return the dates built.

    Each batch is committed separately. A larger ``dates_per_pass`` means fewer scans of the sources, but
    more work to redo after an interruption.
    """
    pending_dates = sorted(
        set(dates) if replace else set(dates) - store.finished_dates()
    )
    for start in range(0, len(pending_dates), dates_per_pass):
        batch = pending_dates[start : start + dates_per_pass]
        store.write(build_feature_snapshots(market, batch, config), batch)
    return pending_dates
