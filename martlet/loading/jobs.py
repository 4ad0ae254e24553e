"""Jobs that load, repair or purge ``source`` tables and write the results to an ``output`` folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.loading.exports import ExportLoader
from martlet.loading.quarantine import split_orders
from martlet.loading.repair import repair, get_repair_log, enrich_repaired_orders
from martlet.loading.retention import purge_inactive
from martlet.loading.updates import OrderStore
from martlet.sources.marketplace import Marketplace
from martlet.sources.scratch import resolve_output_folder


def quarantine_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split raw orders into a clean table and a quarantine table with a rejection reason for each row."""
    return split_orders(
        Marketplace.at(spark, source), resolve_output_folder(spark, output)
    )


def ingest_order_exports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load CSV export lines into a typed table and quarantine the malformed ones."""
    loader = ExportLoader(spark, resolve_output_folder(spark, output))
    loader.load(Marketplace.at(spark, source).table("export_lines"))
    return loader.outcomes()


def upsert_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the order change feed into the orders table, creating the table on the first run."""
    market = Marketplace.at(spark, source)
    order_store = OrderStore(spark, resolve_output_folder(spark, output))
    order_store.create_if_absent(market.orders)
    order_store.merge(market.table("updates"))
    return order_store.read()


def repair_sources(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Normalize labels, merge linked customers and resolve conflicting accounts and orders, logging every change."""
    market = Marketplace.at(spark, source)
    folder = resolve_output_folder(spark, output)
    repaired = repair(market, folder)
    return enrich_repaired_orders(
        repaired, get_repair_log(spark, folder).read(), config
    )


def purge_inactive_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: date = date(2023, 1, 1),
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the sources and the mart without customers inactive since ``cutoff``, and report what was removed."""
    return purge_inactive(
        Marketplace.at(spark, source),
        resolve_output_folder(spark, output),
        cutoff,
        config,
    )
