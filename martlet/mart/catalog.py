"""Build the mart from catalog tables and publish it as a view for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.mart.features import customer_features
from martlet.mart.store import materialize_features
from martlet.sources.marketplace import Marketplace


def publish_mart(
    spark: SparkSession,
    sources: dict[str, str],
    target: str,
    folder: str | None = None,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build the mart from ``sources``, a mapping of role to table name, and publish it as ``target``.

    ``target`` is a view that switches to a new version only once it is fully written, so an interrupted run leaves
    the previous one readable. Versions are stored in ``folder``, by default under the target namespace's location.
    """
    market = Marketplace.from_catalog(spark, sources).validate()
    namespace, _, view_name = target.rpartition(".")
    folder = (
        folder
        or f"{spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase()).locationUri}/{view_name}"
    )
    materialize_features(
        customer_features(market, config),
        folder,
        replace=True,
        name=target,
        config=config,
    )
    return spark.table(target)
