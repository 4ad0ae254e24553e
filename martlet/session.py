"""SparkSession builder with default settings tuned for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job or micro-batch generates more classes than the default cache size of 100, evicting them before reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark generates explain output for every plan and every AQE update, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "martlet", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster resources are set by ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )
