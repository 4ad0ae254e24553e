"""End-to-end pipeline: audit the sources, write the mart and publish the four standard reports.

Every output table is committed atomically. A rerun skips existing tables, so an interrupted
run resumes where it stopped. Reports are recomputed only if the mart or their settings
have changed, and a mart built with different rules is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.expressions import literal, named_exprs
from martlet.mart.store import ensure_mart
from martlet.operators.joins import union_by_name
from martlet.quality.assumptions import source_quality
from martlet.quality.mart_checks import require_unique_key
from martlet.reports import standard
from martlet.sources.marketplace import Marketplace
from martlet.sources.scratch import resolve_output_folder
from martlet.sources.table import Table


def mart_and_reports_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    year: int = 2023,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Audit the sources, write the mart and publish the four reports; return the reports in long format."""
    reports = run(
        Marketplace.at(spark, source),
        resolve_output_folder(spark, output),
        year,
        config,
    )
    return union_by_name(
        _unpivot_report(name, report) for name, report in reports.items()
    )


def run(
    market: Marketplace,
    output_folder: str,
    year: int = 2023,
    config: MartConfig = DEFAULT_CONFIG,
) -> dict[str, DataFrame]:
    """Write missing outputs to ``output_folder``, refresh stale reports and return the stored reports by name."""
    market.validate()
    audit_table = Table(market.spark, f"{output_folder}/source_quality")
    if not audit_table.exists():
        audit_table.replace(source_quality(market, config))
    mart_store = ensure_mart(market, output_folder, config)
    lineage = {"mart": mart_store.table.version(), "year": year, "config": repr(config)}
    mart = mart_store.read(lineage["mart"])
    reports = {
        "segment_summary": _with_row_position(
            standard.segment_summary(mart, config), standard.segment_sort_order(config)
        ),
        "top_customers": _with_row_position(
            standard.top_customers(mart), standard.top_customer_sort_order()
        ),
        "region_stats": _with_row_position(
            standard.region_stats(mart), standard.region_sort_order()
        ),
        "first_order_cohorts": _with_row_position(
            standard.first_order_cohorts(mart, year, config=config),
            standard.month_sort_order(config),
        ),
    }
    tables = {name: Table(market.spark, f"{output_folder}/{name}") for name in reports}
    if pending := [name for name, table in tables.items() if table.origin() != lineage]:
        require_unique_key(mart)
        for name in pending:
            tables[name].replace(reports[name], origin=lineage)
    return {name: table.read() for name, table in tables.items()}


def _with_row_position(report: DataFrame, sort_cols: list[Column]) -> DataFrame:
    """Add a ``row_position`` column to a small report, since row order is not preserved in storage."""
    return report.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("row_position"), "*"
    )


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    string_casts = {
        column: f"CAST({column} AS string)"
        for column in report.columns
        if column != "row_position"
    }
    labelled = report.select(
        *named_exprs(report=literal(name)), "row_position", *named_exprs(**string_casts)
    )
    return labelled.unpivot(
        ["report", "row_position"], list(string_casts), "column_name", "cell"
    )
