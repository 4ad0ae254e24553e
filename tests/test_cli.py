"""Tests for the command-line interface and configuration file."""

import json
import re
from pathlib import Path

import pytest

from martlet import MartConfig, cli
from martlet.mart.catalog import publish_mart
from martlet.plans.catalog import JOBS
from martlet.sources.marketplace import ID_TYPE_SETTING, get_catalog_table_names
from martlet.sources.schemas import MART_SOURCES
from martlet.sources.table import Table
from tests.example import EXAMPLE_TABLES, make_example_market
from tests.support import settings, write_tables


def test_job_runs_with_options_and_saves_its_result(
    spark, messy_source, tmp_path, capsys
):
    config_path = tmp_path / "config.json"
    config_path.write_text(json.dumps({"segments": [[1, "once"], [2, "again"]]}))
    save_path = str(tmp_path / "saved")
    options = [
        "--first-year",
        "2023",
        "--config",
        str(config_path),
        "--save",
        save_path,
    ]
    cli.main(["segment_migration", "--source", messy_source, *options])
    migrations = Table(spark, save_path).read().collect()
    assert {row.from_year for row in migrations} == {2023}
    assert {row.to_segment for row in migrations} == {"none", "once", "again"}
    assert "from_share" in capsys.readouterr().out


def test_supports_sources_with_string_ids(spark, tmp_path, output, capsys):
    source = write_tables(tmp_path / "source", "string", **EXAMPLE_TABLES)
    with settings(spark, {ID_TYPE_SETTING: "bigint"}):
        cli.main(
            [
                "top_customers",
                "--source",
                source,
                "--output",
                output,
                "--conf",
                f"{ID_TYPE_SETTING}=string",
            ]
        )
    assert re.search(r"u1 *\|MSK *\|3 *\|100.00", capsys.readouterr().out)


def test_mart_reads_and_writes_catalog_tables(spark, tmp_path, output):
    market = make_example_market(spark)
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/shop'")
    for role in MART_SOURCES:
        market.table(role).write.saveAsTable(get_catalog_table_names("shop")[role])
    cli.main(
        [
            "materialize_features",
            "--source",
            "catalog:shop",
            "--output",
            output,
            "--catalog-name",
            "shop.mart",
        ]
    )
    assert spark.table("shop.mart").count() == 6
    single_region_mart = publish_mart(
        spark,
        get_catalog_table_names("shop"),
        "shop.mart",
        config=MartConfig(region_count=1),
    )
    assert (
        single_region_mart.count() == spark.sql("SELECT * FROM shop.mart").count() == 2
    )


def test_help_and_documentation_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert all(name in help_text and f"`{name}`" in docs_text for name in JOBS)


def test_job_that_writes_tables_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["materialize_features", "--source", "anywhere"])
    assert "--output" in capsys.readouterr().err


@pytest.mark.parametrize(
    "fields",
    [
        {"segments": ((2, "b"), (1, "a"))},
        {"month_names": ("May",)},
        {"region_count": 0},
    ],
)
def test_rejects_invalid_config(fields):
    with pytest.raises(ValueError):
        MartConfig(**fields)
