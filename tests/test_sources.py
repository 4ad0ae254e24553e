"""Tests for schema validation, versioned result tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from martlet import Marketplace
from martlet.mart.features import customer_features
from martlet.quality import jobs as quality
from martlet.sources.files import HadoopFileSystem
from martlet.sources.schemas import SchemaError
from martlet.sources.scratch import Scratch, get_shared_root, stage, transient
from martlet.sources.table import Table
from tests.messy import DELIVERED
from tests.support import SimulatedInterruption, to_text_rows, stopping


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, "key long, value string")


def content(table, version=None):
    return sorted(to_text_rows(table.read(version)))


def test_schema_error_reports_all_mismatches(spark):
    orders_df = spark.sql("SELECT 1L order_id, 'x' buyer_id, 'today' order_purchase_ts")
    with pytest.raises(SchemaError) as exc_info:
        Marketplace.from_frames(spark, orders=orders_df).validate()
    assert str(exc_info.value) == (
        "market_orders: column buyer_id is string, expected bigint; column order_status (string) is missing; "
        "column order_purchase_ts is string, expected timestamp_ntz"
    )


def test_widens_narrow_types_and_rejects_lossy_casts(spark):
    items_df = spark.sql("SELECT 'x' extra, 1 order_id, 1.5 price, 2.25 delivery_cost")
    items_df.createOrReplaceTempView("narrow_items")
    assert Marketplace.from_catalog(spark, {"items": "narrow_items"}).items.dtypes == [
        ("order_id", "bigint"),
        ("price", "decimal(18,2)"),
        ("delivery_cost", "decimal(18,2)"),
    ]
    for price in ("1D / 3", "1.0000005", "1e17BD", "double('NaN')"):
        with pytest.raises(SchemaError, match="order_items: column price has a value"):
            Marketplace.from_frames(
                spark,
                items=items_df.selectExpr(
                    "order_id", f"{price} price", "delivery_cost"
                ),
            ).items


def test_mart_accepts_string_ids_fractional_scores_high_scale_decimals_and_zoned_timestamps(
    spark,
):
    order_cols = f"'b' buyer_id, '{DELIVERED}' order_status, TIMESTAMP '2023-03-12 02:30:00.000001Z' order_purchase_ts"
    market = Marketplace.from_frames(
        spark,
        users=spark.sql("SELECT 'b' buyer_id, '007' user_id, 'A' region"),
        orders=spark.sql(f"SELECT explode(array('1', '01')) order_id, {order_cols}"),
        items=spark.sql(
            "SELECT '1' order_id, CAST(0.90625 AS decimal(30,5)) price, 0.1F delivery_cost"
        ),
        reviews=spark.sql(
            "SELECT '1' order_id, explode(array(45.0, 7.0)) review_score"
        ),
    )
    columns = (
        "user_id",
        "first_order_ts",
        "total_orders",
        "avg_order_rating",
        "total_order_costs",
        "avg_order_cost",
    )
    assert to_text_rows(customer_features(market).select(*columns)) == [
        "007,2023-03-12 02:30:00.000001,2,2.60,1.01,0.50"
    ]


def test_schema_error_reports_missing_table_or_optional_column_required_by_job(
    spark, tmp_path
):
    with pytest.raises(
        SchemaError, match="default.orders: the catalog has no such table"
    ):
        quality.late_order_report(spark, "catalog:default")
    spark.sql("SELECT 1L order_id, 5 review_score").write.parquet(
        f"{tmp_path}/order_reviews.parquet"
    )
    with pytest.raises(
        SchemaError, match="order_reviews: column review_ts .* is missing"
    ):
        quality.review_scale_audit(spark, str(tmp_path))


def test_merge_upserts_and_deletes_all_rows_for_a_key(spark, rows, output):
    table = Table(spark, output, key=["key"])
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")))
    table.merge(
        rows((1, "f"), (4, "g")), remove=rows((None, "any"), (1, "any"), (2, "any"))
    )
    table.merge(rows((2, "h")), remove=rows((4, "any")))
    assert content(Table(spark, output)) == ["1,f", "2,h", "3,e"]
    assert content(table, version=1) == ["1,f", "3,e", "4,g"]

    keys_df, current_df = table.merged_after(0)
    assert (sorted(to_text_rows(keys_df)), sorted(to_text_rows(current_df))) == (
        ["", "1", "2", "4"],
        ["1,f", "2,h"],
    )


def test_compaction_preserves_data_version_and_partitioning(spark, rows, output):
    table = Table(spark, output, key=["key"], partition_by=["value"])
    table.append(rows((1, "a"), (2, "b")))
    table.merge(rows((1, "c")), origin={"feed": 7})
    compacted_dir = Table(spark, output).compact()
    assert (
        sorted(to_text_rows(spark.read.parquet(compacted_dir)))
        == content(table)
        == ["1,c", "2,b"]
    )
    assert (Path(compacted_dir) / "value=c").is_dir()
    assert (table.version(), table.origin(), to_text_rows(table.written(1))) == (
        1,
        {"feed": 7},
        ["1,c"],
    )
    assert (
        len(table.obsolete_folders()) == 2
        and compacted_dir not in table.obsolete_folders()
    )
    table.append(rows((3, "d")))
    assert content(table) == ["1,c", "2,b", "3,d"]


def test_table_auto_compacts_after_many_merges(spark, rows, output, monkeypatch):
    monkeypatch.setattr("martlet.sources.table.MANY_WRITES", 2)
    table = Table(spark, output, key=["key"])
    for version in range(4):
        table.merge(rows((0, f"v{version}"), (version + 1, "new")), version=version)
    assert len(table.obsolete_folders()) == 3
    assert content(table) == ["0,v3", "1,new", "2,new", "3,new", "4,new"]
    assert content(table, version=1) == ["0,v1", "1,new", "2,new"]


def test_table_auto_compacts_only_after_enough_data_is_appended(
    spark, rows, output, monkeypatch
):
    monkeypatch.setattr("martlet.sources.table.MANY_WRITES", 2)
    table = Table(spark, output)
    for row_count in (50_000, 1, 1):
        table.append(
            spark.range(row_count, numPartitions=1).selectExpr("xxhash64(id) AS key")
        )
    assert not table.obsolete_folders()
    table.append(spark.range(20_000).selectExpr("xxhash64(id) AS key"))
    assert len(table.obsolete_folders()) == 4 and table.read().count() == 70_002


def test_reading_latest_version_does_not_list_old_commit_markers(spark, rows, output):
    table = Table(spark, output)
    for version in (0, 150, 1000):
        table.replace(rows((version, "a")), version)
    with mock.patch.object(
        HadoopFileSystem,
        "names_in",
        autospec=True,
        side_effect=HadoopFileSystem.names_in,
    ) as list_spy:
        assert content(table) == ["1000,a"]
    assert list_spy.call_count == 2 and content(table, version=999) == ["150,a"]


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, rows, output):
    table = Table(spark, output, key=["key"])
    table.replace(rows((1, "a")))
    table.replace(rows((1, "b")))
    table.merge(rows((1, "c")))
    with stopping(at_write=1), pytest.raises(SimulatedInterruption):
        table.replace(rows((1, "d")))
    readers = spark.read, spark.read.schema("key long, value string").option(
        "recursiveFileLookup", True
    )
    for read in (
        pq.read_table,
        *(
            lambda path, reader=reader: reader.parquet(path).collect()
            for reader in readers
        ),
    ):
        with pytest.raises(Exception, match="read-this-table-through-martlet"):
            read(output)


def test_view_tracks_committed_writes_until_replaced_externally(spark, rows, tmp_path):
    table = Table(spark, f"{tmp_path}/first", key=["key"])
    table.replace(rows((1, "a"), (2, "b")))
    table.expose("following")
    Table(spark, table.path, key=["key"]).merge(rows((1, "c")))
    with stopping(at_write=1), pytest.raises(SimulatedInterruption):
        table.replace(rows((9, "z")))
    assert sorted(to_text_rows(spark.sql("SELECT * FROM following"))) == ["1,c", "2,b"]

    spark.sql("CREATE OR REPLACE VIEW following AS SELECT 'mine' AS value")
    table.replace(rows((3, "d")))
    assert to_text_rows(spark.table("following")) == ["mine"]


def test_skips_replayed_version_and_rejects_older_version(spark, rows, output):
    table = Table(spark, output)
    for version in (0, 1, 1):
        table.append(rows((version, "a")), version)
    assert content(table) == ["0,a", "1,a"]
    with pytest.raises(ValueError, match="cannot take version 0"):
        table.append(rows((0, "a")), 0)


def test_uncommitted_write_is_not_visible(spark, rows, output):
    table = Table(spark, output)
    table.replace(rows((1, "a")))
    with stopping(at_write=1), pytest.raises(SimulatedInterruption):
        table.replace(rows((2, "b")))
    assert content(table) == ["1,a"]
    table.append(rows((3, "c")))
    assert content(table) == ["1,a", "3,c"]


def test_write_rejects_directory_with_unrelated_files(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Table(spark, str(tmp_path)).replace(rows((1, "a")))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        staged_path = Path(urlparse(scratch.stage(rows((1, "a"))).inputFiles()[0]).path)
        assert checkpoint_dir in staged_path.parents and staged_path.exists()
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_transient_context_deletes_staged_files_on_exit(spark, rows):
    with transient(spark):
        staged_path = Path(urlparse(stage(rows((1, "a"))).inputFiles()[0]).path)
    assert not staged_path.exists() and stage(rows((1, "a"))).count() == 1


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
