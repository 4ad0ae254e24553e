"""Tests for load validation, idempotency and recovery from interruptions."""

import random
from collections import Counter

import pytest

from martlet.loading import jobs
from martlet.loading.exports import (
    ExportConflictError,
    ExportLoader,
    parse_export_lines,
)
from martlet.loading.quarantine import split_orders
from martlet.loading.updates import OrderStore
from martlet.sources.table import Table
from tests.example import frame, make_market
from tests.messy import generate_messy_tables
from tests.support import (
    SimulatedInterruption,
    to_text_rows,
    assert_matches_reference_sql,
    stopping,
    to_tuples,
)

EARLY = "2025-01-02 00:00:00"
LATE = "2025-01-03 00:00:00"

# Synthetic export lines, most of them deliberately malformed.
EXPECTED_STATUS_BY_LINE = {
    '"1","2","said ""no"", twice","2024-02-29 23:59:59"': "ok",
    '-1,"",,': "ok",
    '1,2,"' + 'long "" text, ' * 20_000 + '",': "ok",
    '1,2,"' + "never closed " * 20_000: "bad_shape",
    "1,2,a,b,c": "bad_shape",
    '1,2, "padded",': "bad_shape",
    ",2,a,nonsense": "bad_id",
    "1 ,2,a,": "bad_id",
    "1,9223372036854775808,a,": "bad_id",
    "1,2,a,2023-02-29 00:00:00": "bad_time",
    "1,2,a,2023-01-01 23:59:60": "bad_time",
    "1,2,a,0000-01-01 00:00:00": "bad_time",
    "1,2,a,2023-01-01": "bad_time",
}


def test_parse_export_lines_assigns_validation_status(spark):
    lines = frame(
        spark,
        "export_lines",
        [
            (line_id, "a.csv", line)
            for line_id, line in enumerate(EXPECTED_STATUS_BY_LINE)
        ],
    )
    parsed_df = parse_export_lines(lines).orderBy("line_id")
    assert to_text_rows(parsed_df.select("verdict")) == list(
        EXPECTED_STATUS_BY_LINE.values()
    )
    assert to_text_rows(parsed_df.drop("file_name", "raw_line").limit(2)) == [
        '0,1,2,said "no", twice,2024-02-29 23:59:59,ok',
        "1,-1,,,,ok",
    ]


def test_ingestion_is_idempotent_across_reruns_and_interruptions(
    spark, messy_source, output
):
    loader = ExportLoader(spark, output)
    loader.load(
        frame(
            spark, "export_lines", generate_messy_tables(seed=1)["export_lines"]
        ).filter("file_name = 'file_0.csv'")
    )
    with stopping(at_write=2), pytest.raises(SimulatedInterruption):
        jobs.ingest_order_exports(spark, messy_source, output)
    for _ in range(2):
        assert_matches_reference_sql(
            jobs.ingest_order_exports(spark, messy_source, output),
            "ingest_order_exports",
            messy_source,
        )
    assert loader.quarantine.read().columns == [
        "line_id",
        "file_name",
        "raw_line",
        "verdict",
    ]


def test_incremental_load_skips_loaded_files_and_rejects_conflicts(spark, output):
    loader = ExportLoader(spark, output)
    loader.load(frame(spark, "export_lines", [(1, "jan.csv", "10,1,new,")]))
    loader.load(
        frame(
            spark,
            "export_lines",
            [(7, "jan.csv", "10,1,new,"), (8, "mar.csv", "30,1,new,")],
        )
    )
    conflicts = {
        (1, "feb.csv", "20,1,new,"): "line 1 of feb.csv was loaded from jan.csv",
        (9, "jan.csv", "11,1,new,"): "jan.csv was loaded before with other lines",
    }
    for line, message in conflicts.items():
        with pytest.raises(ExportConflictError, match=message):
            loader.load(frame(spark, "export_lines", [line]))
    assert sorted(to_text_rows(loader.outcomes())) == [
        "1,10,1,new,,ok",
        "8,30,1,new,,ok",
    ]


def test_upsert_is_independent_of_update_order_and_batching(
    spark, messy_source, output
):
    tables = generate_messy_tables(seed=1)
    updates = random.Random(0).sample(tables["updates"], len(tables["updates"]))
    store = OrderStore(spark, output)
    store.create_if_absent(frame(spark, "orders", tables["orders"]))
    for start in (2, 0, 1, 2):
        store.merge(frame(spark, "updates", updates[start::3]))
    assert store.table.version() == 3
    assert_matches_reference_sql(store.read(), "upsert_orders", messy_source)


def test_stale_update_does_not_restore_deleted_order_after_compaction(spark, output):
    store = OrderStore(spark, output)
    store.create_if_absent(
        frame(spark, "orders", [(1, 1, "new"), (1, 2, "new"), (None, 3, "new")])
    )
    tombstone_df = frame(spark, "updates", [(1, 1, None, None, None, True, LATE)])
    with stopping(at_write=1), pytest.raises(SimulatedInterruption):
        store.merge(tombstone_df)
    assert store.read().count() == 3
    store.merge(tombstone_df)
    store.table.compact()
    store.merge(frame(spark, "updates", [(9, 1, 1, "paid", None, False, EARLY)]))
    assert to_text_rows(store.read()) == [",3,new,"]


def test_quarantine_deduplicates_orders_and_accounts_for_every_row(spark, output):
    rows = [(1, 1, "new", EARLY, EARLY)] * 25_000 + [
        (1, 1, "new", EARLY, LATE),
        (1, 99, "new", EARLY, EARLY),
    ]
    rows += [
        (2, 1, "new", EARLY, EARLY),
        (2, 1, "paid", EARLY, LATE),
        (2, 1, None, EARLY, LATE),
    ]
    result = to_tuples(
        split_orders(make_market(spark, users=[(1, 1, "A")] * 2, orders=rows), output)
    )
    status_counts = Counter(row[-1] for row in result)
    assert status_counts == {
        "ok": 1,
        "copy": 25_000,
        "unknown_buyer": 1,
        "conflict": 2,
        "missing_value": 1,
    }
    assert to_text_rows(Table(spark, f"{output}/clean_orders").read()) == [
        f"1,1,new,{EARLY},{EARLY}"
    ]
