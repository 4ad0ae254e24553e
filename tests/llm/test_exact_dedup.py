"""Tests for exact deduplication and its Bloom filter."""

import hashlib

import pytest

from martlet.llm import jobs
from martlet.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_duplicate_filter,
)
from martlet.operators.bloom import MAX_BLOCKS_SETTING
from tests.llm.corpus import (
    assert_matches_reference_sql,
    assert_rows_preserved,
    assert_native_plan,
    make_documents,
    get_executed_plan,
    random_text,
)
from tests.support import assert_same_rows, settings, to_tuples

LONG_TEXT = random_text(0, 200_000)
ROWS = [
    (7, "a b"),
    (3, "a \t\n\v\f\r b"),
    (None, "a\tb"),
    (4, " a b"),
    (5, "a\N{NO-BREAK SPACE}b"),
    (8, None),
    (9, ""),
    (10, "twice"),
    (10, "twice"),
    (10, "same id"),
    (None, "no id"),
    (11, LONG_TEXT),
    (12, LONG_TEXT),
    (13, LONG_TEXT + "!"),
]


def test_job_matches_reference_sql(spark, medium_source):
    result = jobs.exact_duplicates(spark, medium_source)
    assert_native_plan(result)
    assert_matches_reference_sql(result, "exact_duplicates", medium_source)


@pytest.mark.parametrize("blocks", ["1", "4096"])
def test_handles_edge_case_rows_for_any_bloom_filter_size(spark, blocks):
    docs = make_documents(spark, ROWS)
    with settings(spark, {MAX_BLOCKS_SETTING: blocks}):
        actual = to_tuples(find_exact_duplicates(docs))
        deduplicated_df = drop_exact_duplicates(docs)
    expected = [
        *[
            (7, 3, 3, False),
            (3, 3, 3, True),
            (None, 3, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
        *[
            (8, 8, 2, True),
            (9, 8, 2, False),
            (10, 10, 2, True),
            (10, 10, 2, False),
            (10, 10, 1, True),
        ],
        *[
            (None, None, 1, True),
            (11, 11, 2, True),
            (12, 11, 2, False),
            (13, 13, 1, True),
        ],
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert {row[4] for row in actual if row[1] == 3} == {
        hashlib.sha256(b"a b").hexdigest()
    }
    assert_rows_preserved(
        deduplicated_df, docs, [ROWS[index] for index in (1, 3, 4, 5, 7, 9, 10, 11, 13)]
    )


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(make_documents(spark, [])).count()
        == drop_exact_duplicates(make_documents(spark, [])).count()
        == 0
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(30_000).selectExpr("id", "if(id < 10000, id % 100, id) AS digest")
    unique_df, candidates_df = build_duplicate_filter(df, 30_000).split(df, ["digest"])
    assert unique_df.filter("id < 10000").isEmpty()
    assert (
        10_000 <= candidates_df.count() < 10_100
        and unique_df.count() + candidates_df.count() == 30_000
    )


def test_unique_rows_are_not_shuffled(spark, small_source):
    deduplicated_df = drop_exact_duplicates(
        spark.read.parquet(f"{small_source}/documents.parquet")
    )
    assert_native_plan(deduplicated_df)
    unique_branch = get_executed_plan(deduplicated_df).split("FileScan")[0]
    assert "Union" in unique_branch and "Exchange" not in unique_branch
