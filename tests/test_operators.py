"""Tests that the generic operators match brute-force results and mitigate key skew."""

import math
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from martlet.functions.decimals import format_percent, rounded_ratio
from martlet.functions.expressions import literal, named_exprs
from martlet.operators.bloom import MAX_BLOCKS_SETTING, BloomFilter
from martlet.operators.components import connected_components
from martlet.operators.joins import join_lookups, semi_join, anti_join, salted_join
from martlet.operators.quantiles import quantile, rank_values
from martlet.operators.running import (
    with_window_measures,
    group_sum,
    max_preceding,
    min_preceding,
    sum_preceding,
)
from martlet.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    repeat_rows,
    with_salt,
)
from tests.example import make_market
from tests.support import (
    LARGE_DATA_SETTINGS,
    HIGH_HOT_KEY_THRESHOLD_SETTINGS,
    assert_same_rows,
    settings,
    to_tuples,
)

MANY_PARTITIONS_SETTINGS = LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "16"}


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in to_tuples(df.selectExpr("spark_partition_id()", "*"))
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_hot_keys_are_detected_by_sampling(spark, skewed):
    assert find_hot_keys(skewed, "key") == []
    with settings(spark, {HOT_KEY_ROWS_SETTING: "500"}):
        assert set(find_hot_keys(skewed, "key")) == {0, None}


BALANCED_JOINS = {
    "hot on the left": (
        "inner",
        lambda df, other_df: salted_join(df, other_df, "key", hot_left=[0, None]),
    ),
    "hot on the right": (
        "inner",
        lambda df, other_df: salted_join(
            other_df, df, "key", hot_left=[1], hot_right=[0]
        ),
    ),
    "lookup": (
        "left",
        lambda df, other_df: join_lookups(df, other_df, on="key", hot=[0, None]),
    ),
    "semi": ("left_semi", lambda df, other_df: semi_join(df, other_df, ["key"])),
    "anti": ("left_anti", lambda df, other_df: anti_join(df, other_df, ["key"])),
}


@pytest.mark.parametrize("case", BALANCED_JOINS)
def test_skew_join_matches_plain_join_and_balances_partitions(spark, skewed, case):
    how, join = BALANCED_JOINS[case]
    other_df = spark.range(4000).selectExpr("id AS key", "-id AS looked_up")
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        plain_df = skewed.join(other_df, "key", how)
        balanced_df = join(skewed, other_df)
        assert_same_rows(
            to_tuples(balanced_df.select(*plain_df.columns)), to_tuples(plain_df)
        )
        assert largest_task_share(plain_df) > 1 / 3
        assert largest_task_share(balanced_df) < 1 / 6


def test_duplicate_null_key_rows_are_spread_across_partitions(spark):
    df = spark.range(9000, numPartitions=64).selectExpr(
        "'same' AS name", "if(id % 2 = 0, NULL, id) AS key"
    )
    lookup_df = spark.range(4000).selectExpr("nullif(id, 0) AS key", "-id AS looked_up")
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        joined_df = join_lookups(df, lookup_df, on="key", hot=[None])
        assert_same_rows(
            to_tuples(joined_df), to_tuples(df.join(lookup_df, "key", "left"))
        )
        assert largest_task_share(joined_df) < 1 / 6


def test_repeat_rows_splits_large_count_across_partitions(spark):
    counts = spark.createDataFrame(
        [("none", 0), ("one", 1), ("chunk", 10_000), ("many", 320_001)], ["name", "n"]
    )
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        repeated_df = repeat_rows(counts, "n")
        assert dict(to_tuples(repeated_df.groupBy("name").count())) == {
            "one": 1,
            "chunk": 10_000,
            "many": 320_001,
        }
        assert largest_task_share(repeated_df) < 1 / 5


def test_semi_and_anti_joins_are_null_safe(spark):
    df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (2, "c")], "key long, name string"
    )
    keys = spark.createDataFrame([(None,), (None,), (2,)], "key long")
    assert sorted(row.name for row in semi_join(df, keys, ["key"]).collect()) == [
        "b",
        "c",
    ]
    assert [row.name for row in anti_join(df, keys, ["key"]).collect()] == ["a"]


@pytest.mark.parametrize("group_by", [["team"], []])
def test_window_measures_match_brute_force_across_partitions(spark, group_by):
    rng = random.Random(3)
    teams = [0] * 180 + [None] * 60 + list(range(-30, 30))
    amounts = [None, *range(-4, 9)]
    rows = [
        (rng.choice(teams), rng.randrange(4), tiebreaker, rng.choice(amounts))
        for tiebreaker in range(400)
    ]
    expected = []
    for team, level, tiebreaker, amount in rows:
        group = [
            row
            for row in rows
            if (not group_by or row[0] == team) and row[3] is not None
        ]
        preceding = [
            row[3] for row in group if (-row[1], row[2]) < (-level, tiebreaker)
        ]
        group_total = sum(row[3] for row in group) if group else None
        extremes = max(preceding, default=None), min(preceding, default=None)
        expected.append(
            (team, level, tiebreaker, amount, sum(preceding), *extremes, group_total)
        )
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        result_df = with_window_measures(
            spark.createDataFrame(rows, "team long, level long, tie long, amount long"),
            group_by,
            ["level DESC", "tie"],
            so_far=sum_preceding("amount"),
            highest=max_preceding("amount"),
            lowest=min_preceding("amount"),
            whole=group_sum("amount"),
        )
        assert_same_rows(to_tuples(result_df), expected)


def test_quantiles_are_exact(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.choice([0, rng.randrange(500)]) for _ in range(size)]
        for size in (1, 2, 100, 777)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    probabilities = [Fraction(1, 8), Fraction(1, 2), Fraction(99, 100), Fraction(1)]
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        ranked_df = rank_values(
            spark.createDataFrame(rows, "size long, value long"), ["size"]
        )
        result_df = ranked_df.groupBy("size").agg(
            *named_exprs(found=f"array({', '.join(map(quantile, probabilities))})")
        )
        assert dict(to_tuples(result_df)) == {
            size: [sorted(values)[math.ceil(p * size) - 1] for p in probabilities]
            for size, values in groups.items()
        }


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    shuffled = rng.sample(range(1000, 1500), 500)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(node, node + 1) for node in range(2000, 2300)] + [
        (9000, node) for node in range(3000, 3200)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        to_tuples(
            connected_components(spark.createDataFrame(edges, "one long, other long"))
        ),
        expected,
    )


def test_ratios_round_once_and_half_away_from_zero(spark):
    rng = random.Random(6)
    cases = [("2.01", 2), ("-2.01", 2), ("49999.99", 10**7), ("4999999999.99", 10**12)]
    cases += [
        (f"{rng.randrange(-10**6, 10**6)}e-2", rng.choice([2, 3, 8, 40]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [(Decimal(total), count) for total, count in cases],
        "total decimal(38,2), n long",
    )
    assert [row[0] for row in df.selectExpr(rounded_ratio("total", "n")).collect()] == [
        (Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, count in cases
    ]
    percentages = spark.range(1).selectExpr(
        format_percent("23", "160"), format_percent("0", "7"), format_percent("1", "0")
    )
    assert tuple(percentages.first()) == ("14.38%", "0.00%", None)


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash\\",
        "line\nbreak",
        "${spark.app.name}",
        "100%_",
        "Ёж",
        -(2**63),
        -1.5e-300,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize(
    ("blocks", "most_passing"), [("32", 40_000), ("1000000", 10_200)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, blocks, most_passing
):
    df = spark.range(40_000).selectExpr("nullif(id, 0) AS key")
    with settings(spark, {MAX_BLOCKS_SETTING: blocks}):
        absent_df, candidate_df = BloomFilter.of(
            df.filter("key % 4 = 0 OR key IS NULL"), ["key"]
        ).split(df, ["key"])
    assert absent_df.filter("key % 4 = 0 OR key IS NULL").isEmpty()
    assert 40_000 - absent_df.count() == candidate_df.count() <= most_passing


def test_every_order_of_a_hot_account_is_salted(spark):
    orders = [(order, int(order < 300), "any") for order in range(310)]
    market = make_market(
        spark,
        users=[(1, user, "A") for user in range(400)] + [(0, 0, "A")],
        orders=orders,
    )
    with settings(spark, HIGH_HOT_KEY_THRESHOLD_SETTINGS):
        salted_df = with_salt(
            market.join_on_buyer(market.orders, market.users),
            "order_id",
            spread=market.hot.orders,
        )
        salt_counts = dict(
            to_tuples(
                salted_df.select("order_id", "salt")
                .distinct()
                .groupBy("order_id")
                .count()
            )
        )
    assert salt_counts == {order: 4 if order < 300 else 1 for order in range(310)}
