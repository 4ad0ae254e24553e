"""Skew-aware joins and join alternatives."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from martlet.operators.bloom import BloomFilter
from martlet.operators.routing import routing_column_name, with_routing_column
from martlet.operators.skew import find_hot_keys, is_small, with_salt


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    hot_left: Sequence = (),
    hot_right: Sequence = (),
) -> DataFrame:
    """Inner-join two DataFrames, salting either side's hot keys to spread them across all partitions."""
    hot_left = [key for key in hot_left if key is not None]
    hot_right = [key for key in hot_right if key is not None and key not in hot_left]
    if not hot_left and not hot_right:
        return left.join(right, on)
    left = with_salt(left, on, spread=hot_left, copied=hot_right)
    return left.join(
        with_salt(right, on, spread=hot_right, copied=hot_left), [on, "salt"]
    ).drop("salt")


def join_lookups(
    df: DataFrame, *lookups: DataFrame, on: str, hot: Sequence = ()
) -> DataFrame:
    """Left-join ``df`` to each of ``lookups``, shuffling ``df`` at most once and distributing its ``hot`` keys.

    An existing routing column is used as the join key and retained. If null is the only hot key,
    a routing column is sufficient; non-null hot keys require salting.
    """
    if routing_column_name(on) in df.columns:
        join_condition = expr(
            f"{routing_column_name(on)} = lookup_key AND {on} IS NOT NULL"
        )
        for lookup in lookups:
            df = df.join(
                lookup.withColumnRenamed(on, "lookup_key"), join_condition, "left"
            ).drop("lookup_key")
        return df
    if set(hot) == {None}:
        return join_lookups(with_routing_column(df, on), *lookups, on=on).drop(
            routing_column_name(on)
        )
    if not hot:
        return reduce(
            lambda joined, lookup: joined.join(lookup, on, "left"), lookups, df
        )
    df = with_salt(df, on, spread=hot)
    for lookup in lookups:
        df = df.join(with_salt(lookup, on, copied=hot), [on, "salt"], "left")
    return df.drop("salt")


def join_stored_lookup(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left-join a materialized lookup of known size: broadcast it if small, otherwise use ``join_lookups`` for skew."""
    if is_small(lookup):
        return df.join(broadcast(lookup), on, "left")
    return join_lookups(df, lookup, on=on, hot=find_hot_keys(df, on))


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``df`` to rows matching the materialized ``keys``, without shuffling it. May include false positives."""
    keys = keys.select(*on)
    if is_small(keys):
        return semi_join(df, broadcast(keys), on)
    return BloomFilter.of(keys, on).split(df, on)[1]


def split_by_keys(
    df: DataFrame, keys: DataFrame, on: str, also: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match none of ``keys`` and satisfy ``also``, and all remaining rows.

    ``keys`` must be distinct and materialized. Neither output is shuffled. A small key set is broadcast;
    a large one uses a Bloom filter, whose false positives end up in the second output.
    """
    flagged = df.selectExpr("*", f"({also}) <=> true AS satisfies")
    if is_small(keys):
        joined = flagged.join(
            broadcast(keys.selectExpr(on, "true AS is_listed")), on, "left"
        )
        condition = expr("is_listed IS NULL AND satisfies")
        selected = joined.filter(condition)
        remaining = joined.filter(~condition)
    else:
        unmatched, possible_matches = BloomFilter.of(keys, [on]).split(flagged, [on])
        selected = unmatched.filter("satisfies")
        remaining = possible_matches.union(unmatched.filter("NOT satisfies"))
    return selected.select(*df.columns), remaining.select(*df.columns)


def semi_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], also: str = "true"
) -> DataFrame:
    """Return the rows of ``df`` that match a row in ``keys`` on the ``on`` columns and the ``also`` condition.

    Key comparison is null-safe, as in ``groupBy``.
    """
    return _filter_join(df, keys, on, also, "left_semi")


def anti_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], also: str = "true"
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys``, the complement of ``semi_join``."""
    return _filter_join(df, keys, on, also, "left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Grouping the union by a key replaces a full outer join of per-key aggregates with a single
    shuffle, and hot keys are partially aggregated before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _filter_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], also: str, how: str
) -> DataFrame:
    # Spark broadcasts a small key table. Otherwise both sides are shuffled on the null-safe form of the key,
    # which lets adaptive query execution (AQE) split a skewed composite key.
    if len(on) == 1 and not is_small(keys) and (hot_keys := find_hot_keys(df, on[0])):
        salted_df = with_salt(df, on[0], spread=hot_keys)
        salted_keys = with_salt(keys, on[0], copied=hot_keys)
        return _filter_join(salted_df, salted_keys, [*on, "salt"], also, how).drop(
            "salt"
        )
    renamed_keys = keys.withColumnsRenamed(
        {column: f"wanted_{column}" for column in on}
    )
    key_condition = " AND ".join(f"{column} <=> wanted_{column}" for column in on)
    return df.join(renamed_keys, expr(f"{key_condition} AND ({also})"), how)
