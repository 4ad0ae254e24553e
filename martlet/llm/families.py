"""Find the connected components of a similarity join, skipping sets that are already known to be connected.

Boilerplate shared by much of a corpus creates a dense cluster of distinct but mutually similar sets.
Counting their links requires comparing every pair of groups, but connecting them does not. Each group in a
dense cluster is first compared with one leader, and the resulting large components are called *families*.
The join then runs over all sets as usual, but skips pairs within a family, which cannot change the components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from martlet.functions.expressions import named_exprs
from martlet.llm.shingles import SimilarityConfig
from martlet.llm.token_groups import (
    NO_FAMILY,
    build_groups,
    link_sets,
    open_groups,
    get_prefix_tokens,
    find_candidate_pairs,
)
from martlet.operators.components import connected_components
from martlet.operators.joins import join_stored_lookup, semi_join, salted_join
from martlet.operators.skew import find_hot_keys
from martlet.sources.scratch import Scratch

# With up to this many groups per anchor, comparing all pairs is cheaper than finding families.
CROWD_GROUPS = 32


def connect_sets(
    sets: DataFrame, similarity: SimilarityConfig, group_size: int, scratch: Scratch
) -> DataFrame:
    """Return links with the same schema, nodes and connected components as ``link_sets``.

    Redundant comparisons are skipped, so the ``links`` column is not an accurate count.
    """
    hot_anchors = (
        sets.groupBy("anchor").count().filter(f"count > {CROWD_GROUPS * group_size}")
    )
    if hot_anchors.isEmpty():
        return link_sets(sets, similarity, group_size, scratch)

    hot_sets = semi_join(sets, scratch.stage(hot_anchors), ["anchor"]).select(
        "*", *named_exprs(family=NO_FAMILY)
    )
    leader_links = _link_to_leaders(
        scratch.stage(build_groups(hot_sets, similarity, group_size), like=sets),
        similarity,
        scratch,
    )
    labelled = sets.join(
        _find_families(leader_links, group_size, scratch), "node", "left"
    )
    labelled = labelled.withColumn("family", expr(f"coalesce(family, {NO_FAMILY})"))
    groups = scratch.stage(build_groups(labelled, similarity, group_size), like=sets)
    return leader_links.union(
        open_groups(
            groups,
            _find_cross_family_candidates(*get_prefix_tokens(groups)),
            similarity,
        )
    )


def _link_to_leaders(
    groups: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Compare each group with its leader, and the leaders with each other.

    The leader is the group with the smallest id for each anchor and minimum set size.
    """
    keyed_groups = groups.select(
        *named_exprs(query_group="group_id", kind="xxhash64(anchor, least_size)")
    )
    leaders = scratch.stage(
        keyed_groups.groupBy("kind").agg(*named_exprs(group_id="min(query_group)")),
        like=keyed_groups,
    )
    follower_pairs = (
        join_stored_lookup(keyed_groups, leaders, "kind")
        .filter("query_group != group_id")
        .drop("kind")
    )
    leader_pairs = find_candidate_pairs(
        *get_prefix_tokens(groups.join(leaders, "group_id", "left_semi"))
    )
    pairs = scratch.stage(follower_pairs.unionByName(leader_pairs), like=keyed_groups)
    return scratch.stage(
        open_groups(groups, pairs, similarity, find_hot_keys(pairs, "group_id")),
        like=groups,
    )


def _find_families(links: DataFrame, group_size: int, scratch: Scratch) -> DataFrame:
    """Return ``node, family`` for components large enough to fill a group, excluding each component's root."""
    components = connected_components(links.select("node", "neighbour"))
    large_components = scratch.stage(
        components.groupBy("root").count().filter(f"count >= {group_size}"),
        like=components,
    )
    return semi_join(components, large_components, ["root"]).withColumnRenamed(
        "root", "family"
    )


def _find_cross_family_candidates(
    probes: DataFrame, token_index: DataFrame
) -> DataFrame:
    """Run ``find_candidate_pairs``, excluding pairs within the same family.

    Probes are matched to families first, so the excluded pairs are never materialized.
    """
    token_families = token_index.select("token", "family").distinct()
    family_probes = salted_join(
        probes, token_families, "token", hot_left=find_hot_keys(probes, "token")
    )
    family_probes = family_probes.filter(
        f"query_family != family OR family = {NO_FAMILY}"
    )
    rekeyed = (
        side.withColumn("token", xxhash64("token", "family")).drop("family")
        for side in (family_probes, token_index)
    )
    return find_candidate_pairs(*rekeyed)
