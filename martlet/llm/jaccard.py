"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

``shingles`` builds the sets, ``token_groups`` joins them, and this module computes the connected components.
Shingles are compared by their 64-bit hashes; nothing else is approximate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from martlet.functions.expressions import named_exprs
from martlet.llm.documents import (
    DOC_ID_EXPR,
    deduplicate_by_key,
    unwrap_documents,
    wrap_documents,
)
from martlet.llm.families import connect_sets
from martlet.llm.shingles import TEXT_HASH_EXPR, SimilarityConfig, build_shingle_sets
from martlet.llm.token_groups import link_sets
from martlet.operators.bloom import BloomFilter
from martlet.operators.components import connected_components
from martlet.operators.joins import join_lookups, semi_join, anti_join, union_by_name
from martlet.operators.skew import find_hot_keys
from martlet.sources.scratch import Scratch, coalesce_for_write, stage

_DOC_KEY = ["doc_id", "text_hash"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    group_size: int = 256,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, n_links, kept`` for every row.

    Words are compared after ASCII lowercasing. ``n_links`` is the number of other rows directly linked to a row,
    and ``component_id`` is the smallest ``doc_id`` in its connected component. One row per component, with that
    id, is marked ``kept``. ``group_size`` limits how many sets are compared at once and does not affect the result.

    A text shorter than the shingle size forms a single shingle. A null or empty text has no shingles or links.
    Texts are never truncated, and the threshold is inclusive. Each row is treated as a separate document, so
    identical rows link to each other; null ids sort last. Other columns are ignored, and an empty table returns
    no rows.
    """
    return _cluster_documents(docs, similarity, group_size, link_sets).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    group_size: int = 256,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, preserving all columns regardless of their names.

    Link counts are not needed here, so texts already known to be connected are not compared (see ``families``).
    A Bloom filter lets unlinked rows skip the shuffle.
    """
    linked = _cluster_documents(docs, similarity, group_size, connect_sets).filter(
        "n_links > 0"
    )
    wrapped_docs = wrap_documents(docs, doc_id=DOC_ID_EXPR, text_hash=TEXT_HASH_EXPR)
    unique, candidates = BloomFilter.of(linked, _DOC_KEY).split(wrapped_docs, _DOC_KEY)
    false_positives = anti_join(
        candidates, linked.select(*_DOC_KEY).distinct(), _DOC_KEY
    )
    representatives = deduplicate_by_key(
        semi_join(candidates, linked.filter("kept"), _DOC_KEY), *_DOC_KEY
    )
    return unwrap_documents(unique).union(
        coalesce_for_write(
            unwrap_documents(false_positives).union(unwrap_documents(representatives)),
            like=docs,
        )
    )


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    group_size: int,
    link_func: Callable[..., DataFrame],
) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        shingled = build_shingle_sets(docs, similarity, scratch)
        sets = scratch.stage(_deduplicate_sets(shingled), like=shingled)
        links = scratch.stage(
            link_func(sets.drop("twins", "first"), similarity, group_size, scratch),
            like=sets,
        )
        linked = scratch.stage(
            _assign_components(sets, links, similarity), like=sets.drop("tokens")
        )
        representatives = scratch.stage(
            linked.groupBy("root").agg(*named_exprs(keeper="min(first)")), like=linked
        )
        assignments = join_lookups(
            linked, representatives, on="root", hot=find_hot_keys(linked, "root")
        ).select("twins", "n_links", "keeper")

        shingled = shingled.drop("anchor", "tokens")
        candidates = shingled.filter("twins IS NOT NULL")
        candidates = join_lookups(
            candidates, assignments, on="twins", hot=find_hot_keys(candidates, "twins")
        )
        result_exprs = named_exprs(
            component_id="if(keeper IS NULL, doc_id, keeper.doc_id)",
            n_links="coalesce(n_links, 0L)",
            kept="coalesce(keeper.row_id = row_id, true)",
        )
        all_docs = union_by_name([candidates, shingled.filter("twins IS NULL")])
        return stage(
            all_docs.select("doc_id", "n_shingles", *result_exprs, "text_hash"),
            like=shingled,
        )


def _deduplicate_sets(shingled: DataFrame) -> DataFrame:
    """Collapse equivalent sets (same ``twins`` key) into one node, so duplicates add no cost to the join."""
    common_exprs = {
        column: f"any_value({column})" for column in ("n_shingles", "anchor", "tokens")
    }
    agg_exprs = named_exprs(
        node="min(row_id)",
        first="min(struct(doc_id IS NULL, doc_id, row_id))",
        copies="count(*)",
        **common_exprs,
    )
    return shingled.filter("twins IS NOT NULL").groupBy("twins").agg(*agg_exprs)


def _assign_components(
    sets: DataFrame, links: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``twins, first, root, n_links`` for nodes with links to other nodes or among their own documents."""
    numerator, denominator = similarity.ratio
    overlap_expr = "(length(tokens) div 8)"
    internal_links_expr = f"if({overlap_expr} * {denominator} >= {numerator} * (2 * n_shingles - {overlap_expr}), copies - 1, 0)"
    nodes = sets.select(
        "node", "twins", "first", *named_exprs(root="node", links=internal_links_expr)
    )
    combined = union_by_name(
        [
            nodes,
            links.drop("neighbour"),
            connected_components(links.select("node", "neighbour")),
        ]
    )
    agg_exprs = named_exprs(
        twins="max(twins)", first="max(first)", root="min(root)", n_links="sum(links)"
    )
    return combined.groupBy("node").agg(*agg_exprs).filter("n_links > 0").drop("node")
