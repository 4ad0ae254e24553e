"""Mix data sources to target weights by hash-threshold sampling, using only DataFrame operations.

Every document has a deterministic sampling hash (``draw``). A source's target is met by full epochs over the
source plus one more copy of the documents whose hash is below a threshold. To find the threshold, sizes are
aggregated into a histogram by source and hash prefix, and only the bucket containing the target is refined.
Documents are then filtered against the threshold; they are never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from martlet.functions.expressions import is_in, literal, sql_literals, named_exprs
from martlet.llm.documents import (
    DOC_ID_EXPR,
    TEXT_EXPR,
    WORD_COUNT_EXPR,
    get_shuffle_partitions,
    unwrap_documents,
    wrap_documents,
)
from martlet.operators.running import with_window_measures, group_sum, sum_preceding
from martlet.operators.skew import find_hot_keys, is_small, with_salt
from martlet.sources.scratch import Scratch, stage

# Null-safe join key for a source. Sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('0', CAST(source AS STRING)), '1')"

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 10


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` maps sources to weights (unlisted sources get 0), or is a sequence assigned round-robin to the
    sources in code point order, null last. Each of the ``budgets`` is the size of one mix as a multiple of the
    corpus size; mixes are nested, so a smaller one is a subset of every larger one. Each source is capped at
    ``max_epochs`` times its size, and any shortfall is redistributed among the others by weight. ``size`` is
    a SQL expression for a document's size, such as a token count column. ``exact_rows`` is the maximum number
    of documents in a boundary bucket that is resolved in one step; it does not affect the result.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budgets: Sequence[float] = (1.0,)
    max_epochs: int = 1
    size: str = WORD_COUNT_EXPR
    seed: int = 0
    exact_rows: int = 100_000

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or not self.budgets
            or min(*weights, *self.budgets) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a recipe needs weights and budgets, none negative, and at least one epoch"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, source, budget`` for every row and budget.

    Documents are never split, so a source misses its target by at most half a document.
    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled. Rows with the same
    id and text, null ids included, share a sampling hash and count as one large document. Other columns are ignored,
    and empty input returns no rows. The result does not depend on row order or partitioning.
    """
    sizes = stage(
        docs.select(
            *named_exprs(
                doc_id=DOC_ID_EXPR, source="CAST(source AS STRING)", **_measures(config)
            )
        )
    )
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
        "budget",
    )
    return _with_copy_counts(sizes, sizes, config).selectExpr(*columns)


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, with all columns unchanged, as many times as ``plan_mix`` samples it. Requires a single budget."""
    if len(config.budgets) != 1:
        raise ValueError("a mix is applied for one budget at a time")
    wrapped = wrap_documents(docs, **_measures(config))
    with Scratch(docs.sparkSession) as scratch:
        with_copies = _with_copy_counts(
            wrapped, scratch.stage(wrapped.drop("document")), config
        )
    return unwrap_documents(
        with_copies.select(
            "document", *named_exprs(copy="explode(array_repeat(0, copies))")
        )
    )


def _measures(config: MixConfig) -> dict[str, str]:
    return {
        "source_key": _SOURCE_KEY,
        "size": f"greatest(CAST({config.size} AS BIGINT), 0L)",
        "draw": f"shiftrightunsigned(xxhash64({config.seed}L, {DOC_ID_EXPR}, {TEXT_EXPR}), {64 - _SAMPLE_HASH_BITS})",
    }


def _with_copy_counts(df: DataFrame, sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``df`` once per budget, with its source's quota and its number of ``copies``."""
    quotas = _compute_quotas(sizes, config)
    if is_small(quotas):
        joined = df.join(broadcast(quotas), "source_key")
    else:
        hot_keys = find_hot_keys(sizes, "source_key")
        salt = named_exprs(
            salt=f"if({is_in('source_key', hot_keys)}, int(draw % {get_shuffle_partitions(df)}), 0)"
        )
        joined = df.select("*", *salt).join(
            with_salt(quotas, "source_key", copied=hot_keys), ["source_key", "salt"]
        )
    return joined.select(
        "*", *named_exprs(copies="if(size = 0, 0, int(epochs) + int(draw < threshold))")
    )


def _compute_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the target, its full ``epochs`` and the hash ``threshold`` for the remainder, per source and budget."""
    with Scratch(sizes.sparkSession) as scratch:
        shift = _SAMPLE_HASH_BITS - _BITS_PER_LEVEL
        histogram = scratch.stage(
            _build_histogram(sizes, _SAMPLE_HASH_BITS, shift), like=sizes
        )
        sources = histogram.groupBy("source_key").agg(
            *named_exprs(source_size="sum(bucket_size)")
        )
        targets = scratch.stage(
            _allocate_targets(_assign_weights(sources, config.weights), config)
        )
        remainder_cols = named_exprs(
            bucket="0L", missing="try_mod(wanted, source_size)"
        )
        boundaries = scratch.stage(
            _refine_boundaries(
                targets.select("source_key", "budget", *remainder_cols), histogram
            )
        )
        while shift:
            has_large_bucket = not boundaries.filter(
                f"bucket_rows > {config.exact_rows}"
            ).isEmpty()
            next_shift = shift - _BITS_PER_LEVEL if has_large_bucket else 0
            bucketed = sizes.select(
                "*", *named_exprs(bucket=f"shiftright(draw, {shift})")
            )
            boundary_docs = bucketed.join(
                boundaries, ["source_key", "bucket"], "left_semi"
            )
            boundaries, shift = (
                scratch.stage(
                    _refine_boundaries(
                        boundaries, _build_histogram(boundary_docs, shift, next_shift)
                    )
                ),
                next_shift,
            )
        # The boundary bucket is now a single hash value. Include it if that brings the total closer to the target.
        quota_cols = named_exprs(
            epochs="wanted div nullif(source_size, 0)",
            threshold="bucket + int(2 * missing > bucket_size)",
        )
        quotas = targets.join(boundaries, ["source_key", "budget"], "left")
        return stage(
            quotas.select("source_key", "budget", "source_size", "target", *quota_cols)
        )


def _build_histogram(sizes: DataFrame, outer_shift: int, shift: int) -> DataFrame:
    buckets = named_exprs(
        outer_bucket=f"shiftright(draw, {outer_shift})",
        bucket=f"shiftright(draw, {shift})",
    )
    return sizes.groupBy("source_key", *buckets).agg(
        *named_exprs(bucket_size="sum(size)", bucket_rows="count(*)")
    )


def _refine_boundaries(boundaries: DataFrame, histogram: DataFrame) -> DataFrame:
    """Narrow each boundary bucket to the sub-bucket where the cumulative size first exceeds ``missing``."""
    outer_buckets = boundaries.selectExpr(
        "source_key", "budget", "bucket AS outer_bucket", "missing"
    )
    preceding_size = "sum(bucket_size) OVER (PARTITION BY source_key, budget ORDER BY bucket) - bucket_size"
    sub_buckets = histogram.join(
        outer_buckets, ["source_key", "outer_bucket"]
    ).withColumn("missing", expr(f"missing - ({preceding_size})"))
    return sub_buckets.filter("missing >= 0 AND missing < bucket_size").drop(
        "outer_bucket"
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = sql_literals(
            "1" if source is None else f"0{source}" for source in weights
        )
        weight_map = f"map_from_arrays(array({keys}), array({sql_literals(map(float, weights.values()))}))"
        return sources.select(
            "*",
            *named_exprs(
                weight=f"coalesce(try_element_at({weight_map}, source_key), 0D)"
            ),
        )
    weight_expr = (
        f"array({sql_literals(map(float, weights))})[int(place % {len(weights)})]"
    )
    return with_window_measures(
        sources, [], ["source_key"], place=sum_preceding("1")
    ).select(*sources.columns, *named_exprs(weight=weight_expr))


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each source's ``target`` per budget by water-filling: its weight times a common level, up to its cap.

    Sources reach their caps in order of cap / weight. Each source gives a candidate level, computed by assuming
    that only the sources before it are capped. No candidate exceeds the true level and one equals it, so the
    maximum is the level that iteratively redistributing the excess would converge to.
    """
    sources = sources.select(
        "*", *named_exprs(cap=f"{config.max_epochs} * if(weight > 0, source_size, 0)")
    )
    running_totals = with_window_measures(
        sources.select("*", *named_exprs(full_at="try_divide(cap, weight)")),
        [],
        ["full_at DESC", "source_key"],
        corpus_size=group_sum("source_size"),
        all_caps=group_sum("cap"),
        later_caps=sum_preceding("cap"),
        later_weight=sum_preceding("weight"),
    )
    budgets = sorted(set(map(float, config.budgets)))
    remaining = "corpus_size - (all_caps - later_caps - cap)"
    level_exprs = (
        f"coalesce(max(try_divide({literal(budget)} * {remaining}, later_weight + weight)), 0D)"
        for budget in budgets
    )
    levels = running_totals.selectExpr(*level_exprs).first()
    budget_levels = (
        f"arrays_zip(array({sql_literals(budgets)}), array({sql_literals(levels)}))"
    )
    with_levels = sources.selectExpr("*", f"inline({budget_levels}) AS (budget, level)")
    targets = with_levels.select(
        "source_key",
        "budget",
        "source_size",
        *named_exprs(target="least(double(cap), weight * level)"),
    )
    return targets.select("*", *named_exprs(wanted="bigint(round(target))"))
