"""Running aggregates over ordered groups of any size.

A window function sends a whole group to one task, which fails when a reseller or a region accounts for a third
of the rows. Instead, rows are range-partitioned by (group, order) into evenly sized slices. Each slice is
aggregated independently, and groups that span a slice boundary are combined with the other slices' totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, desc

from martlet.functions.expressions import is_in, named_exprs
from martlet.operators.skew import find_hot_keys
from martlet.sources.scratch import stage

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate, with a SQL template that merges a slice's ``{local}`` result and the ``{carried}`` total."""

    function: str
    value: str
    frame: str
    combine: str


def sum_preceding(value: str) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
    return WindowMeasure(
        "sum",
        value,
        _PRECEDING_ROWS_FRAME,
        "coalesce({local}, 0) + coalesce({carried}, 0)",
    )


def max_preceding(value: str) -> WindowMeasure:
    """Return a measure for the maximum ``value`` over the group's preceding rows."""
    return WindowMeasure(
        "max", value, _PRECEDING_ROWS_FRAME, "greatest({local}, {carried})"
    )


def min_preceding(value: str) -> WindowMeasure:
    """Return a measure for the minimum ``value`` over the group's preceding rows."""
    return WindowMeasure(
        "min", value, _PRECEDING_ROWS_FRAME, "least({local}, {carried})"
    )


def group_sum(value: str) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over the whole group."""
    return WindowMeasure("sum", value, _ALL_ROWS_FRAME, "coalesce({carried}, {local})")


def with_window_measures(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure to ``rows``.

    ``order_by`` lists columns, each optionally followed by `` DESC``, that uniquely identify a row within its
    group. An empty ``group_by`` treats all rows as one group. The slices are materialized because their
    boundaries come from sampling and must be the same for every downstream step.
    """
    sort_cols = [
        desc(term.removesuffix(" DESC")) if term.endswith(" DESC") else asc(term)
        for term in order_by
    ]
    partitioned = stage(
        rows.repartitionByRange(*group_by, *sort_cols).select(
            "*", *named_exprs(slice="spark_partition_id()")
        )
    )
    partitioned = partitioned.select(
        "*", *named_exprs(group_key=f"struct({', '.join(group_by) or '0'})")
    )

    measure_cols = _build_measure_columns(
        ["slice", *group_by], order_by, measures, carried="carried_{}"
    )
    # At most two groups per slice have carry totals, so the broadcast size is bounded by the partition count.
    carry_totals = broadcast(_compute_carry_totals(partitioned, measures))
    return partitioned.join(carry_totals, ["slice", "group_key"], "left").select(
        *rows.columns, *measure_cols
    )


def with_window_measures_by_key(
    rows: DataFrame, key: str, order_by: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add measures over many mostly small groups. Hot keys use ``with_window_measures``; the rest use a plain window."""
    rows = stage(rows)
    hot_keys = find_hot_keys(rows, key)
    is_hot = f"coalesce({is_in(key, hot_keys)}, false)"
    non_skewed = rows.filter(f"NOT {is_hot}").select(
        "*", *_build_measure_columns([key], order_by, measures, carried="NULL")
    )
    return (
        non_skewed.union(
            with_window_measures(rows.filter(is_hot), [key], order_by, **measures)
        )
        if hot_keys
        else non_skewed
    )


def _build_measure_columns(
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
    carried: str,
) -> list:
    """Build each measure's window column, merged with ``carried``, a SQL template where ``{}`` is the measure name."""
    window_spec = f"PARTITION BY {', '.join(group_by)} ORDER BY {', '.join(order_by)}"
    measure_exprs = {
        name: measure.combine.format(
            local=f"{measure.function}({measure.value}) OVER ({window_spec} {measure.frame})",
            carried=carried.format(name),
        )
        for name, measure in measures.items()
    }
    return named_exprs(**measure_exprs)


def _compute_carry_totals(
    partitioned: DataFrame, measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute every measure across slices for the first and last group of each slice."""
    boundaries = partitioned.groupBy("slice").agg(
        *named_exprs(first_group="min(group_key)", last_group="max(group_key)")
    )
    slice_totals = (
        partitioned.join(broadcast(boundaries), "slice")
        .filter("group_key = first_group OR group_key = last_group")
        .groupBy("slice", "group_key")
        .agg(
            *named_exprs(
                **{
                    name: f"{measure.function}({measure.value})"
                    for name, measure in measures.items()
                }
            )
        )
    )
    carry_exprs = {
        f"carried_{name}": f"{measure.function}({name}) OVER (PARTITION BY group_key ORDER BY slice {measure.frame})"
        for name, measure in measures.items()
    }
    return slice_totals.select("slice", "group_key", *named_exprs(**carry_exprs))
