"""Date gap filling for daily and monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.functions.expressions import named_exprs


def fill_calendar(totals: DataFrame, date_col: str, unit: str) -> DataFrame:
    """Add a row of zeros for each ``DAY`` or ``MONTH`` missing between the first and last dates.

    ``totals`` must have one row per date in ``date_col``, with counts in all other columns. Its size
    is bounded by the date range, so an unpartitioned window is safe.
    """
    step = f"INTERVAL 1 {unit}"
    expanded = totals.select(
        "*",
        *named_exprs(
            span_end=f"coalesce(lead({date_col}) OVER (ORDER BY {date_col}) - {step}, {date_col})"
        ),
    ).select(
        "*", *named_exprs(filled=f"explode(sequence({date_col}, span_end, {step}))")
    )
    count_exprs = {
        column: f"if(filled = {date_col}, {column}, 0)"
        for column in totals.columns
        if column != date_col
    }
    return expanded.select(*named_exprs(**{date_col: "filled"}, **count_exprs))
