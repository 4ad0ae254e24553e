"""Exact decimal arithmetic for monetary amounts and published ratios.

Doubles can round ties incorrectly (2.01 / 2 gives 1.00), so rounding is done on decimals, half
away from zero. Division by zero returns null.
"""

MONEY_TYPE = "decimal(20,2)"


def cast_money(amount: str) -> str:
    """Cast ``amount`` to the decimal type used for monetary columns."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def rounded_ratio(numerator: str, count: str, places: int = 2) -> str:
    """Divide a sum with at most six decimal places by an integer count, rounding once.

    Nested sums widen to precision 38, and dividing those leaves a scale of only 6, which would cause
    double rounding. Narrowing the numerator first gives the quotient a scale of 16.
    """
    return cast_money(
        f"round(try_divide(CAST({numerator} AS decimal(28,6)), {count}), {places})"
    )


def rounded_mean(value: str, places: int = 2) -> str:
    """Return an aggregate expression for the mean of the non-null values, rounded once."""
    return rounded_ratio(f"sum({value})", f"count({value})", places)


def format_percent(numerator: str, denominator: str) -> str:
    """Format ``numerator / denominator`` as a percentage string such as ``50.00%``."""
    return f"concat(CAST({rounded_ratio(f'100 * ({numerator})', denominator)} AS string), '%')"


def fraction(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as an unrounded double."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
