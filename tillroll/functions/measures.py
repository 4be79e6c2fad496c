"""SQL expressions for sums, exact ratios and date truncation, shared by the marts and reports."""

MONEY_TYPE = "decimal(38,2)"


def sum_units(expr: str) -> str:
    """Sum an integer expression, returning 0 if there are no non-null values."""
    return f"coalesce(sum({expr}), 0)"


def widen_units(expr: str) -> str:
    """Cast an integer to a wide decimal so sums cannot overflow. Cast back after filtering out excluded rows."""
    return f"CAST({expr} AS decimal(28,0))"


def sum_money(expr: str) -> str:
    """Sum a monetary expression, returning 0 if there are no non-null values."""
    return money_or_zero(f"sum({expr})")


def money_or_zero(expr: str) -> str:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return f"coalesce(CAST({expr} AS {MONEY_TYPE}), 0.00)"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return the exact quotient rounded once, half away from zero, or null if the denominator is 0.

    Spark divides high-precision decimals at scale 6, so ``round(a / b, 2)`` rounds twice and turns
    100.00 / 20001 into 0.01. Subtracting the remainder first makes the division exact.
    Both operands may have up to two decimal places, and the result up to six.
    """
    scale_factor = 10**scale
    abs_denominator = f"abs(CAST(nullif({denominator}, 0) AS {MONEY_TYPE}))"
    adjusted_numerator = f"(abs(CAST({numerator} AS {MONEY_TYPE})) * {2 * scale_factor} + {abs_denominator})"
    scaled_quotient = f"({adjusted_numerator} - {adjusted_numerator} % (2 * {abs_denominator})) / (2 * {abs_denominator})"
    sign = f"if(({numerator} < 0) = ({denominator} < 0), 1, -1)"
    return f"CAST({scaled_quotient} * {sign} / {scale_factor} AS decimal(38,{scale}))"


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'MM')"
