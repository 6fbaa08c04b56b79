"""Numeric parsing and monetary arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts alone would also accept tabs, "1d", "0x1p3" and "NaN".
INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

MONEY_DECIMALS = 4


def parse_integer(column: str, data_type: str) -> Column:
    """Parse an integer, allowing a sign and surrounding spaces.

    Returns null if the value is malformed or overflows `data_type`.
    """
    return _cast_if_matches(column, INTEGER_PATTERN, data_type)


def parse_decimal(column: str) -> Column:
    """Parse a decimal number as a double, allowing an exponent and surrounding spaces.

    Returns null if the value is malformed or not finite.
    """
    return finite_or_null(_cast_if_matches(column, DECIMAL_PATTERN, "double"))


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    quoted = f"`{column}`"
    # Most values start with 1-9 and end in a digit. The cast validates those without the regex.
    fast_path = f"{quoted} >= '1' AND {quoted} < ':' AND contains('0123456789', substring({quoted}, -1))"
    return F.expr(
        f"if(({fast_path}) OR {quoted} RLIKE r'{pattern}', try_cast({quoted} AS {data_type}), NULL)"
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Zero times infinity is NaN. Without a branch, Spark evaluates `number` only once.
    return F.nanvl(number + 0.0 * number, F.lit(None).cast("double"))


def line_revenue() -> Column:
    """Return `qty` times `unit_price` without rounding, or null if either is null."""
    return F.col("qty") * F.col("unit_price")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def round_money(amount: Column | str) -> Column:
    """Round an amount for comparison, so floating-point summation order does not affect ranks."""
    return F.round(amount, MONEY_DECIMALS)
