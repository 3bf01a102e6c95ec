"""Exact decimal arithmetic and formatting for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    try_divide,
    try_multiply,
    when,
)

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,4)"
_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def extended_price(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price without precision loss for any 64-bit quantity."""
    return quantity.cast(_INTEGER_DECIMAL_TYPE) * price


def line_total(quantity: Column, price: Column, discount: Column) -> Column:
    """Return quantity * price * (1 - discount), rounded once to four places, or null on overflow.

    Direct multiplication needs more than 38 digits, so Spark would first round to six places and
    0.00004999 would become 0.0001. Scaling by 10,000 avoids this double rounding.
    """
    scaled_factor = ((1 - discount) * 10_000).cast(_INTEGER_DECIMAL_TYPE)
    scaled_total = try_multiply(
        extended_price(quantity, price), scaled_factor
    ).try_cast("decimal(18,0)")
    return (scaled_total * lit(Decimal("0.0001"))).cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_amounts_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def sum_counts_or_zero(count: Column | str) -> Column:
    """Sum integer counts, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_score(score_sum: Column, count: Column) -> Column:
    """Return the mean of scores in [-1, 1] to three places. Decimal division keeps rounding ties exact."""
    return try_divide(
        score_sum.cast(_INTEGER_DECIMAL_TYPE), count.cast(_INTEGER_DECIMAL_TYPE)
    ).cast("decimal(4,3)")


def strip_thousands_separators(number: Column | str) -> Column:
    """Remove thousands separators from a numeric string."""
    return replace(number, lit(","))


def format_money(amount: Column) -> Column:
    """Format an amount as '$1,234.50', rounding half cents away from zero."""
    return concat(lit("$"), format_number(F.round(amount, 2), 2))


def format_discount(fraction: Column) -> Column:
    """Format a discount as an integer percentage (rounded half to even), or '-' for no discount."""
    percent = bround(fraction * 100).cast("bigint").cast("string")
    return when(fraction == 0, "-").otherwise(concat(percent, lit("%")))
