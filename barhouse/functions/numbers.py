"""Exact arithmetic on scale-4 decimals, and strict parsing of numeric strings.

All rounding is half away from zero. Sums and means use *ticks*, fixed-point longs in units of
0.0001, which are exact, need rounding only once and are much cheaper than decimals.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from barhouse.schemas import PERCENT, PRICE

TICKS_PER_UNIT = 10_000

# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER_PATTERN = r"^([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"


def to_ticks(amount: Column | str) -> Column:
    """Convert a scale-4 decimal to integer ticks."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return (amount * TICKS_PER_UNIT).cast("long")


def from_ticks(ticks: Column, decimal_type: DecimalType) -> Column:
    """Convert integer ticks to a scale-4 decimal."""
    return (ticks * (Decimal(1) / TICKS_PER_UNIT)).cast(decimal_type)


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_quotient(total: Column, count: Column) -> Column:
    """Round ``total / count`` to the nearest integer. Requires a positive count or a null total."""
    return quotient(total * 2, count) - quotient(total, count)


def mean_ticks(ticks: Column | str) -> Column:
    """Aggregate non-null values to their mean, rounded to the nearest tick."""
    return rounded_quotient(F.sum(ticks), F.count(ticks))


def mean_percent(percent: Column | str) -> Column:
    """Aggregate non-null percentages to their mean, rounded to four decimal places."""
    return from_ticks(mean_ticks(to_ticks(percent)), PERCENT)


def has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values, without the rounding error of a variance test."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Compute a group's Pearson correlation, returning null instead of failing if either column is constant."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.covar_pop(x, y) / F.sqrt(F.var_pop(x) * F.var_pop(y)),
    )


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def percent_change(
    new: Column, old: Column, decimal_type: DecimalType = PERCENT
) -> Column:
    """Return the percent change from ``old`` to ``new``, or null if it is undefined or overflows."""
    return F.try_divide((new - old) * 100, old).try_cast(decimal_type)


def parse_price(text: Column) -> Column:
    """Parse a decimal string as a price, returning null on invalid input or overflow."""
    # Check for underflow as a double first, because an exponent such as e-999999999 stalls a decimal cast.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-6
    price = F.when(is_near_zero, F.lit(0).cast(PRICE)).otherwise(text.try_cast(PRICE))
    return F.when(text.rlike(_NUMBER_PATTERN), price)


def parse_volume(text: Column) -> Column:
    """Parse a decimal string as a long, truncating toward zero. Return null on invalid input or overflow.

    The decimal point is shifted with string operations because a numeric cast would round long fractions.
    """
    sign, int_digits, frac_digits, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    point_position = F.length(int_digits) + F.coalesce(
        exponent.try_cast("int"), F.lit(0)
    )
    truncated = F.concat(
        sign, F.lit("0"), F.rpad(F.concat(int_digits, frac_digits), point_position, "0")
    )
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(text.rlike(r"^\d{1,18}\z"), text.cast("long"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(magnitude < 0.5, 0)
        .when(magnitude < 1e19, truncated.try_cast("long"))
    )


def zero_if_null(name: str) -> Column:
    """Replace nulls with 0 in the named count column, such as after an outer join."""
    return F.coalesce(name, F.lit(0)).alias(name)
