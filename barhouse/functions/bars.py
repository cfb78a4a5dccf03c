"""Row-level validation rules for bars, shared by staging, the quality gate, audits and the stream monitor.

A comparison with null is not a violation: it evaluates to null, which filters and
``count_if`` treat as false.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from barhouse.schemas import PRICE_FIELDS
from barhouse.settings import EXTREME_MOVE_PERCENT


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return reduce(or_, (F.isnull(name) for name in columns))


def has_non_positive_price() -> Column:
    """Check whether open, high, low or close is zero or negative."""
    return F.least(*PRICE_FIELDS) <= 0


def has_inconsistent_range() -> Column:
    """Check whether any price is above the bar's high or below its low."""
    return (F.greatest(*PRICE_FIELDS) > F.col("high")) | (
        F.least(*PRICE_FIELDS) < F.col("low")
    )


def is_extreme_move() -> Column:
    """Check whether the absolute daily return exceeds the extreme-move threshold."""
    return F.abs("daily_return") > EXTREME_MOVE_PERCENT


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none matches."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def count_rule_matches(rules: Mapping[str, Column]) -> list[Column]:
    """Return one aggregate per rule that counts matching rows, aliased to the rule's name."""
    return [F.count_if(condition).alias(name) for name, condition in rules.items()]
