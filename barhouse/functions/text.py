"""String normalisation for matching and displaying symbols and sectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barhouse.settings import STOCK_TEXT_LIMITS, UNCLASSIFIED


def symbol_lookup(typed: Column | str) -> Column:
    """Trim and upper-case a user-entered symbol for lookup. Return null if it is blank or too long."""
    trimmed = F.trim(typed)
    return F.when(
        F.length(trimmed).between(1, STOCK_TEXT_LIMITS["symbol"]), F.upper(trimmed)
    )


def blank_to_null(text: Column | str) -> Column:
    """Trim spaces from a string, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def sector_label() -> Column:
    """Return the ``sector`` column for reports, with nulls replaced by ``UNCLASSIFIED``."""
    return F.coalesce("sector", F.lit(UNCLASSIFIED)).alias("sector")
