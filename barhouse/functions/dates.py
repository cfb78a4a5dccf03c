"""Date and timestamp helpers. Results are in UTC regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from barhouse.functions.numbers import quotient, rounded_quotient

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS

ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"


def utc_now() -> datetime:
    """Return the current UTC time. Jobs call this once so all rows share a timestamp, even on task retries."""
    return datetime.now(timezone.utc)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null if the format or date is invalid."""
    return F.when(text.rlike(rf"^{ISO_DATE}\z"), text.try_cast("date"))


def period_number(instant: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    epoch_micros = F.unix_micros(instant)
    return quotient(
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)), period_micros
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY_MICROS).cast("int"))


def utc_hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_number(instant, HOUR_MICROS) * HOUR_MICROS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded to the nearest integer."""
    return rounded_quotient(micros_between(start, end), F.lit(SECOND_MICROS))


def month_number(day: Column | str) -> Column:
    """Return a date's year and month as a YYYYMM integer."""
    return F.year(day) * 100 + F.month(day)
