"""Tests for column expressions, using Python's exact arithmetic as the reference."""

from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barhouse.functions.dates import (
    parse_iso_date,
    seconds_between,
    utc_date,
    utc_hour_start,
)
from barhouse.functions.numbers import parse_price, parse_volume, rounded_quotient
from barhouse.functions.text import symbol_lookup
from barhouse.schemas import LONG, TEXT, TIMESTAMP, table
from tests.support import NOON, make_dataframe, values

NUMERIC_STRINGS = st.from_regex(
    r"[+-]?[0-9]{1,21}(\.[0-9]{0,25})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)


def evaluate(spark, column_fn, inputs, data_type=TEXT):
    input_df = make_dataframe(
        spark, table(given=data_type), [{"given": value} for value in inputs]
    )
    return dict(
        values(
            input_df.withColumn("result", column_fn(F.col("given"))), "given", "result"
        )
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(NUMERIC_STRINGS, min_size=10, max_size=20))
def test_parses_numeric_strings_exactly(spark, texts):
    with localcontext(prec=200, rounding=ROUND_HALF_UP):
        prices = {text: round(Decimal(text), 4) for text in texts}
    volumes = {text: int(Decimal(text)) for text in texts}
    assert evaluate(spark, parse_price, texts) == {
        text: price if abs(price) < 10**10 else None for text, price in prices.items()
    }
    assert evaluate(spark, parse_volume, texts) == {
        text: volume if -(2**63) <= volume < 2**63 else None
        for text, volume in volumes.items()
    }


def test_malformed_numeric_strings_parse_to_null(spark):
    texts = [
        "",
        ".",
        "-",
        "inf",
        "Infinity",
        "NaN",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "5\n",
        "\t5",
        "٣",
    ]
    for parse in (parse_price, parse_volume):
        assert set(evaluate(spark, parse, texts).values()) == {None}


def test_parses_extreme_exponents_and_long_fractions(spark):
    cases = {
        "1e999999999": (None, None),
        "1e-999999999": (0, 0),
        "0e999": (0, 0),
        "0." + "9" * 60: (1, 0),
        "0" * 60 + "1.5": (Decimal("1.5"), 1),
        "-9223372036854775808.9": (None, -(2**63)),
    }
    prices, volumes = (
        evaluate(spark, parse, cases) for parse in (parse_price, parse_volume)
    )
    assert {text: (prices[text], volumes[text]) for text in cases} == cases


def test_quotient_rounds_half_away_from_zero(spark):
    actual = evaluate(
        spark,
        lambda numerator: rounded_quotient(numerator, F.lit(4)),
        range(-7, 8),
        LONG,
    )
    assert list(actual.values()) == [-2, -2, -1, -1, -1, -1, 0, 0, 0, 1, 1, 1, 1, 2, 2]


def test_parses_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2026-02-29",
        "2026-3-1",
        "0000-01-01",
        "2026-03-01 ",
        "2026-03-01\n",
        "2026",
    ]
    actual = evaluate(spark, parse_iso_date, texts)
    assert {text: day for text, day in actual.items() if day} == {
        "2024-02-29": date(2024, 2, 29)
    }


def test_truncates_to_utc_date_and_hour_including_pre_epoch(spark):
    timestamps = [
        NOON.replace(hour=23, minute=59),
        datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),
    ]
    assert evaluate(spark, utc_date, timestamps, TIMESTAMP) == {
        ts: ts.date() for ts in timestamps
    }
    hours = evaluate(spark, utc_hour_start, timestamps, TIMESTAMP)
    assert hours == {ts: ts.replace(minute=0) for ts in timestamps}


def test_durations_round_to_whole_seconds(spark):
    end_times = [
        NOON + timedelta(seconds=seconds) for seconds in (-1.5, 0.499999, 0.5, 61)
    ]
    actual = evaluate(
        spark, lambda end: seconds_between(F.lit(NOON), end), end_times, TIMESTAMP
    )
    assert list(actual.values()) == [-2, 0, 1, 61]


def test_symbol_length_is_validated_before_uppercasing(spark):
    cases = {" abc ": "ABC", "ß" * 20: "SS" * 20, "x" * 21: None, "  ": None}
    assert evaluate(spark, symbol_lookup, cases) == cases
