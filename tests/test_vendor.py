"""Tests for parsing vendor responses. All responses are synthetic, including the malformed ones."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from barhouse.schemas import BAR_FIELDS, VENDOR_DOWNLOADS, VENDOR_PANELS
from barhouse.sources import landing, vendor
from tests.support import (
    HEADER,
    NOON,
    TODAY,
    days_ago,
    make_download,
    make_dataframe,
    make_response_body,
    values,
)

TRADE_DATE = date(2026, 3, 9)
EXPECTED_BAR = (TRADE_DATE, 99, 102, 97, 100, 5000)


def make_downloads(spark, *bodies):
    return make_dataframe(
        spark,
        VENDOR_DOWNLOADS,
        [make_download(n, "AAA", body) for n, body in enumerate(bodies)],
    )


def bars(spark, body):
    return values(
        vendor.parse_responses(make_downloads(spark, body)), "trade_date", *BAR_FIELDS
    )


@pytest.mark.parametrize(
    "body",
    [
        f"{HEADER}\n2026-03-09,99,102,97,100,5000",
        f"{HEADER}\r\n\r\n2026-03-09,99,102,97,100,5000.9\r\n",
        "Date,Adj Close,Close,High,Low,Open,Volume\n2026-03-09,50,100,102,97,99,5e3",
        " open , HIGH,Low,Close,Volume, date \n 99 ,102,97,100,5000, 2026-03-09",
        "Datetime,Open|A,High|A,Low|A,Close|A,Volume|A\n2026-03-09T23:00:00-09:00,99,102,97,100,5000",
        f"{HEADER},Close\n2026-03-09,99,102,97,100,5000,1",
    ],
)
def test_parses_header_and_line_ending_variants(spark, body):
    assert bars(spark, body) == [EXPECTED_BAR]


def test_invalid_values_become_null_and_malformed_rows_are_dropped(spark):
    lines = [
        HEADER,
        "2026-03-01,n/a,2,1,123.456789,NaN",
        "2026-03-02,1,2,1,n/a,",
        "2026-03-03,1,2,1,NaN,5",
        "2026-03-04,1,2,1,,5",
        "2026-03-05,1,2,1,1",
        "2026-03-06,1,2,1,1,5,5",
        "2026-02-30,1,2,1,1,5",
    ]
    assert bars(spark, "\n".join(lines)) == [
        (date(2026, 3, 1), None, 2, 1, Decimal("123.4568"), None),
        (date(2026, 3, 2), 1, 2, 1, None, None),
    ]


def test_parsed_bars_include_download_metadata_and_line_number(spark):
    parsed_df = vendor.parse_responses(
        make_downloads(spark, f"{HEADER}\n\n2026-03-09,1,1,1,1,1")
    )
    assert values(parsed_df, "download_id", "batch_id", "symbol", "line_no") == [
        (0, "b", "AAA", 3)
    ]


def test_downloads_without_bars_are_classified_by_reason(spark):
    bodies = [
        None,
        HEADER,
        "Date,Open,Close\n2026-03-09,1,1",
        f"{HEADER}\ncut",
        make_response_body({TRADE_DATE: 1}),
    ]
    classified_df = vendor.classify_downloads(make_downloads(spark, *bodies))
    assert values(classified_df, "download_id", "verdict", "missing", "bars") == [
        (0, "error", None, 0),
        (1, "empty", None, 0),
        (2, "missing_columns", "high,low,volume", 0),
        (3, "no_bars", None, 0),
        (4, "ok", None, 1),
    ]


def test_table_input_is_cast_to_same_types_as_text_input(spark):
    input_df = spark.sql(
        """VALUES (TIMESTAMP_NTZ '2026-03-09 15:30:00', 99D, 102D, 97D, 100.00004D, 5000.9D),
                  (TIMESTAMP_NTZ '2026-03-10 15:30:00', 99D, 102D, 97D, double('NaN'), 1D)"""
    ).toDF("Datetime", "Open", "High", "Low", "Close|A.X", " Volume")
    assert values(vendor.parse_table(input_df), "trade_date", *BAR_FIELDS) == [
        EXPECTED_BAR
    ]
    assert vendor.parse_table(input_df.drop(" Volume")).isEmpty()


def test_parse_panels_skips_symbols_with_missing_columns_or_no_trades(spark):
    columns = [f"{field}|{symbol}" for symbol in ("A", "a") for field in BAR_FIELDS]
    body = "\n".join(
        [
            ",".join(["Date", *columns, "Close|B"]),
            "2026-03-09,99,102,97,100,5000,,,,,,7",
        ]
    )
    parsed_df = vendor.parse_panels(
        make_dataframe(spark, VENDOR_PANELS, [{"panel_id": 1, "body": body}])
    )
    assert values(parsed_df, "symbol", "trade_date", *BAR_FIELDS) == [
        ("A", *EXPECTED_BAR)
    ]


def test_responses_round_trip_through_landing_folder_byte_for_byte(spark, folder):
    bodies = [
        "",
        "﻿é\r\n物産",
        make_response_body({TODAY: 1}),
        make_response_body({TODAY: 2, days_ago(8): 3}) + "\n",
    ]
    folder = folder / "with space"
    for _ in range(2):
        landing.land_responses(make_downloads(spark, *bodies, None), folder)

    files = sorted(Path(folder.path).rglob("*.csv"), key=lambda file: file.name)
    assert [file.read_bytes() for file in files] == [body.encode() for body in bodies]
    landed_df = landing.read_landed_responses(folder)
    assert values(landed_df, "download_id", "body") == list(enumerate(bodies))

    scanned_df = landing.scan_landing(folder)
    assert values(scanned_df, "trade_date", "close", "download_id", "deliveries") == [
        (TODAY, 2, 3, 2)
    ]
    assert values(landing.skipped_table(folder).read(), "download_id") == [0, 1]


def test_date_range_scan_prunes_partitions(spark, folder):
    downloads = [
        make_download(
            age,
            "AAA",
            make_response_body({TODAY: age}),
            fetched_at=NOON - timedelta(days=age),
        )
        for age in (1, 2, 3)
    ]
    landing.land_responses(make_dataframe(spark, VENDOR_DOWNLOADS, downloads), folder)
    assert all(
        str(days_ago(3)) not in file
        for file in landing.read_landed_responses(folder, days_ago(2)).inputFiles()
    )
    assert values(
        landing.scan_landing(folder, until=days_ago(2)), "close", "deliveries"
    ) == [(2, 2)]
    assert landing.scan_landing(folder, since=TODAY).isEmpty()
