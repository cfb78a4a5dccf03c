"""End-to-end tests that build a warehouse through the CLI and run dashboard queries with WarehouseReader."""

import pytest

from barhouse.cli import main
from barhouse.serving.reader import WarehouseReader
from barhouse.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    TODAY,
    days_ago,
    make_download,
    collect_records,
    make_response_body,
    make_stock,
    write_tables,
)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    stocks = [
        make_stock(1, "UP", sector="Banks", company_name="Upland Savings"),
        make_stock(2, "Down", sector="Banks"),
        make_stock(3, "FLAT", sector="Metals"),
        make_stock(4, "SILENT"),
        make_stock(5, "GONE", is_active=False),
    ]
    downloads = [
        make_download(
            n,
            symbol,
            make_response_body({days_ago(100): 100, days_ago(1): 100, TODAY: close}),
        )
        for n, (symbol, close) in enumerate(
            {"UP": 110, "Down": 96, "FLAT": 100}.items()
        )
    ]
    watchlist_additions = [
        {
            "call_id": n,
            "user_id": 7,
            "requested_at": NOON.replace(minute=n),
            "symbol": symbol,
        }
        for n, symbol in enumerate(["up", "gone"])
    ]
    requests = [{**addition, "route": "watch_add"} for addition in watchlist_additions]
    input_dir = tmp_path_factory.mktemp("inputs")
    return write_tables(
        input_dir, stocks=stocks, vendor_downloads=downloads, api_requests=requests
    )


@pytest.fixture(scope="module")
def location(spark, inputs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    for job in ("bootstrap", "watchlists"):
        assert (
            main(
                [job, "--inputs", inputs, "--warehouse", path, f"--today={TODAY}"],
                spark,
            )
            == 0
        )
    return path


@pytest.fixture(scope="module")
def reader(spark, location):
    return WarehouseReader(Warehouse(spark, location), TODAY)


def shown(df, column="symbol"):
    return [row[column] for row in collect_records(df)]


def test_lists_are_sorted_in_display_order(reader):
    assert shown(reader.stock_list(sort_by="return", order="desc")) == [
        "UP",
        "FLAT",
        "Down",
        "SILENT",
    ]
    assert shown(reader.stock_list(sector="Banks")) == ["Down", "UP"]
    assert shown(reader.top_movers(1)) == ["UP", "Down"]
    assert shown(reader.sector_summary(), "avg_daily_return") == [3, 0]
    assert shown(reader.sector_options(), "sector") == ["Banks", "Metals"]
    assert shown(reader.search(" SAVINGS")) == ["UP"]
    assert shown(reader.latest_snapshot(), "volume") == [100] * 3


def test_symbol_lookup_is_case_insensitive(reader):
    assert shown(reader.stock_detail(" down "), "close") == [96]
    assert shown(reader.stock_detail("gone"), "close") == [None]
    assert shown(reader.stock_detail("nope")) == []
    assert shown(reader.price_history("up"), "close") == [100, 110]
    assert shown(reader.price_history("up", 100), "close") == [100, 100, 110]


def test_returns_watchlist_and_addable_stocks_for_user(reader):
    assert shown(reader.watchlist(7)) == ["GONE", "UP"]
    assert shown(reader.addable_stocks(7)) == ["Down", "FLAT", "SILENT"]


def test_reports_run_status_quality_and_freshness(reader):
    assert shown(reader.recent_runs(), "status") == ["PARTIAL"]
    assert shown(reader.latest_quality(3), "total_checks") == [3] * 3
    assert shown(reader.freshness(), "is_stale") == [False]


@pytest.mark.parametrize(
    "read, arguments",
    [
        ("stock_list", ("", "volume")),
        ("stock_list", ("", "close", "up")),
        ("stock_detail", (" ",)),
        ("price_history", ("UP", 3651)),
        ("top_movers", (21,)),
        ("recent_runs", (0,)),
        ("latest_quality", (201,)),
    ],
)
def test_rejects_invalid_parameters(reader, read, arguments):
    with pytest.raises(ValueError):
        getattr(reader, read)(*arguments)


def test_exit_codes_distinguish_failed_jobs_from_rejected_requests(
    spark, inputs, location, tmp_path
):
    assert main(["gate", "--warehouse", str(tmp_path)], spark) == 1
    assert (
        main(
            ["daily", "--inputs", inputs, "--warehouse", location, "--start=soon"],
            spark,
        )
        == 2
    )


def test_query_command_writes_output_for_requested_date(spark, inputs, tmp_path):
    output_path = str(tmp_path / "result")
    arguments = [
        "query",
        "warehouse_freshness",
        "--inputs",
        inputs,
        "--output",
        output_path,
    ]
    assert main([*arguments, f"--today={days_ago(10)}"], spark) == 0
    assert min(shown(spark.read.parquet(output_path), "as_of")) == days_ago(10)
