"""Tests for streaming job output after each micro-batch: late data, duplicates, and mid-batch failures."""

from datetime import datetime, timedelta, timezone
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barhouse import schemas
from barhouse.queries import streams
from barhouse.sources import replay, stored_table
from barhouse.sources.files import Folder
from barhouse.streaming.corrections import CorrectionAlertStream
from barhouse.streaming.ingest import IngestStream
from barhouse.streaming.landing_monitor import LandingMonitor
from barhouse.streaming.metrics import MetricsStream
from barhouse.streaming.run_checks import RunCheckMatcher
from barhouse.streaming.silences import DeliveryGapTracker
from barhouse.streaming.watchlists import WatchlistStream
from tests.support import (
    NOON,
    TODAY,
    make_arrow_table,
    assert_matches_sql,
    days_ago,
    make_download,
    make_dataframe,
    make_raw_row,
    make_response_body,
    make_stock,
    values,
)


@pytest.fixture
def stocks(spark):
    return make_dataframe(
        spark, schemas.STOCKS, [make_stock(1, "AAA"), make_stock(2, "BBB")]
    )


def make_stream_feeder(job, *input_schemas):
    """Return a function that writes rows to each of a job's input streams and runs the job until it is idle."""
    input_dirs = [job.folder / f"inbox-{index}" for index in range(len(input_schemas))]
    sources = [
        replay.read_file_stream(input_dir, schema)
        for input_dir, schema in zip(input_dirs, input_schemas)
    ]
    file_numbers = count()

    def feed(*rows_per_stream):
        for input_dir, schema, rows in zip(input_dirs, input_schemas, rows_per_stream):
            pq.write_table(
                make_arrow_table(schema, rows),
                f"{input_dir.path}/{next(file_numbers)}.parquet",
            )
        query = job.start(*sources)
        query.awaitTermination()
        return query.lastProgress

    return feed


def crash_before_commit(job, feed, *rows_per_stream):
    """Feed rows to a job and make it fail after applying the micro-batch but before Spark commits it."""
    original_apply = job.apply

    def apply_and_fail(batch_df):
        original_apply(batch_df)
        raise RuntimeError("power cut")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException):
        feed(*rows_per_stream)
    job.apply = original_apply


def hours_after_noon(hours):
    return NOON + timedelta(hours=hours)


@pytest.mark.parametrize(
    "name", [name for name in dir(streams) if name.startswith("stream_")]
)
def test_results_are_independent_of_arrival_order(
    spark, awkward_dir, monkeypatch, name
):
    def assign_batch_by_hash(df, _time_column, num_batches):
        return F.pmod(F.xxhash64(df.columns[0]), F.lit(num_batches))

    monkeypatch.setattr(replay, "arrival_number", assign_batch_by_hash)
    monkeypatch.setattr(stored_table, "MAX_PIECES", 1)
    assert_matches_sql(getattr(streams, name)(spark, awkward_dir), awkward_dir, name)


def test_ingest_keeps_latest_fetched_bar_regardless_of_arrival_order(
    spark, folder, stocks
):
    job = IngestStream(folder, stocks, TODAY)
    job.seed(
        make_dataframe(
            spark,
            schemas.RAW_PRICES,
            [make_raw_row(n, "AAA", days_ago(n), 1) for n in (0, 1, 40)],
        )
    )
    feed = make_stream_feeder(job, schemas.VENDOR_DOWNLOADS)

    crash_before_commit(
        job,
        feed,
        [make_download(2, "AAA", make_response_body({TODAY: 20, days_ago(40): -1}))],
    )
    feed([make_download(1, "AAA", make_response_body({TODAY: 10, days_ago(40): 10}))])
    clean_rows = values(job.clean.read(), "trade_date", "close", "download_id")
    assert clean_rows == [(days_ago(1), 1, None), (TODAY, 20, 2)]


def test_metrics_handle_late_superseded_and_retracted_bars(folder, stocks):
    job = MetricsStream(folder, stocks, TODAY)
    feed = make_stream_feeder(job, schemas.RAW_PRICES)

    def read_daily_returns():
        return values(job.metrics.read(), "close", "daily_return")

    initial_rows = [
        make_raw_row(5, "AAA", days_ago(90), 10),
        make_raw_row(6, "AAA", TODAY, 40),
    ]
    feed([*initial_rows, make_raw_row(7, "BBB", TODAY, 1)])
    assert read_daily_returns() == [(1, None), (10, None), (40, 300)]
    crash_before_commit(
        job,
        feed,
        [make_raw_row(8, "AAA", days_ago(45), 20), make_raw_row(1, "AAA", TODAY, 7)],
    )
    assert read_daily_returns() == [(1, None), (10, None), (20, 100), (40, 100)]
    feed([make_raw_row(9, "AAA", days_ago(90), None)])
    assert read_daily_returns() == [(1, None), (20, None), (40, 100)]


def test_future_dated_bar_is_published_once_trade_date_is_reached(folder, stocks):
    ingest_job = IngestStream(folder / "ingest", stocks, days_ago(1))
    metrics_job = MetricsStream(folder / "metrics", stocks, days_ago(1))
    feed_downloads = make_stream_feeder(ingest_job, schemas.VENDOR_DOWNLOADS)
    feed_raw_prices = make_stream_feeder(metrics_job, schemas.RAW_PRICES)

    def feed_and_read_stock_ids(row_id, symbol):
        feed_downloads([make_download(row_id, symbol, make_response_body({TODAY: 5}))])
        feed_raw_prices([make_raw_row(row_id, symbol, TODAY, 5)])
        return [
            values(table.read(), "stock_id")
            for table in (ingest_job.clean, metrics_job.metrics)
        ]

    assert feed_and_read_stock_ids(1, "AAA") == [[], []]
    ingest_job.today = metrics_job.today = TODAY
    assert feed_and_read_stock_ids(2, "BBB") == [[1, 2], [1, 2]]


def test_hourly_counts_include_very_late_rows_and_are_idempotent_on_retry(folder):
    job = LandingMonitor(folder)
    feed = make_stream_feeder(job, schemas.RAW_PRICES)

    feed(
        [
            make_raw_row(1, "AAA", TODAY, 1),
            make_raw_row(2, "AAA", TODAY, 1, ingested_at=hours_after_noon(2400)),
        ]
    )
    crash_before_commit(job, feed, [make_raw_row(3, "AAA", TODAY, None)])
    feed()
    counts = values(
        job.counts.read(), "hour_start", "row_count", "null_close", "backdated"
    )
    assert counts == [(NOON, 2, 1, 0), (hours_after_noon(2400), 1, 0, 1)]


def test_late_rows_split_and_remove_delivery_gaps(folder):
    job = DeliveryGapTracker(folder)
    feed = make_stream_feeder(job, schemas.RAW_PRICES)

    def feed_and_read_gaps(*deliveries):
        feed(
            [
                make_raw_row(0, symbol, TODAY, 1, ingested_at=hours_after_noon(hours))
                for symbol, hours in deliveries
            ]
        )
        return values(job.silences(), "symbol", "silent_from", "resumed_at")

    assert feed_and_read_gaps(("A", 0), ("A", 360), ("B", 0)) == [
        ("A", NOON, hours_after_noon(360)),
        ("B", NOON, None),
    ]
    assert feed_and_read_gaps(("A", 180), ("B", 120), ("B", 240)) == [
        ("A", NOON, hours_after_noon(180)),
        ("A", hours_after_noon(180), hours_after_noon(360)),
    ]
    assert feed_and_read_gaps(("A", 120), ("A", 240)) == []


def test_alerts_are_raised_updated_and_retracted(spark, folder, stocks):
    watchlist_df = make_dataframe(
        spark, schemas.WATCHLIST, [{"user_id": n, "stock_id": 1} for n in range(3)]
    )
    job = CorrectionAlertStream(folder, stocks, watchlist_df)
    feed = make_stream_feeder(job, schemas.RAW_PRICES)

    def feed_and_read_alerts(*versions):
        feed([make_raw_row(row_id, "AAA", TODAY, close) for row_id, close in versions])
        return values(job.alerts.read(), "revision_pct", "watchers")

    assert feed_and_read_alerts((2, 100), (3, 110), (4, 0)) == [(10, 3)]
    assert feed_and_read_alerts((1, 200)) == [(-45, 3)]
    assert feed_and_read_alerts((5, 202)) == []


def test_runs_and_checks_join_in_either_order_and_across_month_boundary(folder):
    job = RunCheckMatcher(folder)
    feed = make_stream_feeder(job, schemas.INGESTION_LOG, schemas.QUALITY_LOG)
    ended_at = datetime(2026, 1, 31, 23, 30, tzinfo=timezone.utc)

    def make_checks(check_names, delay_minutes, passed=True):
        common_fields = {"batch_id": "1", "severity": "ERROR", "passed": passed}
        checked_at = ended_at + timedelta(minutes=delay_minutes)
        return [
            {"check_name": name, "checked_at": checked_at, **common_fields}
            for name in check_names
        ]

    def feed_and_read_statuses(runs, checks):
        feed(runs, checks)
        return values(job.verdicts(), "verdict")

    runs = [
        {"log_id": n, "batch_id": str(n), "status": "PARTIAL", "run_ended_at": ended_at}
        for n in (1, 2)
    ]
    assert feed_and_read_statuses([], make_checks("abcde", 0)) == []
    assert feed_and_read_statuses(runs, make_checks("a", 61, passed=False)) == [
        "incomplete",
        "unchecked",
    ]
    assert feed_and_read_statuses([], make_checks("efghij", 60)) == [
        "passed",
        "unchecked",
    ]
    assert feed_and_read_statuses([], make_checks("a", 45, passed=False)) == [
        "failed",
        "unchecked",
    ]


def test_late_remove_is_applied_in_event_time_order(spark, folder, stocks):
    entry = {
        "watchlist_id": 9,
        "user_id": 7,
        "stock_id": 1,
        "added_on": hours_after_noon(-1),
    }
    job = WatchlistStream(
        folder, make_dataframe(spark, schemas.WATCHLIST, [entry]), stocks
    )
    feed = make_stream_feeder(job, schemas.API_REQUESTS)

    def make_request(hours, action, symbol="aaa"):
        base_request = {
            "call_id": hours,
            "user_id": 7,
            "requested_at": hours_after_noon(hours),
        }
        return {**base_request, "route": f"watch_{action}", "symbol": symbol}

    def read_entries():
        return values(job.entries.read(), "stock_id", "added_on", "watchlist_id")

    feed(
        [make_request(1, "add"), make_request(3, "add"), make_request(4, "add", "BBB")]
    )
    existing, added = read_entries()
    assert existing == (1, hours_after_noon(-1), 9)
    feed([make_request(2, "remove"), make_request(1, "add")])
    reinserted, unchanged = read_entries()
    assert reinserted[:2] == (1, hours_after_noon(3)) and reinserted[2] not in (
        9,
        added[2],
    )
    assert unchanged == added


@pytest.mark.parametrize("name", ["silences", "corrections", "run checks", "watchlist"])
def test_single_row_batch_updates_large_state_incrementally(
    spark, folder, stocks, name
):
    empty_watchlist_df = make_dataframe(spark, schemas.WATCHLIST, [])
    raw_rows = [
        make_raw_row(
            n, "AAA", days_ago(n % 200), n + 1, ingested_at=hours_after_noon(n)
        )
        for n in range(401)
    ]
    if name == "silences":
        job = DeliveryGapTracker(folder)
        sink, input_schemas, rows = (
            job.activity,
            [schemas.RAW_PRICES],
            [{**row, "symbol": str(row["id"])} for row in raw_rows],
        )
    elif name == "corrections":
        job = CorrectionAlertStream(folder, stocks, empty_watchlist_df)
        sink, input_schemas, rows = job.alerts, [schemas.RAW_PRICES], raw_rows
    elif name == "run checks":
        job = RunCheckMatcher(folder)
        sink, input_schemas = job.tallies, [schemas.INGESTION_LOG, schemas.QUALITY_LOG]
        rows = [
            {"log_id": n, "batch_id": str(n), "status": "SUCCESS", "run_ended_at": NOON}
            for n in range(401)
        ]
    else:
        job = WatchlistStream(folder, empty_watchlist_df, stocks)
        sink, input_schemas = job.entries, [schemas.API_REQUESTS]
        base_request = {"requested_at": NOON, "route": "watch_add", "symbol": "AAA"}
        rows = [{"call_id": n, "user_id": n, **base_request} for n in range(401)]

    feed = make_stream_feeder(job, *input_schemas)
    feed(rows[:-1])
    (state_operator,) = feed(rows[-1:]).stateOperators
    head = sink.changes.head()
    written_paths = [
        (sink.changes.folder / "data" / head.folders[partition][-1]).path
        for partition in head.changed
    ]
    assert state_operator.numRowsTotal >= 200 and state_operator.numRowsUpdated <= 5
    assert spark.read.parquet(*written_paths).count() == 1


def test_alerts_default_to_rocksdb_state_store_when_provider_is_unset(spark, tmp_path):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(provider_key)
    tables = make_dataframe(
        session, schemas.STOCKS, [make_stock(1, "AAA")]
    ), make_dataframe(session, schemas.WATCHLIST, [])
    job = CorrectionAlertStream(Folder(session, str(tmp_path)), *tables)
    (state_operator,) = make_stream_feeder(job, schemas.RAW_PRICES)(
        [make_raw_row(n, "AAA", TODAY, n) for n in (1, 2)]
    ).stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert values(job.alerts.read(), "revision_pct") == [100]
    assert session.conf.get(provider_key, None) is None
