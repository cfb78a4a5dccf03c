"""Queries that replay full input tables through the streaming jobs and return the persisted results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.operators.staging import newest_bars
from barhouse.queries.common import AS_OF, read_inputs
from barhouse.serving.watchlists import follower_changes
from barhouse.sources.inputs import read_input
from barhouse.sources.replay import replay
from barhouse.sources.scratch import scratch_folder
from barhouse.streaming.corrections import CorrectionAlertStream
from barhouse.streaming.ingest import IngestStream
from barhouse.streaming.landing_monitor import LandingMonitor
from barhouse.streaming.metrics import MetricsStream
from barhouse.streaming.run_checks import RunCheckMatcher
from barhouse.streaming.silences import DeliveryGapTracker
from barhouse.streaming.watchlists import WatchlistStream


def stream_ingest(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Stream all downloads into the raw table and return the clean bars."""
    downloads, raw, stocks = read_inputs(
        spark, data_dir, "vendor_downloads", "raw_prices", "stocks"
    )
    job = IngestStream(scratch_folder(spark, "ingest-stream"), stocks, today)
    job.seed(newest_bars(raw))
    replay(job.start, (downloads, "fetched_at"))
    return job.clean.read().drop("fetched_at", "line_no")


def stream_metrics(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return the metrics computed incrementally from the raw price stream."""
    raw, stocks = read_inputs(spark, data_dir, "raw_prices", "stocks")
    job = MetricsStream(scratch_folder(spark, "metrics-stream"), stocks, today)
    replay(job.start, (raw, "ingested_at"))
    return job.metrics.read()


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming, late and invalid rows per hour and source."""
    job = LandingMonitor(scratch_folder(spark, "landing-monitor"))
    replay(job.start, (read_input(spark, data_dir, "raw_prices"), "ingested_at"))
    return job.counts.read()


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's delivery gaps longer than five days."""
    job = DeliveryGapTracker(scratch_folder(spark, "silence-tracker"))
    replay(job.start, (read_input(spark, data_dir, "raw_prices"), "ingested_at"))
    return job.silences()


def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose close was revised by more than 1%, with each stock's watcher count."""
    raw, stocks, watchlist = read_inputs(
        spark, data_dir, "raw_prices", "stocks", "watchlist"
    )
    job = CorrectionAlertStream(
        scratch_folder(spark, "correction-alerts"), stocks, watchlist
    )
    replay(job.start, (raw, "ingested_at"))
    return job.alerts.read()


def stream_run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the quality gate confirmed each successful load within an hour."""
    runs, checks = read_inputs(spark, data_dir, "ingestion_log", "quality_log")
    job = RunCheckMatcher(scratch_folder(spark, "run-checks"))
    replay(job.start, (runs, "run_started_at"), (checks, "checked_at"))
    return job.verdicts()


def stream_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's follower count before and after streaming the add and remove requests."""
    requests, initial_watchlist, stocks = read_inputs(
        spark, data_dir, "api_requests", "watchlist", "stocks"
    )
    job = WatchlistStream(
        scratch_folder(spark, "watchlist-stream"), initial_watchlist, stocks
    )
    replay(job.start, (requests, "requested_at"))
    return follower_changes(initial_watchlist, job.entries.read(), stocks)
