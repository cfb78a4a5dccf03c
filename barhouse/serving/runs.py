"""Queries for the operations page: recent runs, latest quality check results and run summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.bars import count_rule_matches
from barhouse.functions.dates import ISO_DATE, parse_iso_date, seconds_between
from barhouse.functions.numbers import zero_if_null
from barhouse.operators.newest import top_n_per_group, top_n_rows, latest_per_key

DEFAULT_RUNS_LIMIT = 10
DEFAULT_CHECK_RESULTS_LIMIT = 50

# Matches the run message prefix. Capture groups: mode, start date, end date.
_MESSAGE_WINDOW_PATTERN = rf"^window ([A-Z_]+) ({ISO_DATE}) -> ({ISO_DATE});"
_CHECK_ORDER = ("checked_at", "check_id")


def with_duration(run_log: DataFrame) -> DataFrame:
    """Add ``duration_seconds``, which is null until the run ends."""
    return run_log.withColumn(
        "duration_seconds", seconds_between("run_started_at", "run_ended_at")
    )


def latest_check_results(check_log: DataFrame) -> DataFrame:
    """Return the latest result per batch and check, so quality gate retries are not double-counted."""
    batch_checks = check_log.where(F.isnotnull("batch_id"))
    return latest_per_key(batch_checks, ["batch_id", "check_name"], _CHECK_ORDER)


def recent_runs(run_log: DataFrame, limit: int = DEFAULT_RUNS_LIMIT) -> DataFrame:
    """Return the most recently started runs, newest first."""
    latest_runs = top_n_rows(
        run_log, [F.desc("run_started_at"), F.desc("log_id")], limit
    )
    other_columns = [name for name in run_log.columns if name != "log_id"]
    return with_duration(latest_runs.select("log_id", "position", *other_columns))


def latest_quality(
    check_log: DataFrame, limit: int = DEFAULT_CHECK_RESULTS_LIMIT
) -> DataFrame:
    """Return the most recently checked batch's results, failures first. Counts cover only the returned rows."""
    batch_checks = check_log.where(F.isnotnull("batch_id"))
    latest_batch_id = batch_checks.agg(
        F.max_by("batch_id", F.struct(*_CHECK_ORDER))
    ).scalar()
    results = check_log.where(F.col("batch_id") == latest_batch_id)
    sort_keys = ["passed", "severity", "check_name", "check_id"]
    check_counts = {
        "total_checks": F.count("*"),
        "passed_checks": F.count_if("passed"),
        "failed_checks": F.count_if(~F.col("passed")),
    }
    batch_window = Window.partitionBy("batch_id")
    return top_n_per_group(results, ["batch_id"], sort_keys, limit).select(
        "check_id",
        "position",
        *(name for name in check_log.columns if name != "check_id"),
        *(
            count.over(batch_window).cast("int").alias(name)
            for name, count in check_counts.items()
        ),
    )


def run_summaries(run_log: DataFrame, check_log: DataFrame) -> DataFrame:
    """Return each run's load result, the date window parsed from its message and its quality check counts."""
    failed = ~F.col("passed")
    count_conditions = {
        "checks_total": F.lit(True),
        "checks_passed": F.col("passed"),
        "errors": failed & (F.col("severity") == "ERROR"),
        "warnings": failed & (F.col("severity") == "WARN"),
    }
    check_counts = (
        latest_check_results(check_log)
        .groupBy("batch_id")
        .agg(*count_rule_matches(count_conditions))
    )

    mode, start, end = (
        F.regexp_extract("message", _MESSAGE_WINDOW_PATTERN, n) for n in (1, 2, 3)
    )
    load_window = {
        "mode": mode,
        "window_start": parse_iso_date(start),
        "window_end": parse_iso_date(end),
    }
    has_window = (
        load_window["window_start"].isNotNull() & load_window["window_end"].isNotNull()
    )
    return run_log.join(check_counts, "batch_id", "left").select(
        "log_id",
        "batch_id",
        "status",
        "symbols_ok",
        "symbols_failed",
        "rows_inserted",
        *(F.when(has_window, value).alias(name) for name, value in load_window.items()),
        *map(zero_if_null, count_conditions),
    )
