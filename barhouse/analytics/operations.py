"""Operational metrics for load runs and data quality checks over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.dates import utc_date
from barhouse.operators.grading import FAILED_PHRASE
from barhouse.operators.joins import salted_join
from barhouse.serving.runs import latest_check_results, with_duration
from barhouse.settings import MESSAGE_LIMIT
from barhouse.sources.vendor import deduplicate_downloads, inspect_responses


def summarise_daily_runs(run_log: DataFrame) -> DataFrame:
    """Summarise run outcomes per day, with the exact median and 95th-percentile duration.

    Percentiles are computed from a histogram of runs by day and duration in whole seconds,
    so no task has to sort a day's individual runs.
    """
    statuses = ("SUCCESS", "PARTIAL", "FAILED", "RUNNING")
    totals = {
        "runs": F.count("*"),
        **{
            f"{name.lower()}_runs": F.count_if(F.col("status") == name)
            for name in statuses
        },
        "symbols_failed": F.sum("symbols_failed"),
        "rows_inserted": F.sum("rows_inserted"),
    }
    histogram = (
        with_duration(run_log)
        .groupBy(utc_date("run_started_at").alias("run_date"), "duration_seconds")
        .agg(
            F.count("duration_seconds").alias("ended"),
            *(total.alias(name) for name, total in totals.items()),
        )
    )
    day_window = Window.partitionBy("run_date")
    cumulative = histogram.withColumns(
        {
            "ended_by_then": F.sum("ended").over(
                day_window.orderBy("duration_seconds")
            ),
            "ended_that_day": F.sum("ended").over(day_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_rank = F.col("ended_by_then") * 100 >= F.col("ended_that_day") * percent
        return F.min(F.when(meets_rank, F.col("duration_seconds")))

    daily_stats = cumulative.groupBy("run_date").agg(
        *(F.sum(name).alias(name) for name in totals),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    previous_median = F.lag("median_seconds").over(Window.orderBy("run_date"))
    return daily_stats.withColumn(
        "median_change", F.col("median_seconds") - previous_median
    )


def summarise_daily_retries(downloads: DataFrame) -> DataFrame:
    """Summarise retry outcomes per day. A request covers all attempts for one symbol in one batch."""
    requests = (
        inspect_responses(deduplicate_downloads(downloads))
        .groupBy("batch_id", "symbol")
        .agg(
            utc_date(F.min("fetched_at")).alias("fetch_date"),
            F.count("*").alias("attempts"),
            F.count_if(~F.col("answered")).alias("errors"),
            F.min(F.when(F.size("bar_dates") > 0, F.col("attempt"))).alias("served_at"),
        )
    )
    return requests.groupBy("fetch_date").agg(
        F.count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.sum("errors").alias("errors"),
        F.count_if(F.col("served_at") <= 1).alias("served_at_once"),
        F.count_if(F.col("served_at") > 1).alias("saved_by_retry"),
        F.count_if(F.isnull("served_at")).alias("never_served"),
    )


def summarise_check_failures(check_log: DataFrame) -> DataFrame:
    """Return each check's daily failure counts and failure streak, counting only days on which it ran."""
    results = latest_check_results(check_log).unionByName(
        check_log.where(F.isnull("batch_id"))
    )
    daily_stats = results.groupBy(
        "check_name", utc_date("checked_at").alias("check_date")
    ).agg(
        F.count("*").alias("results"),
        F.count_if(~F.col("passed")).alias("failures"),
        F.sum("failed_records").alias("failed_records"),
    )
    check_window = Window.partitionBy("check_name").orderBy("check_date")
    last_passing_day = F.max(
        F.when(F.col("failures") == 0, F.col("day_no")).otherwise(0)
    )
    streak = F.col("day_no") - last_passing_day.over(check_window)
    numbered = daily_stats.withColumn(
        "day_no", F.row_number().over(check_window).cast("long")
    )
    return numbered.withColumn("failing_streak", streak).drop("day_no")


def find_failing_symbols(run_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Parse failed symbols from run messages and count their failures, in total and since their last ingestion.

    Messages at the length limit were truncated, so their last symbol may be incomplete and is ignored.
    """
    tokens = F.split(F.get(F.split("message", FAILED_PHRASE, 2), 1), ",")
    is_truncated = F.length("message") >= MESSAGE_LIMIT
    complete_tokens = F.slice(tokens, 1, F.size(tokens) - is_truncated.cast("int"))
    symbols = F.array_distinct(
        F.transform(complete_tokens, lambda token: F.trim(token))
    )
    failures = (
        run_log.where(F.col("message").contains(FAILED_PHRASE))
        .select("log_id", "run_started_at", F.explode(symbols).alias("symbol"))
        .where(F.col("symbol") != "")
    )
    last_ingestions = raw.groupBy("symbol").agg(F.max("ingested_at").alias("landed_at"))
    is_unresolved = F.isnull("landed_at") | (
        F.col("run_started_at") > F.col("landed_at")
    )
    return (
        salted_join(failures, last_ingestions, ["symbol"], ["log_id"], "left")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("failed_runs"),
            F.min("run_started_at").alias("first_failed_at"),
            F.max("run_started_at").alias("last_failed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count_if(is_unresolved).alias("failures_since_landing"),
        )
    )
