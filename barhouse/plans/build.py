"""Model build: publish clean bars and their metrics, then test the published tables.

Both tables are upserted and rows are never deleted. A bar that later becomes invalid keeps its
published values, but is excluded from the returns and moving averages of subsequent bars.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.functions.dates import utc_now
from barhouse.operators import expectations, incremental, profiles
from barhouse.operators.constraints import price_rules
from barhouse.operators.metrics import with_metrics
from barhouse.operators.staging import clean_bars, stage_bars
from barhouse.plans.reports import RunFailed, RunSummary, StepListener, log_step
from barhouse.schemas import BAR_FIELDS, FACT_KEY
from barhouse.session import run_concurrently, tasks_for
from barhouse.sources.scratch import materialise, temporary_scratch
from barhouse.sources.warehouse import Warehouse


def publish_prices(warehouse: Warehouse, bars: DataFrame) -> datetime:
    """Upsert clean bars, withholding those that violate a constraint, and return their ``loaded_at``."""
    loaded_at = utc_now()
    checked_bars = bars.withColumn("rule", first_matching_rule(price_rules()))
    accepted_bars = checked_bars.where(F.isnull("rule")).withColumn(
        "loaded_at", F.lit(loaded_at)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.prices.upsert(accepted_bars),
        lambda: _update_withheld(warehouse, checked_bars),
    )
    return loaded_at


def publish_metrics(
    warehouse: Warehouse,
    metrics: DataFrame,
    all_bars: DataFrame | None = None,
    **commit_metadata: object,
) -> datetime:
    """Upsert metrics and return their ``computed_at``.

    A full build passes its source bars as ``all_bars``. The metrics are then written by the tasks that compute them.
    """
    computed_at = utc_now()
    timestamped_metrics = metrics.withColumn("computed_at", F.lit(computed_at))
    if all_bars is None:
        warehouse.metrics.upsert(timestamped_metrics, **commit_metadata)
    else:
        warehouse.metrics.supersede(timestamped_metrics, all_bars, **commit_metadata)
    return computed_at


def require_passing(results: DataFrame, summary: RunSummary = RunSummary()) -> None:
    """Raise ``RunFailed`` listing the failed model tests, if there are any."""
    failures = [
        f"{row.test} on {row.table_name}.{row.column_name} ({row.failures})"
        for row in results.collect()
        if not row.passed
    ]
    if failures:
        raise RunFailed("tests", "; ".join(failures), summary)


def build_models(
    warehouse: Warehouse, raw: DataFrame, stocks: DataFrame, today: date
) -> datetime:
    """Fully rebuild both models from a versioned raw table and return the metrics' ``computed_at``.

    Sources and models are tested at each step, and a failed test stops the downstream models.
    """
    with warehouse.exclusive(), temporary_scratch(warehouse.spark):
        require_passing(expectations.source_expectations(raw, stocks))
        bars = stage_bars(raw, stocks, today).select(*FACT_KEY, *BAR_FIELDS)
        bars = materialise(bars, "clean-bars")

        publish_prices(warehouse, bars)
        profile = profiles.price_profile(warehouse.prices.read(), stocks, today)
        require_passing(expectations.price_expectations(profile))

        metrics = with_metrics(bars, tasks=tasks_for(warehouse.spark, bars.count()))
        computed_at = publish_metrics(warehouse, metrics, bars)
        require_passing(
            expectations.metric_expectations(
                profiles.metric_profile(warehouse.metrics.read())
            )
        )
        return computed_at


def refresh_models(
    warehouse: Warehouse, today: date, on_step: StepListener = log_step
) -> None:
    """Refresh both models from the warehouse's raw table, incrementally where possible.

    The metrics table stores a checkpoint of its source versions. If only loads and registrations happened since,
    only the affected bars are published, along with the metrics for those and up to 29 later bars. Otherwise
    everything is rebuilt. The checkpoint is committed with the last step, so the next run picks up the work
    of an interrupted one.
    """
    with warehouse.exclusive(), temporary_scratch(warehouse.spark):
        raw = warehouse.raw.read()
        stocks = warehouse.stocks.read()
        checkpoint = {
            "raw_version": warehouse.raw.head().version,
            "stocks_version": warehouse.stocks.head().version,
            "today": today.isoformat(),
        }
        unprocessed = _unprocessed_raw_rows(warehouse, today)
        if unprocessed is None:
            bars = materialise(
                clean_bars(raw, stocks, today).select(*FACT_KEY, *BAR_FIELDS),
                "clean-bars",
            )
            metrics = with_metrics(bars, tasks=tasks_for(warehouse.spark, bars.count()))
        else:
            changes = incremental.change_points(unprocessed, stocks, today)
            staged = incremental.stage_bars_around_changes(
                warehouse.raw.read, changes, today, versioned=False
            )
            bars = materialise(
                clean_bars(unprocessed, stocks, today).distinct(), "changed-bars"
            )
            metrics = materialise(
                incremental.recomputed_metrics(staged), "changed-metrics"
            )

        publish_prices(warehouse, bars)
        on_step("prices")
        publish_metrics(
            warehouse,
            metrics,
            bars if unprocessed is None else None,
            built_from=checkpoint,
        )
        on_step("metrics")


def update_metrics(
    warehouse: Warehouse,
    raw: DataFrame,
    stocks: DataFrame,
    ingested_since: datetime,
    today: date,
) -> DataFrame:
    """Upsert the metrics affected by raw rows ingested since a timestamp and return the differences.

    Stale rows, whose bar is no longer clean, are reported but not deleted.
    """
    with warehouse.exclusive():
        new_rows = raw.where(F.col("ingested_at") >= ingested_since)
        changes = incremental.change_points(new_rows, stocks, today)
        staged = incremental.stage_bars_around_changes(
            incremental.month_reader(raw), changes, today, versioned=True
        )
        recomputed = incremental.recomputed_metrics(staged)
        differences = incremental.metric_differences(
            warehouse.metrics.read, recomputed, changes
        )
        differences = materialise(differences, "metric-differences")
        publish_metrics(warehouse, differences.where(F.col("change") != "stale"))
        return differences


def _update_withheld(warehouse: Warehouse, checked_bars: DataFrame) -> None:
    """Record constraint violations in the withheld table and remove bars that have since been corrected."""
    withheld = checked_bars.where(F.isnotnull("rule")).select(
        *warehouse.withheld.schema.names
    )
    if not warehouse.withheld.is_empty():
        withheld = withheld.unionByName(
            warehouse.withheld.read().join(checked_bars, list(FACT_KEY), "left_anti")
        )
    warehouse.withheld.overwrite(withheld)


def _unprocessed_raw_rows(warehouse: Warehouse, today: date) -> DataFrame | None:
    """Return raw rows the last build did not cover, possibly with duplicates, or None if a full rebuild is needed."""
    checkpoint = warehouse.metrics.head().notes.get("built_from")
    if not checkpoint:
        return None
    build_date = date.fromisoformat(checkpoint["today"])
    raw_commits = warehouse.raw.commits_after(checkpoint["raw_version"])
    batch_ids = [c.notes.get("batch_id") for c in raw_commits]
    stock_commits = warehouse.stocks.commits_after(checkpoint["stocks_version"])
    if (
        None in batch_ids
        or build_date > today
        or not all(c.notes.get("only_added") for c in stock_commits)
    ):
        return None

    raw = warehouse.raw
    loaded = raw.read(part for c in raw_commits for part in c.changed).where(
        F.col("batch_id").isin(batch_ids)
    )
    pending = loaded.unionByName(
        raw.read(raw.months_from(build_date)).where(F.col("trade_date") > build_date)
    )
    if not stock_commits:
        return pending
    added = warehouse.stocks.read().where(
        F.col("stock_id") > stock_commits[0].earlier_ids
    )
    return pending.unionByName(
        incremental.prefilter_by_symbols(raw.read(), added).join(
            added, "symbol", "left_semi"
        )
    )
