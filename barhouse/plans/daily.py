"""The end-to-end daily pipeline, which also runs backfills when given a date range."""

from datetime import date

from pyspark.sql import DataFrame

from barhouse.operators.expectations import all_expectations
from barhouse.operators.profiles import published_profile
from barhouse.operators.quality import profile_checks
from barhouse.plans.build import refresh_models, require_passing
from barhouse.plans.gate import log_checks, verdict
from barhouse.plans.ingest import Day, Symbols, ingest
from barhouse.plans.reports import (
    LoadReport,
    RunSummary,
    StepListener,
    log_step,
    logger,
)
from barhouse.sources.lease import RunStopped
from barhouse.sources.scratch import materialise, temporary_scratch
from barhouse.sources.warehouse import Warehouse


def run_daily(
    warehouse: Warehouse,
    downloads: DataFrame,
    today: date,
    start: Day = None,
    end: Day = None,
    symbols: Symbols = None,
    on_step: StepListener = log_step,
) -> RunSummary:
    """Ingest bars, publish and test prices and metrics, run the quality gate and return a summary.

    Every write is an atomic upsert, so a run interrupted at any point can be recovered by rerunning
    it. A FAILED load, a failed test or a failed ERROR check raises ``RunFailed`` with the name of
    the step; writes from earlier steps are not rolled back.
    """
    with warehouse.exclusive(), temporary_scratch(warehouse.spark):
        load_report = ingest(warehouse, downloads, today, start, end, symbols, on_step)
        refresh_models(warehouse, today, on_step)

        profile = profile_and_validate(warehouse, today, load_report)
        on_step("tests")

        gate_report = log_checks(
            warehouse, profile_checks(profile, today), load_report.batch_id
        )
        on_step("gate")

    summary = verdict(gate_report, load_report)
    logger.info("run finished\n%s", summary.describe())
    return summary


def profile_and_validate(
    warehouse: Warehouse, today: date, load_report: LoadReport
) -> DataFrame:
    """Return the profile of the published tables, raising ``RunFailed`` if a source or model test fails."""
    prices, metrics, stocks = (
        table.read()
        for table in (warehouse.prices, warehouse.metrics, warehouse.stocks)
    )
    profile = materialise(published_profile(prices, metrics, stocks, today), "profile")
    require_passing(
        all_expectations(warehouse.raw.read(), stocks, profile), RunSummary(load_report)
    )
    return profile


def stop_after(last_step: str) -> StepListener:
    """Return a listener that stops the first run to finish ``last_step``, for debugging or recovery testing."""
    has_stopped = False

    def listener(step: str) -> None:
        nonlocal has_stopped
        log_step(step)
        if step == last_step and not has_stopped:
            has_stopped = True
            raise RunStopped(f"stopped after step {step}")

    return listener
