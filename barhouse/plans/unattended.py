"""The daily job with per-step retries, for unattended runs."""

import time
from collections.abc import Callable
from datetime import date, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame

from barhouse.plans.build import refresh_models
from barhouse.plans.daily import profile_and_validate
from barhouse.plans.gate import check_warehouse, log_checks, verdict
from barhouse.plans.ingest import ingest
from barhouse.plans.reports import RunSummary, StepListener, log_step, logger
from barhouse.sources.lease import LEASE_TTL
from barhouse.sources.scratch import temporary_scratch
from barhouse.sources.warehouse import Warehouse

ATTEMPTS = 3
# Longer than the lease TTL, so a killed attempt's lease expires before the retry.
RETRY_DELAY = timedelta(minutes=5)

Result = TypeVar("Result")


def run_unattended(
    path: str,
    downloads: DataFrame,
    today: date,
    retry_delay: timedelta = RETRY_DELAY,
    lease_term: timedelta = LEASE_TTL,
    on_step: StepListener = log_step,
) -> RunSummary:
    """Run the load, build and quality gate on the warehouse at ``path``, with up to three attempts each.

    Each attempt starts from persisted state only, and successful steps are not rerun. If a step
    exhausts its retries, the run date and step are logged and the last exception is re-raised.
    """
    spark = downloads.sparkSession

    def run_with_retries(
        step: str, step_fn: Callable[[Warehouse], Result], attempt: int = 1
    ) -> Result:
        try:
            warehouse = Warehouse(spark, path, lease_term)
            with warehouse.exclusive(), temporary_scratch(spark):
                return step_fn(warehouse)
        except Exception as error:
            if attempt == ATTEMPTS:
                logger.error(
                    "the run of %s failed for good in step %s: %s", today, step, error
                )
                raise
            logger.warning(
                "attempt %d at step %s of %s failed: %s", attempt, step, today, error
            )
        time.sleep(retry_delay.total_seconds())
        return run_with_retries(step, step_fn, attempt + 1)

    def run_build_step(warehouse: Warehouse) -> None:
        refresh_models(warehouse, today, on_step)
        profile_and_validate(warehouse, today, load)

    def run_gate_step(warehouse: Warehouse) -> RunSummary:
        return verdict(
            log_checks(warehouse, check_warehouse(warehouse, today), load.batch_id),
            load,
        )

    load = run_with_retries(
        "load", lambda warehouse: ingest(warehouse, downloads, today, on_step=on_step)
    )
    run_with_retries("build", run_build_step)
    return run_with_retries("gate", run_gate_step)
