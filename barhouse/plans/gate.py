"""Quality gate: run and log every check before passing or failing the run."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.dates import utc_now
from barhouse.operators.quality import evaluate_checks
from barhouse.plans.reports import GateReport, LoadReport, RunFailed, RunSummary
from barhouse.sources.warehouse import Warehouse


def latest_batch_id(run_log: DataFrame) -> str | None:
    """Return the batch ID of the most recently started run, or None if there are no runs."""
    return run_log.agg(
        F.max_by("batch_id", F.struct("run_started_at", "log_id"))
    ).first()[0]


def log_checks(
    warehouse: Warehouse, results: DataFrame, batch_id: str | None
) -> GateReport:
    """Append the results of ``evaluate_checks`` to the check log and return a summary."""
    checked_at = F.lit(utc_now())
    log_rows = results.withColumns(
        {"batch_id": F.lit(batch_id), "checked_at": checked_at}
    )
    with warehouse.exclusive():
        partitions = warehouse.check_log.append(log_rows)
    checks = (
        warehouse.check_log.read(partitions)
        .where(F.col("checked_at") == checked_at)
        .collect()
    )

    def get_failure_counts(severity: str) -> dict[str, int]:
        failed_checks = (
            check for check in checks if check.severity == severity and not check.passed
        )
        return {check.check_name: check.failed_records for check in failed_checks}

    return GateReport(
        batch_id, len(checks), get_failure_counts("ERROR"), get_failure_counts("WARN")
    )


def verdict(
    gate_report: GateReport, load_report: LoadReport | None = None
) -> RunSummary:
    """Return the run summary, or raise ``RunFailed`` listing the failed ERROR checks."""
    summary = RunSummary(load_report, gate_report)
    if gate_report.errors:
        reason = ", ".join(
            f"{name} ({count})" for name, count in gate_report.errors.items()
        )
        raise RunFailed("gate", reason, summary)
    return summary


def check_warehouse(warehouse: Warehouse, today: date) -> DataFrame:
    """Evaluate all quality checks against the warehouse's published tables."""
    tables = (warehouse.prices, warehouse.metrics, warehouse.stocks)
    return evaluate_checks(*(table.read() for table in tables), today)


def run_gate(
    warehouse: Warehouse, results: DataFrame, batch_id: str | None = None
) -> RunSummary:
    """Log check results and raise ``RunFailed`` if an ERROR check failed.

    A standalone gate run validates the output of the latest load, so ``batch_id`` defaults to
    that load's batch ID.
    """
    batch_id = batch_id or latest_batch_id(warehouse.run_log.read())
    return verdict(log_checks(warehouse, results, batch_id))
