"""Job reports, step listeners and job exceptions."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

logger = logging.getLogger("barhouse")

# Callback invoked with the step name once that step's writes are visible.
StepListener = Callable[[str], None]


def log_step(step: str) -> None:
    """Log that a step has completed. This is the default step listener."""
    logger.info("step %s is done", step)


@dataclass(frozen=True)
class LoadWindow:
    """The mode and inclusive trade date range of a load."""

    mode: str
    start_date: date
    last_date: date


@dataclass(frozen=True)
class LoadReport:
    """The result of a load, as recorded in the run log."""

    batch_id: str
    window: LoadWindow
    symbols_total: int
    symbols_ok: int
    symbols_failed: int
    rows_inserted: int
    status: str
    message: str


@dataclass(frozen=True)
class GateReport:
    """Quality gate results. ``errors`` and ``warnings`` map failed checks to their failed record counts."""

    batch_id: str | None
    checks_total: int
    errors: dict[str, int]
    warnings: dict[str, int]

    @property
    def checks_passed(self) -> int:
        """The number of checks with no errors or warnings."""
        return self.checks_total - len(self.errors) - len(self.warnings)


@dataclass(frozen=True)
class RunSummary:
    """The load and quality gate reports of a run. A report is None if its step did not run."""

    load: LoadReport | None = None
    gate: GateReport | None = None

    def describe(self) -> str:
        """Format the end-of-run report as text."""
        lines = []
        if load := self.load:
            lines += [
                f"batch {load.batch_id}: {load.status}",
                f"{load.window.mode} from {load.window.start_date} to {load.window.last_date}",
                f"{load.symbols_ok} symbols ok, {load.symbols_failed} failed",
                f"{load.rows_inserted} rows loaded",
            ]
        if gate := self.gate:
            lines += [
                f"{gate.checks_passed} of {gate.checks_total} checks passed",
                f"warnings: {', '.join(gate.warnings) or 'none'}",
            ]
        return "\n".join(lines)


class RequestRejected(ValueError):
    """Raised when run parameters are invalid, before any data is written."""


class UnknownSymbols(RequestRejected):
    """Raised when a load requests untracked symbols. ``names`` holds the full, untruncated set."""

    NAMED_IN_MESSAGE = 1000

    def __init__(self, names: DataFrame, total: int) -> None:
        sample = [row[0] for row in names.take(self.NAMED_IN_MESSAGE)]
        suffix = f" and {total - len(sample)} more" if total > len(sample) else ""
        super().__init__(f"{total} unknown symbols: {sample}{suffix}")
        self.names = names
        self.total = total


class RunFailed(RuntimeError):
    """Raised after a failed step's result has been recorded. ``summary`` holds the results so far."""

    def __init__(
        self, step: str, reason: str, summary: RunSummary = RunSummary()
    ) -> None:
        super().__init__(f"step {step} failed: {reason}")
        self.step = step
        self.summary = summary
