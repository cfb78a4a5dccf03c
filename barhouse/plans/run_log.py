"""Audit log for loads. A row is inserted before a load writes data and finalised afterwards.

A load that crashes in between leaves its row in RUNNING status, which is how incomplete runs are detected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.sources.scratch import materialise
from barhouse.sources.stored_table import StoredTable


def open_runs(run_log: StoredTable, runs: DataFrame) -> None:
    """Append a RUNNING row for each ``batch_id``, with its ``run_started_at`` and ``symbols_total``."""
    initial_state = {
        "status": F.lit("RUNNING"),
        "run_ended_at": F.lit(None),
        "message": F.lit(None),
    }
    zero_counts = dict.fromkeys(
        ["symbols_ok", "symbols_failed", "rows_inserted"], F.lit(0)
    )
    new_runs = runs.select("batch_id", "run_started_at", "symbols_total").withColumns(
        initial_state | zero_counts
    )
    run_log.append(new_runs)


def close_runs(run_log: StoredTable, results: DataFrame) -> None:
    """Upsert the results and ``run_ended_at`` of open runs. ``run_started_at`` must match the stored value."""
    run_log.upsert(results)


def record_grades(run_log: StoredTable, results: DataFrame) -> None:
    """Record batch results: insert any missing run log rows, then close the batches' RUNNING rows.

    Rows that are already closed are left unchanged, so the operation is idempotent.
    """
    results = materialise(results, "grades")
    open_runs(run_log, results.join(run_log.read(), "batch_id", "left_anti"))
    in_progress = run_log.read().where(F.col("status") == "RUNNING")
    start_times = in_progress.select("batch_id", "run_started_at")
    close_runs(run_log, results.drop("run_started_at").join(start_times, "batch_id"))
