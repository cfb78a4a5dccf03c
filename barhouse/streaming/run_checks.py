"""Match the stream of completed loads with the stream of data quality check results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.functions.dates import (
    HOUR_MICROS,
    micros_between,
    month_number,
    period_number,
    utc_date,
)
from barhouse.operators.quality import CHECKS
from barhouse.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, table
from barhouse.sources.change_table import ChangeTable
from barhouse.sources.files import Folder
from barhouse.streaming.job import StreamJob

GRACE_PERIOD_MICROS = HOUR_MICROS
SLOTS_PER_GRACE_PERIOD = 4

CHECK_AGGREGATES_SCHEMA = table(
    log_id=LONG,
    slot=LONG,
    check_name=TEXT,
    batch_id=TEXT,
    ended_at=TIMESTAMP,
    is_error=BOOLEAN,
    at=TIMESTAMP,
)


class RunCheckMatcher(StreamJob):
    """Reports whether each successful load passed the quality gate within an hour of finishing.

    Either side may arrive first, with any delay. State is keyed by batch ID and 15-minute slot: a check
    result belongs to one slot, and a load to every slot that its grace period overlaps. Only slots that
    receive new rows are matched again.
    """

    output_mode = "update"

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        month = month_number(utc_date("ended_at"))
        self.tallies = ChangeTable(
            folder / "tallies",
            CHECK_AGGREGATES_SCHEMA,
            ["log_id", "slot", "check_name"],
            month,
        )

    def prepare(self, run_log: DataFrame, check_log: DataFrame) -> DataFrame:
        completed_runs = run_log.where(
            F.col("status").isin("SUCCESS", "PARTIAL") & F.isnotnull("run_ended_at")
        )
        loads = completed_runs.select(
            "batch_id",
            F.explode(
                F.sequence(
                    _get_time_slot("run_ended_at"),
                    _get_time_slot("run_ended_at") + SLOTS_PER_GRACE_PERIOD,
                )
            ).alias("slot"),
            F.struct("log_id", F.col("run_ended_at").alias("ended_at")).alias("load"),
        )
        is_error = ((F.col("severity") == "ERROR") & ~F.col("passed")).alias("is_error")
        results = check_log.where(F.isnotnull("batch_id")).select(
            "batch_id",
            _get_time_slot("checked_at").alias("slot"),
            F.struct("check_name", is_error, F.col("checked_at").alias("at")).alias(
                "result"
            ),
        )
        grouped = loads.unionByName(results, allowMissingColumns=True).groupBy(
            "batch_id", "slot"
        )
        return grouped.agg(
            F.collect_set("load").alias("loads"),
            F.collect_set("result").alias("results"),
        )

    def apply(self, batch: DataFrame) -> None:
        on_time_results = F.filter(
            "results",
            lambda result: micros_between("ended_at", result["at"]).between(
                0, GRACE_PERIOD_MICROS
            ),
        )
        matched = batch.select("*", F.inline("loads")).select(
            "*", F.inline_outer(on_time_results)
        )
        # A load without results is stored once, in its first slot, with a null check_name.
        rows_to_store = matched.where(
            F.isnotnull("check_name") | (F.col("slot") == _get_time_slot("ended_at"))
        )
        self.tallies.upsert(_aggregate_by_check(rows_to_store, "slot", "ended_at"))

    def verdicts(self) -> DataFrame:
        """Classify each load as unchecked, failed, incomplete or passed, based on the results received so far."""
        grouped = _aggregate_by_check(self.tallies.read()).groupBy("log_id", "batch_id")
        load_summary = grouped.agg(
            F.count("check_name").alias("checks_seen"),
            F.count_if("is_error").alias("errors"),
            F.min("at").alias("first_check_at"),
        )
        verdict = first_matching_rule(
            {
                "unchecked": F.col("checks_seen") == 0,
                "failed": F.col("errors") > 0,
                "incomplete": F.col("checks_seen") < len(CHECKS),
                "passed": F.lit(True),
            }
        )
        return load_summary.withColumn("verdict", verdict)


def _get_time_slot(timestamp_col: str) -> Column:
    return period_number(timestamp_col, GRACE_PERIOD_MICROS // SLOTS_PER_GRACE_PERIOD)


def _aggregate_by_check(results: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = results.groupBy("log_id", "batch_id", "check_name", *extra_keys)
    return grouped.agg(F.bool_or("is_error").alias("is_error"), F.min("at").alias("at"))
