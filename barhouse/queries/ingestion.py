"""Ingestion queries: vendor responses, load requests, run results and new listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.operators import load_requests
from barhouse.operators.grading import GRADE_FIELDS, grade_downloads
from barhouse.plans import registration
from barhouse.plans.run_log import record_grades
from barhouse.queries.common import new_warehouse, read_inputs
from barhouse.schemas import BAR_FIELDS, RAW_KEY
from barhouse.sources import landing, vendor
from barhouse.sources.inputs import read_input
from barhouse.sources.scratch import scratch_folder


def normalise_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the downloads and parse each usable line into a typed bar."""
    downloads = vendor.deduplicate_downloads(
        read_input(spark, data_dir, "vendor_downloads")
    )
    bars = vendor.parse_responses(downloads)
    return bars.select("download_id", "line_no", "batch_id", *RAW_KEY, *BAR_FIELDS)


def check_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download produced bars, with the failure reason if it did not."""
    return vendor.classify_downloads(read_input(spark, data_dir, "vendor_downloads"))


def scan_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each response to a file in a landing directory and read back the requested bars."""
    landing_dir = scratch_folder(spark, "landing")
    landing.land_responses(read_input(spark, data_dir, "vendor_downloads"), landing_dir)
    return landing.scan_landing(landing_dir)


def flatten_wide_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the multi-symbol panels into one typed bar per line and symbol."""
    return vendor.parse_panels(read_input(spark, data_dir, "vendor_panels"))


def resolve_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range or rejection reason for each load request."""
    return load_requests.resolve_windows(read_input(spark, data_dir, "run_requests"))


def resolve_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each load request's symbols to their canonical form, or report the unknown ones."""
    return load_requests.resolve_symbols(
        *read_inputs(spark, data_dir, "run_requests", "stocks")
    )


def window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of the raw table each valid load request would overwrite."""
    tables = read_inputs(spark, data_dir, "run_requests", "raw_prices", "stocks")
    return load_requests.compute_reload_impact(*tables)


def run_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, status and audit message for each downloaded batch."""
    batch_results = grade_downloads(read_input(spark, data_dir, "vendor_downloads"))
    return batch_results.select("batch_id", *GRADE_FIELDS)


def close_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch results into the run log and return it with each row's action."""
    runs, downloads = read_inputs(spark, data_dir, "ingestion_log", "vendor_downloads")
    run_log = new_warehouse(spark).run_log
    run_log.append(runs)
    record_grades(run_log, grade_downloads(downloads))

    previous_statuses = runs.select("log_id", F.col("status").alias("status_before"))
    action = first_matching_rule(
        {
            "added": F.isnull("status_before"),
            "closed": F.col("status") != F.col("status_before"),
            "kept": F.lit(True),
        }
    )
    joined = run_log.read().join(previous_statuses, "log_id", "left")
    return joined.select(*run_log.schema.names, action.alias("action"))


def register_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the valid new listings and return the updated stock table."""
    warehouse = new_warehouse(spark)
    registration.register_stocks(warehouse, read_input(spark, data_dir, "stocks"))
    is_new = F.col("stock_id") > warehouse.stocks.highest_id()
    registration.register_listings(warehouse, read_input(spark, data_dir, "listings"))

    columns = ["symbol", "stock_id", "company_name", "sector", "exchange", "is_active"]
    return warehouse.stocks.read().select(*columns, is_new.alias("is_new"))
