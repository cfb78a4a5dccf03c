"""Run the warehouse's jobs and queries. Exits with 1 if a run fails and 2 if it is refused."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barhouse.functions.dates import utc_now
from barhouse.plans.bootstrap import bootstrap, import_history
from barhouse.plans.build import refresh_models
from barhouse.plans.daily import run_daily
from barhouse.plans.deletion import delete_stocks
from barhouse.plans.gate import check_warehouse, run_gate
from barhouse.plans.ingest import ingest, ingest_table
from barhouse.plans.registration import register_listings
from barhouse.plans.reports import RequestRejected, RunFailed, RunSummary, logger
from barhouse.plans.unattended import run_unattended
from barhouse.plans.watchlists import update_watchlists
from barhouse.queries.catalog import all_queries
from barhouse.session import start_session
from barhouse.sources.inputs import read_input
from barhouse.sources.stored_table import ConcurrentWriteError
from barhouse.sources.warehouse import Warehouse

JOBS = {
    "bootstrap": "create the tables, register the stocks and load a year",
    "import": "start from the stocks and raw rows of an earlier loader",
    "daily": "load, build, test and gate; with dates or symbols, a backfill",
    "unattended": "the daily job, trying each step up to three times",
    "ingest": "only load downloads into the raw table",
    "ingest-table": "only load a Parquet table of typed bars into the raw table",
    "build": "only bring prices and metrics up to date",
    "gate": "only run and log the quality checks",
    "register": "add new listings to the stock table",
    "delete": "remove stocks with their prices, metrics and watchlist entries",
    "watchlists": "apply users' add and remove requests",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the arguments, run the command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    handler = _run_query if arguments.command == "query" else _run_job
    try:
        handler(spark or start_session(), arguments)
    except RunFailed as error:
        logger.error("%s\n%s", error, error.summary.describe())
        return 1
    except (RequestRejected, ConcurrentWriteError) as error:
        logger.error("refused: %s", error)
        return 2
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="barhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for name, help_text in {
        **JOBS,
        "query": "run a ready-made query on the input tables",
    }.items():
        command = commands.add_parser(name, help=help_text, description=help_text)
        command.add_argument(
            "--today", type=date.fromisoformat, help="the day to run for"
        )
        if name not in ("ingest-table", "build", "gate", "delete"):
            command.add_argument(
                "--inputs", required=True, help="folder of the input tables"
            )
        if name in JOBS:
            command.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
        if name in JOBS and name != "unattended":
            command.add_argument(
                "--take-over", action="store_true", help="ignore a dead run's lease"
            )
            command.add_argument(
                "--wait", type=int, default=0, help="seconds to wait for the lease"
            )
        if name in ("daily", "ingest", "ingest-table"):
            command.add_argument("--start", help="first trade date to load, YYYY-MM-DD")
            command.add_argument("--end", help="last trade date to load, YYYY-MM-DD")
            command.add_argument(
                "--symbols", help="comma-separated; all active ones if left out"
            )
    commands.choices["ingest-table"].add_argument(
        "--table", required=True, help="path of the bars"
    )
    commands.choices["ingest-table"].add_argument(
        "--order", nargs="*", default=[], help="columns that rank repeats"
    )
    commands.choices["delete"].add_argument(
        "--table", required=True, help="path of a table with their stock_id"
    )
    commands.choices["gate"].add_argument(
        "--batch-id", help="the last load's if left out"
    )
    commands.choices["query"].add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME"
    )
    commands.choices["query"].add_argument(
        "--output", help="new folder for the result as Parquet"
    )
    return parser


def _run_job(spark: SparkSession, arguments: Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    today = arguments.today or utc_now().date()

    def read_table(name: str) -> DataFrame:
        return read_input(spark, arguments.inputs, name)

    def get_load_args() -> tuple:
        return today, arguments.start, arguments.end, arguments.symbols

    if arguments.command == "unattended":
        logger.info(
            run_unattended(
                warehouse.path, read_table("vendor_downloads"), today
            ).describe()
        )
        return
    with warehouse.exclusive(arguments.take_over, timedelta(seconds=arguments.wait)):
        match arguments.command:
            case "bootstrap":
                bootstrap(
                    warehouse,
                    read_table("stocks"),
                    read_table("vendor_downloads"),
                    today,
                )
            case "import":
                import_history(
                    warehouse, read_table("stocks"), read_table("raw_prices")
                )
            case "daily":
                run_daily(warehouse, read_table("vendor_downloads"), *get_load_args())
            case "ingest":
                load_report = ingest(
                    warehouse, read_table("vendor_downloads"), *get_load_args()
                )
                logger.info(RunSummary(load_report).describe())
            case "ingest-table":
                bars = spark.read.parquet(arguments.table)
                logger.info(
                    RunSummary(
                        ingest_table(warehouse, bars, *get_load_args(), arguments.order)
                    ).describe()
                )
            case "delete":
                delete_stocks(warehouse, spark.read.parquet(arguments.table))
            case "build":
                refresh_models(warehouse, today)
            case "gate":
                results = check_warehouse(warehouse, today)
                logger.info(run_gate(warehouse, results, arguments.batch_id).describe())
            case "register":
                register_listings(warehouse, read_table("listings"))
            case "watchlists":
                update_watchlists(
                    warehouse, read_table("api_requests"), warehouse.stocks.read()
                )


def _run_query(spark: SparkSession, arguments: Namespace) -> None:
    query = all_queries()[arguments.name]
    takes_today = arguments.today and "today" in inspect.signature(query).parameters
    result = query(
        spark, arguments.inputs, **({"today": arguments.today} if takes_today else {})
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)
