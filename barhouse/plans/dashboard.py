"""Build the dashboard's four datasets from one snapshot so that they are consistent."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.metrics import latest_from_bars
from barhouse.schemas import FACT_KEY, METRIC_FIELDS, PRICE
from barhouse.serving.freshness import warehouse_freshness
from barhouse.serving.market import sector_summary, top_movers
from barhouse.serving.stocks import stock_list
from barhouse.session import run_concurrently
from barhouse.sources.files import Folder
from barhouse.sources.scratch import materialise
from barhouse.sources.stored_table import StoredTable


def refresh_dashboard(
    bars: DataFrame, stocks: DataFrame, today: date, target: Folder
) -> dict[str, DataFrame]:
    """Write the stock list, movers, sector summary and freshness tables and return their contents.

    The bars are read once and reduced to one row per stock, from which all four are derived.
    """
    bars_with_count = bars.select(*FACT_KEY, "close", "volume").withColumn(
        "bar_count", F.count("*").over(Window.partitionBy("stock_id"))
    )
    latest = latest_from_bars(bars_with_count).select(
        *FACT_KEY, *METRIC_FIELDS, "bar_count"
    )
    latest = materialise(latest, "latest-metrics")

    def write_dataset(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        table = StoredTable(target / name, df.schema)
        table.overwrite(df)
        return name, table.read()

    datasets = run_concurrently(
        target.spark,
        lambda: write_dataset("stocks", stock_list(stocks, latest)),
        lambda: write_dataset("movers", top_movers(latest, stocks)),
        lambda: write_dataset("sectors", sector_summary(latest, stocks)),
        lambda: write_dataset("freshness", warehouse_freshness(latest, [today])),
    )
    return dict(datasets)


def union_sections(datasets: dict[str, DataFrame]) -> DataFrame:
    """Union the four datasets into rows of ``section``, ``position``, ``label``, ``value``, ``as_of``."""

    def build_section(
        name: str, title: Column, label: Column | str, value: str, as_of: Column | str
    ):
        df = datasets[name]
        position = F.col("position") if "position" in df.columns else F.lit(1)
        projected = df.select(
            title, position.cast("long"), label, F.col(value).cast(PRICE), as_of
        )
        return projected.toDF("section", "position", "label", "value", "as_of")

    freshness_status = F.when(F.col("is_stale"), "stale").otherwise("fresh")
    sections = [
        build_section("stocks", F.lit("stocks"), "symbol", "close", "latest_date"),
        build_section("movers", F.col("side"), "symbol", "daily_return", "trade_date"),
        build_section(
            "sectors", F.lit("sectors"), "sector", "avg_daily_return", F.lit(None)
        ),
        build_section(
            "freshness",
            F.lit("freshness"),
            freshness_status,
            "days_behind",
            "latest_trade_date",
        ),
    ]
    return reduce(DataFrame.unionByName, sections)
