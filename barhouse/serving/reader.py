"""Single-request warehouse reads that validate parameters and return rows in display order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.metrics import latest_from_metrics
from barhouse.operators.staging import active_stocks
from barhouse.schemas import API_REQUESTS, FACT_KEY
from barhouse.serving import market, runs, stocks
from barhouse.serving.freshness import stock_coverage, warehouse_freshness
from barhouse.serving.search import matches_text, normalise_search_term
from barhouse.serving.watchlists import watchlist_view
from barhouse.settings import DEFAULT_HISTORY_DAYS, MAX_HISTORY_DAYS, STOCK_TEXT_LIMITS
from barhouse.sources.inputs import single_row
from barhouse.sources.warehouse import Warehouse

# Maximum number of rows a caller can request: movers per side, runs and check results.
MAX_MOVERS = 20
MAX_RUNS = 100
MAX_CHECK_RESULTS = 200


class WarehouseReader:
    """Read API for a market dashboard. Out-of-range parameters raise ``ValueError``."""

    def __init__(self, warehouse: Warehouse, today: date) -> None:
        self.warehouse, self.today = warehouse, today

    def stock_list(
        self, sector: str = "", sort_by: str = "symbol", order: str = "asc"
    ) -> DataFrame:
        """Return active stocks with their latest metrics, optionally filtered by sector."""
        _require_among("sort_by", sort_by, (*stocks.TEXT_SORTS, *stocks.NUMBER_SORTS))
        _require_among("order", order, stocks.SORT_ORDERS)
        _require_between(
            "length of sector", len(sector.strip()), 0, STOCK_TEXT_LIMITS["sector"]
        )
        request = self._request(
            "list", sector=sector, sort_by=sort_by, sort_order=order
        )
        view = stocks.stock_list_views(request, self._stocks(), self._latest())
        return view.drop("sector_filter", "sort_by", "sort_order").orderBy("position")

    def stock_detail(self, symbol: str) -> DataFrame:
        """Return a stock's profile and latest metrics, or no rows if no symbol matches (case-insensitive)."""
        latest = latest_from_metrics(self._metrics_of(symbol))
        details = stocks.stock_details(
            self._request("detail", symbol=symbol), self._stocks(), latest
        )
        return details.where(F.col("outcome") == "found").drop("call_id", "outcome")

    def price_history(self, symbol: str, days: int = DEFAULT_HISTORY_DAYS) -> DataFrame:
        """Return a stock's metrics for the last ``days`` calendar days, oldest first, pruning older partitions."""
        _require_between("days", days, 1, MAX_HISTORY_DAYS)
        request = self._request("history", symbol=symbol, history_days=days)
        months = self.warehouse.metrics.months_from(self.today - timedelta(days=days))
        series = stocks.price_histories(
            request, self._stocks(), self._metrics_of(symbol, months), self.today
        )
        return series.orderBy("position")

    def search(self, text: str) -> DataFrame:
        """Return active stocks whose symbol or company name contains ``text`` (case-insensitive)."""
        matches = active_stocks(self._stocks()).where(
            matches_text(normalise_search_term(F.lit(text)))
        )
        return matches.select("stock_id", *stocks.PROFILE_COLUMNS).orderBy("symbol")

    def latest_snapshot(self) -> DataFrame:
        """Return each active stock's latest metrics with the published volume for that day."""
        volumes = self.warehouse.prices.read().select(*FACT_KEY, "volume")
        latest = self._latest().join(volumes, list(FACT_KEY), "left")
        return stocks.latest_snapshot(self._stocks(), latest)

    def top_movers(self, limit: int = market.MOVERS_PER_SIDE) -> DataFrame:
        """Return the latest trading day's top gainers and losers, reading only that month's partition."""
        _require_between("count", limit, 1, MAX_MOVERS)
        latest_month = sorted(self.warehouse.metrics.head().folders)[-1:]
        movers = market.top_movers(
            self.warehouse.metrics.read(latest_month), self._stocks(), limit
        )
        return movers.orderBy("side", "position")

    def sector_summary(self) -> DataFrame:
        """Return each sector's stock count and mean latest return, highest return first."""
        return market.sector_summary(self._latest(), self._stocks()).orderBy("position")

    def sector_options(self) -> DataFrame:
        """Return the stock list's sector filter options."""
        return market.sector_options(self._stocks()).orderBy("position")

    def watchlist(self, user_id: int) -> DataFrame:
        """Return a user's watchlist, newest entry first, with each stock's latest metrics."""
        entries = self._entries_of(user_id)
        metrics = self.warehouse.metrics.read().join(entries, "stock_id", "left_semi")
        return watchlist_view(
            entries, self._stocks(), latest_from_metrics(metrics)
        ).orderBy("position")

    def addable_stocks(self, user_id: int) -> DataFrame:
        """Return the active stocks that are not on a user's watchlist."""
        addable = active_stocks(self._stocks()).join(
            self._entries_of(user_id), "stock_id", "left_anti"
        )
        return addable.select("stock_id", *stocks.PROFILE_COLUMNS).orderBy("symbol")

    def recent_runs(self, limit: int = runs.DEFAULT_RUNS_LIMIT) -> DataFrame:
        """Return the most recent runs with their durations, newest first."""
        _require_between("count", limit, 1, MAX_RUNS)
        return runs.recent_runs(self.warehouse.run_log.read(), limit).orderBy(
            "position"
        )

    def latest_quality(
        self, limit: int = runs.DEFAULT_CHECK_RESULTS_LIMIT
    ) -> DataFrame:
        """Return the quality check results for the most recently checked batch, failures first."""
        _require_between("count", limit, 1, MAX_CHECK_RESULTS)
        return runs.latest_quality(self.warehouse.check_log.read(), limit).orderBy(
            "position"
        )

    def freshness(self) -> DataFrame:
        """Return a one-row summary of the size and freshness of the published prices."""
        return warehouse_freshness(
            stock_coverage(self.warehouse.prices.read()), [self.today]
        )

    def _request(self, route: str, **parameters: object) -> DataFrame:
        return single_row(
            self.warehouse.spark, API_REQUESTS, call_id=0, route=route, **parameters
        )

    def _stocks(self) -> DataFrame:
        return self.warehouse.stocks.read()

    def _latest(self) -> DataFrame:
        return latest_from_metrics(self.warehouse.metrics.read())

    def _entries_of(self, user_id: int) -> DataFrame:
        return self.warehouse.watchlist.read().where(F.col("user_id") == user_id)

    def _metrics_of(self, symbol: str, months: list[int] | None = None) -> DataFrame:
        """Read metrics for a symbol's case variants, collecting their IDs first for predicate pushdown."""
        _require_between(
            "length of symbol", len(symbol.strip()), 1, STOCK_TEXT_LIMITS["symbol"]
        )
        case_variants = self._stocks().where(
            F.upper("symbol") == F.upper(F.trim(F.lit(symbol)))
        )
        stock_ids = [row.stock_id for row in case_variants.select("stock_id").collect()]
        return self.warehouse.metrics.read(months).where(
            F.col("stock_id").isin(stock_ids)
        )


def _require_between(name: str, value: int, min_value: int, max_value: int) -> None:
    if not min_value <= value <= max_value:
        raise ValueError(f"{name} must be from {min_value} to {max_value}, not {value}")


def _require_among(name: str, value: str, options: tuple[str, ...]) -> None:
    if value not in options:
        raise ValueError(f"{name} must be one of {', '.join(options)}, not {value!r}")
