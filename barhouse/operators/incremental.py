"""Incrementally recompute the metrics affected by changed bars.

A new, late, corrected or newly invalid bar affects its own metrics and those of at most 29 later bars,
which in turn depend on at most 29 earlier bars. All other stored rows remain valid and are not read.
"""

from collections.abc import Callable
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.functions.dates import month_number
from barhouse.operators.joins import salted_join
from barhouse.operators.metrics import stock_window, with_metrics
from barhouse.operators.staging import newest_bars, symbol_ids, valid_bars
from barhouse.schemas import BAR_FIELDS, FACT_KEY, METRIC_FIELDS
from barhouse.settings import LONG_WINDOW
from barhouse.sources.scratch import materialise

# Enough calendar days to cover LONG_WINDOW bars for any regularly traded stock.
WINDOW_PADDING_DAYS = 60
# Maximum number of symbols to push down as a scan filter for row group skipping.
MAX_PUSHDOWN_SYMBOLS = 1000

# Returns the raw rows for the given months (YYYYMM), or for all months if passed None.
MonthReader = Callable[[list[int] | None], DataFrame]


def change_points(changed_rows: DataFrame, stocks: DataFrame, today: date) -> DataFrame:
    """Return ``symbol``, ``stock_id`` and ``spans`` (since, until) for each active stock with changed raw rows.

    A span is the date range from the first to the last changed date within a month.
    """
    eligible_rows = changed_rows.where(F.col("trade_date") <= today)
    span = F.struct(
        F.min("trade_date").alias("since"), F.max("trade_date").alias("until")
    )
    monthly_spans = eligible_rows.groupBy("symbol", month_number("trade_date")).agg(
        span.alias("span")
    )
    spans = monthly_spans.groupBy("symbol").agg(F.collect_list("span").alias("spans"))
    return materialise(spans.join(symbol_ids(stocks), "symbol"), "change-points")


def month_reader(raw: DataFrame) -> MonthReader:
    """Return a reader that uses predicate pushdown to select months from a table not partitioned by month."""

    def read_months(months: list[int] | None) -> DataFrame:
        if months is None:
            return raw
        predicate = F.lit(False)
        month_indices = sorted(month // 100 * 12 + month % 100 - 1 for month in months)
        for _, run in groupby(
            enumerate(month_indices), key=lambda entry: entry[1] - entry[0]
        ):
            month_starts = [
                F.make_date(F.lit(month // 12), F.lit(month % 12 + 1), F.lit(1))
                for _, month in run
            ]
            predicate |= F.col("trade_date").between(
                month_starts[0], F.last_day(month_starts[-1])
            )
        return raw.where(predicate)

    return read_months


def prefilter_by_symbols(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Filter ``df`` to the symbols in ``stocks``, or return it unchanged if there are too many to push down."""
    symbols = [
        row.symbol for row in stocks.select("symbol").take(MAX_PUSHDOWN_SYMBOLS + 1)
    ]
    return (
        df
        if len(symbols) > MAX_PUSHDOWN_SYMBOLS
        else df.where(F.col("symbol").isin(symbols))
    )


def stage_bars_around_changes(
    reader: MonthReader, changes: DataFrame, today: date, *, versioned: bool
) -> DataFrame:
    """Stage the clean bars in each changed stock's ``spans``, plus the lookback and lookahead the windows need.

    For most stocks only the weeks around a change are staged. Stocks with too few bars in that range (new,
    halted or thinly traded) fall back to their full history on the side with insufficient data.
    ``changed_until`` is the end of the latest span starting on or before the bar's date. Set ``versioned``
    if the raw rows may contain multiple versions of a bar.
    """
    trade_date = F.col("trade_date")
    changes = materialise(
        changes.withColumn("spans", _merge_spans(F.sort_array("spans"))), "joined-spans"
    )

    def filter_spans(condition: Callable[[Column], Column]) -> Column:
        return F.filter("spans", condition)

    def stage_bars(
        months: list[int] | None, stocks: DataFrame, predicate: Column
    ) -> DataFrame:
        df = prefilter_by_symbols(reader(months), stocks)
        df = (
            salted_join(df, stocks, ["symbol"], ["id"])
            if versioned
            else df.join(stocks, "symbol")
        )
        changed_until = F.array_max(
            filter_spans(lambda span: span["since"] <= trade_date)["until"]
        )
        df = df.where(predicate).withColumn("changed_until", changed_until)
        bars = valid_bars(newest_bars(df) if versioned else df, today)
        return bars.select(*FACT_KEY, *BAR_FIELDS, "changed_until")

    def has_too_few_bars(start: Column, end: Column) -> Column:
        bar_count = F.size(F.filter("days", lambda day: day.between(start, end)))
        return F.isnull("days") | (bar_count < LONG_WINDOW - 1)

    def lacks_lookback(span: Column) -> Column:
        return has_too_few_bars(_padded_start(span), F.date_sub(span["since"], 1))

    def lacks_lookahead(span: Column) -> Column:
        return (_padded_end(span) < today) & has_too_few_bars(
            F.date_add(span["until"], 1), _padded_end(span)
        )

    latest_span = F.array_max(
        filter_spans(lambda span: _padded_start(span) <= trade_date)
    )
    in_padded_span = F.coalesce(trade_date <= _padded_end(latest_span), F.lit(False))
    padded = materialise(
        stage_bars(_months_to_read(changes), changes, in_padded_span), "near-bars"
    )
    dates = changes.join(
        padded.groupBy("stock_id").agg(F.collect_list(trade_date).alias("days")),
        "stock_id",
        "left",
    )
    sparse_stocks = dates.select(
        *changes.columns,
        F.array_max(filter_spans(lacks_lookback)["since"]).alias("all_before"),
        F.array_min(filter_spans(lacks_lookahead)["until"]).alias("all_after"),
    )
    sparse_stocks = materialise(
        sparse_stocks.dropna(how="all", subset=["all_before", "all_after"]),
        "short-margins",
    )
    is_needed = (trade_date < F.col("all_before")) | (trade_date > F.col("all_after"))
    return padded.unionByName(
        materialise(
            stage_bars(None, sparse_stocks, is_needed & ~in_padded_span), "far-bars"
        )
    )


def recomputed_metrics(bars: DataFrame) -> DataFrame:
    """Return the rows from ``stage_bars_around_changes`` whose windows overlap a span, with their metrics.

    The values match those of a full rebuild.
    """
    window_start = F.lag("trade_date", LONG_WINDOW - 1).over(stock_window())
    overlaps_span = F.coalesce("start", "changed_until") <= F.col("changed_until")
    return (
        with_metrics(bars)
        .withColumn("start", window_start)
        .where(overlaps_span)
        .drop("start")
    )


def metric_differences(
    reader: MonthReader, recomputed: DataFrame, changes: DataFrame
) -> DataFrame:
    """Diff the recomputed metrics against the stored metrics, reading only the affected months.

    ``change`` is inserted, updated, or stale (a stored row whose bar is no longer clean). Stale
    rows contain the stored values; all other rows contain the new values.
    """
    values = F.struct(*METRIC_FIELDS)
    trade_date = F.col("trade_date")
    new = materialise(
        recomputed.select(*FACT_KEY, values.alias("new")), "recomputed-metrics"
    )
    affected_dates = new.select(trade_date).union(
        changes.select(F.explode("spans.since"))
    )
    stored = reader(
        [
            row[0]
            for row in affected_dates.select(month_number(trade_date))
            .distinct()
            .collect()
        ]
    )
    in_span = F.exists(
        "spans", lambda span: trade_date.between(span["since"], span["until"])
    )
    old = stored.join(changes, "stock_id").select(
        *FACT_KEY, values.alias("old"), in_span.alias("in_span")
    )
    change_type = first_matching_rule(
        {"inserted": F.isnull("old"), "stale": F.isnull("new"), "updated": F.lit(True)}
    )
    return (
        old.join(new, list(FACT_KEY), "full")
        .where(
            ~F.col("old").eqNullSafe(F.col("new"))
            & (F.isnotnull("new") | F.col("in_span"))
        )
        .select(
            *FACT_KEY,
            change_type.alias("change"),
            F.coalesce("new", "old").alias("shown"),
        )
        .select(*FACT_KEY, "change", "shown.*")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans less than ``LONG_WINDOW`` days apart, as the bars between them are recomputed anyway."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(
            F.datediff(later["since"], earlier["until"]) >= LONG_WINDOW, F.lit(True)
        )

    start_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    end_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        start_spans,
        end_spans,
        lambda first, last: first.withField("until", last["until"]),
    )


def _padded_start(span: Column) -> Column:
    return F.date_sub(span["since"], WINDOW_PADDING_DAYS)


def _padded_end(span: Column) -> Column:
    return F.date_add(span["until"], WINDOW_PADDING_DAYS)


def _months_to_read(changes: DataFrame) -> list[int]:
    span = F.col("span")
    starts = F.sequence(
        F.trunc(_padded_start(span), "month"),
        _padded_end(span),
        F.make_ym_interval(months=F.lit(1)),
    )
    months = changes.select(F.explode("spans").alias("span")).select(
        F.explode(starts).alias("first")
    )
    return [row[0] for row in months.select(month_number("first")).distinct().collect()]
