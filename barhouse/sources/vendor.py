"""Parse vendor CSV responses with varying headers into typed bars.

Each response is parsed using its own header. Spark's CSV reader applies one header to all
files, so the text is instead split and cast with column expressions, which needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.functions.dates import parse_iso_date, utc_date
from barhouse.functions.numbers import parse_price, parse_volume
from barhouse.schemas import BAR_FIELDS, PRICE_FIELDS
from barhouse.session import repartition_by_key


def deduplicate_downloads(downloads: DataFrame) -> DataFrame:
    """Drop duplicate downloads, since the same response may be delivered more than once."""
    return repartition_by_key(downloads, "download_id").distinct()


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each valid line of ``body`` into a typed bar with ``line_no`` and the other input columns.

    A response missing a required column yields no rows. A line is dropped if it has the wrong number
    of cells, an invalid date or no close; any other malformed cell becomes null.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    layout, cells = F.col("layout"), F.col("cells")
    lines = _with_layout(responses).select(
        *passthrough_cols, "layout", _explode_lines()
    )
    bars = lines.where((F.col("line") > 0) & _is_parsable_bar(cells, layout)).select(
        *passthrough_cols,
        (F.col("line") + 1).alias("line_no"),
        _parse_trade_date(cells, layout["date"]).alias("trade_date"),
        *(_get_cell(cells, layout[field]).alias(field) for field in BAR_FIELDS),
    )
    return _cast_bar_columns(bars)


def parse_table(df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Parse tabular vendor data (CSV, JSON or Parquet) using the same rules as ``parse_responses``.

    Column names are matched ignoring case and surrounding whitespace. The trade date comes from ``date``,
    ``trade_date`` or ``datetime``, falling back to the first column; timestamps use their UTC date.
    The ``carried`` columns are also required and are passed through to the output.
    """
    names = [
        name.partition("|")[0].strip().lower().replace(" ", "_") for name in df.columns
    ]
    cells = df.toDF(*(f"cell_{position}" for position in range(len(names))))

    def find_column_index(*fields: str) -> int:
        return next((names.index(field) for field in fields if field in names), 0)

    def to_trimmed_string(cell: Column) -> Column:
        return F.trim(cell.cast("string"))

    date_index = find_column_index("date", "trade_date", "datetime")
    trade_date = (
        utc_date(cells[date_index])
        if cells.dtypes[date_index][1] == "timestamp"
        else _parse_date_prefix(to_trimmed_string(cells[date_index]))
    )
    bars = cells.select(
        *(cells[find_column_index(name.lower())].alias(name) for name in carried),
        trade_date.alias("trade_date"),
        *(
            to_trimmed_string(cells[find_column_index(field)]).alias(field)
            for field in BAR_FIELDS
        ),
    )
    has_required_columns = all(
        name.lower() in names for name in (*carried, *BAR_FIELDS)
    )
    return _cast_bar_columns(
        bars.where(
            F.isnotnull("trade_date")
            & _has_close_value(F.col("close"))
            & has_required_columns
        )
    )


def inspect_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with a summary of its contents.

    ``missing`` lists the missing required columns, ``data_lines`` counts the non-empty lines after
    the header and ``bar_dates`` holds the date of each bar that ``parse_responses`` would return.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    layout = F.col("layout")
    data_lines = F.filter(
        _split_lines(), lambda line, index: (index > 0) & (line != "")
    )
    bars = F.filter(
        F.transform(data_lines, _split_cells),
        lambda cells: _is_parsable_bar(cells, layout),
    )
    missing_fields = (F.when(layout[field] < 0, field) for field in BAR_FIELDS)
    return _with_layout(responses).select(
        *passthrough_cols,
        F.isnotnull("body").alias("answered"),
        F.array_compact(F.array(*missing_fields)).alias("missing"),
        F.size(data_lines).cast("long").alias("data_lines"),
        F.transform(bars, lambda cells: _parse_trade_date(cells, layout["date"])).alias(
            "bar_dates"
        ),
    )


def classify_downloads(downloads: DataFrame) -> DataFrame:
    """Label each download as ``ok`` or with the reason it produced no bars."""
    bar_count = F.size("bar_dates").cast("long")
    verdict = first_matching_rule(
        {
            "error": ~F.col("answered"),
            "empty": F.col("data_lines") == 0,
            "missing_columns": F.size("missing") > 0,
            "no_bars": bar_count == 0,
            "ok": F.lit(True),
        }
    )
    return inspect_responses(deduplicate_downloads(downloads)).select(
        "download_id",
        "batch_id",
        "symbol",
        "attempt",
        verdict.alias("verdict"),
        F.when(verdict == "missing_columns", F.array_join("missing", ",")).alias(
            "missing"
        ),
        "data_lines",
        bar_count.alias("bars"),
    )


def parse_panels(panels: DataFrame) -> DataFrame:
    """Reshape wide panels with ``field|symbol`` columns into one bar per line and symbol.

    The header is resolved into cell positions once per panel, so reshaping needs no pivot.
    """
    names, cells = F.col("names"), F.col("cells")

    def build_bar_struct(layout: Column) -> Column:
        values = (_get_cell(cells, layout[field]).alias(field) for field in BAR_FIELDS)
        return F.struct(layout["symbol"].alias("symbol"), *values)

    lines = (
        repartition_by_key(panels.select("panel_id", "body"), "panel_id")
        .withColumn(
            "names", F.transform(_parse_header_cells(), _normalize_panel_column_name)
        )
        .withColumns({"width": F.size(names), "layouts": _resolve_panel_layouts(names)})
        .select("panel_id", "width", "layouts", _explode_lines())
        .withColumn("trade_date", _parse_trade_date(cells, F.lit(0)))
        .where(
            (F.col("line") > 0)
            & (F.size(cells) == F.col("width"))
            & F.isnotnull("trade_date")
        )
    )
    bars = lines.select(
        "panel_id",
        (F.col("line") + 1).alias("line_no"),
        "trade_date",
        F.inline(F.transform("layouts", build_bar_struct)),
    )
    bars_with_close = bars.where(_has_close_value(F.col("close")))
    return _cast_bar_columns(bars_with_close).select(
        "panel_id", "line_no", "symbol", "trade_date", *BAR_FIELDS
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("body", F.lit("")), r"\r?\n")


def _split_cells(line: Column) -> Column:
    return F.split(line, ",")


def _parse_header_cells() -> Column:
    return _split_cells(F.split(F.coalesce("body", F.lit("")), r"\r?\n", 2)[0])


def _explode_lines() -> Column:
    return F.posexplode(F.transform(_split_lines(), _split_cells)).alias(
        "line", "cells"
    )


def _parse_field_name(header_cell: Column) -> Column:
    return F.lower(F.trim(F.substring_index(header_cell, "|", 1)))


def _index_of(names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``name``, or -1 if it is absent."""
    return (F.array_position(names, name) - 1).cast("int")


def _with_layout(responses: DataFrame) -> DataFrame:
    """Add a ``layout`` struct with the header's column count and the positions of the date and bar fields."""
    names = F.col("names")
    layout = F.struct(
        F.size(names).alias("width"),
        F.greatest(_index_of(names, "date"), F.lit(0)).alias("date"),
        *(_index_of(names, field).alias(field) for field in BAR_FIELDS),
    )
    with_names = responses.withColumn(
        "names", F.transform(_parse_header_cells(), _parse_field_name)
    )
    return with_names.withColumn("layout", layout)


def _normalize_panel_column_name(header_cell: Column, index: Column) -> Column:
    """Normalize a panel column name to ``field|symbol``; return null for the date column or any other format."""
    separator_pos = F.instr(header_cell, "|")
    symbol = F.trim(F.substr(header_cell, separator_pos + 1))
    return F.when(
        (index > 0) & (separator_pos > 0),
        F.concat_ws("|", _parse_field_name(header_cell), symbol),
    )


def _resolve_panel_layouts(names: Column) -> Column:
    """Return the field positions for each symbol in a panel that has every bar field."""
    prefix = "close|"
    close_names = F.array_distinct(
        F.filter(names, lambda name: name.startswith(prefix))
    )
    symbols = F.transform(
        close_names, lambda name: F.substr(name, F.lit(len(prefix) + 1))
    )

    def build_layout(symbol: Column) -> Column:
        positions = (
            _index_of(names, F.concat(F.lit(f"{field}|"), symbol)).alias(field)
            for field in BAR_FIELDS
        )
        return F.struct(symbol.alias("symbol"), *positions)

    return F.filter(F.transform(symbols, build_layout), _has_required_fields)


def _has_required_fields(layout: Column) -> Column:
    return F.least(*(layout[field] for field in BAR_FIELDS)) >= 0


def _get_cell(cells: Column, position: Column) -> Column:
    return F.trim(F.get(cells, position))


def _parse_date_prefix(text: Column) -> Column:
    """Parse the leading ISO date. Any trailing time or time zone is ignored, so the day never shifts."""
    return parse_iso_date(F.substring(text, 1, len("YYYY-MM-DD")))


def _parse_trade_date(cells: Column, position: Column) -> Column:
    return _parse_date_prefix(_get_cell(cells, position))


def _has_close_value(close: Column) -> Column:
    return (close != "") & (F.lower(close) != "nan")


def _is_parsable_bar(cells: Column, layout: Column) -> Column:
    return (
        F.when(_has_required_fields(layout), F.size(cells) == layout["width"])
        & _has_close_value(_get_cell(cells, layout["close"]))
        & _parse_trade_date(cells, layout["date"]).isNotNull()
    )


def _cast_bar_columns(bars: DataFrame) -> DataFrame:
    prices = {field: parse_price(F.col(field)) for field in PRICE_FIELDS}
    return bars.withColumns({**prices, "volume": parse_volume(F.col("volume"))})
