"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from barhouse.queries import sql
from barhouse.schemas import BAR_TYPES, DATE, INPUT_SCHEMAS, LONG, TEXT, table

TODAY = date(2026, 3, 10)
NOON = datetime(2026, 3, 10, 12, tzinfo=timezone.utc)
HEADER = "Date,Open,High,Low,Close,Volume"
CLEAN_BARS_SCHEMA = table(stock_id=LONG, symbol=TEXT, trade_date=DATE, **BAR_TYPES)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def make_stock(stock_id: int, symbol: str, **overrides) -> dict:
    defaults = {
        "company_name": f"Company {stock_id}",
        "is_active": True,
        "created_at": NOON,
    }
    return {"stock_id": stock_id, "symbol": symbol, **defaults, **overrides}


def make_flat_bar(trade_date: date, close, **overrides) -> dict:
    """Build a bar whose OHLC prices all equal ``close`` unless overridden."""
    prices = dict.fromkeys(["open", "high", "low", "close"], close)
    return {"trade_date": trade_date, **prices, "volume": 100, **overrides}


def make_raw_row(
    row_id: int, symbol: str, trade_date: date, close, **overrides
) -> dict:
    """Build a raw price row ingested ``row_id`` seconds after ``NOON``."""
    metadata = {
        "source": "feed",
        "ingested_at": NOON + timedelta(seconds=row_id),
        "batch_id": "b",
    }
    return make_flat_bar(
        trade_date, close, **{"id": row_id, "symbol": symbol, **metadata, **overrides}
    )


def make_bar_series(stock_id: int, closes: Iterable, **overrides) -> list[dict]:
    """Build clean bars for consecutive days ending on ``TODAY``."""
    closes = list(closes)
    return [
        make_flat_bar(
            days_ago(len(closes) - n),
            close,
            stock_id=stock_id,
            symbol=f"S{stock_id}",
            **overrides,
        )
        for n, close in enumerate(closes, 1)
    ]


def make_download(download_id: int, symbol: str, body: str | None, **overrides) -> dict:
    defaults = {
        "batch_id": "b",
        "run_mode": "INCREMENTAL",
        "start_date": days_ago(7),
        "end_date": days_ago(-1),
        "attempt": 1,
        "fetched_at": NOON + timedelta(seconds=download_id),
    }
    return {
        "download_id": download_id,
        "symbol": symbol,
        "body": body,
        **defaults,
        **overrides,
    }


def make_response_body(closes: Mapping[date, object], volume: int = 100) -> str:
    """Build a vendor CSV response with one flat bar per date."""
    lines = (
        f"{day},{close},{close},{close},{close},{volume}"
        for day, close in closes.items()
    )
    return "\n".join([HEADER, *lines])


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table, filling missing fields with null and casting numbers in decimal columns."""
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }

    def coerce_value(name, value):
        return (
            round(Decimal(str(value)), 4)
            if name in decimal_columns and value is not None
            else value
        )

    records = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or sorted scalars for a single column."""
    rows = _sort_rows(
        [tuple(row.values()) for row in collect_records(df.select(*columns))]
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that columns, types and rows match the reference SQL, within a tolerance for doubles."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql.statement(query_name))
    assert _get_column_types(actual) == _get_column_types(expected)
    columns = actual.column_names
    actual_rows, expected_rows = (
        _sort_rows(zip(*t.select(columns).to_pydict().values()))
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_column_types(arrow_table: pa.Table) -> dict:
    return {f.name: getattr(f.type, "value_type", f.type) for f in arrow_table.schema}


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
