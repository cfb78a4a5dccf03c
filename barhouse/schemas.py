"""Explicit schemas and keys. Schemas are never inferred, so schema drift fails at scan time."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(14, 4)
PERCENT = DecimalType(10, 4)
WIDE_PERCENT = DecimalType(20, 4)

BAR_TYPES = {"open": PRICE, "high": PRICE, "low": PRICE, "close": PRICE, "volume": LONG}
METRIC_TYPES = {
    "close": PRICE,
    "daily_return": PERCENT,
    "moving_avg_7d": PRICE,
    "moving_avg_30d": PRICE,
    "volatility_7d": PERCENT,
    "volume_avg_7d": LONG,
}

PRICE_FIELDS = ("open", "high", "low", "close")
BAR_FIELDS = tuple(BAR_TYPES)
METRIC_FIELDS = tuple(METRIC_TYPES)

RAW_KEY = ("symbol", "trade_date")
FACT_KEY = ("stock_id", "trade_date")

# Version ordering columns: the row with the highest values is the latest version of a bar.
LANDING_ORDER = ("ingested_at", "id")
DOWNLOAD_ORDER = ("fetched_at", "download_id", "line_no")
PUBLISH_ORDER = ("loaded_at", "price_id")


def table(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + table(**columns).fields)


STOCKS = table(
    stock_id=LONG,
    symbol=TEXT,
    company_name=TEXT,
    sector=TEXT,
    exchange=TEXT,
    is_active=BOOLEAN,
    created_at=TIMESTAMP,
)
LISTINGS = table(
    listing_id=LONG, symbol=TEXT, company_name=TEXT, sector=TEXT, exchange=TEXT
)
VENDOR_DOWNLOADS = table(
    download_id=LONG,
    batch_id=TEXT,
    symbol=TEXT,
    run_mode=TEXT,
    start_date=DATE,
    end_date=DATE,
    attempt=INT,
    fetched_at=TIMESTAMP,
    error_text=TEXT,
    body=TEXT,
)
VENDOR_PANELS = table(panel_id=LONG, fetched_at=TIMESTAMP, body=TEXT)
RAW_PRICES = table(
    id=LONG,
    symbol=TEXT,
    trade_date=DATE,
    **BAR_TYPES,
    source=TEXT,
    ingested_at=TIMESTAMP,
    batch_id=TEXT,
)
PRICES = table(
    price_id=LONG, stock_id=LONG, trade_date=DATE, **BAR_TYPES, loaded_at=TIMESTAMP
)
METRICS = table(stock_id=LONG, trade_date=DATE, **METRIC_TYPES, computed_at=TIMESTAMP)
WITHHELD_PRICES = table(stock_id=LONG, trade_date=DATE, **BAR_TYPES, rule=TEXT)
QUARANTINE = table(
    symbol=TEXT,
    trade_date=DATE,
    id=LONG,
    **BAR_TYPES,
    batch_id=TEXT,
    reason=TEXT,
    hidden_good_id=LONG,
)
REJECTED_LISTINGS = extend(LISTINGS, reason=TEXT)
INGESTION_LOG = table(
    log_id=LONG,
    batch_id=TEXT,
    run_started_at=TIMESTAMP,
    run_ended_at=TIMESTAMP,
    symbols_total=INT,
    symbols_ok=INT,
    symbols_failed=INT,
    rows_inserted=INT,
    status=TEXT,
    message=TEXT,
)
# The warehouse's internal run log. Counts are longs because a load may contain billions of rows.
RUN_LOG = table(
    batch_id=TEXT,
    log_id=LONG,
    run_started_at=TIMESTAMP,
    run_ended_at=TIMESTAMP,
    symbols_total=LONG,
    symbols_ok=LONG,
    symbols_failed=LONG,
    rows_inserted=LONG,
    status=TEXT,
    message=TEXT,
)
QUALITY_LOG = table(
    check_id=LONG,
    batch_id=TEXT,
    check_name=TEXT,
    check_target=TEXT,
    failed_records=INT,
    severity=TEXT,
    passed=BOOLEAN,
    details=TEXT,
    checked_at=TIMESTAMP,
)
# The warehouse's internal check log. failed_records is a long for the same reason as the RUN_LOG counts.
CHECK_LOG = table(
    **{field.name: field.dataType for field in QUALITY_LOG} | {"failed_records": LONG}
)
RUN_REQUESTS = table(
    request_id=LONG,
    run_date=DATE,
    start_text=TEXT,
    end_text=TEXT,
    symbols_text=TEXT,
    raw_is_empty=BOOLEAN,
)
WATCHLIST = table(watchlist_id=LONG, user_id=LONG, stock_id=LONG, added_on=TIMESTAMP)
API_REQUESTS = table(
    call_id=LONG,
    user_id=LONG,
    requested_at=TIMESTAMP,
    route=TEXT,
    symbol=TEXT,
    history_days=INT,
    search_text=TEXT,
    sector=TEXT,
    sort_by=TEXT,
    sort_order=TEXT,
)

INPUT_SCHEMAS = {
    "stocks": STOCKS,
    "listings": LISTINGS,
    "vendor_downloads": VENDOR_DOWNLOADS,
    "vendor_panels": VENDOR_PANELS,
    "raw_prices": RAW_PRICES,
    "warehouse_prices": PRICES,
    "ingestion_log": INGESTION_LOG,
    "quality_log": QUALITY_LOG,
    "run_requests": RUN_REQUESTS,
    "watchlist": WATCHLIST,
    "api_requests": API_REQUESTS,
}
