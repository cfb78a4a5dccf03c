"""Apply watchlist add and remove requests in order, using set-based operations instead of sequential replay.

Symbol matching is case-insensitive, so stocks whose symbols differ only by case form a family. Its
``family_id`` is the lowest ``stock_id`` (the canonical stock). An add inserts the canonical stock and a
remove deletes the whole family. After either, whether the user watches the family no longer depends on
earlier requests. Each outcome therefore follows from the previous request, and the final state from
the last remove and any subsequent adds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import first_matching_rule
from barhouse.functions.text import symbol_lookup
from barhouse.operators.joins import salted_join
from barhouse.operators.ordering import OrderedRows
from barhouse.schemas import LONG, TEXT, TIMESTAMP, table
from barhouse.serving.stocks import build_symbol_lookup
from barhouse.sources.scratch import materialise

ADD, REMOVE = "watch_add", "watch_remove"

RESOLVED_REQUESTS = table(
    call_id=LONG, user_id=LONG, requested_at=TIMESTAMP, route=TEXT, family_id=LONG
)

ENTRY_KEY = ["user_id", "stock_id"]
HOLDING_KEY = ["user_id", "family_id"]
REQUEST_ORDER = ["requested_at", "call_id"]


def filter_watchlist_calls(api_requests: DataFrame) -> DataFrame:
    """Return the add and remove calls with the normalised symbol as ``lookup`` (null if invalid)."""
    return api_requests.where(F.col("route").isin(ADD, REMOVE)).select(
        "call_id",
        "user_id",
        "requested_at",
        "route",
        symbol_lookup("symbol").alias("lookup"),
    )


def is_add() -> Column:
    """Check whether a watchlist call is an add request."""
    return F.col("route") == ADD


def resolve_requests(api_requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Deduplicate watchlist calls and look up their ``family_id`` (null if unknown)."""
    calls = filter_watchlist_calls(api_requests)
    return salted_join(
        calls.distinct(), _family_lookup(stocks), ["lookup"], ["call_id"], "left"
    )


def compact_requests(requests: DataFrame) -> DataFrame:
    """Keep the last remove and subsequent adds per user and family. Late arrivals never need the dropped rows."""
    resolved = requests.where(F.isnotnull("family_id")).select(*RESOLVED_REQUESTS.names)
    sort_key = F.struct(*REQUEST_ORDER)
    last_removes = (
        resolved.where(~is_add())
        .groupBy(*HOLDING_KEY)
        .agg(F.max(sort_key).alias("removed"))
    )
    return (
        salted_join(resolved, last_removes, HOLDING_KEY, ["call_id"], "left")
        .where(F.isnull("removed") | (sort_key >= F.col("removed")))
        .drop("removed")
    )


def entry_changes(
    watchlist: DataFrame, compacted_requests: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return the final state of each watchlist entry affected by the compacted requests.

    Entries that end up absent have a null ``added_on``. Inserted entries have no ``watchlist_id`` yet.
    """
    net_changes = compacted_requests.groupBy(*HOLDING_KEY).agg(
        F.bool_or(~is_add()).alias("cleared"),
        F.min(F.when(is_add(), F.col("requested_at"))).alias("first_add"),
    )
    net_changes = materialise(net_changes, "request-effects")
    retained_entry = F.when(
        ~F.col("cleared"), F.struct("watchlist_id", "added_on")
    ).alias("kept")
    existing = (
        _with_family(watchlist, stocks)
        .join(net_changes, HOLDING_KEY)
        .select(*ENTRY_KEY, retained_entry)
    )
    requested = net_changes.select(
        "user_id", F.col("family_id").alias("stock_id"), "first_add"
    )
    added_on = F.coalesce("kept.added_on", "first_add").alias("added_on")
    return existing.join(requested, ENTRY_KEY, "full").select(
        "kept.watchlist_id", *ENTRY_KEY, added_on
    )


def request_outcomes(
    watchlist: DataFrame, api_requests: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return the outcome of each add or remove call, based on the user's watchlist at request time."""
    requests = materialise(resolve_requests(api_requests, stocks), "watch-requests")
    ordered_requests = (
        OrderedRows.of(requests, HOLDING_KEY, REQUEST_ORDER).scan(is_add()).rows
    )
    initial_state = (
        _with_family(watchlist, stocks)
        .groupBy(*HOLDING_KEY)
        .agg(F.bool_or(F.col("stock_id") == F.col("family_id")).alias("held_first"))
    )
    previous_is_add = F.col("previous")
    has_canonical_stock = F.coalesce(previous_is_add, "held_first")
    has_any_variant = F.coalesce(previous_is_add, F.isnotnull("held_first"))
    outcome = first_matching_rule(
        {
            "invalid": F.isnull("lookup"),
            "unknown": is_add() & F.isnull("family_id"),
            "already_present": is_add() & has_canonical_stock,
            "added": is_add(),
            "removed": F.isnotnull("family_id") & has_any_variant,
            "not_found": F.lit(True),
        }
    )
    return salted_join(
        ordered_requests, initial_state, HOLDING_KEY, ["call_id"], "left"
    ).select(
        "call_id",
        "user_id",
        "route",
        F.col("family_id").alias("stock_id"),
        outcome.alias("outcome"),
    )


def _family_lookup(stocks: DataFrame) -> DataFrame:
    return build_symbol_lookup(stocks).withColumnRenamed("stock_id", "family_id")


def _with_family(watchlist: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add ``family_id``. Only the few non-canonical stocks need a lookup; the rest use their ``stock_id``."""
    variants = (
        stocks.select("stock_id", F.upper("symbol").alias("lookup"))
        .join(_family_lookup(stocks), "lookup")
        .where(F.col("stock_id") != F.col("family_id"))
        .drop("lookup")
    )
    entries = salted_join(watchlist, variants, ["stock_id"], ["user_id"], "left")
    return entries.withColumn("family_id", F.coalesce("family_id", "stock_id"))
