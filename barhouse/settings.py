"""Business constants shared by the jobs and the reports."""

# Lookback in calendar days for the initial backfill and for each daily load. Daily windows
# overlap on purpose, to cover holidays and pick up late vendor corrections.
BACKFILL_DAYS = 365
INCREMENTAL_DAYS = 7

# Source names recorded on bars loaded from downloads and from a table, respectively.
DEFAULT_SOURCE = "quote_api"
TABLE_SOURCE = "typed_table"

# A load is marked FAILED rather than PARTIAL if more than this percentage of symbols fail.
MAX_FAILED_PERCENT = 40

# Window sizes for the short and long trailing metrics, in bars rather than calendar days.
SHORT_WINDOW = 7
LONG_WINDOW = 30

# A one-day move above this threshold is more likely a split or a vendor error than a real move.
EXTREME_MOVE_PERCENT = 40

# Days without a new bar before the quality gate warns, and before the serving layer reports "stale".
GATE_STALE_DAYS = 5
SERVING_STALE_DAYS = 3

# A run still open after this many hours is assumed to have crashed.
STUCK_RUN_HOURS = 24

# Maximum length, in characters, of the stock table's text columns and of a run message.
STOCK_TEXT_LIMITS = {"symbol": 20, "company_name": 150, "sector": 100, "exchange": 50}
MESSAGE_LIMIT = 2000

# Allowed values for run status and check severity.
RUN_STATUSES = ("RUNNING", "SUCCESS", "PARTIAL", "FAILED")
SEVERITIES = ("ERROR", "WARN")

# Price chart ranges in calendar days: the available options, the default and the maximum.
CHART_RANGES = (30, 90, 180, 365)
DEFAULT_HISTORY_DAYS = 90
MAX_HISTORY_DAYS = 3650

# Fallback label for reporting stocks that have no sector.
UNCLASSIFIED = "Unclassified"
