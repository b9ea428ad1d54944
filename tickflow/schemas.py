"""DDL schemas for the input datasets and the lake's tables."""

_OHLCV_FIELDS = "open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), volume bigint"
_TRADE_FIELDS = "symbol string, event_ts timestamp, price decimal(18,4), volume bigint"
_PERIOD_FIELDS = "symbol string, period string, period_start date"
_FAILURE_FIELDS = "raw_text string, failed_rules array<string>, feed string, ingest_ts timestamp, ingest_date date"

# Inputs

MARKETS = "market_code string, market_name string, time_zone string, currency string, holidays array<date>"
LISTINGS = "symbol string, company string, market_code string"
WATCHLIST = "entry_id bigint, account_id bigint, symbol string"
SYMBOL_PAIRS = "symbol_a string, symbol_b string"
API_RESPONSES = (
    "request_id bigint, run_id bigint, account_id bigint, symbol string, endpoint string, "
    "requested_at timestamp, http_status int, payload string, transport_error string"
)
FILES = "path string, content string, landed_at timestamp"
QUOTE_SNAPSHOTS = "snapshot_id bigint, ingest_ts timestamp, payload string"
BROKER_MESSAGES = "message_id bigint, shard_no int, enqueued_at timestamp, body string"
DAILY_BARS = f"bar_id bigint, symbol string, trade_date date, {_OHLCV_FIELDS}, feed string, ingest_ts timestamp"
TICKS = f"seq bigint, {_TRADE_FIELDS}, ingest_ts timestamp"

# Landing and bronze. The partition column comes last, where the streaming file source expects it.

ATTEMPTS = f"{API_RESPONSES}, outputsize string"
CALLS = "account_id bigint, run_id bigint, request_id bigint"
SAVE_ERRORS = "run_id bigint, request_id bigint, save_error string"
LANDED_REPLIES = (
    "run_id bigint, request_id bigint, source_file string, symbol string, ingest_ts timestamp, payload string, "
    "ingest_date date"
)
BRONZE_DOCUMENTS = f"feed string, {LANDED_REPLIES}"
BRONZE_LINES = (
    "feed string, source_file string, symbol string, ingest_ts timestamp, date string, open string, high string, "
    "low string, close string, volume string, corrupt boolean, raw_text string, ingest_date date"
)
BRONZE_QUOTES = "snapshot_id bigint, feed string, ingest_ts timestamp, payload string, ingest_date date"
FIELD_LIST = "field string, first_batch_id bigint"
BRONZE_EVENTS = (
    "message_id bigint, shard_no int, feed string, symbol string, ingest_ts timestamp, payload string, "
    "ingest_date date"
)

# Silver and quarantine

SILVER_FILE_BARS = f"symbol string, trade_date date, {_OHLCV_FIELDS}, source_file string, ingest_ts timestamp, processed_timestamp timestamp"
SILVER_QUOTES = f"{_TRADE_FIELDS}, snapshot_id bigint, ingest_ts timestamp, processed_timestamp timestamp"
SILVER_EVENTS = (
    "symbol string, event_ts timestamp, seq bigint, price decimal(18,4), volume bigint, message_id bigint, "
    "ingest_ts timestamp, processed_timestamp timestamp"
)
SILVER_BARS = f"symbol string, trade_date date, {_OHLCV_FIELDS}, bar_id bigint, ingest_ts timestamp"
SILVER_LIVE_TICKS = f"{TICKS}, processed_timestamp timestamp"
SLOT_BARS = f"symbol string, slot_start timestamp, {_OHLCV_FIELDS}, n_prices bigint"
PREVIOUS_CLOSES = (
    "symbol string, closed_on date, next_close_on date, close decimal(18,4)"
)
UNIFIED_BARS = (
    f"symbol string, trade_date date, feed string, {_OHLCV_FIELDS}, n_feeds int"
)
CHANGE_LOG = "symbol string, since date"

QUARANTINED_FILE_BARS = f"source_file string, symbol string, trade_date date, {_OHLCV_FIELDS}, {_FAILURE_FIELDS}"
QUARANTINED_QUOTES = f"snapshot_id bigint, {_TRADE_FIELDS}, {_FAILURE_FIELDS}"
QUARANTINED_EVENTS = (
    f"message_id bigint, shard_no int, seq bigint, {_TRADE_FIELDS}, {_FAILURE_FIELDS}"
)
QUARANTINED_BARS = f"{DAILY_BARS}, failed_rules array<string>"
QUARANTINED_TICKS = f"{TICKS}, failed_rules array<string>, reason string"

# Gold

DAILY_METRICS = (
    f"symbol string, trade_date date, {_OHLCV_FIELDS}, daily_return double, range_pct double, rolling_volatility double, "
    "feed string"
)
MOVING_AVERAGES = "symbol string, trade_date date, close decimal(18,4), ma_7d double, n_7d int, ma_30d double, n_30d int"
VOLATILITY = f"{_PERIOD_FIELDS}, n_days bigint, stddev_close double, stddev_return double, avg_volume double"
COMPARISON = (
    f"{_PERIOD_FIELDS}, first_close decimal(18,4), last_close decimal(18,4), period_return double, return_rank bigint, "
    "n_symbols bigint"
)
QUOTE_BARS = f"symbol string, trade_date date, {_OHLCV_FIELDS}, n_quotes bigint"
EVENT_BARS = f"symbol string, trade_date date, {_OHLCV_FIELDS}, n_events bigint"
LATEST_QUOTES = f"{_TRADE_FIELDS}, ingest_ts timestamp, snapshot_id bigint"
INTRADAY_BARS = (
    f"symbol string, window_start timestamp, {_OHLCV_FIELDS}, n_ticks bigint"
)
SLIDING_AVERAGES = "symbol string, window_start timestamp, n_ticks bigint, avg_price double, volume bigint, vwap double"
SESSIONS = "symbol string, session_start timestamp, session_end timestamp, n_ticks bigint, volume bigint"
PRICE_ALERTS = (
    "symbol string, trade_date date, direction string, seq bigint, event_ts timestamp, price decimal(18,4), "
    "reference_close decimal(18,4)"
)

# Reports

RUNS = "run_id bigint, started_at timestamp, ended_at timestamp, n_requests bigint, n_saved bigint, n_empty bigint"
FAILED_REQUESTS = "run_id bigint, request_id bigint, symbol string, requested_at timestamp, status string"
ENTRIES = (
    "entry_id bigint, account_id bigint, symbol string, entry_no int, status string, n_calls int, n_landed int, "
    "message string, run_id bigint"
)
CYCLES = (
    "cycle int, symbol string, month_start date, last_date date, feed string, close decimal(18,4), ma_30d double, "
    "n_days bigint, stddev_return double, avg_volume double, period_return double, return_rank bigint, "
    "n_live_ticks bigint"
)
REFETCH_CALLS = (
    "account_id bigint, symbol string, call_no int, needs_history boolean, call_date date, status string, "
    "n_records bigint"
)
RULE_COUNTS = (
    "feed string, ingest_date date, rule string, n_passed bigint, n_failed bigint"
)
FILE_COUNTS = f"source_file string, {RULE_COUNTS}"
BAR_CHANGES = "symbol string, trade_date date, change string, merge_id bigint"
AVERAGE_CHANGES = (
    "symbol string, trade_date date, change string, close decimal(18,4), ma_7d double, ma_30d double, "
    "old_ma_7d double, old_ma_30d double, merge_id bigint"
)
WITHDRAWALS = "feed string, ingest_date date"
WITHDRAWN_BARS = "symbol string, trade_date date, ingest_date date"
DELIVERIES = (
    "feed string, ingest_date date, n_rows bigint, n_bad_price bigint, n_no_volume bigint, n_no_symbol bigint, "
    "n_failed bigint, accepted boolean, failed_rules array<string>"
)
STREAM_QUALITY = (
    "hour_start timestamp, shard_no int, n_rows bigint, n_undecodable bigint, n_bad_price bigint, "
    "n_no_volume bigint, n_no_symbol bigint, n_no_time bigint, n_passed bigint"
)
FORECAST_ERRORS = (
    "model string, n_trained bigint, n_tested bigint, rmse double, naive_rmse double"
)
