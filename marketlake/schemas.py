"""Explicit schemas. Schema inference is avoided because it would turn the ticker ``007`` into 7.

``ts`` is in the exchange's local time. All other timestamps are in UTC. Both are timezone-naive.
"""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("ticker", "ts", *OHLCV_COLUMNS)
TICKER_DAY_KEYS = ["ticker", "trade_date"]

PRICE_FIELDS = ", ".join(f"{name} double" for name in PRICE_COLUMNS)

BARS = f"ticker string, ts timestamp_ntz, {PRICE_FIELDS}, volume bigint"
RAW_BARS = f"{BARS}, symbol string"
BAR_DELIVERIES = f"file_path string, landed_at timestamp_ntz, {BARS}"
CSV_BARS = (
    f"ts timestamp_ntz, {PRICE_FIELDS}, volume bigint, ticker string, symbol string"
)

DAILY_BARS = """
    ticker string, trade_date date, total_volume bigint, bar_count bigint, avg_close double,
    day_high double, day_low double, day_open double, day_close double"""
REFINED = f"""{DAILY_BARS},
    sma_7 double, sma_21 double, prev_avg_close double, pct_change double, days_since_start int,
    year int, month int, processed_at timestamp_ntz"""

INSTRUMENTS = "ticker string, symbol string, description string, sector string"
PROVIDER_BARS = f"""
    symbol string, bar_time string, {PRICE_FIELDS},
    volume double, dividends double, stock_splits double, fault string"""
EXTRACT_LINES = "file_path string, line_no bigint, line_text string"

LAKE_FILES = "file_path string, size_bytes bigint, modified_at timestamp_ntz"
UPLOAD_LOG = """
    file_path string, trade_date date, ticker string, extracted_at timestamp_ntz, records bigint,
    period_token string"""
LOAD_OUTCOMES = """
    load_id bigint, started_at timestamp_ntz, ticker string, outcome string, records bigint,
    file_count bigint, first_date date, last_date date, download_s double, upload_s double,
    error_text string"""
ARRIVAL_EVENTS = (
    "event_id bigint, function_name string, received_at timestamp_ntz, payload string"
)
JOB_RUNS = """
    run_id string, job_name string, run_state string, started_at timestamp_ntz,
    completed_at timestamp_ntz, arguments array<struct<arg_name: string, arg_value: string>>,
    error_text string"""
LOG_EVENTS = "log_id bigint, source_name string, log_stream string, epoch_ms bigint, message string"
