"""DuckDB reference SQL for the ``refining`` queries."""

from marketlake.queries.common_sql import (
    MERGED_BARS,
    NOW,
    REFINED_FROM_BARS,
    REFINED_FROM_RAW,
    TYPED_PROVIDER_ROWS,
)

REFINED_WITH_PROCESSED_AT = (
    f"WITH {REFINED_FROM_RAW} SELECT *, {NOW} AS processed_at FROM refined"
)

_AVAILABLE_AT_CUTOFF = f"ts + INTERVAL 3 HOUR + to_hours(if(ts = ts::DATE, 18, 0)) <= {NOW} - INTERVAL 7 DAY"

POINT_IN_TIME_REFINED = f"""
WITH landed AS (SELECT * FROM bar_deliveries WHERE {_AVAILABLE_AT_CUTOFF} AND landed_at <= {NOW} - INTERVAL 7 DAY),
past AS (SELECT * FROM raw_bars WHERE {_AVAILABLE_AT_CUTOFF}),
{MERGED_BARS.replace("bar_deliveries", "landed").replace("raw_bars", "past")}, {REFINED_FROM_BARS}
SELECT *, {NOW} - INTERVAL 7 DAY AS processed_at FROM refined"""

RECOMPUTED_ROWS = f"""
WITH {MERGED_BARS}, {REFINED_FROM_BARS}
SELECT * FROM refined r
WHERE trade_date >= (SELECT min(ts)::DATE FROM bar_deliveries d WHERE d.ticker = r.ticker)"""

REFINED_PROVIDER_HISTORY = f"""
WITH {TYPED_PROVIDER_ROWS},
bars AS (
    SELECT * FROM instruments JOIN readable USING (symbol) ANTI JOIN broken USING (symbol)
    WHERE trade_date <= DATE '2025-03-31'),
{REFINED_FROM_BARS}
SELECT * FROM refined"""
