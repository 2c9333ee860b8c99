"""Default reporting dates and market index for the queries."""

from datetime import date, datetime

NOW = datetime(2025, 4, 1)
TODAY = NOW.date()
LAST_TRADING_DAY = date(2025, 3, 31)
TRAINING_CUTOFF = date(2025, 2, 1)
MARKET_INDEX = "IXALL"
