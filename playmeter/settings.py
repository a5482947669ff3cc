"""Defaults shared by jobs and reports.

Library results never depend on the system clock: every computation that needs the current
time takes an ``as_of`` timestamp. The CLI passes in the current time.
"""

from datetime import UTC, datetime, timedelta

# Default ``as_of`` timestamp for the ``queries`` modules.
AS_OF = datetime(2025, 3, 31, 21, 5, tzinfo=UTC)

# Default start timestamp for the freshness and completeness histories.
HISTORY_START = datetime(2025, 3, 4, tzinfo=UTC)

# Lookback window for health indicators.
RECENT_WINDOW = timedelta(hours=24)

# Delay from the start of a UTC day to its nightly promotion at 02:30 the next day.
PROMOTION_DELAY = timedelta(days=1, hours=2, minutes=30)

# Timestamps are stored in UTC and converted to this time zone only for display.
DISPLAY_ZONE = "Europe/Paris"
