"""Default parameters of the runnable queries.

Clocks are fixed instants rather than "now" so that a rerun of a query over
the same tables returns the same rows; pass your own to run live.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

# Run clock of an ingestion batch (stamped as its ingestion time).
RUN_CLOCK = datetime(2025, 4, 5, 0, 0, 0, tzinfo=timezone.utc)
# Time stamped on alerts.
ALERT_TIME = datetime(2025, 4, 5, 0, 0, 0, tzinfo=timezone.utc)
# Report time printed on coverage lines.
REPORT_TIME = datetime(2025, 4, 5, 0, 0, 0, tzinfo=timezone.utc)
# Instant of an as-of snapshot.
AS_OF = datetime(2025, 3, 20, 0, 0, 0, tzinfo=timezone.utc)
# Date range of a silver slice, inclusive.
SLICE_FROM = date(2025, 3, 10)
SLICE_TO = date(2025, 3, 16)
# Writer tag of ingested batches.
SOURCE_TAG = "vendor_rest"
# Watchlist of the single-list filter.
WATCHLIST_ID = 7
# Rows of the "newest quotes" previews.
RECENT_ROWS = 20
# Rounded-volatility threshold of the gold summary.
HIGH_VOLATILITY = 3.0
# How long after a signal its outcome is taken.
HORIZON = timedelta(hours=24)
# Ingestion times between which silver revisions are listed.
REVISED_FROM = datetime(2025, 3, 17, tzinfo=timezone.utc)
REVISED_TO = datetime(2025, 3, 18, tzinfo=timezone.utc)
# From when on a correction repairs stored silver.
REPAIR_FROM = datetime(2025, 3, 17, tzinfo=timezone.utc)
# Forecasts are made from here on, by a model of the quotes before.
FORECAST_CUTOFF = datetime(2025, 3, 24, tzinfo=timezone.utc)
# When the next polling round starts, and the vendor's limits on it.
POLLING_START = datetime(2025, 4, 1, tzinfo=timezone.utc)
CALL_SECONDS = 15
CALLS_PER_DAY = 500
