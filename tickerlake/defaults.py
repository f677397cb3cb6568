"""Default timestamps. Jobs take these as arguments so that runs are reproducible."""

from datetime import datetime

# Start date for backfills and for the price history of new symbols.
HISTORY_FLOOR = datetime(2015, 1, 1)

# Default run timestamp for the built-in queries.
RUN_TIME = datetime(2025, 12, 20, 6)
