"""Default as-of timestamps for plans. No result depends on the wall clock."""

import datetime as dt

REPORT_TIME = dt.datetime(2025, 1, 3, 11, 0)
LOAD_TIME = dt.datetime(2025, 1, 3, 13, 0)
ALERT_TIME = dt.datetime(2025, 1, 3, 19, 10)

# Date range that the stored daily totals are expected to cover.
FIRST_LOAD_DAY = dt.date(2024, 9, 16)
LAST_LOAD_DAY = dt.date(2025, 1, 4)
