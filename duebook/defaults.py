"""Default business dates for jobs and reports."""

from datetime import date, datetime, timedelta

# Snapshot date of the operational tables. Balances and aging are reported as of the start of this day.
AS_OF = date(2026, 7, 1)

# How long an installment may be past due before its plan is classified as bad.
GRACE_PERIOD = timedelta(days=30)

# The first day of business, which is also where the calendar dimension starts.
FIRST_DAY = date(2024, 1, 1)
LAST_CALENDAR_DAY = date(2030, 12, 31)

# Hourly load schedule for the day following the snapshot.
RUN_INTERVAL = timedelta(hours=1)
LOOKBACK = timedelta(hours=1)
FIRST_RUN = datetime(2026, 7, 1, 1)
EVENING_RUN = datetime(2026, 7, 1, 20)
LAST_RUN = datetime(2026, 7, 2, 0)
