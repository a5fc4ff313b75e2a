"""Column expressions for timezone-naive timestamps.

All timestamps are `timestamp_ntz`. Spark's `date_trunc`, `date_format` and `lit` would convert them through
the session time zone and shift values in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.schemas import TIME

# Friday and Saturday in `dayofweek` numbering (Sunday = 1).
WEEKEND_DAYS = (6, 7)


def timestamp_literal(value: datetime | date | None) -> Column:
    """Return a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return F.lit(value and value.isoformat()).cast(TIME)


def month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(time, "month")


def month_label(time: Column | str) -> Column:
    """Format the timestamp as a year-month string, like '2026-03'."""
    return F.substring_index(month_start(time).cast("string"), "-", 2)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hour_start(time: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return time.cast("date").cast(TIME) + F.make_dt_interval(hours=F.hour(time))


def is_weekend(
    time: Column | str, weekend_days: tuple[int, ...] = WEEKEND_DAYS
) -> Column:
    """Return whether the timestamp falls on one of `weekend_days`."""
    return F.dayofweek(time).isin(*weekend_days)


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, with `width` in whole seconds."""
    seconds = (time - timestamp_literal(datetime.min)).cast("long")
    return F.call_function("div", seconds, F.lit(width // timedelta(seconds=1)))


def time_text(time: Column) -> Column:
    """Format the timestamp with microsecond precision, like '2025-03-01 08:05:00.000000'."""
    text = time.cast("string")
    fraction = F.split_part(text, F.lit("."), F.lit(2))
    return F.concat(
        F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0")
    )


def add_months(day: date, months: int) -> date:
    """Add `months` to the date and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)
