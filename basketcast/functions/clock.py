"""Date and time arithmetic in the shop's local time.

Timestamps are timezone-naive. Spark's ``date_trunc`` and ``timestamp_diff`` convert through the
session time zone, which shifts timestamps in a daylight saving gap, so these helpers avoid them.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, hour, lit, make_dt_interval

SECONDS_PER_HOUR = 3600


def add_days(day: date, days: int) -> date:
    """Return ``day`` offset by ``days``, which may be negative."""
    return day + timedelta(days=days)


def date_range_ending(end_date: date, num_days: int) -> list[date]:
    """Return ``num_days`` consecutive dates up to and including ``end_date``."""
    return [add_days(end_date, offset) for offset in range(1 - num_days, 1)]


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def hours_interval(num_hours: int | Column) -> Column:
    """Return an interval of ``num_hours`` hours."""
    return make_dt_interval(hours=lit(num_hours))


def event_day() -> Column:
    """Return the calendar date of the event."""
    return col("ts").cast("date")


def event_hour() -> Column:
    """Return the event timestamp truncated to the hour."""
    return event_day().cast("timestamp_ntz") + hours_interval(hour("ts"))


def age_days(ts: Column, as_of: date | Column) -> Column:
    """Return calendar days from ``ts`` to ``as_of``. Any time on the previous day gives 1."""
    return datediff(lit(as_of), ts.cast("date")).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_HOUR


def decay(ts: Column, as_of: date, half_life: float) -> Column:
    """Return an exponential decay weight that halves every ``half_life`` calendar days."""
    return F.pow(lit(0.5), age_days(ts, as_of) / half_life)
