"""The shift calendar: three 8-hour shifts a day, starting at 00:00, 08:00 and 16:00 UTC.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardpulse.functions.numbers import ColumnOrName, as_column, floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
SHIFT = 8 * HOUR
DAY = 24 * HOUR

SHIFTS = (1, 2, 3)


def to_epoch_micros(timestamp: ColumnOrName = "event_time") -> Column:
    """Convert a timestamp to epoch microseconds, aliased as ``at``."""
    return F.unix_micros(timestamp).alias("at")


def period_index(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` between the Unix epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def period_start(index: ColumnOrName, period_micros: int) -> Column:
    return F.timestamp_micros(as_column(index) * period_micros)


def shift_index(timestamp: ColumnOrName = "event_time") -> Column:
    """Return a consecutive shift index, in which shift 3 is followed by the next day's shift 1."""
    return period_index(timestamp, SHIFT).alias("shift_index")


def shift_window(timestamp: ColumnOrName = "event_time") -> Column:
    """Return the shift as a tumbling window, which a watermark needs to finalize the shift and evict its state."""
    return F.window(timestamp, f"{SHIFT} microseconds")


def day_index(timestamp: ColumnOrName = "event_time") -> Column:
    return period_index(timestamp, DAY).alias("day")


def date_of_day(day: ColumnOrName = "day") -> Column:
    return F.date_from_unix_date(as_column(day).cast("int"))


def shift_columns(index: ColumnOrName = "shift_index") -> tuple[Column, Column]:
    """Derive the ``shift_date`` and ``shift`` columns from a shift index."""
    index = as_column(index)
    return (
        date_of_day(floor_div(index, len(SHIFTS))).alias("shift_date"),
        (F.pmod(index, len(SHIFTS)) + 1).alias("shift"),
    )


def shift_date(timestamp: ColumnOrName = "event_time") -> Column:
    return date_of_day(period_index(timestamp, DAY)).alias("shift_date")


def shift_number(timestamp: ColumnOrName = "event_time") -> Column:
    return (F.pmod(period_index(timestamp, SHIFT), len(SHIFTS)) + 1).alias("shift")


def format_date(date: ColumnOrName = "shift_date") -> Column:
    """Format a date as a ``yyyy-MM-dd`` string."""
    return as_column(date).cast("string")


def explode_periods(grains: Sequence[str], date: ColumnOrName = "shift_date") -> Column:
    """Explode a date into one (``grain``, ``period_start``) row per grain: 'day', 'week', 'month' or 'all'.

    Weeks start on Monday, and ``period_start`` is null for 'all'.
    """
    date = as_column(date)
    period_starts = {
        "day": date,
        "week": F.trunc(date, "week"),
        "month": F.trunc(date, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(
            F.lit(grain).alias("grain"), period_starts[grain].alias("period_start")
        )
        for grain in grains
    )
    return F.inline(F.array(*periods))


def to_epoch_day(date: dt.date) -> int:
    """Convert a date to days since the Unix epoch, matching ``day_index``."""
    return (date - dt.date(1970, 1, 1)).days


def utc_timestamp_literal(date: dt.date, hour: int = 0) -> Column:
    """Build a UTC timestamp literal, which allows predicate pushdown to Parquet scans."""
    return F.timestamp_micros(F.lit(to_epoch_day(date) * DAY + hour * HOUR))


def in_shift(timestamp: ColumnOrName, date: dt.date, shift: int) -> Column:
    """Check whether ``timestamp`` falls in the given shift (start inclusive, end exclusive)."""
    timestamp = as_column(timestamp)
    hours = SHIFT // HOUR
    return (timestamp >= utc_timestamp_literal(date, (shift - 1) * hours)) & (
        timestamp < utc_timestamp_literal(date, shift * hours)
    )
