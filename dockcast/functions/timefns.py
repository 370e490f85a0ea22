"""Instants, local wall clocks and calendar parts.

Instants are parsed from ISO-8601 text with their offset honoured. Calendar
features use the wall clock of a zone (Europe/Paris by default); the session is pinned
to UTC so that the conversion is never ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockcast.functions.holidays import is_holiday


#: A whole instant: date, time and offset. A cast alone would complete a lone time with today's date.
ISO_INSTANT = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)\s*$"


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text with date, time and offset -> TimestampType; null for anything else."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(ISO_INSTANT), col.try_cast("timestamp"))


def local_wall_clock(instant: Column | str, zone: str) -> Column:
    """The wall clock of ``zone`` at an instant, as a timestamp without zone."""
    col = F.col(instant) if isinstance(instant, str) else instant
    # convert_timezone would look both zones up again for every row, which takes eight times as long.
    return F.from_utc_timestamp(col.cast("timestamp"), zone).cast("timestamp_ntz")


def utc_date(instant: Column | str) -> Column:
    """UTC calendar date of an instant (the session is pinned to UTC)."""
    col = F.col(instant) if isinstance(instant, str) else instant
    return F.to_date(col)


def weekday_monday0(day: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(day)


def calendar_columns(local_time: Column | str) -> dict[str, Column]:
    """date, hour, day_of_week, month, day_of_year, weekend and holiday of a local wall clock."""
    lt = F.col(local_time) if isinstance(local_time, str) else local_time
    day = F.to_date(lt)
    dow = weekday_monday0(day)
    return {
        "date": day,
        "hour": F.hour(lt),
        "day_of_week": dow,
        "month": F.month(day),
        "day_of_year": F.dayofyear(day),
        "weekend": (dow >= 5).cast("int"),
        "holiday": is_holiday(day).cast("int"),
    }


def day_columns(day: Column | str) -> dict[str, Column]:
    """day_of_week, weekend and holiday of a calendar date."""
    d = F.col(day) if isinstance(day, str) else day
    dow = weekday_monday0(d)
    return {
        "day_of_week": dow,
        "weekend": (dow >= 5).cast("int"),
        "holiday": is_holiday(d).cast("int"),
    }
