"""Text columns: file-name dates, feed names, positions and station labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the "00012 - " number prefix the feed puts before every station name.
FEED_NAME_PREFIX = 8
_FILE_DATE = r"^(\d{2}-\d{2}-\d{4})\.csv$"
_FILE_MINUTE = r"^(\d{2}-\d{2}-\d{4}_\d{2}:\d{2})\.csv$"
_POSITION = r"^\(\s*([^,()]*?)\s*,\s*([^,()]*?)\s*\)$"


def file_date(name: Column | str) -> Column:
    """Date of a ``DD-MM-YYYY.csv`` file name; null when the name does not parse."""
    col = F.col(name) if isinstance(name, str) else name
    return F.try_to_date(F.regexp_extract(col, _FILE_DATE, 1), "dd-MM-yyyy")


def file_name(day: Column | str) -> Column:
    """``DD-MM-YYYY.csv`` name of a date."""
    col = F.col(day) if isinstance(day, str) else day
    return F.concat(F.date_format(col, "dd-MM-yyyy"), F.lit(".csv"))


def file_time(name: Column | str) -> Column:
    """UTC instant in a file name: of ``DD-MM-YYYY_HH:MM.csv`` the minute, of ``DD-MM-YYYY.csv`` midnight, else null."""
    col = F.col(name) if isinstance(name, str) else name
    minute = F.try_to_timestamp(F.regexp_extract(col, _FILE_MINUTE, 1), F.lit("dd-MM-yyyy_HH:mm"))
    return F.coalesce(minute, file_date(col).cast("timestamp"))


def minute_file_name(minute: Column | str) -> Column:
    """``DD-MM-YYYY_HH:MM.csv`` name of a UTC minute."""
    col = F.col(minute) if isinstance(minute, str) else minute
    return F.concat(F.date_format(col, "dd-MM-yyyy_HH:mm"), F.lit(".csv"))


def cut_feed_prefix(name: Column | str) -> Column:
    """Feed name without its first eight characters, untrimmed; null stays null."""
    col = F.col(name) if isinstance(name, str) else name
    return F.when(F.char_length(col) <= FEED_NAME_PREFIX, F.lit("")).otherwise(
        F.substring(col, FEED_NAME_PREFIX + 1, 1 << 30))


def parse_position(pos: Column | str) -> tuple[Column, Column]:
    """(lon, lat) doubles from ``(lon, lat)`` text; both null when it does not parse."""
    col = F.trim(F.col(pos) if isinstance(pos, str) else pos)
    matched = col.rlike(_POSITION)
    lon = F.regexp_extract(col, _POSITION, 1).try_cast("double")
    lat = F.regexp_extract(col, _POSITION, 2).try_cast("double")
    ok = matched & lon.isNotNull() & lat.isNotNull()
    return F.when(ok, lon), F.when(ok, lat)


def format_position(lon: Column | str, lat: Column | str) -> Column:
    """``(lon, lat)`` text of a position, longitude first; null when either is null."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    return F.concat(F.lit("("), lo.cast("string"), F.lit(", "), la.cast("string"), F.lit(")"))


def station_label(name: Column | str, number: Column | str) -> Column:
    """Search label ``NAME (#number)``; a null name is written as ``null``."""
    n = F.col(name) if isinstance(name, str) else name
    num = F.col(number) if isinstance(number, str) else number
    return F.concat(F.coalesce(n, F.lit("null")), F.lit(" (#"), num.cast("string"), F.lit(")"))
