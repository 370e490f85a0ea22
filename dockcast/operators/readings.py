"""Archived readings: parsing, local calendar features, exact deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.functions.timefns import calendar_columns, local_wall_clock, parse_instant, utc_date
from dockcast.schemas import READING_KEY

COUNTS = ("bike_stands", "available_bike_stands", "available_bikes")


def with_instant(readings: DataFrame, keep_unparsed: bool = False) -> DataFrame:
    """Replace the ``last_update`` text by the parsed instant.

    Rows whose text does not parse as an ISO-8601 instant are dropped unless
    ``keep_unparsed``; the original text stays available as ``last_update_text``.
    """
    out, instant = readings.withColumnRenamed("last_update", "last_update_text"), parse_instant("last_update_text")
    if keep_unparsed:
        return out.withColumn("last_update", instant)
    # Exploded, a text is parsed once; as a plain column it would be parsed again by the filter and by each later use.
    return out.withColumn("last_update", F.explode_outer(F.array(instant))).filter(F.col("last_update").isNotNull())


def with_local(parsed: DataFrame, zone: str = settings.ZONE) -> DataFrame:
    """Add the local wall clock of ``last_update`` (an instant) and its calendar features."""
    out = parsed.withColumn("local_time", local_wall_clock("last_update", zone))
    return out.withColumns(calendar_columns("local_time"))


def local_features(readings: DataFrame, zone: str = settings.ZONE) -> DataFrame:
    """Every parsed reading with its local wall clock and calendar features."""
    return with_local(with_instant(readings), zone)


def distinct_readings(parsed: DataFrame) -> DataFrame:
    """One row per distinct (number, three counts, instant); nulls compare equal."""
    return parsed.select(*READING_KEY).dropDuplicates(list(READING_KEY))


def with_reading_date(parsed: DataFrame) -> DataFrame:
    """The UTC date of a reading's instant (never taken from a file name)."""
    return parsed.withColumn("reading_date", utc_date("last_update"))
