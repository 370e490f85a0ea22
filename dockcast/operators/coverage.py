"""Coverage of the archive: local days per station, kept stations, gaps and cadence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.timefns import utc_date


def station_distinct_days(local: DataFrame) -> DataFrame:
    """Per station: distinct local dates, rows, first and last local date.

    ``local`` carries ``number`` and ``date`` (local date). The distinct count is
    planned as a partial aggregate on (number, date) first, so a station holding a
    large share of the rows is pre-reduced on the map side.
    """
    per_day = local.groupBy("number", "date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("number").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("readings"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def well_covered(days: DataFrame, min_days: int) -> DataFrame:
    """Stations with at least ``min_days`` distinct local days."""
    return days.filter(F.col("days") >= min_days).select("number", "days")


def coverage_profile(days: DataFrame, usable_days: int) -> DataFrame:
    """Stations and median days of the groups 'all', 'usable' and 'other'.

    One global aggregate computes the three groups side by side; the exact median
    keeps a map of distinct day counts, which is bounded by the length of history.
    """
    usable = F.col("days") >= usable_days

    def stats(prefix, cond):
        d = F.when(cond, F.col("days")) if cond is not None else F.col("days")
        return [
            F.count(d).alias(f"{prefix}_stations"),
            F.percentile(d, F.lit(0.5)).alias(f"{prefix}_median"),
            F.min(d).alias(f"{prefix}_min"),
            F.max(d).alias(f"{prefix}_max"),
        ]

    one = days.agg(*stats("all", None), *stats("usable", usable), *stats("other", ~usable))
    groups = ["all", "usable", "other"]
    rows = F.array(*[
        F.struct(F.lit(g).alias("group_name"),
                 F.col(f"{g}_stations").cast("bigint").alias("stations"),
                 F.col(f"{g}_median").cast("double").alias("median_days"),
                 F.col(f"{g}_min").cast("bigint").alias("min_days"),
                 F.col(f"{g}_max").cast("bigint").alias("max_days"))
        for g in groups])
    return one.select(F.inline(rows))


def missing_collection_days(parsed: DataFrame) -> DataFrame:
    """Dates between the first and last UTC reading date with no reading at all."""
    dates = parsed.select(utc_date("last_update").alias("d")).distinct()
    window = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    every_day = window.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    return every_day.join(dates, every_day.missing_date == dates.d, "left_anti")


def reading_cadence(local_distinct: DataFrame) -> DataFrame:
    """Station-days, median readings per station-day and the share of multi-reading hours.

    ``local_distinct`` holds distinct readings with local ``date`` and ``hour``.
    """
    per_hour = local_distinct.groupBy("number", "date", "hour").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_hour.groupBy("number", "date").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("hours"),
        F.sum((F.col("n") >= 2).cast("long")).alias("multi"))
    return per_day.agg(
        F.count(F.lit(1)).alias("station_days"),
        F.percentile("n", F.lit(0.5)).cast("double").alias("median_per_station_day"),
        F.sum("hours").cast("bigint").alias("station_hours"),
        F.sum("multi").cast("bigint").alias("multi_hours"),
    ).withColumn("multi_share", F.try_divide(F.col("multi_hours").cast("double"), F.col("station_hours")))


def station_day_reading_counts(local: DataFrame) -> DataFrame:
    """Per station and local day: readings, distinct readings, distinct hours, first and last.

    Readings are counted by reading, then by hour, then by day, all in the task that has the
    station's day: each reading is shuffled once, and a busy station is spread over its days.
    """
    def span(first: str, last: str):
        return F.min(first).alias("first_local"), F.max(last).alias("last_local")

    days = local.select("number", "date", "bike_stands", "available_bike_stands", "available_bikes", "last_update",
                        "local_time").repartition("number", "date").withColumn("hour", F.hour("local_time"))
    per_reading = days.groupBy("number", "date", "hour", "bike_stands", "available_bike_stands",
                               "available_bikes", "last_update").agg(
        F.count(F.lit(1)).alias("readings"), *span("local_time", "local_time"))
    per_hour = per_reading.groupBy("number", "date", "hour").agg(
        F.sum("readings").alias("readings"), F.count(F.lit(1)).alias("distinct_readings"),
        *span("first_local", "last_local"))
    return per_hour.groupBy("number", "date").agg(
        F.sum("readings").alias("readings"), F.sum("distinct_readings").alias("distinct_readings"),
        F.count("hour").alias("hours"), *span("first_local", "last_local"))
