"""Weather joined to the training dataset, and availability in wet and dry hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.operators.weather import weather_by_hour, with_weather
from dockcast.plans.archive import Archive
from dockcast.plans.sqlparts import ARCHIVE


def readings_with_weather(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS) -> DataFrame:
    """Every training-dataset reading with the weather of its UTC hour."""
    a = Archive(spark, data_dir, min_days=min_days)
    return with_weather(a.dataset, weather_by_hour(a.weather)).select(
        "station", "last_update", "date", "hour", "available_bikes", "available_bike_stands",
        "hour_utc", "temperature", "precipitation", "rain")


def rain_vs_dry_availability(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS) -> DataFrame:
    """Mean bikes, free docks and temperature in wet hours, dry hours and hours without weather."""
    w = readings_with_weather(spark, data_dir, min_days)
    return w.groupBy("rain").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("available_bikes").alias("mean_bikes"),
        F.avg("available_bike_stands").alias("mean_stands"), F.avg("temperature").alias("mean_temperature"))


# Reference SQL (DuckDB, views named after the input tables) for the jobs above.
_WEATHER = """,
hourly AS (SELECT date_trunc('hour', hour_utc) AS hour_utc, avg(temperature) AS temperature,
                  avg(precipitation) AS precipitation
           FROM weather_hourly WHERE hour_utc IS NOT NULL GROUP BY 1),
rw AS (
  SELECT d.station, d.last_update, d.date, d.hour, d.available_bikes, d.available_bike_stands,
         date_trunc('hour', d.last_update) AS hour_utc, h.temperature, h.precipitation,
         CAST(CASE WHEN h.precipitation > 0 THEN 1 WHEN h.precipitation = 0 THEN 0 END AS INTEGER) AS rain
  FROM dataset d LEFT JOIN hourly h ON h.hour_utc = date_trunc('hour', d.last_update)
)"""

READINGS_WITH_WEATHER_SQL = ARCHIVE + _WEATHER + """
SELECT * FROM rw"""

RAIN_VS_DRY_AVAILABILITY_SQL = ARCHIVE + _WEATHER + """
SELECT rain, count(*) AS rows, avg(available_bikes) AS mean_bikes, avg(available_bike_stands) AS mean_stands,
       avg(temperature) AS mean_temperature
FROM rw GROUP BY rain"""
