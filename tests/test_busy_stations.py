"""Joins with one row per station must leave a busy station's readings where they are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockcast.operators import dataset, stations
from dockcast.operators.baseline import SeasonalProfile
from dockcast.session import materialize


@pytest.fixture()
def no_automatic_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _shuffled_joins(frame) -> int:
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin")


def _rows(spark):
    return spark.range(50).select(
        F.lit(1).cast("bigint").alias("station"), F.lit("A").alias("station_name"), F.lit(dt.date(2025, 1, 6)).alias("date"),
        (F.col("id") % 24).cast("int").alias("hour"), *(F.lit(0).alias(c) for c in ("day_of_week", "month", "day_of_year", "weekend", "holiday")),
        *(F.lit(9).alias(c) for c in ("capacity", "available_bikes", "available_bike_stands")), F.lit(dt.datetime(2025, 1, 6)).alias("last_update"))


def test_codes_come_to_the_readings(spark, no_automatic_broadcast):
    codes = spark.createDataFrame([(1, 0)], "station bigint, station_code int")
    rows = dataset.labelled_rows(_rows(spark), codes)
    assert _shuffled_joins(rows) == 0 and rows.count() == 50


def test_station_means_come_to_the_readings(spark, no_automatic_broadcast):
    profile = SeasonalProfile(_rows(spark), ("available_bikes",), materialized=True)
    # Only the means of a station's weekdays and hours are joined by a shuffle.
    assert _shuffled_joins(profile.predict(_rows(spark))) == 1


def test_kept_stations_come_to_the_readings(spark, no_automatic_broadcast):
    readings = spark.createDataFrame([(1, 9, 4, 5, "2025-01-06T10:00:00+00:00", "06-01-2025.csv")],
                                     "number bigint, bike_stands int, available_bike_stands int, available_bikes int, last_update string, source_file string")
    snapshots = spark.createDataFrame([(1, "A", "B", "(2.0, 48.0)", 9, "OPEN", "06-01-2025.csv")],
                                      "station_numbers bigint, station_names string, station_addresses string, station_pos string, "
                                      "station_capacities int, status string, snapshot_file string")
    built = dataset.build_training_dataset(readings, snapshots, min_days=1)
    # Names are joined to the list of kept stations by a shuffle, the readings are not.
    assert _shuffled_joins(built) == 1 and built.count() == 1


def test_the_latest_reading_is_found_without_sorting_readings(spark):
    positions = spark.createDataFrame([(1, 2.0, 48.0)], "station bigint, lon double, lat double")
    found = stations.catalogue(materialize(_rows(spark)), spark.createDataFrame([(1, 0)], "station bigint, station_code int"), positions)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    over_readings = [line for line in plan if "functions=[partial_max" in line and "last_update" in line][-1]
    assert "HashAggregate" in over_readings and found.first()["capacity"] == 9
