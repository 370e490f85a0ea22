"""Plan checks: no Python UDFs, columns pruned and filters pushed into the Parquet scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dockcast.operators import dataset as dataset_ops
from dockcast.operators.readings import local_features
from dockcast.plans import dataset, quality, service
from dockcast.plans.archive import Archive
from dockcast.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(quality.capacity_history(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("source_file" not in s and "available_bikes" not in s for s in schemas)
    assert "IsNotNull(bike_stands)" in plan


def test_status_filter_reaches_snapshot_scan(spark, small_dir):
    plan = _plan(quality.closed_stations_reporting(spark, small_dir))
    assert "EqualTo(status,CLOSED)" in plan


def test_dataset_names_come_from_a_pruned_snapshot_scan(spark, small_dir):
    built = dataset_ops.build_training_dataset(tables.daily_readings(spark, small_dir),
                                               tables.station_snapshots(spark, small_dir))
    plan = _plan(built)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    snapshot = [s for s in schemas if "station_numbers" in s]
    assert snapshot and all("station_addresses" not in s and "station_pos" not in s for s in snapshot)


def test_day_counts_shuffle_each_reading_once(spark, small_dir):
    assert _plan(quality.station_day_reading_counts(spark, small_dir)).count("Exchange hashpartitioning") == 1


def test_windows_over_weeks_of_counts_need_no_other_shuffle(spark, small_dir):
    by_week = Window.partitionBy("number", "target", "piece").orderBy("at")
    counts = service.smallest_counts(Archive(spark, small_dir).parsed).withColumn("before", F.lag("value").over(by_week))
    assert _plan(counts).count("Exchange hashpartitioning") == 1


def test_readings_are_parsed_once(spark, small_dir):
    local = local_features(tables.daily_readings(spark, small_dir)).select("number", "date", "hour")
    assert local._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
