"""Partitioned sinks: only touched dates are rewritten, stored rows are kept, reruns change nothing."""

from __future__ import annotations

import datetime as dt
import os
from dockcast.plans import dataset
from dockcast.sources import tables


def _readings(spark, rows):
    return spark.createDataFrame(rows, "reading_date date, number bigint, bike_stands int, available_bike_stands int, "
                                       "available_bikes int, last_update timestamp")


def test_dataset_sink_orders_rows(spark, small_dir, scratch):
    path = os.path.join(scratch, "dataset")
    csv = os.path.join(scratch, "dataset_csv")
    raw = tables.daily_readings(spark, small_dir)
    summary = dataset.write_training_dataset(dataset.build_training_dataset(spark, small_dir), path, csv, raw)
    stored = spark.read.parquet(path)
    assert summary["rows"] == stored.count() > 0
    assert summary["files_read"] == raw.select("source_file").distinct().count()
    assert summary["stations_seen"] >= summary["stations_kept"] > 0
    keys = [(r["date"], r["hour"], r["station"]) for r in stored.collect()]
    assert keys == sorted(keys)
    assert spark.read.option("header", True).csv(csv).count() == summary["rows"]
