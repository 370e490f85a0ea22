"""Lazy access to the derived tables of one data folder.

Every job starts from the raw tables and builds what it needs through these
properties; nothing is computed until an action runs, so Catalyst sees one plan
per job and prunes columns and pushes filters down to the Parquet scans.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.operators import baseline, dataset, readings, stations
from dockcast.session import input_fingerprint, shared_table
from dockcast.sources import tables


class Archive:
    def __init__(self, spark: SparkSession, data_dir: str, zone: str = settings.ZONE,
                 min_days: int = settings.MIN_DAYS, test_days: int = settings.TEST_DAYS,
                 threshold: int = settings.SHORTAGE_THRESHOLD):
        self.spark = spark
        self.data_dir = data_dir
        self.zone = zone
        self.min_days = min_days
        self.test_days = test_days
        self.threshold = threshold

    # Raw tables.
    @cached_property
    def raw_readings(self) -> DataFrame:
        return tables.daily_readings(self.spark, self.data_dir)

    @cached_property
    def snapshots(self) -> DataFrame:
        return tables.station_snapshots(self.spark, self.data_dir)

    @cached_property
    def weather(self) -> DataFrame:
        return tables.weather_hourly(self.spark, self.data_dir)

    @cached_property
    def pages(self) -> DataFrame:
        return tables.feed_pages(self.spark, self.data_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.forecast_requests(self.spark, self.data_dir)

    @cached_property
    def terms(self) -> DataFrame:
        return tables.search_terms(self.spark, self.data_dir)

    # Readings.
    @cached_property
    def parsed(self) -> DataFrame:
        return readings.with_instant(self.raw_readings)

    @cached_property
    def local(self) -> DataFrame:
        return readings.local_features(self.raw_readings, self.zone)

    # Stations.
    @cached_property
    def latest(self) -> DataFrame:
        return stations.latest_snapshot(self.snapshots)

    # Dataset. It is written once per job as a table in the work folder; codes,
    # the split cutoff and the labelled rows are cheap derivations of that table.
    @cached_property
    def dataset_plan(self) -> DataFrame:
        """The dataset as a lazy plan, for jobs that read it once."""
        return dataset.build_training_dataset(self.raw_readings, self.snapshots, self.zone, self.min_days)

    @cached_property
    def dataset(self) -> DataFrame:
        """The dataset written once per session (per data folder, parameters and input files)."""
        inputs = [tables.table_path(self.data_dir, t) for t in ("daily_readings", "station_snapshots")]
        key = "|".join(["dataset", os.path.abspath(self.data_dir), self.zone, str(self.min_days),
                        *[input_fingerprint(self.spark, p) for p in inputs]])
        return shared_table(self.spark, key, lambda: self.dataset_plan)

    @cached_property
    def codes(self) -> DataFrame:
        return stations.station_codes(self.dataset)

    @cached_property
    def labelled(self) -> DataFrame:
        return dataset.labelled_rows(self.dataset, self.codes, self.test_days, self.threshold)

    @cached_property
    def train(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == "test")

    @cached_property
    def geo(self) -> DataFrame:
        return stations.geographic_reference(self.latest, self.dataset)

    @cached_property
    def catalogue(self) -> DataFrame:
        return stations.catalogue(self.dataset, self.codes, self.geo)

    # Baseline.
    @cached_property
    def train_profile(self) -> baseline.SeasonalProfile:
        return baseline.SeasonalProfile(self.train, materialized=True)

    @cached_property
    def full_profile(self) -> baseline.SeasonalProfile:
        return baseline.SeasonalProfile(self.labelled, materialized=True)
