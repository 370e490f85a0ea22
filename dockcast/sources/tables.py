"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dockcast import schemas
from dockcast.session import pin_utc


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    pin_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_readings")


def station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_snapshots")


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_hourly")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_terms")
