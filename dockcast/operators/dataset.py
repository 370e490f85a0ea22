"""Training dataset: well-covered stations, local features, names, labels and split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.operators import coverage, readings, stations

DATASET_COLUMNS = ("station", "station_name", "date", "hour", "day_of_week", "month", "day_of_year",
                   "weekend", "holiday", "capacity", "available_bikes", "available_bike_stands",
                   "last_update")


def kept_stations(local: DataFrame, min_days: int) -> DataFrame:
    return coverage.well_covered(coverage.station_distinct_days(local), min_days)


def build_training_dataset(raw_readings: DataFrame, snapshots: DataFrame,
                           zone: str = settings.ZONE, min_days: int = settings.MIN_DAYS) -> DataFrame:
    """Every reading of stations with >= ``min_days`` local days, with features and names.

    Readings are not deduplicated: a reading repeated in two daily files gives two
    rows. One table of the kept stations and their names, from the newest snapshot, is
    broadcast to the readings, so they stay where they are read and a busy station fills no task.
    """
    local = readings.local_features(raw_readings, zone)
    kept = kept_stations(local, min_days).select(F.col("number").alias("station"))
    names = stations.newest_names(stations.latest_snapshot(snapshots))
    return (local.withColumnRenamed("number", "station").join(F.broadcast(kept.join(names, "station", "left")), "station")
            .withColumnRenamed("bike_stands", "capacity")
            .select(*DATASET_COLUMNS))


def shortage_label(count: F.Column, threshold: int) -> F.Column:
    """1 when the count is at or below the threshold, 0 above, null when the count is null."""
    return F.when(count.isNull(), F.lit(None).cast("int")).otherwise((count <= threshold).cast("int"))


def labelled_rows(dataset: DataFrame, codes: DataFrame, test_days: int = settings.TEST_DAYS,
                  threshold: int = settings.SHORTAGE_THRESHOLD) -> DataFrame:
    """Dataset rows with station codes, both shortage labels and the temporal split side.

    The cutoff is the greatest date minus ``test_days``: a one-row aggregate joined
    back by broadcast.
    """
    cutoff = dataset.agg(F.date_sub(F.max("date"), test_days).alias("cutoff"))
    # One short row per station: a shuffled join would put all readings of a busy station into one task.
    out = dataset.join(F.broadcast(codes), "station").crossJoin(F.broadcast(cutoff))
    out = out.withColumns({
        "available_bikes_shortage": shortage_label(F.col("available_bikes"), threshold),
        "available_bike_stands_shortage": shortage_label(F.col("available_bike_stands"), threshold),
        "split": F.when(F.col("date") <= F.col("cutoff"), F.lit("train")).otherwise(F.lit("test")),
    })
    cols = ["station", "station_code", *DATASET_COLUMNS[1:], "available_bikes_shortage",
            "available_bike_stands_shortage", "split"]
    return out.select(*cols)


def split_cutoff(dataset: DataFrame, test_days: int = settings.TEST_DAYS) -> DataFrame:
    return dataset.agg(F.date_sub(F.max("date"), test_days).alias("cutoff"))
