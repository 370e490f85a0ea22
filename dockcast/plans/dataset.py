"""The training dataset and the tables derived from it: codes, catalogue, split, summaries."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.operators import stations
from dockcast.plans.archive import Archive
from dockcast.plans.sqlparts import ARCHIVE, ARCHIVE_CATALOGUE
from dockcast.session import work_path

log = logging.getLogger(__name__)


def _archive(spark, data_dir, **kw) -> Archive:
    return Archive(spark, data_dir, **kw)


def build_training_dataset(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                           zone: str = settings.ZONE) -> DataFrame:
    """Every reading of well-covered stations with local calendar features and names.

    Nothing is written; ``write_training_dataset`` stores the rows as an ordered table.
    """
    return _archive(spark, data_dir, min_days=min_days, zone=zone).dataset_plan


def station_codes(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS) -> DataFrame:
    """Dense 0-based codes of the dataset stations in numeric order."""
    return stations.station_codes(_archive(spark, data_dir, min_days=min_days).dataset_plan)


def build_geographic_reference(spark: SparkSession, data_dir: str,
                               min_days: int = settings.MIN_DAYS, path: str | None = None) -> DataFrame:
    """Names and positions, from the newest snapshot, of the stations in the dataset.

    They are written in order of station to ``path``, a new table in the shared work folder unless
    one is given.
    """
    geo, path = _archive(spark, data_dir, min_days=min_days).geo, path or work_path(spark, "tables", uuid.uuid4().hex)
    write_ordered_table(geo, path, ["station"])
    return spark.read.schema(geo.schema).parquet(path)


def build_station_catalogue(spark: SparkSession, data_dir: str,
                            min_days: int = settings.MIN_DAYS) -> DataFrame:
    """Code, name, latest capacity and position of every dataset station."""
    return _archive(spark, data_dir, min_days=min_days).catalogue


def labelled_training_rows(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                           test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Dataset rows with station codes, shortage labels and the split side."""
    return _archive(spark, data_dir, min_days=min_days, test_days=test_days).labelled


def unnamed_stations(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS) -> DataFrame:
    """Dataset stations missing from the newest snapshot, with the last snapshot listing them."""
    a = _archive(spark, data_dir, min_days=min_days)
    per_station = a.dataset.groupBy("station").agg(F.count(F.lit(1)).alias("rows"))
    latest_ids = a.latest.select(F.col("station_numbers").alias("station"))
    absent = per_station.join(latest_ids, "station", "left_anti")
    history = stations.snapshot_history(a.snapshots).filter(F.col("snapshot_date").isNotNull())
    last = history.groupBy(F.col("station_numbers").alias("station")).agg(
        F.max("snapshot_date").alias("last_listed"))
    # Among the rows of the newest file listing the station, the smallest name wins.
    names = (history.join(last, (history.station_numbers == last.station)
                          & (history.snapshot_date == last.last_listed))
             .groupBy("station", "last_listed").agg(F.min("station_names").alias("last_name")))
    return (absent.join(names, "station", "left")
            .select("station", "last_listed", "last_name", F.col("rows").cast("bigint")))


def capacity_source_mismatch(spark: SparkSession, data_dir: str,
                             min_days: int = settings.MIN_DAYS) -> DataFrame:
    """Catalogue stations whose latest-reading capacity disagrees with the newest snapshot."""
    a = _archive(spark, data_dir, min_days=min_days)
    snap = a.latest.groupBy(F.col("station_numbers").alias("station")).agg(
        F.min("station_capacities").alias("snapshot_capacity"), F.lit(True).alias("listed"))
    joined = a.catalogue.select("station", F.col("capacity").alias("reading_capacity")).join(
        snap, "station", "left")
    issue = (F.when(F.col("listed").isNull(), F.lit("absent"))
             .when(~F.col("reading_capacity").eqNullSafe(F.col("snapshot_capacity")), F.lit("differs")))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("station", "reading_capacity", "snapshot_capacity", "issue"))


def dataset_summary(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS) -> DataFrame:
    """The dataset build's log as one row: files, readings, stations seen and kept, dates."""
    a = _archive(spark, data_dir, min_days=min_days)
    raw = a.raw_readings.groupBy("source_file", "number").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_distinct("source_file").alias("files"), F.coalesce(F.sum("n"), F.lit(0)).alias("readings"),
        F.count_distinct("number").alias("stations_seen"))
    per_station = a.dataset_plan.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("d0"), F.max("date").alias("d1"),
        F.max(F.col("station_name").isNotNull().cast("int")).alias("named"))
    kept = per_station.agg(
        F.count(F.lit(1)).alias("stations_kept"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows_kept"),
        F.min("d0").alias("first_date"), F.max("d1").alias("last_date"),
        F.coalesce(F.sum("named"), F.lit(0)).alias("named_stations"))
    return raw.crossJoin(kept).select(
        *[F.col(c).cast("bigint").alias(c) for c in ("files", "readings", "stations_seen",
                                                        "stations_kept", "rows_kept")],
        "first_date", "last_date", F.col("named_stations").cast("bigint"))


def dataset_rows_per_date(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                          test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Rows, stations and bike shortage rate per local date and split side."""
    a = _archive(spark, data_dir, min_days=min_days, test_days=test_days)
    return a.labelled.groupBy("date", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("station").alias("stations"),
        F.avg("available_bikes_shortage").alias("bikes_shortage_rate"))


def temporal_split_summary(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                           test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Cutoff and, per side, rows, stations, first and last date; empty sides included."""
    a = _archive(spark, data_dir, min_days=min_days, test_days=test_days)
    sides = spark.createDataFrame([("train",), ("test",)], "split string")
    per_side = a.labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("station").alias("stations"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    cutoff = a.dataset.agg(F.date_sub(F.max("date"), test_days).alias("cutoff"))
    return (sides.join(per_side, "split", "left").crossJoin(F.broadcast(cutoff))
            .select("split", "cutoff", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
                    "first_date", "last_date"))


def shortage_base_rates(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                        test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Shortage rate and labelled rows per target on the train and test sides."""
    a = _archive(spark, data_dir, min_days=min_days, test_days=test_days)
    l = a.labelled
    parts = []
    for t in settings.SHORTAGE_TARGETS:
        is_train = F.col("split") == "train"
        parts.append(l.agg(
            F.avg(F.when(is_train, F.col(t))).alias("train_rate"),
            F.count(F.when(is_train, F.col(t))).alias("train_rows"),
            F.avg(F.when(~is_train, F.col(t))).alias("test_rate"),
            F.count(F.when(~is_train, F.col(t))).alias("test_rows")).select(F.lit(t).alias("target"), "*"))
    return parts[0].unionByName(parts[1])


def write_training_dataset(dataset: DataFrame, path: str, csv_path: str | None = None,
                           raw_readings: DataFrame | None = None) -> dict:
    """Write the dataset as Parquet ordered by date, hour, station; optionally export CSV.

    Returns and logs the build summary: rows, stations kept, first and last date,
    and, given the raw readings, the files read and the stations seen.
    """
    ordered = dataset.repartitionByRange("date", "hour", "station").sortWithinPartitions("date", "hour", "station")
    ordered.write.mode("overwrite").parquet(path)
    stored = dataset.sparkSession.read.parquet(path)
    if csv_path:
        (stored.orderBy("date", "hour", "station").write.mode("overwrite")
         .option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(csv_path))
    row = stored.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("station").alias("stations_kept"),
                     F.min("date").alias("first_date"), F.max("date").alias("last_date")).first()
    summary = row.asDict()
    if raw_readings is not None:
        seen = raw_readings.agg(F.count_distinct("source_file").alias("files_read"),
                                F.count_distinct("number").alias("stations_seen")).first()
        summary.update(seen.asDict())
    log.info("dataset written to %s: %s", path, summary)
    return summary


def write_ordered_table(df: DataFrame, path: str, order: list[str]) -> None:
    """Write a small derived table (geographic reference, catalogue) ordered by ``order``."""
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


# Reference SQL (DuckDB, views named after the input tables) for the jobs above.
BUILD_TRAINING_DATASET_SQL = ARCHIVE + """
SELECT * FROM dataset"""

STATION_CODES_SQL = ARCHIVE + """
SELECT station, station_code FROM codes"""

BUILD_GEOGRAPHIC_REFERENCE_SQL = ARCHIVE_CATALOGUE + """
SELECT station, station_name, lon, lat FROM geo"""

BUILD_STATION_CATALOGUE_SQL = ARCHIVE_CATALOGUE + """
SELECT station, station_code, station_name, capacity, lon, lat FROM catalogue"""

LABELLED_TRAINING_ROWS_SQL = ARCHIVE + """
SELECT * FROM labelled"""

UNNAMED_STATIONS_SQL = ARCHIVE + """,
absent AS (SELECT station, count(*) AS rows FROM dataset
           WHERE station NOT IN (SELECT station_numbers FROM latest) GROUP BY station),
last AS (SELECT station_numbers AS station, max(snapshot_date) AS last_listed FROM snapshots_dated
         WHERE snapshot_date IS NOT NULL GROUP BY 1),
lastname AS (SELECT l.station, l.last_listed, min(s.station_names) AS last_name
             FROM last l JOIN snapshots_dated s ON s.station_numbers = l.station AND s.snapshot_date = l.last_listed
             GROUP BY 1, 2)
SELECT a.station, n.last_listed, n.last_name, a.rows
FROM absent a LEFT JOIN lastname n ON n.station = a.station"""

CAPACITY_SOURCE_MISMATCH_SQL = ARCHIVE_CATALOGUE + """,
snap AS (SELECT station_numbers AS station, min(station_capacities) AS snapshot_capacity FROM latest GROUP BY 1)
SELECT c.station, c.capacity AS reading_capacity, s.snapshot_capacity,
       CASE WHEN s.station IS NULL THEN 'absent' ELSE 'differs' END AS issue
FROM catalogue c LEFT JOIN snap s ON s.station = c.station
WHERE s.station IS NULL OR c.capacity IS DISTINCT FROM s.snapshot_capacity"""

DATASET_SUMMARY_SQL = ARCHIVE + """,
raw AS (SELECT count(DISTINCT source_file) AS files, count(*) AS readings, count(DISTINCT number) AS stations_seen
        FROM daily_readings),
k AS (SELECT count(DISTINCT station) AS stations_kept, count(*) AS rows_kept, min(date) AS first_date,
             max(date) AS last_date, count(DISTINCT station) FILTER (WHERE station_name IS NOT NULL) AS named_stations
      FROM dataset)
SELECT files, readings, stations_seen, stations_kept, rows_kept, first_date, last_date, named_stations FROM raw, k"""

DATASET_ROWS_PER_DATE_SQL = ARCHIVE + """
SELECT date, split, count(*) AS rows, count(DISTINCT station) AS stations,
       avg(available_bikes_shortage) AS bikes_shortage_rate
FROM labelled GROUP BY date, split"""

TEMPORAL_SPLIT_SUMMARY_SQL = ARCHIVE + """,
sides AS (SELECT * FROM (VALUES ('train'), ('test')) v(split)),
per AS (SELECT split, count(*) AS rows, count(DISTINCT station) AS stations, min(date) AS first_date,
               max(date) AS last_date FROM labelled GROUP BY split)
SELECT s.split, (SELECT max(date) FROM dataset) - 42 AS cutoff, coalesce(p.rows, 0) AS rows,
       coalesce(p.stations, 0) AS stations, p.first_date, p.last_date
FROM sides s LEFT JOIN per p ON p.split = s.split"""

SHORTAGE_BASE_RATES_SQL = ARCHIVE + """
SELECT 'available_bikes_shortage' AS target,
       avg(available_bikes_shortage) FILTER (WHERE split = 'train') AS train_rate,
       count(available_bikes_shortage) FILTER (WHERE split = 'train') AS train_rows,
       avg(available_bikes_shortage) FILTER (WHERE split = 'test') AS test_rate,
       count(available_bikes_shortage) FILTER (WHERE split = 'test') AS test_rows
FROM labelled
UNION ALL
SELECT 'available_bike_stands_shortage',
       avg(available_bike_stands_shortage) FILTER (WHERE split = 'train'),
       count(available_bike_stands_shortage) FILTER (WHERE split = 'train'),
       avg(available_bike_stands_shortage) FILTER (WHERE split = 'test'),
       count(available_bike_stands_shortage) FILTER (WHERE split = 'test')
FROM labelled"""
