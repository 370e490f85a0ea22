"""Data-quality audits of the reading archive, the station snapshots and the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.functions.holidays import holiday_table
from dockcast.functions.names import file_date
from dockcast.functions.timefns import utc_date
from dockcast.operators import coverage, readings, stations
from dockcast.plans.archive import Archive
from dockcast.plans.sqlparts import BASE, READINGS, SNAPSHOTS, with_ctes


def reading_local_features(spark: SparkSession, data_dir: str, zone: str = settings.ZONE) -> DataFrame:
    """Every parsed reading with its local wall clock and calendar features."""
    a = Archive(spark, data_dir, zone=zone)
    return a.local.select("number", "last_update", "local_time", "date", "hour", "day_of_week", "month",
                          "day_of_year", "weekend", "holiday", "bike_stands", "available_bike_stands",
                          "available_bikes", "source_file")


def station_distinct_days(spark: SparkSession, data_dir: str, zone: str = settings.ZONE) -> DataFrame:
    """Distinct local days, rows, first and last local date per station."""
    return coverage.station_distinct_days(Archive(spark, data_dir, zone=zone).local)


def well_covered_stations(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                          zone: str = settings.ZONE) -> DataFrame:
    """Stations kept for training: at least ``min_days`` local days over all history."""
    return coverage.well_covered(station_distinct_days(spark, data_dir, zone), min_days)


def coverage_profile(spark: SparkSession, data_dir: str, usable_days: int = settings.USABLE_DAYS,
                     zone: str = settings.ZONE) -> DataFrame:
    """Stations and median local days in the groups all / usable / other."""
    return coverage.coverage_profile(station_distinct_days(spark, data_dir, zone), usable_days)


def missing_collection_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC dates inside the collection window with no reading from any station."""
    return coverage.missing_collection_days(Archive(spark, data_dir).parsed)


def reading_cadence(spark: SparkSession, data_dir: str, zone: str = settings.ZONE) -> DataFrame:
    """Median distinct readings per station-day and share of station-hours with several."""
    a = Archive(spark, data_dir, zone=zone)
    distinct = readings.distinct_readings(a.parsed)
    return coverage.reading_cadence(readings.with_local(distinct, zone))


def station_day_reading_counts(spark: SparkSession, data_dir: str, zone: str = settings.ZONE) -> DataFrame:
    """Per station and local day: readings, distinct readings, hours, first and last local time."""
    return coverage.station_day_reading_counts(Archive(spark, data_dir, zone=zone).local)


def out_of_service_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity minus bikes minus free docks: share of readings above zero and its mean."""
    r = Archive(spark, data_dir).raw_readings
    complete = (F.col("bike_stands").isNotNull() & F.col("available_bikes").isNotNull()
                & F.col("available_bike_stands").isNotNull())
    oos = F.when(complete, F.col("bike_stands") - F.col("available_bikes") - F.col("available_bike_stands"))
    out = r.agg(
        F.count(oos).alias("rows"),
        F.count(F.when(oos > 0, 1)).alias("above_zero"),
        F.count(F.when(oos < 0, 1)).alias("below_zero"),
        F.avg(oos).alias("mean_out_of_service"),
        F.count(F.when(~complete, 1)).alias("skipped_rows"))
    return out.select("rows", "above_zero", "below_zero",
                      F.try_divide(F.col("above_zero").cast("double"), F.col("rows")).alias("share_above_zero"),
                      "mean_out_of_service", "skipped_rows")


def capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each capacity a station reported, with first and last instant and reading count."""
    p = Archive(spark, data_dir).parsed.filter(F.col("bike_stands").isNotNull())
    return p.groupBy("number", "bike_stands").agg(
        F.min("last_update").alias("first_seen"), F.max("last_update").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"))


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings found in two or more daily files, with the files in date order."""
    a = Archive(spark, data_dir)
    r = readings.with_instant(a.raw_readings, keep_unparsed=True)
    key = ["number", "bike_stands", "available_bike_stands", "available_bikes", "last_update"]
    per_file = r.groupBy(*key, "source_file").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_file.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct(file_date("source_file").alias("d"),
                                             F.col("source_file").alias("f")))).alias("fs"),
        F.sum("n").alias("copies"))
    return (grouped.filter(F.size("fs") >= 2)
            .select(*key, F.transform("fs", lambda x: x["f"]).alias("files"), "copies"))


def daily_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stations, time range and off-date rows of every daily file."""
    r = readings.with_instant(Archive(spark, data_dir).raw_readings, keep_unparsed=True)
    fdate = file_date("source_file")
    any_null = (F.col("bike_stands").isNull() | F.col("available_bikes").isNull()
                | F.col("available_bike_stands").isNull())
    out = r.withColumn("file_date", fdate).groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("number").alias("stations"),
        F.min("last_update").alias("first_update"),
        F.max("last_update").alias("last_update_max"),
        F.count(F.when(F.col("last_update").isNotNull()
                       & ~utc_date("last_update").eqNullSafe(F.col("file_date")), 1)).alias("other_day_rows"),
        F.count(F.when(any_null, 1)).alias("null_count_rows"))
    return out


def station_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All snapshot files as one dated station dimension with parsed positions."""
    return stations.snapshot_history(Archive(spark, data_dir).snapshots)


def station_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each period in which a station's name, address, position, capacity and status stayed the same."""
    return stations.validity_periods(stations.snapshot_history(Archive(spark, data_dir).snapshots))


def latest_station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole snapshot with the greatest parsed file date."""
    return Archive(spark, data_dir).latest


def duplicate_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the newest snapshot held by several stations."""
    return stations.duplicate_names(Archive(spark, data_dir).latest)


def closed_stations_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations closed in the newest snapshot that still report from its date on."""
    a = Archive(spark, data_dir)
    closed = (a.latest.filter(F.col("status") == "CLOSED")
              .groupBy(F.col("station_numbers").alias("station"))
              .agg(F.min("station_names").alias("station_name"), F.max("snapshot_date").alias("snapshot_date")))
    r = a.parsed.select(F.col("number").alias("station"), "last_update")
    joined = r.join(closed, "station").filter(utc_date("last_update") >= F.col("snapshot_date"))
    return joined.groupBy("station", "station_name", "snapshot_date").agg(
        F.count(F.lit(1)).alias("readings"), F.max("last_update").alias("last_reading"))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole UTC hours of the weather window that are missing or listed more than once."""
    w = Archive(spark, data_dir).weather.filter(F.col("hour_utc").isNotNull())
    hour = F.date_trunc("hour", "hour_utc")
    per_hour = w.groupBy(hour.alias("h")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("temperature").alias("distinct_temperatures"))
    bounds = w.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi"))
    every = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_utc"))
    joined = every.join(per_hour, every.hour_utc == per_hour.h, "left")
    return (joined.filter(F.col("rows").isNull() | (F.col("rows") >= 2))
            .select("hour_utc",
                    F.when(F.col("rows").isNull(), "missing").otherwise("repeated").alias("issue"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("distinct_temperatures", F.lit(0)).cast("bigint").alias("distinct_temperatures")))


def holiday_calendar(spark: SparkSession, data_dir: str, zone: str = settings.ZONE) -> DataFrame:
    """Public holidays of every local year spanned by the reading archive."""
    local = Archive(spark, data_dir, zone=zone).local
    span = local.agg(F.min(F.year("date")).alias("lo"), F.max(F.year("date")).alias("hi"))
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    return holiday_table(years).select("date", "names", "year")


# Reference SQL (DuckDB, views named after the input tables) for the jobs above.

READING_LOCAL_FEATURES_SQL = BASE + """
SELECT number, last_update, local_time, date, hour, day_of_week, month, day_of_year, weekend, holiday,
       bike_stands, available_bike_stands, available_bikes, source_file
FROM feat"""

STATION_DISTINCT_DAYS_SQL = BASE + """
SELECT number, count(DISTINCT date) AS days, count(*) AS readings, min(date) AS first_date, max(date) AS last_date
FROM feat GROUP BY number"""

WELL_COVERED_STATIONS_SQL = BASE + """
SELECT number, count(DISTINCT date) AS days FROM feat GROUP BY number HAVING count(DISTINCT date) >= 150"""

COVERAGE_PROFILE_SQL = BASE + """,
d AS (SELECT number, count(DISTINCT date) AS days FROM feat GROUP BY number),
g AS (SELECT 'all' AS group_name, days FROM d
      UNION ALL SELECT 'usable', days FROM d WHERE days >= 200
      UNION ALL SELECT 'other', days FROM d WHERE days < 200),
names AS (SELECT * FROM (VALUES ('all'), ('usable'), ('other')) v(group_name))
SELECT n.group_name, count(g.days) AS stations, CAST(median(g.days) AS DOUBLE) AS median_days,
       min(g.days) AS min_days, max(g.days) AS max_days
FROM names n LEFT JOIN g ON g.group_name = n.group_name GROUP BY n.group_name"""

MISSING_COLLECTION_DAYS_SQL = with_ctes(READINGS) + """,
dates AS (SELECT DISTINCT CAST(timezone('UTC', last_update) AS DATE) AS d FROM parsed),
span AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS missing_date FROM dates)
SELECT missing_date FROM span WHERE missing_date NOT IN (SELECT d FROM dates)"""

READING_CADENCE_SQL = BASE + """,
dist AS (SELECT DISTINCT number, bike_stands, available_bike_stands, available_bikes, last_update, date, hour FROM feat),
ph AS (SELECT number, date, hour, count(*) AS n FROM dist GROUP BY ALL),
pd AS (SELECT number, date, sum(n) AS n, count(*) AS hours, sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS multi
       FROM ph GROUP BY ALL)
SELECT count(*) AS station_days, CAST(median(n) AS DOUBLE) AS median_per_station_day,
       CAST(sum(hours) AS BIGINT) AS station_hours, CAST(sum(multi) AS BIGINT) AS multi_hours,
       CAST(sum(multi) AS DOUBLE) / sum(hours) AS multi_share
FROM pd"""

STATION_DAY_READING_COUNTS_SQL = BASE + """
SELECT number, date, count(*) AS readings,
       count(DISTINCT (bike_stands, available_bike_stands, available_bikes, last_update)) AS distinct_readings,
       count(DISTINCT hour) AS hours, min(local_time) AS first_local, max(local_time) AS last_local
FROM feat GROUP BY number, date"""

OUT_OF_SERVICE_DOCKS_SQL = """
WITH r AS (
  SELECT CASE WHEN bike_stands IS NOT NULL AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL
              THEN bike_stands - available_bikes - available_bike_stands END AS oos,
         bike_stands IS NULL OR available_bikes IS NULL OR available_bike_stands IS NULL AS skipped
  FROM daily_readings
)
SELECT count(oos) AS rows, count(*) FILTER (WHERE oos > 0) AS above_zero,
       count(*) FILTER (WHERE oos < 0) AS below_zero,
       CAST(count(*) FILTER (WHERE oos > 0) AS DOUBLE) / count(oos) AS share_above_zero,
       avg(oos) AS mean_out_of_service, count(*) FILTER (WHERE skipped) AS skipped_rows
FROM r"""

CAPACITY_HISTORY_SQL = with_ctes(READINGS) + """
SELECT number, bike_stands, min(last_update) AS first_seen, max(last_update) AS last_seen, count(*) AS readings
FROM parsed WHERE bike_stands IS NOT NULL GROUP BY number, bike_stands"""

CROSS_FILE_DUPLICATES_SQL = with_ctes(READINGS) + """
SELECT number, bike_stands, available_bike_stands, available_bikes, last_update,
       list(DISTINCT source_file ORDER BY CAST(try_strptime(source_file, '%d-%m-%Y.csv') AS DATE), source_file)
         AS files,
       count(*) AS copies
FROM readings GROUP BY number, bike_stands, available_bike_stands, available_bikes, last_update
HAVING count(DISTINCT source_file) >= 2"""

DAILY_FILE_SUMMARY_SQL = with_ctes(READINGS) + r"""
SELECT source_file,
       CASE WHEN regexp_matches(source_file, '^\d{2}-\d{2}-\d{4}\.csv$')
            THEN CAST(try_strptime(source_file, '%d-%m-%Y.csv') AS DATE) END AS file_date,
       count(*) AS rows, count(DISTINCT number) AS stations, min(last_update) AS first_update,
       max(last_update) AS last_update_max,
       count(*) FILTER (WHERE last_update IS NOT NULL AND CAST(timezone('UTC', last_update) AS DATE)
                        IS DISTINCT FROM file_date) AS other_day_rows,
       count(*) FILTER (WHERE bike_stands IS NULL OR available_bikes IS NULL OR available_bike_stands IS NULL)
         AS null_count_rows
FROM readings GROUP BY source_file"""

STATION_SNAPSHOT_HISTORY_SQL = with_ctes(SNAPSHOTS) + """
SELECT * FROM snapshots_dated"""

STATION_VALIDITY_PERIODS_SQL = with_ctes(SNAPSHOTS) + """,
dates AS (SELECT DISTINCT snapshot_date FROM snapshots_dated WHERE snapshot_date IS NOT NULL),
lists AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS place,
                 lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date FROM dates),
picked AS (SELECT s.*, l.place, l.next_date FROM snapshots_dated s JOIN lists l USING (snapshot_date)
           QUALIFY row_number() OVER (PARTITION BY station_numbers, snapshot_date ORDER BY station_names NULLS LAST,
             station_addresses NULLS LAST, lon NULLS LAST, lat NULLS LAST, station_capacities NULLS LAST, status NULLS LAST) = 1),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY station_numbers, station_names, station_addresses, lon, lat,
                                                           station_capacities, status ORDER BY place) AS run FROM picked)
SELECT station_numbers, min(snapshot_date) AS valid_from,
       CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE max(next_date) END AS valid_to, CAST(count(*) AS INTEGER) AS lists,
       station_names, station_addresses, lon, lat, station_capacities, status
FROM runs GROUP BY station_numbers, station_names, station_addresses, lon, lat, station_capacities, status, run"""

LATEST_STATION_SNAPSHOT_SQL = with_ctes(SNAPSHOTS) + """
SELECT * FROM latest"""

DUPLICATE_STATION_NAMES_SQL = with_ctes(SNAPSHOTS) + """
SELECT station_names AS station_name, list(DISTINCT station_numbers ORDER BY station_numbers) AS stations,
       count(DISTINCT station_numbers) AS count
FROM latest WHERE station_names IS NOT NULL GROUP BY station_names HAVING count(DISTINCT station_numbers) >= 2"""

CLOSED_STATIONS_REPORTING_SQL = with_ctes(READINGS, SNAPSHOTS) + """,
closed AS (SELECT station_numbers AS station, min(station_names) AS station_name, max(snapshot_date) AS snapshot_date
           FROM latest WHERE status = 'CLOSED' GROUP BY 1)
SELECT c.station, c.station_name, c.snapshot_date, count(*) AS readings, max(p.last_update) AS last_reading
FROM closed c JOIN parsed p ON p.number = c.station
WHERE CAST(timezone('UTC', p.last_update) AS DATE) >= c.snapshot_date
GROUP BY c.station, c.station_name, c.snapshot_date"""

WEATHER_GAPS_SQL = """
WITH w AS (SELECT date_trunc('hour', hour_utc) AS h, temperature FROM weather_hourly WHERE hour_utc IS NOT NULL),
per AS (SELECT h, count(*) AS rows, count(DISTINCT temperature) AS dt FROM w GROUP BY h),
span AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_utc FROM w)
SELECT s.hour_utc, CASE WHEN p.rows IS NULL THEN 'missing' ELSE 'repeated' END AS issue,
       coalesce(p.rows, 0) AS rows, coalesce(p.dt, 0) AS distinct_temperatures
FROM span s LEFT JOIN per p ON p.h = s.hour_utc WHERE p.rows IS NULL OR p.rows >= 2"""
