"""How well the network serves its riders: shortage spells, gaps in the data, and where to go instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.functions.timefns import local_wall_clock
from dockcast.operators.forecast import dates_frame
from dockcast.operators.nearest import nearest
from dockcast.operators.rhythms import fill_profiles, rhythm_groups
from dockcast.operators.series import running_total, with_neighbours
from dockcast.plans import baseline
from dockcast.plans.archive import Archive
from dockcast.plans.sqlparts import READINGS, with_ctes
from dockcast.session import materialize

#: Readings further apart than this don't belong to one spell.
MAX_GAP_HOURS = 24


def smallest_counts(readings: DataFrame) -> DataFrame:
    """(number, target, at, value, piece): the smallest count of each target at each instant of a station.

    Readings are dealt by station and week, ``piece``, so that windows over weeks need no other shuffle.
    """
    counts = F.array(*(F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t in settings.COUNT_TARGETS))
    dealt = readings.select("number", F.col("last_update").alias("at"), F.date_trunc("week", "last_update").alias("piece"),
                            *settings.COUNT_TARGETS).repartition("number", "piece")
    return (dealt.groupBy("number", "piece", "at").agg(*(F.min(t).alias(t) for t in settings.COUNT_TARGETS))
            .select("number", "at", "piece", F.explode(counts).alias("c")).select("number", "c.target", "at", "c.value", "piece")
            .filter("value is not null"))


def find_episodes(readings: DataFrame, max_gap_hours: int = MAX_GAP_HOURS, threshold: int = settings.SHORTAGE_THRESHOLD) -> DataFrame:
    """Spells of successive short instants: (number, target, started_at, last_short_at, ended_at, instants).

    ``readings`` have number, last_update and both counts. An instant's value is the smallest count
    there; nulls are no values. ``ended_at`` is the next instant if it isn't short and follows within
    the gap, else null. A station without a number is a station like others.
    """
    keys, near = ["number", "target"], F.lit(max_gap_hours * 3600)
    rows = with_neighbours(smallest_counts(readings), keys).filter(F.col("value") <= threshold)
    apart = lambda a, b: F.unix_timestamp(b) - F.unix_timestamp(a)
    goes_on = (F.col("before.value") <= threshold) & (apart("before.at", "at") <= near)
    rows = running_total(rows.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")), keys, "starts", "spell")
    over = (F.col("next.value") > threshold) & (apart("last_short_at", "next.at") <= near)
    return (rows.groupBy(*keys, "spell").agg(F.min("at").alias("started_at"), F.max("at").alias("last_short_at"),
                                             F.count("*").alias("instants"), F.max_by("after", "at").alias("next"))
            .select(*keys, "started_at", "last_short_at", F.when(over, F.col("next.at")).alias("ended_at"), "instants"))


def shortage_episodes(spark: SparkSession, data_dir: str, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Every spell in which a station stayed short of bikes or of free docks."""
    return find_episodes(Archive(spark, data_dir).parsed, max_gap_hours)


def time_short(readings: DataFrame, max_gap_hours: int = MAX_GAP_HOURS, threshold: int = settings.SHORTAGE_THRESHOLD,
               zone: str = settings.ZONE) -> DataFrame:
    """Real hours observed and short per station, target and local month, and the share that was short.

    A count holds until the station's next one, if that follows within the gap, else for no time. Time
    that runs across the local start of a month is divided there.
    """
    month = lambda instant: F.trunc(local_wall_clock(instant, zone).cast("date"), "month")
    start = lambda day: F.unix_micros(F.to_utc_timestamp(day.cast("timestamp"), zone))
    held = with_neighbours(smallest_counts(readings), ["number", "target"]).select(
        "number", "target", (F.col("value") <= threshold).alias("short"), F.col("at"), F.col("after.at").alias("end"))
    held = held.filter(F.unix_micros("end") - F.unix_micros("at") <= max_gap_hours * 3_600_000_000)
    parts = held.withColumn("month", F.explode(F.sequence(month("at"), month("end"), F.expr("interval 1 month"))))
    length = (F.least(F.unix_micros("end"), start(F.add_months("month", 1))) - F.greatest(F.unix_micros("at"), start(F.col("month"))))
    hours = lambda micros: F.sum(micros) / 3_600_000_000
    return (parts.withColumn("length", length).filter("length > 0").groupBy("number", "target", "month")
            .agg(hours(F.col("length")).alias("observed_hours"), hours(F.when(F.col("short"), F.col("length")).otherwise(0)).alias("short_hours"))
            .withColumn("short_share", F.col("short_hours") / F.col("observed_hours")))


def station_service_levels(spark: SparkSession, data_dir: str, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """How much of each month every station was short of bikes or of free docks, weighted by time."""
    return time_short(Archive(spark, data_dir).parsed, max_gap_hours)


STATION_SERVICE_LEVELS_SQL = with_ctes(READINGS) + """,
counts AS (SELECT number, 'available_bikes' AS target, last_update AS since, available_bikes AS value FROM parsed
           UNION ALL SELECT number, 'available_bike_stands', last_update, available_bike_stands FROM parsed),
instants AS (SELECT number, target, since, min(value) AS value FROM counts WHERE value IS NOT NULL GROUP BY ALL),
held AS (SELECT *, lead(since) OVER (PARTITION BY number, target ORDER BY since) AS until FROM instants),
months AS (SELECT CAST(m AS DATE) AS month, timezone('Europe/Paris', m) AS starts, timezone('Europe/Paris', m + INTERVAL 1 MONTH) AS ends
           FROM (SELECT unnest(generate_series(date_trunc('month', min(timezone('Europe/Paris', since))),
                                               max(timezone('Europe/Paris', since)), INTERVAL 1 MONTH)) AS m FROM instants)),
parts AS (SELECT number, target, month, value, epoch_us(least(until, ends)) - epoch_us(greatest(since, starts)) AS length
          FROM held JOIN months ON since < ends AND until > starts WHERE epoch_us(until) - epoch_us(since) <= 86400000000)
SELECT number, target, month, sum(length) / 3600000000.0 AS observed_hours,
       coalesce(sum(length) FILTER (value <= 1), 0) / 3600000000.0 AS short_hours,
       coalesce(sum(length) FILTER (value <= 1), 0) / sum(length) AS short_share
FROM parts GROUP BY number, target, month"""


def find_gaps(readings: DataFrame, zone: str = settings.ZONE) -> DataFrame:
    """Longest run of hours without a reading per station and local day, from its first to its last day with one.

    Days have their real hours, 23 or 25 when the clocks change. ``silent_hours`` counts the hours of
    the run in which no station has a reading.
    """
    start = lambda day: F.to_utc_timestamp(F.col(day).cast("timestamp"), zone)
    seconds = lambda c: F.unix_timestamp(c)
    read = readings.select("number", F.to_date(local_wall_clock("last_update", zone)).alias("date"), "last_update")
    read = materialize(read.select(
        "number", "date", F.floor((seconds("last_update") - seconds(start("date"))) / 3600).cast("int").alias("hour")).distinct())
    station_days = read.groupBy("number", "date").agg(F.sort_array(F.collect_list("hour")).alias("read"))
    network = read.groupBy("date").agg(F.collect_set("hour").alias("heard"))
    days = read.groupBy("number").agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        "number", F.explode(F.sequence("first", "last")).alias("date"))
    hours = ((seconds(F.to_utc_timestamp(F.date_add("date", 1).cast("timestamp"), zone)) - seconds(start("date"))) / 3600).cast("int")
    none = F.array().cast("array<int>")
    joined = (days.join(station_days, ["number", "date"], "left")
              # One row per date of the history: broadcasting it is always safe.
              .join(F.broadcast(network), "date", "left")
              .withColumns({"read": F.coalesce("read", none), "heard": F.coalesce("heard", none), "hours": hours}))
    marks = F.concat(F.array(F.lit(-1)), F.col("read"), F.array("hours"))
    runs = F.transform(F.slice("marks", F.lit(2), F.size("marks") - 1), lambda end, i: F.struct(
        (end - F.get("marks", i) - 1).alias("length"), (-F.get("marks", i) - 1).alias("minus_from")))
    inside = F.filter("heard", lambda h: (h >= -F.col("run.minus_from")) & (h < F.col("run.length") - F.col("run.minus_from")))
    return (joined.withColumn("marks", marks).withColumn("run", F.array_max(runs))
            .select("number", "date", F.size("read").alias("hours_read"), F.col("run.length").cast("int").alias("longest_gap"),
                    F.when(F.col("run.length") > 0, F.timestamp_seconds(seconds(start("date")) - 3600 * F.col("run.minus_from"))).alias("gap_start"),
                    (F.col("run.length") - F.size(inside)).cast("int").alias("silent_hours")))


def station_hour_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of hours without a reading per station and day, and how much of it the whole network was silent."""
    return find_gaps(Archive(spark, data_dir).parsed)


def station_rhythm_groups(spark: SparkSession, data_dir: str, groups: int = 4) -> DataFrame:
    """Stations grouped by daily rhythm, to tell those that fill up in the morning from those that empty."""
    return rhythm_groups(fill_profiles(Archive(spark, data_dir).labelled), groups)


def borrowed_forecast(stations: DataFrame, catalogue: DataFrame, day: DataFrame, neighbours: int = 3) -> DataFrame:
    """Forecast ``stations`` for each hour of ``day`` from the nearest catalogue stations.

    A count is the station's capacity times the mean share of the neighbours' docks; a probability is
    the mean of theirs. Both are null without a position or neighbours, counts also without a capacity.
    """
    lenders = catalogue.filter("capacity > 0").select("station", "lon", "lat", F.col("capacity").alias("docks"))
    anywhere = F.lit(0).alias("area")
    near = nearest(*(s.select(anywhere, "station", "lon", "lat") for s in (stations, lenders)), ["area"], neighbours).select("station", "alternative")
    values = day.select(F.col("station").alias("alternative"), "hour", "predicted_available_bikes", "predicted_available_bike_stands",
                        "bike_shortage_probability", "dock_shortage_probability")
    lent = near.join(values, "alternative").join(lenders.select(F.col("station").alias("alternative"), "docks"), "alternative")
    counts, risks = ("predicted_available_bikes", "predicted_available_bike_stands"), ("bike_shortage_probability", "dock_shortage_probability")
    means = lent.groupBy("station", "hour").agg(*(F.avg(F.col(c) / F.col("docks")).alias(c) for c in counts), *(F.avg(c).alias(c) for c in risks))
    hours = stations.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return hours.join(means, ["station", "hour"], "left").withColumns(
        {c: F.when(F.col("capacity") >= 0, F.col("capacity") * F.col(c)) for c in counts})


def forecast_uncovered_stations(spark: SparkSession, data_dir: str, date: str = settings.DEFAULT_FORECAST_DAY, neighbours: int = 3) -> DataFrame:
    """Forecast the listed stations whose history is too short to train on, from their well-covered neighbours."""
    a = Archive(spark, data_dir)
    catalogue = materialize(a.catalogue)
    order = ("lon", "lat", "station_capacities", "station_names")  # of several rows the smallest counts, nulls last
    row = F.min(F.struct(*(x for c in order for x in (F.isnull(c).alias(f"no_{c}"), F.col(c))))).alias("row")
    listed = a.latest.groupBy(F.col("station_numbers").alias("station")).agg(row).select(
        "station", F.col("row.station_names").alias("station_name"), F.col("row.station_capacities").alias("capacity"), "row.lon", "row.lat")
    uncovered = materialize(listed.join(catalogue, "station", "left_anti"))
    day = baseline.seasonal_days(a, dates_frame(spark, [date]))
    return baseline.with_states(a, borrowed_forecast(uncovered, catalogue, day, neighbours).withColumn("date", F.lit(date).cast("date")))


def safe_alternatives(forecast: DataFrame, positions: DataFrame) -> DataFrame:
    """For each station, hour and target at high risk, the nearest other station that is safe, with its distance.

    Both are null for a station without a position, and where no other safe station has one.
    """
    states = F.array(*(F.struct(F.lit(t).alias("target"), F.col(c).alias("state"))
                       for t, c in (("bikes", "bike_shortage_state"), ("docks", "dock_shortage_state"))))
    rows = forecast.select("station", "hour", F.explode(states).alias("s")).select("station", "hour", "s.target", "s.state")
    rows = materialize(rows.join(positions.select("station", "lon", "lat"), "station", "left"))
    risky, keys = rows.filter("state = 'high_risk'"), ["hour", "target"]
    found = nearest(risky.drop("state"), rows.filter("state = 'safe'").drop("state"), keys)
    return risky.select("station", *keys).join(found, [*keys, "station"], "left").select("station", *keys, "alternative", "distance_m")


def nearby_alternatives(spark: SparkSession, data_dir: str, date: str = settings.DEFAULT_FORECAST_DAY) -> DataFrame:
    """Where to go instead: the nearest station forecast safe for each one forecast at high risk."""
    states = baseline.seasonal_day_forecast(spark, data_dir, date)
    return safe_alternatives(states, Archive(spark, data_dir).catalogue)
