"""Station dimension: dated snapshots, the newest snapshot, codes, catalogue, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions.names import file_date, parse_position
from dockcast.session import materialize

#: Station codes are counted within blocks of 2 ** CODE_BLOCK_BITS neighbouring numbers.
CODE_BLOCK_BITS = 10

SNAPSHOT_COLUMNS = ("snapshot_date", "station_numbers", "station_names", "station_addresses",
                    "lon", "lat", "station_capacities", "status")


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Every snapshot row with the date from its file name and the position parsed."""
    lon, lat = parse_position("station_pos")
    return snapshots.select(
        file_date("snapshot_file").alias("snapshot_date"),
        "station_numbers", "station_names", "station_addresses",
        lon.alias("lon"), lat.alias("lat"), "station_capacities", "status")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """All rows of the snapshot with the greatest parsed file date (never text order)."""
    history = snapshot_history(snapshots).filter(F.col("snapshot_date").isNotNull())
    newest = history.agg(F.max("snapshot_date").alias("newest"))
    # One row: broadcasting it is always safe.
    return (history.join(F.broadcast(newest), history.snapshot_date == newest.newest)
            .select(*SNAPSHOT_COLUMNS))


def validity_periods(history: DataFrame) -> DataFrame:
    """Each station's periods of successive snapshots that give it the same values.

    ``history`` has the columns of ``snapshot_history``; rows without a date are left out. Of several
    rows of a station in one snapshot the smallest counts, nulls last. A period ends with the first
    snapshot that has other values or lacks the station; that snapshot's date is ``valid_to``, null if there
    is none. So the periods around a date give exactly the snapshot of that date.
    """
    values = SNAPSHOT_COLUMNS[2:]
    dated = history.filter(F.col("snapshot_date").isNotNull())
    by_date = Window.orderBy("snapshot_date")  # one row per snapshot
    snapshots = dated.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(by_date).alias("place"), F.lead("snapshot_date").over(by_date).alias("next_date"))
    smallest = F.min(F.struct(*(x for c in values for x in (F.isnull(c).alias(f"no_{c}"), F.col(c))))).alias("row")
    # One row per snapshot: broadcasting them is always safe.
    listed = dated.groupBy("station_numbers", "snapshot_date").agg(smallest).join(F.broadcast(snapshots), "snapshot_date")
    by_place = Window.partitionBy("station_numbers").orderBy("place")
    goes_on = (F.lag("place").over(by_place) == F.col("place") - 1) & F.lag("row").over(by_place).eqNullSafe(F.col("row"))
    numbered = (listed.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
                .withColumn("period", F.sum("starts").over(by_place)))
    return (numbered.groupBy("station_numbers", "period")
            .agg(F.min("snapshot_date").alias("valid_from"), F.max_by("next_date", "place").alias("valid_to"),
                 F.count("*").cast("int").alias("lists"), F.first("row").alias("row"))
            .select("station_numbers", "valid_from", "valid_to", "lists", *(f"row.{c}" for c in values)))


def newest_names(latest: DataFrame) -> DataFrame:
    """One name per station of the newest snapshot (the smaller in code-point order)."""
    return latest.groupBy(F.col("station_numbers").alias("station")).agg(
        F.min("station_names").alias("station_name"))


def duplicate_names(latest: DataFrame) -> DataFrame:
    """Names (as stored) held by two or more station numbers."""
    pairs = latest.filter(F.col("station_names").isNotNull()).select(
        F.col("station_names").alias("station_name"), F.col("station_numbers").alias("n")).distinct()
    return (pairs.groupBy("station_name")
            .agg(F.array_sort(F.collect_list("n")).alias("stations"), F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") >= 2))


def station_codes(dataset: DataFrame) -> DataFrame:
    """Dense 0-based codes in numeric order of station number.

    Stations are numbered within blocks of neighbouring numbers, and each block starts
    after the stations of all lower blocks, so only block sizes are ordered in one task.
    """
    stations = dataset.select("station").distinct().withColumn("block", F.shiftright("station", CODE_BLOCK_BITS))
    lower = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stations.groupBy("block").agg(F.count(F.lit(1)).alias("size")).select(
        "block", F.coalesce(F.sum("size").over(lower), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("station")) - 1
    return stations.withColumn("place", place).join(starts, "block").select(
        "station", (F.col("start") + F.col("place")).cast("int").alias("station_code"))


def geographic_reference(latest: DataFrame, dataset: DataFrame) -> DataFrame:
    """Rows of the newest snapshot whose station appears in the dataset."""
    kept = dataset.select("station").distinct()
    ref = latest.select(F.col("station_numbers").alias("station"),
                        F.col("station_names").alias("station_name"), "lon", "lat")
    return ref.join(kept, "station", "left_semi")


def catalogue(dataset: DataFrame, codes: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per dataset station: code, name and capacity of its latest reading, position.

    The latest reading is the greatest ``last_update``, ties broken by greater
    capacity with null lowest. Readings are first reduced to the last of each name and
    capacity of a station: an instant is kept in a hash table, while the latest of whole
    rows would make every task sort its readings.
    """
    order_key = F.struct(F.col("last_update"), F.col("capacity").isNotNull(), F.col("capacity"))
    last = dataset.groupBy("station", "station_name", "capacity").agg(F.max("last_update").alias("last_update"))
    latest = last.groupBy("station").agg(
        F.max_by(F.struct("station_name", "capacity"), order_key).alias("r"))
    position = geo.groupBy("station").agg(F.min_by(
        F.struct("lon", "lat"),
        F.struct(F.col("lon").isNull(), F.col("lon"), F.col("lat").isNull(), F.col("lat"))).alias("p"))
    return (latest.join(codes, "station").join(position, "station", "left")
            .select("station", "station_code", F.col("r.station_name").alias("station_name"),
                    F.col("r.capacity").alias("capacity"),
                    F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")))


def listing(cat: DataFrame, locale: str = "fr") -> DataFrame:
    """The catalogue in locale alphabetical order of name, ties by station, nulls last.

    The catalogue is dealt into ranges of names. A station's position is its place in its range
    plus the sizes of the ranges before it, so no task sorts the whole list.
    """
    order = [F.collate(F.col("station_name"), locale).asc_nulls_last(), F.col("station")]
    dealt = materialize(cat.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("__range").agg(F.count("*").alias("size")).select(
        "__range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    # One row per range: broadcasting the starts is always safe.
    return dealt.withColumn("place", place).join(F.broadcast(starts), "__range").select(
        (F.col("start") + F.col("place")).cast("int").alias("position"), *cat.columns)
