"""The flat CSV archive: poll snapshots, daily reading files and dated station lists.

Poll snapshots are named ``DD-MM-YYYY_HH:MM.csv`` after their UTC minute, daily files and
station lists ``DD-MM-YYYY.csv``; the time lives only in the file name, which is taken from the
scan's file metadata. CSV columns are bound by name against the declared schema (a file with
other columns fails instead of being read by position), values are not trimmed, and every file
of the folder is read in one distributed scan.

Spark names its output files itself, so an export writes each file into a folder of its own and
then gives it its name, which moves no data. Names with a colon need a file system that allows
them: local disks and object stores do, HDFS doesn't.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockcast import schemas
from dockcast.functions.names import file_name, minute_file_name
from dockcast.session import pin_utc

#: Nulls are empty, empty texts are quoted, and quotes are doubled.
_FORMAT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
#: What the scan makes of quoted empty texts, to tell them from nulls.
_EMPTY = "\u0001"
#: Spark's usual local file system checks names through paths that can't hold a colon.
_RAW_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def _csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    pin_utc(spark)
    return (spark.read.schema(schema).options(**_FORMAT, **_RAW_FILES, enforceSchema=False, multiLine=True, emptyValue=_EMPTY,
                                              pathGlobFilter="*.csv", mode="FAILFAST").csv(folder))


def _body(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name])


def _named(df: DataFrame, body: T.StructType, name: str, *more: str) -> DataFrame:
    # Spark gives file names as in a URL.
    texts = {f.name: F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)) for f in body.fields if f.dataType == T.StringType()}
    return df.withColumns(texts).select(*more, *body.fieldNames(), F.url_decode("_metadata.file_name").alias(name))


def read_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """All daily reading files of a folder as the ``daily_readings`` table (no dedup across files)."""
    body = _body(schemas.DAILY_READINGS, "source_file")
    return _named(_csv(spark, folder, body), body, "source_file")


def read_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    """All poll snapshots of a folder with one sub-folder ``feed_id=N`` for each feed, with feed_id and source_file."""
    body = _body(schemas.DAILY_READINGS, "source_file")
    found = _csv(spark, folder, T.StructType([*body.fields, T.StructField("feed_id", T.LongType())]))
    return _named(found, body, "source_file", "feed_id")


def read_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """All station-list files of a folder as the ``station_snapshots`` table."""
    body = _body(schemas.STATION_SNAPSHOTS, "snapshot_file")
    return _named(_csv(spark, folder, body), body, "snapshot_file")


def reading_rows(readings: DataFrame) -> DataFrame:
    """Typed readings with the instant written out as the files have it."""
    return readings.withColumn("last_update", F.date_format("last_update", "yyyy-MM-dd'T'HH:mm:ssxxx"))


def write_daily_files(readings: DataFrame, folder: str) -> None:
    """Write readings as one file for each ``source_file``, in order of station."""
    _write_named(readings, folder, "source_file", ["number"])


def write_reading_dates(readings: DataFrame, folder: str) -> None:
    """Write typed readings as one daily file for each ``reading_date``."""
    write_daily_files(reading_rows(readings).withColumn("source_file", file_name("reading_date")).drop("reading_date"), folder)


def write_poll_files(polls: DataFrame, folder: str) -> None:
    """Write typed readings of polls as one file for each feed_id and poll_minute, in a folder for each feed."""
    named = reading_rows(polls).withColumn("source_file", minute_file_name("poll_minute")).drop("poll_minute")
    _write_named(named, folder, "source_file", ["number"], ["feed_id"])


def write_station_files(snapshots: DataFrame, folder: str) -> None:
    """Write station lists as one file for each ``snapshot_file``, in order of station."""
    _write_named(snapshots, folder, "snapshot_file", ["station_numbers"])


def _write_named(df: DataFrame, folder: str, name: str, order: list[str], groups: list[str] | None = None) -> None:
    """One CSV file for each name (within its groups); a file of that name is replaced, others stay."""
    spark, keys = df.sparkSession, [*(groups or []), name]
    pin_utc(spark)
    staged = f"{folder}/_staged-{uuid.uuid4().hex}"
    (df.repartition(*keys).sortWithinPartitions(*keys, *order).write.options(**_FORMAT).option("emptyValue", '""')
     .partitionBy(*keys).csv(staged))
    jvm = spark.sparkContext._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration(spark.sparkContext._jsc.hadoopConfiguration())
    for key, value in _RAW_FILES.items():
        conf.set(key, value)
    path = jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(conf)
    root = files.makeQualified(path(staged)).toUri()
    target = files.makeQualified(path(folder)).toUri()

    def give_name(found: str) -> None:
        parts = found[len(root.getPath()) + 1:].split("/")[:-1]
        into = "/".join([target.getPath(), *parts[:-1]])
        files.mkdirs(path(into))
        named = jvm.java.net.URI(target.getScheme(), target.getAuthority(), f"{into}/{unquote(parts[-1].split('=', 1)[1])}", None, None)
        if not files.rename(path(found), path(named)):
            raise OSError(f"cannot write {named}")

    listed, entries = [], files.listFiles(path(staged), True)
    while entries.hasNext():
        found = entries.next().getPath()
        if found.getName().startswith("part-"):
            listed.append(found.toUri().getPath())
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(give_name, listed))
    files.delete(path(staged), True)
