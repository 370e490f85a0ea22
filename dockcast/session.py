"""Spark session helpers: UTC pinning and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "dockcast",
                  memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Instants are handled in UTC; local wall clocks are computed explicitly per zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and written tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or the one
    set on the SparkContext). Only a local-mode session without one gets a fresh
    private folder; a cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="dockcast-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return sc.getCheckpointDir() or path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    base = work_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def materialize(df):
    """Write a reused intermediate once as a Parquet table in the shared work folder and read it back.

    Jobs whose plan reuses a derived table in several branches (profile levels,
    prediction joins, rank tables) read the written table instead of expanding its
    whole lineage in every branch; a lost executor recomputes from these files.
    """
    spark = df.sparkSession
    path = work_path(spark, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    _delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    """Let the file system drop a table that this session wrote when the session's JVM ends."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hpath)


_SHARED_TABLES: dict = {}


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Size, file count and modification time of a file or folder (changes when the input does)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return f"{summary.getLength()}:{summary.getFileCount()}:{fs.getFileStatus(hpath).getModificationTime()}"


def shared_table(spark: SparkSession, key: str, build):
    """A derived table written once per session and key, then read back by every job that needs it.

    ``key`` must name everything the table depends on (inputs with their
    fingerprints, parameters). The table lives in the shared work folder.
    """
    full_key = (spark.sparkContext.applicationId, key)
    path = _SHARED_TABLES.get(full_key)
    if path is not None and path_exists(spark, os.path.join(path, "_SUCCESS")):
        return spark.read.parquet(path)
    df = build()
    path = work_path(spark, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    _delete_on_exit(spark, path)
    _SHARED_TABLES[full_key] = path
    return spark.read.schema(df.schema).parquet(path)
