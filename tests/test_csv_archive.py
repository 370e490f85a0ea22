"""CSV archive import: readings and station lists round-trip with their file names and exact text."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F
from dockcast.operators.stations import snapshot_history
from dockcast.sources import csv_archive, tables


def _write_flat(df, folder, name_col):
    """Write each group as ``<folder>/<name>`` (one CSV per name), the archive's flat layout."""
    os.makedirs(folder, exist_ok=True)
    for name in [r[0] for r in df.select(name_col).distinct().collect()]:
        part = df.filter(F.col(name_col) == name).drop(name_col).toPandas()
        part.to_csv(os.path.join(folder, name), index=False)


def test_daily_files_round_trip(spark, small_dir, scratch):
    readings = tables.daily_readings(spark, small_dir).filter(F.col("source_file").isin("30-07-2024.csv", "31-07-2024.csv"))
    folder = os.path.join(scratch, "daily")
    _write_flat(readings, folder, "source_file")
    back = csv_archive.read_daily_files(spark, folder)
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0


def test_station_files_keep_leading_spaces_and_commas(spark, small_dir, scratch):
    snaps = tables.station_snapshots(spark, small_dir)
    some = [r[0] for r in snaps.select("snapshot_file").distinct().orderBy("snapshot_file").limit(2).collect()]
    snaps = snaps.filter(F.col("snapshot_file").isin(*some))
    folder = os.path.join(scratch, "stations")
    _write_flat(snaps, folder, "snapshot_file")
    back = csv_archive.read_station_files(spark, folder)
    assert back.exceptAll(snaps).count() == 0 and snaps.exceptAll(back).count() == 0


def test_written_files_have_their_names_and_exact_rows(spark, scratch):
    """Nulls, empty texts, accents, commas, quotes, line breaks and leading spaces come back as they were."""
    rows = [(2, ' É"cole, "A"', None, "(0.1, 49.4)", 5, "OPEN", "02-08-2024.csv"), (1, "", "1, rue\nB", None, None, None, "02-08-2024.csv"),
            (None, None, 'back\\slash "', "", 7, "CLOSED", "31-07-2024.csv"), (1, "", "1, rue\nB", None, None, None, "02-08-2024.csv")]
    made = spark.createDataFrame(rows, tables.schemas.STATION_SNAPSHOTS)
    folder = os.path.join(scratch, "lists")
    csv_archive.write_station_files(made, folder)
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == ["02-08-2024.csv", "31-07-2024.csv"]
    back = csv_archive.read_station_files(spark, folder)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    csv_archive.write_station_files(made.filter("station_numbers is null"), folder)  # writing one file again leaves the other
    assert csv_archive.read_station_files(spark, folder).count() == 4
