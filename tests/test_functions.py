"""Column functions: holidays, local time, file dates, names, positions, risk rules, clipping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dockcast.functions.holidays import holiday_calendar, is_holiday
from dockcast.functions.names import cut_feed_prefix, file_date, parse_position, station_label
from dockcast.functions.risk import clip_count, risk_state
from dockcast.functions.timefns import calendar_columns, local_wall_clock, parse_instant


def test_movable_holidays(spark):
    cal = {r["date"] for r in holiday_calendar(spark, 2024, 2025).collect()}
    for d in ("2024-04-01", "2024-05-09", "2024-05-20", "2025-04-21", "2025-05-29", "2025-06-09"):
        assert dt.date.fromisoformat(d) in cal
    assert dt.date(2024, 3, 31) not in cal  # Easter Sunday itself is not a holiday


def test_coinciding_holidays_are_kept_once(spark):
    counts = {r["year"]: r["count"] for r in holiday_calendar(spark, 1997, 2024).groupBy("year").count().collect()}
    assert counts[1997] == 10 and counts[2008] == 10 and counts[2024] == 11


def test_holiday_expression_agrees_with_calendar(spark):
    days = spark.range(0, 366 * 3).select(F.date_add(F.lit(dt.date(2023, 1, 1)), F.col("id").cast("int")).alias("d"))
    flagged = {r["d"] for r in days.filter(is_holiday(F.col("d"))).collect()}
    cal = {r["date"] for r in holiday_calendar(spark, 2023, 2026).collect() if r["date"] <= dt.date(2026, 1, 1)}
    assert flagged == {d for d in cal if d < dt.date(2023, 1, 1) + dt.timedelta(days=366 * 3)}


def test_local_calendar_and_clock_changes(spark):
    rows = [("2024-07-30T22:50:00+00:00",), ("2024-10-27T00:30:00+00:00",), ("2024-10-27T01:30:00+00:00",),
            ("2025-03-30T01:00:00+00:00",), ("2024-07-31T00:50:00+02:00",), ("not a date",)]
    df = spark.createDataFrame(rows, "s string").withColumn("ts", parse_instant("s"))
    df = df.withColumn("lt", local_wall_clock("ts", "Europe/Paris")).withColumns(calendar_columns("lt"))
    out = {r["s"]: r for r in df.collect()}
    first = out["2024-07-30T22:50:00+00:00"]
    assert (first["date"], first["hour"], first["day_of_week"]) == (dt.date(2024, 7, 31), 0, 2)
    assert out["2024-10-27T00:30:00+00:00"]["hour"] == 2 and out["2024-10-27T01:30:00+00:00"]["hour"] == 2
    assert out["2025-03-30T01:00:00+00:00"]["hour"] == 3
    # The same instant written with another offset is the same reading.
    assert out["2024-07-31T00:50:00+02:00"]["ts"] == first["ts"]
    assert out["not a date"]["ts"] is None


def test_file_dates_parse_by_date_not_text(spark):
    df = spark.createDataFrame([("31-07-2024.csv",), ("02-08-2024.csv",), ("2024-08-02.csv",), ("31-02-2024.csv",)],
                               "f string")
    got = {r["f"]: r["d"] for r in df.select("f", file_date("f").alias("d")).collect()}
    assert got["02-08-2024.csv"] > got["31-07-2024.csv"]
    assert got["2024-08-02.csv"] is None and got["31-02-2024.csv"] is None


def test_positions_and_names(spark):
    # Made-up positions and feed names, some malformed on purpose.
    rows = [("(1.445475, 43.60419)", "00012 - PLACE"), (" ( 2.5 ,3.5 ) ", "00001 -  LEADING"), ("(x, 1)", "short"),
            (None, None), ("1.0, 2.0", "00003 - ")]
    df = spark.createDataFrame(rows, "p string, n string")
    lon, lat = parse_position("p")
    got = df.select(lon.alias("lon"), lat.alias("lat"), cut_feed_prefix("n").alias("c")).collect()
    assert (got[0]["lon"], got[0]["lat"], got[0]["c"]) == (1.445475, 43.60419, "PLACE")
    assert (got[1]["lon"], got[1]["lat"], got[1]["c"]) == (2.5, 3.5, " LEADING")
    assert (got[2]["lon"], got[2]["lat"], got[2]["c"]) == (None, None, "")
    assert (got[3]["lon"], got[3]["c"]) == (None, None)
    assert got[4]["lon"] is None and got[4]["c"] == ""


def test_station_label(spark):
    df = spark.createDataFrame([("GARE", 7), (None, 8)], "n string, s bigint")
    assert [r[0] for r in df.select(station_label("n", "s")).collect()] == ["GARE (#7)", "null (#8)"]


def test_boundary_rules_of_risk_states(spark):
    df = spark.createDataFrame([(0.25,), (0.75,), (0.1,), (0.9,), (None,)], "p double")
    lo, hi = F.lit(0.25), F.lit(0.75)
    got = df.select(risk_state(F.col("p"), lo, hi, "left").alias("serve"),
                    risk_state(F.col("p"), lo, hi, "right").alias("eval")).collect()
    assert [(r["serve"], r["eval"]) for r in got] == [
        ("uncertain", "safe"), ("high_risk", "uncertain"), ("safe", "safe"), ("high_risk", "high_risk"), (None, None)]


def test_clip_counts(spark):
    df = spark.createDataFrame([(-0.3, 19), (21.7, 19), (None, 19), (25.0, None), (-2.0, None)], "p double, c int")
    got = [r[0] for r in df.select(clip_count(F.col("p"), F.col("c"))).collect()]
    assert got == [0.0, 19.0, None, 25.0, 0.0]


def test_only_whole_instants_parse(spark):
    texts = ["2025-01-02T03:04:05+00:00", "2025-01-02T03:04:05+02:00", "2025-01-02 03:04:05Z", "12:30", "2025", "2025-01-02", "x", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.s for r in rows.select("i", parse_instant("t").cast("string").alias("s")).collect()}
    assert got == dict(enumerate(["2025-01-02 03:04:05", "2025-01-02 01:04:05", "2025-01-02 03:04:05", *[None] * 5]))
