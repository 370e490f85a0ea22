"""Operators on small hand-built rows, each checked against an exact expected value."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast.operators import baseline, coverage, dataset, requests, stations
from dockcast.operators.readings import distinct_readings, with_instant
from dockcast.operators.stats import exact_quantiles, roc_auc
from dockcast.sources.paged_feed import page_offsets


def test_baseline_falls_back_from_cell_to_station_to_global(spark):
    train = spark.createDataFrame([(1, 0, 8, 2), (1, 0, 8, 4), (1, 1, 9, 9), (2, 0, 8, 1)],
                                  "station bigint, day_of_week int, hour int, y int")
    test = spark.createDataFrame([(1, 0, 8), (1, 2, 7), (3, 0, 8)], "station bigint, day_of_week int, hour int")
    prof = baseline.SeasonalProfile(train, targets=("y",))
    got = {(r["station"], r["day_of_week"], r["hour"]): (r["pred__y"], r["level__y"])
           for r in prof.predict(test, with_levels=True).collect()}
    assert got == {(1, 0, 8): (3.0, "cell"), (1, 2, 7): (5.0, "station"), (3, 0, 8): (4.0, "global")}


def test_profile_means_are_over_raw_rows(spark):
    train = spark.createDataFrame([(1, 0, 8, 2), (1, 0, 8, 4), (1, 1, 9, 9), (2, 0, 8, None)],
                                  "station bigint, day_of_week int, hour int, y int")
    long = baseline.SeasonalProfile(train, targets=("y",)).long()
    got = {(r["level"], r["station"]): (r["mean"], r["rows"]) for r in long.collect()}
    assert got[("global", None)] == (5.0, 3)
    assert got[("station", 1)] == (5.0, 3)
    assert ("station", 2) not in got  # a group with no non-null value has no mean


def test_exact_quantiles_match_numpy(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (0, 0.1, 0.2, 0.5, 1)], "g string, v double")
    r = exact_quantiles(df, ["g"], "v", {"lo": 0.7, "hi": 0.9}).first()
    assert (r["lo"], r["hi"], r["rows"]) == (pytest.approx(0.44), pytest.approx(0.8), 5)
    rng = random.Random(7)
    values = [round(rng.random() ** 3, 3) for _ in range(3000)] + [0.5] * 500
    df = spark.createDataFrame([("x", v) for v in values], "g string, v double")
    r = exact_quantiles(df, ["g"], "v", {"a": 0.01, "b": 0.7, "c": 0.9, "d": 1.0}, buckets=16).first()
    want = np.quantile(values, [0.01, 0.7, 0.9, 1.0])
    assert [r["a"], r["b"], r["c"], r["d"]] == pytest.approx(list(want))


def test_auc_matches_pair_counting(spark):
    rng = random.Random(3)
    rows = [(int(rng.random() < 0.3 + 0.4 * s), s) for s in (round(rng.random(), 2) for _ in range(400))]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    df = spark.createDataFrame([("t", y, s) for y, s in rows], "g string, y int, s double")
    assert roc_auc(df, ["g"], "s", "y", buckets=8).first()["auc"] == pytest.approx(brute)


def test_station_codes_follow_numeric_order(spark):
    df = spark.createDataFrame([(2,), (10,), (1,), (10,)], "station bigint")
    got = {r["station"]: r["station_code"] for r in stations.station_codes(df).collect()}
    assert got == {1: 0, 2: 1, 10: 2}


def _dataset_rows(spark, rows):
    return spark.createDataFrame(rows, "station bigint, station_name string, date date, hour int, day_of_week int, "
                                       "month int, day_of_year int, weekend int, holiday int, capacity int, "
                                       "available_bikes int, available_bike_stands int, last_update timestamp")


def test_labels_and_split(spark):
    t = dt.datetime(2025, 9, 30, 12)
    rows = [(1, "A", dt.date(2025, 8, 19), 8, 1, 8, 231, 0, 0, 10, 0, 1, t),
            (1, "A", dt.date(2025, 8, 20), 8, 2, 8, 232, 0, 0, 10, 2, None, t),
            (1, "A", dt.date(2025, 9, 30), 8, 1, 9, 273, 0, 0, 10, 1, 5, t)]
    ds = _dataset_rows(spark, rows)
    out = dataset.labelled_rows(ds, stations.station_codes(ds), test_days=42, threshold=1)
    got = sorted((r["date"], r["split"], r["available_bikes_shortage"], r["available_bike_stands_shortage"])
                 for r in out.collect())
    assert got == [(dt.date(2025, 8, 19), "train", 1, 1), (dt.date(2025, 8, 20), "test", 0, None),
                   (dt.date(2025, 9, 30), "test", 1, 0)]


def test_coverage_threshold_is_inclusive(spark):
    start = dt.date(2024, 1, 1)
    rows = [(1, start + dt.timedelta(days=i)) for i in range(149)] + [(2, start + dt.timedelta(days=i)) for i in range(150)]
    rows += [(2, start)]  # a second reading on a day does not add a day
    local = spark.createDataFrame(rows, "number bigint, date date")
    kept = {r["number"]: r["days"] for r in coverage.well_covered(coverage.station_distinct_days(local), 150).collect()}
    assert kept == {2: 150}


def test_exact_dedup_keeps_same_key_with_other_counts(spark):
    # Made-up readings: a repeat written with another offset, same key with other counts, null counts.
    rows = [(1, 10, 4, 5, "2024-07-30T10:00:00+00:00", "a"), (1, 10, 4, 5, "2024-07-30T12:00:00+02:00", "b"),
            (1, 10, 3, 6, "2024-07-30T10:00:00+00:00", "b"), (1, None, 3, 6, "2024-07-30T10:00:00+00:00", "b"),
            (1, None, 3, 6, "2024-07-30T10:00:00+00:00", "c")]
    raw = spark.createDataFrame(rows, "number bigint, bike_stands int, available_bike_stands int, "
                                      "available_bikes int, last_update string, source_file string")
    assert distinct_readings(with_instant(raw)).count() == 3


def test_page_offsets():
    assert page_offsets(362, 100) == [(0, 100), (100, 100), (200, 100), (300, 62)]
    assert page_offsets(400, 100) == [(0, 100), (100, 100), (200, 100), (300, 100)]
    assert page_offsets(0, 100) == []


# Made-up station names and requests for the resolver.
CATALOGUE = [(1, 0, "PLACE DE L'ÉCOLE", 10), (2, 1, "CARNOT NORD", 12), (3, 2, "CARNOT SUD", 12),
             (4, 3, None, 8), (5, 4, " GARE (EST)", 20)]


def _catalogue(spark):
    return spark.createDataFrame(CATALOGUE, "station bigint, station_code int, station_name string, capacity int")


def test_resolve_requests(spark):
    reqs = [(1, None, "école", "2025-10-15", 8), (2, None, "carnot", "2025-10-15", None),
            (3, None, "nowhere", "2025-10-15", 8), (4, None, "(est", "2025-10-15", 8),
            (5, 2, "école", "2025-10-15", 8), (6, 99, None, "2025-10-15", 8), (7, None, None, "2025-10-15", 8),
            (8, 2, None, "2025-02-30", 8), (9, 2, None, " 2025-10-15", 8), (10, 2, None, "2025-10-15", 24),
            (11, None, r"\(EST\)", "2025-10-15", -1), (12, None, None, "bad", 8)]
    df = spark.createDataFrame(reqs, "request_id bigint, station bigint, name string, date string, hour int")
    got = {r["request_id"]: r for r in requests.resolve(df, _catalogue(spark)).collect()}
    status = {k: v["status"] for k, v in got.items()}
    assert status == {1: "ok", 2: "ambiguous", 3: "unknown", 4: "invalid_pattern", 5: "ok", 6: "unknown",
                      7: "invalid_request", 8: "invalid_date", 9: "invalid_date", 10: "invalid_hour",
                      11: "invalid_hour", 12: "invalid_request"}
    assert got[1]["station"] == 1 and got[1]["capacity"] == 10 and got[1]["date"] == dt.date(2025, 10, 15)
    assert got[2]["candidates"] == [2, 3] and got[2]["station"] is None
    assert got[5]["station"] == 2  # a number wins over a name
    assert got[11]["station"] == 5


def test_search_is_literal_and_case_insensitive(spark):
    terms = spark.createDataFrame([(1, ""), (2, "carnot"), (3, "#3"), (4, "(EST"), (5, "zzz"), (6, "null")],
                                  "term_id bigint, term string")
    got = {}
    for r in requests.search(terms, _catalogue(spark)).collect():
        got.setdefault(r["term_id"], set()).add(r["station"])
    assert got == {1: {1, 2, 3, 4, 5}, 2: {2, 3}, 3: {3}, 4: {5}, 6: {4}}


def test_listing_uses_french_order_with_nulls_last(spark):
    cat = spark.createDataFrame([(1, 0, "ÉCOLE", 1, None, None), (2, 1, "ECOLE B", 1, None, None),
                                 (3, 2, "ZÈBRE", 1, None, None), (4, 3, None, 1, None, None),
                                 (5, 4, "ABRI", 1, None, None)],
                                "station bigint, station_code int, station_name string, capacity int, "
                                "lon double, lat double")
    got = [r["station"] for r in stations.listing(cat).orderBy("position").collect()]
    assert got == [5, 1, 2, 3, 4]


def test_catalogue_takes_the_latest_reading(spark):
    t1, t2 = dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 2, 10)
    rows = [(1, "A", dt.date(2025, 1, 1), 10, 2, 0, 1, 0, 0, 20, 1, 1, t1),
            (1, "A", dt.date(2025, 1, 2), 10, 3, 0, 1, 0, 0, None, 1, 1, t2),
            (1, "A", dt.date(2025, 1, 2), 10, 3, 0, 1, 0, 0, 22, 1, 1, t2)]
    ds = _dataset_rows(spark, rows)
    geo = spark.createDataFrame([(1, "A", 2.0, 1.0), (1, "A", 1.5, 9.0)], "station bigint, station_name string, "
                                                                           "lon double, lat double")
    r = stations.catalogue(ds, stations.station_codes(ds), geo).first()
    assert (r["capacity"], r["lon"], r["lat"], r["station_code"]) == (22, 1.5, 9.0, 0)


def test_holiday_calendar_job_covers_archive_years(spark, small_dir):
    from dockcast.plans import quality
    got = quality.holiday_calendar(spark, small_dir)
    years = {r["year"]: r["n"] for r in got.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert years == {2024: 11, 2025: 11}


def test_day_forecast_documents_nest_24_hours(spark, small_dir):
    import json
    from dockcast.plans import baseline as jobs
    docs = jobs.day_forecast_documents(spark, small_dir, date="2025-10-26").collect()
    assert docs
    for d in docs:
        body = json.loads(d["document"])
        assert body["date"] == "2025-10-26" and [p["hour"] for p in body["predictions"]] == list(range(24))
        assert all(p["bike_shortage_risk"]["state"] in ("safe", "uncertain", "high_risk") for p in body["predictions"])


def test_weighted_quantiles_equal_those_of_repeated_rows(spark):
    rows = [("a", 0.1, 3), ("a", 0.5, 1), ("a", 0.9, 4), ("b", 0.2, 1), ("b", None, 5)]
    cells = spark.createDataFrame(rows, "g string, v double, n bigint")
    spread = spark.createDataFrame([(g, v) for g, v, n in rows for _ in range(n)], "g string, v double")
    probs = {"lo": 0.7, "hi": 0.9}
    assert (sorted(exact_quantiles(cells, ["g"], "v", probs, weight="n").collect())
            == sorted(exact_quantiles(spread, ["g"], "v", probs).collect()))


def test_station_codes_run_on_over_blocks_of_numbers(spark):
    numbers = [1, 2, 1023, 1024, 5000, 90_001, 1_090_001, 7_000_000_000]
    table = spark.createDataFrame([(n,) for n in numbers[::-1] * 2], "station bigint")
    codes = {r.station: r.station_code for r in stations.station_codes(table).collect()}
    assert codes == {n: i for i, n in enumerate(numbers)}
