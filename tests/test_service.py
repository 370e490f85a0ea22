"""Shortage spells, coverage gaps, alternatives and last readings against plain versions on made-up readings."""

from __future__ import annotations

import datetime as dt
import math
import random
from zoneinfo import ZoneInfo
from dockcast.plans import baseline, service

UTC, PARIS = dt.timezone.utc, ZoneInfo("Europe/Paris")
T0 = dt.datetime(2025, 3, 28, 22, tzinfo=UTC)


def _readings(spark, n=500, seed=3):
    """Made-up readings over two clock changes' worth of edges: repeats, nulls, gaps, months that end within spells."""
    rng, rows = random.Random(seed), []
    for station, step in ((1, 3), (2, 20), (3, 40)):
        at = T0
        for _ in range(n if station == 1 else n // 5):
            at += dt.timedelta(hours=rng.choice([0, 1, step, step]), minutes=rng.choice([0, 7]))
            rows.append((station, at, rng.choice([None, 0, 0, 1, 1, 5]), rng.choice([0, 1, 9, None])))
    return rows + rows[:9], spark.createDataFrame(
        [(s, a.replace(tzinfo=None), b, d) for s, a, b, d in rows + rows[:9]],
        "number bigint, last_update timestamp, available_bikes int, available_bike_stands int")


def test_episodes_equal_a_walk_through_each_station(spark):
    rows, frame = _readings(spark)
    want = set()
    for station in (1, 2, 3):
        for place, target in ((2, "available_bikes"), (3, "available_bike_stands")):
            least = {}
            for r in rows:
                if r[0] == station and r[place] is not None:
                    least[r[1]] = min(least.get(r[1], 99), r[place])
            series, spell = sorted(least.items()), []
            for i, (at, value) in enumerate([*series, (None, None)]):
                if spell and (at is None or value > 1 or at - spell[-1] > dt.timedelta(hours=24)):
                    seen = at if at and value > 1 and at - spell[-1] <= dt.timedelta(hours=24) else None
                    want.add((station, target, spell[0], spell[-1], seen, len(spell)))
                    spell = []
                if at and value <= 1:
                    spell.append(at)
    utc = lambda v: v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v
    got = [tuple(map(utc, r)) for r in service.find_episodes(frame).collect()]
    assert len(got) == len(set(got)) == len(want) and set(got) == want


def test_gaps_follow_real_hours(spark):
    rows, frame = _readings(spark)
    rows += [(4, dt.datetime(2025, 10, 25, 12, tzinfo=UTC), 1, 1), (4, dt.datetime(2025, 10, 27, 1, tzinfo=UTC), 1, 1)]
    frame = spark.createDataFrame([(s, a.replace(tzinfo=None), b, d) for s, a, b, d in rows], frame.schema)
    hour = lambda t: t.replace(minute=0)
    heard, want = {hour(r[1]) for r in rows}, {}
    for station in (1, 2, 3, 4):
        read = {hour(r[1]) for r in rows if r[0] == station}
        day, last = min(read).astimezone(PARIS).date(), max(read).astimezone(PARIS).date()
        while day <= last:
            at, end = (dt.datetime.combine(d, dt.time(), PARIS).astimezone(UTC) for d in (day, day + dt.timedelta(1)))
            hours, best, run = [], [], []
            while at < end:
                hours.append(at)
                run = run + [at] if at not in read else []
                best = run if len(run) > len(best) else best
                at += dt.timedelta(hours=1)
            want[station, day] = (len(read & set(hours)), len(best), best[0].replace(tzinfo=None) if best else None, len(set(best) - heard))
            day += dt.timedelta(1)
    got = {(r[0], r[1]): tuple(r[2:]) for r in service.find_gaps(frame).collect()}
    assert got == want
    assert {want[4, dt.date(2025, 10, 26)][1], want[1, dt.date(2025, 3, 30)][0] <= 23} == {25, True}


def test_alternatives_are_the_nearest_safe_stations(spark):
    rng = random.Random(9)
    places = {i: (rng.gauss(0.1, 0.05), rng.gauss(49.5, 0.02)) for i in range(60)}
    places |= {60: (179.9, 10.0), 61: (-179.9, 10.0), 62: (0.0, 89.9), 63: (None, None), 64: places[3], 65: places[3]}
    rows = [(i, h, rng.choice(["safe", "high_risk", "uncertain"]), "high_risk" if h else "safe") for i in places for h in (0, 1)]
    forecast = spark.createDataFrame(rows, "station bigint, hour int, bike_shortage_state string, dock_shortage_state string")
    positions = spark.createDataFrame([(i, *p) for i, p in places.items()], "station bigint, lon double, lat double")

    def distance(a, b):
        (x, u), (y, v) = (map(math.radians, p) for p in (a, b))
        return 2 * 6371000 * math.asin(min(1, math.sqrt(math.sin((v - u) / 2) ** 2 + math.cos(u) * math.cos(v) * math.sin((y - x) / 2) ** 2)))

    want = {}
    for target, c in (("bikes", 2), ("docks", 3)):
        for r in rows:
            if r[c] == "high_risk":
                safe = [q[0] for q in rows if q[1] == r[1] and q[c] == "safe" and q[0] != r[0] and places[q[0]][0] is not None]
                near = min(((round(distance(places[r[0]], places[s]), 4), s) for s in safe), default=(None, None)) if places[r[0]][0] is not None else (None, None)
                want[r[0], r[1], target] = near[::-1]
    got = {(r.station, r.hour, r.target): (r.alternative, r.distance_m and round(r.distance_m, 4) or r.distance_m)
           for r in service.safe_alternatives(forecast, positions).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(v[1] is None or abs(v[1] - want[k][1]) < 0.01 for k, v in got.items())


def test_newest_window_equals_the_calibration(spark, small_dir):
    windows = baseline.recalibrate_risk_cuts(spark, small_dir).collect()
    newest = max(r.window_start for r in windows)
    fresh = {(r.target, r.state): (round(r.rate, 9), r.rows) for r in windows if r.window_start == newest and r.policy == "fresh"}
    assert fresh == {(r.target, r.state): (round(r.rate, 9), r.rows) for r in baseline.baseline_risk_calibration(spark, small_dir).collect()}
    cuts = {(r.window_start, r.target, r.policy): r.high_risk_threshold for r in windows}
    before = newest - dt.timedelta(42)
    assert all(cuts[newest, t, "stale"] == cuts[before, t, "fresh"] for t in baseline.SHORTAGE_P if (before, t, "fresh") in cuts)


def test_borrowed_forecasts_equal_plain_means(spark):
    """Made-up stations: two at one place, far ones, and some without a position, capacity or docks."""
    rng = random.Random(8)
    known = [(s, rng.uniform(2, 3), rng.uniform(45, 46), rng.choice([10, 20])) for s in range(1, 40)]
    known += [(40, *known[0][1:]), (41, None, None, 10), (42, 2.5, 45.5, 0), (43, 179.9, 0.0, 10)]
    asked = [(100 + i, rng.uniform(2, 3), rng.uniform(45, 46), 12) for i in range(20)]
    asked += [(200, *known[0][1:3], None), (201, None, None, 12), (202, -179.9, 1.0, -1), (203, 170.0, -60.0, 8)]
    day = [(s, h, float(rng.randrange(9)), None if s == 5 else 2.0, rng.random(), 0.5) for s, *_ in known for h in (0, 23)]
    place = "station bigint, lon double, lat double, capacity int"
    values = "station bigint, hour int, predicted_available_bikes double, predicted_available_bike_stands double, bike_shortage_probability double, dock_shortage_probability double"
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((asked, place), (known, place), (day, values))]
    got = {(r.station, r.hour): r for r in service.borrowed_forecast(*frames).collect()}
    assert len(got) == 24 * len(asked)

    def metres(a, b):
        (lon, lat), (lon2, lat2) = map(math.radians, a), map(math.radians, b)
        return 6371000 * 2 * math.asin(math.sqrt(math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2))
    docks, forecast = {k[0]: k[3] for k in known}, {r[:2]: r[2:] for r in day}
    mean = lambda some: sum(some) / len(some) if some else None
    close = lambda a, b: a is None and b is None or math.isclose(a, b, abs_tol=1e-9)
    for station, lon, lat, capacity in asked:
        near = sorted((metres((lon, lat), k[1:3]), k[0]) for k in known if k[1] is not None and k[3] > 0)[:3] if lon is not None else []
        for hour in (0, 23):
            r = got[station, hour]
            for i, name in enumerate(("predicted_available_bikes", "predicted_available_bike_stands")):
                share = mean([forecast[n, hour][i] / docks[n] for _, n in near if forecast[n, hour][i] is not None])
                assert close(r[name], None if share is None or capacity is None or capacity < 0 else capacity * share), (station, hour, name)
            assert close(r.bike_shortage_probability, mean([forecast[n, hour][2] for _, n in near]))


def _plan(frame) -> str:
    return frame._jdf.queryExecution().toString()


def test_counts_of_both_kinds_travel_in_one_row(spark):
    plan = _plan(service.smallest_counts(_readings(spark)[1])).split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.index("Generate") < plan.index("Aggregate")


def test_gaps_read_the_readings_once(spark):
    assert "ExistingRDD" not in _plan(service.find_gaps(_readings(spark)[1]))
