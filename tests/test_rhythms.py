"""Groups of stations by daily rhythm: planted rhythms, the laws of k-means, and odd rows."""

from __future__ import annotations

import math
import random

from dockcast.operators.rhythms import fill_profiles, rhythm_groups

COLUMNS = "station bigint, weekend int, hour int, capacity int, available_bikes int"


def _made_up_rows():
    """Stations of three planted rhythms with noise; odd stations are never read at night."""
    rng, rows = random.Random(5), []
    shapes = (lambda h: 15 if 8 <= h <= 17 else 3, lambda h: 3 if 8 <= h <= 17 else 15, lambda h: 9)
    for station in range(1, 31):
        for weekend in (0, 1):
            for hour in range(5 if station % 2 else 0, 24):
                for _ in range(rng.randrange(1, 4)):
                    rows.append((station, weekend, hour, rng.choice([20, 24]), shapes[0 if station <= 15 else 1 if station <= 25 else 2](hour) + rng.randrange(3)))
    return rows


def test_planted_rhythms_are_found_in_any_order_of_rows(spark):
    rows = _made_up_rows()
    odd = [(99, 0, 8, 0, 4), (98, 0, 8, 20, None), (97, 0, 8, None, 4)]  # made up: without capacity or bikes
    run = lambda data, parts: {r.station: r for r in rhythm_groups(fill_profiles(spark.createDataFrame(data, COLUMNS).repartition(parts)), 3).collect()}
    got = run(rows + odd, 3)
    assert {s: r.rhythm_group for s, r in got.items()} == {s: 0 if s <= 15 else 1 if s <= 25 else 2 for s in range(1, 31)}
    shuffled = random.Random(1).sample(rows, len(rows))
    assert run(shuffled, 7) == got

    own = [b / c for s, _, _, c, b in rows if s == 1]
    at_nine = [b / c for s, w, h, c, b in rows if (s, w, h) == (1, 1, 9)]
    assert math.isclose(got[1].profile[0], sum(own) / len(own)) and math.isclose(got[1].profile[24 + 9], sum(at_nine) / len(at_nine))

    shapes = {s: [v - sum(r.profile) / 48 for v in r.profile] for s, r in got.items()}
    members = [[s for s, r in got.items() if r.rhythm_group == g] for g in range(3)]
    centres = [[sum(shapes[s][i] for s in m) / len(m) for i in range(48)] for m in members]
    for s, r in got.items():
        away = [math.dist(shapes[s], c) for c in centres]
        assert math.isclose(r.distance, away[r.rhythm_group], abs_tol=1e-6) and away[r.rhythm_group] <= min(away) + 1e-6


def test_fewer_shapes_than_groups_and_no_rows(spark):
    rows = spark.createDataFrame([(s, 0, 8, 10, 5) for s in (1, 2, 3)] + [(4, 0, h, 10, h) for h in (1, 9)], COLUMNS)
    assert sorted((r.station, r.rhythm_group) for r in rhythm_groups(fill_profiles(rows)).collect()) == [(1, 0), (2, 0), (3, 0), (4, 1)]
    assert rhythm_groups(fill_profiles(rows.limit(0))).collect() == []
