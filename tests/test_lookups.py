"""Name patterns, search terms and the station list against plain versions on made-up names."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dockcast.operators import requests, stations

NAMES = ["CAFÉ DE LA GARE", " Gare du Nord", "gare", "Île Kléber", "ILE Kleber", "ıle", "a", "", None, "ab", "Sœur (1)", "PLACE 12", "É"]


def _catalogue(spark):
    return spark.createDataFrame([(i, i, n, 10, 1.0, 2.0) for i, n in enumerate(NAMES)],
                                 "station bigint, station_code int, station_name string, capacity int, lon double, lat double")


def test_search_equals_trying_every_label(spark):
    terms = ["gare", "GARE", "", "a", "é", "#1", "(#12)", "null", "zzz", " ", "ab", "ab (#9)", "ar", "re d", "œ", "le k"] + ["gare"]
    got = requests.search(spark.createDataFrame(list(enumerate(terms)), "term_id int, term string"), _catalogue(spark))
    labels = {i: f"{'null' if n is None else n} (#{i})" for i, n in enumerate(NAMES)}
    assert sorted(map(tuple, got.collect())) == sorted(
        (t, i, label) for t, term in enumerate(terms) for i, label in labels.items() if term.lower() in label.lower())


def test_names_match_like_patterns_on_every_name(spark):
    names = ["gare", "GARE", "ile", "Île", "k", "s", "^gare$", "gar.", "a", "é", "CAFÉ", "é d", "12", "x y", "(1)", "gare"]
    asked = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "request_id int, name string")
    cat = _catalogue(spark).select(F.col("station").alias("c_station"), F.col("station_name").alias("c_name"))
    want = asked.join(cat, F.expr("regexp_like(c_name, concat('(?iu)', name))")).select("name", "c_station").distinct()
    got = requests._matches(asked, cat)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_listing_positions_follow_one_sort(spark):
    rng = random.Random(1)
    letters = "aAbBcéEÉ -"
    rows = [(i, i, "".join(rng.choices(letters, k=rng.randrange(4))) if i % 9 else None, 1, None, None) for i in range(300)]
    cat = spark.createDataFrame(rows, _catalogue(spark).schema)
    want = [r[0] for r in cat.orderBy(F.collate("station_name", "fr").asc_nulls_last(), "station").select("station").collect()]
    got = {r.position: r.station for r in stations.listing(cat).collect()}
    assert [got[i + 1] for i in range(300)] == want
