"""The nearest place of a kind, found through map cells that widen until one is near enough."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.session import materialize

EARTH_RADIUS_M = 6_371_000.0
#: Cells measure 360 / 2 ** n degrees: about 1200 m first, then 16 times as much each time.
FINEST, COARSEST = 15, 3


def distance_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance in metres."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2) ** 2
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest(asked: DataFrame, places: DataFrame, keys: list[str], count: int = 1) -> DataFrame:
    """(keys, station, alternative, distance_m): the ``count`` nearest other places with the same ``keys``.

    Both tables have the keys, station, lon and lat. Among equally near places the smallest station
    number wins. A place is compared with those of its own and the neighbouring cells; it is done
    when enough of them are nearer than anything outside can be. Only the others go on to wider
    cells. Rows without a position, or without any other place, give no row; where there are fewer
    places than ``count``, all are given.
    """
    rest = asked.filter("lon is not null and lat is not null")
    places = places.filter("lon is not null and lat is not null").select(
        *keys, F.col("station").alias("alternative"), F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat"))
    found = None
    for level in range(FINEST, COARSEST - 5, -4):
        size, cells = 360 / 2 ** level, 2 ** level
        whole = level < COARSEST  # the last step looks everywhere
        cell = lambda c: F.floor(F.col(c) / size).cast("bigint")
        here = places if whole else places.withColumns({"x": F.pmod(cell("p_lon"), F.lit(cells)), "y": cell("p_lat")})
        steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
        near = rest if whole else (rest.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
                                   .withColumns({"x": F.pmod(cell("lon") + F.col("dx"), F.lit(cells)), "y": cell("lat") + F.col("dy")}).drop("dx", "dy"))
        pairs = near.join(here, keys if whole else [*keys, "x", "y"]).filter("station != alternative")
        pairs = pairs.withColumn("distance_m", distance_m(F.col("lon"), F.col("lat"), F.col("p_lon"), F.col("p_lat")))
        by_distance = Window.partitionBy(*keys, "station").orderBy("distance_m", "alternative")
        best = (pairs.select(*keys, "station", "lat", "distance_m", "alternative", F.row_number().over(by_distance).alias("place"))
                .filter(F.col("place") <= count).groupBy(*keys, "station", "lat")
                .agg(F.collect_list(F.struct("alternative", "distance_m")).alias("best"), F.max("distance_m").alias("farthest")))
        # Whatever is outside lies beyond a parallel or a meridian one cell away.
        step = math.radians(size)
        bound = EARTH_RADIUS_M * F.least(F.lit(step), F.asin(F.cos(F.radians("lat")) * math.sin(min(step, math.pi / 2))))
        done = best if whole else best.filter((F.size("best") == count) & (F.col("farthest") < bound))
        done = materialize(done.select(*keys, "station", F.inline("best")))
        found = done if found is None else found.unionByName(done)
        rest = materialize(rest.join(done.select(*keys, "station").distinct(), [*keys, "station"], "left_anti"))
        if rest.isEmpty():
            break
    return found
