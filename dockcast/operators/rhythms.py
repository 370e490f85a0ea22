"""Daily rhythms of stations: how full they are through the day, and groups of alike stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.session import materialize

#: Hours of a working day, then of a weekend day.
SLOTS = 48
#: Centres that move by less than this have settled.
SETTLED = 1e-9


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def fill_profiles(rows: DataFrame) -> DataFrame:
    """(station, profile): the mean share of a station's docks that hold bikes, for each of 48 hours.

    ``rows`` have station, weekend, hour, capacity and available_bikes; those without bikes or without a
    capacity above 0 are left out. An hour without rows gets the mean of all the station's rows.
    """
    slot = (F.col("weekend") * 24 + F.col("hour")).alias("slot")
    # Whole bikes are added up for each capacity, so the order of the rows changes nothing.
    cells = (rows.filter("available_bikes is not null and capacity > 0").groupBy("station", slot, "capacity")
             .agg(F.sum("available_bikes").alias("bikes"), F.count("*").alias("n")))
    stations = cells.groupBy("station").agg(F.array_sort(F.collect_list(F.struct("slot", "capacity", "bikes", "n"))).alias("cells"))
    mean = lambda some: F.try_divide(_total(F.transform(some, lambda c: c["bikes"] / c["capacity"])), _total(F.transform(some, lambda c: c["n"].cast("double"))))
    hours = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.coalesce(mean(F.filter("cells", lambda c: c["slot"] == i)), F.col("overall")))
    return stations.withColumn("overall", mean(F.col("cells"))).select("station", hours.alias("profile"))


def _distances(centres: list[list[float]]) -> Column:
    """Distances of a row's shape from each centre."""
    return F.array(*(F.sqrt(_total(F.zip_with("shape", F.lit(c), lambda a, b: (a - b) * (a - b)))) for c in centres))


def _farthest(points: DataFrame, centres: list[list[float]]) -> tuple[float, list[float]]:
    """The shape that is farthest from its nearest centre, with that distance; the smallest station of equal ones."""
    best = points.agg(F.max(F.struct(F.array_min(_distances(centres)).alias("distance"), (-F.col("station")).alias("first"), "shape")).alias("b")).first().b
    return best.distance, list(best.shape)


def _means(points: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """The mean shape of the rows nearest to each centre; a centre without rows moves to the farthest shape."""
    near = _distances(centres)
    # Decimal sums don't depend on the order in which tasks end.
    sums = [F.sum(F.get("shape", F.lit(i)).cast("decimal(28,15)")).alias(f"s{i}") for i in range(SLOTS)]
    rows = points.groupBy(F.array_position(near, F.array_min(near)).alias("group")).agg(F.count("*").alias("n"), *sums).collect()  # one row a group
    means = {r["group"] - 1: [float(r[f"s{i}"] / r["n"]) for i in range(SLOTS)] for r in rows}
    return [means[i] if i in means else _farthest(points, centres)[1] for i in range(len(centres))]


def rhythm_groups(profiles: DataFrame, groups: int = 4) -> DataFrame:
    """(station, rhythm_group, distance, profile): stations grouped by the shape of their day, by k-means.

    A shape is a profile minus its own mean. The first centres are shapes far from each other, so the
    result depends on the profiles alone. Groups are numbered by falling size, then by their smallest
    station; there are fewer if there are fewer distinct shapes. Only centres reach the driver.
    """
    points = materialize(profiles.withColumn("shape", F.transform("profile", lambda v: v - _total(F.col("profile")) / SLOTS)))
    if points.isEmpty():
        return points.select("station", F.lit(0).alias("rhythm_group"), F.lit(0.0).alias("distance"), "profile")
    centres = [_farthest(points, [[0.0] * SLOTS])[1]]
    while len(centres) < groups:
        distance, shape = _farthest(points, centres)
        if distance < SETTLED:
            break
        centres.append(shape)
    moved = SETTLED
    while moved >= SETTLED:
        before, centres = centres, _means(points, centres)
        moved = max(abs(a - b) for old, new in zip(before, centres) for a, b in zip(old, new))
    near = _distances(centres)
    placed = points.withColumn("distance", F.array_min(near)).withColumn("centre", F.array_position(near, F.col("distance")))
    order = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("size"), "first", "centre")))
    sizes = placed.groupBy("centre").agg(F.count("*").alias("n"), F.min("station").alias("first")).agg(order.alias("order"))
    numbers = sizes.select(F.posexplode("order.centre").alias("rhythm_group", "centre"))
    # One row per group: broadcasting them is always safe.
    return placed.join(F.broadcast(numbers), "centre").select("station", "rhythm_group", "distance", "profile")
