"""Seasonal-mean baseline: means per (station, weekday, hour) cell, station and globally.

The baseline is a first-class forecaster. Each level's mean is the plain average
over raw rows (two readings in one hour both count), built from integer sums and
counts so the result does not depend on partitioning. A prediction uses the cell
mean, else the station mean, else the global mean, target by target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.session import materialize

CELL = ("station", "day_of_week", "hour")


def _sum_count(targets):
    aggs = []
    for t in targets:
        aggs.append(F.sum(F.col(t).cast("long")).alias(f"{t}__sum"))
        aggs.append(F.count(t).alias(f"{t}__n"))
    return aggs


def _roll_up(targets):
    aggs = []
    for t in targets:
        aggs.append(F.sum(f"{t}__sum").alias(f"{t}__sum"))
        aggs.append(F.sum(f"{t}__n").alias(f"{t}__n"))
    return aggs


def _mean(t):
    return F.when(F.col(f"{t}__n") > 0, F.col(f"{t}__sum").cast("double") / F.col(f"{t}__n"))


class SeasonalProfile:
    """Sums and counts of every target at the three levels, fitted on ``rows``.

    One shuffle builds the cell table (a partial aggregate, so hot stations are
    reduced before the exchange); the station and global levels are rolled up from
    the cells rather than rescanning the rows. With ``materialized`` the cell table
    is written once and read back by every level and prediction join.
    """

    def __init__(self, rows: DataFrame, targets=settings.ALL_TARGETS, materialized: bool = False):
        self.targets = tuple(targets)
        self.cells = rows.groupBy(*CELL).agg(*_sum_count(self.targets))
        if materialized:
            # The cell table (stations x 168 rows) feeds every level and every prediction join.
            self.cells = materialize(self.cells)
        self.stations = self.cells.groupBy("station").agg(*_roll_up(self.targets))
        self.overall = self.cells.agg(*_roll_up(self.targets))

    def long(self) -> DataFrame:
        """(target, level, station, day_of_week, hour, mean, rows), groups with rows only."""
        parts = []
        levels = (("cell", self.cells, CELL), ("station", self.stations, ("station",)),
                  ("global", self.overall, ()))
        for level, frame, keys in levels:
            keycols = [F.col(k) if k in keys else F.lit(None) for k in CELL]
            entries = F.array(*[
                F.struct(F.lit(t).alias("target"), _mean(t).alias("mean"),
                         F.col(f"{t}__n").cast("bigint").alias("rows"))
                for t in self.targets])
            part = frame.select(
                F.lit(level).alias("level"),
                keycols[0].cast("bigint").alias("station"),
                keycols[1].cast("int").alias("day_of_week"),
                keycols[2].cast("int").alias("hour"),
                F.explode(entries).alias("e"))
            parts.append(part.select("e.target", "level", "station", "day_of_week", "hour",
                                     "e.mean", "e.rows").filter(F.col("rows") > 0))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def predict(self, rows: DataFrame, prefix: str = "pred__", with_levels: bool = False) -> DataFrame:
        """Add ``<prefix><target>`` for every target (cell, else station, else global)."""
        cell = self.cells.select(*CELL, *[_mean(t).alias(f"c__{t}") for t in self.targets])
        station = self.stations.select("station", *[_mean(t).alias(f"s__{t}") for t in self.targets])
        overall = self.overall.select(*[_mean(t).alias(f"g__{t}") for t in self.targets])
        # One short row per station: a shuffled join would put all rows of a busy station into one task.
        joined = (rows.join(cell, list(CELL), "left").join(F.broadcast(station), "station", "left")
                  # One row: broadcasting it is always safe.
                  .crossJoin(F.broadcast(overall)))
        exprs = {f"{prefix}{t}": F.coalesce(f"c__{t}", f"s__{t}", f"g__{t}") for t in self.targets}
        if with_levels:
            for t in self.targets:
                exprs[f"level__{t}"] = (F.when(F.col(f"c__{t}").isNotNull(), F.lit("cell"))
                                        .when(F.col(f"s__{t}").isNotNull(), F.lit("station"))
                                        .when(F.col(f"g__{t}").isNotNull(), F.lit("global")))
        helper = [c for c in joined.columns if c[:3] in ("c__", "s__", "g__")]
        return joined.withColumns(exprs).drop(*helper)
