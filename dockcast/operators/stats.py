"""Exact order statistics computed without moving a whole column into one task.

Both operators first reduce the input to distinct values with counts (a partial
aggregate), then split the value range of each group into ``buckets``
equal-width buckets. A cumulative count over buckets (a few hundred rows per
group) plus a running count inside each bucket (a window partitioned by group and
bucket) gives every distinct value its exact rank range. The distinct-value table is
written once to the work folder because the rank and total branches both read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.session import materialize

DEFAULT_BUCKETS = 512


def _bucketed(values: DataFrame, groups: list[str], value: str, buckets: int) -> DataFrame:
    bounds = values.groupBy(*groups).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    width = F.col("__hi") - F.col("__lo")
    bucket = F.when(width > 0, F.least(
        F.floor((F.col(value) - F.col("__lo")) / width * buckets), F.lit(buckets - 1))).otherwise(0)
    # The bounds table has one row per group; groups are few (one per target).
    joined = (values.join(F.broadcast(bounds), groups) if groups
              else values.crossJoin(F.broadcast(bounds)))
    return joined.withColumn("__bucket", bucket.cast("int")).drop("__lo", "__hi")


def _ranked(values: DataFrame, groups: list[str], value: str, weight: str, buckets: int) -> DataFrame:
    """Distinct values with ``__start`` = number of weighted rows strictly below them."""
    b = _bucketed(values, groups, value, buckets)
    per_bucket = b.groupBy(*groups, "__bucket").agg(F.sum(weight).alias("__bw"))
    over_buckets = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__before", F.coalesce(F.sum("__bw").over(over_buckets), F.lit(0)))
    within = Window.partitionBy(*groups, "__bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    return (b.join(per_bucket.drop("__bw"), [*groups, "__bucket"])
            .withColumn("__start", F.col("__before") + F.coalesce(F.sum(weight).over(within), F.lit(0)))
            .drop("__before"))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                    buckets: int = DEFAULT_BUCKETS, weight: str | None = None) -> DataFrame:
    """Per group, linearly interpolated quantiles (position q(n-1) of the sorted values).

    Returns ``groups`` + one column per entry of ``probs`` + ``rows`` (n). Null
    values are left out. Matches NumPy's default quantile and Spark's ``percentile``.
    With ``weight``, a whole-number column, a row stands for that many equal ones.
    """
    values = materialize(df.filter(F.col(value).isNotNull())
                         .groupBy(*groups, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("__w")))
    ranked = _ranked(values, groups, value, "__w", buckets)
    totals = values.groupBy(*groups).agg(F.sum("__w").alias("rows"))
    wanted = totals.select(*groups, "rows", F.explode(F.array(*[
        F.struct(F.lit(name).alias("q_name"), F.lit(float(q)).alias("q")) for name, q in probs.items()
    ])).alias("w")).select(*groups, "rows", "w.q_name", "w.q")
    wanted = wanted.withColumn("pos", F.col("q") * (F.col("rows") - 1)).withColumns({
        "lo_rank": F.floor("pos"), "hi_rank": F.ceil("pos")})
    wanted = wanted.withColumn("frac", F.col("pos") - F.col("lo_rank"))
    targets = wanted.select(*groups, "q_name", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("lo_rank").alias("rank")),
        F.struct(F.lit("hi").alias("side"), F.col("hi_rank").alias("rank")))).alias("t"))
    targets = targets.select(*[F.col(g).alias(f"__g_{g}") for g in groups], "q_name", "t.side", "t.rank")
    cond = [F.col(g) == F.col(f"__g_{g}") for g in groups]
    cond.append((F.col("__start") <= F.col("rank")) & (F.col("rank") < F.col("__start") + F.col("__w")))
    # The rank table has two rows per group and quantile: safe to broadcast.
    picked = ranked.join(F.broadcast(targets), cond)
    picked = picked.select(*groups, "q_name", "side", F.col(value).alias("v"))
    pivot = picked.groupBy(*groups, "q_name").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("v_hi"))
    result = wanted.join(pivot, [*groups, "q_name"]).withColumn(
        "qv", F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
    out = result.groupBy(*groups, "rows").agg(*[
        F.max(F.when(F.col("q_name") == name, F.col("qv"))).alias(name) for name in probs])
    return out.select(*groups, *probs.keys(), F.col("rows").cast("bigint"))


def roc_auc(df: DataFrame, groups: list[str], score: str, label: str,
            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group, the area under the ROC curve with ties counting one half.

    AUC = sum over distinct scores of pos(s) * (neg below s + neg(s) / 2) / (P * N);
    null when a group holds one class only. Rows with a null score or label are
    left out.
    """
    base = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    values = materialize(base.groupBy(*groups, score).agg(
        F.sum(F.col(label).cast("long")).alias("__pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("__neg")))
    ranked = _ranked(values, groups, score, "__neg", buckets)
    terms = ranked.withColumn("__t", F.col("__pos") * (F.col("__start") + F.col("__neg") / 2.0))
    return terms.groupBy(*groups).agg(
        F.try_divide(F.sum("__t"), F.sum("__pos").cast("double") * F.sum("__neg")).alias("auc"))
