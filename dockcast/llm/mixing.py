"""Mix the sources of a corpus to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.sides import counted_side
from dockcast.session import materialize


def n_words(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """The target of each source: (source, source_size, target).

    ``sizes`` has source and size. Sources in code point order, null last, take the weights in
    turn. All targets together equal all sizes; no target exceeds ``max_repeats`` times its
    source, and what a full source leaves over goes to the others by weight. So a source gets
    ``level * weight`` or its cap, and sources fill up in the order of cap / weight: the level
    is the highest at which the next source in that order isn't full.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    fills = F.col("cap") / F.col("weight")
    order = Window.orderBy("fills", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (sources
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
              .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
              .withColumn("fills", fills)
              .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.col("left") / F.col("open")))
    level = F.max(F.when(F.col("level") <= F.col("fills"), F.col("level"))).over(everything)
    return ranked.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))).select(
        "source", "source_size", "target")


#: Ways to draw that a plan chooses from, source by source.
DRAWS = 16


def _copies(rate: Column, chance: Column, draw: Column) -> Column:
    """floor(rate), and one more if a number hashed from the document and the draw is below the fraction."""
    luck = F.pmod(F.xxhash64(chance, draw), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return F.floor(rate) + (luck < rate - F.floor(rate)).cast("int")


def plan_mix(docs: DataFrame, *, id: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with mix_size, mix_source_size, mix_target and mix_copies, the times to emit each document.

    A source's rate is its target divided by its size. A document is emitted floor(rate) times,
    and once more if a number hashed from its id and text is below the fraction, so a rerun
    makes the same choice. That number is drawn in 16 ways, all added up in one pass, and each
    source keeps the way that brings it nearest to its target. Documents without words have size 0
    and follow their source's rate; in a source without any words nothing is emitted. Null ids
    are values like others, long texts are counted whole, and repeated rows are treated alike.
    Columns of ``docs`` with the names of the results are replaced.
    """
    docs = docs.drop("mix_size", "mix_source_size", "mix_target", "mix_copies")
    chance = F.xxhash64(F.lit(seed), F.col(id), F.col(text))
    sizes = materialize(docs.select(F.col(source).alias("source"), n_words(F.col(text)).alias("size"), chance.alias("chance")))
    targets = source_targets(sizes, weights, max_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    targets = counted_side(targets.select(F.col("source").alias("__source"), "source_size", "target", "rate"))
    taken = (sizes.join(targets, F.col("source").eqNullSafe(F.col("__source"))).groupBy("__source", "target", "source_size", "rate")
             .agg(*(F.sum(F.col("size") * _copies(F.col("rate"), F.col("chance"), F.lit(i))).alias(f"taken{i}") for i in range(DRAWS))))
    misses = F.array(*(F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("miss"), F.lit(i).alias("draw")) for i in range(DRAWS)))
    best = counted_side(taken.select("__source", F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"),
                                     F.col("rate").alias("__rate"), F.array_min(misses)["draw"].alias("__draw")))
    return (docs.withColumn("mix_size", n_words(F.col(text)))
            .join(best, F.col(source).eqNullSafe(F.col("__source")), "left")
            .withColumn("mix_copies", F.least(_copies(F.col("__rate"), chance, F.col("__draw")), F.lit(max_repeats)).cast("int"))
            .drop("__source", "__rate", "__draw"))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as often as ``plan_mix`` says, with mix_copy from 1 on.

    A column of ``docs`` with that name is replaced.
    """
    docs = docs.drop("mix_copy")
    planned = plan_mix(docs, **settings).where("mix_copies > 0")
    return planned.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("mix_copies"))).alias("mix_copy"))
