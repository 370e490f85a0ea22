"""Judge captured URLs by block lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.sides import counted_side


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null without one."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#@]*\]|[^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def domains_of(host: Column) -> Column:
    """A host and all domains above it: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each domain was on each list: (domain, list, since, until), the end excluded.

    ``entries`` has domain, list, changed_at and listed (true when added, false when removed).
    A change holds until the domain's next one on that list; of several at one instant a removal
    counts. Entries without a domain, list or time are left out.
    """
    changes = (entries.where("domain is not null and list is not null and changed_at is not null")
               .groupBy(F.lower("domain").alias("domain"), "list", "changed_at").agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed")))
    order = Window.partitionBy("domain", "list").orderBy("changed_at")
    return changes.withColumn("until", F.lead("changed_at").over(order)).where("listed").select(
        "domain", "list", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame, *, id: str = "page_id", url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """Each capture with its host, fetched_at, the lists that named it at that time, and blocked.

    A listed domain covers all hosts below it. Captures without a host or a time are on no list.
    Captures are told apart by id, URL and time; repeated rows are returned once.
    """
    rows = captures.select(F.col(id).alias(id), F.col(url).alias(url), F.col(fetched_at).alias("fetched_at")).distinct().withColumn(
        "host", host_of(F.col(url)))
    intervals = counted_side(validity_intervals(entries))
    active = (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    keys = [id, url, "fetched_at", "host"]
    return (rows.withColumn("domain", F.explode_outer(domains_of(F.col("host")))).join(intervals, "domain", "left")
            .groupBy(*keys).agg(F.array_sort(F.collect_set(F.when(active, F.col("list")))).alias("lists"))
            .withColumn("blocked", F.size("lists") > 0))
