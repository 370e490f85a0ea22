"""Audit how the sources of a corpus differ in their words, language by language.

A term's value depends only on how often a source and its language have it. Terms with equal
counts form a cell, and a cell is valued once: cells are ranked by value, with the number of
their terms added up, so only the cells that reach the wanted ranks are expanded into terms.

Frequencies are whole parts in a billion, one more than the floor, with one count added to each
term. A source's value for a term is floor((p - q)^2 / q), p being its frequency there and q the
frequency that it is compared with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.sides import counted_side
from dockcast.session import materialize

#: Different terms that a task counts before it sends them.
HELD_TERMS = 500_000

#: Letters and all bytes of other alphabets stay, A-Z in lower case; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; each group also gets a row without a term."""
    def rows() -> pa.RecordBatch:
        out = [(*group, term, n, docs[term]) for group, (words, docs) in groups.items() for term, n in words.items()]
        out += [(*group, None, 0, 0) for group in groups]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _COUNTS.types)], schema=_COUNTS)

    groups: dict = {}
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            words, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            found = Counter(text.translate(_TERM_BYTES).split())
            words.update(found)
            docs.update(found.keys())
        if sum(len(words) for words, _ in groups.values()) > HELD_TERMS:
            yield rows()
            groups = {}
    if groups:
        yield rows()


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def frequency(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (n + 1) / (total + terms)), by long division so that products stay whole for any counts."""
    whole, rest, size = F.lit(0).cast("bigint"), n + 1, total + terms
    for _ in range(3):
        whole, rest = whole * 1000 + _div(rest * 1000, size), rest * 1000 % size
    return whole + 1


def _value(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), q)


class SourceAudit:
    """Term counts of a corpus, and the two reports on them.

    Terms are runs of letters, characters beyond ASCII included; each language keeps those in at
    least ``min_docs`` of its documents. Null languages, sources and texts are empty ones. Texts are
    read whole; repeated rows count as often as they occur; other columns are ignored. Sources
    without kept terms take part with the frequencies that the added counts give.
    """

    def __init__(self, docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 3):
        read = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")), F.coalesce(F.col(source).cast("string"), F.lit("")),
                           F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"))
        counts = materialize(read.mapInArrow(_count, "lang string, source string, term binary, n bigint, docs bigint")
                             .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
        kept = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                .where(F.col("docs") >= min_docs).drop("docs"))
        kept = materialize(counts.drop("docs").join(kept, ["lang", "term"]))
        sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
        langs = (kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang")
                 .agg(F.count("*").alias("terms"), F.sum("n").alias("lang_size")))
        groups = (counts.where("term is null").select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                  .na.fill(0, ["size", "terms", "lang_size"]))
        #: (lang, source, size, terms, lang_size): each source with its words, and its language's terms and words.
        self.groups = counted_side(groups)
        p = frequency(F.col("n"), F.col("size"), F.col("terms"))
        #: (lang, term, source, n, lang_n, p) for each kept term that a source has.
        self.terms = kept.join(self.groups, ["lang", "source"]).withColumn("p", p)

    def top_terms(self, ranks: int = 200) -> DataFrame:
        """The terms that stand out most in each source against its language: (lang, source, item, value, rank).

        Only terms that are more frequent in the source are ranked, by value, then by UTF-8 bytes.
        """
        q = frequency(F.col("lang_n"), F.col("lang_size"), F.col("terms"))
        cells = (self.terms.groupBy("lang", "source", "n", "lang_n", "size", "terms", "lang_size", "p").agg(F.count("*").alias("held"))
                 .withColumn("q", q).where("p > q").withColumn("value", _value(F.col("p"), F.col("q"))))
        by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc())
        better = (cells.groupBy("lang", "source", "value").agg(F.sum("held").alias("held"))
                  .withColumn("better", F.coalesce(F.sum("held").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .where(F.col("better") < ranks).drop("held"))
        wanted = counted_side(cells.join(better, ["lang", "source", "value"]).select("lang", "source", "n", "lang_n", "value", "better"))
        in_order = Window.partitionBy("lang", "source", "value", "better").orderBy("term")
        return (self.terms.select("lang", "source", "term", "n", "lang_n").join(wanted, ["lang", "source", "n", "lang_n"])
                .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= ranks)
                .withColumn("rank", (F.col("better") + F.col("place")).cast("int")).where(F.col("rank") <= ranks)
                .select("lang", "source", F.col("term").cast("string").alias("item"), "value", "rank"))

    def source_distances(self) -> DataFrame:
        """How far each source is from each other one of its language: (lang, source, item, value, rank).

        The value adds up all kept terms of the language. Terms that both sources have are joined;
        all others are valued by cell.
        """
        absent = frequency(F.lit(0).cast("bigint"), F.col("size"), F.col("terms")).alias("absent")
        groups = self.groups.select("lang", "source", "terms", F.when(F.col("terms") > 0, absent).alias("absent"))
        keys = ["lang", "source_a", "source_b"]

        def side(rows: DataFrame, x: str, *shared: str) -> DataFrame:
            return rows.select(*shared, *(F.col(c).alias(f"{c}_{x}") for c in rows.columns if c not in shared))

        pairs = side(groups, "a", "lang", "terms").join(side(groups.drop("terms"), "b", "lang"), "lang").where("source_a != source_b")
        pairs = counted_side(pairs)
        p_a, p_b, absent_a, absent_b = (F.col(c) for c in ("p_a", "p_b", "absent_a", "absent_b"))
        neither = _value(absent_a, absent_b)
        # What a term adds beyond the value that it would have if it were in neither source. All sums
        # stay below 4 * 10^18: the frequencies of a source add up to little more than 10^9.
        named = self.terms.select("lang", "term", "source", "p", absent)
        both = (side(named, "a", "lang", "term").join(side(named, "b", "lang", "term"), ["lang", "term"]).where("source_a != source_b")
                .select(*keys, (_value(p_a, p_b) - _value(p_a, absent_b) - _value(absent_a, p_b) + neither).alias("part")))
        cells = self.terms.groupBy("lang", "source", "p").agg(F.count("*").alias("held"))
        own = (side(cells, "a", "lang").join(pairs, ["lang", "source_a"])
               .select(*keys, (F.col("held_a") * (_value(p_a, absent_b) - neither)).alias("part")))
        others = (side(cells, "b", "lang").join(pairs, ["lang", "source_b"])
                  .select(*keys, (F.col("held_b") * (_value(absent_a, p_b) - neither)).alias("part")))
        base = pairs.select(*keys, F.coalesce(F.col("terms") * neither, F.lit(0)).alias("part"))
        rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
        return (both.union(own).union(others).union(base).groupBy(*keys).agg(F.sum("part").alias("value"))
                .select("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item"), "value").withColumn("rank", rank))


def audit_sources(docs: DataFrame, ranks: int = 200, **settings) -> DataFrame:
    """Both reports in one table, told apart by part: 'pair' (other sources) and 'term'."""
    audit = SourceAudit(docs, **settings)
    parts = (("pair", audit.source_distances()), ("term", audit.top_terms(ranks)))
    pairs, terms = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts)
    return pairs.union(terms)
