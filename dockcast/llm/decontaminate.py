"""Find passages of benchmark items in documents.

Windows of a document as long as an item get SimHash fingerprints of their words. Fingerprints are
cut into one block more than the bits that may differ, so two within that distance agree in a
block, and windows meet items over equal blocks. The exact similarity of weighted shingles then
decides. Only windows that line up with an item on a common shingle are made: others share
nothing with any item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.sides import counted_side


#: Bits in which the fingerprints of an item and a window may differ. A similarity of 0.75 leaves up
#: to a sixth of the words different, which changes 11 bits on average and hardly ever more than 24.
RADIUS = 24
BLOCK_BITS = 64 // (RADIUS + 1)


def word_codes(text: Column) -> Column:
    """Hashes of the lower-case words of a text; words are separated by space and tab to carriage return."""
    trimmed = F.btrim(F.lower(text), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(trimmed) > 0, F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)))


def shingles(codes: Column, width: int = 5) -> Column:
    """A hash of every ``width`` neighbouring words; fewer words make one shingle."""
    places = F.sequence(F.lit(0), F.greatest(F.size(codes) - width, F.lit(0)))
    return F.transform(places, lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(width))))


def simhash(codes: Column) -> Column:
    """64 bits, each the majority of that bit in all word hashes."""
    ones = lambda b: F.aggregate(codes, F.lit(0), lambda n, c: n + F.getbit(c, b))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda out, b: out.bitwiseOR(
        F.when(2 * ones(b) > F.size(codes), F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint"))))


def blocks(fingerprint: Column) -> Column:
    """The blocks of a fingerprint, each with its number."""
    return F.transform(F.sequence(F.lit(0), F.lit(RADIUS)), lambda i: F.struct(
        i.alias("block"), F.call_function("shiftright", fingerprint, i * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("bits")))


def best_similarity(hits: Column, size: Column, places: Column) -> Column:
    """The largest weighted Jaccard similarity of an item and a window of a document.

    ``hits`` are the document's shingles that the item has, as (place, shingle, times) in order of
    place, ``times`` being how often the item has it; ``size`` and ``places`` count all shingles of
    the item and the document. Moving a window on to its next hit loses nothing, so the best
    window starts at a hit.
    """
    def similarity(hit, i):
        inside = F.sort_array(F.transform(
            F.filter(F.slice(hits, i + 1, size), lambda h: h["place"] < hit["place"] + size),
            lambda h: F.struct(h["shingle"].alias("shingle"), h["times"].alias("times"))))
        # Equal shingles are neighbours now; those beyond the item's own number don't count.
        common = F.size(F.flatten(F.transform(F.array(inside), lambda w: F.filter(
            w, lambda h, k: (k < h["times"]) | (F.get(w, k - h["times"]) != h)))))
        either = F.least(size, places - hit["place"]) + size
        return F.get(F.transform(F.array(common), lambda c: c / (either - c)), 0)
    return F.array_max(F.transform(hits, similarity))


def _coded(rows: DataFrame, key: str, content: str, name: str) -> DataFrame:
    """Id, a hash of the text and the word codes of all rows with an id and a word."""
    whole = F.col(content).cast("string")
    return (rows.where(F.col(key).isNotNull()).select(F.col(key).alias(name), F.xxhash64(whole).alias(f"{name}_text"), word_codes(whole).alias("codes"))
            .where("codes is not null"))


def _item_shingles(items: DataFrame, width: int) -> DataFrame:
    """The shingles of each item with their place and width; an item of fewer words has one shingle of all of them."""
    return items.select("item", "item_text", F.size("codes").alias("length"), F.greatest(F.size("codes") - width + 1, F.lit(1)).alias("size"),
                        F.least(F.size("codes"), F.lit(width)).alias("width"), F.posexplode(shingles(F.col("codes"), width)).alias("offset", "shingle"))


def _met(docs: DataFrame, seeds: DataFrame, widths: list[int]) -> DataFrame:
    """Places of the documents' shingles, of every width that an item has, that ``seeds`` hold."""
    # Shorter shingles end in nulls, which the hash leaves out, like those of short items.
    places = None
    for width in widths:
        rows = docs.select("doc", "doc_text", F.lit(width).alias("width"), F.greatest(F.size("codes") - width + 1, F.lit(1)).alias("places"),
                           F.posexplode(shingles(F.col("codes"), width)).alias("place", "shingle"))
        places = rows if places is None else places.unionAll(rows)
    return places.join(seeds, ["width", "shingle"])


def _similar_passages(docs: DataFrame, items: DataFrame, width: int, percent: int, pairs: DataFrame | None = None) -> DataFrame:
    """Documents and items with the exact similarity of the best window, of all ``pairs`` (doc, item) or of any."""
    known = _item_shingles(items, width)
    widths = sorted(r[0] for r in known.select("width").distinct().collect())  # at most ``width`` numbers
    seeds = counted_side(known.drop("offset", "length").groupBy("item", "item_text", "size", "width", "shingle").agg(F.count("*").cast("int").alias("times")))
    if not widths:
        widths = [width]
    if pairs is not None:
        docs = docs.join(counted_side(pairs.select("doc").distinct()), "doc", "left_semi")
    hits = _met(docs, seeds, widths)
    if pairs is not None:
        hits = hits.join(counted_side(pairs), ["doc", "item"], "left_semi")
    hits = (hits.groupBy("doc", "doc_text", "places", "item", "item_text", "size")
            .agg(F.sort_array(F.collect_set(F.struct("place", "shingle", "times"))).alias("hits")))
    return (hits.where(100 * F.size("hits") >= percent * F.col("size"))
            .withColumn("similarity", best_similarity(F.col("hits"), F.col("size"), F.col("places")))
            .where(F.col("similarity") >= percent / 100)
            .groupBy("doc", "item").agg(F.max("similarity").alias("similarity")))


def _near_fingerprints(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Pairs (doc, item) of which a window of the document has nearly the item's fingerprint."""
    known = _item_shingles(items, width)
    widths = sorted(r[0] for r in known.select("width").distinct().collect()) or [width]
    seeds = counted_side(known.select("width", "shingle", "offset", "length").distinct())
    windows = (_met(docs, seeds, widths).select("doc", "doc_text", F.struct(
        F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start"), "length").alias("window"))
        .groupBy("doc", "doc_text").agg(F.collect_set("window").alias("windows")))
    prints = (docs.join(counted_side(windows), ["doc", "doc_text"])
              .select("doc", F.explode(F.transform("windows", lambda w: F.struct(
                  w["length"].alias("length"), F.slice("codes", w["start"] + 1, w["length"]).alias("codes")))).alias("w"))
              .select("doc", "w.length", simhash(F.col("w.codes")).alias("print")).distinct()
              .withColumn("b", F.explode(blocks(F.col("print")))).select("doc", "length", "print", "b.*"))
    wanted = (items.select("item", F.size("codes").alias("length"), simhash(F.col("codes")).alias("item_print"))
              .withColumn("b", F.explode(blocks(F.col("item_print")))).select("item", "length", "item_print", "b.*"))
    return (prints.join(counted_side(wanted), ["length", "block", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("doc", "item").distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", width: int = 5, percent: int = 75, fingerprints: bool = True) -> DataFrame:
    """The documents that hold a passage similar to a benchmark item: (id, item, similarity).

    A window of as many words as the item, or of fewer at the document's end, counts if the
    weighted Jaccard similarity of its shingles of ``width`` words and the item's is at least
    ``percent`` / 100. Each document and item is returned once, with the best window's
    similarity. An item of fewer than ``width`` words is one shingle, found wherever all its words
    stand. Rows without text, id or words match nothing; repeated rows count once; texts are read
    whole. Without ``fingerprints`` every document that shares shingles with an item is compared
    exactly, which misses nothing and costs more where benchmarks share phrases with many documents.
    """
    texts, items = _coded(docs, id, text, "doc"), _coded(benchmark, item, item_text, "item")
    near = _near_fingerprints(texts, items, width) if fingerprints else None
    return _similar_passages(texts, items, width, percent, near).select(F.col("doc").alias(id), F.col("item").alias(item), "similarity")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, *, id: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    leaks = find_leaks(docs, benchmark, id=id, **settings).select(F.col(id).alias("__leaked")).distinct()
    return docs.join(counted_side(leaks), F.col(id) == F.col("__leaked"), "left_anti")
