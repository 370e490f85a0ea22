"""Near-duplicate documents by the Jaccard similarity of their word n-gram sets.

The join follows the adaptive multi-match prefix filter. Shingles have one global order,
rarest first. If two sets are similar enough, their prefixes, made longer by l - 1 shingles,
share at least l of them; every document picks the l that its shingles' frequencies make
cheapest. Shingles that occur in one document only come first in the order and never match,
so most documents send no prefix at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.components import connected_components
from dockcast.llm.repeats import repeated_keys
from dockcast.llm.sides import counted_side
from dockcast.llm.textarrays import LOWER, mix, rolling, run_hashes, span_hashes, whole_windows, words
from dockcast.session import materialize

MAX_LEVEL = 8
#: Words of 64 bits in the bitmap of a set.
BITMAP_WORDS = 8
#: 48 bits of a shingle's hash tell the shingles of two documents apart.
KEY_BITS = np.uint64(0xFFFFFFFFFFFF0000)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int):
    """The distinct shingles of each document, sorted, with 16 bytes that identify the set."""
    data = LOWER[data]
    starts, ends, bounds = words(data, offsets)
    codes = span_hashes(data, starts, ends)
    grams = rolling(codes, width)
    inside, counts = whole_windows(bounds, width, len(grams))
    short = (counts == 0) & (np.diff(bounds) > 0)
    cuts = np.append(0, np.cumsum(counts + short))
    keys = np.empty(cuts[-1], np.uint64)
    whole = np.zeros(cuts[-1], bool)
    whole[cuts[:-1][short]] = True
    keys[whole] = run_hashes(codes, bounds[:-1][short], bounds[1:][short])
    keys[~whole] = grams[inside]
    keys &= KEY_BITS
    for a, b in zip(cuts[:-1], cuts[1:]):
        keys[a:b].sort()
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    new[cuts[:-1][cuts[:-1] < len(keys)]] = True
    cuts = np.append(0, np.cumsum(new))[cuts]
    keys = keys[new]
    digest = np.empty((len(offsets) - 1, 2), np.uint64)
    for i, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
        sums = np.append(np.uint64(0), np.cumsum(mix(keys + np.uint64(salt))))
        digest[:, i] = sums[cuts[1:]] - sums[cuts[:-1]]
    return keys, np.diff(cuts), digest.tobytes()


def choose_level(frequencies: np.ndarray, n_unique: int, n: int, overlap: int) -> int:
    """The number of matches to ask for, given the frequencies of the repeated shingles in order.

    Reading a shingle's list costs its length, comparing a candidate the size of the set;
    about one in l of the entries read becomes a candidate.
    """
    read = np.append(0, np.cumsum(frequencies))
    levels = np.arange(1, min(MAX_LEVEL, overlap) + 1)
    entries = read[np.clip(n - overlap + levels - n_unique, 0, len(frequencies))]
    return int(levels[np.argmin(entries * (1 + n / levels))])


def parity_bitmap(keys: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle flips one bit: sets differ in as many shingles as bits, at least."""
    bits = mix(keys.view(np.uint64)) % np.uint64(64 * BITMAP_WORDS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=64 * BITMAP_WORDS) & 1).view(np.int64)


_SETS = "node bigint, n int, n_unique int, taken int, matches int, common int, weight double, bitmap array<bigint>, tokens array<bigint>"


def _prefixes(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The repeated shingles of each set, rarest first, and how many of them its prefix holds."""
    for batch in batches:
        rows = []
        for node, n, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("node", "n", "keys", "counts"))):
            keys, counts = np.frombuffer(keys, np.int64), np.frombuffer(counts, np.uint32)
            order = np.lexsort((keys, counts))
            spare, n_unique = n - -(-percent * n // 100), n - len(keys)
            matches = choose_level(counts[order].astype(np.int64), n_unique, n, n - spare)
            rows.append((node, n, n_unique, max(0, spare + matches - n_unique), matches,
                         len(keys), counts.sum(dtype=np.float64) / n, parity_bitmap(keys), keys[order]))
        types = (pa.int64(), *[pa.int32()] * 5, pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["node", "n", "n_unique", "taken", "matches", "common", "weight", "bitmap", "tokens"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of sets whose exact similarity is high enough."""
    def side(c: str) -> DataFrame:
        return sets.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("tokens").alias(f"tokens_{c}"))

    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (joined.withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common")))
            .select("a", "b"))


def _star_pairs(entries: DataFrame, order: str) -> DataFrame:
    """Each set with the leader that it shares most prefix shingles with.

    By weight, a shingle's leader is the set with the most common shingles: among edited
    copies that is the text they were made from.
    """
    heads = entries.groupBy("token").agg(F.max_by("node", F.struct(order, "node")).alias("b"))
    return (entries.select(F.col("node").alias("a"), "token").join(heads, "token").where("a != b")
            .groupBy("a", "b").count().groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))


def _open_entries(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Prefix entries with their set's component, for shingles that several components share."""
    named = entries.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = named.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    return named.join(mixed.select("token"), "token")


def _cross_pairs(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sets of different components that share as many prefix shingles as both ask for.

    ``a`` is the smaller set of a pair. It must share more of itself than the larger one, so
    its prefix is shorter. ``place`` is a shingle's place in its set, rarest first.
    """
    entries = entries.join(sets.select("node", "bitmap"), "node")

    def side(c: str) -> DataFrame:
        return entries.select("token", *(F.col(x).alias(f"{x}_{c}") for x in (
            "node", "n", "place", "matches", "common", "component", "bitmap")))

    n_a, n_b, matches = F.col("n_a"), F.col("n_b"), F.least("matches_a", "matches_b")
    differ = sum(F.bit_count(F.get("bitmap_a", F.lit(i)).bitwiseXOR(F.get("bitmap_b", F.lit(i)))) for i in range(BITMAP_WORDS))
    # Only shingles that occur elsewhere can be shared, and those that the bitmaps tell apart are not.
    most = F.least("common_a", "common_b", F.floor((F.col("common_a") + F.col("common_b") - differ) / 2))
    fits = ((F.col("component_a") != F.col("component_b")) & (F.struct("n_a", "node_a") < F.struct("n_b", "node_b"))
            & (100 * n_a >= percent * n_b) & (100 * most >= percent * (n_a + n_b - most))
            & (F.col("place_a") <= n_a - F.ceil(2 * percent * n_a / (100 + percent)) + matches)
            & (F.col("place_b") <= n_b - F.ceil(percent * n_b / 100) + matches))
    return (side("a").join(side("b"), "token").where(fits)
            .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
            .agg(F.count("*").alias("shared"), F.first(matches).alias("matches"))
            .where("shared >= matches").select("a", "b"))


def near_duplicate_groups(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                          width: int = 5, percent: int = 75) -> DataFrame:
    """Group the documents that near-duplicate links connect.

    A document's set holds its distinct shingles of ``width`` words, A-Z in lower case; fewer
    words make one shingle. Two documents link when their sets' Jaccard similarity is at least
    ``percent`` / 100. Returns the id (bigint), n_shingles and component, the smallest id that
    the document reaches over links, one row for each row of ``docs``.

    Equal sets count as one. Sets first link to a leader that they share shingles with, and
    only sets that are still in different components are then compared with each other, so a
    large group of near copies never compares all its pairs. Texts without words are empty
    sets and link with nothing; rows that repeat an id are separate documents; a row without
    an id returns nulls. Other columns are ignored.
    """
    named = docs.where(F.col(id).isNotNull())
    found = repeated_keys(named, id, text, partial(shingle_sets, width=width), with_keys=True, every=True)
    enough = (F.col("n_keys") > 0) & (F.octet_length("keys") * 100 >= F.col("n_keys") * 8 * percent)
    found = materialize(found.select(
        F.col("key").alias("id"), F.col("n_keys").alias("n"), F.when(enough, F.xxhash64("digest", "n_keys")).alias("node"),
        F.when(enough, F.col("keys")).alias("keys"), F.when(enough, F.col("counts")).alias("counts")))
    sets = found.where("node is not null").groupBy("node").agg(*(F.first(c).alias(c) for c in ("n", "keys", "counts")))
    sets = materialize(sets.mapInArrow(partial(_prefixes, percent=percent), _SETS))
    entries = materialize(sets.select("node", "n", "n_unique", "matches", "common", "weight", F.posexplode(F.slice("tokens", F.lit(1), F.col("taken"))))
                          .select("node", "n", "matches", "common", "weight",
                                  (F.col("n_unique") + F.col("pos") + 1).alias("place"), F.col("col").alias("token")))
    links = materialize(_similar(_star_pairs(entries, "weight"), sets, percent))
    labels = connected_components(links)
    still_open = materialize(_open_entries(entries, labels))
    links = materialize(links.union(_similar(_star_pairs(still_open, "node"), sets, percent)))
    labels = connected_components(links)
    still_open = materialize(_open_entries(still_open.drop("component"), labels))
    links = materialize(links.union(_similar(_cross_pairs(still_open, sets, percent), sets, percent)))
    labels = connected_components(links)
    members = found.select("id", "n", "node").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = members.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    grouped = members.join(smallest, "component", "left").select(
        F.col("id").alias(id), F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("smallest", "id").alias("component"))
    nameless = docs.where(F.col(id).isNull()).select(
        *(F.lit(None).cast("bigint").alias(c) for c in grouped.columns))
    return grouped.unionByName(nameless)


def drop_near_duplicates(docs: DataFrame, *, id: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows without an id stay; rows that repeat an id stay or go together.
    """
    groups = near_duplicate_groups(docs, id=id, **settings)
    extra = groups.where(F.col("component") != F.col(id)).select(F.col(id).alias("__extra")).distinct()
    return docs.join(counted_side(extra), F.col(id) == F.col("__extra"), "left_anti")
