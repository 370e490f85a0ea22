"""Near-duplicate documents by b-bit MinHash signatures.

Every set of shingles gets the minima of many hash functions. Whole minima, a few at a time,
make the bands over which similar sets meet. Of each minimum only the low bits are kept beside
them, packed into a few numbers: counting equal fields of two signatures, less those that are
equal by chance, estimates the similarity without touching the sets. What the estimate doesn't
rule out is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.components import connected_components
from dockcast.llm.ngram_join import shingle_sets
from dockcast.llm.sides import counted_side
from dockcast.llm.textarrays import binary_column, mix, text_blocks
from dockcast.session import materialize

#: A link of similarity 0.8 misses all bands once in 20 million times.
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
#: Bits kept of each minimum, and signature numbers of 64 bits that hold them.
BITS = 4
WORDS = HASHES * BITS // 64
#: Numbers of 64 bits in which every shingle of a set flips one bit.
FLIPS = 8
#: Standard deviations by which an estimate may fall short of the similarity asked for.
MARGIN = 5
#: Sets of a band that are compared with as many others in one go.
BLOCK = 2_000

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_SHIFTS = mix(_FACTORS)

_SIGNED = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64())),
                     ("signature", pa.list_(pa.int64())), ("flips", pa.list_(pa.int64()))])
_SETS = pa.schema([("n", pa.int64()), ("set_id", pa.binary()), ("keys", pa.list_(pa.int64()))])


def minima(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least value of every hash function over each set, sets being neighbours in ``keys``."""
    keys, out = mix(keys), np.empty((HASHES, len(starts)), np.uint64)
    for i in range(HASHES):
        out[i] = np.minimum.reduceat(keys * _FACTORS[i] + _SHIFTS[i], starts)
    return out


def pack_bits(least: np.ndarray) -> np.ndarray:
    """The kept bits of all minima, one row of numbers for each set. Low ones are used; the very lowest are alike."""
    fields = (least >> np.uint64(20) & np.uint64((1 << BITS) - 1)).reshape(WORDS, -1, least.shape[1])
    places = np.arange(0, 64, BITS, dtype=np.uint64)[None, :, None]
    return np.bitwise_or.reduce(fields << places, axis=1).T


def flipped_bits(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A row of numbers for each set; two sets differ in at least as many shingles as these do in bits."""
    width = 64 * FLIPS
    at = np.repeat(np.arange(len(n)) * width, n) + (mix(keys) % np.uint64(width)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=len(n) * width) & 1).view(np.int64).reshape(-1, FLIPS)


def _lists(values: np.ndarray, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, width, dtype=np.int32), values.ravel().view(np.int64))


def _set_ids(digests: bytes) -> pa.Array:
    return binary_column(np.frombuffer(digests, np.uint8), np.arange(0, len(digests) + 1, 16))


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Bands and packed signature of every text with a word; others get nulls there."""
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch.column(1)):
            keys, n, digests = shingle_sets(data, offsets, width)
            full = np.flatnonzero(n)
            cuts = np.append(0, np.cumsum(n))
            least = minima(keys, cuts[full]) if len(full) else np.zeros((HASHES, 0), np.uint64)
            bands = mix(np.bitwise_xor.reduce(mix(least.reshape(BANDS, BAND_ROWS, -1) + _FACTORS[:BAND_ROWS, None]), axis=1)
                        + np.arange(BANDS, dtype=np.uint64)[:, None]).T
            place = np.full(len(n), -1)
            place[full] = np.arange(len(full))
            at = pa.array(place, mask=place < 0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[row:end], pa.array(n.astype(np.int64)), _set_ids(digests),
                _lists(np.ascontiguousarray(bands), BANDS).take(at), _lists(np.ascontiguousarray(pack_bits(least)), WORDS).take(at),
                _lists(flipped_bits(keys, n), FLIPS)], schema=_SIGNED)


def _list_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The shingles of every text."""
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column(1)):
            keys, n, digests = shingle_sets(data, offsets, width)
            cuts = np.append(0, np.cumsum(n)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(n.astype(np.int64)), _set_ids(digests),
                                              pa.ListArray.from_arrays(cuts, keys.view(np.int64))], schema=_SETS)


def estimate(a: Column, b: Column) -> Column:
    """Estimated similarity of two packed signatures, corrected for fields that are equal by chance."""
    def differing(i: int) -> Column:
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x1111111111111111)))

    chance = 1 / (1 << BITS)
    return (1 - sum(differing(i) for i in range(WORDS)) / HASHES - chance) / (1 - chance)


def _possible(percent: int) -> Column:
    """Whether the sets a and b can be similar enough by their sizes, signatures and flipped bits."""
    least = percent / 100 - MARGIN * (percent / 100 * (1 - percent / 100) / HASHES) ** 0.5
    differ = sum(F.bit_count(F.get("flips_a", F.lit(i)).bitwiseXOR(F.get("flips_b", F.lit(i)))) for i in range(FLIPS))
    both = F.col("n_a") + F.col("n_b")
    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (100 * (both - differ) >= percent * (both + differ))
            & (estimate(F.col("signature_a"), F.col("signature_b")) >= least))


def _side(sets: DataFrame, name: str, *columns: str) -> DataFrame:
    return sets.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))


def _confirmed(pairs: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = pairs.join(_side(sets, "a", "n", "signature", "flips"), "a").join(_side(sets, "b", "n", "signature", "flips"), "b").where(_possible(percent))
    both = both.select("a", "b").join(_side(full, "a", "keys"), "a").join(_side(full, "b", "keys"), "b")
    common = F.size(F.array_intersect("keys_a", "keys_b"))
    return both.where((100 + percent) * common >= percent * (F.size("keys_a") + F.size("keys_b"))).select("a", "b")


def _with_leaders(entries: DataFrame, order: str) -> DataFrame:
    """Each set paired with the leader that it shares most bands with; a band's leader is the greatest by ``order``."""
    leaders = entries.groupBy("band").agg(F.max_by("node", F.struct(order, "node")).alias("b"))
    return (entries.select("band", F.col("node").alias("a")).join(leaders, "band").where("a != b")
            .groupBy("a", "b").count().groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))


def _unsettled(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """The entries of bands whose sets aren't all in one component yet, with their components."""
    named = entries.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    return named.join(mixed.where("low != high").select("band", "size"), "band")


def _across(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Possible pairs between components in one band; a crowded band is compared in blocks, each in its own group."""
    entries = entries.join(sets.select("node", "n", "signature", "flips"), "node")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    own, every = F.pmod(F.hash("node"), parts), F.explode(F.sequence(F.lit(0), parts - 1))

    def side(name: str, first: Column, second: Column) -> DataFrame:
        columns = (F.col(c).alias(f"{c}_{name}") for c in ("n", "signature", "flips", "component"))
        return entries.withColumn("i", first).withColumn("j", second).select("band", "i", "j", F.col("node").alias(name), *columns)

    return (side("a", own, every).join(side("b", every, own), ["band", "i", "j"])
            .where((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b")) & _possible(percent))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", width: int = 4, percent: int = 80) -> DataFrame:
    """Group the documents that near-duplicate links connect.

    A document's set holds its distinct shingles of ``width`` words, A-Z in lower case; fewer words
    make one shingle. Two documents link when their sets' Jaccard similarity is at least
    ``percent`` / 100. Returns the id (bigint), n_shingles, component (the smallest id reached over
    links) and kept (true for that document), one row for each row of ``docs``.

    Shingles are listed only for sets that share a band with another one, in a second reading of their
    texts; all others travel as signatures. Equal sets count as one, and sets meet the leaders of their bands first. Only sets of bands that
    still hold several components are compared with each other, so large groups of copies make one
    link a copy. Texts that are null, empty or without words are empty sets and link with nothing.
    Texts are read whole, however long. Rows that repeat an id are separate documents of one group if
    their texts are alike; rows without an id are kept and return null
    for id and component. Other columns are ignored.
    """
    texts, node = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text")), F.xxhash64("set_id", "n")
    signed = texts.mapInArrow(partial(_sign, width=width),
                              "id bigint, n bigint, set_id binary, bands array<bigint>, signature array<bigint>, flips array<bigint>")
    signed = materialize(signed.withColumn("node", F.when((F.col("n") > 0) & F.col("id").isNotNull(), node)).drop("set_id"))
    sets = signed.where("node is not null")
    entries = sets.select("node", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("near")).where("low != high")
    entries = materialize(entries.join(shared.select("band", "near"), "band").distinct())
    central = entries.groupBy("node").agg(F.sum("near").alias("weight"))
    entries = materialize(entries.join(central, "node").select("band", "node", "weight"))
    sets = materialize(sets.join(central.select("node"), "node", "left_semi").select("id", "node", "n", "signature", "flips").dropDuplicates(["node"]))
    full = (texts.join(counted_side(sets.select("id").distinct()), "id", "left_semi")
            .mapInArrow(partial(_list_sets, width=width), "n bigint, set_id binary, keys array<bigint>").select(node.alias("node"), "keys"))
    full = materialize(full.join(sets.select("node"), "node", "left_semi").dropDuplicates(["node"]))
    links = materialize(_confirmed(_with_leaders(entries, "weight"), sets, full, percent))
    labels = connected_components(links)
    for step in (lambda e: _with_leaders(e, "node"), lambda e: _across(e, sets, percent)):
        entries = materialize(_unsettled(entries.select("band", "node"), labels))
        links = materialize(links.union(_confirmed(step(entries), sets, full, percent)))
        labels = connected_components(links)
    members = signed.select("id", "n", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    component = F.coalesce("smallest", "id")
    return members.join(counted_side(smallest), "component", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), component.alias("component"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
