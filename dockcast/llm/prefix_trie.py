"""The trie of a corpus of conversations: what turns they begin with in common.

Conversations are dealt to shards by their first turns, and each shard packs its part of the trie
as a double array: a child of node s by turn t stands at BASE[s] + t, where CHECK names s. A first
turn that too many conversations share is dealt by longer prefixes. The few nodes above such a
prefix are in several shards; their aggregates are merged over the cluster.

Texts stay where they are. A turn travels as two hashes of its role and text and its number of
words, equal conversations as one with their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.mixing import n_words
from dockcast.llm.sides import counted_side
from dockcast.llm.textarrays import mix, run_hashes
from dockcast.session import materialize

#: Turns of different conversations that one prefix may bring to a shard, and that a shard holds about.
SHARD_TURNS = 1_000_000

class DoubleArray:
    """A trie over dense turn ids. Node 0 is the root; a node is its place in the array."""

    #: Places looked at for brothers before they go behind all others.
    WINDOW = 256

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0], self.end, self.open_from = 0, 1, 1

    def _reserve(self, end: int) -> None:
        """Make room for places below ``end``."""
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))
        self.end = max(self.end, end)

    def _free(self, span: int) -> np.ndarray:
        """The free places among the next ``span`` ones."""
        free = self.open_from + np.flatnonzero(self.check[self.open_from:min(self.end, self.open_from + span)] < 0)
        self.open_from = int(free[0]) if len(free) else min(self.end, self.open_from + span)
        return free

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give each parent, none of which has children yet, its children; the pairs are distinct and in order."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1])[:len(parents)])
        sizes = np.diff(np.append(starts, len(parents)))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):  # brothers need one base at which all their places are free
            codes, parent = turns[start:start + size], parents[start]
            for place in (*self._free(self.WINDOW), self.end):
                at = place - codes[0] + codes
                self._reserve(int(at[-1]) + 1)
                if (self.check[at] < 0).all():
                    break
            self.base[parent], self.check[at] = at[0] - codes[0], parent
        single = starts[sizes == 1]  # an only child fits anywhere
        places = self._free(2 * len(single))[:len(single)]
        behind = self.end + np.arange(len(single) - len(places))
        self._reserve(self.end + len(behind))
        places = np.append(places, behind)
        self.base[parents[single]], self.check[places] = places - turns[single], parents[single]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by a turn, or -1."""
        at = self.base[nodes] + turns
        inside = (at > 0) & (at < self.end)
        return np.where(inside & (self.check[np.where(inside, at, 0)] == nodes), at, -1)


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _shard_nodes(table: pa.Table) -> pa.Table:
    """All nodes of a shard. Those above the prefix that the shard was dealt by are marked as shared."""
    key1, key2, words = _flat(table["key1"]).view(np.uint64), _flat(table["key2"]).view(np.uint64), _flat(table["words"])
    n_convs, first, cut, lengths, seq1, seq2 = (table[c].to_numpy() for c in ("n_convs", "conv_id", "cut", "length", "seq1", "seq2"))
    starts = np.append(0, np.cumsum(lengths))[:-1]
    codes = np.unique(key1 ^ mix(key2), return_inverse=True)[1].ravel()
    trie, at, alive = DoubleArray(), np.zeros(len(lengths), np.int64), np.arange(len(lengths))
    # Of each depth: its nodes, their parents, and a conversation that passes through each of them.
    levels, visits = [(np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64))], [(at.copy(), alive)]
    for depth in range(1, int(lengths.max()) + 1):
        alive = alive[lengths[alive] >= depth]
        turn = codes[starts[alive] + depth - 1]
        order = np.lexsort((turn, at[alive]))
        above, by = at[alive][order], turn[order]
        new = np.append(True, (above[1:] != above[:-1]) | (by[1:] != by[:-1]))
        trie.add(above[new], by[new])
        at[alive] = trie.step(at[alive], turn)
        levels.append((trie.step(above[new], by[new]), above[new], alive[order][new]))
        visits.append((at[alive], alive))
    size = trie.end
    members, children, leaves, saved, own = np.zeros((5, size), np.int64)
    least, ending = np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
    ending[at] = np.arange(len(at))
    for nodes, rows in visits:
        np.add.at(members, nodes, n_convs[rows])
        np.minimum.at(least, nodes, first[rows])
    for depth in range(len(levels) - 1, -1, -1):
        node, parent, sample = levels[depth]
        own[node] = words[starts[sample] + depth - 1] if depth else 0
        leaves[node] += children[node] == 0
        saved[node] += (members[node] - 1) * own[node]
        if depth:
            for total, part in ((children, np.ones_like(node)), (leaves, leaves[node]), (saved, saved[node])):
                np.add.at(total, parent, part)
    node, parent, sample = (np.concatenate(x) for x in zip(*levels))
    depth = np.repeat(np.arange(len(levels)), [len(n) for n, _, _ in levels])

    def prefix(length: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """Two hashes of the first turns of a conversation; 0 for none."""
        return [np.where(length > 0, run_hashes(k, starts[rows], starts[rows] + length), np.uint64(0)).view(np.int64) for k in (key1, key2)]

    # Nodes that the cluster merges, and the ones right below them, name all nodes above themselves.
    counts = np.where(depth <= cut[sample], depth, 0)
    rows = np.repeat(sample, counts)
    above = prefix(np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts), rows)
    above = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32),
                                     pa.StructArray.from_arrays([pa.array(x) for x in above], ["key1", "key2"]))
    ends = [pa.array(s[ending[node]], mask=ending[node] < 0) for s in (seq1, seq2)]
    return pa.table([*prefix(depth, sample), *prefix(np.maximum(depth - 1, 0), sample), depth, least[node], least[parent], members[node], own[node],
                     depth < cut[sample], children[node], leaves[node], saved[node], *ends, above], names=_COLUMNS)


_COLUMNS = ["key1", "key2", "parent1", "parent2", "depth", "conv_id", "parent_conv_id", "n_convs", "words", "shared", "n_children", "n_leaves",
            "saved_tokens", "seq1", "seq2", "above"]
_NODES = ", ".join(f"{c} {'boolean' if c == 'shared' else 'array<struct<key1: bigint, key2: bigint>>' if c == 'above' else 'bigint'}" for c in _COLUMNS)


def _dealt(sequences: DataFrame, shard_turns: int) -> DataFrame:
    """Each sequence with its shard and ``cut``, the length of the prefix that its shard was chosen by.

    A prefix is long enough when its conversations fit a shard; longer ones are tried only for the
    others. A conversation that ends before that is dealt by all its turns, and shares all its nodes.
    """
    rest, done, depth = sequences, None, 1
    while True:
        prefix = F.xxhash64(F.slice("key1", 1, depth), F.slice("key2", 1, depth))
        tried = rest.withColumn("prefix", prefix)
        crowded = materialize(tried.groupBy("prefix").agg(F.sum(F.col("length") + 1).alias("load")).where(F.col("load") > shard_turns).select("prefix"))
        over = F.col("length") < depth
        fits = tried.join(crowded, "prefix", "left_anti").withColumn("cut", F.when(over, F.col("length") + 1).otherwise(F.lit(depth)))
        crowd = tried.join(crowded, "prefix", "left_semi")
        done = fits if done is None else done.unionByName(fits)
        done = done.unionByName(crowd.where(over).withColumn("cut", F.col("length") + 1))
        if crowded.isEmpty():
            return done
        rest, depth = materialize(crowd.where(~over).drop("prefix")), 2 * depth


def build_trie(chats: DataFrame, *, id: str = "conv_id", turns: str = "turns", shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each of them.

    ``chats`` has one row for each conversation: a whole-number id and its turns, an array of (role,
    text). A node is a distinct sequence of first turns. Returned are, for each node: conv_id (its
    smallest member), depth, parent_conv_id (null at the root), n_convs, n_children, n_leaves (of its
    subtree), saved_tokens (words of last turns that needn't be read again, over its subtree) and
    the sequence (seq1, seq2) that ends there, or nulls. The second table has conv_id, seq1, seq2.

    Null arrays are conversations without turns: members of the root only. Null roles and texts are
    empty. Texts are read whole. Rows without an id are left out, repeated ones count once each.
    Without any conversation there are no nodes. Other columns are ignored.
    """
    clean = F.transform(F.coalesce(F.col(turns), F.array()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    coded = (chats.where(F.col(id).isNotNull()).select(F.col(id).cast("bigint").alias("conv_id"), clean.alias("turns"))
             .select("conv_id", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("key1"),
                     F.transform("turns", lambda t: F.xxhash64(F.lit(1), t["text"], t["role"])).alias("key2"),
                     F.transform("turns", lambda t: n_words(t["text"])).alias("words"))
             .select("*", F.xxhash64("key1").alias("seq1"), F.xxhash64("key2", F.lit(1)).alias("seq2")))
    coded = materialize(coded)
    members = coded.select("conv_id", "seq1", "seq2")
    sequences = coded.groupBy("seq1", "seq2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                                  *(F.first(c).alias(c) for c in ("key1", "key2", "words")))
    sequences = materialize(sequences.withColumn("length", F.size("key1").cast("bigint")))
    shards = max(64, -(-(sequences.agg(F.sum("length")).first()[0] or 0) // shard_turns))
    dealt = _dealt(sequences, shard_turns).withColumn("shard", F.pmod("prefix", F.lit(shards))).drop("prefix")
    nodes = materialize(dealt.groupBy("shard").applyInArrow(_shard_nodes, _NODES))

    key, whole = ["key1", "key2"], nodes.where("not shared")
    shared = materialize(nodes.where("shared").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("seq1").alias("seq1"), F.max("seq2").alias("seq2"),
        *(F.first(c).alias(c) for c in ("parent1", "parent2", "depth", "words", "above"))))
    tops = whole.where(F.size("above") > 0)
    up = [F.col("parent1").alias("key1"), F.col("parent2").alias("key2")]
    children = tops.select(*up).unionAll(shared.where("depth > 0").select(*up)).groupBy(*key).agg(F.count("*").alias("n_children"))
    shared = materialize(shared.join(children, key, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                         .withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint"))
                         .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")))
    own = F.array_append("above", F.struct(*key))
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    totals = (tops.select("above", "n_leaves", "saved_tokens").unionAll(shared.select(own.alias("above"), "n_leaves", "saved_tokens"))
              .select(F.explode("above").alias("k"), "n_leaves", "saved_tokens").groupBy("k.key1", "k.key2").agg(*sums))
    merged = shared.drop("n_leaves", "saved_tokens").join(totals, key).withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    wanted = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "seq1", "seq2"]
    named = shared.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("merged_parent"))
    below = merged.select("parent1", "parent2", *wanted).unionByName(tops.select("parent1", "parent2", *wanted))
    below = below.join(counted_side(named), ["parent1", "parent2"], "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.col("merged_parent")))
    return below.select(*wanted).unionByName(whole.where(F.size("above") == 0).select(*wanted)), members


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each sequence; the rows come in order, so only one digest is open."""
    last, digest = None, None
    for batch in batches:
        done = []
        for conv_id, *seq in zip(*(c.to_pylist() for c in batch.columns)):
            if seq != last:
                if last is not None:
                    done.append((*last, digest.hexdigest()))
                last, digest = seq, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(b",%d" % conv_id)
        yield _digests(done)
    if last is not None:
        yield _digests([(*last, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("seq1", "seq2", "ends_sha256"), r)) for r in rows], schema=pa.schema(
        [("seq1", pa.int64()), ("seq2", pa.int64()), ("ends_sha256", pa.string())]))


def trie_digests(chats: DataFrame, **settings) -> DataFrame:
    """The nodes of the trie, each with a digest of the ids of the conversations that end there.

    The ids of one sequence are hashed in one pass in order of number, never held together.
    """
    nodes, members = build_trie(chats, **settings)
    ends = (members.repartition("seq1", "seq2").sortWithinPartitions("seq1", "seq2", "conv_id").select("conv_id", "seq1", "seq2")
            .mapInArrow(_digest, "seq1 bigint, seq2 bigint, ends_sha256 string"))
    return nodes.join(ends, ["seq1", "seq2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
