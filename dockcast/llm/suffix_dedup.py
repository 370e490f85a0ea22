"""Remove byte strings that stand earlier in a corpus, found with suffix arrays.

A repeated string of ``length`` bytes has the same short piece with the least hash (its anchor)
wherever it stands. Anchors are counted over the corpus, and only stretches of text whose anchor
occurs again go on, grouped into shards by anchor. Each shard builds suffix arrays, reads the
common prefixes of neighbours, and looks up the strings of one array in the earlier ones by
binary search. Equal stretches travel once a task, so large groups of copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.repeats import bucket_bits, pack, repeated_keys, unpack
from dockcast.llm.textarrays import ALL_ONES, byte_codes, mix, rolling, run_hashes, text_blocks, whole_windows

#: Bytes of the pieces that anchors are chosen from.
PIECE = 32
#: Bytes of stretches that a task holds before it sends them, and that one suffix array covers.
SEND_BYTES, ARRAY_BYTES = 4 << 20, 4 << 20
TEXTS, REMOVED = 0, 1

_STRETCHES = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()), ("ranks", pa.binary()),
                        ("starts", pa.binary()), ("sizes", pa.binary()), ("tags", pa.binary()), ("text", pa.binary()), ("n_text", pa.int64())])
_RUNS = pa.schema([("key", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])


def sliding(least: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The least (or greatest) value of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        x = least(x[:-span], x[span:])
        span *= 2
    return least(x[:len(x) - (width - span)], x[width - span:]) if span < width else x


def _anchored(data: np.ndarray, offsets: np.ndarray, length: int):
    """Piece hashes, the anchor of each window, which windows lie in one document, and which pieces are anchors."""
    if len(data) < length:
        none = np.zeros(0, np.uint64)
        return none, none, none.astype(bool), none.astype(bool)
    pieces, width = rolling(byte_codes(data), PIECE), length - PIECE + 1
    anchors = sliding(np.minimum, pieces, width)
    inside, _ = whole_windows(offsets, length, len(anchors))
    edge = np.zeros(width - 1, np.uint64)
    highest = sliding(np.maximum, np.concatenate([edge, np.where(inside, anchors, 0), edge]), width)
    return pieces, anchors, inside, (highest == pieces) & (highest > 0)


def anchor_keys(data: np.ndarray, offsets: np.ndarray, length: int):
    """The anchors of each document in order."""
    pieces, _, _, chosen = _anchored(data, offsets, length)
    places = np.flatnonzero(chosen)
    return pieces[places], np.diff(np.searchsorted(places, offsets)), b""


def _slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given slices of data, one after the other."""
    steps = np.ones(int(sizes.sum()), np.int64)
    heads = np.append(0, np.cumsum(sizes)[:-1])
    steps[heads] = starts
    steps[heads[1:]] -= starts[:-1] + sizes[:-1] - 1
    return data[np.cumsum(steps)]


def _stretch_rows(held: list[tuple], bits: int, length: int) -> pa.RecordBatch:
    keys, ranks, starts, sizes, groups, hashes, again = (np.concatenate([h[i] for h in held]) for i in range(7))
    text = np.concatenate([h[7] for h in held])
    tags = (groups & np.uint64(0xFFFF)).astype(np.uint32) << np.uint32(1) | again
    at = np.append(0, np.cumsum(sizes + length - 1))[:-1]
    order = np.lexsort((starts, ranks, hashes))
    first = np.append(True, hashes[order][1:] != hashes[order][:-1])
    lead = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    later = np.empty(len(order), bool)
    later[order] = (ranks[order] != ranks[lead]) | (starts[order] != starts[lead])
    bucket = (groups >> np.uint64(64 - bits)).astype(np.int64)
    rows = []
    for kind, chosen in ((TEXTS, np.flatnonzero(~later)), (REMOVED, np.flatnonzero(later))):
        chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
        cuts = np.flatnonzero(np.append(True, np.diff(bucket[chosen]) > 0)) if len(chosen) else []
        if kind == REMOVED:
            cuts = cuts[:1]
        for a, b in zip(cuts, [*cuts[1:], len(chosen)]):
            own = chosen[a:b]
            part = _slices(text, at[own], sizes[own] + length - 1).tobytes() if kind == TEXTS else b""
            rows.append((int(bucket[own[0]]), kind, *(pack(x[own]) for x in (keys, ranks)),
                         *(pack(x[own].astype(np.int32)) for x in (starts, sizes)), pack(tags[own]),
                         pa.compress(part, "zstd", asbytes=True), len(part)))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _STRETCHES.types)], schema=_STRETCHES)


def _stretches(batches: Iterator[pa.RecordBatch], bits: int, length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that have one anchor, if that anchor occurs again in the corpus."""
    held, n = [], 0
    for batch in batches:
        keys, ranks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        places = batch.column(3).to_pylist()
        for row, end, data, offsets in text_blocks(batch.column(2)):
            pieces, anchors, inside, chosen = _anchored(data, offsets, length)
            chosen = np.flatnonzero(chosen)
            bases = np.searchsorted(chosen, offsets)
            repeated = chosen[np.concatenate([np.frombuffer(p, np.int32) + b for p, b in zip(places[row:end], bases)])]
            marked = np.full(len(pieces), ALL_ONES)
            marked[repeated] = pieces[repeated]
            found = inside & (sliding(np.minimum, marked, length - PIECE + 1) == anchors) if len(anchors) else inside
            at = np.flatnonzero(found)
            if not len(at):
                continue
            new = np.append(True, (at[1:] != at[:-1] + 1) | (anchors[at[1:]] != anchors[at[:-1]]))
            starts = at[new]
            sizes = np.diff(np.append(np.flatnonzero(new), len(at)))
            owner = np.searchsorted(offsets, starts, "right") - 1
            text = _slices(data, starts, sizes + length - 1)
            names, number = np.unique(pieces[repeated], return_inverse=True)
            listed = np.sort(number << 32 | repeated)
            mine = np.searchsorted(names, anchors[starts]) << 32
            times = np.searchsorted(listed, mine + starts + sizes + length - PIECE) - np.searchsorted(listed, mine + starts)
            held.append((keys[row:end][owner], ranks[row:end][owner], starts - offsets[owner], sizes, mix(anchors[starts]),
                         run_hashes(byte_codes(data), starts, starts + sizes + length - 1), times > 1, text))
            n += len(text)
            if n >= SEND_BYTES:
                yield _stretch_rows(held, bits, length)
                held, n = [], 0
    if held:
        yield _stretch_rows(held, bits, length)


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | padded[i:i + len(text)]
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start places of all suffixes, sorted by their first ``depth`` bytes at least.

    Suffixes are sorted by eight bytes and then refined: a group of equal ones is ordered by
    the ranks of the suffixes that begin where the compared bytes end, which doubles the
    compared length each time. Groups of one are settled and not touched again.
    """
    heads = _eights(text)
    order = np.argsort(heads)
    places = np.arange(len(text))
    rank = np.full(len(text) + depth * 2, -1)
    heads = heads[order]
    new = np.append(True, heads[1:] != heads[:-1])
    del heads  # arrays of this size decide how much memory a task takes
    rank[order] = np.maximum.accumulate(np.where(new, places, 0))
    seen, open_ = 8, places
    while seen < depth:
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone]
        if not len(open_):
            break
        own = order[open_]
        pairs = rank[own]
        pairs <<= 32
        pairs += rank[own + seen]
        by = np.argsort(pairs)
        order[open_] = own[by]
        pairs = pairs[by]
        new = np.append(True, pairs[1:] != pairs[:-1])
        del own, pairs, by
        rank[order[open_]] = np.maximum.accumulate(np.where(new, open_, 0))
        seen *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in ``order``.

    By Kasai's rule a suffix shares one byte less than the suffix one place to the left, when
    their neighbours are one place apart too; only the others are compared byte by byte.
    """
    n, heads = len(text), np.append(_eights(text), np.zeros(8, np.uint64))
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    follows = np.append(False, (before[:-1] >= 0) & (before[1:] == before[:-1] + 1) & (text[:-1] == text[before[:-1]]))
    shared = np.zeros(n, np.int64)
    todo = np.flatnonzero(~follows & (before >= 0))
    step = 0
    while len(todo):
        differ = heads[np.minimum(todo + step, n)] ^ heads[np.minimum(before[todo] + step, n)]
        same = np.full(len(todo), 8)
        for i in range(8):
            same[(differ >> np.uint64(8 * i)) > 0] = 7 - i
        shared[todo] += same
        step += 8
        todo = todo[(same == 8) & (np.maximum(todo, before[todo]) + step < n)]
    del heads
    places = np.arange(n)
    np.minimum(shared, n - np.maximum(places, before), out=shared)
    del before
    lead = np.maximum.accumulate(np.where(follows, 0, places))
    shared = shared[lead]
    shared += lead
    shared -= places
    return np.maximum(shared, 0, out=shared)[order]


def repeated_starts(text: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each valid place the first place of its ``length`` bytes in ``text``; and those first places."""
    order = suffix_array(text, length)
    new = common_prefixes(text, order) < length
    new[0] = True
    cuts = np.flatnonzero(new)
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(order, cuts), np.diff(np.append(cuts, len(order))))
    return first, np.flatnonzero(valid & (first == np.arange(len(text))))


def _shard(table: pa.Table, length: int) -> pa.Table:
    out, held = [], []
    for r in table.to_pylist():
        own = [unpack(r["keys"], np.int64), unpack(r["ranks"], np.int64), unpack(r["starts"], np.int32),
               unpack(r["sizes"], np.int32), unpack(r["tags"], np.uint32)]
        if r["kind"] == REMOVED:
            out.append((own[0], own[2], own[2] + own[3]))
        else:
            held.append((*own, np.frombuffer(pa.decompress(r["text"], r["n_text"], "zstd"), np.uint8)))
    if held:
        keys, ranks, starts, sizes, tags = (np.concatenate([h[i] for h in held]) for i in range(5))
        text, spans = np.concatenate([h[5] for h in held]), sizes.astype(np.int64) + length - 1
        at = np.append(0, np.cumsum(spans))
        hashes = run_hashes(byte_codes(text), at[:-1], at[1:])
        order = np.lexsort((starts, ranks, hashes))
        lead = order[np.maximum.accumulate(np.where(np.append(True, hashes[order][1:] != hashes[order][:-1]), np.arange(len(order)), 0))]
        copy = (ranks[order] != ranks[lead]) | (starts[order] != starts[lead])
        copies, own = order[copy], order[~copy]
        out.append((keys[copies], starts[copies], starts[copies] + sizes[copies]))
        # A stretch whose anchor stands in no other one, and in it only once, repeats nothing.
        _, group, members = np.unique(tags[own] >> 1, return_inverse=True, return_counts=True)
        own = own[(members[group] > 1) | (tags[own] & 1 > 0)]
        own = own[np.lexsort((starts[own], ranks[own]))]
        known = np.zeros(0, np.uint64)
        cuts = np.searchsorted(np.cumsum(spans[own]), np.arange(0, spans[own].sum(), ARRAY_BYTES), "left")
        for a, b in zip(cuts, [*cuts[1:], len(own)]):
            part = own[a:b]
            if not len(part):
                continue
            joined = np.full(int(spans[part].sum()) + len(part), 0xFF, np.uint8)  # a byte that UTF-8 never has ends each stretch
            heads = np.append(0, np.cumsum(spans[part] + 1))[:-1]
            body = np.ones(len(joined), bool)
            body[heads + spans[part]] = False
            joined[body] = _slices(text, at[part], spans[part])
            owner = np.repeat(np.arange(len(part)), spans[part] + 1)
            inner = np.arange(len(joined)) - heads[owner]
            valid = inner < sizes[part][owner]
            first, leaders = repeated_starts(joined, valid, length)
            when = starts[part][owner] + inner
            del inner
            gone = valid & ((ranks[part][owner] != ranks[part][owner[first]]) | (when != when[first]))
            if len(known) or b < len(own):
                names = rolling(byte_codes(joined), length)[leaders]
                if len(known):
                    found = np.zeros(len(joined), bool)
                    found[leaders] = known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names
                    gone |= valid & found[first]
                if b < len(own):
                    known = np.union1d(known, names)
            edge = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
            up, down = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
            out.append((keys[part][owner[up]], when[up], when[up] + down - up))
    columns = [np.concatenate([o[i] for o in out]) for i in range(3)]
    return pa.Table.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, _RUNS.types)], schema=_RUNS)


def _cut(batches: Iterator[pa.RecordBatch], length: int, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    types = (pa.int64(), pa.int64(), pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])), pa.binary())
    for batch in batches:
        rows = []
        texts = batch.column(0).cast(pa.binary()).to_pylist()
        for text, firsts, ends in zip(texts, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text, spans = text or b"", []
            if firsts:
                first, end = np.array(firsts), np.array(ends) + length - 1
                order = np.argsort(first)
                first, end = first[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.append(True, first[1:] > end[:-1]))
                spans = list(zip(first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()))
            pieces = [text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(f for f, _ in spans), len(text)])]
            kept = b"".join(p.decode("utf-8", "ignore").encode() for p in pieces) if whole_characters and spans else b"".join(pieces)
            rows.append((len(text), len(text) - sum(map(len, pieces)), [{"first": a, "end": b} for a, b in spans], kept))
        made = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
        yield pa.RecordBatch.from_arrays([*made, *batch.columns[3:]], names=["n_bytes", "n_removed", "removed", "kept_bytes",
                                                                            *batch.schema.names[3:]])


def remove_earlier_strings(docs: DataFrame, *, id: str = "doc_id", text: str = "text", length: int = 100,
                           keep: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Each document without the bytes of strings that start earlier in the corpus.

    A byte goes if a string of ``length`` bytes that covers it also starts in a document with a
    smaller id, or earlier in the same document; strings are judged on the input and never cross
    documents. Returns the id, n_bytes, n_removed, removed (maximal byte intervals) and
    kept_bytes, one row for each row of ``docs``. Null and empty texts have no bytes. Rows that
    repeat an id are not earlier than each other at the same place, so repeated rows get equal
    results; rows without an id come last. The id is a bigint. Columns named in ``keep`` follow
    the id; others are ignored. With ``whole_characters``, kept_bytes leaves out bytes of characters
    that a cut went through.
    """
    rank = F.coalesce(F.col(id).cast("bigint"), F.lit((1 << 63) - 1))
    own = [F.col(c).alias(f"__own{i}") for i, c in enumerate((id, *keep))]
    rows = docs.select(*own, rank.alias("__rank"), F.col(text).cast("string").alias("__text"), F.xxhash64(id, text).alias("__key"))
    found = repeated_keys(rows, "__key", "__text", partial(anchor_keys, length=length))
    found = found.groupBy(F.col("key").alias("__key")).agg(F.first("places").alias("__places"))
    bits = bucket_bits(rows, "__text", 4 << 20)

    def shard(table: pa.Table) -> pa.Table:
        return _shard(table, length)

    again = rows.join(found.hint("shuffle_hash"), "__key").select("__key", "__rank", "__text", "__places")
    schema = "bucket int, kind int, keys binary, ranks binary, starts binary, sizes binary, tags binary, text binary, n_text bigint"
    runs = (again.mapInArrow(partial(_stretches, bits=bits, length=length), schema)
            .groupBy("bucket").applyInArrow(shard, "key bigint, first int, end int")
            .groupBy(F.col("key").alias("__key"))
            .agg(F.collect_list(F.struct("first", "end")).alias("__runs")))
    kept = [f"__own{i}" for i in range(len(own))]
    joined = rows.join(runs.hint("shuffle_hash"), "__key", "left").select(
        "__text", F.col("__runs.first").alias("first"), F.col("__runs.end").alias("end"), *kept)
    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    cut = joined.mapInArrow(partial(_cut, length=length, whole_characters=whole_characters), f"n_bytes bigint, n_removed bigint, "
                            f"removed array<struct<first: int, end: int>>, kept_bytes binary, {types}")
    return cut.select(*(F.col(c).alias(name) for c, name in zip(kept, (id, *keep))), "n_bytes", "n_removed", "removed", "kept_bytes")


def without_earlier_strings(docs: DataFrame, *, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with only the kept part of each text; half characters beside a cut go too."""
    own = {f"__column{i}": c for i, c in enumerate(docs.columns)}
    name = {c: own_name for own_name, c in own.items()}
    cut = remove_earlier_strings(docs.withColumnsRenamed(name), id=name[id], text=name[text], whole_characters=True,
                                 keep=tuple(c for c in own if c != name[id]), **settings)
    kept = F.when(F.col("n_removed") > 0, F.col("kept_bytes").cast("string")).otherwise(F.col(name[text]))
    return cut.select(*((kept if c == text else F.col(own_name)).alias(c) for own_name, c in own.items()))
