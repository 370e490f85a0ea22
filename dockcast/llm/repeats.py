"""Count how often hashed keys of documents occur in a whole corpus.

Every task hashes its documents and sends the keys, packed as arrays, to buckets by hash
range. A bucket counts its keys and answers each chunk of documents with those that occur
more than once. A key is sent once a chunk with its number of occurrences, so a key that a
large part of the corpus shares costs one entry a chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.textarrays import binary_column, text_blocks

CHUNK_KEYS = 1 << 20
KEYS, KNOWN, DOCUMENTS = 0, 1, 2

_PACKED = "bucket int, chunk bigint, kind int, keys binary, places binary, counts binary"
_ANSWER = "chunk bigint, kind int, keys binary, places binary, counts binary"
_FOUND = "key bigint, n_keys int, digest binary, places binary, keys binary, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Bytes of equal significance side by side, which block compression shrinks well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


_PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("kind", pa.int32()),
                           ("keys", pa.binary()), ("places", pa.binary()), ("counts", pa.binary())])
_FOUND_ARROW = pa.schema([("key", pa.int64()), ("n_keys", pa.int32()), ("digest", pa.binary()),
                          ("places", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary())])


def _chunk_rows(chunk: int, bits: int, ids: list, sizes: list, digests: list, keys: list) -> pa.RecordBatch:
    keys, sizes = np.concatenate(keys), np.concatenate(sizes)
    order = np.argsort(keys)
    ranked = keys[order]
    first = np.ones(len(keys), bool)
    np.not_equal(ranked[1:], ranked[:-1], out=first[1:])
    starts = np.flatnonzero(first)
    times = np.zeros(len(keys), np.uint32)
    times[order[starts]] = np.diff(np.append(starts, len(keys)))
    spread = (chunk * 0x9E3779B1 >> 7) % (1 << bits)
    rows = [(spread, chunk, DOCUMENTS, pack(np.concatenate(ids)), pack(sizes.astype(np.uint32)), b"".join(digests))]
    if len(starts) < len(keys):
        same_as = order[starts][np.cumsum(first) - 1]
        rows.append((spread, chunk, KNOWN, pack(same_as[~first].astype(np.uint32)), pack(order[~first].astype(np.uint32)), b""))
    sent = np.flatnonzero(times)
    bucket = (keys[sent] >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
    by_bucket = np.argsort(bucket, kind="stable")
    sent, bucket = sent[by_bucket], bucket[by_bucket]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1 if bits > 16 else bucket[:1].astype(np.int64) - 1))
    for a, b in zip(cuts, np.append(cuts[1:], len(sent))):
        at = sent[a:b]
        rows.append((int(bucket[a]), chunk, KEYS, pack(keys[at]), pack(np.diff(at, prepend=0).astype(np.uint32)), pack(times[at])))
    return _batch(rows, _PACKED_ARROW)


def _send(batches: Iterator[pa.RecordBatch], keys_of: Callable, bits: int) -> Iterator[pa.RecordBatch]:
    chunk, held, n = TaskContext.get().partitionId() << 32, ([], [], [], []), 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, end, data, offsets in text_blocks(batch.column(1)):
            keys, sizes, digest = keys_of(data, offsets)
            for store, x in zip(held, (ids[row:end], sizes, digest, keys)):
                store.append(x)
            n += len(keys) + end - row
            if n >= CHUNK_KEYS:
                yield _chunk_rows(chunk, bits, *held)
                chunk, held, n = chunk + 1, ([], [], [], []), 0
    if held[0]:
        yield _chunk_rows(chunk, bits, *held)


def _count(table: pa.Table, with_keys: bool) -> pa.Table:
    rows = table.drop_columns(["bucket"]).to_pylist()
    asked = [r for r in rows if r["kind"] == KEYS]
    answers = [r for r in rows if r["kind"] != KEYS]
    if asked:
        parts = [unpack(r["keys"], np.uint64) for r in asked]
        keys = np.concatenate(parts)
        order = np.argsort(keys)
        ranked = keys[order]
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        times = np.concatenate([unpack(r["counts"], np.uint32) for r in asked])
        totals = np.add.reduceat(times[order].astype(np.int64), starts)
        total = np.empty(len(keys), np.int64)
        total[order] = np.repeat(totals, np.diff(np.append(starts, len(keys))))
        at = 0
        for r, part in zip(asked, parts):
            mine = total[at:at + len(part)]
            at += len(part)
            hit = mine > 1
            if hit.any():
                places = np.cumsum(unpack(r["places"], np.uint32), dtype=np.int64)[hit]
                answers.append({"chunk": r["chunk"], "kind": KEYS, "keys": pack(part[hit]) if with_keys else b"",
                                "places": pack(np.diff(places, prepend=0).astype(np.uint32)),
                                "counts": pack(np.minimum(mine[hit], 0xFFFFFFFF).astype(np.uint32))})
    return pa.Table.from_pylist(answers, schema=pa.schema([f for f in _PACKED_ARROW if f.name != "bucket"]))


def _gather(table: pa.Table, with_keys: bool, every: bool) -> pa.Table:
    rows = table.to_pylist()
    about = next(r for r in rows if r["kind"] == DOCUMENTS)
    ids, sizes = unpack(about["keys"], np.int64), unpack(about["places"], np.uint32).astype(np.int64)
    bounds = np.append(0, np.cumsum(sizes))
    total = np.zeros(bounds[-1], np.uint32)
    keys = np.zeros(bounds[-1] if with_keys else 0, np.uint64)
    for r in rows:
        if r["kind"] == KEYS:
            places = np.cumsum(unpack(r["places"], np.uint32), dtype=np.int64)
            total[places] = unpack(r["counts"], np.uint32)
            if with_keys:
                keys[places] = unpack(r["keys"], np.uint64)
    for r in rows:
        if r["kind"] == KNOWN:
            places, same_as = unpack(r["places"], np.uint32), unpack(r["keys"], np.uint32)
            total[places] = total[same_as]
            if with_keys:
                keys[places] = keys[same_as]
    hits = np.flatnonzero(total)
    cuts = np.searchsorted(hits, bounds)
    places = hits - np.repeat(bounds[:-1], np.diff(cuts))
    digests = np.frombuffer(about["counts"] or bytes(16 * len(ids)), np.uint8)
    found = pa.Table.from_arrays([
        pa.array(ids), pa.array(sizes.astype(np.int32)), binary_column(digests, 16 * np.arange(len(ids) + 1)),
        binary_column(places.astype(np.int32), cuts),
        binary_column(keys[hits] if with_keys else np.zeros(0, np.uint64), cuts if with_keys else np.zeros_like(cuts)),
        binary_column(total[hits], cuts)], schema=_FOUND_ARROW)
    return found if every else found.filter(pa.array(np.diff(cuts) > 0))


def bucket_bits(docs: DataFrame, text: str, bytes_per_bucket: int = 8 << 20) -> int:
    """Bits of the bucket number: one bucket for so many bytes of text, and 256 at least."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return min(31, max(8, math.ceil(math.log2(max(1, size / bytes_per_bucket)))))


def repeated_keys(docs: DataFrame, key: str, text: str, keys_of: Callable, *,
                  with_keys: bool = False, every: bool = False) -> DataFrame:
    """The keys of each document that occur more than once in all documents.

    ``keys_of(data, offsets)`` gets the bytes of some documents and returns their keys in a
    fixed order, the number of keys of each document and 16 bytes about each (or none).
    ``key`` is a bigint column without nulls. Returns key, n_keys, digest and, as packed
    arrays, the ordinals (int32), hashes (uint64, ``with_keys``) and total counts (uint32)
    of the repeated keys; documents without any are left out unless ``every``.

    Chunks are numbered by partition, so ``docs`` must give the same rows in the same order
    when a lost task runs again, as scans of stored tables do.
    """
    def count(table: pa.Table) -> pa.Table:
        return _count(table, with_keys)

    def gather(table: pa.Table) -> pa.Table:
        return _gather(table, with_keys, every)

    bits = bucket_bits(docs, text)
    sent = docs.select(F.col(key).cast("bigint"), F.col(text).cast("string")).mapInArrow(
        partial(_send, keys_of=keys_of, bits=bits), _PACKED)
    return (sent.groupBy("bucket").applyInArrow(count, _ANSWER)
            .groupBy("chunk").applyInArrow(gather, _FOUND))
