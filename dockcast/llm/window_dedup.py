"""Remove word sequences that stand in more than one place of a corpus.

Every run of ``width`` consecutive words gets a Rabin-Karp hash, the hashes are counted
over all documents, and windows that occur again merge into maximal removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.repeats import repeated_keys
from dockcast.llm.textarrays import rolling, span_hashes, whole_windows, words

_RESULT = "n_words bigint, n_removed bigint, removed array<struct<first: int, end: int>>, kept_text string"


def window_keys(data: np.ndarray, offsets: np.ndarray, width: int):
    """A hash of each window of ``width`` words, in order of its first word."""
    starts, ends, bounds = words(data, offsets)
    keys = rolling(span_hashes(data, starts, ends), width)
    inside, counts = whole_windows(bounds, width, len(keys))
    return keys[inside], counts, b""


def removal_intervals(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Maximal runs of words covered by windows that start at the given words."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.append(True, starts[1:] > starts[:-1] + width))
    last = np.append(new[1:], len(starts)) - 1
    return [(int(a), int(b)) for a, b in zip(starts[new], starts[last] + width)]


def _cut(batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, places in zip(batch.column("__text").cast(pa.binary()), batch.column("__places")):
            found = (text.as_py() or b"").split()
            n, spans = len(found), []
            if places.is_valid:
                spans = removal_intervals(np.frombuffer(places.as_py(), np.int32), width)
                for a, b in reversed(spans):
                    del found[a:b]
            out.append({"n_words": n, "n_removed": n - len(found), "kept_text": b" ".join(found).decode(),
                        "removed": [{"first": a, "end": b} for a, b in spans]})
        made = pa.RecordBatch.from_pylist(out, schema=schema)
        own = [i for i, name in enumerate(batch.schema.names) if not name.startswith("__")]
        yield pa.RecordBatch.from_arrays([batch.column(i) for i in own] + made.columns,
                                         names=[batch.schema.names[i] for i in own] + made.schema.names)


def remove_repeated_windows(docs: DataFrame, *, id: str = "doc_id", text: str = "text", width: int = 35) -> DataFrame:
    """Each document without the words that a repeated window covers.

    Words are runs of characters other than space and tab to carriage return. A window is
    repeated if its words also start anywhere else, in this document or another; windows
    are judged on the input. Returns the id, n_words, n_removed, removed (intervals of
    word numbers) and kept_text (the other words joined by one space), one row for each row
    of ``docs``. Null and empty texts have no words; texts shorter than a window stay whole;
    repeated rows remove each other's windows; other columns are ignored.
    """
    rows = docs.select(F.col(id).alias(id), F.col(text).cast("string").alias("__text"),
                       F.xxhash64(id, text).alias("__key"))
    found = repeated_keys(rows, "__key", "__text", partial(window_keys, width=width))
    found = found.groupBy(F.col("key").alias("__key")).agg(F.first("places").alias("__places"))
    joined = rows.join(found.hint("shuffle_hash"), "__key", "left").select(id, "__text", "__places")
    kept = f"`{id}` {docs.schema[id].dataType.simpleString()}"
    schema = pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("removed", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                        ("kept_text", pa.string())])
    return joined.mapInArrow(partial(_cut, width=width, schema=schema), f"{kept}, {_RESULT}")
