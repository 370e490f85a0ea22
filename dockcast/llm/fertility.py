"""Quality rules from how a public tokenizer's vocabulary fits a text.

Text that a vocabulary covers badly splits into short tokens, falls back to single bytes or
repeats few tokens. Each language has its own bands for these three measures, since a
vocabulary fits languages differently; texts outside a band are rejected.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.textarrays import span_hashes, text_blocks, words

MEASURES = ("chars_per_token", "byte_share", "token_entropy")
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 5

_RULES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "chars_per_token double, byte_share double, token_entropy double")


@lru_cache(maxsize=1)
def _vocabulary(name: str):
    """The tokenizer in a file that Spark sent to this executor, and which tokens are single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=SparkFiles.get(name))
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def _repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of words that stands in the text twice or more."""
    if len(codes) <= WINDOW:
        return 0
    windows = np.lib.stride_tricks.sliding_window_view(codes, WINDOW)
    hashes = (windows * np.array([3, 5, 17, 257, 65537], np.uint64) ** np.uint64(3)).sum(axis=1, dtype=np.uint64)
    order = np.argsort(hashes)
    same = np.append(False, hashes[order][1:] == hashes[order][:-1])
    found = order[same | np.append(same[1:], False)]
    cover = np.zeros(len(codes) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + WINDOW, -1)
    return int((np.cumsum(cover[:-1]) > 0).sum())


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


class _Encoder:
    """Tokens of distinct words; words come again and again, so each is split once a task."""

    def __init__(self, name: str, limit: int = 400_000):
        self.model, self.is_byte = _vocabulary(name)
        self.known: dict[int, np.ndarray] = {}
        self.limit = limit

    def tokens(self, names: np.ndarray, spell) -> list[np.ndarray]:
        new = [i for i, h in enumerate(names.tolist()) if h not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, range(len(names))
        if len(new):
            split = self.model.encode([spell(i) for i in new], num_threads=1)
            self.known.update(zip(names[list(new)].tolist(), (np.array(s, np.int32) for s in split)))
        return [self.known[h] for h in names.tolist()]


def _measure(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(vocabulary)
    names = [part.split(" ")[0] for part in _RULES.split(", ")]
    for batch in batches:
        rows = []
        for _, _, data, offsets in text_blocks(batch.column(batch.num_columns - 1)):
            starts, ends, bounds = words(data, offsets)
            codes = span_hashes(data, starts, ends)
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            marks = np.append(0, np.cumsum(SYMBOLS[data]))
            distinct, first, at = np.unique(codes, return_index=True, return_inverse=True)
            raw = data.tobytes()
            split = encoder.tokens(distinct, lambda i: raw[starts[first[i]]:ends[first[i]]].decode())
            sizes = np.array([len(s) for s in split], np.int64)
            flat, cuts = np.concatenate([*split, np.zeros(0, np.int32)]), np.append(0, np.cumsum(sizes))
            for a, b, i, j in zip(offsets[:-1], offsets[1:], bounds[:-1], bounds[1:]):
                mine = at[i:j]
                n = int(sizes[mine].sum())
                word_chars = int((chars[ends[i:j]] - chars[starts[i:j]]).sum())
                tokens = flat[np.repeat(cuts[mine] - np.append(0, np.cumsum(sizes[mine])[:-1]), sizes[mine]) + np.arange(n)] if n else flat[:0]
                counts = np.bincount(tokens)
                shares = counts[counts > 0] / max(n, 1)
                rows.append((j - i, word_chars, int(marks[b] - marks[a]), _duplicate_lines(raw[a:b]), _repeated_words(codes[i:j]),
                             *((word_chars / n, encoder.is_byte[tokens].mean(), float(-(shares * np.log2(shares)).sum())) if n else (None,) * 3)))
        columns = [pa.array(c, pa.float64() if k > 4 else pa.int64()) for k, c in enumerate(zip(*rows))] if rows else [
            pa.array([], pa.float64() if k > 4 else pa.int64()) for k in range(len(names))]
        yield pa.RecordBatch.from_arrays(batch.columns[:-1] + columns, names=batch.schema.names[:-1] + names)


def measure_texts(docs: DataFrame, vocabulary: str, *, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts and tokenizer measures of each whole text.

    ``vocabulary`` is the path of a SentencePiece model with byte fallback. Returns the id,
    the language, counts of words, of characters in words, of symbols, of lines equal to an
    earlier one and of words in repeated windows, and the three measures, which are null for
    texts without words.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    rows = docs.select(F.col(id).alias(id), F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("language"),
                       F.col(text).cast("string").alias("__text"))
    return rows.mapInArrow(partial(_measure, vocabulary=os.path.basename(vocabulary)),
                           f"`{id}` {docs.schema[id].dataType.simpleString()}, language string, {_RULES}")


def _length_class():
    """Texts of similar length: the whole part of the binary logarithm of their words."""
    return F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int")


def _quartiles(texts: DataFrame, min_texts: int) -> DataFrame:
    """Quartiles of each measure by language and length, over the nearest lengths that have ``min_texts`` texts together.

    ``enough`` is false if all lengths of the language have fewer; the quartiles are of all of them then.
    """
    sizes = texts.groupBy("language", "length").agg(F.count("*").alias("texts"))
    reach = F.abs(F.col("length") - F.col("near"))
    nearest = Window.partitionBy("language", "length").orderBy(reach)
    ranges = (sizes.select("language", "length").join(sizes.select("language", F.col("length").alias("near"), "texts"), "language")
              .select("language", "length", reach.alias("reach"), F.sum("texts").over(nearest).alias("together"))
              .groupBy("language", "length").agg(F.min(F.when(F.col("together") >= min_texts, F.col("reach"))).alias("least"), F.max("reach").alias("most"))
              .select(F.col("language").alias("of"), "length", F.coalesce("least", "most").alias("reach"), F.col("least").isNotNull().alias("enough")))
    return (texts.withColumnRenamed("length", "near").join(F.broadcast(ranges), (F.col("language") == F.col("of")) & (reach <= F.col("reach")))
            .groupBy("language", "length", "enough").agg(*(F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES)))


def language_bands(measured: DataFrame, width: float = 8.0, min_texts: int = 50) -> DataFrame:
    """The range of each measure that usual texts of a language and length keep.

    A band reaches ``width`` times the distance between median and quartile beyond the median,
    and a twentieth of the median at least. Every language and length of the texts has a band:
    with fewer than ``min_texts`` texts it takes in the neighbouring lengths, up to the whole
    language; a language with fewer has the bands of all texts.
    """
    texts = measured.where("chars_per_token is not null").select("language", _length_class().alias("length"), *MEASURES)
    own = _quartiles(texts, min_texts)
    every = _quartiles(texts.withColumn("language", F.lit("")), min_texts).select("length", *(F.col(m).alias(f"all_{m}") for m in MEASURES))
    quartiles = own.join(F.broadcast(every), "length").select(
        "language", "length", *(F.when(F.col("enough"), F.col(m)).otherwise(F.col(f"all_{m}")).alias(m) for m in MEASURES))
    columns = [F.col("language"), F.col("length")]
    for m in MEASURES:
        low, mid, high = (F.element_at(m, i) for i in (1, 2, 3))
        least = F.greatest(mid / 20, F.lit(0.01))
        columns += [(mid - F.greatest(width * (mid - low), least)).alias(f"{m}_low"),
                    (mid + F.greatest(width * (high - mid), least)).alias(f"{m}_high")]
    return quartiles.select(*columns)


def judge_texts(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """``measured`` with base_failed, band_failed (the measures outside their band) and kept.

    Texts fail the base rules with fewer than 10 words or with over a fifth of them in repeated
    windows. ``bands`` are those of the same texts, so every text with words has one.
    """
    outside = F.filter(F.array(*(
        F.when((F.col(m) < F.col(f"{m}_low")) | (F.col(m) > F.col(f"{m}_high")), F.lit(m)) for m in MEASURES)),
        lambda m: m.isNotNull())
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("length", _length_class()).join(F.broadcast(bands), ["language", "length"], "left").withColumn("base_failed", base).withColumn("band_failed", outside)
            .withColumn("kept", ~F.col("base_failed") & (F.size("band_failed") == 0))
            .drop("length", *(f"{m}_{end}" for m in MEASURES for end in ("low", "high"))))
