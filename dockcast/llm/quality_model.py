"""Text quality by a linear support vector machine on Naive Bayes features.

Indicators of n-grams are scaled by the log ratio of their frequency among good and bad
documents; dual coordinate descent then fits a hinge-loss model to them. The n-grams are
taken over bytes, which show odd marks and letter case, and over the pattern of words that
repeat the word before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockcast.llm.samples import fit_in_one_task, labelled_sample
from dockcast.llm.textarrays import span_hashes, text_blocks, words

#: Labelled documents that a fit reads at most.
MAX_SAMPLE = 12_000
SLOTS = 1 << 18
SMOOTHING, COST, EPOCHS = 1.0, 0.1, 12
REPEAT_RUN = 4


def indicators(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct n-gram slots of each document."""
    wide = data.astype(np.uint32)
    grams = np.zeros(len(data), np.uint32)
    grams[:-2] = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) if len(data) > 2 else 0
    slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 18)
    starts, ends, bounds = words(data, offsets)
    codes = span_hashes(data, starts, ends)
    same = np.append(False, codes[1:] == codes[:-1])[:len(codes)].astype(np.int64)
    pattern = sum(np.roll(same, k) << k for k in range(REPEAT_RUN - 1)) if len(codes) else same
    for a, b, i, j in zip(offsets[:-1], offsets[1:], bounds[:-1], bounds[1:]):
        yield np.unique(np.concatenate([slots[a:max(a, b - 2)], (pattern[i + REPEAT_RUN - 1:j] + SLOTS).astype(np.uint32)]))


def dual_descent(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, seed: int = 7) -> np.ndarray:
    """Weights of a hinge-loss model on indicators scaled by ``scale``; the last one is the bias."""
    w, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    norms = np.array([max((scale[r] ** 2).sum(), 1e-12) for r in rows])
    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            at = rows[i]
            slope = signs[i] * (w[at] * scale[at]).sum() - 1
            new = min(max(alpha[i] - slope / norms[i], 0), COST)
            if new != alpha[i]:
                w[at] += (new - alpha[i]) * signs[i] * scale[at]
                alpha[i] = new
    return w * scale


def _fit(sample: pa.Table) -> pa.Table:
    sample = sample.combine_chunks()
    good = sample.column("label").to_numpy() > 0
    width = SLOTS + (1 << REPEAT_RUN) + 1
    rows = [np.append(r, width - 1) for _, _, data, offsets in text_blocks(sample.column("text").chunk(0))
            for r in indicators(data, offsets)]
    counts = np.full((2, width), SMOOTHING)
    for row, kind in zip(rows, good):
        counts[int(kind), row] += 1
    counts /= np.array([[(~good).sum()], [good.sum()]]) + 2 * SMOOTHING
    scale = np.log(counts[1] / counts[0])
    scale[-1] = 1
    weights = dual_descent(rows, np.where(good, 1.0, -1.0), scale)
    kept = np.flatnonzero(weights)
    return pa.table({"slot": kept.astype(np.int32), "weight": weights[kept]})


def fit_quality(docs: DataFrame, labels: DataFrame, *, label: str = "quality", id: str = "doc_id",
                text: str = "text", max_rows: int = MAX_SAMPLE) -> np.ndarray:
    """Weights by slot, learned from at most ``max_rows`` labelled documents; the last one is the bias.

    Without any labelled document all weights are 0 and every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, label, id=id, text=text, max_rows=max_rows)
    weights = np.zeros(SLOTS + (1 << REPEAT_RUN) + 1, np.float32)
    for row in fit_in_one_task(sample, _fit, "slot int, weight double"):
        weights[row.slot] = row.weight
    return weights


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        margins = [weights[r].sum(dtype=float) + weights[-1] for _, _, data, offsets in text_blocks(batch.column(batch.num_columns - 1))
                   for r in indicators(data, offsets)]
        scores = 1 / (1 + np.exp(-np.clip(2 * np.array(margins, float), -35, 35)))
        yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [pa.array(scores)],
                                         names=batch.schema.names[:-1] + ["score"])


def score_quality(docs: DataFrame, weights: np.ndarray, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and score (0 to 1, higher is better) of each document.

    Null and empty texts get the score of a text without n-grams; repeated rows get equal scores.
    """
    rows = docs.select(id, docs[text].cast("string").alias("__text"))
    return rows.mapInArrow(partial(_score, weights=weights), f"`{id}` {docs.schema[id].dataType.simpleString()}, score double")
