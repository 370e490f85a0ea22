"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal: every coordinate has its own learning rate and L1
keeps most weights at zero, so the weights that remain are few and travel to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockcast.llm.samples import fit_in_one_task, labelled_sample
from dockcast.llm.textarrays import LOWER, mix, rolling, span_hashes, text_blocks, words

#: Labelled documents that a fit reads at most.
MAX_SAMPLE = 16_000
#: A feature needs to occur in so many documents of the sample.
MIN_DOCUMENTS = 5
ALPHA, BETA, L1, L2, EPOCHS = 0.3, 1.0, 0.5, 1.0, 4
STEMS = (4, 5, 7)
_SLOTS = 1 << 25


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and document numbers of all words, word pairs, pairs with a gap, and word beginnings."""
    data = LOWER[data]
    starts, ends, bounds = words(data, offsets)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    codes = span_hashes(data, starts, ends)
    yield codes, owner
    for n in STEMS:
        yield span_hashes(data, starts, np.minimum(starts + n, ends)) + np.uint64(n), owner
    pairs = rolling(codes, 2)
    yield pairs[owner[1:] == owner[:-1]], owner[1:][owner[1:] == owner[:-1]]
    gap = owner[2:] == owner[:-2]
    yield mix(codes[:-2][gap] * np.uint64(3) + codes[2:][gap]), owner[2:][gap]


def _distinct(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct feature hashes of each document."""
    hashes, owner = (np.concatenate(x) for x in zip(*features(data, offsets)))
    order = np.argsort(owner, kind="stable")
    hashes, cuts = hashes[order], np.searchsorted(owner[order], np.arange(len(offsets)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield np.unique(hashes[a:b])


def ftrl(rows: list[np.ndarray], labels: np.ndarray, n_features: int, seed: int = 7) -> np.ndarray:
    """Weights of binary features by FTRL-proximal; the last one is the intercept's."""
    z, n = np.zeros(n_features + 1), np.zeros(n_features + 1)

    def weights(at):
        signs = np.sign(z[at])
        free = np.maximum(np.abs(z[at]) - np.where(at == n_features, 0, L1), 0)
        return -signs * free / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            at = np.append(rows[i], n_features)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    return weights(np.arange(n_features + 1))


def _fit(sample: pa.Table) -> pa.Table:
    """Hashes and weights of the features that keep a weight; the intercept has hash 0."""
    def documents() -> Iterator[np.ndarray]:
        for column in sample.column("text").chunks:
            for _, _, data, offsets in text_blocks(column):
                yield from _distinct(data, offsets)

    seen = np.zeros(_SLOTS, np.uint8)
    for hashes in documents():
        at = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        seen[at] = np.minimum(seen[at], 254) + 1
    common = np.flatnonzero(seen >= MIN_DOCUMENTS)
    names, rows = np.zeros(len(common), np.uint64), []
    for hashes in documents():
        at = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        often = seen[at] >= MIN_DOCUMENTS
        places = np.searchsorted(common, at[often]).astype(np.int32)
        names[places] = hashes[often]
        rows.append(np.unique(places))
    weights = ftrl(rows, sample.column("label").to_numpy(), len(names))
    kept = np.flatnonzero(weights[:-1])
    return pa.table({"feature": np.append(names[kept], np.uint64(0)).view(np.int64),
                     "weight": np.append(weights[kept], weights[-1])})


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", id: str = "doc_id",
                 text: str = "text", max_rows: int = MAX_SAMPLE) -> dict[int, float]:
    """Feature hashes and weights, learned from at most ``max_rows`` labelled documents.

    Without any labelled document the model is empty and scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, label, id=id, text=text, max_rows=max_rows)
    return {r.feature: r.weight for r in fit_in_one_task(sample, _fit, "feature bigint, weight double")}


def _score(batches: Iterator[pa.RecordBatch], names: np.ndarray, weights: np.ndarray, intercept: float,
           below: float | None = None) -> Iterator[pa.RecordBatch]:
    """Score the texts in the last column; with ``below``, return the rows with a lower score instead."""
    listed = np.zeros(1 << 20, bool)
    low = np.uint64(len(listed) - 1)
    listed[(names & low).astype(np.int64)] = True
    for batch in batches:
        scores = []
        for _, _, data, offsets in text_blocks(batch.column(batch.num_columns - 1)):
            found = []
            for hashes, owner in features(data, offsets):
                maybe = np.flatnonzero(listed[(hashes & low).astype(np.int64)])
                at = np.minimum(np.searchsorted(names, hashes[maybe]), len(names) - 1)
                hit = names[at] == hashes[maybe] if len(names) else np.zeros(0, bool)
                found.append(owner[maybe[hit]] * len(names) + at[hit])
            found = np.unique(np.concatenate(found)).astype(np.int64)
            total = np.bincount(found // max(1, len(names)), weights[found % max(1, len(names))], len(offsets) - 1)
            scores.append(1 / (1 + np.exp(-np.clip(total + intercept, -35, 35))))
        scores = np.concatenate(scores) if scores else np.zeros(0)
        if below is not None:
            own = pa.RecordBatch.from_arrays(batch.columns[:-1], names=batch.schema.names[:-1])
            yield own.filter(pa.array(scores < below))
        else:
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [pa.array(scores)],
                                             names=batch.schema.names[:-1] + ["score"])


def _parts(model: dict[int, float]) -> dict:
    """The model as sorted feature hashes, their weights and the intercept."""
    names = np.sort(np.array([k for k in model if k], np.int64).view(np.uint64))
    weights = np.array([model[int(k)] for k in names.view(np.int64)], float)
    return {"names": names, "weights": weights, "intercept": model.get(0, 0.0)}


def score_toxicity(docs: DataFrame, model: dict[int, float], *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and score (0 to 1) of each document.

    Null and empty texts get the score of a text without features. Repeated rows get equal
    scores; only the text is read to score a row.
    """
    rows = docs.select(id, docs[text].cast("string").alias("__text"))
    return rows.mapInArrow(partial(_score, **_parts(model)), f"`{id}` {docs.schema[id].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: dict[int, float], *, text: str = "text", below: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores lower than ``below``, with all their columns."""
    return docs.select("*", docs[text].cast("string").alias("__text")).mapInArrow(
        partial(_score, **_parts(model), below=below), docs.schema)
