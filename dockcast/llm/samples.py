"""A bounded sample of labelled documents, to fit a classifier in one task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, *, id: str, text: str, max_rows: int) -> DataFrame:
    """Label (0 or 1), text and place of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without an id or a label are left out; of several labels of a document the highest counts.
    """
    known = (labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(id).alias("__id")).agg(F.max(F.col(label).cast("int")).alias("label"))
             .orderBy(F.xxhash64("__id"), "__id").limit(max_rows))
    texts = docs.select(F.col(id).alias("__id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "__id").select("label", "text", F.xxhash64("__id").alias("place"))


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Table], pa.Table], schema: str) -> list:
    """The rows that ``fit`` makes of the whole sample, run on an executor.

    The rows are put in order first: however they were dealt over partitions, the fit is the same.
    """
    def run(batches):
        held = list(batches)
        if held:
            yield from fit(pa.Table.from_batches(held)).to_batches()

    return sample.repartition(1).sortWithinPartitions("place", "text", "label").mapInArrow(run, schema).collect()
