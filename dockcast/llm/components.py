"""Connected components of a table of links, as joins that spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component).

    ``links`` has two bigint columns, a and b, in either order. Every step takes the smallest
    label among a node's neighbours and then the label of that label, so long chains shrink
    by half each time. Each step's labels are written to the shared work folder.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = materialize(both)
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("component")))
    total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
    while total is not None:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.least("component", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("next"))
        labels = materialize(step.join(jump, "to").select("node", F.least("to", "next").alias("component")))
        before, total = total, labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if before == total:
            break
    return labels
