"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubereport.llm.storage import stored


def _to_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the node's least neighbour."""
    near = links.join(least, "node")
    return (near.select(F.explode(F.array("other", "node")).alias("node"), F.col("least").alias("other"))
            .where("node > other").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (two bigint columns).

    Returns ``node`` and ``component``, the smallest node that can be reached.
    Each round first links all larger neighbours of a node to its smallest one,
    then does the same for the smaller neighbours, until each node hangs on its
    component's smallest node alone. The rounds grow with the logarithm of the
    number of nodes, and no neighbourhood is ever gathered in one place. Links
    with a null end and links of a node to itself say nothing and are ignored.
    """
    a, b = links.columns
    now = stored(links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                 .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select("node", F.col("other").alias("component")).union(
                now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = now.union(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        now = stored(_to_least(larger, larger.groupBy("node").agg(F.min("other").alias("least"))), "links")
