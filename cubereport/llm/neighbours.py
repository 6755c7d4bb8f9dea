"""Approximate nearest neighbours: a classifier learns which partitions of a neighbour graph to search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubereport.llm.sampling import hashed_sample
from cubereport.llm.vector_grid import TILE, finite, matrix, meet

# Vectors from which the partitions are learned, the least number of them in one, and the links of each.
SAMPLE_ROWS = 8192
PARTITION_ROWS = 256
LINKS = 10
# Share of the true neighbours that the searched partitions must hold, on vectors kept from learning.
WANTED_RECALL = 0.97
# Differences of cosines and probabilities below this are rounding.
ROUNDING = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaling them first keeps very large and small ones in range."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def neighbour_graph(points: np.ndarray, links: int) -> np.ndarray:
    """The numbers of the nearest other points of each unit vector, in no order."""
    found = []
    for start in range(0, len(points), 128):
        cosine = points[start:start + 128] @ points.T
        cosine[np.arange(len(cosine)), start + np.arange(len(cosine))] = -np.inf
        found.append(np.argpartition(-cosine, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def balanced_partitions(graph: np.ndarray, partitions: int, seed: int = 0) -> np.ndarray:
    """Cut a graph into ``partitions`` (a power of two) of equal size with few links between them.

    Each half is found by smoothing random values along the links and splitting at
    the median. Then pairs of points change sides while that joins more links than it cuts.
    """
    part = np.zeros(len(graph), dtype=np.int64)
    rng = np.random.default_rng(seed)
    while (width := int(part.max()) + 1) < partitions:
        for number in range(width):
            nodes = np.flatnonzero(part == number)
            place = np.full(len(graph), -1)
            place[nodes] = np.arange(len(nodes))
            start, end = np.repeat(np.arange(len(nodes)), graph.shape[1]), place[graph[nodes]].ravel()
            start, end = start[end >= 0], end[end >= 0]
            a, b = np.concatenate([start, end]), np.concatenate([end, start])
            degree = np.bincount(a, minlength=len(nodes)) + 1e-9
            value = rng.standard_normal(len(nodes))
            for _ in range(60):
                value = (value + np.bincount(a, value[b], len(nodes)) / degree) / 2
                value -= (value @ degree) / degree.sum()
                value /= np.abs(value).max() + 1e-300
            right = np.zeros(len(nodes), dtype=bool)
            right[np.argsort(value, kind="stable")[len(nodes) // 2:]] = True
            for _ in range(20):
                across = np.bincount(a, right[b], len(nodes))
                gain = np.where(right, degree - 2 * across, 2 * across - degree)
                leave, come = (side[np.argsort(-gain[side], kind="stable")] for side in (np.flatnonzero(right), np.flatnonzero(~right)))
                pairs = min(len(leave), len(come))
                swaps = (np.count_nonzero(gain[leave[:pairs]] + gain[come[:pairs]] > 0) + 1) // 2
                if not swaps:
                    break
                right[leave[:swaps]], right[come[:swaps]] = False, True
            part[nodes[right]] += width
    return part


@dataclass(frozen=True)
class Router:
    """Weights of a softmax classifier over partitions, and how much probability a search may leave out."""

    weights: np.ndarray
    searched: float

    def chances(self, points: np.ndarray) -> np.ndarray:
        """The probability of every partition for each unit vector."""
        scores = points @ self.weights[:-1] + self.weights[-1]
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)

    def likelier(self, points: np.ndarray) -> np.ndarray:
        """For each partition, the total probability of those that are searched before it."""
        chances = self.chances(points)
        order = np.argsort(-chances, axis=1, kind="stable")
        sorted_chances = np.take_along_axis(chances, order, axis=1)
        before = np.empty_like(chances)
        np.put_along_axis(before, order, np.cumsum(sorted_chances, axis=1) - sorted_chances, axis=1)
        return before


def learn_router(points: np.ndarray, partition_rows: int = PARTITION_ROWS, links: int = LINKS,
                 recall: float = WANTED_RECALL, steps: int = 300) -> Router:
    """Partition the neighbour graph of unit vectors and learn to predict the partitions of neighbours.

    Three quarters of the points teach; the others tell how many of the most
    probable partitions must be searched to find ``recall`` of the neighbours.
    """
    partitions = 1 << max(0, int(np.log2(max(1, len(points) / partition_rows))))
    links = min(links, len(points) - 1)
    if partitions == 1 or links < 1:
        return Router(np.zeros((points.shape[1] + 1, 1)), 1.0)
    graph = neighbour_graph(points, links)
    part = balanced_partitions(graph, partitions)
    wanted = np.zeros((len(points), partitions))
    np.add.at(wanted, (np.repeat(np.arange(len(points)), links), part[graph].ravel()), 1.0)
    wanted[np.arange(len(points)), part] += links / 2
    wanted /= wanted.sum(axis=1, keepdims=True)

    teaching = np.arange(len(points)) % 4 != 3
    features = np.hstack([points, np.ones((len(points), 1))])[teaching]
    weights = np.zeros((features.shape[1], partitions))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = features.T @ (Router(weights, 1.0).chances(points[teaching]) - wanted[teaching]) / len(features) + 1e-6 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights - 0.4 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    router = Router(weights, 1.0)
    home = router.chances(points).argmax(axis=1)
    before = np.take_along_axis(router.likelier(points), home[graph], axis=1)[~teaching]
    return Router(weights, float(np.quantile(before, recall)) + ROUNDING)


def nearest(vectors: DataFrame, query: Column, count: int = 5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``count`` nearest rows by cosine for the rows of vectors (vec_id, embedding) where ``query`` is true.

    A bounded sample of vectors is linked to a neighbour graph, which is cut into
    partitions of equal size. A classifier learns in which of them a vector's
    neighbours lie. Every row belongs to its most probable partition. A query is
    compared with all rows of its most probable partitions, as many as found nearly
    all neighbours in a trial. Returns query_id, rank, vec_id and score, the cosine
    of the original vectors in double precision; ties go to the smaller id.

    Rows without id take no part, nor do vectors that are null, empty, zero or hold a
    null or non-finite component. A query meets only vectors of its own length; where
    the sample has none of that length, it meets them all. Of rows that share an id
    one counts. Other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).select("vec_id", "embedding", F.size("embedding").alias("dims"),
                                        F.xxhash64("embedding").alias("content"), query.alias("query"))
    sample = hashed_sample(rows.select("vec_id", "embedding"), "vec_id", sample_rows).toPandas()["embedding"]
    routers = {size: learn_router(unit(np.array(list(group), dtype=np.float64))) for size, group in sample.groupby(sample.map(len))}

    def route(embedding: pd.Series, chosen) -> pd.Series:
        out = pd.Series([[0]] * len(embedding), index=embedding.index, dtype=object)
        for size, group in embedding.groupby(embedding.map(len)):
            if size in routers:
                found = chosen(routers[size], unit(np.array(list(group), dtype=np.float64)))
                out[group.index] = pd.Series(found, index=group.index, dtype=object)
        return out

    @F.pandas_udf("array<int>")
    def home(embedding: pd.Series) -> pd.Series:
        return route(embedding, lambda router, points: [[k] for k in router.chances(points).argmax(axis=1)])

    @F.pandas_udf("array<int>")
    def searched(embedding: pd.Series) -> pd.Series:
        return route(embedding, lambda router, points: [np.flatnonzero(row) for row in router.likelier(points) < router.searched])

    def rerank(some: pa.Table, others: pa.Table) -> pa.Table:
        made = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        ids, other_ids = some["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        if len(ids) and len(other_ids):
            a, b = unit(matrix(some)), unit(matrix(others))
            size = max(1, TILE // len(b))
            for start in range(0, len(a), size):
                cosine = a[start:start + size] @ b.T
                cosine[ids[start:start + size, None] == other_ids[None, :]] = -np.inf
                least = np.partition(cosine, -count, axis=1)[:, [-count]] if len(b) > count else np.full((len(cosine), 1), -2.0)
                row, column = np.nonzero(cosine >= np.maximum(least - ROUNDING, -2.0))
                # A product of matrices may round equal vectors differently; single products do not.
                score = np.einsum("ij,ij->i", a[start + row], b[column])
                order = np.lexsort((column, -score, row))
                first = order[np.arange(len(row)) - np.searchsorted(row, row) < count]
                made.append((ids[start + row[first]], other_ids[column[first]], score[first]))
        return pa.table([np.concatenate(c) for c in zip(*made)], names=["query_id", "vec_id", "score"])

    placed = rows.drop("query").withColumn("partition", home("embedding")[0])
    asked = rows.where("query").drop("query").withColumn("partition", F.explode(searched("embedding")))
    found = meet(asked, placed, ["dims", "partition"], rerank, "query_id bigint, vec_id bigint, score double")
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
