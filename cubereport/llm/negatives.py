"""Hard negatives: rows of another label that score nearly as high as an anchor's positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubereport.llm.storage import stored
from cubereport.llm.vector_grid import TILE, finite, matrix, meet

# Steps of one in a component. Larger components than the limit would let scores pass 64 bits.
SCALE = 256
LARGEST_COMPONENT = 1 << 14
# Bits of the integers that a double holds exactly, and the fields of a wider one.
DOUBLE_BITS = 53
WIDE_FIELDS = 8
NO_SCORE = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all rows; components are integers.

    Every component is first raised so that none is negative. Then the components of
    several rows share one wide integer, each in a field that its sum of products
    cannot leave. One multiplication with an anchor's component thus serves all of
    them, and the sums are read from the fields. What raising has added is known
    from the sums of the components. Wide integers are kept in doubles, which hold
    them exactly up to 53 bits, or else in integers of any size.
    """
    if not len(anchors) or not len(rows):
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    a, r = anchors - low_a, rows - low_r
    width = max(1, (int(a.max()) * int(r.max()) * a.shape[1]).bit_length())
    kind, fields = (np.float64, DOUBLE_BITS // width) if width <= DOUBLE_BITS else (object, WIDE_FIELDS)
    r = np.vstack([r, np.zeros((-len(r) % fields, r.shape[1]), np.int64)]).reshape(-1, fields, r.shape[1])
    wide = sum(r[:, k].astype(kind) * 2 ** (width * k) for k in range(fields))
    sums = a.astype(kind) @ wide.T
    sums = sums.astype(np.int64) if kind is np.float64 else sums
    found = np.stack([(sums >> width * k) & ((1 << width) - 1) for k in range(fields)], axis=2).astype(np.int64)
    raised = low_r * anchors.sum(axis=1)[:, None] + low_a * rows.sum(axis=1)[None, :] - low_a * low_r * a.shape[1]
    return found.reshape(len(a), -1)[:, :len(rows)] + raised


def first_in_bands(scores: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """For each row of ``scores`` and each of its bands, the ``count`` highest allowed scores within.

    ``low`` and ``high`` have a row for each row of scores and a column for each band.
    Ties go to the earlier column. Returns the row, band and column of every one found.
    """
    row, column = np.nonzero(allowed & (scores >= low.min(axis=1)[:, None]) & (scores <= high.max(axis=1)[:, None]))
    value = scores[row, column]
    levels, level = np.unique(value, return_inverse=True)
    place = row * (len(levels) + 1) + len(levels) - 1 - level
    order = np.lexsort((column, place))
    first_of = np.arange(len(scores))[:, None] * (len(levels) + 1) + len(levels)
    begin = np.searchsorted(place[order], first_of - np.searchsorted(levels, high, "right"))
    end = np.searchsorted(place[order], first_of - np.searchsorted(levels, low, "left"))
    found = np.clip(end - begin, 0, count)
    at = np.repeat(begin.ravel(), found.ravel()) + np.arange(found.sum()) - np.repeat(np.cumsum(found) - found.ravel(), found.ravel())
    band = np.repeat(np.arange(found.size), found.ravel())
    return band // low.shape[1], band % low.shape[1], column[order][at]


def _steps(table: pa.Table) -> np.ndarray:
    return np.floor(SCALE * matrix(table)).astype(np.int64)


def _tiles(anchors: pa.Table, rows: pa.Table):
    """Slices of the anchors with the scores of all rows."""
    a, r = _steps(anchors), _steps(rows)
    size = max(1, TILE // max(1, len(rows)))
    for start in range(0, len(anchors), size):
        part = slice(start, start + size)
        yield part, packed_products(a[part], r)


def mine_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives from vectors (vec_id, embedding, label) for the rows where ``anchor`` is true.

    A score is the inner product of two vectors whose components are counted in whole
    steps of 1/256, rounded down. An anchor's positives are the ``positives`` highest
    other rows of its label. For each of them, the ``negatives`` highest rows of other
    labels are returned that score at most as high, and at least ``least_percent`` of
    it: anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Ties
    go to the smaller id. Every row is compared with every anchor of equal length.

    Rows without id or label take no part, nor do vectors that are null, empty, hold
    a null or non-finite component or one of 16,384 or more in size. Of rows that
    share an id one counts. Zero vectors count and score zero. Other columns are ignored.
    """
    usable = finite("embedding") & ~F.exists("embedding", lambda x: F.abs(x) >= LARGEST_COMPONENT)
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .select("vec_id", "label", "embedding", F.size("embedding").alias("dims"), F.xxhash64("embedding").alias("content"), anchor.alias("anchor")))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def alike(some: pa.Table, others: pa.Table) -> pa.Table:
        made = [(np.empty(0, np.int64),) * 3]
        ids, other_ids = some["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        labels, other_labels = (np.asarray(t["label"].to_pylist(), dtype=object) for t in (some, others))
        known, number = np.unique(np.concatenate([labels, other_labels]), return_inverse=True)
        labels, other_labels = number[:len(ids)], number[len(ids):]
        for part, scores in _tiles(some, others):
            allowed = (labels[part, None] == other_labels[None, :]) & (ids[part, None] != other_ids[None, :])
            least = np.full((len(scores), 1), NO_SCORE)
            if len(other_ids) > positives:
                least = np.partition(np.where(allowed, scores, NO_SCORE), -positives, axis=1)[:, [-positives]]
            row, _, column = first_in_bands(scores, allowed, least, np.full_like(least, -(NO_SCORE + 1)), positives)
            made.append((ids[part][row], other_ids[column], scores[row, column]))
        return pa.table([np.concatenate(c) for c in zip(*made)], names=["vec_id", "positive_id", "positive_score"])

    near = meet(anchors, rows, ["dims"], alike, "vec_id bigint, positive_id bigint, positive_score bigint")
    place = F.expr("row_number() over (partition by vec_id order by positive_score desc, positive_id)")
    chosen = stored(near.withColumn("place", place).where(F.col("place") <= positives)
                    .groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    def opposed(some: pa.Table, others: pa.Table) -> pa.Table:
        made = [(np.empty(0, np.int64),) * 5]
        ids, other_ids = some["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        labels, other_labels = (np.asarray(t["label"].to_pylist(), dtype=object) for t in (some, others))
        owned = some["positives"].to_pylist()
        # Anchors with fewer positives get bands that hold nothing.
        names, most = np.zeros((len(ids), positives), np.int64), np.full((len(ids), positives), -1)
        for k, own in enumerate(owned):
            names[k, :len(own)] = [p["positive_id"] for p in own]
            most[k, :len(own)] = [p["positive_score"] for p in own]
        least = np.where(most < 0, 0, -(-least_percent * most // 100))
        for part, scores in _tiles(some, others):
            row, band, column = first_in_bands(scores, labels[part, None] != other_labels[None, :], least[part], most[part], negatives)
            made.append((ids[part][row], names[part][row, band], most[part][row, band], other_ids[column], scores[row, column]))
        return pa.table([np.concatenate(c) for c in zip(*made)],
                        names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = meet(anchors.join(chosen, "vec_id"), rows, ["dims"], opposed,
                 "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    rank = F.expr("row_number() over (partition by anchor_id, positive_id order by negative_score desc, negative_id)")
    return (found.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
