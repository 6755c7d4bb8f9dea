"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubereport.llm.components import connected_components
from cubereport.llm.sampling import hashed_sample
from cubereport.llm.storage import stored

# Vectors from which the principal axes are found, and how many axes order the grid.
AXES_SAMPLE = 5_000
GRID_AXES = 6
# Vectors in a sequence (the unit that travels) and in a tile (the unit compared at once).
SEQUENCE_ROWS = 1024
TILE_ROWS = 128

SEQUENCES = ("label int, dims int, sequence bigint, low array<double>, high array<double>, "
             "nodes array<bigint>, copies array<bigint>, vectors binary")


def _unit(rows) -> np.ndarray:
    matrix = np.asarray(rows, dtype=np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def usable(embedding: str) -> Column:
    """Whether a vector has a direction: not null, not zero, without null or non-finite parts."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(embedding, lambda x: x != 0), F.lit(False))


def principal_axes(vectors: DataFrame, rows: int = AXES_SAMPLE) -> dict[int, np.ndarray]:
    """The leading principal axes for each vector length, from a bounded sample."""
    sample = hashed_sample(vectors, "node", rows).select("embedding").toPandas()["embedding"]
    by_size = {size: _unit(list(group)) for size, group in sample.groupby(sample.map(len))}
    return {size: np.linalg.svd(unit - unit.mean(axis=0), full_matrices=False)[2][:GRID_AXES].T
            for size, unit in by_size.items()}


def _projected(unit: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    """Coordinates on the leading axes; a length that the sample lacks keeps its first coordinates."""
    size = unit.shape[1]
    out = np.zeros((len(unit), GRID_AXES))
    leading = unit @ axes.get(size, np.eye(size)[:, :GRID_AXES])
    out[:, :leading.shape[1]] = leading
    return out


def _gap(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> float:
    return float((np.maximum(0, np.maximum(low_b - high_a, low_a - high_b)) ** 2).sum())


def _tile_groups(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row that each row and each column of a tile of links is connected to."""
    rows, columns = np.arange(len(hit)), np.full(hit.shape[1], len(hit))
    while True:
        columns = np.minimum(columns, np.where(hit, rows[:, None], len(hit)).min(axis=0))
        next_rows = np.minimum(rows, np.where(hit, columns[None, :], len(hit)).min(axis=1))
        if (next_rows == rows).all():
            return rows, columns
        rows = next_rows


def _join(a: dict, b: dict, radius: float, least_cosine: float, out: list) -> None:
    """Join two intervals of the order: skip them if their boxes lie apart, else halve the longer one."""
    if _gap(a["place"].min(axis=0), a["place"].max(axis=0), b["place"].min(axis=0), b["place"].max(axis=0)) > radius ** 2:
        return
    longer = a if len(a["node"]) >= len(b["node"]) else b
    if len(longer["node"]) > TILE_ROWS:
        half = len(longer["node"]) // 2
        for part in ({k: v[:half] for k, v in longer.items()}, {k: v[half:] for k, v in longer.items()}):
            _join(*((part, b) if longer is a else (a, part)), radius, least_cosine, out)
        return
    hit = (a["unit"] @ b["unit"].T >= least_cosine) & (a["node"][:, None] != b["node"][None, :])
    if hit.any():
        rows, columns = _tile_groups(hit)
        linked, reached = hit.any(axis=1), hit.any(axis=0)
        out.append((a["node"][linked], a["node"][rows[linked]], (hit @ b["copies"])[linked]))
        out.append((b["node"][reached], a["node"][columns[reached]], (a["copies"] @ hit)[reached]))


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of equal label with at least ``least_cosine``.

    Returns one row for each vector: vec_id, n_links (other vectors linked to it),
    component_id (the smallest vec_id that links reach) and kept (whether it is that
    one). Vectors with a null label or without a direction link with nothing, as do
    vectors of different lengths. Equal vectors are compared once and counted fully.

    Unit vectors are sorted by the cells of a grid on their leading principal axes,
    as wide as the largest distance of a link, and cut into sequences. Sequences
    whose boxes lie further apart than that are never brought together.
    """
    radius = float(np.sqrt(2 - 2 * least_cosine)) * (1 + 1e-9)
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("int").alias("label"))
    valid = rows.where(F.col("label").isNotNull() & usable("embedding"))
    distinct = stored(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    axes = principal_axes(distinct)

    @F.pandas_udf("array<int>")
    def cells(embedding: pd.Series) -> pd.Series:
        return embedding.map(lambda v: np.floor(_projected(_unit([v]), axes)[0] / radius).astype(np.int32))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for (label, dims), group in batch.groupby(["label", "dims"], sort=False):
                for start in range(0, len(group), SEQUENCE_ROWS):
                    part = group.iloc[start:start + SEQUENCE_ROWS]
                    matrix = np.array(list(part["embedding"]), dtype=np.float32)
                    place = _projected(_unit(matrix), axes)
                    made.append((label, dims, part["node"].iloc[0], place.min(axis=0), place.max(axis=0),
                                 part["node"].to_numpy(), part["copies"].to_numpy(), matrix.tobytes()))
            yield pd.DataFrame(made, columns=["label", "dims", "sequence", "low", "high", "nodes", "copies", "vectors"])

    order = ["label", "dims", *(F.col("cells")[k] for k in range(GRID_AXES)), "node"]
    gridded = distinct.withColumns({"dims": F.size("embedding"), "cells": cells("embedding")})
    sequences = stored(gridded.repartitionByRange(*order).sortWithinPartitions(*order).drop("cells").mapInPandas(cut, SEQUENCES), "sequences")

    first_cells = F.sequence(F.floor(F.col("low")[0] / radius), F.floor(F.col("high")[0] / radius) + 1)
    boxes = sequences.select("label", "dims", "sequence", "low", "high", F.explode(first_cells).alias("cell"))
    a, b = boxes.alias("a"), boxes.alias("b")
    apart = sum(F.pow(F.greatest(F.lit(0.0), F.col("b.low")[k] - F.col("a.high")[k], F.col("a.low")[k] - F.col("b.high")[k]), 2)
                for k in range(GRID_AXES))
    near = (a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.dims") == F.col("b.dims"))
                   & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.sequence") <= F.col("b.sequence")))
            .where(apart <= radius ** 2)
            .select(F.col("a.sequence").alias("left"), F.col("b.sequence").alias("right")).distinct())
    content = F.struct("dims", "nodes", "copies", "vectors")
    pairs = (near.join(sequences.select(F.col("sequence").alias("left"), content.alias("a")), "left")
             .join(sequences.select(F.col("sequence").alias("right"), content.alias("b")), "right"))

    def interval(row: dict) -> dict:
        unit = _unit(np.frombuffer(row["vectors"], dtype=np.float32).reshape(-1, row["dims"]))
        return {"node": np.asarray(row["nodes"]), "copies": np.asarray(row["copies"]), "unit": unit, "place": _projected(unit, axes)}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right, one, other in zip(batch["left"], batch["right"], batch["a"], batch["b"]):
                found: list = []
                _join(interval(one), interval(other), radius, least_cosine, found)
                if left == right:  # each link is met from both ends already
                    found[1::2] = [(node, group, 0 * links) for node, group, links in found[1::2]]
                if found:
                    node, group, links = (np.concatenate(column) for column in zip(*found))
                    yield pd.DataFrame({"node": node, "group": group, "links": links})

    links = stored(pairs.mapInPandas(compare, "node bigint, group bigint, links bigint"), "vector-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = (distinct.join(counts, "node", "left").join(connected_components(links.select("node", "group")), "node", "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    linked = valid.join(members, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(F.col("label").isNull() | ~usable("embedding")).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
