"""Bring stated queries together with all rows of a vector table, in cells of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows and queries that meet in one cell, on average; one task holds a cell in memory.
CELL_ROWS = 8192
CELL_QUERIES = 65_536
# Products of queries and rows that a task looks at together.
TILE = 1 << 21


def finite(embedding: str) -> Column:
    """Whether a vector has components, none of them null or non-finite."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & (F.size(embedding) > 0), F.lit(False))


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table, all of one length, in double precision."""
    return pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64).reshape(len(table), -1)


def once_by_id(table: pa.Table) -> pa.Table:
    """The rows in the order of vec_id, one for each: that with the least label, then the least content hash."""
    order = [(c, "ascending") for c in ("vec_id", "label", "content") if c in table.column_names]
    table = table.sort_by(order)
    ids = table["vec_id"].to_numpy()
    return table.filter(pa.array(np.concatenate([np.ones(min(1, len(ids)), bool), ids[1:] != ids[:-1]])))


def _parts(rows: DataFrame, zone: list[str], size: int, name: str) -> DataFrame:
    return rows.groupBy(*zone).agg(F.ceil(F.count("*") / size).cast("int").alias(name))


def meet(queries: DataFrame, rows: DataFrame, zone: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``compare`` with queries and rows that agree in the columns ``zone``.

    Both have a column vec_id. There are at most a few thousand zones; their sizes
    are broadcast. However large a zone, its rows are dealt by a hash of
    the id into parts, as are its queries, and each part of the queries meets each
    part of the rows in a cell of its own. Rows that share an id stay together.
    """
    sizes = _parts(rows, zone, CELL_ROWS, "row_parts").join(_parts(queries, zone, CELL_QUERIES, "query_parts"), zone)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        here = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts")).cast("int")
        named_anew = side.select(*[F.col(c).alias(c) for c in side.columns])  # both sides may come from one table
        return (named_anew.join(F.broadcast(sizes), zone).withColumn(f"{own}_part", here)
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                .drop("row_parts", "query_parts"))

    def cell(some_queries: pa.Table, some_rows: pa.Table) -> pa.Table:
        return compare(once_by_id(some_queries), once_by_id(some_rows))

    key = [*zone, "row_part", "query_part"]
    return (dealt(queries, "query", "row").groupBy(*key).cogroup(dealt(rows, "row", "query").groupBy(*key)).applyInArrow(cell, schema))
