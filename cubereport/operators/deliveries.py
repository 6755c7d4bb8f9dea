"""Delivered run outputs: current content, late arrivals, volume and restatements.

A delivery batch holds all rows of one run. A run can be delivered again; its
current content is the delivery with the latest ``delivered_at`` (ties: the
highest ``batch_id``). Older deliveries can arrive late, with a higher id.

Decisions are taken on the per-batch summary (one row per batch, tiny compared
with the rows) and applied to the rows with a semi join on ``batch_id``.
Adaptive execution broadcasts the summary side when its measured size allows
and falls back to a skew-aware sort-merge join when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUBE_COLUMNS = ("ALLRUN", "VAR_ID", "VAR_UNIT", "ANYREGION", "ITEM_AG",
                "ALLSCEN1", "ALLSCEN2", "ALLSCEN3", "ScenYear", "value")
RAW_CELL = ("VAR_ID", "VAR_UNIT", "ANYREGION", "ITEM_AG", "ALLSCEN1", "ALLSCEN2", "ALLSCEN3", "ScenYear")


def batch_summary(batches: DataFrame) -> DataFrame:
    """One row per batch: ``batch_id``, ``ALLRUN``, ``delivered_at`` and its row count."""
    return batches.groupBy("batch_id", "ALLRUN", "delivered_at").agg(F.count(F.lit(1)).alias("rows"))


def newest_first(summary: DataFrame) -> DataFrame:
    """Per run, the current batch: latest ``delivered_at``, ties to the highest ``batch_id``."""
    order = F.struct("delivered_at", "batch_id")
    return summary.groupBy("ALLRUN").agg(
        F.max_by("batch_id", order).alias("batch_id"),
        F.max(order).alias("current"),
    ).select("ALLRUN", "batch_id", F.col("current.delivered_at").alias("delivered_at"))


def current_cube(batches: DataFrame) -> DataFrame:
    """Every row of each run's current batch, repeats kept, columns unchanged."""
    current = newest_first(batch_summary(batches)).select("batch_id")
    return batches.join(current, "batch_id", "left_semi").select(*batches.columns)


def late_deliveries(batches: DataFrame) -> DataFrame:
    """Batches that arrived after a newer delivery of the same run.

    The window runs over the per-batch summary, a few rows per run.
    """
    summary = batch_summary(batches)
    earlier = Window.partitionBy("ALLRUN").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = summary.withColumn("newest_seen_at", F.max("delivered_at").over(earlier))
    return seen.filter(F.col("newest_seen_at") > F.col("delivered_at")).select(
        "batch_id", "ALLRUN", "delivered_at", "newest_seen_at", "rows")


def delivery_day(ts: str = "delivered_at"):
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def deliveries_per_day(batches: DataFrame) -> DataFrame:
    """Batches, runs and rows delivered per UTC day.

    Distinct batches and runs are counted on the per-batch summary, so the
    distinct counts never see more than one row per batch.
    """
    summary = batch_summary(batches).withColumn("day", delivery_day())
    return summary.groupBy("day").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("ALLRUN").alias("runs"),
        F.sum("rows").cast("long").alias("rows"),
    )


def delivery_pairs(batches: DataFrame) -> DataFrame:
    """Each redelivered batch with the delivery of the same run just before it."""
    summary = batch_summary(batches)
    order = Window.partitionBy("ALLRUN").orderBy("delivered_at", "batch_id")
    return (
        summary.withColumn("previous_batch_id", F.lag("batch_id").over(order))
        .filter(F.col("previous_batch_id").isNotNull())
        .select("ALLRUN", "batch_id", "previous_batch_id")
    )


def restated_cells(batches: DataFrame) -> DataFrame:
    """Cells added, dropped, changed and unchanged by each redelivery of a run.

    A cell's value set in a batch is the set of its distinct values (NULL and
    NaN one member each). Rows are tagged with the comparisons that their batch
    belongs to, as the later or the earlier side, and three
    aggregations classify values, then cells, then comparisons. No value set is
    ever collected.
    """
    pairs = delivery_pairs(batches)
    sides = pairs.select("batch_id", F.col("batch_id").alias("pair"), F.lit(1).alias("later"), F.lit(0).alias("earlier")).unionByName(
        pairs.select(F.col("previous_batch_id").alias("batch_id"), F.col("batch_id").alias("pair"), F.lit(0).alias("later"), F.lit(1).alias("earlier")))
    per_value = batches.select("batch_id", *RAW_CELL, "value").join(sides, "batch_id").groupBy("pair", *RAW_CELL, "value").agg(
        F.max("later").alias("in_later"), F.max("earlier").alias("in_earlier"))
    per_cell = per_value.groupBy("pair", *RAW_CELL).agg(
        F.max("in_later").alias("in_later"),
        F.max("in_earlier").alias("in_earlier"),
        F.min(F.col("in_later") * F.col("in_earlier")).alias("all_shared"),
    )
    counts = per_cell.groupBy("pair").agg(
        F.count_if((F.col("in_later") == 1) & (F.col("in_earlier") == 0)).alias("cells_added"),
        F.count_if((F.col("in_later") == 0) & (F.col("in_earlier") == 1)).alias("cells_dropped"),
        F.count_if((F.col("in_later") == 1) & (F.col("in_earlier") == 1) & (F.col("all_shared") == 0))
        .alias("cells_changed"),
        F.count_if(F.col("all_shared") == 1).alias("cells_same"),
    )
    out = pairs.join(counts, pairs.batch_id == counts.pair, "left")
    return out.select(
        "ALLRUN", pairs.batch_id, "previous_batch_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("cells_added", "cells_dropped", "cells_changed", "cells_same")],
    )


def current_cube_labelled(batches: DataFrame) -> DataFrame:
    """The current content as a labelled cube export (batch columns dropped)."""
    return current_cube(batches).select(*CUBE_COLUMNS)

