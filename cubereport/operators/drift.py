"""How far each delivery's values have drifted from those of all earlier ones.

Every batch is summarised once: for each series the number of its finite values and
a quantile sketch of them. Sketches merge, so a new batch is compared with all
earlier ones without reading their rows again.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubereport.functions import labels
from cubereport.sinks.files import FileSystem

SERIES = ["VAR_ID", "VAR_UNIT"]
SUMMARY_SCHEMA = "batch_id bigint, VAR_ID string, VAR_UNIT string, n bigint, sketch binary"
# Size of a sketch: its ranks are off by some 0.3 % (20 kB at most).
SKETCH_SIZE = 1000
# Two distributions are compared by this many quantiles of each, which is off by 1 / STEPS at most.
STEPS = 200


def summarise(batches: DataFrame) -> DataFrame:
    """Number and sketch of the finite values of every series in every batch."""
    return (batches.select("batch_id", *[labels.trim_ascii(c).alias(c) for c in SERIES], "value").where(labels.is_finite("value"))
            .groupBy("batch_id", *SERIES).agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")))


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """The stored summaries; none if there is no table yet."""
    if not FileSystem(spark, table).exists(table):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(posixpath.join(table, "load-*"))


def store_summaries(batches: DataFrame, table: str) -> None:
    """Summarise the batches that ``table`` does not hold yet and add them to it in one step."""
    spark = batches.sparkSession
    known = read_summaries(spark, table).select("batch_id").distinct()
    name = uuid.uuid4().hex
    staging = posixpath.join(table, f".load-{name}")
    summarise(batches.join(known, "batch_id", "left_anti")).write.parquet(staging)
    FileSystem(spark, table).replace(staging, posixpath.join(table, f"load-{name}"))


def largest_gap(a: str, b: str) -> Column:
    """The largest difference between the shares of values up to any number, from two sorted lists of quantiles.

    Each value takes its side one step up. Steps at one number count together.
    """
    steps = F.array_sort(F.concat(*[F.transform(side, lambda x: F.struct(x.alias("at"), F.lit(up).alias("up"))) for side, up in ((a, 1), (b, -1))]))
    start = F.struct(F.lit(0).alias("ahead"), F.lit(float("-inf")).alias("at"), F.lit(0).alias("most"))
    return F.aggregate(steps, start, lambda so_far, step: F.struct(
        (so_far["ahead"] + step["up"]).alias("ahead"), step["at"].alias("at"),
        F.when(step["at"] > so_far["at"], F.greatest(so_far["most"], F.abs(so_far["ahead"]))).otherwise(so_far["most"]).alias("most")),
        lambda end: end["most"] / STEPS)


def value_drift(summaries: DataFrame) -> DataFrame:
    """Each batch's values of a series against those of all lower batches together.

    ``drift`` is the largest difference, over all numbers, between the shares of
    values up to that number.
    """
    before = Window.partitionBy(*SERIES).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    compared = summaries.withColumns({"n_before": F.sum("n").over(before),
                                      "earlier": F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(before)}).where("n_before > 0")
    shares = F.array(*[F.lit(k / STEPS) for k in range(1, STEPS + 1)])
    quantiles = {side: F.kll_sketch_get_quantile_double(side, shares) for side in ("sketch", "earlier")}
    return compared.withColumns(quantiles).select("batch_id", *SERIES, "n", "n_before", largest_gap("sketch", "earlier").alias("drift"))
