"""The current content of every run, as a table with one partition a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubereport.operators import deliveries
from cubereport.sinks.files import FileSystem

PARTITION = "run"


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of the table, in the columns of the delivery export; none if there is no table yet."""
    if not FileSystem(spark, table).exists(table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.names)


def newer_deliveries(batches: DataFrame, current: DataFrame) -> DataFrame:
    """Each run's newest delivery in ``batches``, where ``current`` has none of the run or an older one."""
    def newest(rows: DataFrame) -> DataFrame:
        return deliveries.newest_first(deliveries.batch_summary(rows))

    held = newest(current).select("ALLRUN", F.struct("delivered_at", "batch_id").alias("held"))
    return (newest(batches).join(held, "ALLRUN", "left")
            .where(F.col("held").isNull() | (F.struct("delivered_at", "batch_id") > F.col("held"))).drop("held"))


def update_current(batches: DataFrame, table: str) -> None:
    """Replace the partition of every run that ``batches`` has a newer delivery of; leave all others."""
    spark = batches.sparkSession
    newer = newer_deliveries(batches, read_current(spark, table, batches.schema)).checkpoint(eager=True)
    if newer.isEmpty():
        return
    # The prefix keeps an empty run label from becoming the partition of missing values.
    rows = batches.join(newer.select("ALLRUN", "batch_id"), ["ALLRUN", "batch_id"], "left_semi").select(
        *batches.columns, F.concat(F.lit("run-"), "ALLRUN").alias(PARTITION))
    (rows.hint("rebalance", PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(table))
