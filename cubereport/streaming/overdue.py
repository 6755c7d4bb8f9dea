"""Watch a stream of deliveries for faulty runs that are not delivered again in time."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubereport.plans import ingest
from cubereport.sinks.files import FileSystem
from cubereport.streaming.deliveries import MICRO_BATCH

SEEN, NOTICES = "seen", "notices"
DAY_MICROS = 86_400_000_000
KEY = ["ALLRUN", "batch_id"]
SEEN_SCHEMA = f"ALLRUN string, batch_id bigint, delivered_at timestamp, rejected_rows bigint, {MICRO_BATCH} bigint"
REPORTED = ("delivered_at", "rejected_rows", "due_at", "corrected_at")
NOTICE_SCHEMA = ("ALLRUN string, batch_id bigint, delivered_at timestamp, rejected_rows bigint, due_at timestamp, "
                 f"corrected_at timestamp, overdue boolean, {MICRO_BATCH} bigint")


def overdue_runs(seen: DataFrame, days: int) -> DataFrame:
    """Faulty deliveries whose run had no newer one within ``days`` days, though that time is over.

    ``seen`` holds a row for each delivery or part of one. Time is that of the newest
    delivery. As no newer delivery lies within the time given, the next newer one is
    also the first after it: ``corrected_at``, NULL while there is none.
    """
    whole = seen.groupBy(*KEY).agg(F.max("delivered_at").alias("delivered_at"), F.sum("rejected_rows").alias("rejected_rows"))
    now = seen.agg(F.max(F.unix_micros("delivered_at"))).first()[0]
    later = Window.partitionBy("ALLRUN").orderBy(F.unix_micros("delivered_at")).rangeBetween(1, Window.unboundedFollowing)
    due = F.timestamp_micros(F.unix_micros("delivered_at") + days * DAY_MICROS)
    dated = whole.withColumns({"corrected_at": F.min("delivered_at").over(later), "due_at": due})
    in_time = F.coalesce(F.col("corrected_at") <= F.col("due_at"), F.lit(False))
    return dated.where((F.col("rejected_rows") > 0) & (F.unix_micros("due_at") < F.lit(now)) & ~in_time).select(*KEY, *REPORTED)


class OverdueRuns:
    """``foreachBatch`` function that gives notice of overdue corrections.

    ``folder/seen`` keeps one row for each delivery and micro-batch, ``folder/notices``
    what changed with each micro-batch: a delivery that has become overdue, one that was
    corrected after all, or one withdrawn (``overdue`` false) since a correction dated in
    time came in late. Both are written below the micro-batch's id and derived from
    earlier ones only, so a repeated micro-batch gives the same notices once.
    """

    def __init__(self, folder: str, days: int = 14):
        self.folder, self.days = folder, days

    def __call__(self, micro: DataFrame, epoch_id: int) -> None:
        spark = micro.sparkSession
        part = micro.groupBy(*KEY).agg(F.max("delivered_at").alias("delivered_at"),
                                       F.count_if(ingest.rejection(micro).isNotNull()).alias("rejected_rows"))
        seen = posixpath.join(self.folder, SEEN)
        part.write.mode("overwrite").parquet(posixpath.join(seen, f"{MICRO_BATCH}={epoch_id}"))
        known = spark.read.schema(SEEN_SCHEMA).parquet(seen).where(F.col(MICRO_BATCH) <= epoch_id)
        if known.isEmpty():
            return
        now = overdue_runs(known, self.days).withColumn("overdue", F.lit(True))
        before = read_overdue(spark, self.folder, epoch_id)
        withdrawn = before.join(now, KEY, "left_anti").withColumn("overdue", F.lit(False))
        told = before.select(*KEY, F.struct(*REPORTED).alias("told"))
        news = now.join(told, KEY, "left").where(~F.struct(*REPORTED).eqNullSafe(F.col("told"))).drop("told")
        news.unionByName(withdrawn).write.mode("overwrite").parquet(posixpath.join(self.folder, NOTICES, f"{MICRO_BATCH}={epoch_id}"))


def read_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every notice given so far, with the micro-batch that gave it."""
    path = posixpath.join(folder, NOTICES)
    if not FileSystem(spark, path).exists(path):
        return spark.createDataFrame([], NOTICE_SCHEMA)
    return spark.read.schema(NOTICE_SCHEMA).parquet(path)


def read_overdue(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The deliveries that are overdue by the latest notices (of micro-batches earlier than ``before``)."""
    notices = read_notices(spark, folder)
    if before is not None:
        notices = notices.where(F.col(MICRO_BATCH) < before)
    latest = notices.groupBy(*KEY).agg(F.max_by(F.struct(*REPORTED, "overdue"), MICRO_BATCH).alias("latest"))
    return latest.select(*KEY, "latest.*").where("overdue").select(*KEY, *REPORTED)
