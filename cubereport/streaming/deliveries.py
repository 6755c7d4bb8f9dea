"""Structured Streaming jobs over delivery batches as they arrive.

Delivery batches land as files in a folder and are read with ``readStream``. A
delivery may span any number of files and micro-batches. Each micro-batch is
handled by a ``foreachBatch`` function that writes its rows below its own
micro-batch id, so a further part of a delivery adds rows, and a micro-batch that
is replayed after a failure rewrites its own rows only.

Which delivery of a run is current (latest ``delivered_at``, ties to the highest
``batch_id``) is decided on summaries with one row per delivery. Parts of older
deliveries are not stored; what a newer delivery supersedes is skipped by readers,
which prune its partitions.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubereport.functions import codes, labels
from cubereport.operators import clean, deliveries, report, rules
from cubereport.plans import ingest, reports
from cubereport.plans.profiles import STANDARD
from cubereport.session import shared_dir
from cubereport.sinks.files import FileSystem
from cubereport.sources.scan import REPORT_SCHEMA

STATE = "state"
CURRENT = "current"
PIECES = "pieces"
LABELS = "labels"
REPORT = "report"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"

STATE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("ALLRUN", T.StringType()),
])

# Column holding the raw run id of report pieces, and partition columns.
RUN_KEY = "run_key"
MICRO_BATCH = "micro_batch"
SENTINEL = "sentinel"


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    """Replace the partitions that ``df`` holds, each gathered into few files first."""
    (df.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    return FileSystem(spark, path).exists(path)


def read_state(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """Per run, the newest delivery seen (in micro-batches earlier than ``before``)."""
    path = posixpath.join(folder, STATE)
    if not _exists(spark, path):
        return spark.createDataFrame([], STATE_SCHEMA)
    seen = spark.read.schema(STATE_SCHEMA.add(MICRO_BATCH, T.LongType())).parquet(path)
    return deliveries.newest_first(seen if before is None else seen.filter(F.col(MICRO_BATCH) < before))


def standing_deliveries(micro: DataFrame, state: DataFrame) -> DataFrame:
    """The newest delivery of each run in ``micro``, unless a newer one is in ``state``."""
    candidates = deliveries.newest_first(deliveries.batch_summary(micro))
    s = state.select("ALLRUN", F.struct("delivered_at", "batch_id").alias("applied"))
    return (candidates.join(s, "ALLRUN", "left")
            .filter(F.col("applied").isNull()
                    | (F.struct("delivered_at", "batch_id") >= F.col("applied")))
            .select("batch_id", "delivered_at", "ALLRUN").checkpoint(eager=True))


class CurrentCubeUpsert:
    """``foreachBatch`` function keeping the current content of every run.

    ``folder/current`` holds rows, twelve columns unchanged, partitioned by delivery
    and micro-batch; ``folder/state`` the newest delivery per run and micro-batch.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def apply(self, rows: DataFrame, standing: DataFrame, epoch_id: int) -> None:
        _overwrite(rows.withColumn(MICRO_BATCH, F.lit(epoch_id)), posixpath.join(self.folder, CURRENT), "batch_id", MICRO_BATCH)

    def finish(self, standing: DataFrame) -> None:
        """What remains to be done once the state names the new deliveries."""

    def __call__(self, micro: DataFrame, epoch_id: int) -> None:
        spark = micro.sparkSession
        shared_dir(spark)
        standing = standing_deliveries(micro, read_state(spark, self.folder, epoch_id))
        if standing.isEmpty():
            return
        self.apply(micro.join(standing.select("batch_id"), "batch_id", "left_semi"), standing, epoch_id)
        _overwrite(standing.withColumn(MICRO_BATCH, F.lit(epoch_id)), posixpath.join(self.folder, STATE), MICRO_BATCH)
        self.finish(standing)


def read_current(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The current content of every run, columns in their export order."""
    rows = spark.read.schema(schema).parquet(posixpath.join(folder, CURRENT))
    return rows.join(read_state(spark, folder).select("batch_id"), "batch_id", "left_semi").select(*schema.names)


class ReportUpsert(CurrentCubeUpsert):
    """``foreachBatch`` function maintaining the standard report.

    Each delivery contributes its plain report rows and its share of every total
    (per-cell partial sums), both in ``folder/pieces``. ``folder/labels`` lists the
    scenarios of each delivery. After each micro-batch the scenarios that its runs
    report, or reported before, are put together again and replaced in
    ``folder/report``. Only the pieces of current deliveries with such a scenario are
    read for it. A sentinel row makes sure that a scenario is replaced even when it
    has no row left.
    """

    def apply(self, rows: DataFrame, standing: DataFrame, epoch_id: int) -> None:
        keyed = rows.withColumns({RUN_KEY: F.col("ALLRUN"), "delivery": F.col("batch_id")}).drop("batch_id", "delivered_at")
        cube = clean.clean_cube(keyed, clean.ASCII, carry=(RUN_KEY, "delivery"))
        matched = rules.match_rules(cube, rules.report_rules(STANDARD.general_variables), STANDARD.gas_divisor)
        keys = standing.select(F.col("ALLRUN").alias(RUN_KEY), F.col("batch_id").alias("delivery"))
        pieces = report.union_fill([rules.plain_rows(matched).withColumn("total", F.lit(False)),
                                    rules.summed_rows(matched).withColumn("total", F.lit(True)), keys])
        _overwrite(pieces.withColumn(MICRO_BATCH, F.lit(epoch_id)).select(*PIECE_SCHEMA.names),
                   posixpath.join(self.folder, PIECES), "delivery", MICRO_BATCH)
        # Read back by micro-batch, so that the rules are not applied again. A delivery without rows has a NULL label.
        written = self.pieces(rows.sparkSession).filter(F.col(MICRO_BATCH) == epoch_id)
        label = F.when(F.col("total").isNotNull(), F.col("label")).alias("label")
        _overwrite(written.select(RUN_KEY, "delivery", label, MICRO_BATCH).distinct(), posixpath.join(self.folder, LABELS), MICRO_BATCH)

    def pieces(self, spark: SparkSession) -> DataFrame:
        stored = spark.read.schema(PIECE_SCHEMA).parquet(posixpath.join(self.folder, PIECES))
        return stored.withColumn("label", labels.scenario_label(*report.ALL_PARTS))

    def finish(self, standing: DataFrame) -> None:
        spark = standing.sparkSession
        known = spark.read.schema(LABEL_SCHEMA).parquet(posixpath.join(self.folder, LABELS)).filter(F.col("label").isNotNull())
        runs = standing.select(F.col("ALLRUN").alias(RUN_KEY))
        touched = known.join(runs, RUN_KEY, "left_semi").select("label").distinct().checkpoint(eager=True)
        current = read_state(spark, self.folder).select(F.col("batch_id").alias("delivery"))
        needed = known.join(touched, "label", "left_semi").join(current, "delivery", "left_semi").select("delivery").distinct()
        # Given as values, they select partitions; there are no more of them than of the partitions that Spark lists.
        rows = (self.pieces(spark).filter(F.col("delivery").isin([r[0] for r in needed.collect()]) & F.col("total").isNotNull())
                .join(touched, "label", "left_semi"))
        cells = list(rules.CELL_COLUMNS)
        totals = rows.filter("total").groupBy(*cells).agg(labels.strict_sum("Value").alias("Value"))
        shaped = report.shape_report(rows.filter("not total").select(*cells, "Value").unionByName(totals), codes.DEFAULT_MODEL)
        marked = reports.filter_report(shaped, STANDARD).withColumn(SENTINEL, F.lit(False)).unionByName(
            touched.select(F.col("label").alias("Scenario"), F.lit(True).alias(SENTINEL)), allowMissingColumns=True)
        _overwrite(marked, posixpath.join(self.folder, REPORT), "Scenario")


PIECE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in rules.CELL_COLUMNS[:7]]
    + [T.StructField("Year", T.IntegerType()), T.StructField("Value", T.DoubleType()),
       T.StructField("total", T.BooleanType()), T.StructField(RUN_KEY, T.StringType()),
       T.StructField("delivery", T.LongType()), T.StructField(MICRO_BATCH, T.LongType())]
)

LABEL_SCHEMA = f"{RUN_KEY} string, delivery bigint, label string, {MICRO_BATCH} bigint"


def read_report(spark: SparkSession, folder: str, model: str = codes.DEFAULT_MODEL,
                scenarios: Sequence[str] = ()) -> DataFrame:
    """The maintained standard report, for ``scenarios`` only if given."""
    schema = T.StructType([*REPORT_SCHEMA.fields, T.StructField(SENTINEL, T.BooleanType())])
    rows = spark.read.schema(schema).parquet(posixpath.join(folder, REPORT)).filter(~F.col(SENTINEL))
    return report.keep_scenarios(rows.withColumn("Model", F.lit(model)), scenarios).select(*codes.TEMPLATE_COLUMNS)


DAILY = "daily"


class DailyVolume:
    """``foreachBatch`` function keeping delivery summaries by micro-batch.

    Each micro-batch writes one row per delivery batch it holds a part of: the run,
    the UTC delivery day and the number of rows. A batch arriving late still counts
    in its own day. ``read_daily`` totals the summaries per day.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, micro: DataFrame, epoch_id: int) -> None:
        summary = deliveries.batch_summary(micro).withColumn("day", deliveries.delivery_day())
        _overwrite(summary.withColumn(MICRO_BATCH, F.lit(epoch_id)), posixpath.join(self.folder, DAILY), MICRO_BATCH)


DAILY_SCHEMA = T.StructType([
    T.StructField("ALLRUN", T.StringType()), T.StructField("delivered_at", T.TimestampType()),
    T.StructField("rows", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])


def read_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Batches, runs and rows delivered per UTC day, over every summary written so far."""
    summary = spark.read.schema(DAILY_SCHEMA).parquet(posixpath.join(folder, DAILY))
    return summary.groupBy("day").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("ALLRUN").alias("runs"),
        F.sum("rows").cast("long").alias("rows"),
    )


class IngestAppend:
    """``foreachBatch`` function validating every delivered row.

    Accepted rows (typed, with ``batch_id`` and ``delivered_at``) and rejected
    rows (as given, with a reason) are written below the micro-batch id, so a
    replayed micro-batch rewrites its own rows instead of appending them twice.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, micro: DataFrame, epoch_id: int) -> None:
        accepted, rejected = ingest.validate(micro, carry=("batch_id", "delivered_at"))
        for rows, name in ((accepted, ACCEPTED), (rejected, QUARANTINE)):
            _overwrite(rows.withColumn(MICRO_BATCH, F.lit(epoch_id)), posixpath.join(self.folder, name), MICRO_BATCH)


ACCEPTED_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("delivered_at", T.TimestampType())]
    + list(ingest.ACCEPTED_SCHEMA.fields)
)


def read_accepted(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(posixpath.join(folder, ACCEPTED)).select(
        *ACCEPTED_SCHEMA.names)


def read_quarantine(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("reason", T.StringType())])
    return spark.read.schema(full).parquet(posixpath.join(folder, QUARANTINE)).select(*full.names)


def delivery_stream(spark: SparkSession, source: str, schema: T.StructType,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Delivery batches read as a stream of Parquet files from ``source``.

    ``source`` is normally a landing folder; a single file is read through a
    glob matching only itself, as the file stream source lists folders.
    """
    fs = FileSystem(spark, source)
    if fs.is_file(source):
        source = source[:-1] + "[" + source[-1] + "]"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def run_stream(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process every available file with ``handler`` and stop (``availableNow``)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or ''} failed: {query.exception()}")
