"""A published report table that keeps every version of every scenario.

A publication is the standard report of one delivery: one run's rows in one batch.
It replaces the scenarios that it reports, whole, and leaves all others. The table's
folder holds

* ``rows``: report rows, with the delivery that published them, one folder a load;
* ``log``: one row for each delivery and scenario that it replaced, one folder a load.

A load writes its rows first and then puts its log in place by renaming one folder.
Until then nobody reads its rows, so a load that fails leaves the table unchanged.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubereport.functions import codes
from cubereport.operators import clean, report
from cubereport.plans import reports
from cubereport.plans.profiles import STANDARD
from cubereport.sinks.files import FileSystem

ROWS, LOG = "rows", "log"
RUN, DELIVERY = "published_run", ["batch_id", "published_run"]
ROWS_SCHEMA = ("batch_id bigint, published_run string, Model string, Scenario string, Region string, Item string, "
               "Variable string, Year int, Unit string, Value double, load string")
LOG_SCHEMA = "batch_id bigint, published_run string, delivered_at timestamp, Scenario string, rows bigint, load string"


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """Every publication: its delivery, and each scenario that it replaced (NULL, with 0 rows, if none)."""
    path = posixpath.join(table, LOG)
    if not FileSystem(spark, path).exists(path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _load(rows: DataFrame, publications: DataFrame, table: str) -> None:
    """Write ``rows``, count them by scenario and then log all ``publications`` in one step."""
    spark, load = rows.sparkSession, uuid.uuid4().hex
    data = posixpath.join(table, ROWS, f"load={load}")
    rows.select(*DELIVERY, *codes.TEMPLATE_COLUMNS).write.parquet(data)
    written = spark.read.schema(ROWS_SCHEMA).parquet(data).groupBy(*DELIVERY, "Scenario").agg(F.count("*").alias("rows"))
    p, w = publications.alias("p"), written.alias("w")
    same = F.col("p.batch_id").eqNullSafe(F.col("w.batch_id")) & F.col(f"p.{RUN}").eqNullSafe(F.col(f"w.{RUN}"))
    log = p.join(w, same, "left").select("p.batch_id", f"p.{RUN}", "p.delivered_at", "w.Scenario", F.coalesce("w.rows", F.lit(0)).alias("rows"))
    fs, staging = FileSystem(spark, table), posixpath.join(table, f".log-{load}")
    log.write.parquet(staging)
    fs.mkdirs(posixpath.join(table, LOG))
    fs.replace(staging, posixpath.join(table, LOG, f"load={load}"))


def start_table(content: DataFrame, table: str) -> None:
    """Begin a table in an empty folder with the rows of a report that no delivery published."""
    nobody = {"batch_id": F.lit(None).cast("bigint"), RUN: F.lit(None).cast("string")}
    publication = content.sparkSession.range(1).select(*[c.alias(n) for n, c in nobody.items()], F.lit(None).cast("timestamp").alias("delivered_at"))
    _load(content.withColumns(nobody), publication, table)


def due_publications(batches: DataFrame, log: DataFrame) -> DataFrame:
    """The deliveries that are still to be published: those not in the log nor older than one before them."""
    given = batches.groupBy("batch_id", F.col("ALLRUN").alias(RUN)).agg(F.max("delivered_at").alias("delivered_at"))
    done = log.where("batch_id is not null").select(*DELIVERY, "delivered_at").distinct()
    every = given.join(done, DELIVERY, "left_anti").withColumn("due", F.lit(True)).unionByName(done.withColumn("due", F.lit(False)))
    before = Window.partitionBy(RUN).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max("delivered_at").over(before)
    return (every.withColumn("newest", newest).where(F.col("due") & F.coalesce(F.col("delivered_at") >= F.col("newest"), F.lit(True)))
            .select(*DELIVERY, "delivered_at"))


def publish_deliveries(batches: DataFrame, table: str) -> None:
    """Publish every delivery of ``batches`` that the table does not have yet.

    All reports are built in one job, each from its own delivery's rows alone. Which
    version is the latest follows from the order of the deliveries (batch_id, then
    run), not from the order in which they are loaded. Doing it again adds nothing.
    """
    due = due_publications(batches, read_log(batches.sparkSession, table)).checkpoint(eager=True)
    if due.isEmpty():
        return
    own = batches.withColumn(RUN, F.col("ALLRUN")).join(due.select(*DELIVERY), DELIVERY, "left_semi")
    cube = clean.clean_cube(own.drop("delivered_at"), clean.ASCII, carry=DELIVERY)
    shaped = report.stamp_model(report.scenario_label(reports.rule_rows(cube))).select(
        *DELIVERY, "Model", "Scenario", F.col("ANYREGION").alias("Region"), F.col("ITEM_AG").alias("Item"),
        F.col("VAR_ID").alias("Variable"), "Year", F.col("VAR_UNIT").alias("Unit"), "Value")
    _load(reports.filter_report(shaped, STANDARD), due, table)


def _numbered(spark: SparkSession, table: str) -> DataFrame:
    order = Window.partitionBy("Scenario").orderBy(F.asc_nulls_first("batch_id"), F.asc_nulls_first(RUN))
    return read_log(spark, table).where("rows > 0").withColumns({
        "version": F.row_number().over(order).cast("bigint"), "replaced_run": F.lag(RUN).over(order)})


def versions(spark: SparkSession, table: str) -> DataFrame:
    """Every version of every scenario, what published it and which run it replaced."""
    return _numbered(spark, table).select("Scenario", "version", F.col(RUN).alias("ALLRUN"), "batch_id", "replaced_run", "rows")


def read_version(spark: SparkSession, table: str, batch_id: int | None = None) -> DataFrame:
    """The published report after all deliveries up to ``batch_id``, or after all there are."""
    log = read_log(spark, table).where("rows > 0")
    if batch_id is not None:
        log = log.where(F.col("batch_id").isNull() | (F.col("batch_id") <= batch_id))
    latest = log.groupBy("Scenario").agg(F.max(F.struct("batch_id", RUN, "load")).alias("v")).select("Scenario", "v.*").alias("v")
    rows = spark.read.schema(ROWS_SCHEMA).parquet(posixpath.join(table, ROWS)).alias("r")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"v.{c}")) for c in ("load", "Scenario", *DELIVERY)]
    return rows.join(latest, same[0] & same[1] & same[2] & same[3], "left_semi").select(*codes.TEMPLATE_COLUMNS)
