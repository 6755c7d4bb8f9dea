"""Merging a new report into a published one, and comparing the two.

Both work by scenario: a report run republishes whole scenarios. The set of
scenarios of a report has one row per scenario label, so the anti join that
keeps the untouched published scenarios is broadcast by adaptive execution
whenever that set is small, and stays a sort-merge join when it is not.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubereport.functions import codes
from cubereport.sinks.files import FileSystem
from cubereport.sources.scan import REPORT_SCHEMA

DATA, VERSIONS = "data", "versions.json"
VERSION_SCHEMA = "Scenario string, version string"

KEY = ("Scenario", "Region", "Item", "Variable", "Year", "Unit")
RELATIVE_TOLERANCE = 1e-9


def upsert_by_scenario(published: DataFrame, new: DataFrame) -> DataFrame:
    """Published rows of scenarios absent from ``new``, unchanged, plus every row of ``new``."""
    scenarios = new.select("Scenario").distinct()
    kept = published.join(scenarios, "Scenario", "left_anti")
    cols = list(codes.TEMPLATE_COLUMNS)
    return kept.select(*cols).unionByName(new.select(*cols))


def _versions(spark: SparkSession, table: str) -> DataFrame:
    path = posixpath.join(table, VERSIONS)
    if not FileSystem(spark, path).exists(path):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).json(path)


def upsert_table(new: DataFrame, table: str) -> None:
    """Replace the scenarios of ``new`` in the published table in folder ``table``.

    The new rows are written beside the old ones under a version of their own. A
    small file names the valid version of each scenario; renaming a new one onto it
    is the switch, so a run that fails before leaves the table as it was. A first
    report creates the table.
    """
    spark = new.sparkSession
    version = "v" + uuid.uuid4().hex[:12]
    data = posixpath.join(table, DATA, f"version={version}")
    (new.select(*codes.TEMPLATE_COLUMNS).hint("rebalance", "Scenario")
     .write.partitionBy("Scenario").parquet(data))
    replaced = spark.read.schema(REPORT_SCHEMA).parquet(data).select("Scenario").distinct()
    valid = (_versions(spark, table).join(replaced, "Scenario", "left_anti")
             .unionByName(replaced.withColumn("version", F.lit(version))))
    _switch(valid, table)


def _switch(valid: DataFrame, table: str) -> None:
    """Put the list of valid versions in place in one step."""
    fs = FileSystem(valid.sparkSession, table)
    staging = posixpath.join(table, f".versions-{uuid.uuid4().hex[:12]}")
    valid.coalesce(1).write.json(staging)
    for part in fs.list_files(staging):
        fs.replace(part, posixpath.join(table, VERSIONS))
    fs.delete_own(staging)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """A published table: each scenario's valid version, columns in template order."""
    schema = T.StructType([*REPORT_SCHEMA.fields, T.StructField("version", T.StringType())])
    rows = spark.read.schema(schema).parquet(posixpath.join(table, DATA))
    return rows.join(_versions(spark, table), ["version", "Scenario"], "left_semi").select(*codes.TEMPLATE_COLUMNS)


def _values(side: str):
    """Values of one side of a key, NULLs first, ascending, NaN last."""
    tagged = F.when(F.col("side") == F.lit(side), F.struct(F.col("Value").alias("v")))
    return F.sort_array(F.transform(F.collect_list(tagged), lambda s: s["v"]))


def _equal(a, b):
    """Equal within the tolerance if both are finite; NULL, NaN and infinities equal only themselves."""
    size = F.greatest(F.abs(a), F.abs(b))
    close = (size < float("inf")) & (F.abs(a - b) <= RELATIVE_TOLERANCE * size)
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def diff_vs_published(published: DataFrame, new: DataFrame) -> DataFrame:
    """Key-by-key comparison of ``new`` with ``published`` for the scenarios of ``new``."""
    scenarios = new.select("Scenario").distinct()
    return compare_reports(published.join(scenarios, "Scenario", "left_semi"), new)


def compare_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows, values and status (added, removed, same, changed) of every key of two reports.

    Both sides are stacked with a side tag and grouped once by the key (NULL
    equal to NULL); there is no join of the two reports.
    """
    stacked = (old.select(*KEY, "Value", F.lit("old").alias("side"))
               .unionByName(new.select(*KEY, "Value", F.lit("new").alias("side"))))
    grouped = stacked.groupBy(*KEY).agg(
        F.count_if(F.col("side") == "old").alias("old_rows"),
        F.count_if(F.col("side") == "new").alias("new_rows"),
        _values("old").alias("old_values"),
        _values("new").alias("new_values"),
    )
    same = (F.size("old_values") == F.size("new_values")) & F.forall(
        F.zip_with("old_values", "new_values", _equal), lambda x: x)
    status = (F.when(F.col("old_rows") == 0, F.lit("added"))
              .when(F.col("new_rows") == 0, F.lit("removed"))
              .when(same, F.lit("same"))
              .otherwise(F.lit("changed")))
    return grouped.withColumn("status", status)
