"""Validated ingestion of a cube export into typed, run-partitioned tables.

Accepted rows are stored typed in a table partitioned by run; rejected rows are
stored as given, with the reason, in a quarantine table also partitioned by run.
Both writes use dynamic partition overwrite, so re-ingesting a run replaces only
that run's partitions and leaves every other run untouched.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubereport.functions import codes, labels
from cubereport.operators import clean
from cubereport.sources import scan

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
RUN_KEY = "run_key"
MARKER = "run_marker"
NULL_LABEL = "null_label"
BAD_YEAR = "bad_year"

ACCEPTED_COLUMNS = ("ALLRUN", *codes.LABEL_COLUMNS, "Year", "Value")
ACCEPTED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("ALLRUN", *codes.LABEL_COLUMNS)]
    + [T.StructField("Year", T.IntegerType()), T.StructField("Value", T.DoubleType())]
)


def roles(columns: list[str]) -> dict[str, str]:
    """Map each cube role (ALLRUN, VAR_ID, ..., Year, Value) to its column in an export."""
    if scan.detect_layout(columns) == scan.UNLABELLED:
        return dict(zip(codes.POSITIONAL_NAMES, columns))
    mapping = {c: c for c in columns}
    for old, new in codes.LABELLED_RENAMES.items():
        if old in mapping:
            mapping[new] = mapping.pop(old)
    return mapping


def _typed(raw: DataFrame) -> dict[str, Column]:
    """The trimmed labels, year and value of an export's rows."""
    role = roles(raw.columns)
    missing = [c for c in ("ALLRUN", *codes.CORE_COLUMNS) if c not in role]
    if missing:
        raise scan.MissingColumnsError(missing)
    typed = {c: labels.trim_ascii(F.col(role[c]).cast("string")) for c in ("ALLRUN", *codes.LABEL_COLUMNS)}
    typed["ANYREGION"] = labels.region_alias(typed["ANYREGION"])
    typed["Year"] = labels.read_year(labels.trim_ascii(F.col(role["Year"]).cast("string")))
    typed["Value"] = F.col(role["Value"]).try_cast("double")
    return typed


def rejection(raw: DataFrame) -> Column:
    """Why ``validate`` rejects a row of ``raw``; NULL for accepted ones."""
    typed = _typed(raw)
    any_null = F.lit(False)
    for c in codes.LABEL_COLUMNS:
        any_null = any_null | typed[c].isNull()
    return F.when(any_null, F.lit(NULL_LABEL)).when(typed["Year"].isNull(), F.lit(BAD_YEAR))


def validate(raw: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split an export into accepted typed rows and rejected raw rows with a reason.

    Labels are trimmed of space, tab, CR and LF, ``World`` becomes ``WLD`` and
    the year is read as a decimal number truncated to int. A row is rejected
    with ``null_label`` when one of the seven labels is NULL, otherwise with
    ``bad_year`` when its year does not read as an int. Columns in ``carry``
    lead the accepted rows unchanged.
    """
    typed, reason = _typed(raw), rejection(raw)
    accepted = raw.filter(reason.isNull()).select(*carry, *[typed[c].alias(c) for c in ACCEPTED_COLUMNS])
    rejected = raw.filter(reason.isNotNull()).select(*raw.columns, reason.alias("reason"))
    return accepted, rejected


def ingest(raw: DataFrame, folder: str) -> None:
    """Write accepted rows and the quarantine under ``folder``, both partitioned by trimmed run id.

    Each run of ``raw`` also gets a marker row in both tables, so that its old rows
    go even where it has no new ones.
    """
    run = labels.trim_ascii(F.col(roles(raw.columns)["ALLRUN"]).cast("string")).alias(RUN_KEY)
    runs = raw.select(run).distinct().withColumn(MARKER, F.lit(True))
    accepted, rejected = validate(raw)
    accepted = accepted.withColumn(RUN_KEY, F.col("ALLRUN"))
    for rows, name in ((accepted, ACCEPTED), (rejected.select("*", run), QUARANTINE)):
        (rows.withColumn(MARKER, F.lit(False)).unionByName(runs, allowMissingColumns=True)
         .hint("rebalance", RUN_KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(RUN_KEY).parquet(posixpath.join(folder, name)))


def _rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    marked = T.StructType([*schema.fields, T.StructField(MARKER, T.BooleanType())])
    return spark.read.schema(marked).parquet(path).filter(~F.col(MARKER))


def ingest_export(spark: SparkSession, path: str, folder: str) -> None:
    """Read an export with a declared schema, detect its layout and ingest it."""
    raw = scan.read_cube(spark, path)
    clean.check_core(clean.rename_present(clean.name_unlabelled(raw)))
    ingest(raw, folder)


def read_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted-rows table, columns in their canonical order."""
    return _rows(spark, posixpath.join(folder, ACCEPTED), ACCEPTED_SCHEMA).select(*ACCEPTED_COLUMNS)


def read_quarantine(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The quarantine table with the export's raw columns in their original order."""
    schema = scan.declared_schema(columns)
    schema = schema.add("reason", T.StringType())
    return _rows(spark, posixpath.join(folder, QUARANTINE), schema).select(*columns, "reason")
