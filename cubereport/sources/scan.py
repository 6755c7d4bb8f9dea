"""Reading model-output cubes with declared schemas.

A cube export comes in one of three layouts:

* ``labelled``: named columns ``ALLRUN`` (optional), ``VAR_ID`` ... ``ALLSCEN3``,
  ``ScenYear`` (or ``Year``) and ``value`` (or ``Value``);
* ``unlabelled``: nine ``uni_*`` label columns and a value, bound by position;
* ``legacy``: eleven columns bound by position, the second a throwaway tag.

The layout is detected from the column names in the file footer (or the CSV
header) and the data is then read with a declared schema, labels as text and
the measure as double, so that no type is inferred from the data.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubereport.functions import codes

LABELLED = "labelled"
UNLABELLED = "unlabelled"
LEGACY = "legacy"

# Columns of the delivery-batch export that precede the labelled cube columns.
BATCH_COLUMNS = (("batch_id", T.LongType()), ("delivered_at", T.TimestampType()))

# Column names of the older export, after naming by position.
LEGACY_NAMES = (
    "ALLRUN", "TAG", "VAR_ID", "VAR_UNIT", "ANYREGION", "ITEM_AG",
    "ALLSCEN1", "ALLSCEN2", "ALLSCEN3", "Year", "Value",
)

# Value column names: these are read as double, every other column as text.
VALUE_NAMES = ("value", "Value")


class CubeReadError(RuntimeError):
    """Raised when a cube export cannot be read."""


class MissingColumnsError(ValueError):
    """Raised when a cube lacks some of the nine core columns."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("cube is missing core columns: " + ", ".join(missing))


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lower = path.rstrip("/").lower()
    if lower.endswith(".csv") or lower.endswith(".csv.gz"):
        return "csv"
    return "parquet"


def raw_columns(spark: SparkSession, path: str, fmt: str | None = None) -> list[str]:
    """Column names of an export, read from the Parquet footer or CSV header only."""
    fmt = _format_of(path, fmt)
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    return spark.read.format(fmt).load(path).columns


def declared_schema(columns: list[str], types: dict[str, T.DataType] | None = None) -> T.StructType:
    """Schema for ``columns``: values double, given overrides, everything else text."""
    types = types or {}
    fields = []
    for name in columns:
        if name in types:
            dtype = types[name]
        elif name in VALUE_NAMES:
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def read_declared(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    types: dict[str, T.DataType] | None = None,
) -> DataFrame:
    """Read an export and give its columns the types declared for their names.

    Files may store a label as a number or a value as text; a value that does not
    read as a number becomes NULL.
    A failure to read is re-raised as ``CubeReadError`` with the path.
    """
    fmt = _format_of(path, fmt)
    try:
        columns = raw_columns(spark, path, fmt)
        if not types:
            types = dict(BATCH_COLUMNS) if "batch_id" in columns else None
        schema = declared_schema(columns, types)
        reader = spark.read
        if fmt == "csv":
            reader = (reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
                      .option("header", True).option("escape", '"')
                      .option("multiLine", True).option("mode", "FAILFAST"))
        df = reader.format(fmt).load(path)
        return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) if df.schema[f.name].dataType != f.dataType
                           else f"`{f.name}`" for f in schema])
    except AnalysisException as exc:
        raise CubeReadError(f"Failed to read {os.path.basename(path.rstrip('/'))}: {exc}") from exc


def detect_layout(columns: list[str]) -> str:
    """``unlabelled`` if the first nine names all start with ``uni_``, else ``labelled``."""
    first = columns[:9]
    if len(first) == 9 and all(c.startswith("uni_") for c in first):
        return UNLABELLED
    return LABELLED


def scan_symbol(
    spark: SparkSession,
    container: str,
    symbol: str = "OUTPUT_AG",
    fmt: str | None = None,
) -> DataFrame:
    """Load one named symbol of a result container exported as tabular files.

    The container is a folder holding one dataset per symbol, named after the
    symbol (``OUTPUT_AG``, ``output_ag``, optionally with a ``.parquet`` or
    ``.csv`` extension). A failure is re-raised as ``Failed to read <symbol>: ...``.
    """
    candidates = []
    for name in (symbol, symbol.lower()):
        for ext in ("", ".parquet", ".csv"):
            candidates.append(os.path.join(container, name + ext))
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for cand in candidates:
        jpath = jvm.org.apache.hadoop.fs.Path(cand)
        if jpath.getFileSystem(hconf).exists(jpath):
            try:
                return read_declared(spark, cand, fmt)
            except CubeReadError as exc:
                raise CubeReadError(f"Failed to read {symbol}: {exc.__cause__}") from exc
    raise CubeReadError(f"Failed to read {symbol}: no dataset for it under {container}")


def read_cube(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a labelled or unlabelled cube export with a declared schema."""
    return read_declared(spark, path, fmt)


def read_legacy_cube(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read an eleven-column older export with a declared schema."""
    return read_declared(spark, path, fmt)


def read_batches(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read delivered run outputs: ``batch_id``, ``delivered_at`` then the labelled cube."""
    return read_declared(spark, path, fmt, types=dict(BATCH_COLUMNS))


def batches_schema(spark: SparkSession, path: str, fmt: str | None = None) -> T.StructType:
    """Declared schema of a delivery-batch export, for streaming reads."""
    return declared_schema(raw_columns(spark, path, fmt), dict(BATCH_COLUMNS))


def read_report(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a report in the eight-column template, ``Year`` as int."""
    types = {"Year": T.IntegerType(), "Value": T.DoubleType()}
    return read_declared(spark, path, fmt, types=types)


REPORT_SCHEMA = T.StructType([
    T.StructField("Model", T.StringType()),
    T.StructField("Scenario", T.StringType()),
    T.StructField("Region", T.StringType()),
    T.StructField("Item", T.StringType()),
    T.StructField("Variable", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Unit", T.StringType()),
    T.StructField("Value", T.DoubleType()),
])
