"""CSV sinks for reports: one file, one dated file, or one file per scenario.

Spark writes the rows in parallel as header-less part files into a staging
folder next to the target; the parts are then streamed, in partition order,
behind one header line into a temporary file that is renamed onto the target in
one step. A reader never sees a partial file, a failed run leaves an earlier
file in place, and the user's output folder is never overwritten as a whole.

Assembling one report file is a sequential byte copy through the Spark driver
with a constant-size buffer; for very large outputs ``single_file=False`` keeps
the folder of part files instead. Per-scenario files are written whole by
Spark tasks and only renamed, but for very large scenarios. Files are read
back in parallel, however large.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubereport.functions import codes
from cubereport.sinks.files import FileSystem
from cubereport.sources.scan import REPORT_SCHEMA

CSV_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _split(path: str) -> tuple[str, str]:
    parent, name = posixpath.split(path.rstrip("/"))
    return parent or ".", name


def _assemble(spark: SparkSession, fs: FileSystem, target: str, header: str, parts: list[str]) -> None:
    parent, name = _split(target)
    tmp = posixpath.join(parent, f".{name}.{uuid.uuid4().hex[:12]}.tmp")
    fs.concat(tmp, header, parts)
    fs.replace(tmp, target)


def write_report(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a report as CSV with a header, minimal quoting and missing values empty.

    Quotes inside fields are doubled and leading or trailing white space is
    written as is. With ``single_file`` the result is exactly one file at
    ``path``; otherwise ``path`` is a folder of part files.
    """
    spark = df.sparkSession
    if not single_file:
        df.write.options(**{**CSV_WRITE_OPTIONS, "header": "true"}).mode("errorifexists").csv(path)
        return path
    fs = FileSystem(spark, path)
    parent, name = _split(path)
    fs.mkdirs(parent)
    staging = posixpath.join(parent, f".{name}.{uuid.uuid4().hex[:12]}.staging")
    try:
        df.write.options(**CSV_WRITE_OPTIONS).csv(staging)
        header = ",".join(df.columns) + "\n"
        _assemble(spark, fs, path, header, fs.list_files(staging))
    finally:
        if fs.exists(staging):
            fs.delete_own(staging)
    return path


def dated_name(label: str, suffix: str, date: _dt.date | None = None) -> str:
    """``<YYYYMMDD>_<label>_<suffix>.csv``; the date defaults to today."""
    day = (date or _dt.date.today()).strftime("%Y%m%d")
    return f"{day}_{label}_{suffix}.csv"


def write_dated_report(
    df: DataFrame, out_dir: str, label: str, suffix: str, date: _dt.date | None = None, single_file: bool = True
) -> str:
    """Create ``out_dir`` if absent and write the report there under its dated name.

    A rerun on the same day replaces that one file.
    """
    FileSystem(df.sparkSession, out_dir).mkdirs(out_dir)
    return write_report(df, posixpath.join(out_dir.rstrip("/"), dated_name(label, suffix, date)), single_file)


def _file_name():
    """Name of the file a row is read from (metadata gives it percent-encoded; ``+`` is protected before decoding)."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _odd_quotes():
    """1 for a line with an odd number of quotes: a quoted field with a line break begins or ends there."""
    return (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))) % 2


def _joined_records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The records below the header of CSV files with line breaks inside fields, in file order.

    Lines with an odd number of quotes come in pairs, one where a record is broken and one
    where it is whole again. Counting them, first by piece of a file and then within each
    piece, tells which lines belong together.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), _file_name().alias("file_name"), _odd_quotes().alias("odd"),
        F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("place"))
    earlier_pieces = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("file", "piece").agg(F.sum("odd").alias("n")).select(
        "file", "piece", F.coalesce(F.sum("n").over(earlier_pieces), F.lit(0)).alias("before"))
    earlier_lines = Window.partitionBy("file", "piece").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.join(pieces, ["file", "piece"]).select(
        "*", (F.col("before") + F.coalesce(F.sum("odd").over(earlier_lines), F.lit(0))).alias("breaks"),
        ((F.col("piece") == 0) & (F.count("*").over(earlier_lines) == 0)).alias("header"))
    whole = (F.col("odd") == 0) & (F.col("breaks") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("piece", "place", "value")))
    records = counted.groupBy("file", "file_name", F.when(whole, F.struct("piece", "place")).alias("line"),
                              F.when(~whole, F.floor(F.col("breaks") / 2)).alias("pair")).agg(
        F.max("header").alias("header"), F.min(F.struct("piece", "place")).alias("start"),
        F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("record"))
    return records.where(~F.col("header")).orderBy("file", "start").select("file_name", F.rtrim("record", F.lit("\r")).alias("record"))


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, **options: str) -> DataFrame:
    """Read CSV files with a header, large ones in many tasks; ``file_name`` is added to the columns of ``schema``.

    Spark splits files at line ends, which quoted fields may hold as well. Files with such
    fields are therefore read as lines, and their records are put together again.
    """
    options = {**CSV_READ_OPTIONS, **options}
    if spark.read.text(path).where(_odd_quotes() == 1).isEmpty():
        lines = spark.read.options(**{**options, "multiLine": "false"}).schema(schema).csv(path)
        return lines.select("*", _file_name().alias("file_name"))
    parsed = F.from_csv("record", F.lit(schema.toDDL()), {**options, "lineSep": "\n"})
    return _joined_records(spark, path).select(parsed.alias("row"), "file_name").select("row.*", "file_name")


def read_report_csv(spark: SparkSession, path: str | Sequence[str], file_name: bool = False) -> DataFrame:
    """Read a report CSV back with the template schema, empty fields as NULL; on demand with each row's file name."""
    rows = read_csv(spark, path, REPORT_SCHEMA)
    return rows if file_name else rows.drop("file_name")


# Per-scenario files in the older job's format: every text field quoted with
# inner quotes doubled, numbers unquoted, a missing value written NA.

def _quoted(c: str):
    return F.when(F.col(c).isNull(), F.lit(codes.MISSING_PART)).otherwise(
        F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"')))


def format_number(c: str):
    """A double with up to 15 significant digits, trailing zeros dropped; NA, NaN, Inf, -Inf."""
    v = F.col(c)
    text = F.format_string("%.15g", v)
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    text = F.regexp_replace(text, r"\.(e|$)", "$1")
    return (F.when(v.isNull(), F.lit(codes.MISSING_PART))
            .when(F.isnan(v), F.lit("NaN"))
            .when(v == F.lit(float("inf")), F.lit("Inf"))
            .when(v == F.lit(float("-inf")), F.lit("-Inf"))
            .otherwise(text))


def scenario_lines(report: DataFrame) -> DataFrame:
    """Each report row as one CSV line in the per-scenario file format."""
    fields = []
    for name in codes.TEMPLATE_COLUMNS:
        if name == "Year":
            fields.append(F.coalesce(F.col("Year").cast("string"), F.lit(codes.MISSING_PART)))
        elif name == "Value":
            fields.append(format_number("Value"))
        else:
            fields.append(_quoted(name))
    return report.select("Scenario", F.concat_ws(",", *fields).alias("line"))


UNSAFE_LABEL_CHARS = ("/", "\\", "\x00", "\n", "\r")


def check_file_labels(labels: Iterable[str]) -> None:
    """Reject scenario labels that cannot safely become part of a file name."""
    bad = [lab for lab in labels
           if not lab or lab in (".", "..") or any(ch in lab for ch in UNSAFE_LABEL_CHARS)]
    if bad:
        raise ValueError("scenario labels unusable as file names: " + ", ".join(repr(b) for b in bad))


def scenario_file_name(prefix: str, label: str) -> str:
    """Prefix, label and the fixed suffix joined without separator."""
    return f"{prefix}{label}{codes.SCENARIO_FILE_SUFFIX}"


def write_per_scenario(report: DataFrame, prefix: str, scenarios: Sequence[str]) -> list[str]:
    """One CSV file per scenario label, keeping the Scenario column.

    ``scenarios`` lists every label to write; a label without report rows gets
    a header-only file. Rows are gathered by label, header first, so that Spark
    writes most files whole and only renames them. Adaptive execution deals a label
    with very many rows to several tasks; their files are joined behind the one that
    has the header, by the file system itself where it can.
    """
    spark = report.sparkSession
    labels_ = list(dict.fromkeys(scenarios))
    check_file_labels(labels_)
    first = scenario_file_name(prefix, "x")
    parent, _ = _split(first)
    fs = FileSystem(spark, first)
    fs.mkdirs(parent)
    staging = posixpath.join(parent, f".scenarios.{uuid.uuid4().hex[:12]}.staging")
    header = ",".join(f'"{c}"' for c in codes.TEMPLATE_COLUMNS)
    written = []
    if not labels_:
        return written
    heads = spark.createDataFrame([(lab,) for lab in labels_], "Scenario string").select(
        "Scenario", F.lit(header).alias("line"), F.lit(0).alias("order"))
    rows = scenario_lines(report).select("Scenario", "line", F.lit(1).alias("order"))
    keyed = heads.unionByName(rows).withColumn("key", F.sha2(F.col("Scenario"), 256))
    try:
        (keyed.hint("rebalance", "key").sortWithinPartitions("key", "order")
         .select("key", "line").write.partitionBy("key").text(staging))
        for label in labels_:
            key = hashlib.sha256(label.encode("utf-8")).hexdigest()
            parts = fs.list_files(posixpath.join(staging, f"key={key}"))
            target = scenario_file_name(prefix, label)
            parts.sort(key=lambda part: len(parts) > 1 and not fs.starts_with(part, header + "\n"))
            if len(parts) == 1 or fs.append_all(parts[0], parts[1:]):
                fs.replace(parts[0], target)
            else:
                _assemble(spark, fs, target, "", parts)
            written.append(target)
    finally:
        if fs.exists(staging):
            fs.delete_own(staging)
    return written


def read_scenario_file(spark: SparkSession, path: str | Sequence[str], file_name: bool = False) -> DataFrame:
    """Read per-scenario files back with the template schema, NA as NULL; on demand with each row's file name."""
    rows = read_csv(spark, path, REPORT_SCHEMA, nullValue=codes.MISSING_PART, nanValue="NaN", positiveInf="Inf", negativeInf="-Inf")
    return rows if file_name else rows.drop("file_name")
