"""Checking a finished report against the reporting template before it is handed on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubereport.functions import codes, labels
from cubereport.operators.rules import Rule

IDENTITY = ("Model", "Scenario", "Region", "Item", "Variable", "Year", "Unit")


def reportable_units(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """The variables that ``rules`` report, each with its possible units: NULL where any unit is."""
    units: dict[str, set | None] = {}
    for rule in rules:
        known = units.setdefault(rule.out_variable, set())
        if rule.unit_lookup:
            given = set(codes.GAS_UNITS.values())
        else:
            given = {rule.out_unit or rule.unit}
        units[rule.out_variable] = None if known is None or None in given else known | given
    return spark.createDataFrame([(v, u and sorted(u)) for v, u in units.items()], "Variable string, units array<string>")


def _conflicting(report: DataFrame) -> DataFrame:
    """Keys whose rows differ in their value; NULL and NaN each equal themselves."""
    value = F.struct("Value")  # unlike plain values, the extremes of structs take part as NULL too
    return report.groupBy(*IDENTITY).agg(F.min(value).alias("low"), F.max(value).alias("high")).where("low != high").select(*IDENTITY)


def template_faults(report: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row of ``report`` with ``faults``, the names of its faults in alphabetical order.

    * conflict: another row has the same key but a different value
    * item, region: a code that reports leave out
    * missing: no region, item, unit or finite value
    * unit: no rule reports the variable in that unit
    * variable: no rule reports the variable
    * year: not a report year

    Codes must match exactly. Only the keys in conflict are joined to the rows, and
    they are few in any report worth checking; Spark splits the join where they are not.
    """
    r, c = report.alias("r"), _conflicting(report).withColumn("conflict", F.lit(True)).alias("c")
    same = F.lit(True)
    for column in IDENTITY:
        same = same & F.col(f"r.{column}").eqNullSafe(F.col(f"c.{column}"))
    known = F.broadcast(reportable_units(report.sparkSession, rules).withColumn("reported", F.lit(True)))
    rows = r.join(c, same, "left").select("r.*", "conflict").join(known, "Variable", "left")
    tests = {
        "conflict": F.col("conflict"),
        "item": F.col("Item").isin(*codes.EXCLUDED_ITEMS),
        "missing": F.col("Region").isNull() | F.col("Item").isNull() | F.col("Unit").isNull() | ~labels.is_finite("Value"),
        "region": F.col("Region").isin(*codes.EXCLUDED_REGIONS),
        "unit": ~F.array_contains("units", F.col("Unit")),
        "variable": F.col("reported").isNull(),
        "year": ~F.coalesce(F.col("Year").isin(*codes.REPORT_YEARS), F.lit(False)),
    }
    faults = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    return rows.select(*codes.TEMPLATE_COLUMNS, faults.alias("faults"))
