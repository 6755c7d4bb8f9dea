"""Data-quality audits of cube exports and reports.

Each audit is a grouping over the whole table. All aggregations are algebraic
or sketch-based (counts, sums, min/max, HyperLogLog, quantile sketches), so a
hot key is pre-aggregated map-side and never collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubereport.functions import codes, labels
from cubereport.operators import report as rep
from cubereport.operators import rules as rl

RAW_LABELS = ("ALLRUN", "VAR_ID", "VAR_UNIT", "ANYREGION", "ITEM_AG",
              "ALLSCEN1", "ALLSCEN2", "ALLSCEN3", "ScenYear")
REPORT_KEY = ("Scenario", "Region", "Item", "Variable", "Year", "Unit")


def label_whitespace_audit(raw: DataFrame, columns: Sequence[str] = RAW_LABELS) -> DataFrame:
    """Raw labels changed by either trimming rule, per column, with their row counts.

    The ASCII blanks are a subset of the Unicode ones, so a label changes under
    either rule exactly when Unicode trimming changes it; the test runs before
    the aggregation, so unchanged labels never reach the shuffle.
    """
    present = [c for c in columns if c in raw.columns]
    long = raw.select(*present).unpivot([], present, "column_name", "raw_label")
    changed = long.filter(
        F.col("raw_label").isNotNull() & (labels.trim_unicode("raw_label") != F.col("raw_label"))
    )
    return (
        changed.groupBy("column_name", "raw_label")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "column_name", "raw_label",
            labels.trim_ascii("raw_label").alias("trimmed_ascii"),
            labels.trim_unicode("raw_label").alias("trimmed_unicode"),
            "rows",
        )
    )


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows occurring at least twice, with their number of copies.

    NULL equals NULL and NaN equals NaN; labels compare by exact bytes.

    Nearly all rows are distinct, so counting while reading would hold all rows of a
    file's piece in memory, however well they are compressed there. Adaptive execution
    first deals them to tasks of about equal size, equal rows together unless there
    are too many of them for one task.
    """
    return (
        raw.withColumn("_row_hash", F.xxhash64(*raw.columns)).hint("rebalance", "_row_hash")
        .groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def conflicting_cells(cube_with_run: DataFrame) -> DataFrame:
    """Cells of one run whose rows carry two or more distinct values."""
    cell = ["ALLRUN", *rl.CELL_COLUMNS]
    return (
        cube_with_run.groupBy(*cell)
        .agg(F.count(F.lit(1)).alias("rows"), labels.distinct_values("Value").alias("distinct_values"))
        .filter(F.col("distinct_values") >= 2)
    )


def series_inventory(cube_with_run: DataFrame) -> DataFrame:
    """Rows, missing values and year range per run, variable and unit."""
    return cube_with_run.groupBy("ALLRUN", "VAR_ID", "VAR_UNIT").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Value").isNull()).alias("null_values"),
        F.min("Year").alias("min_year"),
        F.max("Year").alias("max_year"),
    )


def unmatched_series(cube: DataFrame, rules: Sequence[rl.Rule]) -> DataFrame:
    """Per variable and unit, rows no rule picks up, beside the rows some rule does.

    A semi join and an anti join against the broadcast rule table mark each
    row once, however many rules it feeds.
    """
    matched = rl.rows_matching(cube, rules, "left_semi").select(
        "VAR_ID", "VAR_UNIT", F.lit(1).alias("m"))
    unmatched = rl.rows_matching(cube, rules, "left_anti").select(
        "VAR_ID", "VAR_UNIT", F.lit(0).alias("m"))
    return (
        matched.unionByName(unmatched)
        .groupBy("VAR_ID", "VAR_UNIT")
        .agg(F.count_if(F.col("m") == 0).alias("unmatched_rows"),
             F.count_if(F.col("m") == 1).alias("matched_rows"))
        .filter(F.col("unmatched_rows") > 0)
    )


def gas_unit_misses(cube: DataFrame) -> DataFrame:
    """Gas emission rows whose unit has no report unit, per variable, unit and scenario."""
    gases = list(codes.GAS_VARIABLES)
    units = list(codes.GAS_UNITS)
    misses = cube.filter(F.col("VAR_ID").isin(gases) & labels.not_in("VAR_UNIT", units))
    return (
        misses.withColumn("Scenario", labels.scenario_label(*rep.ALL_PARTS))
        .groupBy("VAR_ID", "VAR_UNIT", "Scenario")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_keys(report: DataFrame) -> DataFrame:
    """Report keys occurring more than once, with their number of distinct values."""
    return (
        report.groupBy(*REPORT_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), labels.distinct_values("Value").alias("distinct_values"))
        .filter(F.col("rows") >= 2)
    )


def variable_coverage(report: DataFrame) -> DataFrame:
    """Per scenario and variable: rows, missing values, distinct regions and years."""
    return report.groupBy("Scenario", "Variable").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Value").isNull()).alias("null_values"),
        F.count_distinct("Region").alias("regions"),
        F.count_distinct("Year").alias("years"),
    )


def exclusion_audit(
    unfiltered: DataFrame,
    years: Sequence[int] = codes.REPORT_YEARS,
    items: Sequence[str] = codes.EXCLUDED_ITEMS,
    regions: Sequence[str] = codes.EXCLUDED_REGIONS,
) -> DataFrame:
    """Rows each report filter removes, per scenario; each row charged to the first it fails."""
    outcome = (
        F.when(~F.coalesce(F.col("Year").isin(list(years)), F.lit(False)), F.lit("year"))
        .when(~labels.not_in("Item", items), F.lit("item"))
        .when(~labels.not_in("Region", regions), F.lit("region"))
        .otherwise(F.lit("kept"))
    )
    return (
        unfiltered.withColumn("outcome", outcome)
        .groupBy("Scenario", "outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def run_scenarios(cube_with_run: DataFrame) -> DataFrame:
    """Each run's scenario part combinations with row counts, and how many it has.

    The window runs over the aggregated combinations, a handful of rows per run.
    """
    parts = ["ALLRUN", *rep.ALL_PARTS]
    combos = cube_with_run.groupBy(*parts).agg(F.count(F.lit(1)).alias("rows"))
    return combos.withColumn("combos", F.count(F.lit(1)).over(Window.partitionBy("ALLRUN")))


def scenario_label_collisions(cube: DataFrame) -> DataFrame:
    """Third-part scenario labels shared by several (first, second) part pairs."""
    scen = F.coalesce(F.col("ALLSCEN3"), F.lit(codes.MISSING_PART))
    pair = F.struct(
        F.col("ALLSCEN1").isNull().alias("n1"), F.col("ALLSCEN1").alias("s1"),
        F.col("ALLSCEN2").isNull().alias("n2"), F.col("ALLSCEN2").alias("s2"),
    )
    return (
        cube.withColumn("Scenario", scen)
        .groupBy("Scenario")
        .agg(F.count_distinct(pair).alias("combos"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("combos") > 1)
    )


def year_label_audit(raw: DataFrame, year_column: str = "ScenYear") -> DataFrame:
    """How each distinct raw year label is read by the three profiles.

    The labels are aggregated first; the readings are computed once per label.
    """
    legacy = [str(y) for y in codes.REPORT_YEARS]
    return (
        raw.groupBy(F.col(year_column).alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "label",
            labels.read_year(labels.trim_ascii("label")).alias("standard_year"),
            labels.read_year(labels.trim_unicode("label")).alias("unicode_year"),
            F.coalesce(F.col("label").isin(legacy), F.lit(False)).alias("legacy_kept"),
            "rows",
        )
    )


def _null_safe(c: str):
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def approx_distinct_cells(cube: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cells per three-part scenario label (HyperLogLog++).

    Each cell column enters the sketch with a NULL flag, so NULLs are equal to
    each other and distinct from every value.
    """
    cell = F.struct(*[_null_safe(c) for c in ("VAR_ID", "VAR_UNIT", "ANYREGION", "ITEM_AG", "Year")])
    return (
        cube.withColumn("Scenario", labels.scenario_label(*rep.ALL_PARTS))
        .groupBy("Scenario")
        .agg(F.approx_count_distinct(cell, rsd).cast("double").alias("cells"))
    )


def value_quantiles(cube: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate p50, p90 and p99 of finite values per series."""
    q = F.percentile_approx("Value", [0.5, 0.9, 0.99], accuracy)
    return (
        cube.filter(labels.is_finite("Value"))
        .groupBy("VAR_ID", "VAR_UNIT")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("VAR_ID", "VAR_UNIT", "n",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )
