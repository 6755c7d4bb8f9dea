"""Shaping rule output into the eight-column reporting template, and its filters.

Report filters test report codes, after recoding: excluding ``CRP`` or
``FOOD_dm`` works, and excluding ``FRTIN`` does not change the ``FRTN`` total.
Exclusion lists keep rows whose tested label is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubereport.functions import codes, labels

ALL_PARTS = ("ALLSCEN1", "ALLSCEN2", "ALLSCEN3")


def scenario_label(df: DataFrame, parts: Sequence[str] = ALL_PARTS, sep: str = "-") -> DataFrame:
    """Add ``Scenario``: the scenario parts joined by ``sep``, a missing part as ``NA``."""
    return df.withColumn("Scenario", labels.scenario_label(*parts, sep=sep))


def stamp_model(df: DataFrame, model: str | None = None) -> DataFrame:
    """Add the model name; the default model unless overridden."""
    return df.withColumn("Model", F.lit(model if model is not None else codes.DEFAULT_MODEL))


def to_template(df: DataFrame) -> DataFrame:
    """Rename and order to Model, Scenario, Region, Item, Variable, Year, Unit, Value."""
    return df.select(
        F.col("Model"),
        F.col("Scenario"),
        F.col("ANYREGION").alias("Region"),
        F.col("ITEM_AG").alias("Item"),
        F.col("VAR_ID").alias("Variable"),
        F.col("Year").cast("int").alias("Year"),
        F.col("VAR_UNIT").alias("Unit"),
        F.col("Value").cast("double").alias("Value"),
    )


def shape_report(
    df: DataFrame,
    model: str | None = None,
    parts: Sequence[str] = ALL_PARTS,
) -> DataFrame:
    """Scenario label, model name and template columns, in one projection."""
    return to_template(stamp_model(scenario_label(df, parts), model))


def keep_scenarios(df: DataFrame, scenarios: Sequence[str] | None) -> DataFrame:
    """Allow-list on the built Scenario label; an empty list keeps everything."""
    if not scenarios:
        return df
    return df.filter(F.col("Scenario").isin(list(scenarios)))


def keep_years(df: DataFrame, years: Sequence[int] = codes.REPORT_YEARS, column: str = "Year") -> DataFrame:
    """Keep report years (2000, 2010, ..., 2100); a NULL year fails."""
    return df.filter(F.col(column).isin(list(years)))


def exclude_items(df: DataFrame, items: Sequence[str] = codes.EXCLUDED_ITEMS) -> DataFrame:
    """Drop listed items; a NULL item stays."""
    return df.filter(labels.not_in("Item", items))


def exclude_regions(df: DataFrame, regions: Sequence[str] = codes.EXCLUDED_REGIONS) -> DataFrame:
    """Drop listed regions; WLD is not recomputed; a NULL region stays."""
    return df.filter(labels.not_in("Region", regions))


def exclude_variables(df: DataFrame, variables: Sequence[str] = ()) -> DataFrame:
    """Drop listed variables; empty by default."""
    return df.filter(labels.not_in("Variable", variables))


def select_series(
    df: DataFrame,
    variables: Sequence[str],
    units: Sequence[str] | None = None,
    items: Sequence[str] | None = None,
) -> DataFrame:
    """The exact-match conjunction on variable, unit and item codes of a cleaned cube."""
    cond: Column = F.col("VAR_ID").isin(list(variables))
    if units is not None:
        cond = cond & F.col("VAR_UNIT").isin(list(units))
    if items is not None:
        cond = cond & F.col("ITEM_AG").isin(list(items))
    return df.filter(cond)


def list_scenarios(report: DataFrame) -> DataFrame:
    """Distinct Scenario labels of a report with their row counts."""
    return report.groupBy("Scenario").agg(F.count(F.lit(1)).alias("rows"))


def sort_by_scenario(df: DataFrame) -> DataFrame:
    """Order by Scenario (byte order); order within a Scenario is free.

    The extra sort keys let the range partitioner split a Scenario that holds
    a large share of all rows over several tasks.
    """
    return df.orderBy("Scenario", "Variable", "Region", "Item", "Year", "Unit")


def union_fill(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, filling absent columns with NULL; duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_strict(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; their columns must agree."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def scenario_manifest(unfiltered: DataFrame, filtered: DataFrame, prefix: str = "./") -> DataFrame:
    """One row per scenario label of the unfiltered report: its file name and report rows.

    Labels whose rows all fail the filters are listed with 0 rows.
    """
    labels_ = unfiltered.select("Scenario").distinct()
    counts = list_scenarios(filtered)
    return labels_.join(counts, "Scenario", "left").select(
        "Scenario",
        F.concat(F.lit(prefix), F.col("Scenario"), F.lit(codes.SCENARIO_FILE_SUFFIX)).alias("file_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
