"""End-to-end report plans: raw cube in, eight-column report out.

Every report is one lazy plan. The cube is scanned for the plain rows and once
more for the total members; the rule table is broadcast once and reused; the
only shuffle is the partial-then-final aggregation of the four totals (plus the
range sort of profiles that order by scenario, whose filtered rows are stored first).
Report filters are written
after the union, and Catalyst pushes them below the union and the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubereport.functions import codes
from cubereport.operators import clean, report, rules
from cubereport.plans.profiles import COMPREHENSIVE, LEGACY, STANDARD, Profile
from cubereport.session import stored


def clean_for(raw: DataFrame, profile: Profile = STANDARD, keep_run: bool = False) -> DataFrame:
    """Clean a raw export as ``profile`` does (``ALLRUN`` kept for per-run totals)."""
    if profile.layout == "legacy":
        return clean.clean_legacy_cube(raw)
    return clean.clean_cube(raw, profile.whitespace, keep_run or profile.totals_per_run)


def rule_rows(cube: DataFrame, profile: Profile = STANDARD, divisor: float | None = None) -> DataFrame:
    """The ten rule outputs of ``profile`` stacked, on a cleaned cube."""
    table = rules.report_rules(profile.general_variables)
    return rules.apply_rules(cube, table, profile.gas_divisor if divisor is None else divisor)


def report_unfiltered(
    cube: DataFrame,
    profile: Profile = STANDARD,
    model: str | None = None,
    divisor: float | None = None,
) -> DataFrame:
    """All rule outputs in the reporting template, before any report filter."""
    rows = rule_rows(cube, profile, divisor)
    shaped = report.stamp_model(report.scenario_label(rows, profile.scenario_parts), model)
    if profile.layout == "legacy":
        # Year stays the text label until the report's exact-label year filter.
        return shaped.select(
            "Model", "Scenario",
            F.col("ANYREGION").alias("Region"), F.col("ITEM_AG").alias("Item"),
            F.col("VAR_ID").alias("Variable"), "Year",
            F.col("VAR_UNIT").alias("Unit"), "Value",
        )
    return report.to_template(shaped)


def filter_report(
    unfiltered: DataFrame,
    profile: Profile = STANDARD,
    scenarios: Sequence[str] | None = None,
) -> DataFrame:
    """Scenario allow-list, report years, then item, region and variable exclusions."""
    df = report.keep_scenarios(unfiltered, scenarios)
    if profile.layout == "legacy":
        df = report.keep_years(df, [str(y) for y in profile.years]).withColumn(
            "Year", F.col("Year").cast("int"))
    else:
        df = report.keep_years(df, profile.years)
    df = report.exclude_items(df, profile.excluded_items)
    df = report.exclude_regions(df, profile.excluded_regions)
    df = report.exclude_variables(df, profile.excluded_variables)
    if profile.sorted_by_scenario:
        # A range sort reads its input twice, first to find the ranges. Stored rows are not computed twice.
        df = report.sort_by_scenario(stored(df, "unsorted-report"))
    return df


def build_report(
    raw: DataFrame,
    profile: Profile = STANDARD,
    model: str | None = None,
    scenarios: Sequence[str] | None = None,
    divisor: float | None = None,
) -> DataFrame:
    """Clean, apply the rules, shape and filter: the report of ``profile``."""
    cube = clean_for(raw, profile)
    return filter_report(report_unfiltered(cube, profile, model, divisor), profile, scenarios)


def report_standard(raw: DataFrame, model: str | None = None, scenarios: Sequence[str] | None = None,
                    divisor: float | None = None) -> DataFrame:
    """The standard report: ASCII trimming, three-part scenario labels, no sort."""
    return build_report(raw, STANDARD, model, scenarios, divisor)


def report_comprehensive(raw: DataFrame, model: str | None = None,
                         scenarios: Sequence[str] | None = codes.COMPREHENSIVE_SCENARIOS) -> DataFrame:
    """The comprehensive report: Unicode trimming, third-part labels, sorted by scenario.

    By default only the comprehensive scenario list is kept; an empty list keeps all.
    """
    return build_report(raw, COMPREHENSIVE, model, scenarios)


def report_legacy(raw: DataFrame, model: str | None = None) -> DataFrame:
    """The older report: positional layout, runs kept apart, untrimmed labels."""
    return build_report(raw, LEGACY, model)
