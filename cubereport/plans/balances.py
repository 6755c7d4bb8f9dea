"""Whether reported figures add up, over regions, commodities, runs and years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubereport.functions import codes, labels
from cubereport.plans import changes

RUN_SERIES = ["ALLRUN", "Scenario", "Region", "Item", "Variable", "Unit"]
WORLD = codes.REGION_ALIASES["World"]
# Report variables of a commodity balance: what comes in, and what goes out.
BALANCE = {"Prod": "production", "IMPO": "imports", "CONS": "consumption", "EXPO": "exports"}


def region_balance(unfiltered: DataFrame) -> DataFrame:
    """World totals beside the sum of all regions, per item, per year and per series.

    ``unfiltered`` is a report that no region is missing from. Rates, which do not add
    up, and values that are missing or not finite are left out. The three levels are
    grouping sets of one aggregation.
    """
    adds_up = F.col("Unit").isNotNull() & ~F.contains("Unit", F.lit("/")) & labels.is_finite("Value") & F.col("Region").isNotNull()
    series = [F.col(c) for c in ("Scenario", "Variable", "Unit")]
    item, year = F.col("Item"), F.col("Year")
    is_world = F.col("Region") == WORLD
    summed = unfiltered.where(adds_up).groupingSets([[*series, item, year], [*series, year], series], *series, item, year).agg(
        F.grouping_id().alias("summed_over"), F.sum(F.when(is_world, F.col("Value"))).alias("world"),
        F.sum(F.when(~is_world, F.col("Value"))).alias("regions"))
    level = F.when(F.col("summed_over") == 0, "item").when(F.col("summed_over") == 2, "year").otherwise("series")
    return summed.select(level.alias("level"), "Scenario", "Variable", "Unit", "Item", "Year", "world", "regions",
                         F.when(F.col("world") != 0, F.col("regions") / F.col("world")).alias("ratio"))


def filled_years(raw: DataFrame) -> DataFrame:
    """Every run's report with the gaps between known decades filled on a straight line.

    All decades of a series stand in one row of the wide report, so the nearest
    known ones before and after a gap are found there, without a join or a window.
    """
    given = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"y{y}").alias("value")) for y in codes.REPORT_YEARS])
    series = changes.wide_per_run(raw).select(*RUN_SERIES, F.filter(given, lambda k: labels.is_finite(k["value"])).alias("known"))

    def decade(year: Column) -> Column:
        before = F.element_at(F.filter("known", lambda k: k["year"] <= year), -1)
        after = F.element_at(F.filter("known", lambda k: k["year"] >= year), 1)
        share = (year - before["year"]) / (after["year"] - before["year"])
        line = before["value"] * (1 - share) + after["value"] * share
        known = before["year"] == year
        return F.struct(year.alias("Year"), F.when(known, before["value"]).otherwise(line).alias("Value"), (~known).alias("filled"))

    first, last = F.element_at("known", 1)["year"], F.element_at("known", -1)["year"]
    return (series.where(F.size("known") > 0)
            .select(*RUN_SERIES, F.inline(F.transform(F.sequence(first, last, F.lit(10)), decade))))


def _known_values(raw: DataFrame) -> DataFrame:
    """The values of the wide report, one row each."""
    years = F.array(*[F.struct(F.lit(y).alias("Year"), F.col(f"y{y}").alias("Value")) for y in codes.REPORT_YEARS])
    return changes.wide_per_run(raw).select(*RUN_SERIES, F.inline(years)).where("Value is not null")


def run_spread(raw: DataFrame) -> DataFrame:
    """Lowest, median, highest and mean value over the runs of each scenario."""
    return _known_values(raw).where(labels.is_finite("Value")).groupBy("Scenario", "Region", "Item", "Variable", "Year", "Unit").agg(
        F.count("*").alias("runs"), F.min("Value").alias("lowest"), F.median("Value").alias("median"),
        F.max("Value").alias("highest"), F.avg("Value").alias("mean"))


def commodity_balance(raw: DataFrame) -> DataFrame:
    """Production and imports against consumption and exports, per run, region, commodity and decade."""
    values = _known_values(raw).where((F.col("Unit") == codes.MASS_UNIT) & F.col("Variable").isin(*BALANCE))
    sides = [F.max(F.when(F.col("Variable") == code, F.col("Value"))).alias(name) for code, name in BALANCE.items()]
    supply = F.col("production") + F.col("imports")
    gap = supply - F.col("consumption") - F.col("exports")
    return (values.groupBy("ALLRUN", "Scenario", "Region", "Item", "Year").agg(*sides)
            .select("*", gap.alias("gap"), F.when(supply != 0, 100 * gap / supply).alias("gap_percent")))
