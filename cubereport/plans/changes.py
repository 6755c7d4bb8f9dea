"""Reports of single runs, and what changes between runs, scenarios and jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubereport.functions import codes, labels
from cubereport.operators import clean, publish, report
from cubereport.plans import reports
from cubereport.plans.profiles import STANDARD
from cubereport.session import stored

# The standard report with every run on its own, so that totals never add runs together.
PER_RUN = replace(STANDARD, totals_per_run=True)


def standard_rows(raw: DataFrame, profile=STANDARD) -> DataFrame:
    """The rows of the standard report with the scenario elements (and run) they come from."""
    rows = reports.rule_rows(reports.clean_for(raw, profile), profile)
    own = [c for c in ("ALLRUN", *report.ALL_PARTS) if c in rows.columns]
    shaped = report.scenario_label(rows).select(
        *own, "Scenario", F.col("ANYREGION").alias("Region"), F.col("ITEM_AG").alias("Item"),
        F.col("VAR_ID").alias("Variable"), "Year", F.col("VAR_UNIT").alias("Unit"), "Value")
    return reports.filter_report(shaped, profile)


def migration_diff(legacy_export: DataFrame) -> DataFrame:
    """Keys whose values differ between the legacy report and the standard one of the same runs."""
    per_run = replace(PER_RUN, scenario_parts=("ALLRUN", *report.ALL_PARTS))
    new = reports.build_report(clean.name_legacy(legacy_export), per_run)
    return (publish.compare_reports(reports.report_legacy(legacy_export), new)
            .filter("status <> 'same'").drop("old_rows", "new_rows"))


def effects_vs_base(raw: DataFrame) -> DataFrame:
    """Each scenario's mean values beside those of the BASE scenario of its family.

    The means of a family's scenarios meet in a window over one cell, so that the
    report is built once and not joined with itself.
    """
    family = ["ALLSCEN1", "ALLSCEN2"]
    cell = ["Region", "Item", "Variable", "Year", "Unit"]
    means = standard_rows(raw).groupBy(*family, "ALLSCEN3", "Scenario", *cell).agg(
        F.when(F.count("Value") == F.count("*"), F.avg("Value")).alias("value"))
    is_base = F.coalesce(F.col("ALLSCEN3") == "BASE", F.lit(False))
    base = F.max(F.when(is_base, F.col("value"))).over(Window.partitionBy(*family, *cell))
    difference = F.col("value") - F.col("base_value")
    return (means.withColumn("base_value", base).filter(~is_base)
            .select("Scenario", *cell, "value", "base_value", difference.alias("difference"),
                    F.when(F.col("base_value") != 0, 100 * difference / F.col("base_value")).alias("percent_change")))


def wide_per_run(raw: DataFrame, model: str = codes.DEFAULT_MODEL) -> DataFrame:
    """One column per decade, runs kept apart; a year with several distinct values is a conflict."""
    keys = ["ALLRUN", "Scenario", "Region", "Item", "Variable", "Unit"]
    distinct = (F.count("Value") < F.count("*")).cast("int") + F.when(F.count("Value") == 0, 0).when(
        F.min("Value") == F.max("Value"), 1).otherwise(2)
    by_year = standard_rows(raw, PER_RUN).groupBy(*keys, "Year").agg(F.max("Value").alias("Value"), distinct.alias("distinct"))
    years = [F.max(F.when((F.col("Year") == y) & (F.col("distinct") == 1), F.col("Value"))).alias(f"y{y}") for y in codes.REPORT_YEARS]
    wide = by_year.groupBy(*keys).agg(*years, F.count_if(F.col("distinct") > 1).alias("conflicts"))
    return wide.select("ALLRUN", F.lit(model).alias("Model"), *keys[1:], *[f"y{y}" for y in codes.REPORT_YEARS], "conflicts")


def value_changes(batches: DataFrame) -> DataFrame:
    """Keys of each scenario and variable that the last delivery of every run changed in the report."""
    summary = batches.groupBy("ALLRUN", "batch_id").agg(F.max("delivered_at").alias("at"))
    runs = Window.partitionBy("ALLRUN")
    ranked = summary.withColumns({"rank": F.row_number().over(runs.orderBy(F.desc("at"), F.desc("batch_id"))),
                                  "deliveries": F.count("*").over(runs)})

    def standing(chosen) -> DataFrame:
        rows = batches.join(ranked.filter(chosen).select("ALLRUN", "batch_id"), ["ALLRUN", "batch_id"], "left_semi")
        return reports.report_standard(rows.drop("batch_id", "delivered_at"))

    before = standing(F.col("rank") == F.least(F.lit(2), F.col("deliveries")))
    compared = publish.compare_reports(before, standing(F.col("rank") == 1))
    return compared.groupBy("Scenario", "Variable").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("added", "removed", "changed", "same")])


def scenario_lookalikes(rows: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Pairs of scenarios with how many report values they share and how many of those agree.

    ``rows`` is a report. Several runs of a scenario count by their mean; keys without a
    finite value in every run are left out. Values agree if they differ by at most
    ``tolerance`` times the larger one. ``similarity`` is the share of agreeing keys among
    those that at least one of the two has; pairs that agree nowhere are left out.

    Each key has one row a scenario when the scenarios meet, however many runs there are,
    and pairs are counted within each task before they are shuffled.
    """
    key = ["Region", "Item", "Variable", "Year", "Unit"]
    means = (rows.groupBy("Scenario", *key).agg(F.avg("Value").alias("mean"), F.bool_and(labels.is_finite("Value")).alias("known"))
             .where("known").select("Scenario", F.struct(*key).alias("key"), "mean"))
    values = stored(means, "scenario-values")
    sizes = values.groupBy("Scenario").agg(F.count("*").alias("keys"))
    a, b = values.alias("a"), values.alias("b")
    larger = F.greatest(F.abs("a.mean"), F.abs("b.mean"))
    agree = F.abs(F.col("a.mean") - F.col("b.mean")) <= tolerance * larger
    pairs = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.Scenario") < F.col("b.Scenario")))
             .groupBy(F.col("a.Scenario").alias("scenario_a"), F.col("b.Scenario").alias("scenario_b"))
             .agg(F.count("*").alias("shared"), F.count_if(agree).alias("agreeing")).where("agreeing > 0"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("Scenario").alias(f"scenario_{side}"), F.col("keys").alias(f"keys_{side}")), f"scenario_{side}")
    return pairs.select("scenario_a", "scenario_b", "shared", "agreeing",
                        (F.col("agreeing") / (F.col("keys_a") + F.col("keys_b") - F.col("shared"))).alias("similarity"))
