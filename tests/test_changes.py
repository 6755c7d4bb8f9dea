"""Comparisons of runs, scenarios and jobs, and presets with a user's settings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cubereport import __main__ as cli
from cubereport.functions import codes
from cubereport.plans import changes, jobs, reports
from frames import diff, spark_rows

NAMES = ("ALLRUN string, VAR_ID string, VAR_UNIT string, ANYREGION string, ITEM_AG string, "
         "ALLSCEN1 string, ALLSCEN2 string, ALLSCEN3 string, ScenYear string, value double")


def row(run, scenario, value, var="food", year="2030", family="SSP2"):
    return (run, var, "1000 t", "EUR", "WHT", family, None, scenario, year, value)


def test_effects_are_taken_against_the_base_of_the_family(spark):
    raw = spark.createDataFrame([row("1", "BASE", 10.0), row("2", "HIGH", 15.0), row("3", "HIGH", None, year="2040"),
                                 row("4", "HIGH", 3.0, family="SSP1"), row("5", "BASE", 0.0, "Prod"), row("6", "HIGH", 2.0, "Prod")], NAMES)
    got = {(r.Scenario, r.Variable, r.Year): tuple(r[-4:]) for r in changes.effects_vs_base(raw).collect() if r.Variable in ("FOOD", "Prod")}
    assert got == {("SSP2-NA-HIGH", "FOOD", 2030): (15.0, 10.0, 5.0, 50.0), ("SSP2-NA-HIGH", "FOOD", 2040): (None,) * 4,
                   ("SSP1-NA-HIGH", "FOOD", 2030): (3.0, None, None, None), ("SSP2-NA-HIGH", "Prod", 2030): (2.0, 0.0, 2.0, None)}


def test_wide_report_holds_each_runs_own_report(spark, small_dir):
    wide = jobs.report_wide_per_run(spark, small_dir)
    years = F.explode(F.array(*[F.struct(F.lit(y).alias("Year"), F.col(f"y{y}").alias("Value")) for y in codes.REPORT_YEARS]))
    keys = ["Scenario", "Region", "Item", "Variable", "Unit"]
    run = wide.filter("conflicts = 0").groupBy("ALLRUN").count().orderBy(F.desc("count")).first().ALLRUN
    got = wide.filter((F.col("ALLRUN") == run) & (F.col("conflicts") == 0)).select(*keys, years.alias("y")).select(*keys, "y.*").filter("Value is not null")
    raw = jobs.raw_cube(spark, small_dir)
    own = reports.report_standard(raw.filter(F.trim("ALLRUN") == run)).filter("Value is not null").select(*keys, "Year", "Value").distinct()
    conflicts = own.groupBy(*keys).agg((F.count("*") > F.count_distinct("Year")).alias("c")).filter("c").count()
    assert got.count() > 0 and (conflicts > 0 or diff(spark_rows(got), spark_rows(own)) is None)


def test_value_changes_account_for_every_key(spark, small_dir):
    later = jobs.report_standard_from_batches(spark, small_dir).select("Scenario", "Region", "Item", "Variable", "Year", "Unit").distinct()
    total = jobs.report_value_changes(spark, small_dir).agg(F.sum(F.col("added") + F.col("changed") + F.col("same"))).first()[0]
    assert total == later.count()


def test_migration_changes_exclude_equal_keys(spark, small_dir):
    rows = jobs.legacy_migration_diff(spark, small_dir).collect()
    assert all((r.status == "added") == (not r.old_values) and (r.status == "removed") == (not r.new_values) for r in rows)


def test_settings_replace_the_defaults(spark, small_dir):
    got = jobs.report_user_settings(spark, small_dir)
    want = (jobs.report_standard_unfiltered(spark, small_dir, "LandModel_Test")
            .filter("Year in (2025, 2030, 2035, 2050) and coalesce(Item, '') not in ('ALL', 'Meat', 'CRP')"
                    " and coalesce(Region, '') not in ('WLD', 'ROW') and Variable not in ('FRTIN', 'FRTON', 'EMIS')"))
    assert diff(spark_rows(got), spark_rows(want)) is None


def test_every_preset_writes_its_report(spark, small_dir):
    files = {(r.preset, r.stem): r.rows for r in jobs.report_preset_files(spark, small_dir).collect()}
    day = "20260331_LandModel"
    want = {("standard", day): jobs.report_standard, ("comprehensive", day): jobs.report_comprehensive,
            ("baseline", day + "_WP9"): jobs.report_baseline, ("soc", day + "_SOC"): jobs.report_soc}
    assert {k: files[k] for k in want} == {k: job(spark, small_dir).count() for k, job in want.items()}
    legacy = {r.Scenario: r["count"] for r in jobs.report_legacy(spark, small_dir).groupBy("Scenario").count().collect()}
    assert {k[1]: n for k, n in files.items() if k[0] == "legacy" and n} == legacy


def test_command_line_takes_settings(spark, small_dir, scratch, capsys):
    source = os.path.join(small_dir, "output_ag.parquet")
    assert cli.main(["soc", source, scratch, "--model", "OTHER", "--exclude-items", "", "--part-files"]) == 0
    target = capsys.readouterr().out.strip().splitlines()[-1]
    assert target.endswith("_OTHER_comprehensive.csv") and os.path.isdir(target)
