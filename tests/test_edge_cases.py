"""Edge cases of layout detection, cleaning, rules, totals and filters on tiny built cubes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cubereport.functions import labels
from cubereport.operators import clean, report, rules
from cubereport.plans import reports
from cubereport.sources.scan import MissingColumnsError

COLS = ["ALLRUN", "VAR_ID", "VAR_UNIT", "ANYREGION", "ITEM_AG", "ALLSCEN1", "ALLSCEN2", "ALLSCEN3", "ScenYear", "value"]
DDL = ", ".join(f"{c} string" for c in COLS[:-1]) + ", value double"


def cube(spark, *rows):
    return spark.createDataFrame(list(rows), DDL)


def row(var="Prod", unit="1000 t", region="EUR", item="WHT", s1="SSP2", s2="SPA0", s3="BSALL",
        year="2030", value=1.0, run="0"):
    return (run, var, unit, region, item, s1, s2, s3, year, value)


def test_unlabelled_needs_all_nine_prefixes(spark):
    names = [f"uni_{i}" for i in range(1, 9)] + ["year", "value"]
    df = spark.createDataFrame([tuple(["x"] * 9) + (1.0,)], ", ".join(f"{n} string" for n in names[:-1]) + ", value double")
    with pytest.raises(MissingColumnsError) as err:
        clean.clean_cube(df)
    assert "VAR_ID" in str(err.value)


def test_unlabelled_named_by_position(spark):
    names = [f"uni_{i}" for i in range(1, 10)] + ["value"]
    df = spark.createDataFrame([("0", "Prod", "1000 t", " World", "WHT", "SSP2", "SPA0", "BSALL", "2030", 2.0)],
                               ", ".join(f"{n} string" for n in names[:-1]) + ", value double")
    got = clean.clean_cube(df).collect()[0]
    assert (got.VAR_ID, got.ANYREGION, got.Year, got.Value) == ("Prod", "WLD", 2030, 2.0)


def test_labelled_without_run_is_accepted(spark):
    df = cube(spark, row()).drop("ALLRUN")
    assert reports.report_standard(df).count() == 1
    assert reports.report_comprehensive(df, scenarios=()).count() == 1


def test_missing_core_column_is_named(spark):
    with pytest.raises(MissingColumnsError) as err:
        clean.clean_cube(cube(spark, row()).drop("ITEM_AG"))
    assert err.value.missing == ["ITEM_AG"]


def test_trimming_rules(spark):
    df = cube(spark, row(region="\tEUR\n", item="WHT "))
    std = clean.clean_cube(df).collect()[0]
    uni = clean.clean_cube(df, clean.UNICODE).collect()[0]
    assert std.ANYREGION == "EUR" and std.ITEM_AG == "WHT "
    assert uni.ANYREGION == "EUR" and uni.ITEM_AG == "WHT"
    leg = clean.clean_legacy_cube(df.select("ALLRUN", F.lit("t"), *COLS[1:])).collect()[0]
    assert leg.ANYREGION == "\tEUR\n"


@pytest.mark.parametrize("label,year", [
    ("2030", 2030), ("2030.0", 2030), ("2010.7", 2010), (" 2030 ", 2030), ("abc", None), ("Y2030", None),
    ("", None), (None, None), ("2030d", None), ("Inf", None), ("NaN", None), ("1e20", None), ("2030\u00a0", None),
])
def test_year_labels(spark, label, year):
    got = clean.clean_cube(cube(spark, row(year=label))).collect()[0].Year
    assert got == year


def test_codes_are_case_sensitive(spark):
    df = clean.clean_cube(cube(spark, row(var="PROD"), row(var="prod"), row(region="world")))
    got = reports.report_unfiltered(df).collect()
    assert len(got) == 1 and got[0].Region == "world"


def test_dry_matter_variables_and_units_are_crossed(spark):
    df = clean.clean_cube(cube(spark, row(var="YILD", unit="1000 t dm"), row(var="food", unit="dm t/ha")))
    got = sorted((r.VAR_ID, r.VAR_UNIT) for r in rules.dry_matter(df).collect())
    assert got == [("FOOD_dm", "t/ha"), ("YILD_dm", "1000 t")]


def test_gas_units(spark):
    df = clean.clean_cube(cube(spark, row(var="CH4", unit="Mt N2O/yr", value=3.0), row(var="N2O", unit="PJ", value=None)))
    got = sorted((r.VAR_ID, r.VAR_UNIT, r.Value) for r in rules.gas_emissions(df).collect())
    assert got[0] == ("ECH4", "ktN2O", 0.003)
    assert got[1] == ("EN2O", None, None)


def test_cropland_in_two_units(spark):
    df = clean.clean_cube(cube(spark, row(var="LAND2", unit="1000 ha", item="1.1.AnnualCrp", value=1.0),
                               row(var="LAND2", unit="ha", item="1.3.OthCrpLnd", value=2.0),
                               row(var="LAND2", unit="1000 ha", item="1.2.2.PlantationEnerCrp", value=4.0)))
    got = sorted((r.VAR_UNIT, r.ITEM_AG, r.Value) for r in rules.cropland_total(df).collect())
    assert got == [("1000 ha", "CRP", 1.0), ("ha", "CRP", 2.0)]


def test_waste_alone_makes_food(spark):
    df = clean.clean_cube(cube(spark, row(var="WAST", value=6.0)))
    got = rules.food_total(df).collect()
    assert [(r.VAR_ID, r.Value) for r in got] == [("FOOD", 6.0)]


def test_no_fertiliser_rows_give_no_totals(spark):
    df = clean.clean_cube(cube(spark, row()))
    assert rules.nitrogen_total(df).count() == 0
    assert rules.phosphorus_total(df).count() == 0
    assert rules.sum_variables(df, [], "X").count() == 0


def test_strict_sum_nulls_and_nan(spark):
    df = clean.clean_cube(cube(spark, row(var="food", value=1.0), row(var="WAST", value=None),
                               row(var="food", item="RIC", value=float("nan")), row(var="WAST", item="RIC", value=1.0)))
    got = {r.ITEM_AG: r.Value for r in rules.food_total(df).collect()}
    assert got["WHT"] is None and math.isnan(got["RIC"])


def test_null_item_and_region_survive_exclusions(spark):
    df = cube(spark, row(item=None), row(region=None), row(item="Meat"), row(region="ROW"))
    got = reports.report_standard(df).collect()
    assert len(got) == 2


def test_null_scenario_part_prints_na(spark):
    df = cube(spark, row(s2=None))
    assert reports.report_standard(df).collect()[0].Scenario == "SSP2-NA-BSALL"


def test_empty_scenario_list_keeps_everything(spark):
    df = cube(spark, row(), row(s1="SSP1"))
    assert report.keep_scenarios(reports.report_standard(df), []).count() == 2


def test_exclusions_test_report_codes(spark):
    df = clean.clean_cube(cube(spark, row(var="FRTIN", value=1.0), row(var="FRTON", value=2.0)))
    rep = report.exclude_variables(reports.report_unfiltered(df), ["FRTIN"])
    got = {r.Variable: r.Value for r in rep.collect()}
    assert got == {"FRTON": 2.0, "FRTN": 3.0}


def test_not_in_keeps_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "x string")
    assert sorted(r.x or "" for r in df.filter(labels.not_in("x", ["a"])).collect()) == ["", "b"]


def test_substring_world_alias_in_legacy(spark):
    df = cube(spark, row(region="RestOfWorld"), row(region=" World"), row(region="world"))
    leg = clean.clean_legacy_cube(df.select("ALLRUN", F.lit("t"), *COLS[1:]))
    assert sorted(r.ANYREGION for r in leg.collect()) == [" WLD", "RestOfWLD", "world"]


def test_rule_table_size_and_no_repeats():
    table = rules.report_rules()
    assert len(table) == 450 and len(set(table)) == 450
    assert len(rules.report_rules(reports.LEGACY.general_variables)) == 439


def test_emitted_variables(spark):
    names = {r.out_variable for r in rules.report_rules()}
    assert len(names) == 57
    assert len({r.out_variable for r in rules.report_rules(reports.LEGACY.general_variables)}) == 56
