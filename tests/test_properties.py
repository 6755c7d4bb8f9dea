"""Properties of the report over generated cubes: order, partitioning, parts and totals."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cubereport.operators import clean, rules
from cubereport.plans import reports
from frames import diff, spark_rows

DDL = ("ALLRUN string, VAR_ID string, VAR_UNIT string, ANYREGION string, ITEM_AG string, "
       "ALLSCEN1 string, ALLSCEN2 string, ALLSCEN3 string, ScenYear string, value double")

# Small alphabets, so that generated rows collide into shared cells and totals.
VARIABLES = ["Prod", "food", "WAST", "FRTIN", "FRTON", "FRTIP", "FRTOP", "LAND2", "CH4", "N2O",
             "NUTR", "POPT", "ECH4", "prod", "BIOU"]
UNITS = ["1000 t", "1000 t dm", "Mt CH4/yr", "gprot/cap/d", "1000 ha", "PJ", "Mln pers"]
ITEMS = ["WHT", "Meat", "1.1.AnnualCrp", "3.Forest", "1.3.OthCrpLnd", None]
REGIONS = ["World", "EUR", "ROW", " EUR", None]
YEARS = ["2030", "2040", "2025", "abc", None]
VALUES = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, -4.0, float("nan"), 1e300]))

rows = st.lists(
    st.tuples(st.sampled_from(["0", "1"]), st.sampled_from(VARIABLES), st.sampled_from(UNITS),
              st.sampled_from(REGIONS), st.sampled_from(ITEMS), st.sampled_from(["SSP1", "SSP2"]),
              st.sampled_from(["SPA0", None]), st.sampled_from(["BSALL", "BASE"]),
              st.sampled_from(YEARS), VALUES),
    min_size=0, max_size=40,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, data):
    return spark.createDataFrame(data, DDL)


@SETTINGS
@given(data=rows)
def test_order_and_partitioning_do_not_matter(spark, data):
    a = spark_rows(reports.report_standard(_frame(spark, data)))
    b = spark_rows(reports.report_standard(_frame(spark, list(reversed(data))).repartition(3)))
    assert diff(a, b) is None


@SETTINGS
@given(data=rows)
def test_fused_report_equals_union_of_each_rule(spark, data):
    cube = clean.clean_cube(_frame(spark, data))
    fused = spark_rows(reports.rule_rows(cube))
    parts = []
    for op in (rules.dry_matter, rules.general_series, rules.gas_emissions, rules.protein_proto,
               rules.protein_proti, rules.land_noncrop, rules.cropland_total, rules.food_total,
               rules.nitrogen_total, rules.phosphorus_total):
        parts += spark_rows(op(cube))
    assert diff(fused, parts) is None


@SETTINGS
@given(data=rows)
def test_totals_per_run_add_up_to_run_free_totals(spark, data):
    legacy = _frame(spark, data).select("ALLRUN", F.lit("tag").alias("tag"), *DDL_COLUMNS[1:])
    cube = clean.clean_legacy_cube(legacy)
    per_run = rules.totals_per_run(cube)
    summed = per_run.groupBy(*rules.CELL_COLUMNS).agg(
        F.when(F.count(F.lit(1)) == F.count("Value"), F.sum("Value")).alias("Value"))
    run_free = rules.apply_rules(cube.drop("ALLRUN"), rules.total_rules())
    assert diff(spark_rows(summed), spark_rows(run_free)) is None


DDL_COLUMNS = [c.split()[0] for c in DDL.split(", ")]
