"""A small hand-checked cube through the three report profiles."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from cubereport.plans import reports
from frames import diff, rows_of, spark_rows

# Thirty-one model-output rows covering every rule, total, filter and alias.
GOLDEN_INPUT = """\
0,Prod,1000 t dm,World,WHT,SSP2,SPA0,BSALL,2030,80
0,Prod,1000 t,World,WHT,SSP2,SPA0,BSALL,2030,100
1,Prod,1000 t,World,WHT,SSP2,SPA0,BSALL,2030,101
0,POPT,Mln pers, EUR ,TOT,SSP2,SPA0,BSALL,2030,450
0,ECH4,Mt CO2eq/yr,EUR,RUM,SSP2,SPA0,BSALL,2030,56
0,CH4,Mt CH4/yr,EUR,RUM,SSP2,SPA0,BSALL,2030,2
0,N2O,Mt CO2eq/yr,EUR,RUM,SSP2,SPA0,BSALL,2030,500
0,NUTR,gprot/cap/d,EUR,TOT,SSP2,SPA0,BSALL,2030,105
0,NTRI,gprot/cap/d,EUR,TOT,SSP2,SPA0,BSALL,2030,85
0,LAND2,1000 ha,EUR,3.Forest,SSP2,SPA0,BSALL,2030,160
0,LAND2,1000 ha,EUR,1.1.AnnualCrp,SSP2,SPA0,BSALL,2030,10
0,LAND2,1000 ha,EUR,1.2.1.PlantationFoodCrp,SSP2,SPA0,BSALL,2030,5
0,LAND2,1000 ha,EUR,1.3.OthCrpLnd,SSP2,SPA0,BSALL,2030,2.5
0,food,1000 t,EUR,WHT,SSP2,SPA0,BSALL,2030,30
0,WAST,1000 t,EUR,WHT,SSP2,SPA0,BSALL,2030,6
1,food,1000 t,EUR,WHT,SSP2,SPA0,BSALL,2030,4
0,FRTIN,1000 t,EUR,WHT,SSP2,SPA0,BSALL,2030,7
0,FRTON,1000 t,EUR,WHT,SSP2,SPA0,BSALL,2030,3
0,FRTIP,1000 t,EUR,WHT,SSP2,SPA0,BSALL,2030,2
0,FRTOP,1000 t,EUR,WHT,SSP2,SPA0,BSALL,2030,
0,ABII,1000 ha,EUR,TOT,SSP2,SPA0,BSALL,2030,0.75
0,Area,1000 ha,CHE,WHT,SSP2,SPA0,BSALL,2030,11
0,Area,1000 ha,ROW,WHT,SSP2,SPA0,BSALL,2030,12
0,Area,1000 ha,RestOfWorld,WHT,SSP2,SPA0,BSALL,2030,13
0,EMIS,Mt CO2eq/yr,EUR,LUCR,SSP2,SPA0,BSALL,2030,14
0,Prod,1000 t,EUR,Meat,SSP2,SPA0,BSALL,2030,15
0,Prod,1000 t,EUR,WHT,SSP2,SPA0,BSALL,2025,16
0,BIOU,1000 t,EUR,WHT,SSP2,SPA0,BSALL,2030,17
0,Prod,PJ,EUR,WHT,SSP2,SPA0,BSALL,2030,18
0,Prod,1000 t,World,WHT,SSP1,SPA0,BSALL,2030,90
0,Prod,1000 t,World,WHT,SSP2,SPA1,BASE,2030,70
"""

STANDARD_EXPECTED = """\
SSP2-SPA0-BSALL,WLD,WHT,PROD_dm,2030,1000 t,80
SSP2-SPA0-BSALL,WLD,WHT,Prod,2030,1000 t,100
SSP2-SPA0-BSALL,WLD,WHT,Prod,2030,1000 t,101
SSP2-SPA0-BSALL,EUR,TOT,POPT,2030,Million,450
SSP2-SPA0-BSALL,EUR,RUM,ECH4_eq,2030,MtCO2e,56
SSP2-SPA0-BSALL,EUR,WHT,FRTIN,2030,1000 t,7
SSP2-SPA0-BSALL,EUR,WHT,FRTON,2030,1000 t,3
SSP2-SPA0-BSALL,EUR,WHT,FRTIP,2030,1000 t,2
SSP2-SPA0-BSALL,EUR,WHT,FRTOP,2030,1000 t,
SSP2-SPA0-BSALL,EUR,TOT,ABII,2030,1000 ha,0.75
SSP2-SPA0-BSALL,RestOfWorld,WHT,Area,2030,1000 ha,13
SSP1-SPA0-BSALL,WLD,WHT,Prod,2030,1000 t,90
SSP2-SPA1-BASE,WLD,WHT,Prod,2030,1000 t,70
SSP2-SPA0-BSALL,EUR,RUM,ECH4,2030,ktCH4,0.002
SSP2-SPA0-BSALL,EUR,RUM,EN2O,2030,,0.5
SSP2-SPA0-BSALL,EUR,TOT,PROTO,2030,gprt/cap/day,105
SSP2-SPA0-BSALL,EUR,TOT,PROTI,2030,gprt/cap/day,85
SSP2-SPA0-BSALL,EUR,WHT,FOOD,2030,1000 t,40
SSP2-SPA0-BSALL,EUR,FOR,LAND,2030,1000 ha,160
SSP2-SPA0-BSALL,EUR,CRP,LAND,2030,1000 ha,17.5
SSP2-SPA0-BSALL,EUR,WHT,FRTP,2030,1000 t,
SSP2-SPA0-BSALL,EUR,WHT,FRTN,2030,1000 t,10
"""

LEGACY_EXPECTED = """\
0-SSP2-SPA0-BSALL,WLD,WHT,PROD_dm,2030,1000 t,80
0-SSP2-SPA0-BSALL,WLD,WHT,Prod,2030,1000 t,100
1-SSP2-SPA0-BSALL,WLD,WHT,Prod,2030,1000 t,101
0-SSP2-SPA0-BSALL, EUR ,TOT,POPT,2030,Million,450
0-SSP2-SPA0-BSALL,EUR,RUM,ECH4_eq,2030,MtCO2e,56
0-SSP2-SPA0-BSALL,EUR,RUM,ECH4,2030,ktCH4,0.002
0-SSP2-SPA0-BSALL,EUR,RUM,EN2O,2030,,0.5
0-SSP2-SPA0-BSALL,EUR,TOT,PROTO,2030,gprt/cap/day,105
0-SSP2-SPA0-BSALL,EUR,TOT,PROTI,2030,gprt/cap/day,85
0-SSP2-SPA0-BSALL,EUR,FOR,LAND,2030,1000 ha,160
0-SSP2-SPA0-BSALL,EUR,WHT,FRTIN,2030,1000 t,7
0-SSP2-SPA0-BSALL,EUR,WHT,FRTON,2030,1000 t,3
0-SSP2-SPA0-BSALL,EUR,WHT,FRTIP,2030,1000 t,2
0-SSP2-SPA0-BSALL,EUR,WHT,FRTOP,2030,1000 t,
0-SSP2-SPA0-BSALL,CHE,WHT,Area,2030,1000 ha,11
0-SSP2-SPA0-BSALL,RestOfWLD,WHT,Area,2030,1000 ha,13
0-SSP2-SPA0-BSALL,EUR,LUCR,EMIS,2030,MtCO2e,14
0-SSP1-SPA0-BSALL,WLD,WHT,Prod,2030,1000 t,90
0-SSP2-SPA1-BASE,WLD,WHT,Prod,2030,1000 t,70
0-SSP2-SPA0-BSALL,EUR,WHT,FOOD,2030,1000 t,36
1-SSP2-SPA0-BSALL,EUR,WHT,FOOD,2030,1000 t,4
0-SSP2-SPA0-BSALL,EUR,CRP,LAND,2030,1000 ha,17.5
0-SSP2-SPA0-BSALL,EUR,WHT,FRTN,2030,1000 t,10
0-SSP2-SPA0-BSALL,EUR,WHT,FRTP,2030,1000 t,
"""

CUBE_DDL = ("ALLRUN string, VAR_ID string, VAR_UNIT string, ANYREGION string, ITEM_AG string, "
            "ALLSCEN1 string, ALLSCEN2 string, ALLSCEN3 string, ScenYear string, value double")


def _parse(text: str, value_at: int, year_at: int | None = None):
    out = []
    for r in csv.reader(io.StringIO(text)):
        row = [None if x == "" else x for x in r]
        row[value_at] = None if row[value_at] is None else float(row[value_at])
        if year_at is not None:
            row[year_at] = int(row[year_at])
        out.append(tuple(row))
    return out


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(_parse(GOLDEN_INPUT, 9), CUBE_DDL)


def _expected(text: str, model: str = "GLOBIOM"):
    return rows_of((model, *r) for r in _parse(text, 6, 4))


def test_standard_profile(golden):
    got = spark_rows(reports.report_standard(golden))
    assert len(got) == 22
    assert diff(got, _expected(STANDARD_EXPECTED)) is None


def test_comprehensive_profile(golden):
    got = spark_rows(reports.report_comprehensive(golden))
    want = [(m, s.split("-")[2], *rest) for (m, s, *rest) in _expected(STANDARD_EXPECTED)
            if not s.endswith("BASE")]
    assert len(got) == 21
    assert diff(got, want) is None
    assert {r[1] for r in got} == {"BSALL"}


def test_legacy_profile(golden):
    legacy = golden.select("ALLRUN", F.lit("tag").alias("merge_tag"), *golden.columns[1:])
    got = spark_rows(reports.report_legacy(legacy))
    assert len(got) == 24
    assert diff(got, _expected(LEGACY_EXPECTED)) is None
    assert len({r[1] for r in got}) == 4


def test_model_name_is_stamped(golden):
    got = reports.report_standard(golden, model="OTHER").select("Model").distinct().collect()
    assert [r.Model for r in got] == ["OTHER"]


def test_scenario_list_keeps_exact_labels(golden):
    got = spark_rows(reports.report_standard(golden, scenarios=["SSP1-SPA0-BSALL", "ssp2-spa1-base"]))
    assert [r[1] for r in got] == ["SSP1-SPA0-BSALL"]
