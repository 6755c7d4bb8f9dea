"""Reading exports: declared schemas, CSV and Parquet containers, named symbols, failures."""

from __future__ import annotations

import os

import pytest

from cubereport.operators import clean
from cubereport.sources import scan

HEADER = "ALLRUN,VAR_ID,VAR_UNIT,ANYREGION,ITEM_AG,ALLSCEN1,ALLSCEN2,ALLSCEN3,ScenYear,value\n"


def test_csv_symbol_is_read_with_declared_types(spark, scratch):
    with open(os.path.join(scratch, "OUTPUT_AG.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER)
        fh.write('007,Prod,1000 t,"World, total",WHT,SSP2,SPA0,BSALL,2030.0,1.5\n')
        fh.write("1,food,1000 t, EUR ,WHT,SSP2,,BSALL,2030,\n")
    df = scan.scan_symbol(spark, scratch, "OUTPUT_AG")
    types = dict(df.dtypes)
    assert types["ALLRUN"] == "string" and types["ScenYear"] == "string" and types["value"] == "double"
    rows = sorted(df.collect(), key=lambda r: r.ALLRUN)
    assert rows[0].ALLRUN == "007" and rows[0].ANYREGION == "World, total" and rows[0].value == 1.5
    assert rows[1].ALLSCEN2 is None and rows[1].value is None
    cleaned = clean.clean_cube(df).collect()
    assert sorted(r.Year for r in cleaned) == [2030, 2030]


def test_parquet_symbol_found_by_lower_case_name(spark, small_dir):
    df = scan.scan_symbol(spark, small_dir, "OUTPUT_AG")
    assert df.columns[:2] == ["ALLRUN", "VAR_ID"]


def test_missing_symbol_names_it(spark, scratch):
    with pytest.raises(scan.CubeReadError) as err:
        scan.scan_symbol(spark, scratch, "OUTPUT_AG")
    assert str(err.value).startswith("Failed to read OUTPUT_AG")


def test_unreadable_export_is_reported(spark, scratch):
    with pytest.raises(scan.CubeReadError) as err:
        scan.read_cube(spark, os.path.join(scratch, "absent.parquet"))
    assert "Failed to read absent.parquet" in str(err.value)


def test_layout_detection():
    assert scan.detect_layout([f"uni_{i}" for i in range(1, 10)] + ["value"]) == scan.UNLABELLED
    assert scan.detect_layout(["uni_1", "VAR_ID"] + [f"uni_{i}" for i in range(3, 10)]) == scan.LABELLED
