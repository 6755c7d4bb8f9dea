"""CSV sinks: exact round trips, one file per report, per-scenario files and presets."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cubereport.plans import jobs
from cubereport.plans.run import run_preset
from cubereport.sinks import csv
from cubereport.sources.scan import REPORT_SCHEMA
from frames import diff, spark_rows

# Made-up report rows with text that CSV must quote or keep as is.
AWKWARD = [
    ("M", "S-1", "a,b", 'say "hi"', "line\nbreak", 2030, "1000 t", 1.5),
    ("M", "S-1", "  padded  ", "\ttab", "V", 2040, None, None),
    ("M", "S-2", "", "X", "V", 2050, "u", float("nan")),
    ("M", "S-2", "R", None, "V", None, "u", float("inf")),
    ("M", "S-2", "R", "I", "V", 2060, "u", -1.0e-5),
    ("M", "S-2", "R", "I", "V", 2070, "u", 123456789.123456789),
]


def test_report_round_trip(spark, scratch):
    df = spark.createDataFrame(AWKWARD, REPORT_SCHEMA).repartition(3)
    target = os.path.join(scratch, "out", "report.csv")
    csv.write_report(df, target)
    files = [f for f in os.listdir(os.path.dirname(target)) if not f.startswith(".")]
    assert files == ["report.csv"]
    with open(target, encoding="utf-8") as fh:
        assert fh.readline() == "Model,Scenario,Region,Item,Variable,Year,Unit,Value\n"
    back = spark_rows(csv.read_report_csv(spark, target))
    want = [tuple(None if v == "" else v for v in r) for r in AWKWARD]
    assert diff(back, spark_rows(spark.createDataFrame(want, REPORT_SCHEMA))) is None


@pytest.mark.parametrize("text", ["plain", 'a "b", c', "two\nlines", 'a\r\n"b"\n\n,c', "\n"])
def test_one_large_file_is_read_by_several_tasks(spark, scratch, text):
    """Made-up labels with quotes and line breaks, in a file cut at many places."""
    made = spark.range(3_000).select(F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(text)).otherwise("x").alias("text"))
    rows = made.selectExpr("'M' as Model", "concat('S-', id % 2) as Scenario", "text as Region", "string(id) as Item", "text as Variable",
                           "2030 as Year", "'t' as Unit", "double(id) as Value").coalesce(1)
    target = os.path.join(scratch, "report.csv")
    csv.write_report(rows, target)
    written = csv.write_per_scenario(rows, scratch + "/", ["S-0", "S-1"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        back = csv.read_report_csv(spark, target)
        assert "\n" in text or back.rdd.getNumPartitions() > 5
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in rows.collect()]
        named = csv.read_scenario_file(spark, written, file_name=True)
        assert diff(spark_rows(named.drop("file_name")), spark_rows(rows)) is None
        assert named.where("file_name != concat(Scenario, '_for_accelerator.csv')").isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("job", ["write_dated_report", "write_report_csv", "report_wide_per_run", "report_user_settings"])
def test_written_reports_are_read_back_by_several_tasks(spark, small_dir, job):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert getattr(jobs, job)(spark, small_dir).rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_empty_report_is_header_only(spark, scratch):
    target = os.path.join(scratch, "empty.csv")
    csv.write_report(spark.createDataFrame([], REPORT_SCHEMA), target)
    with open(target, encoding="utf-8") as fh:
        assert fh.read() == "Model,Scenario,Region,Item,Variable,Year,Unit,Value\n"


def test_dated_report_rerun_replaces_file(spark, scratch):
    df = spark.createDataFrame(AWKWARD[:1], REPORT_SCHEMA)
    day = dt.date(2026, 3, 4)
    out = os.path.join(scratch, "reports")
    p1 = csv.write_dated_report(df, out, "MODEL", "AgMIP", day)
    p2 = csv.write_dated_report(df.union(df), out, "MODEL", "AgMIP", day)
    assert p1 == p2 and os.path.basename(p1) == "20260304_MODEL_AgMIP.csv"
    assert [f for f in os.listdir(out) if not f.startswith(".")] == ["20260304_MODEL_AgMIP.csv"]
    assert csv.read_report_csv(spark, p2).count() == 2


def test_per_scenario_files(spark, scratch):
    df = spark.createDataFrame(AWKWARD, REPORT_SCHEMA)
    prefix = os.path.join(scratch, "legacy") + "/"
    written = csv.write_per_scenario(df, prefix, ["S-1", "S-2", "S-3"])
    assert [os.path.basename(w) for w in written] == [f"S-{i}_for_accelerator.csv" for i in (1, 2, 3)]
    with open(written[2], encoding="utf-8") as fh:
        assert fh.read() == '"Model","Scenario","Region","Item","Variable","Year","Unit","Value"\n'
    s2 = csv.read_scenario_file(spark, written[1]).collect()
    assert len(s2) == 4
    values = sorted((r.Value for r in s2), key=lambda v: (math.isnan(v), v))
    assert values[0] == -1.0e-5 and values[1] == pytest.approx(123456789.123457, rel=1e-14)
    assert math.isinf(values[2]) and math.isnan(values[3])
    with open(written[0], encoding="utf-8") as fh:
        text = fh.read()
    assert '"say ""hi"""' in text and ",NA,NA\n" in text


def test_unsafe_scenario_labels_are_rejected(spark, scratch):
    df = spark.createDataFrame(AWKWARD[:1], REPORT_SCHEMA)
    with pytest.raises(ValueError):
        csv.write_per_scenario(df, scratch + "/", ["../escape"])


def test_number_format(spark):
    df = spark.createDataFrame([(v,) for v in (100.0, 0.1 + 0.2, 1e-5, 1e15, 2.5, None)], "Value double")
    got = [r[0] for r in df.select(csv.format_number("Value")).collect()]
    assert got == ["100", "0.3", "1e-05", "1e+15", "2.5", "NA"]


def test_write_report_csv_job_equals_report(spark, small_dir):
    back = spark_rows(jobs.write_report_csv(spark, small_dir))
    direct = spark_rows(jobs.report_standard(spark, small_dir))
    normalise = [tuple(None if v == "" else v for v in r) for r in direct]
    assert diff(back, normalise) is None


def test_standard_preset_writes_one_dated_file(spark, small_dir, scratch):
    out = os.path.join(scratch, "std")
    source = os.path.join(small_dir, "output_ag.parquet")
    result = run_preset(spark, "standard", source, out, ["SSP2-SPA0-BSALL"], date=dt.date(2026, 1, 2))
    assert [os.path.basename(f) for f in result.files] == ["20260102_GLOBIOM_AgMIP.csv"]
    back = csv.read_report_csv(spark, result.files[0])
    assert {r.Scenario for r in back.select("Scenario").distinct().collect()} == {"SSP2-SPA0-BSALL"}
    assert back.count() == jobs.report_standard(spark, small_dir, scenarios=["SSP2-SPA0-BSALL"]).count()


def test_soc_preset_label_defaults_to_model(spark, small_dir, scratch):
    result = run_preset(spark, "soc", os.path.join(small_dir, "output_ag.parquet"), scratch,
                        date=dt.date(2026, 1, 2))
    assert os.path.basename(result.files[0]) == "20260102_GLOBIOM_SOC_comprehensive.csv"
    models = csv.read_report_csv(spark, result.files[0]).select("Model").distinct().collect()
    assert [r.Model for r in models] in ([], ["GLOBIOM_SOC"])


def test_comprehensive_file_is_sorted(spark, small_dir, scratch):
    result = run_preset(spark, "baseline", os.path.join(small_dir, "output_ag.parquet"), scratch,
                        date=dt.date(2026, 1, 2))
    assert os.path.basename(result.files[0]) == "20260102_GLOBIOM_WP9_comprehensive.csv"
    scenarios = [r.Scenario for r in csv.read_report_csv(spark, result.files[0]).collect()]
    assert scenarios == sorted(scenarios, key=lambda s: s.encode("utf-8"))
    assert len(scenarios) == jobs.report_baseline(spark, small_dir).count()


def test_legacy_preset_writes_file_per_label(spark, small_dir, scratch):
    prefix = os.path.join(scratch, "legacy_")
    result = run_preset(spark, "legacy", os.path.join(small_dir, "output_ag_legacy.parquet"), prefix)
    manifest = {r.Scenario: r.rows for r in jobs.scenario_file_manifest(spark, small_dir).collect()}
    assert sorted(result.scenarios) == sorted(manifest)
    for label, path in zip(result.scenarios, result.files):
        assert path == f"{prefix}{label}_for_accelerator.csv"
        assert csv.read_scenario_file(spark, path).count() == manifest[label]


def test_a_scenario_with_most_rows_is_written_by_several_tasks(spark, scratch, monkeypatch):
    rows = spark.range(60_000).selectExpr(
        "'M' as Model", "if(id % 50 = 0, concat('S-', id % 3), 'S-9') as Scenario", "sha2(string(id), 256) as Region", "'WHT' as Item",
        "'Prod' as Variable", "2030 as Year", "'1000 t' as Unit", "double(id) as Value")
    listed, parts = csv.FileSystem.list_files, []
    monkeypatch.setattr(csv.FileSystem, "list_files", lambda self, folder: parts.append(listed(self, folder)) or parts[-1])
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    before = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    try:
        written = csv.write_per_scenario(rows.repartition(6), scratch + "/", ["S-0", "S-1", "S-2", "S-9"])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(parts[-1]) > 1
    for path in written:
        with open(path, encoding="utf-8") as lines:
            assert [n for n, line in enumerate(lines) if line.startswith('"Model"')] == [0]
    back = csv.read_scenario_file(spark, written)
    assert back.exceptAll(rows).count() == 0 and back.count() == 60_000
