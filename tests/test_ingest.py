"""Validated ingestion: accepted and quarantined rows, and re-ingesting one run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cubereport import __main__ as cli
from cubereport.plans import ingest, jobs
from cubereport.sinks import csv
from cubereport.sources.scan import REPORT_SCHEMA


def test_reingesting_a_run_replaces_only_that_run(spark, small_dir, scratch):
    folder = os.path.join(scratch, "cube")
    raw = jobs.raw_cube(spark, small_dir)
    ingest.ingest(raw, folder)
    before = {r.ALLRUN: r["count"] for r in ingest.read_accepted(spark, folder).groupBy("ALLRUN").count().collect()}
    run = sorted(before)[0]
    subset = raw.filter((F.col("ALLRUN") == run) & (F.col("VAR_ID") == "Prod"))
    ingest.ingest(subset, folder)
    after = {r.ALLRUN: r["count"] for r in ingest.read_accepted(spark, folder).groupBy("ALLRUN").count().collect()}
    expected_run = ingest.validate(subset)[0].count()
    assert after[run] == expected_run < before[run]
    assert {k: v for k, v in after.items() if k != run} == {k: v for k, v in before.items() if k != run}


def test_quarantine_table_keeps_raw_rows(spark, small_dir, scratch):
    folder = os.path.join(scratch, "cube")
    raw = jobs.raw_cube(spark, small_dir)
    ingest.ingest(raw, folder)
    quarantine = ingest.read_quarantine(spark, folder, raw.columns)
    assert quarantine.columns == raw.columns + ["reason"]
    assert quarantine.count() == jobs.quarantine_cube_rows(spark, small_dir).count()


def test_report_as_part_files(spark, small_dir, scratch):
    target = os.path.join(scratch, "parts")
    report = jobs.report_standard(spark, small_dir)
    csv.write_report(report.repartition(3), target, single_file=False)
    back = spark.read.options(**csv.CSV_READ_OPTIONS).schema(REPORT_SCHEMA).csv(target)
    assert back.count() == report.count()


def test_command_line_runs_a_preset(spark, small_dir, scratch, capsys):
    code = cli.main(["standard", os.path.join(small_dir, "output_ag.parquet"), scratch, "SSP2-SPA0-BSALL"])
    assert code == 0
    written = capsys.readouterr().out.strip().splitlines()
    assert len(written) == 1 and written[0].endswith("_GLOBIOM_AgMIP.csv")
    assert cli.main(["unknown"]) == 2
