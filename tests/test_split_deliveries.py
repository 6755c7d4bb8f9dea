"""Deliveries that span several files and micro-batches, re-ingested runs and the atomic switch."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from cubereport.operators import deliveries, publish
from cubereport.plans import ingest, reports
from cubereport.sources import scan
from cubereport.streaming import deliveries as streams
from frames import diff, spark_rows
from test_streaming import BATCHES, DDL, all_rows, delivery, land, r, stream_of


@pytest.mark.parametrize("handler, read, want", [
    (streams.CurrentCubeUpsert, lambda spark, out, schema: streams.read_current(spark, out, schema), deliveries.current_cube),
    (streams.ReportUpsert, lambda spark, out, schema: streams.read_report(spark, out),
     lambda rows: reports.report_standard(deliveries.current_cube_labelled(rows))),
    (streams.IngestAppend, lambda spark, out, schema: streams.read_accepted(spark, out),
     lambda rows: ingest.validate(rows, carry=("batch_id", "delivered_at"))[0]),
    (streams.DailyVolume, lambda spark, out, schema: streams.read_daily(spark, out), deliveries.deliveries_per_day),
])
def test_parts_of_deliveries_add_up_over_a_restart(spark, scratch, handler, read, want):
    rows = all_rows(spark, BATCHES)
    listed = rows.collect()
    for run in (0, 1):  # one file for each third of the rows, dealt in turn; the last lands after a restart
        for part in ((0, 1), (2,))[run]:
            spark.createDataFrame(listed[part::3], DDL).coalesce(1).write.parquet(f"{scratch}/in/part-{part}")
        streams.run_stream(stream_of(spark, scratch + "/in"), handler(scratch + "/out"), scratch + "/ckpt")
    assert diff(spark_rows(read(spark, scratch + "/out", rows.schema)), spark_rows(want(rows))) is None


def test_report_stream_reads_no_piece_it_does_not_need(spark, scratch):
    row = r("food", 8.0)
    other = [(*row[:6], "BASE", *row[7:])]
    batches = [delivery(1, "0", 0, [r("food", 1.0)]), delivery(2, "1", 1, other), delivery(3, "0", 2, [r("food", 2.0)]),
               delivery(4, "0", 3, [r("food", 3.0)])]
    for k, rows in enumerate(batches):
        land(spark, scratch + "/in", [rows])
        if k == 3:  # made unreadable: a delivery that a newer one replaced, and one of another scenario
            for unneeded in (1, 2):
                paths = glob.glob(f"{scratch}/out/pieces/delivery={unneeded}/*/*.parquet")
                assert paths
                for path in paths:
                    with open(path, "w") as f:
                        f.write("not a table")
        streams.run_stream(stream_of(spark, scratch + "/in"), streams.ReportUpsert(scratch + "/out"), scratch + "/ckpt")
    got = {(x.Scenario, x.Value) for x in streams.read_report(spark, scratch + "/out").collect()}
    assert got == {("SSP2-SPA0-BSALL", 3.0), ("SSP2-SPA0-BASE", 8.0)}


def test_reingested_run_leaves_no_old_row_behind(spark, scratch):
    good = ("1", "food", "1000 t", "EUR", "WHT", "SSP2", "SPA0", "BSALL", "2030", 1.0)
    bad = ("1 ", None, *good[2:])
    names = "ALLRUN string, VAR_ID string, VAR_UNIT string, ANYREGION string, ITEM_AG string, ALLSCEN1 string, ALLSCEN2 string, ALLSCEN3 string, ScenYear string, value double"
    for rows in ([good, bad], [good], [bad], [bad, good]):
        raw = spark.createDataFrame(rows, names)
        ingest.ingest(raw, scratch + "/cube")
        assert ingest.read_accepted(spark, scratch + "/cube").count() == rows.count(good)
        assert [tuple(r)[:-1] for r in ingest.read_quarantine(spark, scratch + "/cube", raw.columns).collect()] == [bad] * rows.count(bad)


def test_failed_upsert_leaves_the_published_table(spark, scratch, monkeypatch):
    def rows(*scenarios, value=1.0):
        return spark.createDataFrame([("M", s, "EUR", "WHT", "FOOD", 2030, "1000 t", value) for s in scenarios], scan.REPORT_SCHEMA)

    table = scratch + "/table"
    publish.upsert_table(rows("a", "b"), table)
    with monkeypatch.context() as patch:
        patch.setattr(publish, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish.upsert_table(rows("b", "c", value=2.0), table)
    assert {(r.Scenario, r.Value) for r in publish.read_table(spark, table).collect()} == {("a", 1.0), ("b", 1.0)}
    for _ in range(2):
        publish.upsert_table(rows("b", "c", value=2.0), table)
        assert sorted((r.Scenario, r.Value) for r in publish.read_table(spark, table).collect()) == [("a", 1.0), ("b", 2.0), ("c", 2.0)]


def test_odd_values_equal_only_themselves(spark):
    nan, inf = float("nan"), float("inf")
    pairs = [(5.0, nan, "changed"), (5.0, inf, "changed"), (nan, 7.0, "changed"), (None, 1.0, "changed"), (inf, -inf, "changed"),
             (nan, nan, "same"), (inf, inf, "same"), (None, None, "same"), (1.0, 1.0 + 1e-12, "same"), (1.0, 1.001, "changed"), (0.0, -0.0, "same")]

    def side(k):
        return spark.createDataFrame([("M", "s", str(i), "WHT", "FOOD", 2030, "t", p[k]) for i, p in enumerate(pairs)], scan.REPORT_SCHEMA)

    got = {int(r.Region): r.status for r in publish.diff_vs_published(side(0), side(1)).collect()}
    assert got == {i: p[2] for i, p in enumerate(pairs)}


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_exports_are_read_whatever_their_types(spark, scratch, fmt):
    export = spark.createDataFrame([(7, "food", 2030, "1.5"), (8, "food", 2040, "n/a")], "ALLRUN int, VAR_ID string, ScenYear int, value string")
    export.write.option("header", True).format(fmt).save(f"{scratch}/output_ag.{fmt}")
    got = scan.scan_symbol(spark, scratch).orderBy(F.col("ALLRUN"))
    assert [tuple(r) for r in got.collect()] == [("7", "food", "2030", 1.5), ("8", "food", "2040", None)]
