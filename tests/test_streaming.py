"""Streaming upserts: micro-batch boundaries, late older deliveries, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cubereport.operators import deliveries
from cubereport.plans import reports
from cubereport.streaming import deliveries as streams
from frames import diff, spark_rows

DDL = ("batch_id bigint, delivered_at timestamp, ALLRUN string, VAR_ID string, VAR_UNIT string, "
       "ANYREGION string, ITEM_AG string, ALLSCEN1 string, ALLSCEN2 string, ALLSCEN3 string, "
       "ScenYear string, value double")

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def delivery(batch, run, hours, rows):
    at = T0 + dt.timedelta(hours=hours)
    return [(batch, at, run, *r) for r in rows]


def r(var, value, item="WHT", unit="1000 t", region="EUR", year="2030"):
    return (var, unit, region, item, "SSP2", "SPA0", "BSALL", year, value)


# Made-up deliveries: run 0 restated once; run 1 restated, then an older
# delivery of it arrives late with a higher batch id; run 2 delivered once,
# with a repeated row and a row no rule picks up.
BATCHES = [
    delivery(1, "0", 0, [r("food", 1.0), r("WAST", 2.0), r("Prod", 5.0)]),
    delivery(2, "1", 1, [r("food", 10.0), r("FRTIN", 3.0)]),
    delivery(3, "0", 2, [r("food", 4.0), r("Prod", 6.0), r("Prod", 6.0, year="2040")]),
    delivery(4, "1", 5, [r("food", 20.0)]),
    delivery(5, "1", 3, [r("food", 99.0), r("FRTIN", 99.0)]),
    delivery(6, "2", 4, [r("food", 100.0), r("food", 100.0), r("BIOU", 7.0), r("LAND2", 1.5, item="3.Forest")]),
]


def land(spark, folder, batches):
    """Write each delivery as its own Parquet file in the landing folder."""
    os.makedirs(folder, exist_ok=True)
    for rows in batches:
        path = os.path.join(folder, f"batch-{rows[0][0]:04d}")
        spark.createDataFrame(rows, DDL).coalesce(1).write.parquet(path)


def all_rows(spark, batches):
    return spark.createDataFrame([x for b in batches for x in b], DDL)


def stream_of(spark, folder):
    schema = spark.createDataFrame([], DDL).schema
    return streams.delivery_stream(spark, folder + "/*", schema, files_per_trigger=1)


def test_current_cube_matches_batch_result(spark, scratch):
    land(spark, scratch + "/in", BATCHES)
    out = scratch + "/out"
    streams.run_stream(stream_of(spark, scratch + "/in"), streams.CurrentCubeUpsert(out), scratch + "/ckpt")
    schema = spark.createDataFrame([], DDL).schema
    got = streams.read_current(spark, out, schema)
    want = deliveries.current_cube(all_rows(spark, BATCHES))
    assert diff(spark_rows(got), spark_rows(want)) is None
    assert sorted({x.batch_id for x in got.collect()}) == [3, 4, 6]


def test_report_stream_matches_report_over_current_content(spark, scratch):
    land(spark, scratch + "/in", BATCHES)
    out = scratch + "/out"
    streams.run_stream(stream_of(spark, scratch + "/in"), streams.ReportUpsert(out), scratch + "/ckpt")
    got = streams.read_report(spark, out)
    current = deliveries.current_cube_labelled(all_rows(spark, BATCHES))
    want = reports.report_standard(current)
    assert diff(spark_rows(got), spark_rows(want)) is None
    food = {(x.Region, x.Item, x.Year): x.Value for x in got.filter(F.col("Variable") == "FOOD").collect()}
    assert food[("EUR", "WHT", 2030)] == 4.0 + 20.0 + 200.0


def test_restart_continues_without_loss_or_duplicates(spark, scratch):
    inbox, out, ckpt = scratch + "/in", scratch + "/out", scratch + "/ckpt"
    land(spark, inbox, BATCHES[:3])
    streams.run_stream(stream_of(spark, inbox), streams.ReportUpsert(out), ckpt)
    land(spark, inbox, BATCHES[3:])
    streams.run_stream(stream_of(spark, inbox), streams.ReportUpsert(out), ckpt)
    current = deliveries.current_cube_labelled(all_rows(spark, BATCHES))
    assert diff(spark_rows(streams.read_report(spark, out)),
                spark_rows(reports.report_standard(current))) is None


def test_replayed_micro_batch_changes_nothing(spark, scratch):
    out = scratch + "/out"
    handler = streams.CurrentCubeUpsert(out)
    micro = spark.createDataFrame(BATCHES[0] + BATCHES[1], DDL)
    handler(micro, 0)
    handler(micro, 0)
    handler(spark.createDataFrame(BATCHES[4], DDL), 1)
    schema = spark.createDataFrame([], DDL).schema
    got = streams.read_current(spark, out, schema)
    assert sorted(x.batch_id for x in got.collect()) == [1, 1, 1, 5, 5]
    handler(spark.createDataFrame(BATCHES[3], DDL), 2)
    got = streams.read_current(spark, out, schema)
    assert sorted(x.batch_id for x in got.collect()) == [1, 1, 1, 4]


def test_stream_ingest_validates_every_row(spark, scratch):
    bad = delivery(7, "3", 6, [(None, "1000 t", "EUR", "WHT", "SSP2", "SPA0", "BSALL", "2030", 1.0),
                               ("food", "1000 t", "EUR", "WHT", "SSP2", "SPA0", "BSALL", "Y2030", 1.0)])
    land(spark, scratch + "/in", BATCHES + [bad])
    out = scratch + "/out"
    streams.run_stream(stream_of(spark, scratch + "/in"), streams.IngestAppend(out), scratch + "/ckpt")
    accepted = streams.read_accepted(spark, out)
    assert accepted.count() == sum(len(b) for b in BATCHES)
    schema = spark.createDataFrame([], DDL).schema
    quarantine = streams.read_quarantine(spark, out, schema).collect()
    assert sorted(x.reason for x in quarantine) == ["bad_year", "null_label"]


def test_daily_volume_counts_late_batches_in_their_day(spark, scratch):
    late = delivery(8, "4", -30, [r("food", 1.0), r("food", 1.0)])
    land(spark, scratch + "/in", BATCHES + [late])
    out = scratch + "/out"
    streams.run_stream(stream_of(spark, scratch + "/in"), streams.DailyVolume(out), scratch + "/ckpt")
    got = spark_rows(streams.read_daily(spark, out))
    want = spark_rows(deliveries.deliveries_per_day(all_rows(spark, BATCHES + [late])))
    assert diff(got, want) is None
    assert sorted(x[0] for x in got) == [dt.date(2026, 4, 30), dt.date(2026, 5, 1)]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order=st.permutations(list(range(len(BATCHES)))), cuts=st.sets(st.integers(1, len(BATCHES) - 1)))
def test_current_content_ignores_grouping_and_arrival_order(spark, order, cuts):
    folder = tempfile.mkdtemp(prefix="cubereport-grouping-")
    handler = streams.CurrentCubeUpsert(folder)
    arrived = [BATCHES[i] for i in order]
    bounds = [0, *sorted(cuts), len(arrived)]
    for epoch, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        handler(spark.createDataFrame([x for b in arrived[lo:hi] for x in b], DDL), epoch)
    schema = spark.createDataFrame([], DDL).schema
    got = streams.read_current(spark, folder, schema)
    want = deliveries.current_cube(all_rows(spark, BATCHES))
    assert diff(spark_rows(got), spark_rows(want)) is None


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order=st.permutations(list(range(len(BATCHES)))), cuts=st.sets(st.integers(1, len(BATCHES) - 1)))
def test_report_ignores_grouping_and_arrival_order(spark, order, cuts):
    folder = tempfile.mkdtemp(prefix="cubereport-grouping-")
    handler = streams.ReportUpsert(folder)
    arrived = [BATCHES[i] for i in order]
    bounds = [0, *sorted(cuts), len(arrived)]
    for epoch, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        handler(spark.createDataFrame([x for b in arrived[lo:hi] for x in b], DDL), epoch)
    current = deliveries.current_cube_labelled(all_rows(spark, BATCHES))
    assert diff(spark_rows(streams.read_report(spark, folder)),
                spark_rows(reports.report_standard(current))) is None
