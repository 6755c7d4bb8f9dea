"""Tables that keep what was delivered: published versions, current runs and value summaries. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cubereport.operators import drift, history, publish
from cubereport.plans import jobs, reports
from cubereport.sinks import current
from cubereport.sinks.files import FileSystem
from cubereport.sources.scan import REPORT_SCHEMA
from frames import diff, spark_rows

BATCH = ("batch_id bigint, delivered_at timestamp, ALLRUN string, VAR_ID string, VAR_UNIT string, ANYREGION string, ITEM_AG string, "
         "ALLSCEN1 string, ALLSCEN2 string, ALLSCEN3 string, ScenYear string, value double")
START = [("M", "A-A-A", "EUR", "WHT", "Prod", 2030, "1000 t", 1.0), ("M", "A-A-A", "EUR", "WHT", "Prod", 2030, "1000 t", 1.0),
         ("M", "Z-Z-Z", "EUR", "WHT", "Prod", 2030, "1000 t", 1.0)]


def delivery(batch, day, run, *parts, value=5.0, year="2030"):
    return [(batch, dt.datetime(2026, 1, day), run, "Prod", "1000 t", "EUR", "WHT", p, p, p, year, value) for p in parts]


FIRST = delivery(1, 10, "r1", "A", "A", "B") + delivery(2, 5, "r2", "B") + delivery(3, 9, "r1", "A", value=9.0)
SECOND = delivery(4, 10, "r1", "A", value=7.0) + delivery(5, 20, "r2", "C", year="1990") + delivery(6, 19, "r2", "A") + delivery(7, 1, "", "B")
VERSIONS = {("A-A-A", 1, None, None, None, 2), ("A-A-A", 2, "r1", 1, None, 2), ("A-A-A", 3, "r1", 4, "r1", 1),
            ("B-B-B", 1, "r1", 1, None, 1), ("B-B-B", 2, "r2", 2, "r1", 1), ("B-B-B", 3, "", 7, "r2", 1), ("Z-Z-Z", 1, None, None, None, 1)}


def test_versions_of_a_published_report(spark, scratch, monkeypatch):
    table, first, both = scratch + "/table", spark.createDataFrame(FIRST, BATCH), spark.createDataFrame(FIRST + SECOND, BATCH)
    history.start_table(spark.createDataFrame(START, REPORT_SCHEMA), table)
    history.publish_deliveries(first, table)
    before = spark_rows(history.read_version(spark, table))

    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(FileSystem, "replace", fail)
        with pytest.raises(OSError):
            history.publish_deliveries(both, table)
    assert spark_rows(history.read_version(spark, table)) == before

    for _ in range(2):  # doing it again adds no version
        history.publish_deliveries(both, table)
        assert set(map(tuple, history.versions(spark, table).collect())) == VERSIONS
    assert diff(spark_rows(history.read_version(spark, table, batch_id=3)), before) is None
    assert {(r.Scenario, r.Value) for r in history.read_version(spark, table).collect()} == {
        ("A-A-A", 7.0), ("B-B-B", 5.0), ("Z-Z-Z", 1.0)}


def test_last_versions_make_up_the_table(spark, small_dir, scratch):
    """The table equals one that every delivery's own report is merged into, one after the other."""
    table, batches = scratch + "/table", jobs.batches(spark, small_dir)
    history.start_table(jobs.published(spark, small_dir), table)
    history.publish_deliveries(batches, table)
    want, newest = jobs.published(spark, small_dir), {}
    for r in batches.groupBy("batch_id", "ALLRUN").agg({"delivered_at": "max"}).orderBy("batch_id", "ALLRUN").collect():
        if r[2] >= newest.get(r.ALLRUN, r[2]):
            newest[r.ALLRUN] = r[2]
            own = batches.where((batches.batch_id == r.batch_id) & (batches.ALLRUN == r.ALLRUN)).drop("batch_id", "delivered_at")
            want = spark.createDataFrame(publish.upsert_by_scenario(want, reports.report_standard(own)).collect(), REPORT_SCHEMA)
    assert diff(spark_rows(history.read_version(spark, table)), spark_rows(want)) is None


def test_only_newer_deliveries_replace_a_run(spark, scratch):
    table = scratch + "/current"
    given = [spark.createDataFrame(rows, BATCH) for rows in (
        delivery(1, 10, "r1", "A", "A") + delivery(2, 5, "") + delivery(3, 5, "r2", "B"), delivery(4, 9, "r1", "A") + delivery(5, 6, "r2", "C"))]

    def files():
        fs = FileSystem(spark, table)
        return {run: fs.list_files(f"{table}/run=run-{run}") for run in ("r1", "r2")}

    current.update_current(given[0], table)
    first = files()
    current.update_current(given[1], table)
    second = files()
    assert second["r1"] == first["r1"] and second["r2"] != first["r2"]
    current.update_current(given[0].union(given[1]), table)
    assert files() == second
    got = current.read_current(spark, table, given[0].schema)
    assert sorted((r.ALLRUN, r.batch_id) for r in got.collect()) == [("r1", 1), ("r1", 1), ("r2", 5)]
    assert current.read_current(spark, scratch + "/none", given[0].schema).count() == 0


def test_drift_is_near_the_exact_one(spark, scratch):
    rng = random.Random(8)
    values = {1: [rng.gauss(0, 1) for _ in range(4000)], 2: [rng.gauss(0.3, 1) for _ in range(3000)] + [float("nan"), None, float("inf")],
              3: [float(round(rng.gauss(0, 2))) for _ in range(5000)], 4: [1e6], 5: [0.0] * 700}
    rows = [(b, dt.datetime(2026, 1, 1), "r", " Prod", "t\t", None, None, None, None, None, None, v) for b, vs in values.items() for v in vs]
    batches, table = spark.createDataFrame(rows, BATCH), scratch + "/summaries"
    for part in (batches.where("batch_id < 3"), batches, batches):  # batches that are known are not summarised again
        drift.store_summaries(part, table)
    got = {r.batch_id: r for r in drift.value_drift(drift.read_summaries(spark, table)).collect()}
    earlier: list = []
    for batch, own in values.items():
        own = sorted(v for v in own if v is not None and abs(v) < float("inf"))
        if earlier:
            exact = max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in earlier) / len(earlier)) for x in {*own[::7], *earlier[::7], *own[-1:]})
            r = got.pop(batch)
            assert (r.VAR_ID, r.VAR_UNIT, r.n, r.n_before) == ("Prod", "t", len(own), len(earlier)) and abs(r.drift - exact) < 0.02
        earlier += own
    assert not got
