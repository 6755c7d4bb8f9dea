"""Faulty report rows, scenarios that look alike and corrections that are overdue, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from cubereport.operators import rules, template_check
from cubereport.plans import changes, jobs
from cubereport.sinks import csv
from cubereport.sources import scan
from cubereport.streaming import deliveries as streams
from cubereport.streaming import overdue
from frames import diff, rows_of, spark_rows
from test_streaming import T0, delivery, land, r, stream_of


def test_every_fault_of_a_report_row_is_named(spark):
    nan = float("nan")
    rows = {
        ("EUR", "WHT", "FOOD", 2030, "1000 t", 1.0): [],
        ("ROW", "ALL", "FOOD", 2031, "t", 1.0): ["item", "region", "unit", "year"],
        ("EUR", "WHT", "food", None, None, nan): ["missing", "variable", "year"],
        ("EUR", "FOR", "LAND", 2030, "any unit", 1.0): [],
        ("EUR", "TOT", "ECH4", 2030, "ktN2O", 1.0): [],
        ("EUR", "TOT", "ECH4_eq", 2030, "ktN2O", 1.0): ["unit"],
        (None, "WHT", "FOOD", 2030, "1000 t", 1.0): ["conflict", "missing"],
        (None, "WHT", "FOOD", 2030, "1000 t", None): ["conflict", "missing"],
        ("USA", "WHT", "FOOD", 2030, "1000 t", nan): ["missing"],
    }
    report = spark.createDataFrame([("M", "s", *k) for k in rows for _ in range(2)], scan.REPORT_SCHEMA)
    got = template_check.template_faults(report, rules.report_rules())
    assert diff(spark_rows(got), rows_of([("M", "s", *k, f) for k, f in rows.items() for _ in range(2)])) is None


def test_rows_without_faults_are_written_as_one_report(spark, small_dir, scratch):
    faulty = jobs.report_template_check(spark, small_dir, scratch + "/passed.csv")
    passed = csv.read_report_csv(spark, scratch + "/passed.csv")
    assert passed.count() > 0 and faulty.count() > 0
    every = passed.unionByName(faulty.drop("faults"))
    assert diff(spark_rows(every), spark_rows(jobs.published(spark, small_dir))) is None


def test_copied_scenario_is_wholly_alike(spark):
    def rows(scenario, *values):
        return [("M", scenario, None, "WHT", "FOOD", 2000 + 10 * k, "t", v) for k, v in enumerate(values)]

    report = spark.createDataFrame(rows("a", 1.0, 2.0, 0.0, 5.0) + rows("a", 3.0, 2.0, 0.0, None) + rows("b", 2.0, 2.0, 0.0)
                                   + rows("c", 2.01, 3.0) + rows("d", 9.0), scan.REPORT_SCHEMA)
    got = changes.scenario_lookalikes(report)
    assert diff(spark_rows(got), [("a", "b", 3, 3, 1.0), ("a", "c", 2, 1, 1 / 3), ("b", "c", 2, 1, 1 / 3)]) is None


def test_overdue_runs_are_told_once_and_withdrawn_by_late_corrections(spark, scratch):
    day, bad, good = 24, r("food", 1.0, year="abc"), r("food", 1.0)
    batches = [
        delivery(1, "0", 0, [bad, bad, good]),
        delivery(2, "1", day, [bad]),
        delivery(3, "2", 15 * day, [good]),  # run 0 is overdue now, run 1 on the day
        delivery(4, "1", 16 * day, [good]),  # too late for run 1
        delivery(5, "0", 14 * day, [good]),  # in time for run 0, but arrives late
    ]

    def at(days):
        return T0 + dt.timedelta(days=days)

    first, second = ("0", 1, at(0), 2, at(14), None), ("1", 2, at(1), 1, at(15), at(16))
    for batch, want in zip(batches, ([], [], [first], [first, second], [second])):
        land(spark, scratch + "/in", [batch])
        for _ in range(2):  # a restart without new files changes nothing
            streams.run_stream(stream_of(spark, scratch + "/in"), overdue.OverdueRuns(scratch + "/out"), scratch + "/ckpt")
        assert diff(spark_rows(overdue.read_overdue(spark, scratch + "/out")), rows_of(want)) is None
    notices = [(n.batch_id, n.overdue) for n in overdue.read_notices(spark, scratch + "/out").orderBy("micro_batch").collect()]
    assert notices == [(1, True), (2, True), (1, False)]
    # All at once, or a micro-batch again: the same result.
    overdue.OverdueRuns(scratch + "/out")(spark.createDataFrame(batches[4], stream_of(spark, scratch + "/in").schema), 4)
    assert diff(spark_rows(overdue.read_overdue(spark, scratch + "/out")), rows_of([second])) is None
