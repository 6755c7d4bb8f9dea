"""Upserting reports into a Scenario-partitioned published table, and comparing reports."""

from __future__ import annotations

import os

from cubereport.operators import publish
from cubereport.sources.scan import REPORT_SCHEMA
from frames import diff, spark_rows

OLD = [
    ("M", "A", "EUR", "WHT", "Prod", 2030, "1000 t", 1.0),
    ("M", "A", "EUR", "WHT", "Prod", 2030, "1000 t", 1.0),
    ("M", "B", "EUR", "WHT", "Prod", 2030, "1000 t", 2.0),
    ("M", "B", None, "WHT", "Prod", 2040, None, None),
]
NEW = [
    ("M", "B", "EUR", "WHT", "Prod", 2030, "1000 t", 2.0 + 1e-12),
    ("M", "B", "EUR", "RIC", "Prod", 2030, "1000 t", float("nan")),
    ("M", "C", "USA", "WHT", "Prod", 2030, "1000 t", 3.0),
]


def test_upsert_replaces_whole_scenarios_and_is_idempotent(spark, scratch):
    table = os.path.join(scratch, "published")
    publish.upsert_table(spark.createDataFrame(OLD, REPORT_SCHEMA), table)
    new = spark.createDataFrame(NEW, REPORT_SCHEMA)
    publish.upsert_table(new, table)
    once = spark_rows(publish.read_table(spark, table))
    want = spark_rows(spark.createDataFrame(OLD[:2] + NEW, REPORT_SCHEMA))
    assert diff(once, want) is None
    publish.upsert_table(new, table)
    assert diff(spark_rows(publish.read_table(spark, table)), once) is None


def test_upsert_frame_matches_table_upsert(spark):
    merged = publish.upsert_by_scenario(spark.createDataFrame(OLD, REPORT_SCHEMA),
                                        spark.createDataFrame(NEW, REPORT_SCHEMA))
    assert diff(spark_rows(merged), spark_rows(spark.createDataFrame(OLD[:2] + NEW, REPORT_SCHEMA))) is None


def test_diff_statuses(spark):
    old = spark.createDataFrame(OLD, REPORT_SCHEMA)
    new = spark.createDataFrame(NEW, REPORT_SCHEMA)
    got = {(x.Scenario, x.Region, x.Item, x.Year): (x.old_rows, x.new_rows, x.status)
           for x in publish.diff_vs_published(old, new).collect()}
    assert got == {
        ("B", "EUR", "WHT", 2030): (1, 1, "same"),
        ("B", None, "WHT", 2040): (1, 0, "removed"),
        ("B", "EUR", "RIC", 2030): (0, 1, "added"),
        ("C", "USA", "WHT", 2030): (0, 1, "added"),
    }
