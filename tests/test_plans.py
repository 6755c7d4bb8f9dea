"""Physical plan checks: scans, shuffles, pruning and no Python in the hot path."""

from __future__ import annotations

import re

import pytest

from cubereport.operators import audit, deliveries
from cubereport.plans import jobs, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(text: str) -> list[str]:
    return re.findall(r"FileScan parquet \[([^\]]*)\]", text)


def shuffles(text: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", text))


@pytest.mark.parametrize("name", ["report_standard", "report_standard_unlabelled", "report_legacy",
                                  "report_standard_from_batches"])
def test_reports_need_no_python(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEvalPython" not in text


def test_standard_report_is_two_scans_one_shuffle(spark, small_dir):
    text = plan_text(jobs.report_standard(spark, small_dir))
    assert text.count("FileScan parquet") == 2
    assert shuffles(text) == 1
    assert "BroadcastHashJoin" in text
    assert all("ALLRUN" not in cols for cols in scanned_columns(text))


def test_comprehensive_report_adds_only_the_sort(spark, small_dir, monkeypatch):
    """The rules are applied once, to be stored; the sort, which reads its input twice, reads what was stored."""
    store, unsorted = reports.stored, []
    monkeypatch.setattr(reports, "stored", lambda df, name: unsorted.append(plan_text(df)) or store(df, name))
    text = plan_text(jobs.report_comprehensive(spark, small_dir))
    assert text.count("FileScan parquet") == 1 and "VAR_ID" not in text
    assert shuffles(text) == 1 and "rangepartitioning" in text
    (before,) = unsorted
    assert before.count("FileScan parquet") == 2
    assert shuffles(before) == 1 and "rangepartitioning" not in before


def test_series_rules_need_no_shuffle(spark, small_dir):
    for name in ("series_dry_matter", "series_general", "series_gas_emissions", "series_land_noncrop"):
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        assert shuffles(text) == 0, name
        assert text.count("FileScan parquet") == 1, name


def test_totals_aggregate_partially_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.total_food(spark, small_dir))
    assert shuffles(text) == 1
    assert "partial_sum" in text and "partial_count" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.gas_unit_misses(spark, small_dir))
    (cols,) = scanned_columns(text)
    assert "value#" not in cols and "ScenYear" not in cols and "ALLRUN" not in cols


def test_current_cube_decides_on_batch_summary(spark, small_dir):
    text = plan_text(deliveries.current_cube(jobs.batches(spark, small_dir)))
    assert "LeftSemi" in text
    assert "Window" not in text


def test_repeated_rows_are_counted_only_after_rows_are_dealt_to_tasks(spark):
    """A task that reads a well compressed file would otherwise hold all its rows. Every second row is the same here."""
    rows = spark.range(2000).selectExpr("if(id % 2 = 0, null, string(id % 900)) as label", "if(id % 2 = 0, double('NaN'), 1.0) as value")
    counted = audit.repeated_rows(rows)
    above, below = plan_text(counted).split("REBALANCE", 1)
    assert "Aggregate" in above and "Aggregate" not in below
    assert {r.copies: r["count"] for r in counted.groupBy("copies").count().collect()} == {1000: 1, 3: 100, 2: 350}
