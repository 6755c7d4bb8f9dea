"""Audits without an exact reference statement, checked against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from cubereport.functions import codes
from cubereport.plans import jobs


def _cells(rows):
    by_scen = defaultdict(set)
    for x in rows:
        scen = "-".join(p if p is not None else codes.MISSING_PART for p in (x.ALLSCEN1, x.ALLSCEN2, x.ALLSCEN3))
        by_scen[scen].add((x.VAR_ID, x.VAR_UNIT, x.ANYREGION, x.ITEM_AG, x.Year))
    return by_scen


def test_approx_distinct_cells_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {k: len(v) for k, v in _cells(jobs.clean_cube_standard(spark, folder).collect()).items()}
    got = {x.Scenario: x.cells for x in jobs.approx_distinct_cells_per_scenario(spark, folder).collect()}
    assert set(got) == set(exact)
    for scen, n in exact.items():
        assert abs(got[scen] - n) <= 0.05 * n, (scen, got[scen], n)


def test_value_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    values = defaultdict(list)
    for x in jobs.clean_cube_standard(spark, folder).select("VAR_ID", "VAR_UNIT", "Value").collect():
        v = x.Value
        if v is not None and not math.isnan(v) and not math.isinf(v):
            values[(x.VAR_ID, x.VAR_UNIT)].append(v)
    got = jobs.value_quantiles_by_series(spark, folder).collect()
    assert {(x.VAR_ID, x.VAR_UNIT) for x in got} == set(values)
    for x in got:
        vs = sorted(values[(x.VAR_ID, x.VAR_UNIT)])
        n = len(vs)
        assert x.n == n
        for q, est in ((0.5, x.p50), (0.9, x.p90), (0.99, x.p99)):
            lo = sum(1 for v in vs if v < est)
            hi = sum(1 for v in vs if v <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (x.VAR_ID, x.VAR_UNIT, q)


def test_ingest_and_quarantine_account_for_every_row(spark, small_dir):
    accepted = jobs.ingest_cube_validated(spark, small_dir).count()
    rejected = jobs.quarantine_cube_rows(spark, small_dir).count()
    assert accepted + rejected == jobs.raw_cube(spark, small_dir).count()


def test_exclusion_audit_sums_to_unfiltered(spark, small_dir):
    audit = Counter()
    kept = Counter()
    for x in jobs.exclusion_audit(spark, small_dir).collect():
        audit[x.Scenario] += x.rows
        if x.outcome == "kept":
            kept[x.Scenario] += x.rows
    unfiltered = Counter(x.Scenario for x in jobs.report_standard_unfiltered(spark, small_dir).collect())
    report = Counter(x.Scenario for x in jobs.report_standard(spark, small_dir).collect())
    assert audit == unfiltered
    assert +kept == +report


def test_upsert_is_idempotent(spark, small_dir):
    from cubereport.operators import publish
    new = jobs.report_standard(spark, small_dir)
    once = publish.upsert_by_scenario(jobs.published(spark, small_dir), new)
    twice = publish.upsert_by_scenario(once, new)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_gas_corrected_differs_only_in_gas_rows(spark, small_dir):
    base = jobs.report_standard(spark, small_dir).collect()
    fixed = jobs.report_standard_gas_corrected(spark, small_dir).collect()
    gas = ("ECH4", "EN2O")
    assert Counter(tuple(x) for x in base if x.Variable not in gas) == \
        Counter(tuple(x) for x in fixed if x.Variable not in gas)
    a = sorted((x.Value for x in base if x.Variable in gas and x.Value is not None and not math.isnan(x.Value)))
    b = sorted((x.Value for x in fixed if x.Variable in gas and x.Value is not None and not math.isnan(x.Value)))
    assert len(a) == len(b)
    assert all(math.isclose(u * 1e6, v, rel_tol=1e-9) or u == v for u, v in zip(a, b))
