"""Suggestions for misspelt series, against a comparison of all labels with all codes."""

from __future__ import annotations

from cubereport.operators import rules
from cubereport.plans import jobs


def edits(a: str, b: str) -> int:
    a, b, row = a.lower(), b.lower(), range(len(b) + 1)
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(now[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = now
    return row[-1]


def by_hand(series: dict, table) -> set:
    pairs = {(r.variable, r.unit) for r in table}
    out = set()
    for (variable, unit), rows in series.items():
        if (variable, unit) in pairs or (variable, None) in pairs:
            continue
        near = [(edits(variable, v), edits(unit, u or unit), v, u or unit) for v, u in pairs]
        best = min(near)[:2]
        out |= {(variable, unit, rows, v, u, *best) for *found, v, u in near
                if tuple(found) == best and 2 * best[0] < len(variable) and 2 * best[1] < len(unit)}
    return out


def test_suggestions_equal_a_full_comparison(spark, small_dir):
    cube = jobs.standard_cube(spark, small_dir)
    # Made-up misspellings: ties, other cases, a no-break space, and labels too far from any code.
    more = [("PROD", "1000 t"), ("YIXD", "t/ha"), ("YI D", "T/HA"), ("ch4x", "anything"), ("LAND", "1000 ha"), ("Q", "1000 t"), ("Prod", "PJ"), ("", "t/ha"), ("NTR", "gprot/cap/d")]
    made = spark.createDataFrame([(*m, *[None] * 7) for m in more], cube.schema)
    series = {(r.VAR_ID, r.VAR_UNIT): r["count"] for r in cube.union(made).groupBy("VAR_ID", "VAR_UNIT").count().collect()}
    got = jobs.near_miss.near_miss_series(cube.union(made), rules.report_rules()).collect()
    want = by_hand(series, rules.report_rules())
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert ("PROD", "1000 t", 1, "Prod", "1000 t", 0, 0) in {(*r[:2], 1, *r[3:]) for r in got}
