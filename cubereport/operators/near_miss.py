"""Suggest the intended code for series that no report rule accepts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubereport.operators import rules


def _edits(label: str, codes: Column) -> Column:
    """Single-character edits between a label and each of a list of codes, ignoring case."""
    return F.transform(codes, lambda code: F.levenshtein(F.lower(label), F.lower(code)))


def _nearest(label: str, codes: Column) -> Column:
    """The codes with the fewest edits to a label, each with that number."""
    edits = _edits(label, codes)
    pairs = F.arrays_zip(codes.alias("code"), edits.alias("edits"))
    return F.filter(pairs, lambda pair: pair["edits"] == F.array_min(edits))


def near_miss_series(cube: DataFrame, table: Sequence[rules.Rule]) -> DataFrame:
    """The accepted series nearest to each series of a cleaned cube that no rule of ``table`` accepts.

    Rows are counted by series first, so that labels are compared once for each
    series. The accepted variables, and the units of each, are constants in the plan:
    a few hundred at most, as they come from the code lists. First the variables with
    the fewest edits count, then among their units those with the fewest. A label
    that would change by half its characters or more gets no suggestion.
    """
    units: dict[str, set] = {}
    for rule in table:
        units.setdefault(rule.variable, set()).add(rule.unit)
    fixed = {variable: sorted(known) for variable, known in units.items() if None not in known}
    accepted = F.create_map(*[x for v, known in fixed.items() for x in (F.lit(v), F.array(*map(F.lit, known)))])
    variables = F.array(*[F.lit(v) for v in sorted(units)])
    anyhow = F.col("VAR_ID").isin([v for v in units if v not in fixed])
    takes = anyhow | F.coalesce(F.array_contains(F.try_element_at(accepted, "VAR_ID"), F.col("VAR_UNIT")), F.lit(False))

    series = cube.groupBy("VAR_ID", "VAR_UNIT").agg(F.count("*").alias("rows")).where(~takes)
    by_variable = series.select("*", F.inline(_nearest("VAR_ID", variables))).withColumnsRenamed(
        {"code": "suggested_variable", "edits": "variable_edits"})
    # Where a rule takes any unit, the unit stays.
    known = F.coalesce(F.try_element_at(accepted, "suggested_variable"), F.array("VAR_UNIT"))
    by_unit = by_variable.select("*", F.inline(_nearest("VAR_UNIT", known))).withColumnsRenamed(
        {"code": "suggested_unit", "edits": "unit_edits"})
    fewest = F.expr("min(unit_edits) over (partition by VAR_ID, VAR_UNIT)")
    return (by_unit.withColumn("fewest", fewest).where("unit_edits = fewest")
            .where((2 * F.col("variable_edits") < F.length("VAR_ID")) & (2 * F.col("unit_edits") < F.length("VAR_UNIT")))
            .select("VAR_ID", "VAR_UNIT", "rows", "suggested_variable", "suggested_unit", "variable_edits", "unit_edits"))
