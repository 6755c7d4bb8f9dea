"""Series rules: which cube rows feed the report, and under which codes.

A rule selects input rows by exact variable code, optionally by unit and by
item, and says what the selected row becomes. Rules are independent: one input
row can feed several rules, and a row that matches none is dropped. Rules flagged
``total`` are summed per cell instead of passed through.

All rules are rows of one small constant table. Applying a set of rules is a
single broadcast hash join on the variable code with the unit and item tests as
the residual condition. The table's size is fixed by the code lists (a few
hundred rows), never by the data, so broadcasting it is always safe. Plain rows
leave the join without a shuffle; only total members go through one partial and
final aggregation, which also absorbs hot cells map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubereport.functions import codes, labels
from cubereport.operators import report

DRY_MATTER = "dry_matter"
GENERAL = "general"
GAS = "gas_emissions"
PROTEIN_PROTO = "protein_proto"
PROTEIN_PROTI = "protein_proti"
LAND_NONCROP = "land_noncrop"
CROPLAND = "cropland"
FOOD = "food"
NITROGEN = "nitrogen"
PHOSPHORUS = "phosphorus"
SUM = "sum"

PLAIN_FAMILIES = (DRY_MATTER, GENERAL, GAS, PROTEIN_PROTO, PROTEIN_PROTI, LAND_NONCROP)
TOTAL_FAMILIES = (CROPLAND, FOOD, NITROGEN, PHOSPHORUS)

# Cube columns a rule reads and writes, in canonical order.
CELL_COLUMNS = ("VAR_ID", "VAR_UNIT", "ANYREGION", "ITEM_AG", "ALLSCEN1", "ALLSCEN2", "ALLSCEN3", "Year")


@dataclass(frozen=True)
class Rule:
    """One selection-and-recode rule.

    ``unit`` / ``item`` of None match any unit / item. ``out_unit`` / ``out_item``
    of None keep the input's, except that ``unit_lookup`` maps the unit through
    the gas-unit dictionary (NULL on a miss). ``divide`` divides the value by
    the job's gas divisor. ``total`` marks members of a per-cell sum.
    """

    family: str
    variable: str
    unit: str | None
    item: str | None
    out_variable: str
    out_unit: str | None = None
    out_item: str | None = None
    unit_lookup: bool = False
    divide: bool = False
    total: bool = False


RULE_SCHEMA = T.StructType([
    T.StructField("family", T.StringType(), False),
    T.StructField("variable", T.StringType(), False),
    T.StructField("unit", T.StringType(), True),
    T.StructField("item", T.StringType(), True),
    T.StructField("out_variable", T.StringType(), False),
    T.StructField("out_unit", T.StringType(), True),
    T.StructField("out_item", T.StringType(), True),
    T.StructField("unit_lookup", T.BooleanType(), False),
    T.StructField("divide", T.BooleanType(), False),
    T.StructField("total", T.BooleanType(), False),
])
assert [f.name for f in fields(Rule)] == RULE_SCHEMA.names


def dry_matter_rules() -> list[Rule]:
    """Dry-matter variables in either dry-matter unit (variables and units crossed)."""
    return [
        Rule(DRY_MATTER, var, unit, None, out_var, out_unit)
        for var, out_var in codes.DRY_MATTER_VARIABLES.items()
        for unit, out_unit in codes.DRY_MATTER_UNITS.items()
    ]


def general_rules(variables: Sequence[str] = codes.GENERAL_VARIABLES) -> list[Rule]:
    """General variables in any accepted unit; units relabelled, two emission names renamed."""
    return [
        Rule(GENERAL, var, unit, None, codes.EQUIVALENT_RENAMES.get(var, var), out_unit)
        for var in dict.fromkeys(variables)
        for unit, out_unit in codes.GENERAL_UNITS.items()
    ]


def gas_rules() -> list[Rule]:
    """Methane and nitrous oxide in any unit; unit looked up, value divided."""
    return [
        Rule(GAS, var, None, None, out_var, unit_lookup=True, divide=True)
        for var, out_var in codes.GAS_VARIABLES.items()
    ]


def protein_rules(report_variable: str) -> list[Rule]:
    """The protein supply series reported as ``report_variable`` (PROTO or PROTI)."""
    family = PROTEIN_PROTO if report_variable == "PROTO" else PROTEIN_PROTI
    return [
        Rule(family, var, unit, None, out_var, out_unit)
        for var, unit, out_var, out_unit in codes.PROTEIN_SERIES
        if out_var == report_variable
    ]


def land_noncrop_rules() -> list[Rule]:
    """Non-crop land classes, in any unit, with short item codes."""
    return [
        Rule(LAND_NONCROP, codes.LAND_VARIABLE, None, item, codes.LAND_REPORT_VARIABLE, out_item=code)
        for item, code in codes.NONCROP_LAND_ITEMS.items()
    ]


def cropland_rules() -> list[Rule]:
    """Members of total cropland: three crop land classes, any unit."""
    return [
        Rule(CROPLAND, codes.LAND_VARIABLE, None, item, codes.LAND_REPORT_VARIABLE,
             out_item=codes.CROPLAND_REPORT_ITEM, total=True)
        for item in codes.CROPLAND_ITEMS
    ]


def sum_rules(ids: Iterable[str], new_id: str, unit: str = codes.MASS_UNIT, family: str = SUM) -> list[Rule]:
    """Members of a general roll-up: ``ids`` in ``unit``, summed into ``new_id``."""
    return [Rule(family, var, unit, None, new_id, total=True) for var in dict.fromkeys(ids)]


def food_rules() -> list[Rule]:
    return sum_rules(codes.FOOD_MEMBERS, "FOOD", family=FOOD)


def nitrogen_rules() -> list[Rule]:
    return sum_rules(codes.NITROGEN_MEMBERS, "FRTN", family=NITROGEN)


def phosphorus_rules() -> list[Rule]:
    return sum_rules(codes.PHOSPHORUS_MEMBERS, "FRTP", family=PHOSPHORUS)


def total_rules() -> list[Rule]:
    """Members of the four totals: cropland, food, nitrogen and phosphorus."""
    return cropland_rules() + food_rules() + nitrogen_rules() + phosphorus_rules()


def report_rules(general_variables: Sequence[str] = codes.GENERAL_VARIABLES) -> list[Rule]:
    """All ten rules of a report, without repeated rule rows."""
    rules = (
        dry_matter_rules() + general_rules(general_variables) + gas_rules()
        + protein_rules("PROTO") + protein_rules("PROTI") + land_noncrop_rules()
        + total_rules()
    )
    return list(dict.fromkeys(rules))


def rules_frame(spark, rules: Sequence[Rule]) -> DataFrame:
    """The rule table as a small local DataFrame."""
    return spark.createDataFrame([astuple(r) for r in rules], RULE_SCHEMA)


def _rule_condition():
    return (
        (F.col("c.VAR_ID") == F.col("r.variable"))
        & (F.col("r.unit").isNull() | (F.col("c.VAR_UNIT") == F.col("r.unit")))
        & (F.col("r.item").isNull() | (F.col("c.ITEM_AG") == F.col("r.item")))
    )


def rows_matching(cube: DataFrame, rules: Sequence[Rule], how: str = "left_semi") -> DataFrame:
    """Cube rows that satisfy some rule (``left_semi``) or none (``left_anti``), once each."""
    r = F.broadcast(rules_frame(cube.sparkSession, rules)).alias("r")
    return cube.alias("c").join(r, _rule_condition(), how).select(*[F.col(f"c.{x}") for x in cube.columns])


def match_rules(cube: DataFrame, rules: Sequence[Rule], divisor: float = codes.GAS_DIVISOR) -> DataFrame:
    """Join cube rows to the rules they satisfy and apply each rule's recoding.

    Returns the cube's columns recoded, plus ``family`` and ``total``; a row
    appears once per rule it satisfies.
    """
    r = F.broadcast(rules_frame(cube.sparkSession, rules)).alias("r")
    c = cube.alias("c")
    cond = _rule_condition()
    gas_units = F.create_map(*[F.lit(x) for kv in codes.GAS_UNITS.items() for x in kv])
    unit = (
        F.when(F.col("r.unit_lookup"), F.try_element_at(gas_units, F.col("c.VAR_UNIT")))
        .when(F.col("r.out_unit").isNotNull(), F.col("r.out_unit"))
        .otherwise(F.col("c.VAR_UNIT"))
    )
    value = F.when(F.col("r.divide"), F.col("c.Value") / F.lit(float(divisor))).otherwise(F.col("c.Value"))
    extra = [F.col(f"c.{x}") for x in cube.columns if x not in (*CELL_COLUMNS, "Value")]
    return c.join(r, cond, "inner").select(
        *extra,
        F.col("r.out_variable").alias("VAR_ID"),
        unit.alias("VAR_UNIT"),
        F.col("c.ANYREGION").alias("ANYREGION"),
        F.coalesce(F.col("r.out_item"), F.col("c.ITEM_AG")).alias("ITEM_AG"),
        F.col("c.ALLSCEN1").alias("ALLSCEN1"),
        F.col("c.ALLSCEN2").alias("ALLSCEN2"),
        F.col("c.ALLSCEN3").alias("ALLSCEN3"),
        F.col("c.Year").alias("Year"),
        value.alias("Value"),
        F.col("r.family").alias("family"),
        F.col("r.total").alias("total"),
    )


def plain_rows(matched: DataFrame) -> DataFrame:
    """Rows of non-total rules, passed through one per match (repeats kept)."""
    keys = [x for x in matched.columns if x not in ("family", "total")]
    return matched.filter(~F.col("total")).select(*keys)


def summed_rows(matched: DataFrame) -> DataFrame:
    """Per-cell sums of total-rule members, NULL if any member is NULL.

    The group key is every label column after recoding, including any extra
    columns carried by the cube (the run id for per-run totals).
    """
    extra = [x for x in matched.columns if x not in (*CELL_COLUMNS, "Value", "family", "total")]
    return (
        matched.filter(F.col("total"))
        .groupBy("family", *extra, *CELL_COLUMNS)
        .agg(labels.strict_sum("Value").alias("Value"))
        .select(*extra, *CELL_COLUMNS, "Value")
    )


def apply_rules(cube: DataFrame, rules: Sequence[Rule], divisor: float = codes.GAS_DIVISOR) -> DataFrame:
    """Rows of ``rules`` on ``cube``: plain matches stacked with per-cell totals."""
    matched = match_rules(cube, rules, divisor)
    has_plain = any(not r.total for r in rules)
    has_total = any(r.total for r in rules)
    if has_plain and has_total:
        return report.union_strict([plain_rows(matched), summed_rows(matched)])
    if has_total:
        return summed_rows(matched)
    return plain_rows(matched)


# One function per rule, each the rule engine given a subset of the rule table.

def dry_matter(cube: DataFrame) -> DataFrame:
    """Dry-matter series recoded to ``*_dm`` names and plain units."""
    return apply_rules(cube, dry_matter_rules())


def general_series(cube: DataFrame, variables: Sequence[str] = codes.GENERAL_VARIABLES) -> DataFrame:
    """General series in accepted units, units relabelled, ECH4/EN2O renamed ``_eq``."""
    return apply_rules(cube, general_rules(variables))


def gas_emissions(cube: DataFrame, divisor: float = codes.GAS_DIVISOR) -> DataFrame:
    """CH4 and N2O as ECH4 and EN2O in any unit, unit looked up, value divided."""
    return apply_rules(cube, gas_rules(), divisor)


def protein_proto(cube: DataFrame) -> DataFrame:
    """Protein supply per capita as PROTO in gprt/cap/day."""
    return apply_rules(cube, protein_rules("PROTO"))


def protein_proti(cube: DataFrame) -> DataFrame:
    """Second protein supply series as PROTI in gprt/cap/day."""
    return apply_rules(cube, protein_rules("PROTI"))


def land_noncrop(cube: DataFrame) -> DataFrame:
    """Non-crop land classes as LAND with short item codes."""
    return apply_rules(cube, land_noncrop_rules())


def cropland_total(cube: DataFrame) -> DataFrame:
    """Total cropland (LAND / CRP) per unit, region, scenario and year."""
    return apply_rules(cube, cropland_rules())


def food_total(cube: DataFrame) -> DataFrame:
    """Food use including waste (FOOD) per cell, in thousand tonnes."""
    return apply_rules(cube, food_rules())


def nitrogen_total(cube: DataFrame) -> DataFrame:
    """Total nitrogen fertiliser (FRTN) per cell."""
    return apply_rules(cube, nitrogen_rules())


def phosphorus_total(cube: DataFrame) -> DataFrame:
    """Total phosphorus fertiliser (FRTP) per cell."""
    return apply_rules(cube, phosphorus_rules())


def sum_variables(cube: DataFrame, ids: Iterable[str], new_id: str, unit: str = codes.MASS_UNIT) -> DataFrame:
    """General roll-up: ``ids`` in ``unit`` summed per cell into ``new_id``.

    No member rows give an empty result.
    """
    rules = sum_rules(ids, new_id, unit)
    if not rules:
        return cube.filter(F.lit(False))
    return apply_rules(cube, rules)


def totals_per_run(cube: DataFrame) -> DataFrame:
    """The four totals with the run id in every group key, so runs stay apart."""
    if "ALLRUN" not in cube.columns:
        raise ValueError("totals per run need the ALLRUN column")
    return apply_rules(cube, total_rules())
