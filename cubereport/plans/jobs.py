"""Named jobs over a folder of exported tables.

Each job takes a ``SparkSession`` and the folder holding the exports
(``output_ag.parquet``, ``output_ag_uni.parquet``, ``output_ag_legacy.parquet``,
``output_ag_batches.parquet``, ``published_report.parquet``) and returns a lazy
``DataFrame``. Jobs that write files or tables do so in a fresh folder under
the cluster's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubereport.functions import codes
from cubereport.operators import audit, clean, deliveries, drift, history, near_miss, publish, report, rules, template_check
from cubereport.plans import balances, changes, ingest, reports, run
from cubereport.plans.profiles import LEGACY, PRESETS, STANDARD
from cubereport.session import fresh_dir, shared_dir, stored
from cubereport.sinks import csv, current
from cubereport.sources import scan
from cubereport.streaming import deliveries as streams
from cubereport.streaming import overdue

LABELLED_EXPORT = "output_ag"
UNLABELLED_EXPORT = "output_ag_uni"
LEGACY_EXPORT = "output_ag_legacy"
BATCH_EXPORT = "output_ag_batches"
PUBLISHED_REPORT = "published_report"

# Scenario labels of the subset report run.
SUBSET_SCENARIOS = ("SSP2-SPA0-BSALL", "SSP1-SPA0-BSALL", "SSP2-SPA1-BASE")

# Variables and name of the example roll-up.
ROLLUP_IDS = ("Feed", "OTHU")
ROLLUP_NAME = "FDOT"


def table_path(data_dir: str, name: str) -> str:
    """Path of export ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def raw_cube(spark: SparkSession, data_dir: str, name: str = LABELLED_EXPORT) -> DataFrame:
    return scan.read_cube(spark, table_path(data_dir, name))


def standard_cube(spark: SparkSession, data_dir: str, keep_run: bool = False) -> DataFrame:
    return clean.clean_cube(raw_cube(spark, data_dir), clean.ASCII, keep_run)


def unicode_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_cube(raw_cube(spark, data_dir), clean.UNICODE)


def legacy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_legacy_cube(scan.read_legacy_cube(spark, table_path(data_dir, LEGACY_EXPORT)))


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan.read_batches(spark, table_path(data_dir, BATCH_EXPORT))


def published(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan.read_report(spark, table_path(data_dir, PUBLISHED_REPORT))


# Cleaning.

def clean_cube_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled cube cleaned and typed by the standard (ASCII) trimming rule."""
    return standard_cube(spark, data_dir)


def clean_cube_comprehensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled cube cleaned and typed by the Unicode trimming rule."""
    return unicode_cube(spark, data_dir)


def clean_cube_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unlabelled export named by position, then cleaned like the labelled one."""
    return clean.clean_cube(raw_cube(spark, data_dir, UNLABELLED_EXPORT), clean.ASCII)


def clean_cube_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older export named by position, World replaced inside region labels."""
    return legacy_cube(spark, data_dir)


# Series rules and totals.

def series_dry_matter(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.dry_matter(standard_cube(spark, data_dir))


def series_general(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.general_series(standard_cube(spark, data_dir))


def series_gas_emissions(spark: SparkSession, data_dir: str, divisor: float = codes.GAS_DIVISOR) -> DataFrame:
    return rules.gas_emissions(standard_cube(spark, data_dir), divisor)


def series_protein_proto(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.protein_proto(standard_cube(spark, data_dir))


def series_protein_proti(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.protein_proti(standard_cube(spark, data_dir))


def series_land_noncrop(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.land_noncrop(standard_cube(spark, data_dir))


def total_cropland(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.cropland_total(standard_cube(spark, data_dir))


def total_food(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.food_total(standard_cube(spark, data_dir))


def total_nitrogen(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.nitrogen_total(standard_cube(spark, data_dir))


def total_phosphorus(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.phosphorus_total(standard_cube(spark, data_dir))


def sum_variables(spark: SparkSession, data_dir: str, ids: Sequence[str] = ROLLUP_IDS,
                  new_id: str = ROLLUP_NAME) -> DataFrame:
    return rules.sum_variables(standard_cube(spark, data_dir), ids, new_id)


def totals_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.totals_per_run(legacy_cube(spark, data_dir))


# Reports.

def report_standard_unfiltered(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL) -> DataFrame:
    return reports.report_unfiltered(standard_cube(spark, data_dir), STANDARD, model)


def report_standard(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL,
                    scenarios: Sequence[str] = ()) -> DataFrame:
    return reports.report_standard(raw_cube(spark, data_dir), model, scenarios)


def report_standard_scenarios(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL,
                              scenarios: Sequence[str] = SUBSET_SCENARIOS) -> DataFrame:
    return reports.report_standard(raw_cube(spark, data_dir), model, scenarios)


def report_standard_unlabelled(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL,
                               scenarios: Sequence[str] = ()) -> DataFrame:
    return reports.report_standard(raw_cube(spark, data_dir, UNLABELLED_EXPORT), model, scenarios)


def report_standard_gas_corrected(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL,
                                  scenarios: Sequence[str] = ()) -> DataFrame:
    return reports.report_standard(raw_cube(spark, data_dir), model, scenarios, codes.GAS_DIVISOR_CORRECTED)


def report_comprehensive(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL,
                         scenarios: Sequence[str] = codes.COMPREHENSIVE_SCENARIOS) -> DataFrame:
    return reports.report_comprehensive(raw_cube(spark, data_dir), model, scenarios)


def report_baseline(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL) -> DataFrame:
    return reports.report_comprehensive(raw_cube(spark, data_dir), model, ())


def report_soc(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL + "_SOC") -> DataFrame:
    return reports.report_comprehensive(raw_cube(spark, data_dir), model, codes.SOC_SCENARIOS)


def report_legacy(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL) -> DataFrame:
    raw = scan.read_legacy_cube(spark, table_path(data_dir, LEGACY_EXPORT))
    return reports.report_legacy(raw, model)


def food_by_decade(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL) -> DataFrame:
    """Food use including waste, as published in the standard report."""
    cube = report.select_series(standard_cube(spark, data_dir), codes.FOOD_MEMBERS)
    food = reports.report.shape_report(rules.food_total(cube), model)
    return reports.filter_report(food, STANDARD)


def list_scenarios(spark: SparkSession, data_dir: str, scenarios: Sequence[str] = ()) -> DataFrame:
    unfiltered = report_standard_unfiltered(spark, data_dir)
    return report.list_scenarios(report.keep_scenarios(unfiltered, scenarios))


def scenario_file_manifest(spark: SparkSession, data_dir: str, prefix: str = "./") -> DataFrame:
    """Files the older job writes: one per scenario label, with its report row count."""
    cube = legacy_cube(spark, data_dir)
    unfiltered = stored(reports.report_unfiltered(cube, LEGACY), "unfiltered-report")  # read twice, built once
    return report.scenario_manifest(unfiltered, reports.filter_report(unfiltered, LEGACY), prefix)


def write_report_csv(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL) -> DataFrame:
    """The standard report written to one CSV file and read back."""
    target = fresh_dir(spark, "report-csv") + "/report.csv"
    csv.write_report(report_standard(spark, data_dir, model), target)
    return csv.read_report_csv(spark, target)


def scan_symbol(spark: SparkSession, data_dir: str, symbol: str = "OUTPUT_AG") -> DataFrame:
    """The model-output symbol of an exported result container, as exported."""
    return scan.scan_symbol(spark, data_dir, symbol)


def write_dated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard preset run end to end into a fresh folder, its dated file read back."""
    folder = fresh_dir(spark, "dated-report")
    result = run.run_preset(spark, "standard", table_path(data_dir, LABELLED_EXPORT), folder)
    return csv.read_report_csv(spark, result.files[0])


def write_per_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy preset run end to end into a fresh folder, every scenario file read back.

    Each row carries the name of the file it was read from.
    """
    prefix = fresh_dir(spark, "scenario-files") + "/"
    result = run.run_preset(spark, "legacy", table_path(data_dir, LEGACY_EXPORT), prefix)
    return csv.read_scenario_file(spark, list(result.files), file_name=True)


# Audits.

def label_whitespace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.label_whitespace_audit(raw_cube(spark, data_dir))


def cube_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.repeated_rows(raw_cube(spark, data_dir))


def cube_conflicting_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.conflicting_cells(standard_cube(spark, data_dir, keep_run=True))


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.series_inventory(standard_cube(spark, data_dir, keep_run=True))


def unmatched_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unmatched_series(standard_cube(spark, data_dir), rules.report_rules())


def near_miss_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted series that a misspelt one probably means."""
    return near_miss.near_miss_series(standard_cube(spark, data_dir), rules.report_rules())


def gas_unit_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.gas_unit_misses(standard_cube(spark, data_dir))


def report_duplicate_keys(spark: SparkSession, data_dir: str, profile: str = "standard",
                          model: str = codes.DEFAULT_MODEL) -> DataFrame:
    if profile == "comprehensive":
        rep = report_comprehensive(spark, data_dir, model)
    else:
        rep = report_standard(spark, data_dir, model)
    return audit.duplicate_keys(rep)


def report_variable_coverage(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL) -> DataFrame:
    return audit.variable_coverage(report_standard(spark, data_dir, model))


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.exclusion_audit(report_standard_unfiltered(spark, data_dir))


def run_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.run_scenarios(standard_cube(spark, data_dir, keep_run=True))


def scenario_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.scenario_label_collisions(unicode_cube(spark, data_dir))


def year_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.year_label_audit(raw_cube(spark, data_dir))


def approx_distinct_cells_per_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_distinct_cells(standard_cube(spark, data_dir))


def value_quantiles_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.value_quantiles(standard_cube(spark, data_dir))


# Ingestion.

def ingest_cube_validated(spark: SparkSession, data_dir: str, name: str = LABELLED_EXPORT,
                          folder: str | None = None) -> DataFrame:
    """Validate an export, store accepted rows by run and rejected rows with reasons in ``folder``."""
    folder = folder or fresh_dir(spark, "ingest")
    ingest.ingest_export(spark, table_path(data_dir, name), folder)
    return ingest.read_accepted(spark, folder)


def quarantine_cube_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate(raw_cube(spark, data_dir))[1]


# Deliveries.

def current_cube_from_batches(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """All rows of each run's newest delivery, from a table partitioned by run.

    ``table`` is the folder of a table to update; without it, one is made in a fresh folder.
    """
    given, table = batches(spark, data_dir), table or fresh_dir(spark, "current-cube")
    shared_dir(spark)
    current.update_current(given, table)
    return current.read_current(spark, table, given.schema)


def value_drift(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Each batch's values against those of all earlier ones, from stored summaries of every batch.

    ``table`` is the folder of the summaries of earlier calls; without it, one is made in a fresh folder.
    """
    table = table or fresh_dir(spark, "value-summaries")
    drift.store_summaries(batches(spark, data_dir), table)
    return drift.value_drift(drift.read_summaries(spark, table))


def report_standard_from_batches(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL,
                                 scenarios: Sequence[str] = ()) -> DataFrame:
    current = deliveries.current_cube_labelled(batches(spark, data_dir))
    return reports.report_standard(current, model, scenarios)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.late_deliveries(batches(spark, data_dir))


def deliveries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.deliveries_per_day(batches(spark, data_dir))


def restated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.restated_cells(batches(spark, data_dir))


# Publishing.

def upsert_report_by_scenario(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL,
                              table: str | None = None) -> DataFrame:
    """The published report with the new standard report's scenarios replaced whole.

    ``table`` is the folder of a published table to update. Without it, one is made
    from the exported published report in a fresh folder.
    """
    if table is None:
        table = fresh_dir(spark, "published")
        publish.upsert_table(published(spark, data_dir), table)
    publish.upsert_table(report_standard(spark, data_dir, model), table)
    return publish.read_table(spark, table)


def published_report_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every version that each scenario of the published report has had.

    ``table`` is the folder of a published table to go on with. Without it, one is made
    from the exported published report in a fresh folder.
    """
    shared_dir(spark)
    if table is None:
        table = fresh_dir(spark, "published-history")
        history.start_table(published(spark, data_dir), table)
    history.publish_deliveries(batches(spark, data_dir), table)
    return history.versions(spark, table)


def report_diff_vs_published(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL) -> DataFrame:
    new = stored(report_standard(spark, data_dir, model), "new-report")  # read twice, built once
    return publish.diff_vs_published(published(spark, data_dir), new)


def report_template_check(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The published report's rows that break the reporting template, with their faults.

    All other rows are written to ``path`` as one CSV report, by default in a fresh folder.
    """
    checked = stored(template_check.template_faults(published(spark, data_dir), rules.report_rules()), "checked-report")
    passed = checked.where(F.size("faults") == 0).select(*codes.TEMPLATE_COLUMNS)
    csv.write_report(passed, path or fresh_dir(spark, "passed-report") + "/report.csv")
    return checked.where(F.size("faults") > 0)


# Balances and spreads.

def region_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.region_balance(report_standard_unfiltered(spark, data_dir))


def commodity_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.commodity_balance(raw_cube(spark, data_dir))


def report_filled_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.filled_years(raw_cube(spark, data_dir))


def report_run_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.run_spread(raw_cube(spark, data_dir))


# Changes between runs, scenarios and jobs.

def legacy_migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.migration_diff(scan.read_legacy_cube(spark, table_path(data_dir, LEGACY_EXPORT)))


def report_effects_vs_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.effects_vs_base(raw_cube(spark, data_dir))


def scenario_lookalikes(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Scenarios whose standard reports agree in part or whole."""
    return changes.scenario_lookalikes(report_standard(spark, data_dir), tolerance)


def report_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.value_changes(batches(spark, data_dir))


def report_wide_per_run(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL) -> DataFrame:
    """The wide report written as one dated CSV file and read back."""
    wide = changes.wide_per_run(raw_cube(spark, data_dir), model)
    path = csv.write_dated_report(wide, fresh_dir(spark, "wide"), model, "wide")
    return csv.read_csv(spark, path, wide.schema).drop("file_name")


# Presets run to their files.

def report_user_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard preset with a user's own model, label, years and exclusions, read back from its file."""
    result = run.run_preset(
        spark, "standard", table_path(data_dir, LABELLED_EXPORT), fresh_dir(spark, "user-report"),
        model="LandModel_Test", label="LandStudy", years=(2025, 2030, 2035, 2050), excluded_items=("ALL", "Meat", "CRP"),
        excluded_regions=("WLD", "ROW"), excluded_variables=("FRTIN", "FRTON", "EMIS"))
    return csv.read_report_csv(spark, result.files[0])


def report_preset_files(spark: SparkSession, data_dir: str, model: str = "LandModel",
                        date: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Every preset run to its files: their names and numbers of records, read back."""
    listed = None
    for name, preset in PRESETS.items():
        legacy = preset.profile is LEGACY
        result = run.run_preset(spark, name, table_path(data_dir, LEGACY_EXPORT if legacy else LABELLED_EXPORT),
                                fresh_dir(spark, f"preset-{name}") + "/", date=date,
                                model=preset.model.replace(codes.DEFAULT_MODEL, model))
        ending = preset.profile.file_suffix if legacy else f"_{preset.profile.file_suffix}.csv"
        names = [os.path.basename(f) for f in result.files]
        files = spark.createDataFrame([(name, n.removesuffix(ending), n) for n in names], "preset string, stem string, file_name string")
        read = csv.read_scenario_file if legacy else csv.read_report_csv
        counts = read(spark, list(result.files), file_name=True).groupBy("file_name").agg(F.count("*").alias("rows"))
        part = files.join(counts, "file_name", "left").select("preset", "stem", "file_name", F.coalesce("rows", F.lit(0)).alias("rows"))
        listed = part if listed is None else listed.unionByName(part)
    return listed


# Streams.

def _batch_stream(spark: SparkSession, data_dir: str):
    source = table_path(data_dir, BATCH_EXPORT)
    schema = scan.batches_schema(spark, source)
    return streams.delivery_stream(spark, source, schema), schema


def stream_cube_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current content of every run, maintained by a stream of delivery batches."""
    folder = fresh_dir(spark, "stream-current")
    stream, schema = _batch_stream(spark, data_dir)
    streams.run_stream(stream, streams.CurrentCubeUpsert(folder), folder + "/_checkpoint")
    return streams.read_current(spark, folder, schema)


def stream_report_standard(spark: SparkSession, data_dir: str, model: str = codes.DEFAULT_MODEL,
                           scenarios: Sequence[str] = ()) -> DataFrame:
    """The standard report, maintained per run by a stream of delivery batches."""
    folder = fresh_dir(spark, "stream-report")
    stream, _ = _batch_stream(spark, data_dir)
    streams.run_stream(stream, streams.ReportUpsert(folder), folder + "/_checkpoint")
    return streams.read_report(spark, folder, model, scenarios)


def stream_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row validated as it streams in; the accepted table."""
    folder = fresh_dir(spark, "stream-ingest")
    stream, _ = _batch_stream(spark, data_dir)
    streams.run_stream(stream, streams.IngestAppend(folder), folder + "/_checkpoint")
    return streams.read_accepted(spark, folder)


def stream_deliveries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery volume maintained by a stream of delivery batches."""
    folder = fresh_dir(spark, "stream-daily")
    stream, _ = _batch_stream(spark, data_dir)
    streams.run_stream(stream, streams.DailyVolume(folder), folder + "/_checkpoint")
    return streams.read_daily(spark, folder)


def stream_overdue_runs(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Faulty deliveries that were not replaced within ``days`` days, watched by a stream of delivery batches."""
    folder = fresh_dir(spark, "stream-overdue")
    stream, _ = _batch_stream(spark, data_dir)
    streams.run_stream(stream, overdue.OverdueRuns(folder, days), folder + "/_checkpoint")
    return overdue.read_overdue(spark, folder)
