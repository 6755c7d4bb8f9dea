"""Running a report preset end to end: export in, report files out.

``run_preset`` reads the export named by the job arguments with a declared
schema, builds the preset's report and writes it: one dated CSV file for the
standard, comprehensive, baseline and soil-carbon presets, one file per
scenario label for the legacy preset.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cubereport.operators import report
from cubereport.plans import reports
from cubereport.plans.profiles import PRESETS, Preset
from cubereport.sinks import csv
from cubereport.sources import scan

log = logging.getLogger("cubereport")


@dataclass(frozen=True)
class RunResult:
    """Files written by one report run, and the scenario labels they cover."""

    files: tuple[str, ...]
    scenarios: tuple[str, ...] = ()


def run_preset(
    spark: SparkSession,
    preset: str | Preset,
    input_path: str,
    out_dir: str | None = None,
    scenarios: Sequence[str] | None = None,
    model: str | None = None,
    date: dt.date | None = None,
    single_file: bool = True,
    **settings,
) -> RunResult:
    """Build the preset's report from ``input_path`` and write its files.

    ``out_dir``, ``scenarios``, ``model`` and ``settings`` (``label``, ``years``,
    ``excluded_items``, ``excluded_regions``, ``excluded_variables``) each replace the
    preset's default. ``date`` fixes the date in the file name. Without
    ``single_file``, Spark writes a folder of part files instead of one file.
    """
    p = PRESETS[preset] if isinstance(preset, str) else preset
    p = p.with_arguments(out_dir=out_dir or None, scenarios=tuple(scenarios) if scenarios else None, model=model, **settings)
    if p.profile.layout == "legacy":
        raw = scan.read_legacy_cube(spark, input_path)
        cube = reports.clean_for(raw, p.profile)
        unfiltered = reports.report_unfiltered(cube, p.profile, p.model)
        labels = sorted(r.Scenario for r in report.list_scenarios(unfiltered).select("Scenario").collect())
        filtered = reports.filter_report(unfiltered, p.profile, p.scenarios)
        files = csv.write_per_scenario(filtered, p.out_dir, labels)
        log.info("wrote %d scenario files with prefix %s", len(files), p.out_dir)
        return RunResult(tuple(files), tuple(labels))
    raw = scan.read_cube(spark, input_path)
    rep = reports.build_report(raw, p.profile, p.model, p.scenarios)
    path = csv.write_dated_report(rep, p.out_dir, p.file_label, p.profile.file_suffix, date, single_file)
    log.info("wrote 1 report file: %s", path)
    return RunResult((path,))
