"""Report profiles and presets.

A profile fixes how a cube is cleaned, which rules and filters apply and how
the scenario label is built. A preset is a profile plus the settings of one
reporting task: model name, file label, output folder and scenario list.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from cubereport.functions import codes


@dataclass(frozen=True)
class Profile:
    """How one flavour of the report job transforms a cube."""

    name: str
    layout: str = "labelled"                     # 'labelled' (or unlabelled) / 'legacy'
    whitespace: str = "ascii"                    # 'ascii', 'unicode' or 'none'
    general_variables: tuple[str, ...] = codes.GENERAL_VARIABLES
    scenario_parts: tuple[str, ...] = ("ALLSCEN1", "ALLSCEN2", "ALLSCEN3")
    excluded_items: tuple[str, ...] = codes.EXCLUDED_ITEMS
    excluded_regions: tuple[str, ...] = codes.EXCLUDED_REGIONS
    excluded_variables: tuple[str, ...] = ()
    years: tuple[int, ...] = codes.REPORT_YEARS
    totals_per_run: bool = False
    sorted_by_scenario: bool = False
    gas_divisor: float = codes.GAS_DIVISOR
    file_suffix: str = "AgMIP"


STANDARD = Profile(name="standard")

COMPREHENSIVE = Profile(
    name="comprehensive",
    whitespace="unicode",
    scenario_parts=("ALLSCEN3",),
    sorted_by_scenario=True,
    file_suffix="comprehensive",
)

LEGACY = Profile(
    name="legacy",
    layout="legacy",
    whitespace="none",
    general_variables=codes.LEGACY_GENERAL_VARIABLES,
    scenario_parts=("ALLRUN", "ALLSCEN1", "ALLSCEN2", "ALLSCEN3"),
    excluded_items=codes.LEGACY_EXCLUDED_ITEMS,
    excluded_regions=codes.LEGACY_EXCLUDED_REGIONS,
    totals_per_run=True,
    file_suffix=codes.SCENARIO_FILE_SUFFIX,
)

PROFILES = {p.name: p for p in (STANDARD, COMPREHENSIVE, LEGACY)}


@dataclass(frozen=True)
class Preset:
    """A named reporting task: profile, model, file label, output folder, scenarios.

    The file label is ``label``, or else the model name and ``label_suffix``.
    """

    name: str
    profile: Profile
    model: str = codes.DEFAULT_MODEL
    label: str | None = None
    label_suffix: str = ""
    out_dir: str = "output"
    scenarios: tuple[str, ...] = field(default_factory=tuple)

    @property
    def file_label(self) -> str:
        return self.label if self.label else self.model + self.label_suffix

    def with_arguments(self, **settings) -> "Preset":
        """Override the preset's or its profile's settings; those that are None keep their defaults."""
        given = {k: v for k, v in settings.items() if v is not None}
        own = {k: given.pop(k) for k in ("model", "label", "out_dir", "scenarios") if k in given}
        return replace(self, profile=replace(self.profile, **given), **own)


PRESETS = {
    p.name: p
    for p in (
        Preset("standard", STANDARD),
        Preset("comprehensive", COMPREHENSIVE, out_dir="./outputs",
               scenarios=codes.COMPREHENSIVE_SCENARIOS),
        Preset("baseline", COMPREHENSIVE, label_suffix="_WP9", out_dir="./outputs"),
        Preset("soc", COMPREHENSIVE, model=codes.DEFAULT_MODEL + "_SOC", out_dir="./outputs",
               scenarios=codes.SOC_SCENARIOS),
        Preset("legacy", LEGACY, out_dir="./"),
    )
}
