"""Code lists and dictionaries of the reporting template.

These values define which model series are reported and under which names.
Codes are opaque and case-sensitive: ``food`` and ``Food`` are different codes.
They are kept here, in one place and in their natural order, so that a user
extends the report by editing data rather than code.
"""

from __future__ import annotations

# Default model name stamped into the Model column of every report.
DEFAULT_MODEL = "GLOBIOM"

# Layout of an unlabelled export: the names given to its ten columns by position.
POSITIONAL_NAMES = (
    "ALLRUN", "VAR_ID", "VAR_UNIT", "ANYREGION", "ITEM_AG",
    "ALLSCEN1", "ALLSCEN2", "ALLSCEN3", "Year", "Value",
)

# Renames applied to labelled exports when the source column is present.
LABELLED_RENAMES = {"ScenYear": "Year", "value": "Value"}

# The nine core columns of a cleaned cube, in canonical order.
CORE_COLUMNS = (
    "VAR_ID", "VAR_UNIT", "ANYREGION", "ITEM_AG",
    "ALLSCEN1", "ALLSCEN2", "ALLSCEN3", "Year", "Value",
)

# The seven text label columns that must be present for a row to be usable.
LABEL_COLUMNS = CORE_COLUMNS[:7]

# Region alias: the model's world total is reported as WLD.
REGION_ALIASES = {"World": "WLD"}

# Dry-matter series: model variable -> report variable.
DRY_MATTER_VARIABLES = {
    "YILD": "YILD_dm", "YIRF": "YIRF_dm", "YIIR": "YIIR_dm", "YEXO": "YEXO_dm",
    "food": "FOOD_dm", "Feed": "FEED_dm", "OTHU": "OTHU_dm", "IMPO": "IMPO_dm",
    "EXPO": "EXPO_dm", "Prod": "PROD_dm", "CONS": "CONS_dm", "NETT": "NETT_dm",
}

# Dry-matter units: model unit -> report unit.
DRY_MATTER_UNITS = {"1000 t dm": "1000 t", "dm t/ha": "t/ha"}

# General series: reported under their own name (except the two emission
# renames below) when their unit is one of GENERAL_UNITS.
GENERAL_VARIABLES = (
    "POPT", "GDPT", "Area", "ARRF", "ARIR", "YILD", "YIRF", "YIIR", "YEXO",
    "Feed", "OTHU", "IMPO", "EXPO", "WATR", "CALO", "CALI", "Prod", "CONS",
    "NETT", "EMIS", "ECH4", "EN2O", "ECO2", "CTAX", "NBAL", "FRTIN", "FRTON", "FRTIP",
    "FRTOP", "PBAL", "LYLD", "LYXO", "YEXO_I", "YEXO_R", "XPRP", "XPRX", "ABII",
)

# The older job's general list lacks the biodiversity index ABII.
LEGACY_GENERAL_VARIABLES = tuple(v for v in GENERAL_VARIABLES if v != "ABII")

# General units: model unit -> report unit.
GENERAL_UNITS = {
    "Mln pers": "Million", "Bn USD 2005": "bn USD 2005 MER", "USD 2000 per ton": "USD/t",
    "1000 ha": "1000 ha", "t/ha": "t/ha", "1000 t": "1000 t", "km3": "km3",
    "kcal/cap/d": "kcal/cap/d", "Mt CO2eq/yr": "MtCO2e", "USD/tCO2e": "USD/tCO2e",
    "kg protein/ha": "kg prt/ha",
}

# Emission variables already in CO2 equivalents get an _eq suffix.
EQUIVALENT_RENAMES = {"ECH4": "ECH4_eq", "EN2O": "EN2O_eq"}

# Gas emissions: model variable -> report variable, in any unit.
GAS_VARIABLES = {"CH4": "ECH4", "N2O": "EN2O"}

# Gas units: model unit -> report unit; any other unit is reported as missing.
GAS_UNITS = {"Mt CH4/yr": "ktCH4", "Mt N2O/yr": "ktN2O"}

# Fixed divisor applied to gas emission values (megatonnes labelled as kilotonnes).
GAS_DIVISOR = 1000.0

# Divisor that converts megatonnes to kilotonnes, consistent with the unit labels.
GAS_DIVISOR_CORRECTED = 0.001

# Protein supply series: (model variable, model unit, report variable, report unit).
PROTEIN_SERIES = (
    ("NUTR", "gprot/cap/d", "PROTO", "gprt/cap/day"),
    ("NTRI", "gprot/cap/d", "PROTI", "gprt/cap/day"),
)

# Land-cover variable and its report name.
LAND_VARIABLE = "LAND2"
LAND_REPORT_VARIABLE = "LAND"

# Non-crop land classes: model item -> report item.
NONCROP_LAND_ITEMS = {
    "0.TotLand": "TOT", "3.Forest": "FOR", "1.2.2.PlantationEnerCrp": "ECP",
    "2.Grassland": "GRS", "5.OthLand": "NLD", "4.OthNatLand": "ONV",
}

# Crop land classes summed into cropland, reported as item CRP.
CROPLAND_ITEMS = ("1.1.AnnualCrp", "1.2.1.PlantationFoodCrp", "1.3.OthCrpLnd")
CROPLAND_REPORT_ITEM = "CRP"

# Unit in which food and fertiliser members are selected.
MASS_UNIT = "1000 t"

# Totals: report variable -> member variables (members in MASS_UNIT only).
FOOD_MEMBERS = ("food", "WAST")
NITROGEN_MEMBERS = ("FRTIN", "FRTON")
PHOSPHORUS_MEMBERS = ("FRTIP", "FRTOP")

# Report years: every decade from 2000 to 2100.
REPORT_YEARS = tuple(range(2000, 2101, 10))

# Items dropped from the report.
EXCLUDED_ITEMS = (
    "Meat", "ALL", "CER", "SRP", "PULP", "MEAL", "BIOM", "LUC", "LUCF", "LUCC",
    "LUCR", "LUCR2", "LUCG", "LUCE", "LUCS", "SOC", "SOCE", "SOCC", "SOCG",
    "SOCB", "PEAT", "IP_Biomass", "EW_Biomass",
)

# The older job keeps LUCR, LUCR2, IP_Biomass and EW_Biomass.
LEGACY_EXCLUDED_ITEMS = (
    "Meat", "ALL", "CER", "SRP", "PULP", "MEAL", "BIOM", "LUC", "LUCF", "LUCC",
    "LUCG", "LUCE", "LUCS", "SOC", "SOCE", "SOCC", "SOCG", "SOCB", "PEAT",
)

# Regions dropped from the report.
EXCLUDED_REGIONS = ("ROW", "CHE")
LEGACY_EXCLUDED_REGIONS = ("ROW",)

# Default scenario list of the comprehensive preset (third scenario element).
COMPREHENSIVE_SCENARIOS = (
    "BSALL", "HPALL", "EAALL", "BSSOC", "HPSOC", "EASOC", "BSWET", "HPWET", "EAWET",
)

# Scenario list of the soil-carbon preset.
SOC_SCENARIOS = ("Crop_SOC150", "Grass_SOC150", "Agri_SOC150", "BASE")

# Text printed for a missing scenario part when building a scenario label.
MISSING_PART = "NA"

# The eight columns of the reporting template, in order.
TEMPLATE_COLUMNS = ("Model", "Scenario", "Region", "Item", "Variable", "Year", "Unit", "Value")

# Suffix of each per-scenario file written by the older job.
SCENARIO_FILE_SUFFIX = "_for_accelerator.csv"
