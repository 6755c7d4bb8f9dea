"""Schema and label cleaning of raw cube exports.

Each function is a ``DataFrame -> DataFrame`` step. ``clean_cube`` and
``clean_legacy_cube`` compose them into the single projection each profile
applies before its rules; Catalyst collapses the steps into one ``Project``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubereport.functions import codes, labels
from cubereport.sources.scan import LEGACY_NAMES, MissingColumnsError, detect_layout, UNLABELLED

ASCII = "ascii"
UNICODE = "unicode"
NONE = "none"


def name_unlabelled(df: DataFrame, names: Sequence[str] = codes.POSITIONAL_NAMES) -> DataFrame:
    """Name columns by position when the first nine names all start with ``uni_``.

    Otherwise the frame is returned unchanged.
    """
    if detect_layout(df.columns) != UNLABELLED:
        return df
    if len(df.columns) < len(names):
        raise MissingColumnsError(list(names[len(df.columns):]))
    renamed = list(names) + df.columns[len(names):]
    return df.toDF(*renamed)


def name_legacy(df: DataFrame, names: Sequence[str] = LEGACY_NAMES) -> DataFrame:
    """Name the eleven columns of an older export by position, then drop the tag column."""
    if len(df.columns) < len(names):
        raise MissingColumnsError(list(names[len(df.columns):]))
    renamed = list(names) + df.columns[len(names):]
    return df.toDF(*renamed).drop(names[1])


def rename_present(df: DataFrame, mapping: Mapping[str, str] = codes.LABELLED_RENAMES) -> DataFrame:
    """Rename ``ScenYear`` to ``Year`` and ``value`` to ``Value``, each only if present."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_run(df: DataFrame) -> DataFrame:
    """Remove the run id column; rows are not de-duplicated."""
    return df.drop("ALLRUN")


def label_columns(df: DataFrame, carry: Sequence[str] = ()) -> list[str]:
    """The text label columns of a cube: every column but the measure and carried ones."""
    return [c for c in df.columns if c != "Value" and c not in carry]


def labels_to_string(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast every label column to text, so years convert by label, not by code."""
    return df.withColumns({c: F.col(c).cast("string") for c in label_columns(df, carry)})


def trim_labels(df: DataFrame, whitespace: str = ASCII, carry: Sequence[str] = ()) -> DataFrame:
    """Trim both ends of every text column, by the ASCII or the Unicode rule."""
    if whitespace == NONE:
        return df
    trim = labels.trim_unicode if whitespace == UNICODE else labels.trim_ascii
    return df.withColumns({c: trim(c) for c in label_columns(df, carry)})


def coerce_types(df: DataFrame) -> DataFrame:
    """``Year`` read as a decimal number truncated to int; ``Value`` as double."""
    return df.withColumns({
        "Year": labels.read_year("Year"),
        "Value": F.col("Value").try_cast("double"),
    })


def check_core(df: DataFrame, extra: Sequence[str] = ()) -> None:
    """Fail early, naming them, when any of the nine core columns is missing."""
    missing = [c for c in (*extra, *codes.CORE_COLUMNS) if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def select_core(df: DataFrame, keep_run: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Keep the nine core columns (and ``ALLRUN`` if asked) in canonical order.

    Columns named in ``carry`` are kept first, unchanged.
    """
    extra = ("ALLRUN",) if keep_run else ()
    check_core(df, (*carry, *extra))
    return df.select(*carry, *extra, *codes.CORE_COLUMNS)


def alias_region(df: DataFrame) -> DataFrame:
    """Whole-label region alias (``World`` to ``WLD``) after trimming."""
    return df.withColumn("ANYREGION", labels.region_alias("ANYREGION"))


def alias_region_substring(df: DataFrame) -> DataFrame:
    """Replace ``World`` anywhere in the region label (``RestOfWorld`` gives ``RestOfWLD``)."""
    return df.withColumn("ANYREGION", labels.region_alias_substring("ANYREGION"))


def clean_cube(
    df: DataFrame, whitespace: str = ASCII, keep_run: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Clean and type a labelled or unlabelled export as the report rules expect.

    Returns ``VAR_ID .. ALLSCEN3`` (trimmed text), ``Year`` int and ``Value``
    double, one row per input row; ``ALLRUN`` first when ``keep_run``, and the
    ``carry`` columns before everything, unchanged.
    """
    df = rename_present(name_unlabelled(df))
    if not keep_run:
        df = drop_run(df)
    df = select_core(df, keep_run, carry)
    df = trim_labels(labels_to_string(df, carry), whitespace, carry)
    return coerce_types(alias_region(df))


def clean_legacy_cube(df: DataFrame) -> DataFrame:
    """Clean an older export: name by position, substring region alias, nothing trimmed.

    ``Year`` stays its original text label.
    """
    df = labels_to_string(name_legacy(df))
    df = select_core(df, keep_run=True)
    return alias_region_substring(df.withColumn("Value", F.col("Value").try_cast("double")))
