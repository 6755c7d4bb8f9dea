"""Column expressions for label cleaning, typing and null-aware arithmetic.

Every helper returns a ``Column`` built from built-in Spark functions, so the
whole cleaning step stays inside whole-stage code generation and no row ever
leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cubereport.functions import codes

# Characters removed by the standard trimming rule: space, tab, CR and LF.
ASCII_BLANKS = " \t\r\n"

# Characters removed by the Unicode trimming rule: every code point with the
# Unicode White_Space property (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
UNICODE_BLANKS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anything else (Y2030, 0x10, 2030d, Inf) is not a year.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_chars(c: str | Column, chars: str) -> Column:
    """Remove every character of ``chars`` from both ends of a string."""
    return F.btrim(_col(c), F.lit(chars))


def trim_ascii(c: str | Column) -> Column:
    """Standard trimming: space, tab, CR and LF at both ends; U+00A0 stays."""
    return trim_chars(c, ASCII_BLANKS)


# The ASCII members of UNICODE_BLANKS: tab, LF, VT, FF, CR and space.
ASCII_WHITE_SPACE = "\u0009\u000a\u000b\u000c\u000d\u0020"


def trim_unicode(c: str | Column) -> Column:
    """Unicode trimming: all white space at both ends, U+00A0 included.

    A label of ASCII characters only (one byte per character) can carry only
    ASCII white space, so it is trimmed with the six-character set; the full
    set is searched only for labels holding other characters.
    """
    s = _col(c)
    return F.when(F.length(s) == F.octet_length(s), trim_chars(s, ASCII_WHITE_SPACE)).otherwise(
        trim_chars(s, UNICODE_BLANKS))


def read_year(label: str | Column) -> Column:
    """Read an (already trimmed) year label as a decimal number truncated to int.

    ``'2030.0'`` gives 2030, ``'2010.7'`` 2010; labels that are not decimal
    numbers, or whose value does not fit an int, give NULL.
    """
    lab = _col(label)
    return F.when(lab.rlike(DECIMAL_PATTERN), lab.try_cast("double").try_cast("int"))


def region_alias(region: str | Column) -> Column:
    """Whole-label region alias: ``World`` becomes ``WLD``; other labels stay."""
    r = _col(region)
    out = r
    for old, new in codes.REGION_ALIASES.items():
        out = F.when(r == F.lit(old), F.lit(new)).otherwise(out)
    return out


def region_alias_substring(region: str | Column) -> Column:
    """Substring region alias: every occurrence of ``World`` becomes ``WLD``."""
    out = _col(region)
    for old, new in codes.REGION_ALIASES.items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def scenario_label(*parts: str | Column, sep: str = "-") -> Column:
    """Join scenario parts with ``sep``; a missing part is written ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(_col(p), F.lit(codes.MISSING_PART)) for p in parts])


def not_in(c: str | Column, values: Iterable[str]) -> Column:
    """Exclusion test that keeps NULL: a NULL label is never in the list."""
    vals = list(values)
    if not vals:
        return F.lit(True)
    return ~F.coalesce(_col(c).isin(vals), F.lit(False))


def strict_sum(c: str | Column) -> Column:
    """Sum that is NULL when any member is NULL; NaN and infinity propagate."""
    v = _col(c)
    return F.when(F.count(F.lit(1)) == F.count(v), F.sum(v))


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def distinct_values(c: str | Column) -> Column:
    """Number of distinct values, NULL and NaN each counting as one value."""
    v = _col(c)
    return F.count_distinct(F.struct(v.alias("v")))
