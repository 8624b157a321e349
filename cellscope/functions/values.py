"""Value normalisation and text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text accepted as a cell key: optional sign, ASCII digits with at
# most one decimal point and at least one digit.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Decimal text whose fractional part is absent or all zeros.
WHOLE_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?0*|\.0+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Trim ASCII spaces (only U+0020) from both ends."""
    return F.btrim(_col(c), F.lit(" "))


def is_blank(c) -> Column:
    """Null, or empty after trimming ASCII spaces."""
    t = strip_spaces(c)
    return t.isNull() | (t == F.lit(""))


def is_decimal_text(c) -> Column:
    return F.coalesce(strip_spaces(c).rlike(DECIMAL_TEXT), F.lit(False))


def parse_whole_key(c) -> Column:
    """Parse decimal key text to an INT; fractional or out-of-range gives null."""
    t = strip_spaces(c)
    digits = F.regexp_replace(t, r"\.0*\z", "")
    digits = F.when(digits.isin("", "+", "-"), F.lit("0")).otherwise(digits)
    return F.when(t.rlike(WHOLE_DECIMAL_TEXT), digits.try_cast("int"))


def parse_decimal(c) -> Column:
    """Parse decimal key text to a DOUBLE; anything else gives null."""
    t = strip_spaces(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def finite_or_null(c) -> Column:
    """NaN and infinities become null."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def empty_to_null(c) -> Column:
    x = _col(c)
    return F.when(x != F.lit(""), x)


def cell_no_to_int(c) -> Column:
    """Sample table's text cell number to an INT cell id ('' and 'NULL' give null)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def cell_key(enbid, cellid) -> Column:
    """``<enbid>_<cellid>``; null when either part is null."""
    return F.concat(_col(enbid).cast("string"), F.lit("_"), _col(cellid).cast("string"))


def export_safe(c) -> Column:
    """Spreadsheet-safe text: control characters other than tab, LF and CR
    become '?', and null becomes the text NULL."""
    return F.coalesce(
        F.regexp_replace(_col(c), "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]", "?"),
        F.lit("NULL"))


def with_links(c) -> Column:
    """Spreadsheet text in which a line's first web address, with all that
    follows it in the line, is a link."""
    return F.regexp_replace(_col(c), r"(?i)https?://[^\n]+", '=HYPERLINK("$0")')


def elapsed_seconds(start, now) -> Column:
    """Whole seconds between two timestamps (no wrap at 24 hours)."""
    return F.timestamp_diff("SECOND", _col(start), _col(now))
