"""Text expressions: white-space stripping, the export's missing-value rule, label folding and
lenient number reading. All are built-in Spark expressions, so they stay inside whole-stage
code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slaboard import config

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus the four
# information separators U+001C..U+001F.
# Patterns with it start with (?U).
WHITE_SPACE = r"[\s\x{1C}-\x{1F}]"
_EDGE_WS = rf"(?U)^{WHITE_SPACE}+|{WHITE_SPACE}+$"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces included).

    Spark's ``trim`` only removes the ASCII space, so a regular expression is used."""
    return F.regexp_replace(col, _EDGE_WS, "")


def null_if_missing(col: Column, spellings: list[str] | None = None) -> Column:
    """Apply the export's missing-value rule: null, or exactly one of the NA spellings, is null.

    Other text, white space only included, stays verbatim."""
    values = config.NULL_SPELLINGS if spellings is None else spellings
    return F.when(col.isin(*values), F.lit(None).cast("string")).otherwise(col)


def normalize_label(col: Column) -> Column:
    """Fold a label for comparison: strip Unicode white space at both ends, upper-case by
    Unicode rules (Cyrillic included). Inner white space is kept."""
    return F.upper(strip_ws(col.cast("string")))


def to_int_or_zero(col: Column) -> Column:
    """Read text leniently as a whole number: a decimal number (sign, fraction and exponent
    allowed) truncated toward zero; anything else, non-finite or outside 64 bits, is 0."""
    text = strip_ws(col.cast("string"))
    # Plain digits are read as they are: a double would round them above 2^53.
    plain = text.rlike(r"^[+-]?\d+$")
    number = F.when(~plain & text.rlike(_DECIMAL), text.try_cast("double"))
    inside = F.when(F.abs(number) < float(1 << 63), number.try_cast("long"))
    return F.coalesce(F.when(plain, text.try_cast("long")), inside, F.lit(0).cast("long"))


def lower_contains(col: Column, needle: str) -> Column:
    """Case-insensitive containment with a null text read as empty."""
    return F.lower(F.coalesce(col, F.lit(""))).contains(needle.lower())


def ends_with_any(col: Column, suffixes: tuple[str, ...]) -> Column:
    """True when the lower-cased text ends with one of the suffixes; false for null."""
    lowered = F.lower(col)
    cond = F.lit(False)
    for suffix in suffixes:
        cond = cond | F.coalesce(lowered.endswith(suffix.lower()), F.lit(False))
    return cond
