"""Numeric expressions of the report: null-safe row totals and the individual share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_total(*cols: Column) -> Column:
    """Sum across columns, a null operand counting as 0, so the total is never null."""
    total = F.lit(0).cast("long")
    for col in cols:
        total = total + F.coalesce(col.cast("long"), F.lit(0).cast("long"))
    return total


def share_percent(part: Column, other: Column) -> Column:
    """``part / (part + other) * 100`` rounded half to even at two decimals of the double
    (scale by 100, round to an integer, unscale), so 1/32 gives 3.12; null when both are 0."""
    whole = part + other
    ratio = (part.cast("double") / whole.cast("double")) * 100.0
    return F.when(whole != 0, F.rint(ratio * 100.0) / 100.0)


def share_text(share: Column) -> Column:
    """A two-decimal share as its shortest decimal text with at least one fraction digit and a
    percent sign ('40.0%', '33.33%', '12.5%'); null for a null share.

    The share is n/100 for a whole n, so the shortest text that reads back to the same double is
    n/100 written with trailing fraction zeros dropped; it is built from n rather than from the
    JVM's double-to-text conversion."""
    hundredths = F.rint(share * 100.0).cast("long")
    whole = F.floor(hundredths / 100).cast("long")
    frac = F.pmod(hundredths, F.lit(100))
    frac_text = (
        F.when(frac == 0, F.lit("0"))
        .when(frac % 10 == 0, (frac / 10).cast("long").cast("string"))
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    )
    return F.when(share.isNotNull(), F.concat(whole.cast("string"), F.lit("."), frac_text, F.lit("%")))
