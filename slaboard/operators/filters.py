"""Row predicates of the deadline report, as Columns (usable in ``filter`` and ``count_if``)
and as DataFrame operators.

All predicates are null-safe in the report's sense: a null status is *not cancelled*, a null
queue is in no queue, a null deadline is in no range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaboard import config


def is_active_in_queue(queue: str, cancelled: str = config.CANCELLED) -> Column:
    """Queue equals ``queue`` exactly and the work order is not exactly ``cancelled``; a null
    order status counts as not cancelled. Never null."""
    return F.coalesce(F.col("queue") == F.lit(queue), F.lit(False)) & ~F.col("order_status").eqNullSafe(
        F.lit(cancelled)
    )


def is_outage_linked() -> Column:
    """Linked to a group outage: the outage id survived the missing-value rule."""
    return F.col("outage_id").isNotNull()


def is_due_by_day() -> Column:
    """Deadline dated on or before the report date (later the same day qualifies)."""
    return F.coalesce(F.to_date("deadline") <= F.to_date("as_of"), F.lit(False))


def deadline_ranges() -> dict[str, Column]:
    """The four deadline ranges the reports use; each is false for a null deadline.

    ``by_cutoff``: deadline <= cutoff; ``in_window``: as_of < deadline <= cutoff;
    ``after_cutoff``: deadline > cutoff; ``before_as_of``: deadline < as_of."""
    d, a, c = F.col("deadline"), F.col("as_of"), F.col("cutoff")
    ranges = {
        "by_cutoff": d <= c,
        "in_window": (d > a) & (d <= c),
        "after_cutoff": d > c,
        "before_as_of": d < a,
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in ranges.items()}


def active_in_queue(df: DataFrame, queue: str, cancelled: str = config.CANCELLED) -> DataFrame:
    return df.filter(is_active_in_queue(queue, cancelled))


def outage_linked(df: DataFrame, linked: bool = True) -> DataFrame:
    return df.filter(is_outage_linked() if linked else ~is_outage_linked())


def due_by_day(df: DataFrame) -> DataFrame:
    return df.filter(is_due_by_day())


def non_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
