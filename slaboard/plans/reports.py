"""The deadline report: per export, the backlog tables, the classification counts, the five
indicators and the digest's headline numbers.

Builders (``build_*``) take typed tickets (see :func:`slaboard.sources.exports.ticket_rows`) and
leading ``by`` keys, so the same code reports one export, a whole history, or a report run with
its own clock. Jobs take ``(spark, root)`` and report every landed export with its own
``exported_at`` as the clock.

``groups`` lists the ``by`` keys that get totals, of zero where a group has no tickets; without it,
those are the keys that occur in the tickets.

Each table is one aggregate over the tickets (partial aggregation before the shuffle), then
subtotals and ordering over the aggregated counts; the indicators are ``count_if`` aggregates in
the same single pass rather than re-reads of the finished tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard import config
from slaboard.functions.dates import report_label
from slaboard.functions.numbers import share_percent, share_text
from slaboard.operators import aggregates as agg
from slaboard.operators.filters import is_active_in_queue, is_due_by_day, is_outage_linked, non_null
from slaboard.sources.exports import TICKET_COLUMNS, ticket_rows
from slaboard.sources.tables import Tables

BY = ("file_id",)
BUCKETS = ["breached", "due_by_cutoff", "on_track", "total"]
# The ticket columns that build_due_today reads, besides its keys.
DUE_TODAY_READS = ["queue", "order_status", "deadline", "as_of", "region", "technician"]


def tickets_of(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ticket_rows(t.export_rows, t.export_files)


def groups_of(tickets: DataFrame, by: Sequence[str]) -> DataFrame:
    return tickets.select(*by).distinct()


# ---- predicates shared by the tables and the indicators -------------------------------------

def individual_backlog() -> Column:
    """Active SSOD, not outage-linked, with deadline, region and technician."""
    return (
        is_active_in_queue(config.SSOD_QUEUE)
        & ~is_outage_linked()
        & non_null("deadline", "region", "technician")
    )


def due_today_rows() -> Column:
    """Active SSOD (outage-linked included), dated today or earlier, region and technician set."""
    return is_active_in_queue(config.SSOD_QUEUE) & is_due_by_day() & non_null("region", "technician")


def outage_due_rows() -> Column:
    """Outage-linked, deadline not after the cutoff (breached included), in any queue and any
    order status, with region and outage class."""
    return (
        is_outage_linked()
        & F.coalesce(F.col("deadline") <= F.col("cutoff"), F.lit(False))
        & non_null("region", "outage_class")
    )


def csod_individual_rows() -> Column:
    """Active CSOD, not outage-linked, with a classification; deadlines play no part."""
    return is_active_in_queue(config.CSOD_QUEUE) & ~is_outage_linked() & non_null("classification")


def individual_due_rows() -> Column:
    return individual_backlog() & F.coalesce(
        (F.col("deadline") > F.col("as_of")) & (F.col("deadline") <= F.col("cutoff")), F.lit(False)
    )


# ---- builders --------------------------------------------------------------------------------

def build_active_tickets(tickets: DataFrame) -> DataFrame:
    """The open SSOD backlog: queue exactly SSOD, work order not cancelled (null kept)."""
    return tickets.filter(is_active_in_queue(config.SSOD_QUEUE))


def build_technician_backlog(tickets: DataFrame, by: Sequence[str] = BY, groups: DataFrame | None = None) -> DataFrame:
    """Individual SSOD tickets by region and technician in three deadline buckets, with region
    subtotals and a grand total per group, in report order."""
    detail = agg.deadline_buckets(tickets.filter(individual_backlog()), [*by, "region", "technician"])
    return agg.with_subtotals(
        detail, groups or groups_of(tickets, by), by, "region", "technician", BUCKETS, "total"
    )


def build_due_today(tickets: DataFrame, by: Sequence[str] = BY, groups: DataFrame | None = None) -> DataFrame:
    """Active SSOD tickets due today or earlier by region and technician, with subtotals."""
    detail = agg.count_by(tickets.filter(due_today_rows()), [*by, "region", "technician"], "total")
    return agg.with_subtotals(
        detail, groups or groups_of(tickets, by), by, "region", "technician", ["total"], "total"
    )


def build_outage_backlog(tickets: DataFrame, by: Sequence[str] = BY, groups: DataFrame | None = None) -> DataFrame:
    """Outage-linked tickets due by the cutoff by region and outage class, with subtotals."""
    detail = agg.count_by(tickets.filter(outage_due_rows()), [*by, "region", "outage_class"], "total")
    return agg.with_subtotals(
        detail, groups or groups_of(tickets, by), by, "region", "outage_class", ["total"], "total"
    )


def build_classification_counts(tickets: DataFrame, by: Sequence[str] = BY, groups: DataFrame | None = None) -> DataFrame:
    """Open individual CSOD tickets per classification, most frequent first, with a total."""
    detail = agg.count_by(tickets.filter(csod_individual_rows()), [*by, "classification"], "total")
    return agg.with_grand_total(detail, groups or groups_of(tickets, by), by, "classification", "total")


def indicator_counts() -> list[Column]:
    """The four counted indicators as aggregates over typed tickets."""
    return [
        F.count_if(is_active_in_queue(config.SSOD_QUEUE)).alias("open_total"),
        F.count_if(is_active_in_queue(config.SSOD_QUEUE) & is_due_by_day()).alias("due_today"),
        F.count_if(individual_due_rows()).alias("individual_due"),
        F.count_if(outage_due_rows()).alias("outage_due"),
    ]


def build_kpi_summary(tickets: DataFrame, by: Sequence[str] = BY, groups: DataFrame | None = None) -> DataFrame:
    """The five indicators per group: open SSOD tickets, due today (null keys counted), the
    individual and outage tickets due by the cutoff (as the tables count them) and the
    individual share with its display text."""
    out = tickets.groupBy(*by).agg(*indicator_counts())
    if groups is not None:
        out = groups.select(*by).join(out, list(by), "left").fillna(0)
    share = share_percent(F.col("individual_due"), F.col("outage_due"))
    return out.withColumn("individual_share", share).withColumn(
        "share_text", share_text(F.col("individual_share"))
    )


def build_headline_counts(tickets: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The digest's title and headline numbers per group: open SSOD tickets (outage-linked
    included), outage tickets due by the cutoff, open individual CSOD tickets."""
    return tickets.groupBy(*by).agg(
        report_label(F.max("as_of")).alias("title"),
        F.count_if(is_active_in_queue(config.SSOD_QUEUE)).alias("open_total"),
        F.count_if(outage_due_rows()).alias("outage_due"),
        F.count_if(csod_individual_rows()).alias("csod_total"),
    )


# ---- jobs over every landed export ----------------------------------------------------------

def classified_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Every landed sheet row typed and labelled against its own file's export time."""
    return tickets_of(spark, root).select(*TICKET_COLUMNS)


def active_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The open SSOD backlog of every landed export."""
    return build_active_tickets(tickets_of(spark, root)).select(*TICKET_COLUMNS)


def technician_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per export: individual SSOD backlog by region and technician in deadline buckets."""
    return build_technician_backlog(tickets_of(spark, root))


def due_today(spark: SparkSession, root: str) -> DataFrame:
    """Per export: active SSOD tickets due today or earlier, by region and technician."""
    return build_due_today(tickets_of(spark, root))


def outage_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per export: outage-linked tickets due by tomorrow 16:00, by region and outage class."""
    return build_outage_backlog(tickets_of(spark, root))


def classification_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per export: open individual CSOD tickets by classification with a grand total."""
    return build_classification_counts(tickets_of(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per export: the five headline indicators."""
    return build_kpi_summary(tickets_of(spark, root))


def headline_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per export: the digest's title and its three headline numbers."""
    return build_headline_counts(tickets_of(spark, root))
