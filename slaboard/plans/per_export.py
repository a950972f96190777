"""Per-export views built from the report operators: counts by key, deadline buckets, value
counts, subtotals, grand totals, merged counts, ordering, runs, indicator rows, shares and
rankings. Each job reports every landed export with its own ``exported_at`` as the clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaboard import config
from slaboard.functions.dates import hours_between, parse_dayfirst
from slaboard.functions.numbers import row_total as row_total_expr
from slaboard.functions.numbers import share_percent as share_expr
from slaboard.functions.numbers import share_text
from slaboard.operators import aggregates as agg
from slaboard.operators import metrics, ordering
from slaboard.operators.filters import is_active_in_queue, is_outage_linked, non_null
from slaboard.plans import reports
from slaboard.plans.reports import BY, tickets_of


def count_by(spark: SparkSession, root: str) -> DataFrame:
    """Per export: rows per exact (region, queue), rows with either key null left out."""
    return agg.count_by(tickets_of(spark, root), ["file_id", "region", "queue"], "n")


def deadline_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Per export: every row with region and technician, any queue or status, in the three
    deadline buckets per (region, technician); keys with an empty total have no row."""
    t = tickets_of(spark, root).filter(non_null("region", "technician"))
    return agg.deadline_buckets(t, ["file_id", "region", "technician"])


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per export: how often each non-null category occurs, ranked most frequent first."""
    return agg.value_counts(tickets_of(spark, root), BY, "category", "n", "rank").select(
        "file_id", "rank", "category", "n"
    )


def global_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row over every landed ticket row: rows, files, active SSOD, outage-linked and
    breached rows; zeros on empty input."""
    t = tickets_of(spark, root)
    return agg.global_totals(
        t,
        {
            "rows": F.count(F.lit(1)),
            "files": F.count_distinct("file_id"),
            "active_ssod": F.count_if(is_active_in_queue(config.SSOD_QUEUE)),
            "linked": F.count_if(is_outage_linked()),
            "breached": F.count_if(F.coalesce(F.col("deadline") < F.col("as_of"), F.lit(False))),
        },
    )


def with_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Per export: rows per (region, category) with region subtotals and a grand total."""
    t = tickets_of(spark, root)
    detail = agg.count_by(t, ["file_id", "region", "category"], "n")
    return agg.with_subtotals(detail, reports.groups_of(t, BY), BY, "region", "category", ["n"], "n")


def with_grand_total(spark: SparkSession, root: str) -> DataFrame:
    """Per export: outage-linked rows per outage class, then a grand total (0 when empty)."""
    t = tickets_of(spark, root)
    detail = agg.count_by(t.filter(is_outage_linked()), ["file_id", "outage_class"], "n")
    return agg.with_grand_total(detail, reports.groups_of(t, BY), BY, "outage_class", "n")


def merged_counts(tickets: DataFrame) -> DataFrame:
    """Per (file, region, technician): active SSOD, active CSOD and outage-linked row counts,
    zeros for absent counts; keys with no count in any of the three have no row. One aggregate
    replaces three counts and two full outer joins."""
    t = tickets.filter(non_null("region", "technician"))
    out = t.groupBy("file_id", "region", "technician").agg(
        F.count_if(is_active_in_queue(config.SSOD_QUEUE)).alias("ssod"),
        F.count_if(is_active_in_queue(config.CSOD_QUEUE)).alias("csod"),
        F.count_if(is_outage_linked()).alias("linked"),
    )
    return out.filter((F.col("ssod") + F.col("csod") + F.col("linked")) > 0)


def merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per export: three counts per region and technician merged, absent counts as zero."""
    return merged_counts(tickets_of(spark, root))


def row_total(spark: SparkSession, root: str) -> DataFrame:
    """Per merged-count row: the null-safe total of its three counts."""
    m = merged_counts(tickets_of(spark, root))
    return m.select("file_id", "region", "technician", row_total_expr(F.col("ssod"), F.col("csod"), F.col("linked")).alias("total"))


def sort_within_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per export: active SSOD rows per technician, region by region, largest first."""
    t = reports.build_active_tickets(tickets_of(spark, root)).filter(non_null("region", "technician"))
    counts = agg.count_by(t, ["file_id", "region", "technician"], "n")
    out = agg.ranked(counts, BY, [F.asc("region"), F.desc("n"), F.asc("technician")])
    return out.select("file_id", "pos", "region", "technician", "n")


def metrics_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per export: the five indicators as ordered label and text value rows."""
    return metrics.metrics_to_rows(reports.build_kpi_summary(tickets_of(spark, root)), BY)


def lookup_metric(spark: SparkSession, root: str) -> DataFrame:
    """Per export: headline numbers read back leniently from the indicator rows."""
    rows = metrics.metrics_to_rows(reports.build_kpi_summary(tickets_of(spark, root)), BY)
    return metrics.lookup_metric(
        rows, BY, {"open_total": "open_total", "outage_due": "outage_due", "share_number": "individual_share"}
    )


def run_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per export's technician backlog: runs of two or more rows with the same region label."""
    backlog = reports.technician_backlog(spark, root)
    return ordering.run_spans(backlog, "region", "pos", BY).select(
        "file_id", "first_pos", "last_pos", "length", "region"
    )


def blank_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per export's technician backlog: the region shown only on the first row of its run."""
    backlog = reports.technician_backlog(spark, root)
    out = ordering.blank_repeats(backlog, "region", "pos", BY, "region_shown")
    return out.select(
        "file_id", "pos", "region_shown", "technician", "breached", "due_by_cutoff", "on_track", "total"
    )


def share_percent(spark: SparkSession, root: str) -> DataFrame:
    """Per export and region: individual tickets due by the cutoff as a percentage of those plus
    outage tickets due by then; regions with a subtotal in either backlog table."""
    t = tickets_of(spark, root).filter(F.col("region").isNotNull())
    bucketed = reports.individual_backlog() & ~F.coalesce(F.col("deadline") == F.col("as_of"), F.lit(False))
    per_region = t.groupBy("file_id", "region").agg(
        F.count_if(reports.individual_due_rows()).alias("part"),
        F.count_if(bucketed).alias("_individual"),
        F.count_if(reports.outage_due_rows()).alias("other"),
    )
    per_region = per_region.filter((F.col("_individual") > 0) | (F.col("other") > 0))
    share = share_expr(F.col("part"), F.col("other"))
    return per_region.select(
        "file_id", "region", "part", "other", share.alias("share"), share_text(share).alias("share_text")
    )


def technician_breach_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Per export: the five technicians with the most breached individual SSOD tickets."""
    t = tickets_of(spark, root).filter(
        reports.individual_backlog() & F.coalesce(F.col("deadline") < F.col("as_of"), F.lit(False))
    )
    counts = agg.count_by(t, ["file_id", "technician"], "breached")
    top = ordering.top_k(counts, BY, [F.desc("breached"), F.asc("technician")], 5)
    return top.select("file_id", "rank", "technician", "breached")


AGE_BUCKETS = ["unknown", "<1d", "1-3d", "3-7d", ">=7d"]


def backlog_aging(spark: SparkSession, root: str) -> DataFrame:
    """Per export: the active SSOD backlog split by hours since the ticket was reported; every
    export has all five buckets."""
    t = reports.build_active_tickets(tickets_of(spark, root))
    age = hours_between(F.col("as_of"), parse_dayfirst(F.col("reported_at")))
    bucket = (
        F.when(age.isNull(), "unknown")
        .when(age < 24, "<1d")
        .when(age < 72, "1-3d")
        .when(age < 168, "3-7d")
        .otherwise(">=7d")
    )
    counts = t.groupBy("file_id").agg(*[F.count_if(bucket == b).alias(f"_b{i}") for i, b in enumerate(AGE_BUCKETS)])
    # Every landed export gets all five buckets, including exports without active tickets.
    files = tickets_of(spark, root).select("file_id").distinct()
    counts = files.join(counts, "file_id", "left")
    rows = F.array(*[F.struct(F.lit(b).alias("bucket"), F.coalesce(F.col(f"_b{i}"), F.lit(0).cast("long")).alias("n"))
                     for i, b in enumerate(AGE_BUCKETS)])
    return counts.select("file_id", F.explode(rows).alias("_r")).select("file_id", "_r.bucket", "_r.n")


def backlog_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per desk and region: the region subtotals of every export's technician backlog, as a
    time series keyed by export."""
    t = tickets_of(spark, root).filter(reports.individual_backlog())
    counts = agg.deadline_buckets(t, ["mailbox", "file_id", "as_of", "region"])
    return counts.select(
        "mailbox", "file_id", F.col("as_of").alias("exported_at"), "region",
        "breached", "due_by_cutoff", "on_track", "total",
    )


def file_sequence(files: DataFrame) -> DataFrame:
    """Per landed file: the latest strictly earlier export of its mailbox (``prev_as_of``,
    ``prev_file_id``; ties on time go to the larger file id) and the earliest strictly later
    export time (``next_as_of``). Windows over the file table (one row per export)."""
    micros = F.unix_micros(F.make_timestamp(
        F.year("as_of"), F.month("as_of"), F.dayofmonth("as_of"), F.hour("as_of"), F.minute("as_of"),
        F.date_part(F.lit("SECOND"), F.col("as_of")), F.lit("UTC")))
    f = files.withColumn("_t", micros)
    before = Window.partitionBy("mailbox").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("mailbox").orderBy("_t").rangeBetween(1, Window.unboundedFollowing)
    prev = F.max(F.struct(F.col("as_of"), F.col("file_id"))).over(before)
    return f.select(
        "file_id", "mailbox", "as_of",
        prev.getField("as_of").alias("prev_as_of"),
        prev.getField("file_id").alias("prev_file_id"),
        F.min("as_of").over(after).alias("next_as_of"),
    )


def landed_sequence(tickets: DataFrame) -> DataFrame:
    files = tickets.select("file_id", "mailbox", "as_of").distinct()
    return file_sequence(files)


def new_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Per export and region: individual SSOD tickets whose deadline passed since the desk's
    previous export (previous export time <= deadline < this export time)."""
    t = tickets_of(spark, root)
    seq = landed_sequence(t).filter(F.col("prev_as_of").isNotNull()).select("file_id", "prev_as_of")
    rows = t.filter(
        is_active_in_queue(config.SSOD_QUEUE) & ~is_outage_linked() & F.col("region").isNotNull()
    ).join(seq, "file_id")
    crossed = (F.col("deadline") >= F.col("prev_as_of")) & (F.col("deadline") < F.col("as_of"))
    counts = rows.groupBy("mailbox", "file_id", "region").agg(
        F.count_if(F.coalesce(crossed, F.lit(False))).alias("newly_breached")
    )
    return counts.filter(F.col("newly_breached") > 0)


def export_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per export: tickets new since the desk's previous export, gone since, and kept.

    Ticket sets are joined on (file, ticket) after mapping the previous export's tickets onto the
    export that follows it, so no pairs are formed beyond one per ticket."""
    t = tickets_of(spark, root)
    seq = landed_sequence(t).filter(F.col("prev_file_id").isNotNull()).select("file_id", "mailbox", "prev_file_id")
    sets = t.filter(F.col("ticket_id").isNotNull()).select("file_id", "ticket_id").distinct()
    current = seq.join(sets, "file_id").select("file_id", "ticket_id", F.lit(True).alias("_cur"))
    previous = seq.join(sets.withColumnRenamed("file_id", "prev_file_id"), "prev_file_id").select(
        "file_id", "ticket_id", F.lit(True).alias("_prev")
    )
    both = current.join(previous, ["file_id", "ticket_id"], "full")
    counts = both.groupBy("file_id").agg(
        F.count_if(F.col("_cur").isNotNull() & F.col("_prev").isNull()).alias("new_tickets"),
        F.count_if(F.col("_cur").isNull() & F.col("_prev").isNotNull()).alias("gone_tickets"),
        F.count_if(F.col("_cur").isNotNull() & F.col("_prev").isNotNull()).alias("kept_tickets"),
    )
    out = seq.join(counts, "file_id", "left").fillna(0, ["new_tickets", "gone_tickets", "kept_tickets"])
    return out.select("mailbox", "file_id", "prev_file_id", "new_tickets", "gone_tickets", "kept_tickets")


def daily_kpi_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per desk and day: the five indicators of the day's last landed export."""
    t = tickets_of(spark, root)
    kpis = reports.build_kpi_summary(t, ["mailbox", "file_id", "as_of"])
    kpis = kpis.withColumn("export_date", F.to_date("as_of"))
    last = ordering.top_k(kpis, ["mailbox", "export_date"], [F.desc("as_of"), F.desc("file_id")], 1)
    return last.select(
        "mailbox", "export_date", "file_id", "open_total", "due_today", "individual_due", "outage_due", "individual_share"
    )


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per desk: approximate median and 90th percentile of hours breached active SSOD tickets
    are past their deadline (mergeable quantile sketch, no global sort)."""
    t = reports.build_active_tickets(tickets_of(spark, root)).filter(F.col("deadline") < F.col("as_of"))
    hours = hours_between(F.col("as_of"), F.col("deadline"))
    q = t.groupBy("mailbox").agg(F.percentile_approx(hours, [0.5, 0.9], 10000).alias("_q"))
    return q.select("mailbox", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Per desk and region: estimated distinct tickets over the whole history (HyperLogLog++
    sketches merged across partitions)."""
    t = tickets_of(spark, root).filter(non_null("region", "ticket_id"))
    return t.groupBy("mailbox", "region").agg(
        F.approx_count_distinct("ticket_id", 0.01).cast("double").alias("distinct_tickets")
    )
