"""What a desk watches between its daily reports: backlog by region and day, load per technician, work
that stands still, lines that keep failing, likely outages, how long faults stay open, and the monthly
balance of tickets.

Each job reduces the sheet rows to one row per ticket or per report line first; grids, runs and balances
are then built from these."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaboard import config
from slaboard.functions.dates import hours_between, parse_dayfirst, seconds_between
from slaboard.functions.text import null_if_missing
from slaboard.operators.aggregates import deadline_buckets
from slaboard.operators.filters import is_active_in_queue
from slaboard.operators.ordering import top_k
from slaboard.plans import history, reports
from slaboard.plans.per_export import landed_sequence
from slaboard.plans.reports import tickets_of
from slaboard.sources.exports import cell, file_attributes
from slaboard.sources.tables import Tables

TICKET = ["mailbox", "ticket_id"]
MUNICIPALITY = 7  # the cell with a ticket's municipality
WATCHED = ["ticket_status", "order_status", "technician", "deadline", "last_remark"]


def region_backlog_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Per desk, every region and every day with an export: the region's individual SSOD backlog in the
    day's last export, and how much of it is breached. Regions without tickets that day have zeros."""
    t = tickets_of(spark, root)
    files = t.select("mailbox", "file_id", "as_of").distinct().withColumn("export_date", F.to_date("as_of"))
    days = top_k(files, ["mailbox", "export_date"], [F.desc("as_of"), F.desc("file_id")], 1).select("mailbox", "export_date", "file_id")
    held = deadline_buckets(t.where(reports.individual_backlog()), ["mailbox", "file_id", "region"])
    held = held.select("mailbox", "file_id", "region", F.col("total").alias("backlog"), "breached")
    grid = days.join(held.select("mailbox", "region").distinct(), "mailbox")  # a desk's days times its regions
    out = grid.join(held, ["mailbox", "file_id", "region"], "left").fillna(0, ["backlog", "breached"])
    share = F.when(F.col("backlog") > 0, F.col("breached") / F.col("backlog"))
    return out.select("mailbox", "region", "export_date", "file_id", "backlog", "breached", share.alias("breached_share"))


def technician_load_balance(spark: SparkSession, root: str, factor: float = 1.0) -> DataFrame:
    """Per export and region, each technician's individual SSOD tickets against the mean of all that have
    any there. More than ``factor`` times the mean counts as overloaded."""
    load = deadline_buckets(tickets_of(spark, root).where(reports.individual_backlog()), ["file_id", "region", "technician"])
    load = load.select("file_id", "region", "technician", F.col("total").alias("tickets"))
    load = load.withColumn("region_mean", F.avg("tickets").over(Window.partitionBy("file_id", "region")))
    ratio = F.col("tickets") / F.col("region_mean")
    return load.withColumn("ratio", ratio).withColumn("overloaded", F.col("tickets") > factor * F.col("region_mean"))


def stalled_tickets(spark: SparkSession, root: str) -> DataFrame:
    """For each ticket open in its desk's newest export: since when its status, order, technician,
    deadline and remark are what they are now. Exports without the ticket don't end such a run."""
    t = tickets_of(spark, root)
    # Remarks are long: a digest of the watched values tells runs as well and is short to shuffle.
    state = F.sha2(F.to_json(F.struct(*WATCHED), {"ignoreNullFields": "false"}), 256)
    t = t.withColumn("state", state).withColumn("open", is_active_in_queue(config.SSOD_QUEUE))
    appear = history.appearances(t, ["state", "open", "region", "technician"])
    newest = t.groupBy("mailbox").agg(F.max(F.struct("as_of", "file_id")).alias("newest"))
    back = Window.partitionBy(*TICKET).orderBy(F.desc("as_of"), F.desc("file_id"))
    run = appear.withColumn("latest", F.first(F.struct("as_of", "file_id", "state", "open", "region", "technician")).over(back))
    changes = F.sum((F.col("state") != F.col("latest.state")).cast("int")).over(back)
    run = run.withColumn("changes", changes).where("latest.open AND changes = 0")
    out = run.groupBy(*TICKET, "latest").agg(F.min("as_of").alias("unchanged_since"), F.count("*").alias("exports"))
    out = out.join(newest, "mailbox").where("latest.as_of = newest.as_of AND latest.file_id = newest.file_id")
    days = seconds_between(F.col("newest.as_of"), F.col("unchanged_since")) / 86400.0
    return out.select(*TICKET, "latest.region", "latest.technician", "unchanged_since", "exports", days.alias("days"))


def repeat_fault_lines(spark: SparkSession, root: str) -> DataFrame:
    """Customer lines with two or more tickets over the whole history: when the first and last were
    reported, and the shortest time between two reports. Reports without a readable time have no gap."""
    t = tickets_of(spark, root).where("ticket_id IS NOT NULL")
    first = t.groupBy(*TICKET).agg(F.min_by(F.struct("line_id", "reported_at"), F.struct("as_of", "file_id", "row_no")).alias("first"))
    tickets = first.select("mailbox", "first.line_id", parse_dayfirst(F.col("first.reported_at")).alias("reported")).where("line_id IS NOT NULL")
    before = F.lag("reported").over(Window.partitionBy("mailbox", "line_id").orderBy("reported"))  # nulls come first
    gaps = tickets.withColumn("gap", hours_between(F.col("reported"), before))
    out = gaps.groupBy("mailbox", "line_id").agg(
        F.count("*").alias("tickets"), F.min("reported").alias("first_reported"), F.max("reported").alias("last_reported"), F.min("gap").alias("min_gap_hours")
    )
    return out.where("tickets > 1")


def monthly_deadline_report(spark: SparkSession, root: str) -> DataFrame:
    """Per desk, region and calendar month: tickets carried over, entered and gone, and how many of those
    gone met their deadline. Every month from the desk's first export to its last has a row, and opens
    with what the one before closed with."""
    t = tickets_of(spark, root)
    state = history.current_state(history.appearances(t, history.CURRENT)).where("region IS NOT NULL")
    ends = landed_sequence(t).select(F.col("file_id").alias("last_file_id"), F.col("next_as_of").alias("gone_by"))
    tickets = state.join(ends, "last_file_id").withColumn("outcome", F.when(F.col("gone_by").isNotNull(), history.deadline_outcome()))
    month = lambda time: F.trunc(F.col(time).cast("date"), "month")
    moves = tickets.select("mailbox", "region", F.explode(F.array(
        F.struct(month("first_seen").alias("month"), F.lit("entered").alias("move")),
        F.struct(month("gone_by").alias("month"), F.col("outcome").alias("move")),
    )).alias("x")).select("mailbox", "region", "x.*").where("month IS NOT NULL")
    outcomes = ["met", "missed", "unknown"]
    counts = moves.groupBy("mailbox", "region", "month").agg(*[F.count_if(F.col("move") == name).alias(name) for name in ["entered", *outcomes]])
    span = t.groupBy("mailbox").agg(F.min("as_of").alias("first"), F.max("as_of").alias("last"))
    months = F.explode(F.sequence(month("first"), month("last"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    grid = tickets.select("mailbox", "region").distinct().join(span, "mailbox").select("mailbox", "region", months)
    out = grid.join(counts, ["mailbox", "region", "month"], "left").fillna(0, ["entered", *outcomes])
    out = out.withColumn("gone", F.col("met") + F.col("missed") + F.col("unknown"))
    so_far = Window.partitionBy("mailbox", "region").orderBy("month")
    out = out.withColumn("closing", F.sum(F.col("entered") - F.col("gone")).over(so_far))
    decided = F.col("met") + F.col("missed")
    return out.select(
        "mailbox", "region", "month", (F.col("closing") - F.col("entered") + F.col("gone")).alias("opening"), "entered", "gone", "closing",
        *outcomes, F.when(decided > 0, F.col("met") / decided).alias("met_share"),
    )


def outage_suspects(spark: SparkSession, root: str, gap_minutes: int = 60, least: int = 3) -> DataFrame:
    """Faults of one municipality that were reported close together, each at most ``gap_minutes`` after the
    one before: a likely outage that nobody marked, or individual tickets that belong to a marked one.
    Groups of fewer than ``least`` tickets, or without an individual one, are left out."""
    tables = Tables(spark, root)
    rows = tables.export_rows.join(file_attributes(tables.export_files), "file_id")
    value = lambda position: null_if_missing(cell(F.col("cells"), position))
    rows = rows.select(
        "mailbox", value(0).alias("ticket_id"), F.struct("as_of", "file_id", -F.col("row_no")).alias("age"),
        F.struct(value(4).alias("reported_at"), value(MUNICIPALITY).alias("municipality"), value(12).alias("outage_id")).alias("values"),
    )
    # Copies of a row are equal, so the newest row of a ticket is the same with and without them.
    tickets = rows.where("ticket_id IS NOT NULL").groupBy(*TICKET).agg(F.max_by("values", "age").alias("values"))
    tickets = tickets.select(*TICKET, "values.*").withColumn("reported", parse_dayfirst(F.col("reported_at")))
    # A session ends before its gap is full, and reports are timed to the second.
    session = F.session_window("reported", f"{gap_minutes * 60_000 + 1} milliseconds")
    groups = tickets.where("reported IS NOT NULL AND municipality IS NOT NULL").groupBy("mailbox", "municipality", session).agg(
        F.min("reported").alias("first_reported"), F.max("reported").alias("last_reported"), F.count("*").alias("tickets"),
        F.sort_array(F.collect_list(F.when(F.col("outage_id").isNull(), F.col("ticket_id")))).alias("ticket_ids"),
        F.sort_array(F.collect_set("outage_id")).alias("outage_ids"),
    )
    return groups.where((F.col("tickets") >= least) & (F.size("ticket_ids") > 0)).drop("session_window")


def open_time_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per desk and category, the share of faults still open so many days after they were reported. A
    ticket counts for the days on which exports could show it, whether it has gone since or not (the
    product-limit estimate), so unfinished tickets and those reported before the first export are fair."""
    t = tickets_of(spark, root)
    by_time = F.struct("as_of", "file_id")
    tickets = history.appearances(t, ["reported_at", "category"]).groupBy(*TICKET).agg(
        F.min("as_of").alias("first_seen"), F.max("as_of").alias("last_seen"), F.max_by("file_id", by_time).alias("last_file_id"),
        F.min_by(F.struct("reported_at", "category"), by_time).alias("first"),
    )
    ends = landed_sequence(t).select(F.col("file_id").alias("last_file_id"), F.col("next_as_of").alias("gone_by"))
    tickets = tickets.join(ends, "last_file_id").withColumn("reported", parse_dayfirst(F.col("first.reported_at")))
    watched = tickets.where("reported <= first_seen AND first.category IS NOT NULL").select(
        "mailbox", "first.category", F.datediff("first_seen", "reported").alias("start"),
        F.datediff(F.coalesce("gone_by", "last_seen"), "reported").alias("end"), F.col("gone_by").isNotNull().cast("int").alias("gone"),
    ).where("start < end")
    change = lambda age, joined, gone: F.struct(age.alias("age_days"), F.lit(joined).alias("joined"), gone.alias("gone"))
    changes = watched.select("mailbox", "category", F.inline(F.array(
        change(F.col("start") + 1, 1, F.lit(0)), change(F.col("end"), 0, F.col("gone")), change(F.col("end") + 1, -1, F.lit(0)),
    )))
    ages = changes.groupBy("mailbox", "category", "age_days").agg(F.sum("joined").alias("joined"), F.sum("gone").alias("gone"))
    so_far = Window.partitionBy("mailbox", "category").orderBy("age_days")
    ages = ages.withColumn("at_risk", F.sum("joined").over(so_far)).where("gone > 0")
    still_open = F.product(1 - F.col("gone") / F.col("at_risk")).over(so_far)
    return ages.select("mailbox", "category", "age_days", "at_risk", "gone", still_open.alias("still_open"))
