"""Ticket history across a desk's daily exports.

A ticket's *appearance* is its row in one export (the lowest row number when a sheet repeats
it). Appearances are built with one ``min_by`` aggregate keyed by (mailbox, ticket, file), which
pre-aggregates before the shuffle; the per-ticket windows that follow run over at most one row
per export of the desk, so no ticket group grows with the number of sheet rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaboard import config
from slaboard.functions.dates import hours_between, parse_dayfirst, seconds_between
from slaboard.operators.filters import is_active_in_queue, is_outage_linked
from slaboard.plans.per_export import landed_sequence
from slaboard.plans.reports import tickets_of

TRACKED = ["technician", "order_status", "queue", "region", "deadline", "reported_at", "category"]


def appearances(tickets: DataFrame, columns: list[str] = TRACKED) -> DataFrame:
    """One row per (mailbox, ticket_id, file_id) for non-null ticket ids: the file's clock and
    the ticket's values from its lowest-numbered row in that file."""
    t = tickets.filter(F.col("ticket_id").isNotNull())
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("row_no"))
    grouped = t.groupBy("mailbox", "ticket_id", "file_id", "as_of").agg(first.alias("_v"))
    return grouped.select("mailbox", "ticket_id", "file_id", "as_of", *[F.col(f"_v.{c}").alias(c) for c in columns])


def _ticket_window() -> Window:
    return Window.partitionBy("mailbox", "ticket_id").orderBy("as_of", "file_id")


def ticket_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket: reported time, first and last export carrying it, how many exports, and its
    age in days when last seen."""
    a = appearances(tickets_of(spark, root), ["reported_at"])
    out = a.groupBy("mailbox", "ticket_id").agg(
        F.min("as_of").alias("first_seen"),
        F.max("as_of").alias("last_seen"),
        F.count(F.lit(1)).alias("files_seen"),
        F.min_by("reported_at", F.struct("as_of", "file_id")).alias("_reported_text"),
    )
    out = out.withColumn("reported", parse_dayfirst(F.col("_reported_text")))
    age = seconds_between(F.col("last_seen"), F.col("reported")) / 86400.0
    return out.select("mailbox", "ticket_id", "reported", "first_seen", "last_seen", "files_seen", age.alias("age_days"))


def deadline_extensions(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a ticket's deadline between consecutive exports carrying it, with the
    shift in hours (negative when moved earlier)."""
    a = appearances(tickets_of(spark, root), ["deadline"])
    a = a.withColumn("previous_deadline", F.lag("deadline").over(_ticket_window()))
    changed = a.filter(
        F.col("deadline").isNotNull() & F.col("previous_deadline").isNotNull() & (F.col("deadline") != F.col("previous_deadline"))
    )
    return changed.select(
        "mailbox", "ticket_id", "file_id", "previous_deadline", "deadline",
        hours_between(F.col("deadline"), F.col("previous_deadline")).alias("shift_hours"),
    )


def technician_reassignments(spark: SparkSession, root: str) -> DataFrame:
    """Every hand-over of a ticket between two named technicians across consecutive exports."""
    a = appearances(tickets_of(spark, root), ["technician"])
    a = a.withColumn("from_technician", F.lag("technician").over(_ticket_window()))
    changed = a.filter(
        F.col("technician").isNotNull() & F.col("from_technician").isNotNull()
        & (F.col("technician") != F.col("from_technician"))
    )
    return changed.select("mailbox", "ticket_id", "file_id", "from_technician", F.col("technician").alias("to_technician"))


VERSIONED = ["technician", "order_status", "queue", "deadline"]


def history_versions(appear: DataFrame) -> DataFrame:
    """Validity intervals per ticket: a version starts at the first appearance and whenever the
    versioned values differ (null-safe) from the previous appearance's."""
    w = _ticket_window()
    same = F.lit(True)
    for c in VERSIONED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = appear.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same)
    starts = starts.filter(F.col("_first") | ~F.col("_same"))
    wv = Window.partitionBy("mailbox", "ticket_id").orderBy("as_of", "file_id")
    versions = starts.select(
        "mailbox", "ticket_id", F.col("as_of").alias("valid_from"),
        F.lead("as_of").over(wv).alias("valid_to"), *VERSIONED,
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull()).select(
        "mailbox", "ticket_id", "valid_from", "valid_to", *VERSIONED, "is_current"
    )


def ticket_history_scd(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history (type 2) of technician, work-order status, queue and deadline."""
    return history_versions(appearances(tickets_of(spark, root), VERSIONED))


CURRENT = ["technician", "order_status", "queue", "region", "deadline"]


def current_state(appear: DataFrame) -> DataFrame:
    """Per ticket: values from the latest export carrying it (by export time, then file id),
    first and last sighting and the latest export's file id. Only min/max/max_by aggregates, so
    merging the same export twice, or exports out of order, gives the same state. An optional
    ``first_seen`` input column carries earlier sightings of an already merged state."""
    first = F.col("first_seen") if "first_seen" in appear.columns else F.col("as_of")
    latest = F.max_by(F.struct("file_id", *CURRENT), F.struct("as_of", "file_id"))
    agg = appear.groupBy("mailbox", "ticket_id").agg(
        F.min(first).alias("first_seen"), F.max("as_of").alias("last_seen"), latest.alias("_l")
    )
    return agg.select(
        "mailbox", "ticket_id", "first_seen", "last_seen", F.col("_l.file_id").alias("last_file_id"),
        *[F.col(f"_l.{c}").alias(c) for c in CURRENT],
    )


def merge_current(state: DataFrame, new_appearances: DataFrame) -> DataFrame:
    """Upsert new exports' appearances into a stored current-state table (the columns of
    :func:`current_state`). Re-merging an export already merged changes nothing."""
    stored = state.select(
        "mailbox", "ticket_id", F.col("last_file_id").alias("file_id"), F.col("last_seen").alias("as_of"),
        *CURRENT, "first_seen",
    )
    incoming = new_appearances.select("mailbox", "ticket_id", "file_id", "as_of", *CURRENT, F.col("as_of").alias("first_seen"))
    return current_state(stored.unionByName(incoming))


def with_closed(state: DataFrame, files: DataFrame) -> DataFrame:
    """Mark tickets missing from their mailbox's latest landed export as closed."""
    latest = files.groupBy("mailbox").agg(F.max_by("file_id", F.struct("as_of", "file_id")).alias("_latest_file"))
    out = state.join(latest, "mailbox", "left")
    return out.withColumn("closed", ~F.coalesce(F.col("last_file_id") == F.col("_latest_file"), F.lit(False)))


CURRENT_COLUMNS = [
    "mailbox", "ticket_id", "first_seen", "last_seen", "technician", "order_status", "queue", "region",
    "deadline", "closed",
]


def ticket_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current state per desk and ticket after merging every export in time order."""
    t = tickets_of(spark, root)
    state = current_state(appearances(t, CURRENT))
    files = t.select("mailbox", "file_id", "as_of").distinct()
    return with_closed(state, files).select(*CURRENT_COLUMNS)


def deadline_outcome() -> Column:
    """Whether a ticket that was gone by ``gone_by`` left before its ``deadline`` or after it. It cannot
    be told if the deadline is missing or fell between the last export that has the ticket and the next."""
    return (
        F.when(F.col("deadline").isNull(), "unknown")
        .when(F.col("gone_by") <= F.col("deadline"), "met")
        .when(F.col("deadline") < F.col("last_seen"), "missed")
        .otherwise("unknown")
    )


def closure_deadline_check(spark: SparkSession, root: str) -> DataFrame:
    """For tickets gone from their desk's latest export: whether they left before their last
    known deadline ('met'), after it ('missed'), or cannot be told ('unknown')."""
    t = tickets_of(spark, root)
    state = current_state(appearances(t, CURRENT))
    files = t.select("mailbox", "file_id", "as_of").distinct()
    closed = with_closed(state, files).filter(F.col("closed"))
    seq = landed_sequence(t).select(F.col("file_id").alias("last_file_id"), F.col("next_as_of").alias("gone_by"))
    out = closed.join(seq, "last_file_id", "left")
    return out.select("mailbox", "ticket_id", "last_seen", "gone_by", "deadline", deadline_outcome().alias("outcome"))


def outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per group outage: how long it stayed in the exports, tickets linked, peak size in one
    export and its most frequent outage class (ties to the smallest)."""
    t = tickets_of(spark, root).filter(is_outage_linked())
    per_file = t.groupBy("mailbox", "outage_id", "file_id").agg(F.count(F.lit(1)).alias("_n"), F.first("as_of").alias("as_of"))
    spans = per_file.groupBy("mailbox", "outage_id").agg(
        F.min("as_of").alias("first_seen"), F.max("as_of").alias("last_seen"), F.max("_n").alias("peak")
    )
    tickets = t.filter(F.col("ticket_id").isNotNull()).select("mailbox", "outage_id", "ticket_id").distinct()
    tickets = tickets.groupBy("mailbox", "outage_id").agg(F.count(F.lit(1)).alias("tickets"))
    classes = t.filter(F.col("outage_class").isNotNull()).groupBy("mailbox", "outage_id", "outage_class").agg(
        F.count(F.lit(1)).alias("_c")
    )
    mode = classes.groupBy("mailbox", "outage_id").agg(
        F.min_by("outage_class", F.struct(-F.col("_c"), F.col("outage_class"))).alias("outage_class")
    )
    out = spans.join(tickets, ["mailbox", "outage_id"], "left").join(mode, ["mailbox", "outage_id"], "left")
    return out.select(
        "mailbox", "outage_id", "first_seen", "last_seen",
        F.coalesce(F.col("tickets"), F.lit(0).cast("long")).alias("tickets"), "peak", "outage_class",
    )


def breach_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per desk and fault category: the share of tickets past their deadline in at least one
    export while still open. A ticket's category is the one of its earliest export."""
    t = tickets_of(spark, root).filter(F.col("ticket_id").isNotNull())
    per_ticket = t.groupBy("mailbox", "ticket_id").agg(
        F.min_by("category", F.struct("as_of", "file_id", "row_no")).alias("category"),
        F.max(F.coalesce(F.col("deadline") < F.col("as_of"), F.lit(False)).cast("int")).alias("_breached"),
    )
    per_ticket = per_ticket.filter(F.col("category").isNotNull())
    out = per_ticket.groupBy("mailbox", "category").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("_breached").cast("long").alias("breached_tickets")
    )
    return out.withColumn("rate", F.col("breached_tickets") / F.col("tickets"))


def hours_to_deadline_band(hours: Column) -> Column:
    """Coarse band of hours left before the deadline at export time."""
    return (
        F.when(hours < 6, "0-6h")
        .when(hours < 24, "6-24h")
        .when(hours < 48, "24-48h")
        .when(hours < 96, "48-96h")
        .otherwise(">=96h")
    )


def breach_forecast(spark: SparkSession, root: str, prior_weight: float = 2.0) -> DataFrame:
    """Score each open individual SSOD ticket of each export by its chance of breaching before
    the desk's next export.

    The model is a smoothed frequency table. For every export with a successor, an open, not yet
    breached individual ticket is an example; it is a positive when the desk's next export still
    has it open, past its deadline. Rates are kept per (desk, region, band of hours left) and
    accumulated in time order, so an export's scores use only outcomes known by then. Cells with
    few examples are pulled toward the desk's own rate for the band."""
    t = tickets_of(spark, root)
    is_open = is_active_in_queue(config.SSOD_QUEUE)
    open_rows = t.filter(is_open & ~is_outage_linked() & F.col("region").isNotNull() & (F.col("deadline") >= F.col("as_of")))
    in_time = Window.partitionBy("mailbox").orderBy("as_of", "file_id")
    following = t.select("file_id", "mailbox", "as_of").distinct().select("file_id", F.lead("file_id").over(in_time).alias("next_file"))
    breaches = t.filter(is_open & (F.col("deadline") < F.col("as_of"))).select(F.col("file_id").alias("next_file"), "ticket_id", F.lit(1).alias("_late")).distinct()
    rows = open_rows.join(following, "file_id").join(breaches, ["next_file", "ticket_id"], "left").withColumn(
        "band", hours_to_deadline_band(hours_between(F.col("deadline"), F.col("as_of")))
    )
    per_file = rows.groupBy("mailbox", "file_id", "as_of", "region", "band").agg(F.count("next_file").alias("_n"), F.count("_late").alias("_pos"))

    def known(counts: DataFrame, *cell: str) -> list[Column]:
        """Examples and breaches in a cell up to the export before; their outcomes are known."""
        before = Window.partitionBy("mailbox", *cell).orderBy("as_of", "file_id").rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("_n", "_pos")]

    desk = per_file.groupBy("mailbox", "file_id", "as_of", "band").agg(F.sum("_n").alias("_n"), F.sum("_pos").alias("_pos"))
    desk_seen, desk_breached = known(desk, "band")
    desk = desk.select("file_id", "band", ((desk_breached + 1) / (desk_seen + 2)).alias("prior"))
    own_seen, own_breached = known(per_file, "region", "band")
    learned = per_file.select("file_id", "region", "band", own_seen.alias("seen"), own_breached.alias("breached")).join(desk, ["file_id", "band"])
    scored = rows.join(learned, ["file_id", "region", "band"])
    seen = F.col("seen")
    score = (F.col("breached") + prior_weight * F.col("prior")) / (seen + prior_weight)
    return scored.select(
        "mailbox", "file_id", "row_no", "ticket_id", "region", "technician", "deadline", "band",
        seen.cast("long").alias("examples"), score.alias("breach_probability"),
    )
