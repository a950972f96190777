"""Choosing the daily export from the desk mailboxes, re-aimed from one mailbox call to a
message table: recent and matching messages, the ten newest per mailbox, the spreadsheet
attachment of the newest export mail per report run, and the delivery and selection checks
built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaboard import config
from slaboard.functions.dates import local_to_utc
from slaboard.operators.ordering import top_k
from slaboard.sources import mail
from slaboard.sources.tables import Tables

DAY_SECONDS = 86400


def messages_of(spark: SparkSession, root: str, bodies: bool = False) -> DataFrame:
    return mail.messages(Tables(spark, root).mail_pages, bodies)


def message_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed message per page, nested records typed."""
    return mail.message_scan(Tables(spark, root).mail_pages)


def recent_messages(spark: SparkSession, root: str,
                    now: dt.datetime = dt.datetime(2024, 2, 15, 6, 30, tzinfo=dt.timezone.utc),
                    days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Messages with attachments received at or after ``now`` minus ``days`` whole days (no
    upper bound)."""
    m = messages_of(spark, root)
    since = F.lit(now).cast("timestamp") - F.make_dt_interval(F.lit(days))
    out = m.filter(F.coalesce(F.col("has_attachments"), F.lit(False)) & (F.col("received_at") >= since))
    return out.select("message_id", "mailbox", "received_at")


def matching_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that look like the daily export (keyword in subject, export sender)."""
    m = messages_of(spark, root).filter(mail.is_export_mail())
    return m.select("message_id", "mailbox", "received_at", "subject", "sender")


def spreadsheet_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Every spreadsheet file attachment with its place in the message's attachment list."""
    a = mail.indexed_attachments(messages_of(spark, root)).filter(mail.is_spreadsheet(F.col("att")))
    return a.select(
        "message_id", F.col("ordinal_").alias("ordinal"), F.col("att.id").alias("attachment_id"),
        F.col("att.name").alias("name"), mail.has_body(F.col("att")).alias("has_body"),
    )


def newest_order() -> list[Column]:
    """Newest first; ties by message id ascending."""
    return [F.desc("received_at"), F.asc("message_id")]


def newest_messages(spark: SparkSession, root: str, k: int = config.NEWEST_MESSAGES) -> DataFrame:
    """The ``k`` most recently received messages of each mailbox (ties by id)."""
    top = top_k(messages_of(spark, root), ["mailbox"], newest_order(), k)
    return top.select("mailbox", "rank", "message_id", "received_at")


def first_match(spark: SparkSession, root: str) -> DataFrame:
    """Per mailbox and UTC day: the newest export mail and its first spreadsheet attachment
    (null when it has none; older mails of the day are not tried)."""
    m = messages_of(spark, root).filter(mail.is_export_mail())
    m = m.withColumn("received_date", utc_date(F.col("received_at")))
    first = top_k(m, ["mailbox", "received_date"], newest_order(), 1)
    att = mail.first_spreadsheet(F.col("attachments"))
    return first.select(
        "mailbox", "received_date", "message_id",
        att["id"].alias("attachment_id"), att["name"].alias("attachment_name"),
    )


def attachment_payload(spark: SparkSession, root: str) -> DataFrame:
    """Per file attachment: its decoded bytes when the listing carries them, else the download
    address still to fetch. Invalid base64 gives neither. Nothing is fetched."""
    a = mail.indexed_attachments(messages_of(spark, root, bodies=True))
    a = a.filter(F.coalesce(F.col("att.kind") == F.lit(config.FILE_ATTACHMENT), F.lit(False)))
    body = F.nullif(F.col("att.body"), F.lit(""))
    return a.select(
        "message_id",
        F.col("att.id").alias("attachment_id"),
        F.when(is_strict_base64(body), F.try_to_binary(body, F.lit("base64"))).alias("content"),
        F.when(body.isNull(), F.col("att.url")).alias("pending_url"),
    )


def is_strict_base64(text: Column) -> Column:
    """Standard base64 (RFC 4648): alphabet characters only, padded to a multiple of four.
    Spark's decoder alone also accepts unpadded text and embedded white space."""
    return text.rlike("^[A-Za-z0-9+/]*={0,2}$") & (F.length(text) % 4 == 0)


def utc_day(ts: Column) -> Column:
    """Whole days since the epoch of a UTC instant, independent of the session zone."""
    return F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("long")


def utc_date(ts: Column) -> Column:
    return F.date_add(F.lit(dt.date(1970, 1, 1)), utc_day(ts).cast("int"))


def select_exports(runs: DataFrame, msgs: DataFrame, files: DataFrame,
                   days: int = config.LOOKBACK_DAYS, k: int = config.NEWEST_MESSAGES) -> DataFrame:
    """For each run (``run_id``, ``mailbox``, ``started_utc``): among the ``k`` newest messages
    with attachments received in [now - days, now], the newest export mail, and its first
    spreadsheet attachment. Runs without one have no row; older mails are not tried.

    Runs meet messages through an equi-join on (mailbox, UTC day) over the days the look-back
    can touch, so each run pairs only with its own mailbox's mail of those days."""
    # Only headers and the first spreadsheet's metadata travel through the shuffles; jobs that
    # read the sheets join the bodies of the chosen attachments afterwards.
    att = mail.first_spreadsheet(F.col("attachments"))
    headers = msgs.filter(F.coalesce(F.col("has_attachments"), F.lit(False))).select(
        "mailbox", "message_id", "received_at", "subject", "sender",
        att["id"].alias("attachment_id"), att["name"].alias("attachment_name"),
        mail.has_body(att).alias("has_body"), att["url"].alias("_url"),
        utc_day(F.col("received_at")).alias("_day"),
    )
    run_days = runs.select(
        "run_id", "mailbox", "started_utc",
        F.explode(F.sequence(utc_day(F.col("started_utc")) - days, utc_day(F.col("started_utc")))).alias("_day"),
    )
    pairs = run_days.join(headers, ["mailbox", "_day"]).filter(
        (F.col("received_at") >= F.col("started_utc") - F.make_dt_interval(F.lit(days)))
        & (F.col("received_at") <= F.col("started_utc"))
    )
    newest = top_k(pairs, ["run_id"], newest_order(), k, "_rank")
    chosen = top_k(newest.filter(mail.is_export_mail()), ["run_id"], newest_order(), 1, "_pick")
    picked = chosen.filter(F.col("attachment_id").isNotNull() | F.col("attachment_name").isNotNull()).select(
        "run_id", "mailbox", "started_utc", "message_id", "received_at", "attachment_id", "attachment_name",
        "has_body", F.when(~F.col("has_body"), F.col("_url")).alias("pending_url"),
    )
    keys = files.filter(F.col("message_id").isNotNull()).select("message_id", "attachment_id", "file_id")
    return picked.join(keys, ["message_id", "attachment_id"], "left")


LATEST_EXPORT_COLUMNS = [
    "run_id", "message_id", "received_at", "attachment_id", "attachment_name", "has_body", "pending_url", "file_id",
]


def latest_export(spark: SparkSession, root: str) -> DataFrame:
    """For each report run, the spreadsheet attachment of the newest matching export mail
    among the ten newest recent mails of the run's mailbox."""
    t = Tables(spark, root)
    out = select_exports(t.report_runs, mail.messages(t.mail_pages, bodies=False), t.export_files)
    return out.select(*LATEST_EXPORT_COLUMNS)


def export_delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long each mailed export took from export time (local, UTC+1) to arrival."""
    t = Tables(spark, root)
    msgs = mail.messages(t.mail_pages, bodies=False).select("message_id", "received_at")
    files = t.export_files.filter(F.col("message_id").isNotNull())
    joined = files.join(msgs, "message_id")
    exported_utc = local_to_utc(F.col("exported_at"))
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(exported_utc)) / 1_000_000
    return joined.select(
        "file_id", "mailbox", exported_utc.alias("exported_utc"), "received_at",
        delay.cast("long").alias("delay_seconds"),
    )


def newest_file_before(runs: DataFrame, files: DataFrame) -> DataFrame:
    """As-of join: per run, the export file of its mailbox with the latest ``exported_at`` at
    or before the run's ``started_local`` (ties to the larger file id).

    Runs and files are merged into one timeline per mailbox and the last file before each run
    is carried forward by a window, instead of pairing every run with every earlier file."""
    timeline = files.select(
        "mailbox", F.col("exported_at").alias("_t"), F.lit(0).alias("_kind"), F.col("file_id").alias("_tie"),
        F.struct("file_id", "exported_at").alias("_file"), F.lit(None).cast("long").alias("run_id"),
    ).unionByName(runs.select(
        "mailbox", F.col("started_local").alias("_t"), F.lit(1).alias("_kind"), F.col("run_id").alias("_tie"),
        F.lit(None).cast("struct<file_id:bigint,exported_at:timestamp_ntz>").alias("_file"), "run_id",
    ))
    w = Window.partitionBy("mailbox").orderBy("_t", "_kind", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    carried = timeline.withColumn("_last", F.last("_file", ignorenulls=True).over(w)).filter(F.col("_kind") == 1)
    return carried.select(
        "run_id", F.col("_last.file_id").alias("newest_file_id"), F.col("_last.exported_at").alias("newest_exported_at")
    )


def stale_export_runs(spark: SparkSession, root: str) -> DataFrame:
    """Report runs that picked an export older than the newest export available at run time."""
    t = Tables(spark, root)
    chosen = select_exports(t.report_runs, mail.messages(t.mail_pages, bodies=False), t.export_files).filter(
        F.col("file_id").isNotNull()
    ).select("run_id", F.col("file_id").alias("chosen_file_id"))
    chosen = chosen.join(
        t.export_files.select(F.col("file_id").alias("chosen_file_id"), F.col("exported_at").alias("chosen_exported_at")),
        "chosen_file_id",
    )
    newest = newest_file_before(t.report_runs, t.export_files)
    out = chosen.join(newest, "run_id").filter(~F.col("chosen_file_id").eqNullSafe(F.col("newest_file_id")))
    return out.select("run_id", "chosen_file_id", "chosen_exported_at", "newest_file_id", "newest_exported_at")


def missing_report_days(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 1, 1),
                        end: dt.date = dt.date(2024, 2, 29)) -> DataFrame:
    """Days in [start, end] on which a desk got no report: no run was scheduled ('no_run') or
    no run found an export ('no_export')."""
    t = Tables(spark, root)
    runs = t.report_runs
    found = select_exports(runs, mail.messages(t.mail_pages, bodies=False), t.export_files).select("run_id", F.lit(1).alias("_found"))
    per_day = runs.join(found, "run_id", "left").groupBy("mailbox", F.to_date("started_local").alias("report_date")).agg(
        F.count(F.lit(1)).alias("runs"), F.count("_found").alias("_found")
    )
    calendar = runs.select("mailbox").distinct().select(
        "mailbox", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("report_date")
    )
    days = calendar.join(per_day, ["mailbox", "report_date"], "left")
    days = days.withColumn("runs", F.coalesce(F.col("runs"), F.lit(0).cast("long")))
    missing = days.filter(F.coalesce(F.col("_found"), F.lit(0)) == 0)
    reason = F.when(F.col("runs") == 0, "no_run").otherwise("no_export")
    return missing.select("mailbox", "report_date", reason.alias("reason"), "runs")
