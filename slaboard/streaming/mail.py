"""Mailbox listings as a stream: per desk and UTC day, the newest export mail that carries a
spreadsheet attachment, kept in checkpointed aggregation state.

The state is one small record per (mailbox, day), updated by a ``min_by`` aggregate whose
ordering (latest receive time, then smallest id) makes it insensitive to page order and to a
message listed on many pages; a late page listing an older message updates the day it belongs
to. Each trigger writes the complete result, so a restart from the checkpoint ends equal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard.plans.mailbox import utc_date
from slaboard.sources import mail
from slaboard.session import run_dir
from slaboard.sources.tables import MAIL_PAGES, stream_source

MAIL_PAGES_SCHEMA = "page_id bigint, mailbox string, fetched_at timestamp, body string"

RESULT_COLUMNS = ["mailbox", "received_date", "message_id", "received_at", "attachment_id", "attachment_name"]


def latest_export_per_day(pages: DataFrame) -> DataFrame:
    """Aggregation (batch or streaming) of listing pages to the newest qualifying export mail
    per (mailbox, UTC day)."""
    m = mail.message_scan(pages).filter(mail.is_export_mail())
    att = mail.first_spreadsheet(F.col("attachments"))
    m = m.filter(att.isNotNull()).select(
        "mailbox", utc_date(F.col("received_at")).alias("received_date"),
        F.struct(
            F.col("message_id"), F.col("received_at"), att["id"].alias("attachment_id"), att["name"].alias("attachment_name")
        ).alias("_c"),
        F.struct(-F.unix_micros(F.col("received_at")), F.col("message_id")).alias("_order"),
    )
    best = m.groupBy("mailbox", "received_date").agg(F.min_by("_c", "_order").alias("_best"))
    return best.select("mailbox", "received_date", "_best.*")


def start(spark: SparkSession, folder: str, pattern: str, target: str, checkpoint: str,
          files_per_trigger: int | None = None, available_now: bool = True):
    """Start following listing pages landing in ``folder`` (file names matching ``pattern``)."""
    reader = (
        spark.readStream.schema(MAIL_PAGES_SCHEMA).option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    result = latest_export_per_day(reader.parquet(folder))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def mail_stream_latest_export(spark: SparkSession, root: str) -> DataFrame:
    """Follow the listings as a stream; the final newest export mail per desk and day."""
    base = run_dir(spark, "mail_stream_latest_export")
    query = start(spark, *stream_source(spark, root, MAIL_PAGES), f"{base}/latest", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/latest").select(*RESULT_COLUMNS)
