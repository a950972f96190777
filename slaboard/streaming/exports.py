"""Export rows as a stream: typed ticket ingestion and a continuously maintained technician
backlog, both restartable from a checkpoint.

Sheet rows arrive in landing order; a re-landed file repeats its rows later. Copies are dropped
by streaming de-duplication on (``file_id``, ``row_no``), whose keys live in the checkpointed
state store (RocksDB keeps large key sets on disk), so copies add nothing whenever they arrive
and a restart neither repeats nor skips rows. ``export_files`` is a static table joined to each
micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard.plans import reports
from slaboard.sources import exports
from slaboard.session import run_dir
from slaboard.sources.tables import EXPORT_ROWS, Tables, stream_source

EXPORT_ROWS_SCHEMA = "file_id bigint, row_no int, cells array<string>"


def typed_stream(rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Streaming sheet rows typed like the batch view: de-duplicated by (file, row number),
    labelled against their own file's export time."""
    unique = rows.dropDuplicates(["file_id", "row_no"])
    joined = unique.join(exports.file_attributes(export_files), "file_id")
    return exports.with_clock(exports.typed_rows(joined))


def read_rows_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                     files_per_trigger: int | None = None) -> DataFrame:
    """Sheet rows streamed from the Parquet files of ``folder`` whose names match ``pattern``,
    picked up as they land."""
    reader = (
        spark.readStream.schema(EXPORT_ROWS_SCHEMA).option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def start_ingest(spark: SparkSession, folder: str, pattern: str, export_files: DataFrame, target: str,
                 checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True):
    """Start typing export rows landing in ``folder`` into the Parquet table ``target``.

    The file sink commits each micro-batch once through its metadata log, and the checkpoint
    holds the source offsets and the de-duplication state: stopping and restarting gives the
    same final rows, with no duplicate and no gap."""
    typed = typed_stream(read_rows_stream(spark, folder, pattern, files_per_trigger), export_files)
    writer = (
        typed.select(*exports.TICKET_COLUMNS).writeStream.format("parquet")
        .option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def export_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream every export row into the typed ticket table and return the final table."""
    base = run_dir(spark, "export_stream_ingest")
    query = start_ingest(
        spark, *stream_source(spark, root, EXPORT_ROWS), Tables(spark, root).export_files, f"{base}/tickets", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/tickets").select(*exports.TICKET_COLUMNS)


def backlog_batch_writer(spark: SparkSession, target: str):
    """A ``foreachBatch`` function that keeps ``target/tickets`` (typed rows, one folder per
    micro-batch id) and ``target/backlog`` (technician backlog per export date) current.

    Each micro-batch overwrites its own ``batch_id`` partition, so a batch replayed after a
    failure replaces itself instead of adding rows. The backlog of every export touched by the
    batch is then recomputed from all its rows and replaces those export dates' partitions."""

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = batch.withColumn("export_date", F.to_date("as_of")).withColumn("batch_id", F.lit(batch_id))
        (
            typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("export_date", "batch_id").parquet(f"{target}/tickets")
        )
        dates = typed.select("export_date").distinct()
        stored = spark.read.parquet(f"{target}/tickets").join(dates, "export_date", "left_semi")
        backlog = reports.build_technician_backlog(stored).join(
            stored.select("file_id", "export_date").distinct(), "file_id"
        )
        (
            backlog.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("export_date").parquet(f"{target}/backlog")
        )

    return write


def start_backlog(spark: SparkSession, folder: str, pattern: str, export_files: DataFrame, target: str,
                  checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True):
    """Start maintaining the technician backlog of export rows landing in ``folder``."""
    typed = typed_stream(read_rows_stream(spark, folder, pattern, files_per_trigger), export_files)
    writer = (
        typed.writeStream.foreachBatch(backlog_batch_writer(spark, target))
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


BACKLOG_COLUMNS = ["file_id", "pos", "level", "region", "technician", "breached", "due_by_cutoff", "on_track", "total"]


def streaming_technician_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Stream every export row, maintaining each export's technician backlog; return the
    final backlog."""
    base = run_dir(spark, "streaming_technician_backlog")
    query = start_backlog(
        spark, *stream_source(spark, root, EXPORT_ROWS), Tables(spark, root).export_files, f"{base}/state", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/state/backlog").select(*BACKLOG_COLUMNS)


def alerts_due(rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """The tickets among streamed sheet rows that a technician must close by the cutoff, each once for
    every technician and deadline it has had. The keys of alerts sent are checkpointed state, so copies,
    later exports and restarts raise none again."""
    typed = exports.with_clock(exports.typed_rows(rows.join(exports.file_attributes(export_files), "file_id")))
    due = typed.where(reports.individual_due_rows() & F.col("ticket_id").isNotNull())
    return due.select("mailbox", "ticket_id", "technician", "deadline").dropDuplicates()


def start_alerts(spark: SparkSession, folder: str, pattern: str, export_files: DataFrame, target: str,
                 checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True):
    """Start writing deadline alerts for export rows landing in ``folder`` to the Parquet table ``target``,
    whose metadata log makes each alert appear once."""
    alerts = alerts_due(read_rows_stream(spark, folder, pattern, files_per_trigger), export_files)
    writer = alerts.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def deadline_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream every export row and return the alerts raised."""
    base = run_dir(spark, "deadline_alert_stream")
    files = Tables(spark, root).export_files
    start_alerts(spark, *stream_source(spark, root, EXPORT_ROWS), files, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/alerts")
