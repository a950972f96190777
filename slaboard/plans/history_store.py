"""The ticket history as a stored table that exports are merged into as they land.

The table is a log. Each merge adds a folder ``merges/merge=<n>`` with all versions of the tickets that
it touched; a ticket's current versions are those of its latest merge. Every version keeps the exports
that showed it (``seen``), so an export that lands late can split, join or start versions that were
stored long before, and merging an export again finds nothing new. Tickets that a merge doesn't touch
aren't rewritten, except that every ``SNAPSHOT_EVERY``-th merge writes all of them: readers start there.

A merge is recorded in ``merged`` once its folder is complete. A restart does unrecorded ones again, over
what they may have left."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaboard.plans.history import VERSIONED, appearances
from slaboard.session import materialize, run_dir
from slaboard.sources.exports import file_attributes, landed_files, typed_rows
from slaboard.sources.tables import Tables

SNAPSHOT_EVERY = 16
MARKS = 1 << 26  # bits that stand for tickets in touched_versions: 8 MB at most
TICKET = ["mailbox", "ticket_id"]
_VALUES = "technician string, order_status string, queue string, deadline timestamp_ntz"
VERSION_SCHEMA = (
    f"mailbox string, ticket_id string, file_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, {_VALUES}, "
    "seen array<struct<as_of:timestamp_ntz,file_id:bigint>>, merge int"
)


def versions_seen(appear: DataFrame) -> DataFrame:
    """Versions of tickets from their appearances, each with the exports that showed it. A version starts
    with a ticket's first appearance and wherever a value differs from the one before."""
    in_time = Window.partitionBy(*TICKET).orderBy("as_of", "file_id")
    values = F.struct(*VERSIONED)
    start = ~values.eqNullSafe(F.lag(values).over(in_time))
    numbered = appear.withColumn("number", F.sum(start.cast("int")).over(in_time))
    found = numbered.groupBy(*TICKET, "number").agg(
        F.sort_array(F.collect_list(F.struct("as_of", "file_id"))).alias("seen"), F.first(values).alias("values")
    )
    first = F.col("seen")[0]
    return found.select(
        *TICKET, first["file_id"].alias("file_id"), first["as_of"].alias("valid_from"),
        F.lead(first["as_of"]).over(Window.partitionBy(*TICKET).orderBy("number")).alias("valid_to"), "values.*", "seen",
    )


def _log(spark: SparkSession, target: str, since: int = 0) -> DataFrame:
    return spark.read.schema(VERSION_SCHEMA).parquet(f"{target}/merges").where(F.col("merge") >= since)


def merged_batches(spark: SparkSession, target: str) -> DataFrame:
    """The merges finished so far: ``merge`` from 1, and the ``landed_date`` of its exports."""
    try:
        return spark.read.parquet(f"{target}/merged")
    except AnalysisException:
        return spark.createDataFrame([], "merge int, landed_date date")


def _snapshot(merge: int) -> int:
    """The last merge up to ``merge`` that wrote all tickets, or 0."""
    return merge // SNAPSHOT_EVERY * SNAPSHOT_EVERY


def stored_versions(spark: SparkSession, target: str, merges: int) -> DataFrame:
    """The versions stored after the first ``merges`` merges."""
    if not merges:
        return spark.createDataFrame([], VERSION_SCHEMA)
    log = _log(spark, target, _snapshot(merges)).where(F.col("merge") <= merges)
    latest = F.max("merge").over(Window.partitionBy(*TICKET))
    return log.withColumn("latest", latest).where("merge = latest").drop("latest")


def touched_versions(log: DataFrame, new: DataFrame) -> DataFrame:
    """The stored versions of the tickets in ``new``, and of a few others. Each ticket in ``new`` marks one
    of :data:`MARKS` bits, which every task gets, so most other tickets' versions aren't shuffled."""
    mark = F.pmod(F.xxhash64(*TICKET), F.lit(MARKS))
    marks = new.select(mark.alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    place = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = log.withColumn("part", F.bitmap_bucket_number(mark)).join(F.broadcast(marks), "part")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*log.columns)


def merge_appearances(spark: SparkSession, appear: DataFrame, target: str, merge: int) -> None:
    """Merge tickets' appearances in some exports into the versions stored by the merges before. The
    exports may be older than others merged already, or have been merged before. Stored versions and
    new appearances are shuffled once, by ticket; all else happens within tickets. Versions of tickets
    that aren't in the exports stay where they are, unless the merge writes all tickets."""
    sighting = F.array(F.struct("as_of", F.col("file_id"))).alias("seen")
    new = appear.select(*TICKET, sighting, *VERSIONED, F.lit(None).cast("int").alias("merge"))
    both = new
    if merge > 1:
        log = _log(spark, target, _snapshot(merge - 1)).where(F.col("merge") < merge).select(*new.columns)
        both = (log if merge == _snapshot(merge) else touched_versions(log, new)).union(new)
    ticket = Window.partitionBy(*TICKET)
    both = both.withColumn("latest", F.max("merge").over(ticket)).withColumn("touched", F.max(F.col("merge").isNull()).over(ticket))
    current = both.where("merge IS NULL OR merge = latest")
    if merge != _snapshot(merge):
        current = current.where("touched")
    seen = current.select(*TICKET, F.explode("seen").alias("seen"), *VERSIONED, "merge").select(*TICKET, "seen.*", *VERSIONED, "merge")
    again = F.row_number().over(Window.partitionBy(*TICKET, "file_id").orderBy(F.asc_nulls_last("merge")))
    appear = seen.withColumn("again", again).where("again = 1")
    versions_seen(appear).write.mode("overwrite").parquet(f"{target}/merges/merge={merge}")


def landing_dates(export_files: DataFrame) -> DataFrame:
    """The UTC date on which each file landed, null if that isn't known."""
    return export_files.select("file_id", F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone())).alias("landed_date"))


def merge_exports(spark: SparkSession, tables: Tables, target: str) -> None:
    """Merge the landed exports of every UTC landing date that ``target`` doesn't have yet, the earliest
    first; exports without a landing time come last."""
    dates = landing_dates(tables.export_files)
    done = merged_batches(spark, target)
    last = done.agg(F.coalesce(F.max("merge"), F.lit(0))).first()[0]
    files = landed_files(tables.export_rows, tables.export_files).join(dates, "file_id")
    batches = files.select("landed_date").distinct().join(done.select(F.col("landed_date").alias("done"), "merge"), F.col("landed_date").eqNullSafe(F.col("done")), "left_anti")
    pending = [row[0] for row in batches.orderBy(F.asc_nulls_last("landed_date")).collect()]  # a row for each day
    if not pending:
        return
    work = run_dir(spark, "history_merge_input")
    wanted = dates.join(batches.withColumnRenamed("landed_date", "day"), F.col("landed_date").eqNullSafe(F.col("day"))).drop("day")
    # Stored, this small table has a known size, and sheet rows needn't be shuffled to meet it.
    wanted = materialize(file_attributes(tables.export_files).join(wanted, "file_id"), f"{work}/files")
    # Tickets are typed once for all batches. Each batch then reads its own folder. Copies of a row that
    # landed again need no removing: an appearance is the ticket's first row in its file either way.
    typed = typed_rows(tables.export_rows.join(wanted, "file_id"))
    appear = appearances(typed, VERSIONED).join(wanted.select("file_id", "landed_date"), "file_id")
    appear.hint("rebalance", "landed_date").write.partitionBy("landed_date").parquet(f"{work}/appearances")
    appear = spark.read.schema(appear.schema).parquet(f"{work}/appearances")
    for merge, day in enumerate(pending, last + 1):
        merge_appearances(spark, appear.where(F.col("landed_date").eqNullSafe(F.lit(day).cast("date"))), target, merge)
        spark.createDataFrame([(merge, day)], "merge int, landed_date date").coalesce(1).write.mode("append").parquet(f"{target}/merged")


def merge_changes(spark: SparkSession, target: str) -> DataFrame:
    """Per mailbox and merge that touched it: versions ``added``, ``removed`` and ``reclosed`` (given
    another end), read off the log. A ticket's versions in one merge are compared with those in its merge
    before; one is the same if it starts with the same export."""
    log = _log(spark, target).select(*TICKET, "file_id", "valid_to", "merge")
    following = F.lead("merge").over(Window.partitionBy(*TICKET).orderBy("merge"))
    turns = log.select(*TICKET, "merge").distinct().withColumn("following", following)
    before = log.join(turns.where("following IS NOT NULL"), [*TICKET, "merge"]).select(*TICKET, "file_id", "valid_to", F.col("following").alias("merge"), F.lit(False).alias("after"))
    sides = log.withColumn("after", F.lit(True)).unionByName(before).groupBy(*TICKET, "file_id", "merge").agg(
        F.count_if("after").alias("now"), F.count_if(~F.col("after")).alias("then"),
        F.max(F.when(F.col("after"), F.col("valid_to"))).alias("end"), F.max(F.when(~F.col("after"), F.col("valid_to"))).alias("old_end"),
    )
    return sides.groupBy("mailbox", "merge").agg(
        F.count_if(F.col("then") == 0).alias("added"), F.count_if(F.col("now") == 0).alias("removed"),
        F.count_if((F.col("now") > 0) & (F.col("then") > 0) & ~F.col("end").eqNullSafe(F.col("old_end"))).alias("reclosed"),
    )


def history_merge(spark: SparkSession, root: str) -> DataFrame:
    """What merging each day's landed exports changed in the stored ticket history, per desk."""
    tables = Tables(spark, root)
    target = run_dir(spark, "history_merge")
    merge_exports(spark, tables, target)
    files = landed_files(tables.export_rows, tables.export_files).join(landing_dates(tables.export_files), "file_id")
    files = files.groupBy("mailbox", F.col("landed_date").alias("day")).agg(F.count("*").alias("files"))
    files = files.join(merged_batches(spark, target), F.col("day").eqNullSafe(F.col("landed_date"))).drop("day")
    out = files.join(merge_changes(spark, target), ["mailbox", "merge"], "left").fillna(0, ["added", "removed", "reclosed"])
    so_far = Window.partitionBy("mailbox").orderBy("merge")
    return out.select("mailbox", "landed_date", "files", "added", "removed", "reclosed", F.sum(F.col("added") - F.col("removed")).over(so_far).alias("versions"))
