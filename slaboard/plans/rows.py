"""Row-level views: the report's predicates and labels applied to every ticket row, the raw
projections by position and by header name, and the text readers (dates, labels, numbers).
All are narrow (no shuffle) except the ``distinct`` of the text readers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard import config
from slaboard.functions.dates import deadline_status as status_expr
from slaboard.functions.dates import next_cutoff as cutoff_expr
from slaboard.functions.dates import parse_dayfirst as parse_expr
from slaboard.functions.dates import report_label as label_expr
from slaboard.functions.text import normalize_label as normalize_expr
from slaboard.functions.text import strip_ws
from slaboard.functions.text import to_int_or_zero as int_expr
from slaboard.operators.filters import deadline_ranges, is_active_in_queue, is_due_by_day, is_outage_linked
from slaboard.sources import exports
from slaboard.plans.reports import tickets_of
from slaboard.sources.tables import Tables


def active_in_queue(spark: SparkSession, root: str, queue: str = config.CSOD_QUEUE,
                    cancelled: str = config.CANCELLED) -> DataFrame:
    """Ticket rows of ``queue`` whose work order is not cancelled (a null status passes)."""
    t = tickets_of(spark, root)
    return t.filter(is_active_in_queue(queue, cancelled)).select("file_id", "row_no", "queue", "order_status")


def outage_linked(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket row marked linked to a group outage or individual."""
    return tickets_of(spark, root).select("file_id", "row_no", "outage_id", is_outage_linked().alias("linked"))


def due_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Ticket rows whose deadline is dated on or before the export day."""
    return tickets_of(spark, root).filter(is_due_by_day()).select("file_id", "row_no", "deadline")


def deadline_between(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket row with the four deadline ranges of the reports as flags."""
    ranges = deadline_ranges()
    return tickets_of(spark, root).select("file_id", "row_no", *[v.alias(k) for k, v in ranges.items()])


def deadline_status(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 2, 15, 7, 30)) -> DataFrame:
    """The status label of every ticket row against one given local report time."""
    clock = F.lit(as_of).cast("timestamp_ntz")
    t = tickets_of(spark, root)
    return t.select("file_id", "row_no", status_expr(F.col("deadline"), clock, cutoff_expr(clock)).alias("status"))


def next_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Each export's report clock and its cutoff (next calendar day at 16:00)."""
    files = Tables(spark, root).export_files
    return files.select("file_id", F.col("exported_at").alias("as_of"), cutoff_expr(F.col("exported_at")).alias("cutoff"))


def report_label(spark: SparkSession, root: str) -> DataFrame:
    """The dated report title of each export."""
    files = Tables(spark, root).export_files
    return files.select("file_id", label_expr(F.col("exported_at")).alias("title"))


def parse_dayfirst(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct deadline text of the exports read as a day-first local timestamp."""
    rows = Tables(spark, root).export_rows
    texts = rows.select(exports.cell(F.col("cells"), 21).alias("text")).filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_expr(F.col("text")).alias("deadline"))


def normalize_label(spark: SparkSession, root: str) -> DataFrame:
    """Distinct region and technician texts with their folded comparison form."""
    rows = Tables(spark, root).export_rows
    pairs = rows.select(
        F.explode(F.array(
            F.struct(F.lit("region").alias("field"), exports.cell(F.col("cells"), 16).alias("raw")),
            F.struct(F.lit("technician").alias("field"), exports.cell(F.col("cells"), 18).alias("raw")),
        )).alias("_p")
    ).select("_p.field", "_p.raw").filter(F.col("raw").isNotNull()).distinct()
    return pairs.select("field", "raw", normalize_expr(F.col("raw")).alias("normalized"))


def to_int_or_zero(spark: SparkSession, root: str) -> DataFrame:
    """Distinct texts at positions 3 (priority) and 11 (SLA hours), read leniently as whole
    numbers."""
    rows = Tables(spark, root).export_rows
    pairs = rows.select(
        F.explode(F.array(
            F.struct(F.lit(3).alias("position"), exports.cell(F.col("cells"), 3).alias("text")),
            F.struct(F.lit(11).alias("position"), exports.cell(F.col("cells"), 11).alias("text")),
        )).alias("_p")
    ).select("_p.position", "_p.text").distinct()
    return pairs.select("position", "text", int_expr(F.col("text")).alias("value"))


def project_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Every landed sheet row (copies included) as the thirteen report columns by position."""
    return exports.project_by_position(Tables(spark, root).export_rows)


BY_NAME = [
    ("classification", config.CLASSIFICATION_HEADER),
    ("region", "Име на регион"),
    ("technician", "Техничар"),
    ("queue", "Доделена група"),
    ("deadline_text", "Посакуван крај"),
]


def project_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sheet row with columns bound by its own file's header names."""
    t = Tables(spark, root)
    idx = t.export_files.select(
        "file_id", *[exports.header_index(F.col("header"), header).alias(f"_i_{name}") for name, header in BY_NAME]
    )
    rows = t.export_rows.join(idx, "file_id")
    out = rows.select(
        "file_id", "row_no", *[exports.cell(F.col("cells"), F.col(f"_i_{name}")).alias(name) for name, _ in BY_NAME]
    )
    return exports.distinct_rows(out)


def ensure_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per export with a header and per expected name: where the header carries it, if at all."""
    files = Tables(spark, root).export_files.filter(F.col("header").isNotNull())
    names = F.array(*[F.lit(n) for n in config.EXPECTED_HEADERS])
    pairs = files.select("file_id", "header", F.explode(names).alias("name"))
    position = F.array_position(F.transform(F.col("header"), lambda h: strip_ws(h)), F.col("name"))
    pairs = pairs.withColumn("position", F.when(position > 0, (position - 1).cast("int")))
    return pairs.select("file_id", "name", "position", F.col("position").isNotNull().alias("present"))
