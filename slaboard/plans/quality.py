"""Data quality of the landed exports: per-export validation summary, header drift, sheet rows
that repeat inside an export, files landed more than once, and label spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaboard import config
from slaboard.functions.text import normalize_label
from slaboard.session import run_dir
from slaboard.sources import exports
from slaboard.sources.tables import Tables


def landing_counts(export_rows: DataFrame) -> DataFrame:
    """Per (file, row number): how many times the row was landed."""
    return export_rows.groupBy("file_id", "row_no").agg(F.count(F.lit(1)).alias("_landed"))


def cells_digest(cells: Column) -> Column:
    """16 bytes that stand for a row's cells: equal for equal lists, with null equal to null, and for no others. Null
    without cells. Rows are compared by it, as their texts are far larger."""
    length = lambda text: F.coalesce(F.octet_length(text), F.lit(-1)).cast("string")
    lengths = F.array_join(F.transform(cells, length), ",")
    return F.substring(F.unhex(F.sha2(F.concat(lengths, F.lit(":"), F.array_join(cells, "")), 256)), 1, 16)


def repeated_rows(export_rows: DataFrame) -> DataFrame:
    """Rows (once per file and row number) whose cells equal those of a lower row number of the
    same export, element by element with null equal to null, with the lowest such row number.

    Only digests of the cells are shuffled, once. Rows of a re-landed file meet their copies there."""
    rows = export_rows.select("file_id", "row_no", cells_digest(F.col("cells")).alias("digest"))
    rows = rows.filter(F.col("file_id").isNotNull() & F.col("digest").isNotNull())
    first = F.min("row_no").over(Window.partitionBy("file_id", "digest"))
    out = rows.withColumn("first_row_no", first).filter(F.col("row_no") > F.col("first_row_no"))
    return out.select("file_id", "row_no", "first_row_no").dropDuplicates(["file_id", "row_no"])


def repeated_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows that repeat an earlier row of the same export exactly."""
    return repeated_rows(Tables(spark, root).export_rows)


def relanded_files(spark: SparkSession, root: str) -> DataFrame:
    """Export files whose rows were landed more than once."""
    t = Tables(spark, root)
    per_file = landing_counts(t.export_rows).groupBy("file_id").agg(
        F.max("_landed").alias("copies"),
        (F.sum("_landed") - F.count(F.lit(1))).cast("long").alias("extra_rows"),
    )
    out = per_file.filter(F.col("copies") > 1).join(t.export_files.select("file_id", "mailbox"), "file_id", "left")
    return out.select("file_id", "mailbox", "copies", "extra_rows")


QUALITY_COLUMNS = [
    "file_id", "rows", "copies", "repeated_rows", "short_rows", "bad_deadline", "null_region", "null_technician",
]


def quality_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per landed file: rows, copies, repeated rows, short rows, unreadable deadlines and
    missing region or technician."""
    landed = landing_counts(tables.export_rows).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_landed").alias("copies")
    )
    repeats = repeated_rows(tables.export_rows).groupBy("file_id").agg(F.count(F.lit(1)).alias("repeated_rows"))
    t = exports.ticket_rows(tables.export_rows, tables.export_files)
    typed = t.groupBy("file_id").agg(
        F.count_if(F.col("width") < config.MIN_ROW_WIDTH).alias("short_rows"),
        F.count_if(F.col("deadline_cell").isNotNull() & F.col("deadline").isNull()).alias("bad_deadline"),
        F.count_if(F.col("region").isNull()).alias("null_region"),
        F.count_if(F.col("technician").isNull()).alias("null_technician"),
    )
    out = landed.join(repeats, "file_id", "left").join(typed, "file_id", "left")
    counts = ["repeated_rows", "short_rows", "bad_deadline", "null_region", "null_technician"]
    return out.fillna(0, counts).select(*QUALITY_COLUMNS)


def export_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed export, a validation summary, written next to the landed exports."""
    target = run_dir(spark, "export_quality_report")
    quality_summary(spark, Tables(spark, root)).write.mode("overwrite").parquet(f"{target}/quality")
    return spark.read.parquet(f"{target}/quality").select(*QUALITY_COLUMNS)


def header_drift(spark: SparkSession, root: str, width: int = config.MIN_ROW_WIDTH) -> DataFrame:
    """Header cells (positions 0..width-1) that differ from the most frequent text at the same
    position across all headers reaching it (ties to the smallest text)."""
    files = Tables(spark, root).export_files.filter(F.col("header").isNotNull()).select("file_id", "header")
    cells = files.select("file_id", F.posexplode("header").alias("position", "found")).filter(F.col("position") < width)
    counts = cells.groupBy("position", "found").agg(F.count(F.lit(1)).alias("_n"))
    expected = counts.groupBy("position").agg(
        F.min_by("found", F.struct(-F.col("_n"), F.col("found"))).alias("expected")
    )
    grid = files.select("file_id", F.size("header").cast("int").alias("width"),
                        F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("position"))
    # ``expected`` has at most ``width`` rows, so it is broadcast by construction.
    out = grid.join(F.broadcast(expected), "position").join(cells, ["file_id", "position"], "left")
    out = out.filter(~F.col("found").eqNullSafe(F.col("expected")))
    return out.select("file_id", F.col("position").cast("int").alias("position"), "expected", "found", "width")


def region_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Region labels spelled more than one way, grouped by their folded form; every landed row
    counted, copies included."""
    rows = Tables(spark, root).export_rows
    raw = rows.select(exports.cell(F.col("cells"), 16).alias("raw")).filter(F.col("raw").isNotNull())
    spellings = raw.groupBy("raw").agg(F.count(F.lit(1)).alias("_n")).withColumn("normalized", normalize_label(F.col("raw")))
    out = spellings.groupBy("normalized").agg(
        F.array_sort(F.collect_list("raw")).alias("variants"), F.sum("_n").cast("long").alias("rows")
    )
    return out.filter(F.size("variants") >= 2)

