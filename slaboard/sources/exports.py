"""Typed ticket rows from landed export sheets.

``export_rows`` holds one row per sheet row per landing (``file_id``, ``row_no``, ``cells``); a
file landed twice repeats its rows with the same keys. ``export_files`` holds one row per export
file with its clock (``exported_at``) and its own header. The typed view binds the report columns
by position, binds the classification by the file's header name, applies the missing-value
rule, parses the deadline and labels it against the file's own clock.

Plan shape: the per-file attributes are joined to the sheet rows first (a broadcast when the
file table is small by Spark's size statistics, a shuffle join with adaptive skew splitting
otherwise), the needed cells are projected out of the wide ``cells`` array, and only then are
re-landed copies removed by an aggregate on (``file_id``, ``row_no``). Columns a report never
reads are pruned from that aggregate by Catalyst, so e.g. the multi-kilobyte remarks are not
shuffled by the backlog reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaboard import config
from slaboard.functions.dates import deadline_status, next_cutoff, parse_dayfirst
from slaboard.functions.text import null_if_missing, strip_ws

TICKET_COLUMNS = [
    "file_id", "row_no", "ticket_id", "line_id", "ticket_status", "reported_at", "category",
    "outage_id", "outage_class", "classification", "region", "last_remark", "technician",
    "order_status", "queue", "deadline", "status",
]

RAW_COLUMNS = [name for name, _, _ in config.POSITIONAL_COLUMNS]


def header_index(header: Column, name: str) -> Column:
    """0-based index of the first header cell equal to ``name`` after stripping white space at
    both ends; null when absent or when the header is null. Only cells that contain it are stripped."""
    pos = F.array_position(F.transform(header, lambda h: F.when(h.contains(name), strip_ws(h))), name)
    return F.when(pos > 0, (pos - 1).cast("int"))


def cell(cells: Column, index: Column | int) -> Column:
    """The cell at a 0-based index; null beyond the row's end or for a null index."""
    idx = F.lit(index) if isinstance(index, int) else index
    return F.get(cells, idx)


def file_attributes(export_files: DataFrame) -> DataFrame:
    """One row per export file: mailbox, report clock (``as_of`` = ``exported_at``), cutoff and
    where its header carries the classification."""
    return export_files.select(
        "file_id",
        "mailbox",
        F.col("exported_at").alias("as_of"),
        next_cutoff(F.col("exported_at")).alias("cutoff"),
        header_index(F.col("header"), config.CLASSIFICATION_HEADER).alias("class_idx"),
    )


def project_by_position(rows: DataFrame) -> DataFrame:
    """The thirteen report columns by cell position, verbatim text (``deadline_text`` raw)."""
    return rows.select(
        "file_id",
        "row_no",
        *[cell(F.col("cells"), pos).alias(name) for name, pos, _ in config.POSITIONAL_COLUMNS],
    )


def typed_cells(cells: Column, class_idx: Column) -> list[Column]:
    """Typed report columns from a cells array: missing-value rule applied to every column,
    classification bound by header index, deadline parsed day-first."""
    out = []
    for name, pos, _ in config.POSITIONAL_COLUMNS:
        value = null_if_missing(cell(cells, pos))
        if name == "deadline_text":
            out.append(parse_dayfirst(value).alias("deadline"))
        else:
            out.append(value.alias(name))
    out.append(null_if_missing(cell(cells, class_idx)).alias("classification"))
    return out


def distinct_rows(export_rows: DataFrame) -> DataFrame:
    """Sheet rows once per (file_id, row_no): copies of a re-landed file are dropped; rows that
    repeat inside a sheet under another row number are kept."""
    return export_rows.dropDuplicates(["file_id", "row_no"])


def rows_once(export_rows: DataFrame) -> DataFrame:
    """Like :func:`distinct_rows`, for jobs that need the long texts too: of files landed once, only row
    numbers are shuffled, to tell that they were. The ids of the others are sent to all tasks."""
    copies = F.broadcast(export_rows.groupBy("file_id", "row_no").count().filter("count > 1").select("file_id").distinct())
    again = distinct_rows(export_rows.join(copies, "file_id", "left_semi"))
    return export_rows.join(copies, "file_id", "left_anti").unionByName(again)


def with_clock(tickets: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Set the report clock (default: the file's own ``as_of``), its cutoff, and the status."""
    if as_of is not None:
        tickets = tickets.withColumn("as_of", as_of).withColumn("cutoff", next_cutoff(F.col("as_of")))
    return tickets.withColumn(
        "status", deadline_status(F.col("deadline"), F.col("as_of"), F.col("cutoff"))
    )


def raw_rows(rows: DataFrame) -> DataFrame:
    """Cheap projection of sheet rows that carry their file's attributes (``file_id``,
    ``row_no``, ``cells``, ``class_idx``, ``mailbox``, ``as_of``, ``cutoff``): the report cells
    as raw text, the classification cell, and the row width."""
    return rows.select(
        "file_id",
        "row_no",
        "mailbox",
        "as_of",
        "cutoff",
        *[cell(F.col("cells"), pos).alias(f"_raw_{name}") for name, pos, _ in config.POSITIONAL_COLUMNS],
        cell(F.col("cells"), F.col("class_idx")).alias("_raw_classification"),
        F.size("cells").alias("width"),
    )


def typed_from_raw(raw: DataFrame) -> DataFrame:
    """Apply the missing-value rule and parse the deadline on :func:`raw_rows` output."""
    cols = []
    for name, _, _ in config.POSITIONAL_COLUMNS:
        value = null_if_missing(F.col(f"_raw_{name}"))
        cols.append(parse_dayfirst(value).alias("deadline") if name == "deadline_text" else value.alias(name))
    return raw.select(
        "file_id",
        "row_no",
        "mailbox",
        "as_of",
        "cutoff",
        *cols,
        null_if_missing(F.col("_raw_classification")).alias("classification"),
        null_if_missing(F.col("_raw_deadline_text")).alias("deadline_cell"),
        "width",
    )


def typed_rows(rows: DataFrame) -> DataFrame:
    """Type sheet rows that already carry their file's attributes; no de-duplication."""
    return typed_from_raw(raw_rows(rows))


def ticket_rows(export_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Typed tickets of every landed file, one per distinct (file_id, row_no), with the file's
    ``mailbox``, ``as_of`` and ``cutoff`` and the ``status`` label against that clock.

    Output columns: :data:`TICKET_COLUMNS` plus ``mailbox``, ``as_of``, ``cutoff``,
    ``deadline_cell`` (position 21 after the missing-value rule) and ``width`` (cell count).

    Only the cheap cell extraction runs before the de-duplicating shuffle; the text rules and
    date parsing run after it, spread over the shuffle partitions."""
    joined = export_rows.join(file_attributes(export_files), "file_id")
    unique = distinct_rows(raw_rows(joined))
    return with_clock(typed_from_raw(unique))


def landed_files(export_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """The landed files (those with sheet rows) with their attributes; one row per file."""
    present = export_rows.select("file_id").distinct()
    return file_attributes(export_files).join(present, "file_id")


def classified_tickets(export_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Every landed sheet row as a typed ticket labelled against its file's export time."""
    return ticket_rows(export_rows, export_files).select(*TICKET_COLUMNS)
