"""Small input tables built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slaboard import config

HEADER = [
    "Пречка", "LineID", "Статус", "Приоритет", "Дата на пријава", "Канал", "Корисник", "Општина", "Услуга",
    "Категорија", "Подкатегорија", "SLA (ч)", "Групна", "Групна Kласификација", "Групна опис",
    config.CLASSIFICATION_HEADER, "Име на регион", "Last remark WFM", "Техничар", "Статус налог",
    "Доделена група", "Посакуван крај",
]

ROWS_SCHEMA = "file_id bigint, row_no int, cells array<string>"
FILES_SCHEMA = (
    "file_id bigint, mailbox string, message_id string, attachment_id string, file_name string, "
    "sheet_name string, source string, exported_at timestamp_ntz, landed_at timestamp, banner string, "
    "header array<string>"
)


def cells(ticket_id=None, queue=None, order_status=None, region=None, technician=None, outage_id=None,
          outage_class=None, classification=None, deadline=None, category=None, reported=None, line=None) -> list:
    row = [None] * 22
    row[1] = line
    row[0], row[4], row[9] = ticket_id, reported, category
    row[12], row[13], row[15] = outage_id, outage_class, classification
    row[16], row[18], row[19], row[20], row[21] = region, technician, order_status, queue, deadline
    return row


def files_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (file_id, mailbox, exported_at[, header])."""
    full = []
    for r in rows:
        header = r[3] if len(r) > 3 else HEADER
        full.append((r[0], r[1], None, None, "export.xlsx", "Sheet1", "share", r[2], None, "banner", header))
    return spark.createDataFrame(full, FILES_SCHEMA)


def rows_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ROWS_SCHEMA)


AS_OF = dt.datetime(2024, 1, 15, 9, 0, 0)


def write_tables(spark: SparkSession, folder: str, files: DataFrame, rows: DataFrame) -> str:
    """Store both tables where jobs look for them under ``folder``."""
    files.write.parquet(f"{folder}/export_files.parquet")
    rows.write.parquet(f"{folder}/export_rows.parquet")
    return folder
