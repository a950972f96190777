"""Inputs and runs that go beyond the ordinary: very large mail, part files, stopped jobs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from slaboard.functions.text import to_int_or_zero
from slaboard.plans import history
from slaboard.session import run_dir
from slaboard.sources import mail
from slaboard.streaming import exports as export_streams


def test_page_with_a_very_large_attachment_keeps_all_messages(spark):
    # The mail and its attachment are made up for the test.
    messages = [{"id": "a", "attachments": [{"name": "x.xlsx", "contentBytes": "A" * 21_000_000}]}, {"id": "b"}]
    pages = spark.createDataFrame([(1, "m", json.dumps({"value": messages})), (2, "m", '{"value": [')], "page_id long, mailbox string, body string")
    assert sorted(r.message_id for r in mail.message_scan(pages).select("message_id").collect()) == ["a", "b"]
    assert [r[0] for r in pages.where(~mail.valid_page()).select("page_id").collect()] == [2]


def test_whole_numbers_are_read_exactly(spark):
    texts = ["9007199254740993", "9223372036854775807", "9223372036854775808", "-12.9", "1e3", "9.3e18", "x", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(to_int_or_zero(F.col("t"))).collect()]
    assert got == [9007199254740993, 9223372036854775807, 0, -12, 1000, 0, 0, 0]


def test_stream_reads_tables_of_part_files(spark, data_root):
    source, copy = f"{data_root}/sf0.001", run_dir(spark, "part-files")
    for name in ("export_rows", "export_files"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{copy}/{name}.parquet")
    want = export_streams.export_stream_ingest(spark, source)
    assert spark_rows(export_streams.export_stream_ingest(spark, copy)) == spark_rows(want)


def test_forecast_is_calibrated_on_later_exports(spark, sf001):
    """Mean score and share of real breaches agree in each band, over exports after mid-January."""
    tickets = history.tickets_of(spark, sf001)
    late = tickets.where("deadline < as_of AND queue = 'SSOD'").select("mailbox", "ticket_id", F.col("as_of").alias("next_as_of"), F.lit(1).alias("late")).distinct()
    files = tickets.select("file_id", "mailbox", "as_of").distinct().selectExpr("file_id", "mailbox", "as_of", "lead(as_of) OVER (PARTITION BY mailbox ORDER BY as_of, file_id) AS next_as_of")
    scored = history.breach_forecast(spark, sf001).join(files, ["mailbox", "file_id"]).where("next_as_of IS NOT NULL AND as_of > '2024-01-15'")
    bands = scored.join(late, ["mailbox", "ticket_id", "next_as_of"], "left").groupBy("band").agg(
        F.count("*").alias("n"), F.avg("breach_probability").alias("score"), F.avg(F.coalesce("late", F.lit(0))).alias("share")
    ).collect()
    assert bands and all(abs(r["score"] - r["share"]) < 0.12 for r in bands if r["n"] >= 200), bands

