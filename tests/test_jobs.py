"""Stateful jobs: report store reruns, streaming restarts, the current-state upsert and the
mailbox selection rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from builders import AS_OF, cells, files_df, rows_df
from slaboard.plans import history, mailbox
from slaboard.sinks import report_store
from slaboard.sources.exports import ticket_rows
from slaboard.streaming import exports as export_streams

D1, D2 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)


def test_report_store_rerun_replaces_and_clears(spark):
    path = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    schema = "mailbox string, report_date date, run_id long, pos int, total long"
    parts = "mailbox string, report_date date, run_id long"
    first = spark.createDataFrame([("a", D1, 1, 1, 5), ("a", D1, 1, 2, 6), ("a", D2, 2, 1, 7)], schema)
    report_store.write_partitions(first, spark.createDataFrame([("a", D1, 1), ("a", D2, 2)], parts), path)
    # A rerun of D1 with other rows replaces D1 only.
    rerun = spark.createDataFrame([("a", D1, 3, 1, 9)], schema)
    report_store.write_partitions(rerun, spark.createDataFrame([("a", D1, 3)], parts), path)
    got = sorted(tuple(r) for r in report_store.read_partitions(spark, path).select("report_date", "run_id", "total").collect())
    assert got == [(D1, 3, 9), (D2, 2, 7)]
    # An empty rerun of D2 clears D2 and leaves D1.
    report_store.write_partitions(spark.createDataFrame([], schema), spark.createDataFrame([("a", D2, 4)], parts), path)
    got = sorted(tuple(r) for r in report_store.read_partitions(spark, path).select("report_date", "run_id", "total").collect())
    assert got == [(D1, 3, 9)]


def test_small_partitions_are_written_by_many_tasks_but_in_one_file_each(spark):
    path = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    days = spark.range(40).select(F.lit("a").alias("mailbox"), F.date_add(F.lit(D1), F.col("id").cast("int")).alias("report_date"), "id")
    report_store.write_partitions(days.withColumnRenamed("id", "total"), days.select("mailbox", "report_date"), path, small=True)
    files = [os.path.basename(f) for f in spark.read.parquet(path).inputFiles()]
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 1
    assert report_store.read_partitions(spark, path).count() == 40


def _write_rows(spark, folder, name, rows):
    rows_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_stream_ingest_restart_has_no_duplicates_or_gaps(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    src = f"{base}/src"
    files = files_df(spark, [(1, "desk@example.test", AS_OF), (2, "desk@example.test", AS_OF)])
    a = [(1, i, cells(ticket_id=str(i), queue="SSOD", region="R", technician="T", deadline="16.01.2024 10:00")) for i in range(3, 8)]
    b = [(2, i, cells(ticket_id=str(i), queue="CSOD")) for i in range(3, 5)]
    _write_rows(spark, src, "part-a", a)
    q = export_streams.start_ingest(spark, src, "*.parquet", files, f"{base}/out", f"{base}/cp")
    q.awaitTermination()
    # Later landings: file 1 again (a re-landed copy) and file 2; the job restarts from its checkpoint.
    _write_rows(spark, src, "part-b", a + b)
    q = export_streams.start_ingest(spark, src, "*.parquet", files, f"{base}/out", f"{base}/cp")
    q.awaitTermination()
    out = spark.read.parquet(f"{base}/out")
    keys = sorted((r.file_id, r.row_no) for r in out.collect())
    assert keys == sorted([(1, i) for i in range(3, 8)] + [(2, 3), (2, 4)])
    batch = ticket_rows(rows_df(spark, a + b + a), files).select(*out.columns)
    assert sorted(map(tuple, batch.collect()), key=repr) == sorted(map(tuple, out.collect()), key=repr)


def test_streaming_backlog_equals_batch(spark):
    from slaboard.plans.reports import build_technician_backlog

    base = tempfile.mkdtemp(prefix="backlog-", dir=spark.conf.get("spark.checkpoint.dir"))
    src = f"{base}/src"
    files = files_df(spark, [(1, "desk@example.test", AS_OF)])
    rows = [(1, i, cells(ticket_id=str(i), queue="SSOD", region=f"R{i % 2}", technician=f"T{i % 3}",
                         deadline=f"{10 + i % 8:02d}.01.2024 10:00")) for i in range(3, 30)]
    _write_rows(spark, src, "part-a", rows[:10])
    _write_rows(spark, src, "part-b", rows[10:] + rows[:5])
    q = export_streams.start_backlog(spark, src, "*.parquet", files, f"{base}/state", f"{base}/cp", files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(f"{base}/state/backlog").select(*export_streams.BACKLOG_COLUMNS)
    want = build_technician_backlog(ticket_rows(rows_df(spark, rows), files))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_upsert_in_parts_equals_batch_and_is_idempotent(spark):
    files = files_df(spark, [(1, "d", AS_OF), (2, "d", AS_OF + dt.timedelta(days=1)), (3, "d", AS_OF + dt.timedelta(days=2))])
    rows = rows_df(spark, [
        (1, 3, cells(ticket_id="a", technician="T1")), (1, 4, cells(ticket_id="b", technician="T2")),
        (2, 3, cells(ticket_id="a", technician="T3")), (2, 4, cells(ticket_id="a", technician="T9")),
        (3, 3, cells(ticket_id="b", technician="T4")),
    ])
    appear = history.appearances(ticket_rows(rows, files), history.CURRENT)
    batch = history.current_state(appear)
    first = history.current_state(appear.filter(F.col("file_id") == 1))
    merged = history.merge_current(history.merge_current(first, appear.filter(F.col("file_id") >= 2)), appear)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, batch.collect()))
    state = {r.ticket_id: r for r in batch.collect()}
    assert state["a"].technician == "T3" and state["a"].last_file_id == 2
    assert state["b"].first_seen == AS_OF and state["b"].last_seen == AS_OF + dt.timedelta(days=2)


def test_select_exports_limit_comes_before_match(spark):
    now = dt.datetime(2024, 2, 15, 6, 30, tzinfo=dt.timezone.utc)
    sheet = [{"kind": "#microsoft.graph.fileAttachment", "id": "x", "name": "OtvoreniPrecki.XLSX",
              "content_type": None, "size": 1, "body": "", "url": "u"}]
    pdf = [{"kind": "#microsoft.graph.fileAttachment", "id": "p", "name": "a.pdf",
            "content_type": None, "size": 1, "body": "", "url": "u"}]
    schema = ("mailbox string, message_id string, received_at timestamp, has_attachments boolean, subject string, "
              "sender string, attachments array<struct<kind:string,id:string,name:string,content_type:string,"
              "size:bigint,body:string,url:string>>")
    # Made-up mail for the test. Mailbox m1: the only export mail is the 11th newest.
    m1 = [("m1", f"n{i}", now - dt.timedelta(minutes=i + 1), True, "other", "x@y", pdf) for i in range(10)]
    m1.append(("m1", "old", now - dt.timedelta(hours=5), True, "OtvoreniPrecki", "TT-EXPORT@svc.ops-mail.example", sheet))
    # Mailbox m2: the newest export mail has only a PDF, an older one a sheet -> no row.
    m2 = [("m2", "new", now - dt.timedelta(hours=1), True, "otvoreniprecki", "tt-export@svc.ops-mail.example", pdf),
          ("m2", "older", now - dt.timedelta(hours=2), True, "otvoreniprecki", "tt-export@svc.ops-mail.example", sheet)]
    # Mailbox m3: received exactly one day before the run is in; a second earlier is out.
    m3 = [("m3", "edge", now - dt.timedelta(days=1), True, "otvoreniprecki", "tt-export@svc.ops-mail.example", sheet),
          ("m3", "early", now - dt.timedelta(days=1, seconds=1), True, "otvoreniprecki", "tt-export@svc.ops-mail.example", sheet)]
    msgs = spark.createDataFrame(m1 + m2 + m3, schema)
    runs = spark.createDataFrame([(1, "m1", now), (2, "m2", now), (3, "m3", now)], "run_id long, mailbox string, started_utc timestamp")
    files = files_df(spark, [(9, "m3", AS_OF)])
    got = {r.run_id: r.message_id for r in mailbox.select_exports(runs, msgs, files).collect()}
    assert got == {3: "edge"}


def test_odd_tables_run_end_to_end(spark, odd):
    from slaboard.plans import reports

    assert os.path.exists(f"{odd}/export_rows.parquet")
    assert reports.technician_backlog(spark, odd).filter("level = 2").count() == reports.kpi_summary(spark, odd).count()
