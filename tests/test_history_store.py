"""The stored ticket history: merges in any order, repeated and stopped, against the batch result."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import AS_OF, cells, files_df, rows_df, write_tables
from slaboard.plans import history, history_store
from slaboard.session import run_dir
from slaboard.sources.exports import ticket_rows
from slaboard.sources.tables import Tables

FILES = 7


@pytest.fixture(scope="module")
def appear(spark):
    """Made-up tickets whose technicians come and go over seven exports, two of them at the same time."""
    dice = random.Random(3)
    files = files_df(spark, [(k, "desk", AS_OF + dt.timedelta(days=min(k, FILES - 1))) for k in range(1, FILES + 1)])
    rows = [(k, 3 + n, cells(ticket_id=f"t{n}", technician=dice.choice(["A", "A", "B", None]))) for k in range(1, FILES + 1) for n in range(12) if dice.random() < 0.8]
    found = history.appearances(ticket_rows(rows_df(spark, rows), files), history.VERSIONED)
    return spark.createDataFrame(found.collect(), found.schema)


def stored(spark, target, merges):
    rows = history_store.stored_versions(spark, target, merges).withColumn("is_current", F.col("valid_to").isNull())
    return sorted(map(tuple, rows.select("mailbox", "ticket_id", "valid_from", "valid_to", *history.VERSIONED, "is_current").collect()), key=repr)


@pytest.mark.parametrize("order", [[1, 2, 3, 4, 5, 6, 7], [5, 2, 7, 1, 6, 3, 4], [3, 3, 1, 2, 7, 6, 5, 4, 1]])
def test_any_order_ends_in_the_batch_history(spark, appear, order, monkeypatch):
    monkeypatch.setattr(history_store, "SNAPSHOT_EVERY", 3)
    target = run_dir(spark, "t")
    for merge, file_id in enumerate(order, 1):
        history_store.merge_appearances(spark, appear.where(F.col("file_id") == file_id), target, merge)
    want = sorted(map(tuple, history.history_versions(appear).collect()), key=repr)
    assert stored(spark, target, len(order)) == want
    changes = {r.merge: (r.added, r.removed, r.reclosed) for r in history_store.merge_changes(spark, target).collect()}
    assert sum(added - removed for added, removed, _ in changes.values()) == len(want)
    if order[0] == order[1]:
        assert changes[2] == (0, 0, 0)


def test_merges_leave_other_tickets_where_they_are(spark):
    log = spark.range(3000).selectExpr("'desk' AS mailbox", "CAST(id % 1000 AS string) AS ticket_id", "id")
    new = log.where("ticket_id IN ('7', '70', '700')")
    found = history_store.touched_versions(log, new).collect()
    assert {r.id for r in found} >= {7, 1007, 2007, 70, 1070, 2070, 700, 1700, 2700} and len(found) < 30


def test_late_files_correct_earlier_versions_and_restarts_go_on(spark):
    landed = lambda day: dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    files = files_df(spark, [(k, "desk", AS_OF + dt.timedelta(days=k)) for k in (1, 2, 3)])
    landing = F.create_map(*[F.lit(x) for k, day in ((1, 17), (3, 19), (2, 20)) for x in (k, landed(day))])
    files = files.withColumn("landed_at", landing[F.col("file_id").cast("int")])
    rows = rows_df(spark, [(1, 3, cells(ticket_id="t", technician="A")), (3, 3, cells(ticket_id="t", technician="A")), (2, 3, cells(ticket_id="t", technician="B"))])
    folder = write_tables(spark, run_dir(spark, "t"), files, rows)
    got = [tuple(r)[1:] for r in history_store.history_merge(spark, folder).orderBy("landed_date").collect()]
    assert got == [(dt.date(2024, 1, 17), 1, 1, 0, 0, 1), (dt.date(2024, 1, 19), 1, 0, 0, 0, 1), (dt.date(2024, 1, 20), 1, 2, 0, 1, 3)]

    # A job that stopped in its second merge leaves that unrecorded; the next run does it again.
    target, merge = run_dir(spark, "t"), history_store.merge_appearances

    def stop(spark, appear, target, number):
        merge(spark, appear, target, number)
        if number == 2:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history_store, "merge_appearances", stop)
        history_store.merge_exports(spark, Tables(spark, folder), target)
    for _ in range(2):
        history_store.merge_exports(spark, Tables(spark, folder), target)
    assert history_store.merged_batches(spark, target).count() == 3
    assert [row[4] for row in stored(spark, target, 3)] == ["A", "B", "A"]
