"""Dashboards of a small desk, worked out by hand. All tickets are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import AS_OF, cells, files_df, rows_df, write_tables
from slaboard.plans import dashboards
from slaboard.session import run_dir
from slaboard.streaming import exports as export_streams

DAY = dt.timedelta(days=1)
# Three exports: 15 January, 16 January, and 1 March after a month without any.
TIMES = {1: AS_OF, 2: AS_OF + DAY, 3: dt.datetime(2024, 3, 1, 9)}


def ticket(name, technician="T1", deadline="20.01.2024 10:00", region="North", line="L1", reported="10.01.2024 08:00", **more):
    return cells(ticket_id=name, queue="SSOD", technician=technician, deadline=deadline, region=region, line=line, reported=reported, **more)


ROWS = [
    (1, 3, ticket("a")), (1, 4, ticket("b", "T2", "14.01.2024 10:00", reported="10.01.2024 08:00")),
    (1, 5, ticket("c", "T1", "16.01.2024 10:00", reported="unreadable")), (1, 6, ticket("d", region="South", line="L2", reported="12.01.2024 08:00")),
    (2, 3, ticket("c", "T1", "16.01.2024 16:00", reported="unreadable")), (2, 4, ticket("e", "T1", line="L2", reported="12.01.2024 20:30")),
    (3, 3, ticket("a")), (3, 4, ticket("e", "T3", line="L2")),
]


@pytest.fixture(scope="module")
def desk(spark):
    return write_tables(spark, run_dir(spark, "t"), files_df(spark, [(k, "desk", time) for k, time in TIMES.items()]), rows_df(spark, ROWS))


def test_heatmap_is_a_full_grid(spark, desk):
    got = {(r.region, r.file_id): (r.backlog, r.breached, r.breached_share) for r in dashboards.region_backlog_heatmap(spark, desk).collect()}
    assert got == {
        ("North", 1): (3, 1, 1 / 3), ("North", 2): (2, 0, 0.0), ("North", 3): (2, 2, 1.0),
        ("South", 1): (1, 0, 0.0), ("South", 2): (0, 0, None), ("South", 3): (0, 0, None),
    }


def test_load_is_compared_with_the_region(spark, desk):
    got = {(r.file_id, r.region, r.technician): (r.tickets, r.region_mean, r.overloaded) for r in dashboards.technician_load_balance(spark, desk).collect()}
    assert got[1, "North", "T1"] == (2, 1.5, True) and got[1, "North", "T2"] == (1, 1.5, False)
    assert got[1, "South", "T1"] == (1, 1.0, False) and len(got) == 6


def test_gaps_do_not_end_an_unchanged_run(spark, desk):
    got = {r.ticket_id: (r.unchanged_since, r.exports, r.days) for r in dashboards.stalled_tickets(spark, desk).collect()}
    assert got == {"a": (TIMES[1], 2, 46.0), "e": (TIMES[3], 1, 0.0)}


def test_shortest_gap_between_reports_of_a_line(spark, desk):
    got = {r.line_id: tuple(r)[2:] for r in dashboards.repeat_fault_lines(spark, desk).collect()}
    same = dt.datetime(2024, 1, 10, 8)
    assert got == {"L1": (3, same, same, 0.0), "L2": (2, dt.datetime(2024, 1, 12, 8), dt.datetime(2024, 1, 12, 20, 30), 12.5)}


def test_months_balance_and_empty_ones_are_there(spark, desk):
    rows = dashboards.monthly_deadline_report(spark, desk).orderBy("region", "month").collect()
    got = [(r.region, r.month.month, r.opening, r.entered, r.gone, r.closing, r.met, r.missed, r.unknown, r.met_share) for r in rows]
    assert got == [
        # b was late when last seen; c's deadline fell between the second export and the third.
        ("North", 1, 0, 4, 1, 3, 0, 1, 0, 0.0), ("North", 2, 3, 0, 0, 3, 0, 0, 0, None), ("North", 3, 3, 0, 1, 2, 0, 0, 1, None),
        ("South", 1, 0, 1, 1, 0, 1, 0, 0, 1.0), ("South", 2, 0, 0, 0, 0, 0, 0, 0, None), ("South", 3, 0, 0, 0, 0, 0, 0, 0, None),
    ]


def test_alerts_are_raised_once_across_restarts(spark):
    base = run_dir(spark, "t")
    files = files_df(spark, [(1, "desk", AS_OF), (2, "desk", AS_OF + dt.timedelta(hours=1))])

    def land(name: str, rows: list) -> None:
        rows_df(spark, rows).coalesce(1).write.parquet(f"{base}/rows/{name}")
        export_streams.start_alerts(spark, f"{base}/rows", "*.parquet", files, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()

    due, other = "16.01.2024 10:00", "16.01.2024 12:00"
    land("first", [(1, 3, ticket("a", deadline=due)), (1, 4, ticket("a", deadline=due)), (1, 5, ticket("late", deadline="15.01.2024 08:00")), (1, 6, ticket(None, deadline=due))])
    land("second", [(1, 3, ticket("a", deadline=due)), (2, 3, ticket("a", deadline=due)), (2, 4, ticket("b", "T2", due)), (2, 5, ticket("a", deadline=other))])
    got = sorted((r.ticket_id, r.technician, r.deadline.hour) for r in spark.read.parquet(f"{base}/alerts").collect())
    assert got == [("a", "T1", 10), ("a", "T1", 12), ("b", "T2", 10)]
