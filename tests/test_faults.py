"""Likely outages and how long faults stay open, worked out by hand. All tickets are made up for the tests."""

from __future__ import annotations

import datetime as dt

from builders import cells, files_df, rows_df, write_tables
from slaboard.plans import dashboards
from slaboard.session import run_dir

TIMES = {day: dt.datetime(2024, 1, day, 9) for day in (1, 2, 3, 4)}  # one export a day


def desk(spark, rows: list) -> str:
    return write_tables(spark, run_dir(spark, "t"), files_df(spark, [(day, "desk", time) for day, time in TIMES.items()]), rows_df(spark, rows))


def test_faults_reported_within_an_hour_of_each_other_form_a_group(spark):
    def fault(name, reported, place="A", outage=None):
        row = cells(ticket_id=name, reported=f"31.12.2023 {reported}", outage_id=outage)
        row[7] = place
        return row

    faults = [
        fault("c", "12:00"), fault("b", "11:00", outage="o"), fault("a", "10:00"), fault("later", "13:00:01"), fault("moved", "11:30"),
        *[fault(f"x{n}", "10:00", "B", "p") for n in range(3)],  # all of a marked outage
        fault(None, "10:10"), fault("nowhere", "10:10", None), fault("never", "unreadable"),
    ]
    rows = [(1, n, row) for n, row in enumerate(faults, 3)]
    rows += [rows[0], (2, 3, fault("moved", "11:30", "C")), (2, 4, fault("moved", "11:30", "A"))]  # a copy; a correction, then its repeat
    got = [tuple(r) for r in dashboards.outage_suspects(spark, desk(spark, rows)).collect()]
    assert got == [("desk", "A", dt.datetime(2023, 12, 31, 10), dt.datetime(2023, 12, 31, 12), 3, ["a", "c"], ["o"])]


def test_tickets_count_for_the_days_on_which_they_were_watched(spark):
    fault = lambda name, reported, category="line": cells(ticket_id=name, reported=reported, category=category)
    old, staying, short = fault("old", "31.12.2023 20:00"), fault("staying", "01.01.2024 08:00"), fault("short", "02.01.2024 08:00")
    left_out = [fault("unreadable", "?"), fault("no category", "01.01.2024 08:00", None), fault("future", "02.01.2024 08:00")]
    sheets = {1: [old, staying, *left_out], 2: [old, staying, short], 3: [staying], 4: [staying]}
    rows = [(day, n, row) for day, sheet in sheets.items() for n, row in enumerate(sheet, 3)]
    got = [tuple(r) for r in dashboards.open_time_curve(spark, desk(spark, rows)).orderBy("age_days").collect()]
    # "old" was one day old when first seen, so it says nothing about the first day.
    assert got == [("desk", "line", 1, 2, 1, 0.5), ("desk", "line", 3, 2, 1, 0.25)]
