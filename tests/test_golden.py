"""Twenty hand-worked tickets covering the report's edge cases: null status, null keys, a
deadline exactly at the report time and at the cutoff, later today, an invalid date,
cancelled work orders and outage-linked tickets in other queues."""

from __future__ import annotations

import pytest

from builders import AS_OF, cells, files_df, rows_df
from slaboard.plans import reports
from slaboard.sources.exports import ticket_rows

C = "ОТКАЖАН"
# Made-up tickets for the test: (id, queue, order status, region, technician, outage id,
# outage class, classification, deadline text, expected status).
GOLDEN = [
    ("1", "SSOD", "OPEN", "Bitola", "T1", None, None, None, "14.01.2024 12:00:00", "overdue"),
    ("2", "SSOD", "OPEN", "Bitola", "T1", None, None, None, "15.01.2024 09:00:00", "overdue"),
    ("3", "SSOD", "OPEN", "Bitola", "T2", None, None, None, "15.01.2024 18:00:00", "not overdue"),
    ("4", "SSOD", None, "Bitola", "T2", None, None, None, "16.01.2024 16:00:00", "will be overdue tomorrow at 4"),
    ("5", "SSOD", "OPEN", "Bitola", "T2", None, None, None, "16.01.2024 16:00:01", "not overdue"),
    ("6", "SSOD", "OPEN", "Skopje", "T3", None, None, None, "02.01.2024 08:00:00", "overdue"),
    ("7", "SSOD", "OPEN", "Skopje", None, None, None, None, "16.01.2024 10:00:00", "will be overdue tomorrow at 4"),
    ("8", "SSOD", "OPEN", None, "T3", None, None, None, "14.01.2024 08:00:00", "overdue"),
    ("9", "SSOD", "OPEN", "Skopje", "T3", None, None, None, "31.02.2024 10:00:00", "unknown"),
    ("10", "SSOD", C, "Skopje", "T3", None, None, None, "14.01.2024 08:00:00", "overdue"),
    ("11", "SSOD", "OPEN", "Skopje", "T3", "G1", "CABLE", None, "15.01.2024 07:00:00", "overdue"),
    ("12", "OTHER", C, "Skopje", "T4", "G1", "CABLE", None, "16.01.2024 12:00:00", "will be overdue tomorrow at 4"),
    ("13", "CSOD", "OPEN", "Bitola", "T5", "G2", "POWER", "GPON", "16.01.2024 08:00:00", "will be overdue tomorrow at 4"),
    ("14", "SSOD", "OPEN", "Bitola", "T1", "G2", "POWER", None, "18.01.2024 08:00:00", "not overdue"),
    ("15", "SSOD", "OPEN", "Bitola", "T1", "G3", None, None, "16.01.2024 08:00:00", "will be overdue tomorrow at 4"),
    ("16", "CSOD", "OPEN", "Skopje", "T5", None, None, "GPON", None, "unknown"),
    ("17", "CSOD", None, "Skopje", "T5", None, None, "GPON", "20.01.2024 08:00:00", "not overdue"),
    ("18", "CSOD", "OPEN", "Bitola", "T5", None, None, "ADSL", "14.01.2024 08:00:00", "overdue"),
    ("19", "CSOD", "OPEN", "Bitola", "T5", None, None, None, "14.01.2024 08:00:00", "overdue"),
    ("20", "CSOD", C, "Bitola", "T5", None, None, "ADSL", "14.01.2024 08:00:00", "overdue"),
]


@pytest.fixture(scope="module")
def tickets(spark):
    rows = []
    for i, (tid, q, st, reg, tech, oid, ocl, cls, dl, _) in enumerate(GOLDEN):
        c = cells(ticket_id=tid, queue=q, order_status=st, region=reg, technician=tech, outage_id=oid,
                  outage_class=ocl, classification=cls, deadline=dl)
        rows.append((1, i + 3, c))
    # The same sheet landed twice: copies must not count.
    rows = rows + rows
    return ticket_rows(rows_df(spark, rows), files_df(spark, [(1, "desk@example.test", AS_OF)])).cache()


def table(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("pos").collect()]


def test_status_labels(tickets):
    got = {r.ticket_id: r.status for r in tickets.collect()}
    assert got == {g[0]: g[9] for g in GOLDEN}


def test_active_tickets(tickets):
    ids = sorted(int(r.ticket_id) for r in reports.build_active_tickets(tickets).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 14, 15]


def test_technician_backlog(tickets):
    got = table(reports.build_technician_backlog(tickets),
                ["level", "region", "technician", "breached", "due_by_cutoff", "on_track", "total"])
    assert got == [
        (0, "Bitola", "T2", 0, 2, 1, 3),
        (0, "Bitola", "T1", 1, 0, 0, 1),
        (1, "Bitola - Вкупно", "", 1, 2, 1, 4),
        (0, "Skopje", "T3", 1, 0, 0, 1),
        (1, "Skopje - Вкупно", "", 1, 0, 0, 1),
        (2, "ВКУПНО", "", 2, 2, 1, 5),
    ]


def test_due_today(tickets):
    got = table(reports.build_due_today(tickets), ["region", "technician", "total"])
    assert got == [
        ("Bitola", "T1", 2), ("Bitola", "T2", 1), ("Bitola - Вкупно", "", 3),
        ("Skopje", "T3", 2), ("Skopje - Вкупно", "", 2), ("ВКУПНО", "", 5),
    ]


def test_outage_backlog(tickets):
    got = table(reports.build_outage_backlog(tickets), ["region", "outage_class", "total"])
    assert got == [
        ("Bitola", "POWER", 1), ("Bitola - Вкупно", "", 1),
        ("Skopje", "CABLE", 2), ("Skopje - Вкупно", "", 2), ("ВКУПНО", "", 3),
    ]


def test_classification_counts(tickets):
    got = table(reports.build_classification_counts(tickets), ["classification", "total"])
    assert got == [("GPON", 2), ("ADSL", 1), ("ВКУПНО", 3)]


def test_kpi_summary_and_headlines(tickets):
    k = reports.build_kpi_summary(tickets).collect()[0]
    assert (k.open_total, k.due_today, k.individual_due, k.outage_due) == (12, 6, 2, 3)
    assert k.individual_share == 40.0 and k.share_text == "40.0%"
    h = reports.build_headline_counts(tickets).collect()[0]
    assert (h.title, h.open_total, h.outage_due, h.csod_total) == ("Lista na precki - TT 15-01-2024", 12, 3, 3)


def test_empty_export_still_gets_grand_total(spark):
    # An export whose only ticket is in another queue: every report keeps its zero total.
    rows = rows_df(spark, [(2, 3, cells(ticket_id="x", queue="OTHER"))])
    t = ticket_rows(rows, files_df(spark, [(2, "desk@example.test", AS_OF)]))
    backlog = reports.build_technician_backlog(t).collect()
    assert [(r.level, r.region, r.total) for r in backlog] == [(2, "ВКУПНО", 0)]
    assert [(r.classification, r.total) for r in reports.build_classification_counts(t).collect()] == [("ВКУПНО", 0)]
