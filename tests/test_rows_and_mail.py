"""Runs of labels, columns by name, and attachments, on small tables made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json

from builders import AS_OF, HEADER, cells, files_df, rows_df, write_tables
from slaboard import config
from slaboard.operators.ordering import blank_repeats, run_spans
from slaboard.plans import rows
from slaboard.session import run_dir


def test_runs_of_equal_labels(spark):
    labels = ["N", "N", None, None, "S", "N"]
    report = spark.createDataFrame([(1, n, label) for n, label in enumerate(labels)] + [(2, 0, "N")], "file_id long, pos int, region string")
    spans = {tuple(r) for r in run_spans(report, "region", "pos", ["file_id"]).select("file_id", "region", "first_pos", "last_pos", "length").collect()}
    assert spans == {(1, "N", 0, 1, 2), (1, None, 2, 3, 2)}
    shown = blank_repeats(report, "region", "pos", ["file_id"], "shown").orderBy("file_id", "pos").collect()
    assert [r.shown for r in shown] == ["N", None, None, None, "S", "N", "N"]


def test_columns_are_found_by_name_where_they_moved(spark):
    row = cells(region="North", technician="T", queue="SSOD", classification="line")
    files = files_df(spark, [(1, "desk", AS_OF), (2, "desk", AS_OF, HEADER[::-1]), (3, "desk", AS_OF, HEADER[:16])])
    folder = write_tables(spark, run_dir(spark, "t"), files, rows_df(spark, [(1, 3, row), (1, 3, row), (2, 3, row[::-1]), (3, 3, row)]))
    got = {r.file_id: (r.classification, r.region, r.technician, r.queue) for r in rows.project_by_name(spark, folder).collect()}
    assert got == {1: ("line", "North", "T", "SSOD"), 2: ("line", "North", "T", "SSOD"), 3: ("line", None, None, None)}
