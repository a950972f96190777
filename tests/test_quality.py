"""Repeated sheet rows, on rows that the test builds."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from slaboard.plans.quality import quality_summary, repeated_rows
from slaboard.sources.exports import rows_once

CELLS = [["a", None], ["a", ""], ["a"], [None, "a"], ["a", None], ["ab"], ["a", "b"], ["a,b"], [], [None], [""], ["a", None], [], ["1:a"], ["a", "b"]]


def sheet(spark, copies: int = 1):
    rows = [(1, k, cells) for k, cells in enumerate(CELLS, 3)] * copies + [(2, 3, ["a", None])]
    return spark.createDataFrame(rows, "file_id long, row_no int, cells array<string>")


def test_rows_repeat_if_all_cells_are_equal(spark):
    expected = {(1, 7, 3), (1, 14, 3), (1, 15, 11), (1, 17, 9)}
    for copies in (1, 2):
        found = [tuple(row) for row in repeated_rows(sheet(spark, copies)).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_cells_are_not_shuffled(spark):
    plan = repeated_rows(sheet(spark))._jdf.queryExecution().executedPlan().toString()
    assert "cells#" not in plan[: plan.rindex("Exchange")]


def test_only_rows_of_relanded_files_are_shuffled_whole(spark):
    rows = sheet(spark).union(sheet(spark).where("file_id = 1 AND row_no < 6"))
    once = rows_once(rows)
    assert sorted(map(str, once.collect())) == sorted(map(str, sheet(spark).collect()))
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quality_summary_counts_repeats_without_shuffling_cells(spark):
    schema = "file_id long, mailbox string, exported_at timestamp_ntz, header array<string>"
    files = spark.createDataFrame([(k, "m", dt.datetime(2024, 1, 5, 7), None) for k in (1, 2)], schema)
    summary = quality_summary(spark, SimpleNamespace(export_rows=sheet(spark, 2), export_files=files))
    found = {row.file_id: (row.rows, row.copies, row.repeated_rows, row.short_rows) for row in summary.collect()}
    assert found == {1: (15, 2, 4, 15), 2: (1, 1, 0, 1)}
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "cells#" in line.split("]")[0]]
