"""Vector codes against a plain version of the same arithmetic, on vectors that the test builds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from slaboard.llm import vector_codes
from slaboard.session import run_dir


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> dict:
    kept = sorted((k, [math.floor(4096 * x) for x in vector], label) for k, vector, label in rows if vector and all(x is not None and math.isfinite(x) for x in vector))
    width = len(kept[0][1]) // parts
    cut = [[vector[p * width : (p + 1) * width] for _, vector, _ in kept] for p in range(parts)]
    books = [list(part[:entries]) for part in cut]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, entry, strict=True)), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for part, book in zip(cut, books, strict=True):
            members = defaultdict(list)
            for x in part:
                members[nearest(x, book)[1]].append(x)
            for k, xs in members.items():
                book[k] = [sum(column) // len(xs) for column in zip(*xs, strict=True)]
    found = [[nearest(part[k], book) for part, book in zip(cut, books, strict=True)] for k in range(len(kept))]
    labels = Counter()
    for (_, _, label), row in zip(kept, found, strict=True):
        labels[label] += sum(error for error, _ in row)
    return {k: ("".join(f"{entry:02x}" for _, entry in row), sum(error for error, _ in row), labels[label]) for (k, _, label), row in zip(kept, found, strict=True)}


@pytest.mark.parametrize("members", [vector_codes.MEMBERS, 50])  # one partition for each owner, and several
def test_codes_equal_plain_arithmetic(spark, monkeypatch, members):
    monkeypatch.setattr(vector_codes, "MEMBERS", members)
    random = np.random.default_rng(4)
    vectors = random.normal(size=(300, 12)).round(2)
    vectors[40:90] = vectors[3]  # many equal ones
    rows = [(k, vector.tolist(), k % 3 or None) for k, vector in enumerate(vectors)]
    rows += [(900, None, 1), (901, [math.nan] * 12, 1), (902, [None] * 12, 1), (903, [math.inf] * 12, 1), (904, [], 1)]
    table = spark.createDataFrame([(*row, "x", 0) for row in rows], "vec_id long, embedding array<double>, label int, part string, n int")
    got = vector_codes.compress(table, run_dir(spark, "t"), parts=4, entries=8, rounds=4).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == plain_codes(rows, 4, 8, 4)
    assert len({r.codebooks_sha256 for r in got}) == 1


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    few = vector_codes.compress(spark.createDataFrame([(5, [0.5] * 6, None), (7, [-0.5] * 6, 1), (8, [1.0], 1)], schema), run_dir(spark, "t"))
    assert sorted((r.vec_id, r.code, r.error) for r in few.collect()) == [(5, "00" * 8, 0), (7, "01" * 6 + "0000", 0)]
    assert vector_codes.compress(spark.createDataFrame([], schema), run_dir(spark, "t")).isEmpty()
