"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_PART = 2  # of four parts, by a checksum of the document id


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT_PART


def balanced_sample(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows, evenly from the values of ``label`` and chosen by a hash of ``key``.
    Labels with fewer rows than their share come whole. Only counts for each label are gathered."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = size / len(counts)
    parts = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(1.0, share / n))])
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < parts[F.col(label)] * 1_000_000)
