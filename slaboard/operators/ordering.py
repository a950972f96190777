"""Order-dependent operators: runs of equal labels (what a display merges into one cell), the
label shown only on a run's first row, and per-group top-k.

Windows here are partitioned by the report group (an export) and run over already aggregated
report rows, so a window partition is bounded by the size of one report, not by ticket rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed(col: str, order: str, by: Sequence[str]) -> Column:
    w = Window.partitionBy(*by).orderBy(order)
    prev = F.lag(col).over(w)
    first = F.row_number().over(w) == 1
    return first | ~F.col(col).eqNullSafe(prev)


def run_spans(df: DataFrame, col: str, order: str, by: Sequence[str], min_length: int = 2) -> DataFrame:
    """Maximal runs of consecutive rows (by ``order``) with equal ``col`` (null equals null):
    ``first_pos``, ``last_pos``, ``length`` and the shared value; runs shorter than
    ``min_length`` are dropped. Gaps and islands: a change flag and its running sum."""
    flagged = df.withColumn("_new", _changed(col, order, by).cast("int"))
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("_run", F.sum("_new").over(w))
    spans = flagged.groupBy(*by, "_run").agg(
        F.min(order).cast("int").alias("first_pos"),
        F.max(order).cast("int").alias("last_pos"),
        F.count(F.lit(1)).cast("int").alias("length"),
        F.first(col).alias(col),
    )
    return spans.filter(F.col("length") >= min_length).drop("_run")


def blank_repeats(df: DataFrame, col: str, order: str, by: Sequence[str], out: str) -> DataFrame:
    """``out`` holds ``col`` on the first row of each run of equal values and null on the rest,
    which is what merged cells read back as."""
    return df.withColumn(out, F.when(_changed(col, order, by), F.col(col)))


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given total order, numbered from 1. Spark plans
    the ``row_number() <= k`` filter as a group limit applied before the shuffle too."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)
