"""Aggregation operators of the report.

Every operator takes leading ``by`` keys (``["file_id"]`` for one report per export), so a whole
history of exports is reported in one job. Counting is a single hash aggregate with map-side
partial aggregation; subtotals and ordering run on the already aggregated (small) counts, never
on ticket rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaboard import config



def long_zero() -> Column:
    return F.lit(0).cast("long")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n", drop_null_keys: bool = True) -> DataFrame:
    """Row count per key; rows with a null in any key are dropped unless told otherwise."""
    if drop_null_keys:
        df = df.dropna(subset=list(keys))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def bucket_counts() -> list[Column]:
    """The three deadline buckets as ``count_if`` aggregates: breached (deadline < as_of),
    due_by_cutoff (as_of < deadline <= cutoff), on_track (deadline > cutoff). A deadline equal to
    ``as_of`` or null is in none."""
    d, a, c = F.col("deadline"), F.col("as_of"), F.col("cutoff")
    return [
        F.count_if(F.coalesce(d < a, F.lit(False))).alias("breached"),
        F.count_if(F.coalesce((d > a) & (d <= c), F.lit(False))).alias("due_by_cutoff"),
        F.count_if(F.coalesce(d > c, F.lit(False))).alias("on_track"),
    ]


def deadline_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, breached / due_by_cutoff / on_track and their total; keys whose total is 0 have
    no row. One aggregate pass (no join of three separate counts)."""
    out = df.groupBy(*keys).agg(*bucket_counts())
    out = out.withColumn("total", F.col("breached") + F.col("due_by_cutoff") + F.col("on_track"))
    return out.filter(F.col("total") > 0)


def ranked(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Number rows from 1 within each ``by`` group in the given total order."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def value_counts(df: DataFrame, by: Sequence[str], col: str, name: str = "n", rank: str = "rank") -> DataFrame:
    """Frequency of each non-null value per group, ranked most frequent first (ties by value)."""
    counts = count_by(df, [*by, col], name)
    return ranked(counts, by, [F.desc(name), F.asc(col)], rank)


def _seed(groups: DataFrame, by: Sequence[str], keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    # One zero row per group, with null keys, so every group gets its grand total.
    return groups.select(
        *by,
        *[F.lit(None).cast("string").alias(k) for k in keys],
        *[long_zero().alias(m) for m in measures],
    )


def with_subtotals(
    detail: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    outer: str,
    inner: str,
    measures: Sequence[str],
    order_measure: str,
    subtotal_suffix: str = config.SUBTOTAL_SUFFIX,
    total_label: str = config.GRAND_TOTAL,
) -> DataFrame:
    """Detail rows (level 0), a subtotal after each ``outer`` value (level 1, labelled
    ``'<outer> - Вкупно'``, inner ``''``) and one grand total per group (level 2, labelled
    ``'ВКУПНО'``, inner ``''``) that exists even when the group has no detail.

    ``detail`` has one row per (by, outer, inner) with non-null keys. ``groups`` lists every
    ``by`` group that gets a grand total. ``pos`` numbers each group's rows: outer ascending by
    code point; inside it details by ``order_measure`` descending then inner ascending, then the
    subtotal; the grand total last. Sorting uses the raw outer value; labels come afterwards.

    Plan: one ``Expand`` (grouping sets) over the small detail table plus a zero seed per group,
    then a window per group over the aggregated rows."""
    by = list(by)
    base = detail.select(*by, outer, inner, *measures).unionByName(_seed(groups, by, [outer, inner], measures))
    rolled = base.groupingSets(
        [[*by, outer, inner], [*by, outer], by], *by, outer, inner
    ).agg(*[F.sum(m).cast("long").alias(m) for m in measures], F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    rolled = rolled.withColumn("level", level)
    # Seed rows only reach the grand total.
    rolled = rolled.filter((F.col("level") == 2) | F.col(outer).isNotNull())
    out = ranked(
        rolled,
        by,
        [
            F.asc((F.col("level") == 2).cast("int")),
            F.asc(outer),
            F.asc("level"),
            F.desc(order_measure),
            F.asc(inner),
        ],
    )
    return out.select(
        *by,
        "pos",
        "level",
        F.when(F.col("level") == 0, F.col(outer))
        .when(F.col("level") == 1, F.concat(F.col(outer), F.lit(subtotal_suffix)))
        .otherwise(F.lit(total_label))
        .alias(outer),
        F.when(F.col("level") == 0, F.col(inner)).otherwise(F.lit("")).alias(inner),
        *measures,
    )


def with_grand_total(
    detail: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    key: str,
    measure: str,
    total_label: str = config.GRAND_TOTAL,
) -> DataFrame:
    """Detail rows ordered by ``measure`` descending then ``key`` ascending, followed by one
    ``'ВКУПНО'`` row holding the sum; the total exists (as 0) for every group in ``groups``."""
    by = list(by)
    base = detail.select(*by, key, measure).unionByName(_seed(groups, by, [key], [measure]))
    rolled = base.groupingSets([[*by, key], by], *by, key).agg(
        F.sum(measure).cast("long").alias(measure), F.grouping_id().alias("_gid")
    )
    rolled = rolled.withColumn("level", F.when(F.col("_gid") == 0, 0).otherwise(1))
    rolled = rolled.filter((F.col("level") == 1) | F.col(key).isNotNull())
    out = ranked(rolled, by, [F.asc("level"), F.desc(measure), F.asc(key)])
    return out.select(
        *by,
        "pos",
        F.when(F.col("level") == 0, F.col(key)).otherwise(F.lit(total_label)).alias(key),
        measure,
    )


def merge_counts(frames: Sequence[DataFrame], keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Full outer equi-join of count tables on ``keys``; a count a key lacks becomes 0.

    Kept for callers that already hold separate count tables; when the counts come from one
    table, a single aggregate with ``count_if`` gives the same rows without joins."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.join(frame, list(keys), "full")
    return merged.fillna(0, subset=list(measures))


def global_totals(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One ungrouped row of counts; every count is 0 (not null) on empty input."""
    return df.agg(*[F.coalesce(expr, long_zero()).alias(name) for name, expr in measures.items()])
