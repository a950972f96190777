"""Label/value rows of the summary and their lenient read-back.

The summary is stored for display as ordered (metric, text value) rows; the digest reads
numbers back from such rows by label. Both directions are plain column expressions plus an
``unpivot`` / ``min_by`` aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaboard import config
from slaboard.functions.text import strip_ws, to_int_or_zero


def metrics_to_rows(kpis: DataFrame, by: Sequence[str]) -> DataFrame:
    """Five rows per group: ``ordinal`` 1..5, ``metric`` and its text ``value`` (the counts in
    plain digits, the share as its display text, null when the share is null)."""
    entries = []
    for i, name in enumerate(config.KPI_METRICS, start=1):
        value = F.col("share_text") if name == "individual_share" else F.col(name).cast("string")
        entries.append(F.struct(F.lit(i).alias("ordinal"), F.lit(name).alias("metric"), value.alias("value")))
    exploded = kpis.select(*by, F.explode(F.array(*entries)).alias("_m"))
    return exploded.select(*by, "_m.ordinal", "_m.metric", "_m.value")


def lookup_metric(rows: DataFrame, by: Sequence[str], labels: dict[str, str]) -> DataFrame:
    """Per group, for each wanted ``{output: label}``, the value of the first row (by
    ``ordinal``) whose metric, as text stripped of white space, equals the label, read with
    :func:`to_int_or_zero`; a missing label gives 0."""
    metric = strip_ws(F.col("metric").cast("string"))
    aggs = [
        to_int_or_zero(F.min_by(F.col("value"), F.when(metric == label, F.col("ordinal")))).alias(out)
        for out, label in labels.items()
    ]
    return rows.groupBy(*by).agg(*aggs)
