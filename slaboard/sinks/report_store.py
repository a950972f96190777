"""Report storage keyed by desk and report date, with replace-on-rerun semantics.

Tables are written as Parquet partitioned by (``mailbox``, ``report_date``) with Spark's dynamic
partition overwrite: a write replaces exactly the partitions it contains and leaves all other
dates untouched. A rerun that produces *no* rows for its date must still clear that date, and
dynamic overwrite only replaces partitions that receive rows, so every written partition also
receives one marker row (``_marker`` true, report columns null). Readers drop marker rows.
Nothing is deleted by this module; Spark's commit protocol replaces the partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_KEYS = ("mailbox", "report_date")
MARKER = "_marker"


def write_partitions(table: DataFrame, partitions: DataFrame, path: str,
                     keys: Sequence[str] = PARTITION_KEYS, small: bool = False) -> None:
    """Replace the ``partitions`` (one row per key, plus any columns to stamp on the marker, such
    as ``run_id``) of the table at ``path`` with ``table``'s rows for them. ``small`` partitions, such
    as those of a table of counts, take longer to open than to fill, so all cores share them."""
    keys = list(keys)
    rows = table.withColumn(MARKER, F.lit(False))
    markers = partitions.withColumn(MARKER, F.lit(True))
    out = rows.unionByName(markers, allowMissingColumns=True)
    # Rebalance: adaptive execution packs small partitions into few files and splits a hot
    # (mailbox, date) over several tasks.
    cores = table.sparkSession.sparkContext.defaultParallelism
    dealt = out.repartition(4 * cores, *keys) if small else out.hint("rebalance", *keys)
    (
        dealt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def read_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows, marker rows removed."""
    return spark.read.parquet(path).filter(~F.col(MARKER)).drop(MARKER)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_partitions(spark, f"{root.rstrip('/')}/{name}")
