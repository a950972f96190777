"""Loading the service desk's tables from a folder of Parquet files (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_ROWS = "export_rows"
EXPORT_FILES = "export_files"
MAIL_PAGES = "mail_pages"
REPORT_RUNS = "report_runs"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table. Parquet keeps column pruning and filter pushdown at the scan."""
    return spark.read.parquet(table_path(root, name))


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Where a stream finds a table's files: a folder, and a pattern for their names. A table is
    a folder of part files, or one file beside those of other tables."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(root, name), "*.parquet"
    return root, f"{name}.parquet"


class Tables:
    """The four tables of a desk deployment, read lazily from ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def export_rows(self) -> DataFrame:
        return read_table(self.spark, self.root, EXPORT_ROWS)

    @property
    def export_files(self) -> DataFrame:
        return read_table(self.spark, self.root, EXPORT_FILES)

    @property
    def mail_pages(self) -> DataFrame:
        return read_table(self.spark, self.root, MAIL_PAGES)

    @property
    def report_runs(self) -> DataFrame:
        return read_table(self.spark, self.root, REPORT_RUNS)
