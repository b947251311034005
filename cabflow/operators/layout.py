"""How stored tables are partitioned, read from their folder names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tables that monthly jobs rewrite month by month: by the month of the file, and by pickup date within it.
BY_MONTH = ["source_month", "pickup_date"]


def partition_folders(spark: SparkSession, table: str) -> list[str]:
    """Names like ``column=value`` of a table's top folders; none for a table that does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    return [name for s in files.listStatus(path) if "=" in (name := s.getPath().getName())]


def require_layout(spark: SparkSession, table: str, first: str) -> None:
    """Refuse a stored table whose top folders are not named by the column ``first``.

    Two layouts in one table would leave it unreadable.
    """
    for name in partition_folders(spark, table):
        if not name.startswith(f"{first}="):
            raise ValueError(f"{table} is partitioned by {name.split('=')[0]}, not by {first}")


def stored_months(spark: SparkSession, table: str) -> set[str]:
    """Months that a table partitioned by ``source_month`` has a folder for."""
    return {name.split("=", 1)[1] for name in partition_folders(spark, table)}


def read_months(spark: SparkSession, table: str, months: list[str], schema: T.StructType) -> DataFrame:
    """The given months of a table partitioned by ``source_month``; the folders of other months are not even listed."""
    table = table.rstrip("/")
    folders = [f"{table}/source_month={m}" for m in sorted(stored_months(spark, table).intersection(months))]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders)
