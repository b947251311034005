"""Scans of trip files and tables.

All readers are lazy: they declare a scan and let Catalyst push filters and
column selections down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schemas import FEEDS, with_file_column


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a stored table by logical name."""
    return spark.read.parquet(table_path(data_dir, name))


def ref(spark: SparkSession, name: str) -> DataFrame:
    """A model or table published in this session under a logical name."""
    return spark.table(name)


def read_declared(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read Parquet under a fixed schema: columns match by name, a missing one is NULL."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).parquet(*paths)


def read_feed(spark: SparkSession, data_dir: str, feed: str, with_source_file: bool = True) -> DataFrame:
    """All rows of one trip feed under its declared schema, optionally with the file name column."""
    spec = FEEDS[feed]
    schema = with_file_column(spec.schema) if with_source_file else spec.schema
    return read_declared(spark, table_path(data_dir, spec.table), schema)


def read_month(
    spark: SparkSession,
    source: str,
    month: str,
    schema: T.StructType,
    file_prefix: str = "fhvhv_tripdata_",
    file_column: str = "source_file",
) -> DataFrame:
    """One month's raw file under the declared schema.

    ``source`` is either a path template with ``{month}`` and ``{year}`` (one
    file per month in the lake) or a table of landed rows tagged with the name
    of their file in ``file_column``. The file column is not returned.
    """
    if "{month}" in source or "{year}" in source:
        return read_declared(spark, source.format(month=month, year=month[:4]), schema)
    tagged = read_declared(spark, source, with_file_column(schema, file_column))
    wanted = f"{file_prefix}{month}.parquet"
    return tagged.where(F.col(file_column) == F.lit(wanted)).drop(file_column)


def read_external(spark: SparkSession, files: str | list[str], schema_file: str | None = None) -> DataFrame:
    """All files of a feed as one table, typed by one designated file's schema."""
    paths = [files] if isinstance(files, str) else list(files)
    if schema_file is None:
        return spark.read.parquet(*paths)
    schema = spark.read.parquet(schema_file).schema
    return spark.read.schema(schema).parquet(*paths)


def sql_over_view(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register a batch as a temporary view and run a query over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def month_table_glob(root: str, prefix: str) -> str:
    """Glob matching every per-month table ``<prefix>_YYYY_MM`` under a folder."""
    return f"{root.rstrip('/')}/{prefix}_[0-9][0-9][0-9][0-9]_[0-9][0-9]"


def union_month_tables(spark: SparkSession, root: str, prefix: str, schema: T.StructType) -> DataFrame:
    """Every per-month table under one name prefix, read as one table, duplicates kept.

    One multi-directory scan rather than a union of many plans; tables with
    other prefixes do not match the glob.
    """
    return spark.read.schema(schema).parquet(month_table_glob(root, prefix))
