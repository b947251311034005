"""Writers for warehouse tables and lake datasets (Parquet folders).

Partitioned writes go through Spark's REBALANCE hint: adaptive execution
splits a date that holds a large share of rows over several tasks and merges
small dates, so one hot day never lands in a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import file_month, partition_date
from cabflow.operators.joins import is_small
from cabflow.operators.layout import BY_MONTH, require_layout, stored_months


def month_table_path(root: str, prefix: str, month: str) -> str:
    """Location of the per-month table ``<prefix>_YYYY_MM`` (catalog names reject '-')."""
    return f"{root.rstrip('/')}/{prefix}_{month.replace('-', '_')}"


def write_month_table(df: DataFrame, root: str, prefix: str, month: str) -> str:
    """Write one month to its own new table; an existing table is an error and stays unchanged."""
    path = month_table_path(root, prefix, month)
    df.write.mode("errorifexists").parquet(path)
    return path


def _rebalanced(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.hint("rebalance", *cols)


def with_partition_date(df: DataFrame, ts_col: str, name: str = "pickup_date") -> DataFrame:
    """Add the calendar date of ``ts_col`` (wall clock, no zone shift)."""
    return df.withColumn(name, partition_date(ts_col))


def append_partitioned(
    df: DataFrame, path: str, ts_col: str, partition_col: str = "pickup_date", load_id: str | None = None
) -> None:
    """Append rows partitioned by the date of ``ts_col`` and, below it, by load.

    Without ``load_id`` every call is a load of its own, so a rerun appends the rows again. With one, writing the same load
    again replaces its rows. Batch jobs and streams can thus share a table. A table partitioned otherwise is refused.
    """
    require_layout(df.sparkSession, path, partition_col)
    out = with_partition_date(df, ts_col, partition_col).withColumn("load_id", F.lit(load_id or uuid.uuid4().hex))
    overwrite_partitions(out, path, [partition_col, "load_id"])


def replace_partitioned(df: DataFrame, path: str, ts_col: str, partition_col: str = "pickup_date") -> None:
    """Rebuild a table in full, partitioned by date; partitions absent from the input disappear."""
    out = with_partition_date(df, ts_col, partition_col)
    (
        _rebalanced(out, [partition_col])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in the batch; every other partition is untouched.

    An empty batch replaces nothing.
    """
    (
        _rebalanced(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_months(df: DataFrame, table: str, months: list[str]) -> None:
    """Store the rows of whole file months; what the table held of these months before is gone afterwards.

    ``df`` has ``source_month`` and ``pickup_date``; rows of other months are left out, and other months of the table keep
    their files. New months are written together. A month that is stored already is replaced as a
    whole, so that dates its file no longer has disappear too. A stop while a month is written leaves it incomplete
    until it is written again.
    """
    require_layout(df.sparkSession, table, BY_MONTH[0])
    known = stored_months(df.sparkSession, table)
    new = [m for m in months if m not in known]
    if new:
        overwrite_partitions(df.where(F.col("source_month").isin(new)), table, BY_MONTH)
    for month in sorted(known.intersection(months)):
        rows = df.where(F.col("source_month") == month).drop("source_month")
        (
            _rebalanced(rows, BY_MONTH[1:])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*BY_MONTH[1:])
            .parquet(f"{table.rstrip('/')}/source_month={month}")
        )


def materialize_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Rebuild an unpartitioned table at ``path`` and return it as stored.

    With ``name`` the stored table is also published under that logical name
    for this session, so later models can read it with ``ref``.
    """
    df.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    if name:
        stored.createOrReplaceTempView(name)
    return stored


def land_raw(df: DataFrame, root: str, file_column: str = "source_file") -> None:
    """File each month's rows unchanged under its year and month, taken from the file name.

    Relanding a month replaces that month's folder (dynamic overwrite), so
    landing twice gives the same dataset.
    """
    month = file_month(file_column)
    tagged = df.withColumn("source_year", F.substring(month, 1, 4).cast("int")).withColumn(
        "source_month", F.substring(month, 6, 2).cast("int")
    )
    overwrite_partitions(tagged.drop(file_column), root, ["source_year", "source_month"])


def relayout_dataset(
    rows: DataFrame,
    listing: DataFrame,
    dst: str,
    object_pattern: str,
    file_column: str = "source_file",
) -> None:
    """Gather the rows of one feed's files, named by ``object_pattern`` in a landing listing, into their own dataset.

    Rows are matched to listed objects by base name; the dataset is
    partitioned by the month in the file name and rewritten per month, so a
    second run gives the same dataset. Source files are left in place.
    """
    names = (
        listing.where(F.col("object_path").rlike(object_pattern))
        .select(F.regexp_extract("object_path", r"([^/]+)$", 1).alias("_object_name"))
        .distinct()
    )
    side = F.broadcast(names) if is_small(names) else names
    chosen = rows.join(side, rows[file_column] == side["_object_name"], "left_semi")
    out = chosen.withColumn("source_month", file_month(file_column)).drop(file_column)
    overwrite_partitions(out, dst, ["source_month"])


def write_clustered(df: DataFrame, path: str, cluster_cols: list[str], files: int, tiebreak: list[str] | None = None) -> None:
    """Store rows range-partitioned and sorted by ``cluster_cols`` so each file covers a narrow key range.

    ``tiebreak`` columns extend the range key so that one hot key can still
    be split over several files.
    """
    keys = cluster_cols + (tiebreak or [])
    df.repartitionByRange(files, *keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


LOADED_MONTHS_SCHEMA = T.StructType([T.StructField("source_month", T.StringType(), False)])


def loaded_months(spark: SparkSession, marker_path: str) -> DataFrame:
    """Months whose load committed, from the completion markers (created empty on first use)."""
    empty = spark.range(0).select(F.lit(None).cast("string").alias("source_month"))
    empty.write.mode("append").parquet(marker_path)
    return spark.read.schema(LOADED_MONTHS_SCHEMA).parquet(marker_path)


def files_by_month(rows: DataFrame, file_column: str = "source_file") -> dict[str, list[str]]:
    """The monthly files that rows came in, by the month in their name; files without a month are left out."""
    files: dict[str, list[str]] = {}
    for r in rows.select(F.col(file_column).alias("name"), file_month(file_column).alias("month")).distinct().collect():
        if r.month is not None:
            files.setdefault(r.month, []).append(r.name)
    return files


def rows_of_months(rows: DataFrame, files: dict[str, list[str]], months: list[str], file_column: str = "source_file") -> DataFrame:
    """Rows of the given months with ``source_month`` instead of the file's name, which limits the scan."""
    names = [name for m in months for name in files.get(m, [])]
    return rows.where(F.col(file_column).isin(names)).withColumn("source_month", file_month(file_column)).drop(file_column)


def in_groups(months: list[str], size: int) -> list[list[str]]:
    return [months[k : k + size] for k in range(0, len(months), size)]


def backfill_months(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    start: str,
    end: str,
    ts_col: str = "pickup_datetime",
    file_column: str = "source_file",
    months_at_once: int = 12,
) -> DataFrame:
    """Load every month from ``start`` to ``end`` (inclusive) not yet loaded into ``table``.

    The months to load are fixed first, from the file names and the completion markers. They
    are written and then marked ``months_at_once`` at a time, so a stop costs one such group at most: the next run
    writes its months anew. No month is loaded twice or lost, and a month that lands while the job runs waits for the next
    run. A table partitioned otherwise is refused. Returns the months this run loaded.
    """
    require_layout(spark, table, BY_MONTH[0])
    marker = f"{table.rstrip('/')}/_loaded_months"
    done = {r.source_month for r in loaded_months(spark, marker).collect()}
    files = files_by_month(rows, file_column)
    months = sorted(m for m in files if start <= m <= end and m not in done)
    for group in in_groups(months, months_at_once):
        write_months(with_partition_date(rows_of_months(rows, files, group, file_column), ts_col), table, group)
        spark.createDataFrame([(m,) for m in group], LOADED_MONTHS_SCHEMA).write.mode("append").parquet(marker)
    return spark.createDataFrame([(m,) for m in months], LOADED_MONTHS_SCHEMA)
