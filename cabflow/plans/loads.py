"""Monthly loads, backfill, refresh, landing and warehouse rebuilds.

Each job reads the raw trip rows (tagged with the monthly file they came
in), writes its table or dataset under a folder of the shared work area and
returns the stored result, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import file_month
from cabflow.operators.sinks import (
    append_partitioned,
    backfill_months,
    land_raw,
    overwrite_partitions,
    relayout_dataset,
    replace_partitioned,
    with_partition_date,
    write_clustered,
    write_month_table,
)
from cabflow.operators.projections import project_feed
from cabflow.plans.staging import trip_facts_view
from cabflow.schemas import FEEDS, FHV_SCHEMA, HV_RAW_COLUMNS, HV_RAW_SCHEMA
from cabflow.session import fresh_dir
from cabflow.sources import read_feed, read_month, sql_over_view
from cabflow.sources.readers import read_external, read_table, table_path

HV_PREFIX = "fhvhv_tripdata_"
MONTH_TABLE_PREFIX = "fhvhv_trips"


def _schema_plus(schema: T.StructType, *extra: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in extra])


HV_APPENDED_SCHEMA = _schema_plus(HV_RAW_SCHEMA, ("pickup_date", T.DateType()))
HV_MONTHLY_SCHEMA = _schema_plus(HV_RAW_SCHEMA, ("source_month", T.StringType()), ("pickup_date", T.DateType()))
HV_LANDED_SCHEMA = _schema_plus(HV_RAW_SCHEMA, ("source_year", T.IntegerType()), ("source_month", T.IntegerType()))
FHV_RELAID_SCHEMA = _schema_plus(FHV_SCHEMA, ("source_month", T.StringType()))


def hv_source(data_dir: str) -> str:
    return table_path(data_dir, "hv_trips")


def newest_month(spark: SparkSession, data_dir: str, feed: str = "fhvhv") -> str:
    """The newest data month among a feed's monthly files, the month a monthly run loads."""
    row = read_feed(spark, data_dir, feed).agg(F.max(file_month("source_file")).alias("m")).first()
    return row.m


def _columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[f.name for f in schema.fields])


# ---------------------------------------------------------------- monthly loads


def load_month_append(spark: SparkSession, data_dir: str, month: str, table: str) -> DataFrame:
    """Append one month's raw file to the all-months table partitioned by pickup date; no rerun guard."""
    batch = read_month(spark, hv_source(data_dir), month, HV_RAW_SCHEMA, HV_PREFIX)
    append_partitioned(batch, table, "pickup_datetime")
    return _columns(spark.read.schema(HV_APPENDED_SCHEMA).parquet(table), HV_APPENDED_SCHEMA)


def load_hv_month_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly load of the newest month into a new all-months table: the rows one run appends."""
    table = fresh_dir(spark, "load_hv_month_append") + "/fhvhv_all_months"
    return load_month_append(spark, data_dir, newest_month(spark, data_dir), table)


def load_month_direct(spark: SparkSession, data_dir: str, month: str, table: str) -> DataFrame:
    """Second monthly variant: pass the month's file through a SQL view, then append by pickup date."""
    batch = read_month(spark, hv_source(data_dir), month, HV_RAW_SCHEMA, HV_PREFIX)
    selected = sql_over_view(batch, "fhvhv_month_batch", "SELECT * FROM fhvhv_month_batch")
    append_partitioned(selected, table, "pickup_datetime")
    return _columns(spark.read.schema(HV_APPENDED_SCHEMA).parquet(table), HV_APPENDED_SCHEMA)


def load_hv_month_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    table = fresh_dir(spark, "load_hv_month_direct") + "/fhvhv_all_months"
    return load_month_direct(spark, data_dir, newest_month(spark, data_dir), table)


def load_month_table(spark: SparkSession, data_dir: str, month: str, root: str) -> DataFrame:
    """Write one month's raw file into its own new table; fails if that table exists."""
    batch = read_month(spark, hv_source(data_dir), month, HV_RAW_SCHEMA, HV_PREFIX)
    path = write_month_table(batch, root, MONTH_TABLE_PREFIX, month)
    return spark.read.schema(HV_RAW_SCHEMA).parquet(path)


def load_hv_month_table(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "load_hv_month_table")
    return load_month_table(spark, data_dir, newest_month(spark, data_dir), root)


# ---------------------------------------------------------------- backfill and refresh


def read_monthly_table(spark: SparkSession, table: str) -> DataFrame:
    return _columns(spark.read.schema(HV_MONTHLY_SCHEMA).parquet(table), HV_MONTHLY_SCHEMA)


def backfill(spark: SparkSession, data_dir: str, table: str, start: str, end: str) -> DataFrame:
    """Load every due month in start..end that the table lacks; safe to rerun or resume."""
    backfill_months(spark, read_feed(spark, data_dir, "fhvhv"), table, start, end)
    return read_monthly_table(spark, table)


def backfill_hv_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole published history (2019-02 to 2022-10) into a new table."""
    table = fresh_dir(spark, "backfill_hv_months") + "/fhvhv_all_months"
    return backfill(spark, data_dir, table, "2019-02", "2022-10")


def refresh_month(spark: SparkSession, data_dir: str, table: str, month: str) -> None:
    """Reload one month, replacing only the (source_month, pickup_date) partitions its batch writes."""
    rows = read_feed(spark, data_dir, "fhvhv")
    batch = rows.where(F.col("source_file") == F.lit(f"{HV_PREFIX}{month}.parquet")).withColumn("source_month", F.lit(month)).drop("source_file")
    overwrite_partitions(with_partition_date(batch, "pickup_datetime"), table, ["source_month", "pickup_date"])


def refresh_hv_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from every month before the newest, then refresh the newest month twice."""
    month = newest_month(spark, data_dir)
    table = fresh_dir(spark, "refresh_hv_partitions") + "/fhvhv_all_months"
    rows = read_feed(spark, data_dir, "fhvhv")
    earlier = rows.withColumn("source_month", file_month("source_file")).drop("source_file").where(F.col("source_month") < month)
    overwrite_partitions(with_partition_date(earlier, "pickup_datetime"), table, ["source_month", "pickup_date"])
    refresh_month(spark, data_dir, table, month)
    refresh_month(spark, data_dir, table, month)
    return read_monthly_table(spark, table)


# ---------------------------------------------------------------- lake landing and layout


def land_hv_months(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    land_raw(read_feed(spark, data_dir, "fhvhv"), root)
    return _columns(spark.read.schema(HV_LANDED_SCHEMA).parquet(root), HV_LANDED_SCHEMA)


def land_hv_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every month's rows unchanged under source_year / source_month folders."""
    return land_hv_months(spark, data_dir, fresh_dir(spark, "land_hv_raw_months") + "/raw_fhvhv")


def relayout_fhv(spark: SparkSession, data_dir: str, dst: str) -> DataFrame:
    relayout_dataset(
        read_feed(spark, data_dir, "fhv"),
        read_table(spark, data_dir, "landed_files"),
        dst,
        r"^raw/fhv_tripdata_\d{4}-\d{2}\.parquet$",
    )
    return _columns(spark.read.schema(FHV_RELAID_SCHEMA).parquet(dst), FHV_RELAID_SCHEMA)


def relayout_fhv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gather the legacy for-hire files from the mixed landing folder into their own dataset by month."""
    return relayout_fhv(spark, data_dir, fresh_dir(spark, "relayout_fhv_files") + "/fhv_tripdata")


# ---------------------------------------------------------------- warehouse rebuilds per feed


def rebuild_feed_table(spark: SparkSession, data_dir: str, feed: str, table: str) -> DataFrame:
    """Present all of a feed's files as one external table and rebuild its date-partitioned table."""
    spec = FEEDS[feed]
    source = table_path(data_dir, spec.table)
    external = read_external(spark, source, schema_file=source)
    kept = project_feed(external, feed)
    replace_partitioned(kept, table, spec.pickup_col)
    schema = _schema_plus(T.StructType([spec.schema[c] for c in spec.kept_columns]), ("pickup_date", T.DateType()))
    return _columns(spark.read.schema(schema).parquet(table), schema)


def yellow_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the yellow-taxi table: 18 kept columns, partitioned by pickup date."""
    return rebuild_feed_table(spark, data_dir, "yellow", fresh_dir(spark, "yellow_trips_table") + "/yellow_trips")


def green_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the green-taxi table: 19 kept columns, partitioned by pickup date."""
    return rebuild_feed_table(spark, data_dir, "green", fresh_dir(spark, "green_trips_table") + "/green_trips")


def fhv_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the legacy for-hire table: four kept columns, partitioned by pickup date."""
    return rebuild_feed_table(spark, data_dir, "fhv", fresh_dir(spark, "fhv_trips_table") + "/fhv_trips")


# ---------------------------------------------------------------- clustered facts


def write_clustered_facts(spark: SparkSession, data_dir: str, path: str, files: int | None = None) -> DataFrame:
    """Store the trip facts range-clustered by pickup borough and zone, split further by pickup time."""
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_clustered(trip_facts_view(spark, data_dir), path, ["PickUp_Borough", "PickUp_Zone"], n, ["pickup_datetime"])
    return spark.read.parquet(path)


def write_clustered_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_clustered_facts(spark, data_dir, fresh_dir(spark, "write_clustered_trip_facts") + "/fact_trips_clustered")


# ---------------------------------------------------------------- SQL statements of the loads

_NEWEST_HV_FILE = "(SELECT max(source_file) FROM hv_trips)"
_HV_RAW_LIST = ", ".join(HV_RAW_COLUMNS)

LOAD_HV_MONTH_APPEND_SQL = f"""
SELECT {_HV_RAW_LIST}, CAST(pickup_datetime AS DATE) AS pickup_date
FROM hv_trips WHERE source_file = {_NEWEST_HV_FILE}
"""

LOAD_HV_MONTH_DIRECT_SQL = LOAD_HV_MONTH_APPEND_SQL

LOAD_HV_MONTH_TABLE_SQL = f"SELECT {_HV_RAW_LIST} FROM hv_trips WHERE source_file = {_NEWEST_HV_FILE}"

BACKFILL_HV_MONTHS_SQL = f"""
SELECT * FROM (
  SELECT {_HV_RAW_LIST}, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS source_month,
         CAST(pickup_datetime AS DATE) AS pickup_date
  FROM hv_trips
) WHERE source_month BETWEEN '2019-02' AND '2022-10'
"""

REFRESH_HV_PARTITIONS_SQL = f"""
SELECT {_HV_RAW_LIST}, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS source_month,
       CAST(pickup_datetime AS DATE) AS pickup_date
FROM hv_trips WHERE source_file <= {_NEWEST_HV_FILE}
"""

LAND_HV_RAW_MONTHS_SQL = f"""
SELECT {_HV_RAW_LIST},
       CAST(regexp_extract(source_file, '(\\d{{4}})-\\d{{2}}', 1) AS INTEGER) AS source_year,
       CAST(regexp_extract(source_file, '\\d{{4}}-(\\d{{2}})', 1) AS INTEGER) AS source_month
FROM hv_trips
"""

RELAYOUT_FHV_FILES_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, SR_Flag,
       Affiliated_base_number, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS source_month
FROM fhv_trips
WHERE source_file IN (SELECT regexp_extract(object_path, '([^/]+)$', 1) FROM landed_files
                      WHERE regexp_full_match(object_path, 'raw/fhv_tripdata_\\d{4}-\\d{2}\\.parquet'))
"""

YELLOW_TRIPS_TABLE_SQL = f"""
SELECT {", ".join(FEEDS["yellow"].kept_columns)}, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips
"""

GREEN_TRIPS_TABLE_SQL = f"""
SELECT {", ".join(FEEDS["green"].kept_columns)}, CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM green_trips
"""

FHV_TRIPS_TABLE_SQL = f"""
SELECT {", ".join(FEEDS["fhv"].kept_columns)}, CAST(pickup_datetime AS DATE) AS pickup_date FROM fhv_trips
"""
