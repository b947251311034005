"""Staging, the zone dimension and the trip facts behind the dashboard.

``stage_trips`` cleans raw high-volume trips into 24 typed columns,
``zone_dimension`` relabels the zone seed and ``trip_facts`` joins the two
twice (pickup and drop-off). Together they form one Catalyst plan: the
dispatching-base filter reaches the Parquet scan and both zone joins are
broadcast joins, so building the facts never shuffles the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import (
    default_airport_fee,
    default_flag,
    default_wav_match,
    exact,
    originating_base,
    parse_base_number,
    relabel_service_zone,
    surrogate_key,
)
from cabflow.operators.joins import attach_zone, is_small, zone_names
from cabflow.operators.partitioning import spread_if_narrow
from cabflow.operators.projections import materialize_view
from cabflow.operators.sinks import materialize_table
from cabflow.schemas import EXACT, ZONE_SCHEMA
from cabflow.session import fresh_dir
from cabflow.sources import read_declared, read_feed
from cabflow.sources.readers import table_path

STAGED_COLUMNS = [
    "TripID",
    "dispatching_base_num",
    "originating_base_num",
    "PickUp_LocationID",
    "DropOff_LocationID",
    "request_datetime",
    "on_scene_datetime",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_miles",
    "trip_time",
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
    "base_passenger_fare",
    "tolls",
    "black_car_fund",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
]

FACT_COLUMNS = [
    "dispatching_base_num",
    "originating_base_num",
    "request_datetime",
    "pickup_datetime",
    "on_scene_datetime",
    "PickUp_Borough",
    "PickUp_Zone",
    "dropoff_datetime",
    "DropOff_Borough",
    "DropOff_Zone",
    "trip_miles",
    "trip_time",
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
    "base_passenger_fare",
    "tolls",
    "black_car_fund",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
]

# Staging restated as DuckDB SQL over the raw table, as an independent check.
STAGED_TRIPS_SQL = """
SELECT
  md5(concat_ws('-', coalesce(CAST(dispatching_base_num AS VARCHAR), '_cabflow_null_'),
                     coalesce(CAST(pickup_datetime AS VARCHAR), '_cabflow_null_'))) AS TripID,
  CASE WHEN regexp_full_match(trim(dispatching_base_num, 'B'), ' *[0-9]+ *')
       THEN TRY_CAST(trim(trim(dispatching_base_num, 'B')) AS BIGINT) END AS dispatching_base_num,
  CASE WHEN regexp_full_match(trim(coalesce(nullif(originating_base_num, ''), dispatching_base_num), 'B'), ' *[0-9]+ *')
       THEN TRY_CAST(trim(trim(coalesce(nullif(originating_base_num, ''), dispatching_base_num), 'B')) AS BIGINT)
       END AS originating_base_num,
  CAST(PULocationID AS BIGINT) AS PickUp_LocationID,
  CAST(DOLocationID AS BIGINT) AS DropOff_LocationID,
  request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
  CAST(trip_miles AS DECIMAL(38,9)) AS trip_miles,
  CAST(trip_time AS BIGINT) AS trip_time,
  coalesce(nullif(shared_request_flag, ''), 'N') AS shared_request_flag,
  coalesce(nullif(shared_match_flag, ''), 'N') AS shared_match_flag,
  coalesce(nullif(access_a_ride_flag, ''), 'N') AS access_a_ride_flag,
  coalesce(nullif(wav_request_flag, ''), 'N') AS wav_request_flag,
  coalesce(nullif(wav_match_flag, ''), 'NA') AS wav_match_flag,
  CAST(base_passenger_fare AS DECIMAL(38,9)) AS base_passenger_fare,
  CAST(tolls AS DECIMAL(38,9)) AS tolls,
  CAST(bcf AS DECIMAL(38,9)) AS black_car_fund,
  CAST(sales_tax AS DECIMAL(38,9)) AS sales_tax,
  CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge,
  coalesce(CAST(airport_fee AS DECIMAL(38,9)), CAST(0 AS DECIMAL(38,9))) AS airport_fee,
  CAST(tips AS DECIMAL(38,9)) AS tips,
  CAST(driver_pay AS DECIMAL(38,9)) AS driver_pay
FROM hv_trips
WHERE dispatching_base_num IS NOT NULL
"""

ZONE_DIMENSION_SQL = """
SELECT CAST(locationid AS DECIMAL(38,9)) AS locationid, borough, zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zone_lookup
"""

def _trip_facts_sql(staged_rows: str) -> str:
    return f"""
WITH staged AS ({STAGED_TRIPS_SQL}),
dim AS ({ZONE_DIMENSION_SQL})
SELECT s.dispatching_base_num, s.originating_base_num, s.request_datetime, s.pickup_datetime,
       s.on_scene_datetime, pz.borough AS PickUp_Borough, pz.zone AS PickUp_Zone,
       s.dropoff_datetime, dz.borough AS DropOff_Borough, dz.zone AS DropOff_Zone,
       s.trip_miles, s.trip_time, s.shared_request_flag, s.shared_match_flag,
       s.access_a_ride_flag, s.wav_request_flag, s.wav_match_flag, s.base_passenger_fare,
       s.tolls, s.black_car_fund, s.sales_tax, s.congestion_surcharge, s.airport_fee,
       s.tips, s.driver_pay
FROM {staged_rows} s
LEFT JOIN dim pz ON s.PickUp_LocationID = CAST(pz.locationid AS BIGINT)
LEFT JOIN dim dz ON s.DropOff_LocationID = CAST(dz.locationid AS BIGINT)
"""


TRIP_FACTS_SQL = _trip_facts_sql("staged")

_PREVIEW_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in STAGED_COLUMNS)

# The trial build: the first 100 staged rows under the same total order, then both zone joins.
PREVIEW_TRIP_FACTS_SQL = _trip_facts_sql(f"(SELECT * FROM staged ORDER BY {_PREVIEW_ORDER} LIMIT 100)")


def stage_trips(raw: DataFrame, strict: bool = False, limit: int | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw high-volume trips into the 24-column staging set.

    Keeps rows with a dispatching base (an empty one passes); parses base
    numbers, defaults flags and the airport fee, casts miles and money to exact
    decimals and derives ``TripID`` from the raw base and pickup time. One
    ``select`` reads every input column before any output name shadows it.
    ``strict`` makes an unparseable base fail the query; ``limit`` opts in to
    a repeatable trial build of that many rows; ``also`` names columns to pass through.
    """
    staged = raw.where(F.col("dispatching_base_num").isNotNull()).select(
        surrogate_key("dispatching_base_num", "pickup_datetime").alias("TripID"),
        parse_base_number("dispatching_base_num", strict).alias("dispatching_base_num"),
        originating_base("originating_base_num", "dispatching_base_num", strict).alias("originating_base_num"),
        F.col("PULocationID").cast("bigint").alias("PickUp_LocationID"),
        F.col("DOLocationID").cast("bigint").alias("DropOff_LocationID"),
        F.col("request_datetime").cast("timestamp_ntz").alias("request_datetime"),
        F.col("on_scene_datetime").cast("timestamp_ntz").alias("on_scene_datetime"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        exact("trip_miles").alias("trip_miles"),
        F.col("trip_time").cast("bigint").alias("trip_time"),
        default_flag("shared_request_flag").alias("shared_request_flag"),
        default_flag("shared_match_flag").alias("shared_match_flag"),
        default_flag("access_a_ride_flag").alias("access_a_ride_flag"),
        default_flag("wav_request_flag").alias("wav_request_flag"),
        default_wav_match("wav_match_flag").alias("wav_match_flag"),
        exact("base_passenger_fare").alias("base_passenger_fare"),
        exact("tolls").alias("tolls"),
        exact("bcf").alias("black_car_fund"),
        exact("sales_tax").alias("sales_tax"),
        exact("congestion_surcharge").alias("congestion_surcharge"),
        default_airport_fee("airport_fee").alias("airport_fee"),
        exact("tips").alias("tips"),
        exact("driver_pay").alias("driver_pay"),
        *also,
    )
    if limit is not None:
        # A total order over every column makes the trial build repeatable;
        # Spark plans it as a per-task top-k, never a full sort.
        staged = staged.orderBy(*[F.col(c).asc_nulls_first() for c in STAGED_COLUMNS]).limit(limit)
    return staged


def zone_dimension(seed: DataFrame) -> DataFrame:
    """Zone lookup with the id as exact decimal and 'Boro' relabelled 'Green' in service_zone."""
    return seed.select(
        F.col("locationid").cast(EXACT).alias("locationid"),
        "borough",
        "zone",
        relabel_service_zone("service_zone").alias("service_zone"),
    )


def trip_facts(staged: DataFrame, zones: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Staged trips with pickup and drop-off borough and zone, joined on the id only; ``also`` names columns to pass through."""
    names = zone_names(zones)
    small = is_small(names)
    with_pickup = attach_zone(staged, names, "PickUp_LocationID", "PickUp_Borough", "PickUp_Zone", small)
    both = attach_zone(with_pickup, names, "DropOff_LocationID", "DropOff_Borough", "DropOff_Zone", small)
    return both.select(*FACT_COLUMNS, *also)


def read_hv_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw high-volume trips under the declared schema (without the file name)."""
    return read_feed(spark, data_dir, "fhvhv", with_source_file=False)


def read_zone_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "zone_lookup"), ZONE_SCHEMA)


def stage_hv_trips(spark: SparkSession, data_dir: str, view: str = "stage_hv_trips") -> DataFrame:
    """Publish cleaned high-volume trips as a view; nothing is stored."""
    return materialize_view(stage_trips(read_hv_raw(spark, data_dir)), view)


def write_zone_dimension(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the zone dimension as a table at ``path``, replacing earlier content."""
    return materialize_table(zone_dimension(read_zone_seed(spark, data_dir)), path, "dimension_zones")


def zone_dimension_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension table in a fresh folder and return it as stored."""
    return write_zone_dimension(spark, data_dir, fresh_dir(spark, "zone_dimension") + "/dimension_zones")


def build_trip_facts_at(spark: SparkSession, data_dir: str, root: str, limit: int | None = None) -> DataFrame:
    """Build the dimension, then the facts, as tables under ``root`` (each replaced).

    A trial build with a ``limit`` is published under a name of its own.
    """
    dim = write_zone_dimension(spark, data_dir, f"{root}/dimension_zones")
    raw = read_hv_raw(spark, data_dir)
    facts = trip_facts(stage_trips(raw if limit is not None else spread_if_narrow(raw), limit=limit), dim)
    return materialize_table(facts, f"{root}/fact_trips", "fact_trips" if limit is None else "fact_trips_preview")


def build_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship model: every staged trip with pickup and drop-off borough and zone."""
    return build_trip_facts_at(spark, data_dir, fresh_dir(spark, "build_trip_facts"))


def preview_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial build of the facts over 100 staged rows, the same rows on every run."""
    return build_trip_facts_at(spark, data_dir, fresh_dir(spark, "preview_trip_facts"), limit=100)


def trip_facts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts as a lazy plan over the raw tables, for marts that aggregate them."""
    return trip_facts(stage_trips(read_hv_raw(spark, data_dir)), zone_dimension(read_zone_seed(spark, data_dir)))

