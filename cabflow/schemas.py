"""Declared schemas of the trip feeds and the feed registry.

Declaring the schema keeps monthly files stackable: columns match by name, a
missing column reads as NULL and unknown columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TS = T.TimestampNTZType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
EXACT = T.DecimalType(38, 9)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 24 raw columns of a high-volume ride-hail monthly file, in file order.
HV_RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("hvfhs_license_num", STRING),
    ("dispatching_base_num", STRING),
    ("originating_base_num", STRING),
    ("request_datetime", TS),
    ("on_scene_datetime", TS),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("PULocationID", LONG),
    ("DOLocationID", LONG),
    ("trip_miles", DOUBLE),
    ("trip_time", LONG),
    ("base_passenger_fare", DOUBLE),
    ("tolls", DOUBLE),
    ("bcf", DOUBLE),
    ("sales_tax", DOUBLE),
    ("congestion_surcharge", DOUBLE),
    ("airport_fee", DOUBLE),
    ("tips", DOUBLE),
    ("driver_pay", DOUBLE),
    ("shared_request_flag", STRING),
    ("shared_match_flag", STRING),
    ("access_a_ride_flag", STRING),
    ("wav_request_flag", STRING),
    ("wav_match_flag", STRING),
]
HV_RAW_SCHEMA = _struct(HV_RAW_FIELDS)
HV_RAW_COLUMNS = [n for n, _ in HV_RAW_FIELDS]

YELLOW_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", LONG),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", DOUBLE),
    ("trip_distance", DOUBLE),
    ("RatecodeID", DOUBLE),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", LONG),
    ("DOLocationID", LONG),
    ("payment_type", LONG),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("congestion_surcharge", DOUBLE),
    ("airport_fee", DOUBLE),
]
YELLOW_SCHEMA = _struct(YELLOW_FIELDS)

GREEN_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", LONG),
    ("lpep_pickup_datetime", TS),
    ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", STRING),
    ("RatecodeID", DOUBLE),
    ("PULocationID", LONG),
    ("DOLocationID", LONG),
    ("passenger_count", DOUBLE),
    ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("ehail_fee", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("payment_type", DOUBLE),
    ("trip_type", DOUBLE),
    ("congestion_surcharge", DOUBLE),
]
GREEN_SCHEMA = _struct(GREEN_FIELDS)

FHV_FIELDS: list[tuple[str, T.DataType]] = [
    ("dispatching_base_num", STRING),
    ("pickup_datetime", TS),
    ("dropOff_datetime", TS),
    ("PUlocationID", DOUBLE),
    ("DOlocationID", DOUBLE),
    ("SR_Flag", DOUBLE),
    ("Affiliated_base_number", STRING),
]
FHV_SCHEMA = _struct(FHV_FIELDS)

# The legacy feed's columns once conformed: zone ids and the shared-ride flag as integers.
FHV_CONFORMED_SCHEMA = _struct(
    [
        ("dispatching_base_num", STRING),
        ("pickup_datetime", TS),
        ("dropOff_datetime", TS),
        ("PUlocationID", LONG),
        ("DOlocationID", LONG),
        ("SR_Flag", LONG),
        ("Affiliated_base_number", STRING),
    ]
)

ZONE_SCHEMA = _struct([("locationid", LONG), ("borough", STRING), ("zone", STRING), ("service_zone", STRING)])

# Warehouse column subsets per feed: yellow leaves out airport_fee, green
# leaves out ehail_fee, legacy for-hire keeps four columns.
YELLOW_KEPT = [n for n, _ in YELLOW_FIELDS if n != "airport_fee"]
GREEN_KEPT = [n for n, _ in GREEN_FIELDS if n != "ehail_fee"]
FHV_KEPT = ["dispatching_base_num", "pickup_datetime", "dropOff_datetime", "Affiliated_base_number"]


@dataclass(frozen=True)
class Feed:
    """One trip feed: where its rows live, how they are typed and dated."""

    name: str  # feed code used in landed file names and reports
    service: str  # label used in cross-service reports
    table: str  # table name of the feed's raw rows
    schema: T.StructType
    pickup_col: str
    kept_columns: tuple[str, ...]
    file_prefix: str  # monthly file names are <file_prefix>YYYY-MM.parquet


FEEDS: dict[str, Feed] = {
    "fhvhv": Feed("fhvhv", "HV", "hv_trips", HV_RAW_SCHEMA, "pickup_datetime", tuple(HV_RAW_COLUMNS), "fhvhv_tripdata_"),
    "yellow": Feed("yellow", "Yellow", "yellow_trips", YELLOW_SCHEMA, "tpep_pickup_datetime", tuple(YELLOW_KEPT), "yellow_tripdata_"),
    "green": Feed("green", "Green", "green_trips", GREEN_SCHEMA, "lpep_pickup_datetime", tuple(GREEN_KEPT), "green_tripdata_"),
    "fhv": Feed("fhv", "FHV", "fhv_trips", FHV_SCHEMA, "pickup_datetime", tuple(FHV_KEPT), "fhv_tripdata_"),
}


def with_file_column(schema: T.StructType, name: str = "source_file") -> T.StructType:
    """The schema plus the column naming the monthly file a row came in."""
    return T.StructType(list(schema.fields) + [T.StructField(name, STRING, True)])
