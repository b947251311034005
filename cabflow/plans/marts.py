"""Demand, revenue and service marts over staged trips, trip facts and all services.

Every mart is a grouped aggregation with a map-side combine, so hot zones,
bases and licensees are pre-aggregated before any shuffle. Windows (ranks,
running totals, shares) only ever run over the aggregated rows. Zone lookups
are joined by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions import (
    company_name,
    default_flag,
    default_wav_match,
    exact_total,
    hv_total_amount,
    partition_date,
)
from cabflow.functions.calendar import file_month, pickup_month
from cabflow.functions.cleaning import parse_base_number
from cabflow.operators.joins import bounded_broadcast
from cabflow.operators.ranking import nearest_rank_percentiles, top_n_per_group
from cabflow.plans.staging import (
    STAGED_TRIPS_SQL,
    TRIP_FACTS_SQL,
    read_hv_raw,
    read_zone_seed,
    stage_trips,
    trip_facts_view,
)
from cabflow.schemas import FEEDS
from cabflow.session import fresh_dir
from cabflow.sources import read_feed

# The history the monthly series cover: 2019-02 up to and including 2022-10.
HISTORY_START = "2019-02-01"
HISTORY_END = "2022-11-01"

# Service labels of the four trip feeds.
SERVICES = ["HV", "Yellow", "Green", "FHV"]

UNION_COLUMNS = [
    "service",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
]


# ---------------------------------------------------------------- inputs


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_trips(read_hv_raw(spark, data_dir))


def hv_services_frame(hv: DataFrame) -> DataFrame:
    """High-volume trips under the common service columns; the total is summed from its parts."""
    return hv.where(F.col("dispatching_base_num").isNotNull()).select(
        F.lit("HV").alias("service"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        F.col("trip_miles").alias("trip_distance"),
        F.col("base_passenger_fare").alias("fare_amount"),
        F.col("tips").alias("tip_amount"),
        F.col("tolls").alias("tolls_amount"),
        F.col("congestion_surcharge"),
        F.col("airport_fee"),
        hv_total_amount().alias("total_amount"),
    )


def taxi_services_frame(df: DataFrame, service: str, prefix: str, has_airport_fee: bool) -> DataFrame:
    """Yellow or green trips under the common service columns."""
    return df.select(
        F.lit(service).alias("service"),
        F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
        F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "congestion_surcharge",
        (F.col("airport_fee") if has_airport_fee else F.lit(None).cast("double")).alias("airport_fee"),
        "total_amount",
    )


def stack_services(frames: list[DataFrame]) -> DataFrame:
    """Union per-service frames by column name; no shuffle, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*UNION_COLUMNS)


def union_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume, yellow and green trips stacked under common names with a service tag."""
    return stack_services(
        [
            hv_services_frame(read_feed(spark, data_dir, "fhvhv", with_source_file=False)),
            taxi_services_frame(read_feed(spark, data_dir, "yellow", False), "Yellow", "tpep", True),
            taxi_services_frame(read_feed(spark, data_dir, "green", False), "Green", "lpep", False),
        ]
    )


def feed_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(service, pickup time) of every row of the four trip feeds, dirty rows included."""
    parts = [
        ("fhvhv", "HV"),
        ("yellow", "Yellow"),
        ("green", "Green"),
        ("fhv", "FHV"),
    ]
    out = None
    for feed, service in parts:
        df = read_feed(spark, data_dir, feed, with_source_file=False).select(
            F.lit(service).alias("service"), F.col(FEEDS[feed].pickup_col).alias("pickup_datetime")
        )
        out = df if out is None else out.unionByName(df)
    return out


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zone_seed(spark, data_dir)


def _exact_mean(c: str) -> Column:
    return F.sum(F.col(c)).cast("double") / F.count(F.col(c))


# ---------------------------------------------------------------- high-volume demand


def hourly_pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand heat map: staged pickups per pickup zone and hour of day."""
    return (
        staged(spark, data_dir)
        .groupBy(F.col("PickUp_LocationID").alias("pickup_location_id"), F.hour("pickup_datetime").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean miles and rider revenue per pickup and drop-off borough pair."""
    return (
        trip_facts_view(spark, data_dir)
        .groupBy(F.col("PickUp_Borough").alias("pickup_borough"), F.col("DropOff_Borough").alias("dropoff_borough"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _exact_mean("trip_miles").alias("avg_miles"),
            F.sum(exact_total()).cast("double").alias("revenue"),
        )
    )


def _known_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips whose pickup id is in the zone lookup, with the zone's names."""
    names = bounded_broadcast(zones(spark, data_dir).select(F.col("locationid").alias("_zid"), "borough", "zone"))
    s = staged(spark, data_dir)
    return s.join(names, s["PickUp_LocationID"] == names["_zid"], "inner").drop("_zid")


def top_pickup_zones_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest known pickup zones of every month, ties to the smaller id."""
    counts = (
        _known_pickups(spark, data_dir)
        .groupBy(pickup_month("pickup_datetime").alias("pickup_month"), F.col("PickUp_LocationID").alias("pickup_location_id"), "zone")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = top_n_per_group(counts, ["pickup_month"], [F.desc("trips"), F.asc("pickup_location_id")], 10)
    return top.select("pickup_month", F.col("rank").cast("int").alias("rank"), "pickup_location_id", "zone", "trips")


def shared_ride_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shared-ride requests and the share matched with another rider."""
    req = F.col("shared_request_flag") == "Y"
    return (
        staged(spark, data_dir)
        .groupBy(pickup_month("pickup_datetime").alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(req).alias("shared_requests"),
            F.count_if(req & (F.col("shared_match_flag") == "Y")).alias("matched"),
        )
        .withColumn("match_rate", F.when(F.col("shared_requests") > 0, F.col("matched") / F.col("shared_requests")))
    )


def wav_service_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wheelchair-accessible requests, requests served and unknown vehicles per licensee and month."""
    hv = read_feed(spark, data_dir, "fhvhv", with_source_file=False).where(F.col("dispatching_base_num").isNotNull())
    request = default_flag("wav_request_flag") == "Y"
    match = default_wav_match("wav_match_flag")
    return (
        hv.groupBy("hvfhs_license_num", pickup_month("pickup_datetime").alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(request).alias("wav_requests"),
            F.count_if(request & (match == "Y")).alias("wav_served"),
            F.count_if(match == "NA").alias("unknown_vehicle"),
        )
        .withColumn("served_rate", F.when(F.col("wav_requests") > 0, F.col("wav_served") / F.col("wav_requests")))
    )


def wait_time_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider wait from request to pickup per pickup zone: mean and exact p50 / p90."""
    waits = (
        staged(spark, data_dir)
        .where(
            F.col("request_datetime").isNotNull()
            & F.col("pickup_datetime").isNotNull()
            & (F.col("pickup_datetime") >= F.col("request_datetime"))
        )
        .select(
            F.col("PickUp_LocationID").alias("pickup_location_id"),
            F.timestamp_diff("SECOND", "request_datetime", "pickup_datetime").alias("wait_s"),
        )
    )
    pct = nearest_rank_percentiles(waits, ["pickup_location_id"], "wait_s", {"p50_wait_s": 50, "p90_wait_s": 90})
    return pct.select(
        "pickup_location_id",
        F.col("n").alias("trips"),
        (F.col("value_sum").cast("double") / F.col("n")).alias("mean_wait_s"),
        "p50_wait_s",
        "p90_wait_s",
    )


def speed_by_hour_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trip speed by pickup borough and hour of day."""
    facts = trip_facts_view(spark, data_dir).where((F.col("trip_miles") > 0) & (F.col("trip_time") > 0))
    mph = F.col("trip_miles").cast("double") * 3600 / F.col("trip_time")
    return facts.groupBy(
        F.col("PickUp_Borough").alias("pickup_borough"), F.hour("pickup_datetime").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg(mph).alias("avg_mph"))


def rolling_7day_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups per zone with the trailing seven-calendar-day total."""
    daily = (
        staged(spark, data_dir)
        .where(F.col("PickUp_LocationID").isNotNull())
        .groupBy(F.col("PickUp_LocationID").alias("pickup_location_id"), partition_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    day_no = F.unix_date("pickup_date")
    week = Window.partitionBy("pickup_location_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(week))


def base_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips per dispatching base, its share of the month and its dense rank."""
    per_base = staged(spark, data_dir).groupBy(
        "dispatching_base_num", pickup_month("pickup_datetime").alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    month = Window.partitionBy("pickup_month")
    with_share = per_base.withColumn("share", F.col("trips") / F.sum("trips").over(month))
    known = with_share.where(F.col("dispatching_base_num").isNotNull())
    rank = Window.partitionBy("pickup_month").orderBy(F.desc("trips"))
    return known.withColumn("rank_in_month", F.dense_rank().over(rank).cast("int")).select(
        "dispatching_base_num", "pickup_month", "trips", "share", "rank_in_month"
    )


def busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pickup zone, the hour of day with most pickups (ties to the earliest)."""
    per_hour = (
        staged(spark, data_dir)
        .where(F.col("PickUp_LocationID").isNotNull())
        .groupBy(F.col("PickUp_LocationID").alias("pickup_location_id"), F.hour("pickup_datetime").alias("busiest_hour"))
        .agg(F.count(F.lit(1)).alias("trips_in_hour"))
    )
    zone = Window.partitionBy("pickup_location_id")
    per_hour = per_hour.withColumn("total_trips", F.sum("trips_in_hour").over(zone))
    top = top_n_per_group(per_hour, ["pickup_location_id"], [F.desc("trips_in_hour"), F.asc("busiest_hour")], 1)
    return top.select("pickup_location_id", "busiest_hour", "trips_in_hour", "total_trips")


def zone_revenue_rank_in_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rider revenue per known pickup zone, dense-ranked within its borough."""
    per_zone = (
        _known_pickups(spark, data_dir)
        .groupBy(
            F.year("pickup_datetime").alias("pickup_year"),
            F.col("PickUp_LocationID").alias("pickup_location_id"),
            "borough",
            "zone",
        )
        .agg(F.sum(exact_total()).cast("double").alias("revenue"))
    )
    rank = Window.partitionBy("borough", "pickup_year").orderBy(F.desc("revenue"))
    return per_zone.withColumn("revenue_rank", F.dense_rank().over(rank).cast("int"))


# ---------------------------------------------------------------- services


def _history(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    return df.where((F.col(ts) >= F.lit(HISTORY_START).cast("timestamp_ntz")) & (F.col(ts) < F.lit(HISTORY_END).cast("timestamp_ntz")))


def daily_trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips of each of the four feeds, every row counted."""
    return (
        feed_pickups(spark, data_dir)
        .groupBy("service", partition_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips per service with the change against the previous calendar month.

    Months without trips are filled from a fixed calendar spine of the history.
    """
    counts = (
        _history(feed_pickups(spark, data_dir))
        .groupBy("service", pickup_month("pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    months = F.sequence(F.lit(HISTORY_START).cast("date"), F.date_sub(F.lit(HISTORY_END).cast("date"), 1), F.expr("INTERVAL 1 MONTH"))
    grid = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service"))
        .select("service", F.explode(months).alias("d"))
        .select("service", F.date_format("d", "yyyy-MM").alias("month"))
    )
    filled = F.broadcast(grid).join(counts, ["service", "month"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    prev = F.lag("trips").over(Window.partitionBy("service").orderBy("month"))
    return (
        filled.withColumn("prev_trips", prev)
        .withColumn(
            "growth_pct",
            F.when(F.col("prev_trips") > 0, 100.0 * (F.col("trips") - F.col("prev_trips")) / F.col("prev_trips")),
        )
        .select("service", "month", F.col("trips").cast("bigint").alias("trips"), F.col("prev_trips").cast("bigint").alias("prev_trips"), "growth_pct")
    )


def trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service in one-mile distance buckets; 30 is 30 miles and more, -1 unknown."""
    d = F.col("trip_distance")
    bucket = F.when((d >= 0) & (d < 30), F.floor(d).cast("int")).when(d >= 30, F.lit(30)).otherwise(F.lit(-1))
    return union_services(spark, data_dir).groupBy("service", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trips per weekday (1 Monday .. 7 Sunday) and hour for each service."""
    trips = _history(union_services(spark, data_dir))
    counts = trips.groupBy(
        "service",
        (F.weekday("pickup_datetime") + 1).alias("day_of_week"),
        F.hour("pickup_datetime").alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    dates = spark.range(1).select(
        F.explode(F.sequence(F.lit(HISTORY_START).cast("date"), F.date_sub(F.lit(HISTORY_END).cast("date"), 1))).alias("d")
    )
    per_weekday = dates.groupBy((F.weekday("d") + 1).alias("day_of_week")).agg(F.count(F.lit(1)).alias("_days"))
    return (
        counts.join(F.broadcast(per_weekday), "day_of_week")
        .select("service", F.col("day_of_week").cast("int"), F.col("hour_of_day").cast("int"), "trips", (F.col("trips") / F.col("_days")).alias("avg_trips"))
    )


def company_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fares, rider revenue, driver pay and the drivers' share per company and month."""
    hv = read_feed(spark, data_dir, "fhvhv", with_source_file=False)
    out = hv.groupBy(
        company_name("hvfhs_license_num").alias("company"), pickup_month("pickup_datetime").alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("base_passenger_fare").alias("fares"),
        F.sum(hv_total_amount()).alias("revenue"),
        F.sum("driver_pay").alias("driver_pay"),
    )
    return out.withColumn("pay_share", F.when(F.col("fares") > 0, F.col("driver_pay") / F.col("fares")))


def _airport_flags(spark: SparkSession, data_dir: str, trips: DataFrame) -> DataFrame:
    airports = bounded_broadcast(
        zones(spark, data_dir).where(F.col("service_zone") == "Airports").select(F.col("locationid").alias("_aid")).distinct()
    )
    pu = airports.select(F.col("_aid").alias("_pu_airport"))
    do = airports.select(F.col("_aid").alias("_do_airport"))
    return trips.join(pu, trips["pickup_location_id"] == pu["_pu_airport"], "left").join(
        do, trips["dropoff_location_id"] == do["_do_airport"], "left"
    )


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips to and from airport zones per service, fees collected and mean fare."""
    flagged = _airport_flags(spark, data_dir, union_services(spark, data_dir))
    direction = F.when(F.col("_pu_airport").isNotNull(), "from_airport").when(F.col("_do_airport").isNotNull(), "to_airport")
    return (
        flagged.withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .groupBy("service", pickup_month("pickup_datetime").alias("pickup_month"), "direction")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("airport_fee"), F.lit(0.0)).alias("airport_fees"),
            F.avg("fare_amount").alias("avg_fare"),
        )
    )


def congestion_surcharge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily congestion surcharge collected per service and the trips that paid it."""
    return (
        union_services(spark, data_dir)
        .groupBy("service", partition_date("pickup_datetime").alias("pickup_date"))
        .agg(
            F.coalesce(F.sum("congestion_surcharge"), F.lit(0.0)).alias("surcharge_total"),
            F.count_if(F.col("congestion_surcharge") > 0).alias("charged_trips"),
            F.count(F.lit(1)).alias("trips"),
        )
    )


def cross_service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's share of trips per pickup borough and month."""
    boroughs = bounded_broadcast(zones(spark, data_dir).select(F.col("locationid").alias("_zid"), F.col("borough").alias("pickup_borough")))
    trips = union_services(spark, data_dir)
    counts = (
        trips.join(boroughs, trips["pickup_location_id"] == boroughs["_zid"], "left")
        .groupBy("pickup_borough", pickup_month("pickup_datetime").alias("pickup_month"), "service")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    cell = Window.partitionBy("pickup_borough", "pickup_month")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(cell))


def tip_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, tipped trips and mean tip percentage per taxi service and payment type."""
    def frame(feed: str, service: str) -> DataFrame:
        return read_feed(spark, data_dir, feed, False).select(
            F.lit(service).alias("service"), F.col("payment_type").cast("bigint").alias("payment_type"), "tip_amount", "fare_amount"
        )

    taxis = frame("yellow", "Yellow").unionByName(frame("green", "Green"))
    pct = F.when((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull(), 100.0 * F.col("tip_amount") / F.col("fare_amount"))
    return taxis.groupBy("service", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.avg(pct).alias("avg_tip_pct"),
    )


def monthly_zone_revenue_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue mart as a lazy plan: per service, pickup zone and month."""
    names = bounded_broadcast(zones(spark, data_dir).select(F.col("locationid").alias("_zid"), F.col("zone").alias("revenue_zone")))
    trips = union_services(spark, data_dir)
    joined = trips.join(names, trips["pickup_location_id"] == names["_zid"], "left")
    return joined.groupBy(
        "service",
        "pickup_location_id",
        F.trunc(F.to_date("pickup_datetime"), "month").alias("revenue_month"),
        "revenue_zone",
    ).agg(
        F.sum("fare_amount").alias("revenue_monthly_fare"),
        F.sum("tip_amount").alias("revenue_monthly_tip_amount"),
        F.sum("tolls_amount").alias("revenue_monthly_tolls_amount"),
        F.sum("congestion_surcharge").alias("revenue_monthly_congestion_surcharge"),
        F.sum("airport_fee").alias("revenue_monthly_airport_fee"),
        F.sum("total_amount").alias("revenue_monthly_total_amount"),
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def write_monthly_zone_revenue(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the revenue mart at ``path``, replacing it only if no monthly total is NULL; otherwise fail."""
    built = fresh_dir(spark, "monthly_zone_revenue_build")
    monthly_zone_revenue_frame(spark, data_dir).write.parquet(built)
    mart = spark.read.parquet(built)
    missing = mart.where(F.col("revenue_monthly_total_amount").isNull()).limit(1).count()
    if missing:
        raise ValueError("revenue mart has a NULL revenue_monthly_total_amount")
    mart.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue data mart per pickup zone, month and service, stored as a table."""
    return write_monthly_zone_revenue(spark, data_dir, fresh_dir(spark, "monthly_zone_revenue") + "/dm_monthly_zone_revenue")


# ---------------------------------------------------------------- SQL statements of the marts

UNION_SERVICES_SQL = """
SELECT 'HV' AS service, pickup_datetime, dropoff_datetime, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, trip_miles AS trip_distance, base_passenger_fare AS fare_amount,
       tips AS tip_amount, tolls AS tolls_amount, congestion_surcharge, airport_fee,
       coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(bcf, 0) + coalesce(sales_tax, 0)
       + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(tips, 0) AS total_amount
FROM hv_trips WHERE dispatching_base_num IS NOT NULL
UNION ALL
SELECT 'Yellow', tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
       fare_amount, tip_amount, tolls_amount, congestion_surcharge, airport_fee, total_amount
FROM yellow_trips
UNION ALL
SELECT 'Green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
       fare_amount, tip_amount, tolls_amount, congestion_surcharge, CAST(NULL AS DOUBLE), total_amount
FROM green_trips
"""

FEED_PICKUPS_SQL = """
SELECT 'HV' AS service, pickup_datetime FROM hv_trips
UNION ALL SELECT 'Yellow', tpep_pickup_datetime FROM yellow_trips
UNION ALL SELECT 'Green', lpep_pickup_datetime FROM green_trips
UNION ALL SELECT 'FHV', pickup_datetime FROM fhv_trips
"""

HOURLY_PICKUPS_BY_ZONE_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL})
SELECT PickUp_LocationID AS pickup_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips
FROM s GROUP BY 1, 2
"""

_STAGED_REVENUE = (
    "coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(black_car_fund, 0) + coalesce(sales_tax, 0)"
    " + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(tips, 0)"
)

BOROUGH_FLOW_MATRIX_SQL = f"""
WITH f AS ({TRIP_FACTS_SQL})
SELECT PickUp_Borough AS pickup_borough, DropOff_Borough AS dropoff_borough, count(*) AS trips,
       CAST(sum(trip_miles) AS DOUBLE) / count(trip_miles) AS avg_miles,
       CAST(sum({_STAGED_REVENUE}) AS DOUBLE) AS revenue
FROM f GROUP BY 1, 2
"""

TOP_PICKUP_ZONES_MONTHLY_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
c AS (
  SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, s.PickUp_LocationID AS pickup_location_id,
         z.zone, count(*) AS trips
  FROM s JOIN zone_lookup z ON s.PickUp_LocationID = z.locationid
  GROUP BY 1, 2, 3
),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_month ORDER BY trips DESC, pickup_location_id) AS rk FROM c)
SELECT pickup_month, CAST(rk AS INTEGER) AS rank, pickup_location_id, zone, trips FROM r WHERE rk <= 10
"""

SHARED_RIDE_MATCH_RATE_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
a AS (
  SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
         count(*) FILTER (WHERE shared_request_flag = 'Y') AS shared_requests,
         count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS matched
  FROM s GROUP BY 1
)
SELECT *, CASE WHEN shared_requests > 0 THEN matched / shared_requests END AS match_rate FROM a
"""

WAV_SERVICE_RATE_SQL = f"""
WITH s AS (
  SELECT hvfhs_license_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
         coalesce(nullif(wav_request_flag, ''), 'N') AS req, coalesce(nullif(wav_match_flag, ''), 'NA') AS mat
  FROM hv_trips WHERE dispatching_base_num IS NOT NULL
),
a AS (
  SELECT hvfhs_license_num, pickup_month, count(*) AS trips,
         count(*) FILTER (WHERE req = 'Y') AS wav_requests,
         count(*) FILTER (WHERE req = 'Y' AND mat = 'Y') AS wav_served,
         count(*) FILTER (WHERE mat = 'NA') AS unknown_vehicle
  FROM s GROUP BY 1, 2
)
SELECT *, CASE WHEN wav_requests > 0 THEN wav_served / wav_requests END AS served_rate FROM a
"""

WAIT_TIME_BY_ZONE_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
w AS (
  SELECT PickUp_LocationID AS z, date_sub('second', request_datetime, pickup_datetime) AS wait_s
  FROM s WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL AND pickup_datetime >= request_datetime
),
r AS (SELECT z, wait_s, row_number() OVER (PARTITION BY z ORDER BY wait_s) AS rn, count(*) OVER (PARTITION BY z) AS n FROM w)
SELECT z AS pickup_location_id, count(*) AS trips, avg(wait_s) AS mean_wait_s,
       min(wait_s) FILTER (WHERE rn * 100 >= n * 50) AS p50_wait_s,
       min(wait_s) FILTER (WHERE rn * 100 >= n * 90) AS p90_wait_s
FROM r GROUP BY 1
"""

SPEED_BY_HOUR_BOROUGH_SQL = f"""
WITH f AS ({TRIP_FACTS_SQL})
SELECT PickUp_Borough AS pickup_borough, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips,
       avg(CAST(trip_miles AS DOUBLE) * 3600 / trip_time) AS avg_mph
FROM f WHERE trip_miles > 0 AND trip_time > 0 GROUP BY 1, 2
"""

ROLLING_7DAY_ZONE_TRIPS_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
d AS (
  SELECT PickUp_LocationID AS pickup_location_id, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
  FROM s WHERE PickUp_LocationID IS NOT NULL GROUP BY 1, 2
)
SELECT a.pickup_location_id, a.pickup_date, a.trips, sum(b.trips) AS trips_7d
FROM d a JOIN d b ON a.pickup_location_id = b.pickup_location_id
 AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY 1, 2, 3
"""

BASE_ACTIVITY_MONTHLY_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
c AS (SELECT dispatching_base_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips FROM s GROUP BY 1, 2),
t AS (SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month) AS share FROM c)
SELECT dispatching_base_num, pickup_month, trips, share,
       CAST(dense_rank() OVER (PARTITION BY pickup_month ORDER BY trips DESC) AS INTEGER) AS rank_in_month
FROM t WHERE dispatching_base_num IS NOT NULL
"""

BUSIEST_HOUR_PER_ZONE_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
h AS (SELECT PickUp_LocationID AS z, CAST(hour(pickup_datetime) AS INTEGER) AS hr, count(*) AS n
      FROM s WHERE PickUp_LocationID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY z ORDER BY n DESC, hr) AS rk, sum(n) OVER (PARTITION BY z) AS total FROM h)
SELECT z AS pickup_location_id, hr AS busiest_hour, n AS trips_in_hour, total AS total_trips FROM r WHERE rk = 1
"""

ZONE_REVENUE_RANK_IN_BOROUGH_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
y AS (
  SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, s.PickUp_LocationID AS pickup_location_id,
         z.borough, z.zone, CAST(sum({_STAGED_REVENUE}) AS DOUBLE) AS revenue
  FROM s JOIN zone_lookup z ON s.PickUp_LocationID = z.locationid GROUP BY 1, 2, 3, 4
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY borough, pickup_year ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM y
"""

DAILY_TRIPS_BY_SERVICE_SQL = f"""
SELECT service, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM ({FEED_PICKUPS_SQL}) GROUP BY 1, 2
"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH c AS (
  SELECT service, strftime(pickup_datetime, '%Y-%m') AS month, count(*) AS trips FROM ({FEED_PICKUPS_SQL})
  WHERE pickup_datetime >= TIMESTAMP '2019-02-01' AND pickup_datetime < TIMESTAMP '2022-11-01' GROUP BY 1, 2
),
m AS (SELECT strftime(d, '%Y-%m') AS month FROM range(DATE '2019-02-01', DATE '2022-11-01', INTERVAL 1 MONTH) t(d)),
g AS (
  SELECT sv.service, m.month, coalesce(c.trips, 0) AS trips
  FROM (VALUES ('HV'), ('Yellow'), ('Green'), ('FHV')) sv(service) CROSS JOIN m
  LEFT JOIN c ON c.service = sv.service AND c.month = m.month
),
l AS (SELECT *, lag(trips) OVER (PARTITION BY service ORDER BY month) AS prev_trips FROM g)
SELECT service, month, CAST(trips AS BIGINT) AS trips, CAST(prev_trips AS BIGINT) AS prev_trips,
       CASE WHEN prev_trips > 0 THEN 100.0 * (trips - prev_trips) / prev_trips END AS growth_pct
FROM l
"""

TRIP_DISTANCE_HISTOGRAM_SQL = f"""
SELECT service,
       CAST(CASE WHEN trip_distance >= 0 AND trip_distance < 30 THEN floor(trip_distance)
                 WHEN trip_distance >= 30 THEN 30 ELSE -1 END AS INTEGER) AS bucket,
       count(*) AS trips
FROM ({UNION_SERVICES_SQL}) GROUP BY 1, 2
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH u AS (SELECT * FROM ({UNION_SERVICES_SQL})
           WHERE pickup_datetime >= TIMESTAMP '2019-02-01' AND pickup_datetime < TIMESTAMP '2022-11-01'),
c AS (SELECT service, CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week,
             CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips FROM u GROUP BY 1, 2, 3),
d AS (SELECT CAST(isodow(d) AS INTEGER) AS day_of_week, count(*) AS days
      FROM range(DATE '2019-02-01', DATE '2022-11-01', INTERVAL 1 DAY) t(d) GROUP BY 1)
SELECT c.service, c.day_of_week, c.hour_of_day, c.trips, c.trips / d.days AS avg_trips
FROM c JOIN d USING (day_of_week)
"""

COMPANY_MONTHLY_SUMMARY_SQL = """
WITH a AS (
  SELECT CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
              WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS company,
         strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
         sum(base_passenger_fare) AS fares,
         sum(coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(bcf, 0) + coalesce(sales_tax, 0)
             + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(tips, 0)) AS revenue,
         sum(driver_pay) AS driver_pay
  FROM hv_trips GROUP BY 1, 2
)
SELECT *, CASE WHEN fares > 0 THEN driver_pay / fares END AS pay_share FROM a
"""

AIRPORT_TRIP_SUMMARY_SQL = f"""
WITH u AS ({UNION_SERVICES_SQL}),
ap AS (SELECT DISTINCT locationid FROM zone_lookup WHERE service_zone = 'Airports'),
d AS (
  SELECT u.*, CASE WHEN u.pickup_location_id IN (SELECT locationid FROM ap) THEN 'from_airport'
                   WHEN u.dropoff_location_id IN (SELECT locationid FROM ap) THEN 'to_airport' END AS direction
  FROM u
)
SELECT service, strftime(pickup_datetime, '%Y-%m') AS pickup_month, direction, count(*) AS trips,
       coalesce(sum(airport_fee), 0.0) AS airport_fees, avg(fare_amount) AS avg_fare
FROM d WHERE direction IS NOT NULL GROUP BY 1, 2, 3
"""

CONGESTION_SURCHARGE_DAILY_SQL = f"""
SELECT service, CAST(pickup_datetime AS DATE) AS pickup_date,
       coalesce(sum(congestion_surcharge), 0.0) AS surcharge_total,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS charged_trips, count(*) AS trips
FROM ({UNION_SERVICES_SQL}) GROUP BY 1, 2
"""

CROSS_SERVICE_MARKET_SHARE_SQL = f"""
WITH c AS (
  SELECT z.borough AS pickup_borough, strftime(u.pickup_datetime, '%Y-%m') AS pickup_month, u.service, count(*) AS trips
  FROM ({UNION_SERVICES_SQL}) u LEFT JOIN zone_lookup z ON u.pickup_location_id = z.locationid
  GROUP BY 1, 2, 3
)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_borough, pickup_month) AS share FROM c
"""

TIP_RATE_BY_PAYMENT_TYPE_SQL = """
WITH t AS (
  SELECT 'Yellow' AS service, CAST(payment_type AS BIGINT) AS payment_type, tip_amount, fare_amount FROM yellow_trips
  UNION ALL SELECT 'Green', CAST(payment_type AS BIGINT), tip_amount, fare_amount FROM green_trips
)
SELECT service, payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       avg(CASE WHEN fare_amount > 0 AND tip_amount IS NOT NULL THEN 100.0 * tip_amount / fare_amount END) AS avg_tip_pct
FROM t GROUP BY 1, 2
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT u.service, u.pickup_location_id, CAST(date_trunc('month', u.pickup_datetime) AS DATE) AS revenue_month,
       z.zone AS revenue_zone,
       sum(fare_amount) AS revenue_monthly_fare, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       sum(airport_fee) AS revenue_monthly_airport_fee, sum(total_amount) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips, avg(trip_distance) AS avg_monthly_trip_distance
FROM ({UNION_SERVICES_SQL}) u LEFT JOIN zone_lookup z ON u.pickup_location_id = z.locationid
GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------- travel times and base quality


def zone_pair_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip duration per known pickup and drop-off zone pair and hour of day: exact median and 90th percentile.

    Durations are counted per (pair, hour, seconds) first, so a hot airport
    route costs one row per distinct duration, not per trip.
    """
    ids = bounded_broadcast(zones(spark, data_dir).select(F.col("locationid").alias("_zid")).distinct())
    s = staged(spark, data_dir).where(F.col("trip_time").isNotNull() & (F.col("trip_time") > 0))
    known = s.join(ids.select(F.col("_zid").alias("PickUp_LocationID")), "PickUp_LocationID", "left_semi").join(
        ids.select(F.col("_zid").alias("DropOff_LocationID")), "DropOff_LocationID", "left_semi"
    )
    trips = known.select(
        F.col("PickUp_LocationID").alias("pickup_location_id"),
        F.col("DropOff_LocationID").alias("dropoff_location_id"),
        F.hour("pickup_datetime").alias("hour_of_day"),
        F.col("trip_time").alias("seconds"),
    )
    pct = nearest_rank_percentiles(
        trips, ["pickup_location_id", "dropoff_location_id", "hour_of_day"], "seconds", {"p50_seconds": 50, "p90_seconds": 90}
    )
    return pct.select(
        "pickup_location_id",
        "dropoff_location_id",
        "hour_of_day",
        F.col("n").alias("trips"),
        (F.col("value_sum").cast("double") / F.col("n")).alias("mean_seconds"),
        "p50_seconds",
        "p90_seconds",
    )


ZONE_PAIR_TRAVEL_TIME_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
t AS (
  SELECT PickUp_LocationID AS pu, DropOff_LocationID AS dz, CAST(hour(pickup_datetime) AS INTEGER) AS hr, trip_time AS secs
  FROM s
  WHERE trip_time > 0 AND PickUp_LocationID IN (SELECT locationid FROM zone_lookup)
    AND DropOff_LocationID IN (SELECT locationid FROM zone_lookup)
),
r AS (SELECT *, row_number() OVER (PARTITION BY pu, dz, hr ORDER BY secs) AS rn,
             count(*) OVER (PARTITION BY pu, dz, hr) AS n FROM t)
SELECT pu AS pickup_location_id, dz AS dropoff_location_id, hr AS hour_of_day, count(*) AS trips,
       avg(secs) AS mean_seconds,
       min(secs) FILTER (WHERE rn * 100 >= n * 50) AS p50_seconds,
       min(secs) FILTER (WHERE rn * 100 >= n * 90) AS p90_seconds
FROM r GROUP BY 1, 2, 3
"""


def driver_pay_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver pay per engaged hour (time on trips) per company and month.

    engaged_hours sums trip_time of trips with both pay and duration known;
    pay_per_hour is NULL when no such time was logged.
    """
    hv = read_feed(spark, data_dir, "fhvhv", with_source_file=False)
    known = F.col("driver_pay").isNotNull() & F.col("trip_time").isNotNull() & (F.col("trip_time") > 0)
    out = hv.groupBy(
        company_name("hvfhs_license_num").alias("company"), pickup_month("pickup_datetime").alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.when(known, F.col("driver_pay"))).alias("driver_pay"),
        (F.sum(F.when(known, F.col("trip_time"))) / 3600.0).alias("engaged_hours"),
    )
    return out.withColumn("pay_per_hour", F.when(F.col("engaged_hours") > 0, F.col("driver_pay") / F.col("engaged_hours")))


def airport_wait_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-to-pickup wait at airport pickup zones per zone and hour: trips, mean, exact p50 and p90 seconds."""
    airports = bounded_broadcast(
        zones(spark, data_dir).where(F.col("service_zone") == "Airports").select(F.col("locationid").alias("PickUp_LocationID")).distinct()
    )
    s = staged(spark, data_dir).where(
        F.col("request_datetime").isNotNull() & (F.col("pickup_datetime") >= F.col("request_datetime"))
    )
    waits = s.join(airports, "PickUp_LocationID", "left_semi").select(
        F.col("PickUp_LocationID").alias("pickup_location_id"),
        F.hour("pickup_datetime").alias("hour_of_day"),
        F.timestamp_diff("SECOND", "request_datetime", "pickup_datetime").alias("wait_s"),
    )
    pct = nearest_rank_percentiles(waits, ["pickup_location_id", "hour_of_day"], "wait_s", {"p50_wait_s": 50, "p90_wait_s": 90})
    return pct.select(
        "pickup_location_id",
        "hour_of_day",
        F.col("n").alias("trips"),
        (F.col("value_sum").cast("double") / F.col("n")).alias("mean_wait_s"),
        "p50_wait_s",
        "p90_wait_s",
    )


DRIVER_PAY_PER_HOUR_SQL = """
WITH a AS (
  SELECT CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
              WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS company,
         strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
         sum(driver_pay) FILTER (WHERE driver_pay IS NOT NULL AND trip_time > 0) AS driver_pay,
         sum(trip_time) FILTER (WHERE driver_pay IS NOT NULL AND trip_time > 0) / 3600.0 AS engaged_hours
  FROM hv_trips GROUP BY 1, 2
)
SELECT *, CASE WHEN engaged_hours > 0 THEN driver_pay / engaged_hours END AS pay_per_hour FROM a
"""

AIRPORT_WAIT_BY_HOUR_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
w AS (
  SELECT PickUp_LocationID AS z, CAST(hour(pickup_datetime) AS INTEGER) AS hr,
         date_sub('second', request_datetime, pickup_datetime) AS wait_s
  FROM s
  WHERE request_datetime IS NOT NULL AND pickup_datetime >= request_datetime
    AND PickUp_LocationID IN (SELECT locationid FROM zone_lookup WHERE service_zone = 'Airports')
),
r AS (SELECT *, row_number() OVER (PARTITION BY z, hr ORDER BY wait_s) AS rn, count(*) OVER (PARTITION BY z, hr) AS n FROM w)
SELECT z AS pickup_location_id, hr AS hour_of_day, count(*) AS trips, avg(wait_s) AS mean_wait_s,
       min(wait_s) FILTER (WHERE rn * 100 >= n * 50) AS p50_wait_s,
       min(wait_s) FILTER (WHERE rn * 100 >= n * 90) AS p90_wait_s
FROM r GROUP BY 1, 2
"""


# ---------------------------------------------------------------- bases that come and go


def base_churn(trips: DataFrame) -> DataFrame:
    """Months in which a base starts or stops dispatching, from raw base codes, pickup times and file names.

    The period runs over the months of the files; pickups outside it come from wrong clocks and
    are ignored. The first month has none before it to compare with.
    """
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1
    label = lambda n: F.format_string("%04d-%02d", F.floor(n / 12).cast("int"), (n % 12 + 1).cast("int"))
    begin, end = trips.agg(F.min(number(file_month("source_file"))), F.max(number(file_month("source_file")))).first()
    active = (
        trips.select(parse_base_number("dispatching_base_num").alias("dispatching_base_num"), number(pickup_month("pickup_datetime")).alias("n"))
        .where(F.col("dispatching_base_num").isNotNull() & F.col("n").between(F.lit(begin), F.lit(end)))
        .distinct()
    )
    base = Window.partitionBy("dispatching_base_num")
    near = base.orderBy("n")
    seen = active.withColumns(
        {"before": F.lag("n").over(near), "after": F.lead("n").over(near), "first": F.min("n").over(base), "last": F.max("n").over(base)}
    )
    n = F.col("n")
    started = F.when((F.coalesce("before", F.lit(-1)) < n - 1) & (n > begin), F.struct(n.alias("n"), F.lit("started").alias("change")))
    stopped = F.when(
        (F.col("after").isNull() | (F.col("after") > n + 1)) & (n < end), F.struct((n + 1).alias("n"), F.lit("stopped").alias("change"))
    )
    changes = seen.select("dispatching_base_num", "first", "last", F.explode(F.array_compact(F.array(started, stopped))).alias("c"))
    return changes.select(
        "dispatching_base_num",
        label(F.col("c.n")).alias("month"),
        F.col("c.change").alias("change"),
        label(F.col("first")).alias("first_active_month"),
        label(F.col("last")).alias("last_active_month"),
    )


def base_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bases that start or stop dispatching high-volume trips, small bases included."""
    columns = ["dispatching_base_num", "pickup_datetime", "source_file"]
    small = spark.read.parquet(f"{data_dir}/small_base_trips.parquet").select(*columns)
    return base_churn(read_feed(spark, data_dir, "fhvhv").select(*columns).unionByName(small))
