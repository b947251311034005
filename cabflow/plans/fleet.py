"""Questions about trips in time: how many run at once, how long bases idle, which could share a car.

Each of these orders trips by time within a licensee, base or route that may hold most of all
trips. Time is therefore cut into clock hours, which tasks handle apart, and what crosses an hour's border is carried over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.calendar import clock_hour
from cabflow.operators.ranking import counted_percentiles
from cabflow.plans.staging import STAGED_TRIPS_SQL, read_hv_raw, stage_trips
from cabflow.session import fresh_dir
from cabflow.sources import read_feed

GAP_PERCENTILES = {"p10_s": 10, "p25_s": 25, "p50_s": 50, "p75_s": 75, "p90_s": 90}


def distinct_trips(trips: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each distinct row; rows equal in every column, nulls included, are one trip.

    Two hashes stand in for the other columns, so whole rows are not shuffled. A column's place
    counts too where it is null, since the hashes pass over nulls.
    """
    others = [c for c in trips.columns if c not in keep]
    nulls = reduce(Column.__add__, [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(others)])
    hashes = [F.xxhash64(F.lit(seed), nulls, *others).alias(f"_hash{seed}") for seed in (1, 2)]
    return trips.select(*keep, *hashes).distinct().select(*keep)


def microseconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


# ---------------------------------------------------------------- trips under way


def trips_under_way(trips: DataFrame, by: str = "hvfhs_license_num") -> DataFrame:
    """Per value of ``by`` and day: most trips under way at once, when that was first so, and hours driven.

    ``trips`` has ``by``, ``pickup_datetime`` and ``dropoff_datetime``. A trip runs from its pickup until just before its
    drop-off, and counts on every day it touches; trips that end no later than they start do not count.
    Changes are summed per instant and followed within each clock hour. A running
    sum over the hours then gives the number under way when an hour begins. Between hours with changes that number
    stands, so days without any change get it from midnight on.
    """
    valid = trips.where("dropoff_datetime > pickup_datetime")
    changes = valid.select(
        by, F.inline(F.array(*[F.struct(F.col(c).alias("at"), F.lit(d).alias("change")) for c, d in (("pickup_datetime", 1), ("dropoff_datetime", -1))]))
    )
    instants = changes.groupBy(by, clock_hour("at").alias("hour"), "at").agg(F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy(by, "hour").orderBy("at"))
    an_hour = F.expr("INTERVAL 1 HOUR")
    # Within an hour: the net change, the highest running sum and when, and what the changes add to time driven in that hour.
    hours = (
        instants.withColumn("so_far", so_far)
        .groupBy(by, "hour")
        .agg(
            F.sum("change").alias("net"),
            F.max("so_far").alias("top"),
            F.min_by("at", F.struct(-F.col("so_far"), "at")).alias("top_at"),
            F.min("at").alias("first_at"),
            F.sum(F.col("change") * microseconds(F.col("at"), F.col("hour") + an_hour)).alias("driven"),
        )
    )
    in_order = Window.partitionBy(by).orderBy("hour")
    opening = F.coalesce(F.sum("net").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumns({"opening": opening, "next": F.lead("hour").over(in_order)})
    # The number that an hour opens with stands until its first change.
    opens_highest = (F.col("first_at") > F.col("hour")) & (F.col("top") <= 0)
    busy = hours.select(
        by,
        F.to_date("hour").alias("service_date"),
        (F.col("opening") + F.when(opens_highest, 0).otherwise(F.col("top"))).alias("peak"),
        F.when(opens_highest, F.col("hour")).otherwise(F.col("top_at")).alias("at"),
        (F.col("opening") * 3_600_000_000 + F.col("driven")).alias("driven"),
    )
    # From the end of an hour to the next one with changes: a part for each day it touches.
    end = F.col("hour") + an_hour
    days = F.sequence(F.to_date(end), F.to_date(F.col("next") - F.expr("INTERVAL 1 MICROSECOND")))
    day_start = F.col("service_date").cast("timestamp_ntz")
    quiet = (
        hours.withColumn("under_way", F.col("opening") + F.col("net"))
        .where((F.col("under_way") > 0) & (F.col("next") > end))
        .withColumn("service_date", F.explode(days))
        .withColumn("at", F.greatest(end, day_start))
        .select(
            by,
            "service_date",
            F.col("under_way").alias("peak"),
            "at",
            (F.col("under_way") * microseconds(F.col("at"), F.least("next", day_start + F.expr("INTERVAL 1 DAY")))).alias("driven"),
        )
    )
    return (
        busy.union(quiet)
        .groupBy(by, "service_date")
        .agg(
            F.max("peak").alias("peak_trips"),
            F.min_by("at", F.struct(-F.col("peak"), "at")).alias("peak_at"),
            (F.sum("driven") / F.lit(3_600_000_000.0)).alias("engaged_hours"),
        )
        .where("peak_trips > 0")
    )


def fleet_in_use_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet size that each ride-hail licensee needed per day."""
    columns = ["hvfhs_license_num", "pickup_datetime", "dropoff_datetime"]
    return trips_under_way(distinct_trips(read_feed(spark, data_dir, "fhvhv"), columns))


# ---------------------------------------------------------------- idle time of bases


def next_pickups(trips: DataFrame, by: str) -> DataFrame:
    """For each value of ``by`` and instant with drop-offs: their number ``n`` and the next pickup at or after it.

    Only trips that end after they start have drop-offs here; all have pickups. The next pickup is looked for within the
    clock hour first. Drop-offs after an hour's last pickup take the first one of a later hour.
    """
    ended = (F.col("dropoff_datetime") > F.col("pickup_datetime")).cast("int")
    events = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(0).alias("n"), F.col("pickup_datetime").alias("pickup")),
        F.struct(F.col("dropoff_datetime").alias("at"), ended.alias("n"), F.lit(None).cast("timestamp_ntz").alias("pickup")),
    )
    instants = trips.select(by, F.inline(events)).groupBy(by, clock_hour("at").alias("hour"), "at")
    path = fresh_dir(trips.sparkSession, "trip-instants")
    instants.agg(F.sum("n").alias("n"), F.min("pickup").alias("pickup")).write.parquet(path)
    stored = trips.sparkSession.read.parquet(path)

    backwards = Window.partitionBy(by, "hour").orderBy(F.col("at").desc())
    within = stored.withColumn("next", F.min("pickup").over(backwards)).where("n > 0")
    later = Window.partitionBy(by).orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = stored.groupBy(by, "hour").agg(F.min("pickup").alias("first")).select(by, "hour", F.min("first").over(later).alias("later"))
    return within.join(hours, [by, "hour"]).select(by, "at", "n", F.coalesce("next", "later").alias("next"))


def trip_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long bases wait between a drop-off and their next pickup, per base and day of the drop-off."""
    trips = stage_trips(read_hv_raw(spark, data_dir)).where("dispatching_base_num is not null")
    found = next_pickups(trips.select("dispatching_base_num", "pickup_datetime", "dropoff_datetime"), "dispatching_base_num")
    gaps = found.where("next is not null").select(
        "dispatching_base_num",
        F.to_date("at").alias("dropoff_date"),
        F.floor(microseconds(F.col("at"), F.col("next")) / F.lit(1_000_000)).alias("gap"),
        "n",
    )
    profile = counted_percentiles(gaps, ["dispatching_base_num", "dropoff_date"], "gap", "n", GAP_PERCENTILES | {"max_s": 100})
    return profile.select("dispatching_base_num", "dropoff_date", F.col("n").alias("gaps"), *GAP_PERCENTILES, "max_s")


# ---------------------------------------------------------------- trips that could share a car


def poolable_trips(trips: DataFrame, route: list[str], minutes: int = 10) -> DataFrame:
    """Per route its ``trips`` and how many of them have another one at most ``minutes`` earlier or later.

    ``trips`` has ``pickup_datetime``. Trips are counted per instant first. Time is cut into slices at
    least as long as the window, and instants near a border are copied into the slice
    beyond it. So each slice finds all neighbours of its own trips by looking one instant back and one ahead.
    """
    window = minutes * 60_000_000
    length = max(window, 3_600_000_000)
    origin = F.lit("2000-01-01").cast("timestamp_ntz")
    instants = trips.groupBy(*route, microseconds(origin, F.col("pickup_datetime")).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    slice_of = lambda at: F.floor(at / F.lit(length)).cast("bigint")
    own = slice_of(F.col("at"))
    reach = F.array_distinct(F.array(own, slice_of(F.col("at") - window), slice_of(F.col("at") + window)))
    copies = instants.withColumn("own", own).withColumn("slice", F.explode(reach))
    in_time = Window.partitionBy(*route, "slice").orderBy("at")
    near = lambda other: F.coalesce(F.abs(other - F.col("at")) <= window, F.lit(False))
    shared = (F.col("n") > 1) | near(F.lag("at").over(in_time)) | near(F.lead("at").over(in_time))
    return (
        copies.withColumn("shared", shared)
        .where("slice = own")
        .groupBy(*route)
        .agg(F.sum("n").alias("trips"), F.sum(F.when(F.col("shared"), F.col("n")).otherwise(0)).alias("poolable"))
    )


def poolable_trips_by_route(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Which share of each route's trips could have shared a car with another trip leaving at about the same time."""
    route = ["PULocationID", "DOLocationID"]
    trips = read_feed(spark, data_dir, "fhvhv").where("PULocationID is not null and DOLocationID is not null")
    found = poolable_trips(distinct_trips(trips, [*route, "pickup_datetime"]), route, minutes)
    return found.select(
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "trips",
        "poolable",
        (F.col("poolable") / F.col("trips")).alias("poolable_share"),
    )


# ---------------------------------------------------------------- SQL statements of the results

FLEET_IN_USE_DAILY_SQL = """
WITH t AS (SELECT DISTINCT * FROM hv_trips WHERE dropoff_datetime > pickup_datetime),
d AS (
  SELECT hvfhs_license_num, CAST(day AS DATE) AS service_date,
         greatest(pickup_datetime, day) AS s, least(dropoff_datetime, day + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM t)
),
c AS (
  SELECT hvfhs_license_num, service_date, moment, sum(change) AS change
  FROM (SELECT hvfhs_license_num, service_date, s AS moment, 1 AS change FROM d
        UNION ALL SELECT hvfhs_license_num, service_date, e, -1 FROM d)
  GROUP BY ALL
),
r AS (SELECT *, sum(change) OVER (PARTITION BY hvfhs_license_num, service_date ORDER BY moment) AS running FROM c),
p AS (
  SELECT hvfhs_license_num, service_date, running, moment FROM r
  QUALIFY row_number() OVER (PARTITION BY hvfhs_license_num, service_date ORDER BY running DESC, moment) = 1
),
h AS (SELECT hvfhs_license_num, service_date, sum(epoch_us(e) - epoch_us(s)) / 3.6e9 AS engaged_hours FROM d GROUP BY ALL)
SELECT hvfhs_license_num, service_date, CAST(running AS BIGINT) AS peak_trips, moment AS peak_at, CAST(engaged_hours AS DOUBLE) AS engaged_hours
FROM p JOIN h USING (hvfhs_license_num, service_date)
"""

POOLABLE_TRIPS_BY_ROUTE_SQL = """
WITH t AS (
  SELECT PULocationID, DOLocationID, pickup_datetime AS moment FROM (SELECT DISTINCT * FROM hv_trips)
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
n AS (
  SELECT PULocationID, DOLocationID,
         count(*) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY moment
                        RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 10 MINUTE FOLLOWING) > 1 AS near
  FROM t
)
SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, count(*) AS trips,
       count(*) FILTER (near) AS poolable, count(*) FILTER (near) / count(*) AS poolable_share
FROM n GROUP BY 1, 2
"""

TRIP_CHAIN_GAPS_SQL = f"""
WITH t AS (SELECT dispatching_base_num AS base, pickup_datetime AS p, dropoff_datetime AS d FROM ({STAGED_TRIPS_SQL})
           WHERE dispatching_base_num IS NOT NULL),
g AS (
  SELECT t.base, CAST(t.d AS DATE) AS day, CAST(floor((epoch_us(n.p) - epoch_us(t.d)) / 1000000) AS BIGINT) AS gap
  FROM (SELECT * FROM t WHERE d > p) t ASOF JOIN (SELECT DISTINCT base, p FROM t) n ON t.base = n.base AND t.d <= n.p
)
SELECT base AS dispatching_base_num, day AS dropoff_date, count(*) AS gaps, {
    ", ".join(f"quantile_disc(gap, {p / 100}) AS {name}" for name, p in GAP_PERCENTILES.items())
}, max(gap) AS max_s
FROM g GROUP BY 1, 2
"""
