"""How the ride market and its data change: the dashboard's monthly extract, shifts in values, fares and demand.

Trips are counted per key in one pass first. Everything that needs an order (medians, running shares, earlier
weeks) then works on those counts, so a zone or company with most of all trips costs no more than others.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import company_name, exact_total, file_month, partition_date
from cabflow.functions.calendar import clock_hour, pickup_month
from cabflow.operators.ranking import counted_percentiles
from cabflow.operators.sinks import materialize_table
from cabflow.plans.marts import UNION_SERVICES_SQL, union_services
from cabflow.plans.staging import read_hv_raw, read_zone_seed, stage_trips, trip_facts, zone_dimension
from cabflow.schemas import FEEDS
from cabflow.session import fresh_dir
from cabflow.sources import read_feed

# ---------------------------------------------------------------- dashboard extract

CUBE_DIMENSIONS = ["pickup_month", "company", "pickup_borough", "dropoff_borough"]


def with_subtotals(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Each row once for every subset of ``dimensions``, named in ``grouped_by``; the dimensions outside it are null."""
    subsets = [s for k in range(len(dimensions) + 1) for s in combinations(dimensions, k)]
    kept = lambda d, s: (F.col(d) if d in s else F.lit(None).cast("string")).alias(d)
    each = [F.struct(F.lit(",".join(s)).alias("grouped_by"), *[kept(d, s) for d in dimensions]) for s in subsets]
    others = [c for c in rows.columns if c not in dimensions]
    return rows.select(*others, F.inline(F.array(*each)))


def dashboard_cube(counts: DataFrame) -> DataFrame:
    """Trips, revenue, median fare and active bases for all combinations of the dimensions, with subtotals.

    ``counts`` has the dimensions, ``fare``, ``base``, and the ``trips`` and ``revenue`` that they stand for. Medians and distinct
    bases don't add up, so each subtotal takes them from its own fares and bases. The three parts meet in one last grouping, where null is a value like others.
    """
    key = ["grouped_by", *CUBE_DIMENSIONS]
    part = lambda rows, **given: rows.select(*key, *[given.get(c, F.lit(None)).cast(t).alias(c) for c, t in measures.items()])
    measures = {"trips": "bigint", "revenue": "decimal(38,9)", "median_fare": "double", "active_bases": "bigint"}

    sums = counts.groupBy(*CUBE_DIMENSIONS).agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    fares = counts.where("fare IS NOT NULL").groupBy(*CUBE_DIMENSIONS, "fare").agg(F.sum("trips").alias("times"))
    medians = counted_percentiles(with_subtotals(fares, CUBE_DIMENSIONS), key, "fare", "times", {"median": 50})
    bases = counts.where("base IS NOT NULL").select(*CUBE_DIMENSIONS, "base").distinct()
    active = with_subtotals(bases, CUBE_DIMENSIONS).distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("bases"))
    parts = (
        part(with_subtotals(sums, CUBE_DIMENSIONS), trips=F.col("trips"), revenue=F.col("revenue"))
        .union(part(medians, median_fare=F.col("median")))
        .union(part(active, active_bases=F.col("bases")))
    )
    return parts.groupBy(*key).agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.max("median_fare").alias("median_fare"),
        F.coalesce(F.max("active_bases"), F.lit(0)).cast("bigint").alias("active_bases"),
    )


def write_dashboard_cube(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Store the dashboard's extract under ``root``, replacing the last one.

    Trips are read once, into counts that are stored beside it.
    """
    staged = stage_trips(read_hv_raw(spark, data_dir), also=("hvfhs_license_num",))
    facts = trip_facts(staged, zone_dimension(read_zone_seed(spark, data_dir)), also=("hvfhs_license_num",))
    counts = facts.groupBy(
        pickup_month("pickup_datetime").alias("pickup_month"),
        company_name("hvfhs_license_num").alias("company"),
        F.col("PickUp_Borough").alias("pickup_borough"),
        F.col("DropOff_Borough").alias("dropoff_borough"),
        F.col("base_passenger_fare").cast("double").alias("fare"),
        F.col("dispatching_base_num").alias("base"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum(exact_total()).alias("revenue"))
    return materialize_table(dashboard_cube(materialize_table(counts, f"{root}/dashboard_counts")), f"{root}/dashboard_cube")


def dashboard_cube_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of the trip dashboard by month, company and boroughs, so that no chart reads the trips."""
    return write_dashboard_cube(spark, data_dir, fresh_dir(spark, "dashboard_cube_monthly"))


# ---------------------------------------------------------------- shifts in values


def value_drift(rows: DataFrame, file_column: str = "source_file") -> DataFrame:
    """How far the values of each numeric column moved from one monthly file to the next that has rows.

    The distance is the largest difference between the shares of both months' values up to any number: 0 for equal
    distributions, 1 for ranges apart. It is null if either month has no value. NaN is above all numbers.
    One scan counts the distinct values of all columns.
    """
    numeric = [f.name for f in rows.schema.fields if isinstance(f.dataType, (T.LongType, T.DoubleType))]
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in numeric])
    counts = (
        rows.select(file_month(file_column).alias("file_month"), F.inline(each))
        .where("file_month IS NOT NULL")
        .groupBy("column_name", "file_month", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_month = Window.partitionBy("column_name").orderBy("file_month")
    filled = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
    months = counts.groupBy("column_name", "file_month").agg(F.sum("n").alias("rows"), filled.alias("filled"))
    months = months.withColumns({f"previous_{c}": F.lag(c).over(by_month) for c in ("file_month", "rows", "filled")})
    months = months.withColumn("next_month", F.lead("file_month").over(by_month))

    # Every count stands for its own month, and for the earlier side of the comparison in the next one.
    sides = F.array(
        F.struct(F.col("file_month").alias("month"), F.col("n").alias("now"), F.lit(0).cast("bigint").alias("before")),
        F.struct(F.col("next_month").alias("month"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("before")),
    )
    follows = F.broadcast(months.select("column_name", "file_month", "next_month"))
    values = (
        counts.where("value IS NOT NULL")
        .join(follows, ["column_name", "file_month"])
        .select("column_name", "value", F.inline(sides))
        .groupBy("column_name", F.col("month").alias("file_month"), "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    up_to = Window.partitionBy("column_name", "file_month").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    all_values = Window.partitionBy("column_name", "file_month")
    share = lambda c: F.sum(c).over(up_to) / F.nullif(F.sum(c).over(all_values), F.lit(0))
    distances = (
        values.select("column_name", "file_month", F.abs(share("now") - share("before")).alias("distance"))
        .groupBy("column_name", "file_month")
        .agg(F.max("distance").alias("distance"))
    )
    return (
        months.where("previous_file_month IS NOT NULL")
        .join(distances, ["column_name", "file_month"], "left")
        .select(
            "column_name",
            "file_month",
            F.col("previous_file_month").alias("previous_month"),
            (F.col("filled") / F.col("rows")).alias("filled_share"),
            (F.col("previous_filled") / F.col("previous_rows")).alias("previous_filled_share"),
            "distance",
        )
    )


def value_drift_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed units, defaults or meanings in any trip feed, seen as a jump in a column's values between two files."""
    found = None
    for feed in FEEDS:
        drift = value_drift(read_feed(spark, data_dir, feed)).select(F.lit(feed).alias("feed"), "*")
        found = drift if found is None else found.unionByName(drift)
    return found


# ---------------------------------------------------------------- fares on the same routes


def file_period(rows: DataFrame, file_column: str = "source_file") -> DataFrame:
    """The first and last month that file names hold, as dates in one row; both are null without rows."""
    first_day = F.to_date(F.concat(file_month(file_column), F.lit("-01")))
    return rows.agg(F.min(first_day).alias("first_month"), F.max(first_day).alias("last_month"))


def fare_index(trips: DataFrame, months: DataFrame) -> DataFrame:
    """Change of fares from month to month on routes driven in both, chained into an index that starts at 100.

    ``trips`` has ``month``, ``route`` and ``fare``; ``months`` has each ``month`` to report, as the first of the month. The change is the
    geometric mean of two: one weighs routes by their trips of the month before, the other by those of this month.
    """
    routes = trips.groupBy("route", "month").agg(F.count(F.lit(1)).alias("n1"), F.avg("fare").alias("f1"))
    earlier = Window.partitionBy("route").orderBy("month")
    both = routes.withColumns({"n0": F.lag("n1").over(earlier), "f0": F.lag("f1").over(earlier), "last": F.lag("month").over(earlier)})
    total = lambda n, f: F.sum(F.col(n) * F.col(f))
    changes = (
        both.where(F.col("last") == F.add_months("month", -1))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("common_routes"),
            F.sqrt(total("n0", "f1") / total("n0", "f0") * (total("n1", "f1") / total("n1", "f0"))).alias("fare_change"),
        )
    )
    so_far = F.sum(F.ln("fare_change")).over(Window.orderBy("month"))
    return months.join(changes, "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("month"),
        F.coalesce("common_routes", F.lit(0)).cast("bigint").alias("common_routes"),
        "fare_change",
        (100 * F.exp(F.coalesce(so_far, F.lit(0.0)))).alias("fare_index"),
    )


def like_for_like_fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride-hail price index over the months that files cover, free of shifts towards longer or shorter trips."""
    hv = read_feed(spark, data_dir, "fhvhv")
    period = file_period(hv).where("first_month IS NOT NULL")
    months = period.select(F.explode(F.expr("sequence(first_month, last_month, INTERVAL 1 MONTH)")).alias("month"))
    fare = F.col("base_passenger_fare")
    trips = hv.where((fare > 0) & (fare < float("inf")) & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).select(
        F.trunc(partition_date("pickup_datetime"), "month").alias("month"),
        F.struct("PULocationID", "DOLocationID").alias("route"),
        fare.alias("fare"),
    )
    return fare_index(trips.join(F.broadcast(months), "month", "left_semi"), months)


# ---------------------------------------------------------------- surges of demand

EARLIER_WEEKS = 8


def demand_surges(hours: DataFrame, first_day: Column, threshold: float = 3.0) -> DataFrame:
    """Hours with far more pickups than their zone usually has at that weekday and hour.

    ``hours`` has ``pickup_location_id``, ``pickup_hour`` and ``trips``, a row for each zone and hour with pickups. Usual is the median of the same hour in the
    eight weeks before; missing hours count as 0. The first eight weeks from ``first_day`` on are only looked back at.
    """
    if threshold <= 0:
        raise ValueError("threshold must be above 0, as hours without pickups have no row")
    day = F.date_diff(F.to_date("pickup_hour"), first_day)
    same_hour = Window.partitionBy("pickup_location_id", "_slot").orderBy("_week").rangeBetween(-EARLIER_WEEKS, -1)
    falling = F.sort_array(F.collect_list("trips").over(same_hour), asc=False)
    nth = lambda i: F.coalesce(F.get("_earlier", F.lit(i)), F.lit(0))
    usual = (nth(EARLIER_WEEKS // 2 - 1) + nth(EARLIER_WEEKS // 2)) / 2
    return (
        hours.withColumns({"_week": F.floor(day / 7), "_slot": F.pmod(day, F.lit(7)) * 24 + F.hour("pickup_hour")})
        .withColumn("_earlier", falling)
        .where(F.col("_week") >= EARLIER_WEEKS)
        .select("pickup_location_id", "pickup_hour", "trips", usual.alias("usual"))
        .withColumn("score", (F.col("trips") - F.col("usual")) / F.sqrt(F.col("usual") + 1))
        .where(F.col("score") >= threshold)
    )


def zone_demand_surges(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Events and disruptions, seen as unusual numbers of pickups over all services in a zone and hour."""
    files = None
    for feed in ("fhvhv", "yellow", "green"):
        names = read_feed(spark, data_dir, feed).select("source_file")
        files = names if files is None else files.union(names)
    period = F.broadcast(file_period(files))
    hours = (
        union_services(spark, data_dir)
        .where("pickup_location_id IS NOT NULL")
        .groupBy("pickup_location_id", clock_hour("pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    day = F.to_date("pickup_hour")
    within = hours.join(period, (day >= F.col("first_month")) & (day <= F.last_day("last_month")))
    return demand_surges(within, F.col("first_month"), threshold)


# ---------------------------------------------------------------- the same in SQL

DASHBOARD_CUBE_MONTHLY_SQL = f"""
WITH named AS (
  SELECT strftime(h.pickup_datetime, '%Y-%m') AS pickup_month,
         CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber' WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS company,
         p.borough AS pickup_borough, d.borough AS dropoff_borough, base_passenger_fare AS fare,
         CASE WHEN regexp_full_match(trim(dispatching_base_num, 'B'), ' *[0-9]+ *')
              THEN TRY_CAST(trim(trim(dispatching_base_num, 'B')) AS BIGINT) END AS base,
         coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(bcf, 0) + coalesce(sales_tax, 0)
           + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(tips, 0) AS paid
  FROM hv_trips h
  LEFT JOIN zone_lookup p ON h.PULocationID = p.locationid
  LEFT JOIN zone_lookup d ON h.DOLocationID = d.locationid
  WHERE dispatching_base_num IS NOT NULL
)
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in CUBE_DIMENSIONS)}) AS grouped_by,
       {", ".join(CUBE_DIMENSIONS)}, count(*) AS trips, sum(paid) AS revenue,
       quantile_disc(fare, 0.5) AS median_fare, count(DISTINCT base) AS active_bases
FROM named GROUP BY CUBE ({", ".join(CUBE_DIMENSIONS)}) HAVING count(*) > 0
"""


def _drift_sql(feed: str, column: str) -> str:
    return f"""
SELECT '{feed}' AS feed, '{column}' AS column_name, m.month AS file_month, m.previous AS previous_month,
       m.filled / m.n AS filled_share, m.previous_filled / m.previous_n AS previous_filled_share,
       (SELECT max(abs(now / m.filled - before / m.previous_filled)) FROM (
          SELECT sum(count(*) FILTER (t.month = m.month)) OVER (ORDER BY v) AS now,
                 sum(count(*) FILTER (t.month = m.previous)) OVER (ORDER BY v) AS before
          FROM (SELECT {column}::DOUBLE AS v, regexp_extract(source_file, '\\d{{4}}-\\d{{2}}') AS month FROM {FEEDS[feed].table}) t
          WHERE v IS NOT NULL AND t.month IN (m.month, m.previous) GROUP BY v)
        WHERE m.filled > 0 AND m.previous_filled > 0) AS distance
FROM (SELECT month, n, filled, lag(month) OVER o AS previous, lag(n) OVER o AS previous_n, lag(filled) OVER o AS previous_filled
      FROM (SELECT regexp_extract(source_file, '\\d{{4}}-\\d{{2}}') AS month, count(*) AS n, count({column}) AS filled
            FROM {FEEDS[feed].table} GROUP BY 1) WINDOW o AS (ORDER BY month)) m
WHERE m.previous IS NOT NULL"""


VALUE_DRIFT_MONTHLY_SQL = "\nUNION ALL".join(
    _drift_sql(feed, f.name) for feed, spec in FEEDS.items() for f in spec.schema.fields if isinstance(f.dataType, (T.LongType, T.DoubleType))
)

LIKE_FOR_LIKE_FARE_INDEX_SQL = """
WITH months AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS month
  FROM (SELECT strptime(regexp_extract(source_file, '\\d{4}-\\d{2}'), '%Y-%m') AS m FROM hv_trips)
), routes AS (
  SELECT date_trunc('month', pickup_datetime)::TIMESTAMP AS month, PULocationID AS a, DOLocationID AS b, count(*) AS n, avg(base_passenger_fare) AS f
  FROM hv_trips WHERE base_passenger_fare > 0 AND isfinite(base_passenger_fare) AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  GROUP BY ALL
), changes AS (
  SELECT m.month, count(y.n) AS common_routes,
         sqrt(sum(x.n * y.f) / sum(x.n * x.f) * (sum(y.n * y.f) / sum(y.n * x.f))) AS fare_change
  FROM months m
  LEFT JOIN (routes y JOIN routes x ON x.a = y.a AND x.b = y.b AND x.month = y.month - INTERVAL 1 MONTH)
    ON y.month = m.month AND x.month IN (SELECT month FROM months)
  GROUP BY m.month
)
SELECT strftime(month, '%Y-%m') AS month, common_routes, fare_change,
       100 * coalesce(product(fare_change) OVER (ORDER BY changes.month), 1) AS fare_index
FROM changes
"""

ZONE_DEMAND_SURGES_SQL = f"""
WITH period AS (
  SELECT min(m) AS first_day, max(m) + INTERVAL 1 MONTH AS after
  FROM (SELECT strptime(regexp_extract(source_file, '\\d{{4}}-\\d{{2}}'), '%Y-%m') AS m
        FROM (SELECT source_file FROM hv_trips UNION ALL SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM green_trips))
), hours AS (
  SELECT pickup_location_id AS zone, date_trunc('hour', pickup_datetime) AS hour, count(*) AS trips
  FROM ({UNION_SERVICES_SQL}), period
  WHERE pickup_location_id IS NOT NULL AND pickup_datetime >= first_day AND pickup_datetime < after GROUP BY ALL
), compared AS (
  SELECT h.zone, h.hour, h.trips, median(coalesce(e.trips, 0)) AS usual
  FROM (SELECT *, unnest(range(1, 9)) AS k FROM hours) h
  LEFT JOIN hours e ON e.zone = h.zone AND e.hour = h.hour - to_days(7 * h.k::INTEGER)
  GROUP BY ALL
)
SELECT zone AS pickup_location_id, hour AS pickup_hour, trips, usual, (trips - usual) / sqrt(usual + 1) AS score
FROM compared, period WHERE hour >= first_day + INTERVAL 56 DAY AND (trips - usual) / sqrt(usual + 1) >= 3
"""
