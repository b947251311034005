"""Demand forecast, fare anomalies and the dashboard figures.

These jobs have no single right answer; each is built for its purpose and
checked against held-out data or planted cases in the tests.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import exact_total, pickup_month
from cabflow.plans.loads import newest_month
from cabflow.plans.marts import staged
from cabflow.plans.staging import TRIP_FACTS_SQL, trip_facts_view

# ---------------------------------------------------------------- demand forecast

FORECAST_WINDOW_MONTHS = 3


def _month_start(month: str):
    return F.to_date(F.lit(f"{month}-01"))


def forecast_zone_hour(trips: DataFrame, last_month: str, window_months: int = FORECAST_WINDOW_MONTHS) -> DataFrame:
    """Expected pickups per zone, weekday and hour in the month after ``last_month``.

    ``trips`` has pickup_location_id and pickup_datetime. The expectation for
    a (zone, weekday, hour) slot is its trips in the last ``window_months``
    months divided by the number of calendar dates of that weekday in the
    window, so a single quiet month does not silence a zone. Hours without trips
    count as zero.
    """
    end = F.add_months(_month_start(last_month), 1)
    start = F.add_months(end, -window_months)
    recent = trips.where(
        F.col("pickup_location_id").isNotNull()
        & (F.to_date("pickup_datetime") >= start)
        & (F.to_date("pickup_datetime") < end)
    )
    slots = recent.groupBy(
        "pickup_location_id",
        (F.weekday("pickup_datetime") + 1).alias("day_of_week"),
        F.hour("pickup_datetime").alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("_trips"))
    spark = trips.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(start, F.date_sub(end, 1))).alias("d"))
    window_days = days.groupBy((F.weekday("d") + 1).alias("day_of_week")).agg(F.count(F.lit(1)).alias("_days"))
    target = spark.range(1).select(F.explode(F.sequence(end, F.date_sub(F.add_months(end, 1), 1))).alias("d"))
    target_days = target.groupBy((F.weekday("d") + 1).alias("day_of_week")).agg(F.count(F.lit(1)).alias("_target_days"))
    per_slot = slots.join(F.broadcast(window_days), "day_of_week").join(F.broadcast(target_days), "day_of_week")
    expected = F.col("_trips") / F.col("_days")
    return per_slot.select(
        "pickup_location_id",
        F.date_format(end, "yyyy-MM").alias("forecast_month"),
        F.col("day_of_week").cast("int"),
        F.col("hour_of_day").cast("int"),
        expected.alias("expected_trips_per_day"),
        (expected * F.col("_target_days")).alias("expected_trips_in_month"),
    )


def demand_forecast_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's expected hourly pickups per zone, from the newest three months of history."""
    trips = staged(spark, data_dir).select(F.col("PickUp_LocationID").alias("pickup_location_id"), "pickup_datetime")
    return forecast_zone_hour(trips, newest_month(spark, data_dir))


# ---------------------------------------------------------------- fare anomalies

ANOMALY_THRESHOLD = 4.0
# How many trips weigh as much as a route's own: its centre and spread lean on all trips by that much.
PRIOR_TRIPS = 20


def score_fare_anomalies(trips: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Trips whose fare is unusual for their distance, duration and route.

    ``trips`` has pickup_datetime, pickup_location_id, dropoff_location_id,
    miles, seconds and fare. A least-squares fare model on miles and minutes
    (normal equations, one distributed aggregation) gives the expected fare;
    residuals are measured from their route's median in units of its quartile
    distance, which the anomalies themselves hardly move. Both lean towards those of all trips, the
    more so the fewer trips a route has. Trips
    with |score| >= ``threshold`` are returned, highest first per route.
    """
    data = trips.withColumn("minutes", F.col("seconds") / 60.0)
    features = VectorAssembler(inputCols=["miles", "minutes"], outputCol="features").transform(data)
    model = LinearRegression(featuresCol="features", labelCol="fare", solver="normal", regParam=0.0).fit(features)
    a, (b, c) = model.intercept, model.coefficients.toArray()
    expected = F.lit(a) + F.lit(b) * F.col("miles") + F.lit(c) * F.col("minutes")
    scored = data.withColumn("expected_fare", expected).withColumn("residual", F.col("fare") - F.col("expected_fare"))
    quartiles = F.percentile_approx("residual", [0.25, 0.5, 0.75], 10_000)
    low, middle, high = scored.agg(quartiles).first()[0] or (0.0, 0.0, 0.0)
    route = ["pickup_location_id", "dropoff_location_id"]
    stats = scored.groupBy(*route).agg(F.count(F.lit(1)).alias("_n"), quartiles.alias("_q"))
    cond = [scored[k].eqNullSafe(stats[k]) for k in route]
    joined = scored.join(stats, cond, "left").drop(*[stats[k] for k in route])
    own = F.col("_n") / (F.col("_n") + PRIOR_TRIPS)
    mean = own * F.col("_q")[1] + (1 - own) * F.lit(middle)
    # The quartiles of a normal distribution lie 1.349 standard deviations apart.
    spread = (own * (F.col("_q")[2] - F.col("_q")[0]) + (1 - own) * F.lit(high - low)) / 1.349
    out = joined.withColumn("anomaly_score", F.try_divide(F.col("residual") - mean, spread))
    return out.where(F.abs("anomaly_score") >= threshold).select(
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "miles",
        "seconds",
        "fare",
        "expected_fare",
        "anomaly_score",
    )


def fare_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips with a fare far from what their distance, duration and route predict."""
    s = staged(spark, data_dir).where(
        (F.col("base_passenger_fare") > 0) & (F.col("trip_miles") > 0) & (F.col("trip_time") > 0)
    )
    trips = s.select(
        "pickup_datetime",
        F.col("PickUp_LocationID").alias("pickup_location_id"),
        F.col("DropOff_LocationID").alias("dropoff_location_id"),
        F.col("trip_miles").cast("double").alias("miles"),
        F.col("trip_time").cast("double").alias("seconds"),
        F.col("base_passenger_fare").cast("double").alias("fare"),
    )
    return score_fare_anomalies(trips)


# ---------------------------------------------------------------- dashboard figures

# Figures of the dashboard, each a grouping of the trip facts.
DASHBOARD_FIGURES = [
    ("trips_by_month", ["pickup_month"]),
    ("trips_by_pickup_borough", ["pickup_borough"]),
    ("trips_by_dropoff_borough", ["dropoff_borough"]),
    ("trips_by_hour", ["hour_of_day"]),
    ("borough_by_month", ["pickup_borough", "pickup_month"]),
    ("shared_requests_by_month", ["pickup_month", "shared_request_flag"]),
]
_DIMENSIONS = ["pickup_month", "pickup_borough", "dropoff_borough", "hour_of_day", "shared_request_flag"]


def _figure_gid(cols: list[str]) -> int:
    """The grouping id of a figure: one bit per dimension it does not group by, first dimension highest."""
    return sum(1 << (len(_DIMENSIONS) - 1 - i) for i, d in enumerate(_DIMENSIONS) if d not in cols)


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures behind the trip dashboard, all from one grouping-sets pass over the facts.

    One row per figure and group: trips, rider revenue, mean miles and mean
    fare. Dimensions a figure does not use are NULL; ``figure`` names it.
    """
    facts = trip_facts_view(spark, data_dir).select(
        pickup_month("pickup_datetime").alias("pickup_month"),
        F.col("PickUp_Borough").alias("pickup_borough"),
        F.col("DropOff_Borough").alias("dropoff_borough"),
        F.hour("pickup_datetime").alias("hour_of_day"),
        "shared_request_flag",
        exact_total().alias("_revenue"),
        "trip_miles",
        "base_passenger_fare",
    )
    sets = [[F.col(c) for c in cols] for _, cols in DASHBOARD_FIGURES]
    grouped = facts.groupingSets(sets, *_DIMENSIONS).agg(
        F.grouping_id(*_DIMENSIONS).alias("_gid"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("_revenue").cast("double").alias("revenue"),
        (F.sum("trip_miles").cast("double") / F.count("trip_miles")).alias("avg_miles"),
        (F.sum("base_passenger_fare").cast("double") / F.count("base_passenger_fare")).alias("avg_fare"),
    )
    name = None
    for figure, cols in DASHBOARD_FIGURES:
        gid = _figure_gid(cols)
        name = F.when(F.col("_gid") == gid, F.lit(figure)) if name is None else name.when(F.col("_gid") == gid, F.lit(figure))
    return grouped.select(name.alias("figure"), *_DIMENSIONS, "trips", "revenue", "avg_miles", "avg_fare")


_FIGURE_CASES = " ".join(f"WHEN {_figure_gid(cols)} THEN '{name}'" for name, cols in DASHBOARD_FIGURES)
_FIGURE_SETS = ", ".join("(" + ", ".join(cols) + ")" for _, cols in DASHBOARD_FIGURES)
_DIMENSION_LIST = ", ".join(_DIMENSIONS)

DASHBOARD_CHARTS_SQL = f"""
WITH f AS ({TRIP_FACTS_SQL}),
g AS (
  SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, PickUp_Borough AS pickup_borough,
         DropOff_Borough AS dropoff_borough, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
         shared_request_flag,
         coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(black_car_fund, 0) + coalesce(sales_tax, 0)
         + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(tips, 0) AS rev,
         trip_miles, base_passenger_fare
  FROM f
)
SELECT CASE GROUPING({_DIMENSION_LIST}) {_FIGURE_CASES} END AS figure, {_DIMENSION_LIST},
       count(*) AS trips, CAST(sum(rev) AS DOUBLE) AS revenue,
       CAST(sum(trip_miles) AS DOUBLE) / count(trip_miles) AS avg_miles,
       CAST(sum(base_passenger_fare) AS DOUBLE) / count(base_passenger_fare) AS avg_fare
FROM g GROUP BY GROUPING SETS ({_FIGURE_SETS})
"""
