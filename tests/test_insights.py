"""Forecast accuracy on a held-out month, planted fare anomalies, and dashboard totals."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from cabflow.plans import insights, marts


def test_forecast_beats_flat_baseline_on_a_held_out_month(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    trips = marts.staged(spark, d).select(F.col("PickUp_LocationID").alias("pickup_location_id"), "pickup_datetime")
    fc = insights.forecast_zone_hour(trips, "2022-06")
    actual = (
        trips.where((F.col("pickup_datetime") >= F.lit("2022-07-01").cast("timestamp_ntz")) & (F.col("pickup_datetime") < F.lit("2022-08-01").cast("timestamp_ntz")))
        .where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    predicted = fc.groupBy("pickup_location_id").agg(F.sum("expected_trips_in_month").alias("predicted"))
    both = actual.join(predicted, "pickup_location_id", "full").fillna(0.0, ["actual", "predicted"])
    flat = both.agg(F.avg("actual")).first()[0]
    mae = both.agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]
    base = both.agg(F.avg(F.abs(F.col("actual") - F.lit(flat)))).first()[0]
    assert fc.select("forecast_month").distinct().first()[0] == "2022-07"
    assert mae < base


def test_planted_fare_anomalies_are_found(spark):
    # Trips made up for the test: fares follow 3 + 2/mile + 0.5/minute with small noise,
    # and five trips charge ten times the usual fare.
    rng = random.Random(1)
    rows = []
    start = dt.datetime(2022, 1, 1)
    for i in range(4000):
        miles = rng.uniform(0.5, 15)
        secs = miles * rng.uniform(150, 250)
        fare = 3 + 2 * miles + 0.5 * secs / 60 + rng.gauss(0, 1)
        route = (rng.randint(1, 5), rng.randint(1, 5))
        rows.append((start + dt.timedelta(minutes=i), route[0], route[1], miles, secs, fare))
    planted = {10, 500, 1500, 2500, 3999}
    rows = [r[:5] + (r[5] * 10,) if i in planted else r for i, r in enumerate(rows)]
    rows.append((start, None, 3, 2.0, 600.0, 3 + 4 + 5.0))
    df = spark.createDataFrame(
        rows, "pickup_datetime timestamp_ntz, pickup_location_id long, dropoff_location_id long, miles double, seconds double, fare double"
    )
    flagged = insights.score_fare_anomalies(df).collect()
    found = {r.pickup_datetime for r in flagged}
    assert {start + dt.timedelta(minutes=i) for i in planted} <= found
    assert len(flagged) <= len(planted) + 10


def test_dashboard_totals_agree_across_figures(spark, small_dir):
    charts = insights.dashboard_charts(spark, small_dir)
    total = marts.staged(spark, small_dir).count()
    per_figure = {r.figure: r.t for r in charts.groupBy("figure").agg(F.sum("trips").alias("t")).collect()}
    assert set(per_figure) == {f for f, _ in insights.DASHBOARD_FIGURES}
    assert all(v == total for v in per_figure.values())


def test_dashboard_matches_sql(spark, small_dir, odd_dir):
    from tests.compare import assert_same, duck

    for d in (small_dir, odd_dir):
        assert_same(insights.dashboard_charts(spark, d), duck(d), insights.DASHBOARD_CHARTS_SQL)
