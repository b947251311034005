"""The monthly extract, value shifts, fare index and demand surges against their SQL statements and small cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.plans import trends
from tests.compare import assert_same, duck

JOBS = ["dashboard_cube_monthly", "value_drift_monthly", "like_for_like_fare_index", "zone_demand_surges"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(trends, name)(spark, data_dir), duck(data_dir), getattr(trends, name.upper() + "_SQL"))


def test_value_drift_skips_missing_months_and_orders_nan_last(spark):
    nan = float("nan")
    rows = [("2021-01", 1.0), ("2021-01", 2.0), ("2021-03", 2.0), ("2021-03", nan), ("2021-04", None), ("2021-05", 1.0)]
    found = trends.value_drift(spark.createDataFrame(rows, "source_file string, x double")).collect()
    assert {r.file_month: (r.previous_month, r.filled_share, r.distance) for r in found} == {
        "2021-03": ("2021-01", 1.0, 0.5),
        "2021-04": ("2021-03", 0.0, None),
        "2021-05": ("2021-04", 1.0, None),
    }
    scaled = [(m, x and x * 7) for m, x in rows]
    again = trends.value_drift(spark.createDataFrame(scaled, "source_file string, x double")).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_fare_index_ignores_a_shift_between_routes(spark):
    january, february, march = (dt.date(2021, m, 1) for m in (1, 2, 3))
    trips = [(january, "short", 10.0)] * 5 + [(january, "long", 50.0), (february, "short", 10.0)] + [(february, "long", 50.0)] * 9
    months = spark.createDataFrame([(january,), (february,), (march,)], "month date")
    found = trends.fare_index(spark.createDataFrame(trips, "month date, route string, fare double"), months).collect()
    assert {r.month: (r.common_routes, r.fare_change, round(r.fare_index, 9)) for r in found} == {
        "2021-01": (0, None, 100.0),
        "2021-02": (2, 1.0, 100.0),
        "2021-03": (0, None, 100.0),
    }


def test_demand_surges_count_missing_hours_as_zero(spark):
    start = dt.datetime(2021, 1, 1, 18)
    # Zone 1 has pickups in four of the eight weeks before its busy hour, zone 2 in all of them.
    rows = [(1, start + dt.timedelta(weeks=k), 10) for k in (0, 2, 4, 6)] + [(2, start + dt.timedelta(weeks=k), 10) for k in range(8)]
    rows += [(z, start + dt.timedelta(weeks=8), 20) for z in (1, 2)]
    hours = spark.createDataFrame(rows, "pickup_location_id bigint, pickup_hour timestamp_ntz, trips bigint")
    found = trends.demand_surges(hours, F.lit(dt.date(2021, 1, 1)), 3.0).collect()
    assert {r.pickup_location_id: r.usual for r in found} == {1: 5.0, 2: 10.0}
    with pytest.raises(ValueError):
        trends.demand_surges(hours, F.lit(dt.date(2021, 1, 1)), 0.0)
