"""Every mart against its SQL statement, on the small tables and on the odd rows."""

from __future__ import annotations

import pytest

from cabflow.plans import marts
from tests.compare import assert_same, duck

CASES = [
    (marts.union_services, marts.UNION_SERVICES_SQL),
    (marts.hourly_pickups_by_zone, marts.HOURLY_PICKUPS_BY_ZONE_SQL),
    (marts.borough_flow_matrix, marts.BOROUGH_FLOW_MATRIX_SQL),
    (marts.top_pickup_zones_monthly, marts.TOP_PICKUP_ZONES_MONTHLY_SQL),
    (marts.shared_ride_match_rate, marts.SHARED_RIDE_MATCH_RATE_SQL),
    (marts.wav_service_rate, marts.WAV_SERVICE_RATE_SQL),
    (marts.wait_time_by_zone, marts.WAIT_TIME_BY_ZONE_SQL),
    (marts.speed_by_hour_borough, marts.SPEED_BY_HOUR_BOROUGH_SQL),
    (marts.rolling_7day_zone_trips, marts.ROLLING_7DAY_ZONE_TRIPS_SQL),
    (marts.base_activity_monthly, marts.BASE_ACTIVITY_MONTHLY_SQL),
    (marts.busiest_hour_per_zone, marts.BUSIEST_HOUR_PER_ZONE_SQL),
    (marts.zone_revenue_rank_in_borough, marts.ZONE_REVENUE_RANK_IN_BOROUGH_SQL),
    (marts.daily_trips_by_service, marts.DAILY_TRIPS_BY_SERVICE_SQL),
    (marts.month_over_month_growth, marts.MONTH_OVER_MONTH_GROWTH_SQL),
    (marts.trip_distance_histogram, marts.TRIP_DISTANCE_HISTOGRAM_SQL),
    (marts.weekday_hour_profile, marts.WEEKDAY_HOUR_PROFILE_SQL),
    (marts.company_monthly_summary, marts.COMPANY_MONTHLY_SUMMARY_SQL),
    (marts.airport_trip_summary, marts.AIRPORT_TRIP_SUMMARY_SQL),
    (marts.congestion_surcharge_daily, marts.CONGESTION_SURCHARGE_DAILY_SQL),
    (marts.cross_service_market_share, marts.CROSS_SERVICE_MARKET_SHARE_SQL),
    (marts.tip_rate_by_payment_type, marts.TIP_RATE_BY_PAYMENT_TYPE_SQL),
    (marts.monthly_zone_revenue_frame, marts.MONTHLY_ZONE_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_revenue_mart_is_stored_and_checked(spark, small_dir, odd_dir, tmp_path):
    stored = marts.write_monthly_zone_revenue(spark, small_dir, str(tmp_path / "mart"))
    assert_same(stored, duck(small_dir), marts.MONTHLY_ZONE_REVENUE_SQL)
    # The odd tables carry taxi rows whose total is NULL in every row of a group.
    with pytest.raises(ValueError):
        marts.write_monthly_zone_revenue(spark, odd_dir, str(tmp_path / "odd_mart"))


def test_zone_pair_travel_time_matches_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(marts.zone_pair_travel_time(spark, d), duck(d), marts.ZONE_PAIR_TRAVEL_TIME_SQL)


@pytest.mark.parametrize("name", ["driver_pay_per_hour", "airport_wait_by_hour"])
def test_added_marts_match_sql(spark, small_dir, odd_dir, name):
    for d in (small_dir, odd_dir):
        assert_same(getattr(marts, name)(spark, d), duck(d), getattr(marts, name.upper() + "_SQL"))
