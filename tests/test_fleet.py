"""Trips in time against minute-by-minute and pair-by-pair counts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from cabflow.plans import fleet
from tests.compare import assert_same, duck

START = dt.datetime(2021, 3, 30, 22)


@pytest.fixture(scope="module")
def rides():
    """Short trips, trips of days, trips from and to full hours, and trips that end before they start."""
    rng, rows = random.Random(8), []
    for _ in range(260):
        begin = START + dt.timedelta(minutes=rng.choice([rng.randrange(0, 9000), 60 * rng.randrange(150), rng.randrange(80)]))
        rows.append((rng.choice("ab"), begin, begin + dt.timedelta(minutes=rng.choice([-5, 0, 7, 20, 60, 61, 1440, 4000]))))
    return rows + [("c", START, START + dt.timedelta(days=3, minutes=1)), ("d", START, START)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (fleet.fleet_in_use_daily, fleet.FLEET_IN_USE_DAILY_SQL),
        (fleet.trip_chain_gaps, fleet.TRIP_CHAIN_GAPS_SQL),
        (fleet.poolable_trips_by_route, fleet.POOLABLE_TRIPS_BY_ROUTE_SQL),
    ],
    ids=["fleet", "gaps", "pools"],
)
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)


def test_trips_under_way(spark, rides):
    minutes = Counter()
    for who, begin, end in rides:
        while begin < end:
            minutes[who, begin] += 1
            begin += dt.timedelta(minutes=1)
    days = defaultdict(list)
    for (who, at), n in minutes.items():
        days[who, at.date()].append((-n, at))
    want = {k: (-min(v)[0], min(v)[1], round(sum(-n for n, _ in v) / 60, 9)) for k, v in days.items()}
    trips = spark.createDataFrame(rides, "who string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = fleet.trips_under_way(trips, "who").collect()
    assert {(r.who, r.service_date): (r.peak_trips, r.peak_at, round(r.engaged_hours, 9)) for r in found} == want
    assert len(found) == len(want) and ("c", dt.date(2021, 4, 1)) in want
    assert fleet.trips_under_way(trips.limit(0), "who").count() == 0


def test_next_pickups(spark, rides):
    want = Counter()
    for who, begin, end in rides:
        if end > begin:
            want[who, end, min((b for w, b, _ in rides if w == who and b >= end), default=None)] += 1
    trips = spark.createDataFrame(rides, "who string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert {(r.who, r["at"], r.next): r.n for r in fleet.next_pickups(trips, "who").collect()} == want


@pytest.mark.parametrize("minutes", [1, 10, 90])
def test_poolable_trips(spark, rides, minutes):
    want = {}
    for route in "abcd":
        times = [b for w, b, _ in rides if w == route]
        near = [sum(abs(a - b) <= dt.timedelta(minutes=minutes) for b in times) > 1 for a in times]
        want[route] = (len(times), sum(near))
    trips = spark.createDataFrame(rides, "who string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert {r.who: (r.trips, r.poolable) for r in fleet.poolable_trips(trips, ["who"], minutes).collect()} == want


def test_equal_rows_are_one_trip(spark):
    rows = [("a", None, "N"), ("a", "N", None), ("a", None, "N"), ("b", None, None)]
    found = fleet.distinct_trips(spark.createDataFrame(rows, "who string, x string, y string"), ["who"]).collect()
    assert sorted(r.who for r in found) == ["a", "a", "b"]
