"""Approximate summaries checked against exact brute-force answers within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cabflow.plans import explore
from cabflow.sources import read_feed


def test_distinct_bases_within_five_percent(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        hv = read_feed(spark, d, "fhvhv")
        exact = {
            r.pickup_date: r.n
            for r in hv.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.countDistinct("dispatching_base_num").alias("n"))
            .collect()
        }
        got = {r.pickup_date: r.active_bases for r in explore.approx_distinct_bases_daily(spark, d).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[k] - exact[k]) <= round(0.05 * exact[k]) for k in exact)


def test_fare_quantiles_within_rank_tolerance(spark, odd_dir):
    hv = read_feed(spark, odd_dir, "fhvhv").where(F.col("base_passenger_fare").isNotNull())
    fares = {}
    for r in hv.select("PULocationID", "base_passenger_fare").collect():
        fares.setdefault(r.PULocationID, []).append(r.base_passenger_fare)
    for r in explore.approx_fare_quantiles_by_zone(spark, odd_dir).collect():
        values = sorted(fares[r.pickup_location_id])
        n = len(values)
        assert r.trips == n
        tol = max(1, math.ceil(0.01 * n))
        for p, v in ((0.5, r.fare_p50), (0.9, r.fare_p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_top_routes_bounds(spark, odd_dir):
    hv = read_feed(spark, odd_dir, "fhvhv")
    n = hv.count()
    exact = {
        (r.PULocationID, r.DOLocationID): r.c
        for r in hv.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("c"))
        .collect()
    }
    got = {(r.pickup_location_id, r.dropoff_location_id): r.est_trips for r in explore.approx_top_routes(spark, odd_dir).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.006 * n)
    assert all(exact[k] >= 0.004 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_sample_is_a_repeatable_sub_multiset_with_binomial_counts(spark, odd_dir):
    hv = read_feed(spark, odd_dir, "fhvhv")
    first = explore.sample_trips(spark, odd_dir, 0.01, 7)
    second = explore.sample_trips(spark, odd_dir, 0.01, 7)
    assert first.columns == hv.columns
    assert first.exceptAll(hv).count() == 0
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    sizes = {r.source_file: r.n for r in hv.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.source_file: r.k for r in first.groupBy("source_file").agg(F.count(F.lit(1)).alias("k")).collect()}
    for f, n in sizes.items():
        k = kept.get(f, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_top_routes_match_sql(spark, small_dir):
    from tests.compare import assert_same, duck

    assert_same(explore.approx_top_routes(spark, small_dir), duck(small_dir), explore.APPROX_TOP_ROUTES_SQL)
