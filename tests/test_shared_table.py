"""Loads of several kinds into one table, and results that do not depend on how files are split."""

from __future__ import annotations

import datetime as dt

import pytest

from cabflow.functions.calendar import clock_hour
from cabflow.functions.cleaning import parse_base_number
from cabflow.operators.sinks import append_partitioned
from cabflow.operators.sketches import bernoulli_sample
from cabflow.plans import insights, loads, marts, staging
from cabflow.streaming.ingest import append_writer, ingest_landed_files


def test_batch_and_stream_share_the_all_months_table(spark, small_dir, tmp_path):
    rows = loads.read_feed(spark, small_dir, "fhvhv")
    names = sorted(r.source_file for r in rows.select("source_file").distinct().collect())[:3]
    month = {n: rows.where(rows.source_file == n) for n in names}
    table, landing, checkpoint = (str(tmp_path / x) for x in ("table", "landing", "checkpoint"))
    append_partitioned(month[names[0]].drop("source_file"), table, "pickup_datetime")
    month[names[1]].coalesce(1).write.partitionBy("source_file").parquet(landing)
    ingest_landed_files(spark, landing, table, checkpoint)
    append_partitioned(month[names[2]].drop("source_file"), table, "pickup_datetime")
    total = sum(m.count() for m in month.values())
    assert spark.read.parquet(table).count() == total
    append_writer(table, checkpoint)(month[names[1]], 0)  # the first batch again, as after a failure
    assert spark.read.parquet(table).count() == total


def test_a_sample_is_the_same_however_files_are_split(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(40_000).repartition(6).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append({r.id for r in bernoulli_sample(spark.read.parquet(path), 0.05, 3).collect()})
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and 1700 < len(found[0]) < 2300


def test_clock_hour_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ '2021-03-14 02:30:15.25' AS t").select(clock_hour("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.h == dt.datetime(2021, 3, 14, 2)


def test_a_line_feed_after_a_base_number_is_no_number(spark):
    rows = spark.createDataFrame([("B02510",), ("B02510\n",), (" 7 ",)], "b string").select(parse_base_number("b").alias("n"))
    assert [r.n for r in rows.collect()] == [2510, None, 7]


def test_a_preview_leaves_the_published_facts(spark, small_dir):
    full = staging.build_trip_facts(spark, small_dir).count()
    assert staging.preview_trip_facts(spark, small_dir).count() == 100
    assert spark.table("fact_trips").count() == full


@pytest.mark.parametrize("trips", [19, 30, 300])
def test_tenfold_fares_stand_out_on_routes_of_any_size(spark, trips):
    at = dt.datetime(2021, 5, 1)
    row = lambda route, k: (at, route, 9, 1.0 + k % 7, 300.0 + 60 * (k % 5), 5.0 + 2 * (1 + k % 7) + (k * 37 % 11) / 10)
    rows = [row(1, k) for k in range(3000)] + [row(2, k) for k in range(trips)]
    planted = [(at, 2, 9, 3.0, 400.0, 110.0), (at, 2, 9, 4.0, 420.0, 130.0)]
    schema = "pickup_datetime timestamp_ntz, pickup_location_id bigint, dropoff_location_id bigint, miles double, seconds double, fare double"
    found = insights.score_fare_anomalies(spark.createDataFrame(rows + planted, schema)).collect()
    assert sorted(r.fare for r in found) == [110.0, 130.0]


def test_bases_start_stop_and_return(spark):
    day = lambda m, y=2020: dt.datetime(y, m, 5)
    file = lambda m: f"fhvhv_tripdata_2020-{m:02d}.parquet"
    rows = [("B1", day(1), file(1)), ("B1", day(2), file(2)), ("B1", day(2), file(2)), ("B1", day(4), file(4))]
    rows += [("B2", day(3), file(4)), ("B2", day(1, 2037), file(4)), (None, day(2), file(2)), ("b3", day(2), file(2))]
    trips = spark.createDataFrame(rows, "dispatching_base_num string, pickup_datetime timestamp_ntz, source_file string")
    assert sorted(map(tuple, marts.base_churn(trips).collect())) == [
        (1, "2020-03", "stopped", "2020-01", "2020-04"),
        (1, "2020-04", "started", "2020-01", "2020-04"),
        (2, "2020-03", "started", "2020-03", "2020-03"),
        (2, "2020-04", "stopped", "2020-03", "2020-03"),
    ]


def test_month_loads_from_the_command_line_fill_one_table(spark, small_dir, tmp_path):
    from cabflow import cli

    table = str(tmp_path / "all")
    months = ["2021-03", "2021-04"]
    for m in months:
        cli.run(spark, "load_hv_month_append", small_dir, table=table, months=(m,))
    names = [f"fhvhv_tripdata_{m}.parquet" for m in months]
    assert spark.read.parquet(table).count() == loads.read_feed(spark, small_dir, "fhvhv").where(f"source_file in {tuple(names)}").count()
