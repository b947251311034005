"""Loads, backfill, refresh, landing and rebuilds: results and rerun laws."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from cabflow.operators.sinks import backfill_months, overwrite_partitions, replace_partitioned
from cabflow.plans import loads, staging
from cabflow.sources import read_feed
from tests.compare import assert_same, duck

CASES = [
    (loads.load_hv_month_append, loads.LOAD_HV_MONTH_APPEND_SQL),
    (loads.load_hv_month_direct, loads.LOAD_HV_MONTH_DIRECT_SQL),
    (loads.load_hv_month_table, loads.LOAD_HV_MONTH_TABLE_SQL),
    (loads.backfill_hv_months, loads.BACKFILL_HV_MONTHS_SQL),
    (loads.refresh_hv_partitions, loads.REFRESH_HV_PARTITIONS_SQL),
    (loads.land_hv_raw_months, loads.LAND_HV_RAW_MONTHS_SQL),
    (loads.relayout_fhv_files, loads.RELAYOUT_FHV_FILES_SQL),
    (loads.yellow_trips_table, loads.YELLOW_TRIPS_TABLE_SQL),
    (loads.green_trips_table, loads.GREEN_TRIPS_TABLE_SQL),
    (loads.fhv_trips_table, loads.FHV_TRIPS_TABLE_SQL),
    (loads.write_clustered_trip_facts, staging.TRIP_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_append_twice_doubles_rows(spark, small_dir, tmp_path):
    table = str(tmp_path / "all")
    once = loads.load_month_append(spark, small_dir, "2021-06", table).count()
    twice = loads.load_month_append(spark, small_dir, "2021-06", table).count()
    assert once > 0 and twice == 2 * once


def test_unknown_month_appends_nothing(spark, small_dir, tmp_path):
    table = str(tmp_path / "all")
    loads.load_month_append(spark, small_dir, "2021-06", table)
    before = spark.read.parquet(table).count()
    assert loads.load_month_append(spark, small_dir, "1999-01", table).count() == before


def test_month_table_refuses_to_overwrite(spark, small_dir, tmp_path):
    root = str(tmp_path)
    first = loads.load_month_table(spark, small_dir, "2020-03", root).count()
    with pytest.raises(Exception):
        loads.load_month_table(spark, small_dir, "2020-03", root)
    assert spark.read.parquet(str(tmp_path / "fhvhv_trips_2020_03")).count() == first


def _multiset(df):
    return df.groupBy(*df.columns).count()


def test_backfill_twice_and_after_a_stop_equals_one_clean_run(spark, small_dir, tmp_path):
    rows = read_feed(spark, small_dir, "fhvhv")
    clean = str(tmp_path / "clean")
    backfill_months(spark, rows, clean, "2019-02", "2022-10")
    backfill_months(spark, rows, clean, "2019-02", "2022-10")
    want = loads.read_monthly_table(spark, clean)
    # A first run that committed some months' data but stopped before marking them.
    resumed = str(tmp_path / "resumed")
    partial = rows.where(F.col("source_file") < "fhvhv_tripdata_2020-06.parquet")
    partial = partial.withColumn("source_month", F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)).drop("source_file")
    partial = partial.withColumn("pickup_date", F.to_date("pickup_datetime"))
    overwrite_partitions(partial, resumed, ["source_month", "pickup_date"])
    backfill_months(spark, rows, resumed, "2019-02", "2022-10")
    got = loads.read_monthly_table(spark, resumed)
    assert want.count() == rows.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_backfill_never_touches_months_outside_the_range(spark, small_dir, tmp_path):
    rows = read_feed(spark, small_dir, "fhvhv")
    table = str(tmp_path / "t")
    backfill_months(spark, rows, table, "2020-01", "2020-03")
    months = {r.source_month for r in loads.read_monthly_table(spark, table).select("source_month").distinct().collect()}
    assert months == {"2020-01", "2020-02", "2020-03"}


def test_refresh_keeps_other_partitions(spark, small_dir, tmp_path):
    table = str(tmp_path / "t")
    rows = read_feed(spark, small_dir, "fhvhv")
    backfill_months(spark, rows, table, "2019-02", "2022-10")
    before = loads.read_monthly_table(spark, table).where(F.col("source_month") != "2021-05")
    before_files = {p for p in glob.glob(str(tmp_path / "t" / "source_month=2021-04" / "*" / "*.parquet"))}
    loads.refresh_month(spark, small_dir, table, "2021-05")
    loads.refresh_month(spark, small_dir, table, "2021-05")
    after = loads.read_monthly_table(spark, table)
    assert after.count() == rows.count()
    others = after.where(F.col("source_month") != "2021-05")
    assert others.exceptAll(before).count() == 0 and before.exceptAll(others).count() == 0
    assert before_files == {p for p in glob.glob(str(tmp_path / "t" / "source_month=2021-04" / "*" / "*.parquet"))}


def test_landing_twice_gives_the_same_dataset(spark, small_dir, tmp_path):
    root = str(tmp_path / "raw")
    once = loads.land_hv_months(spark, small_dir, root)
    n = once.count()
    twice = loads.land_hv_months(spark, small_dir, root)
    assert twice.count() == n == read_feed(spark, small_dir, "fhvhv").count()


def test_relayout_twice_gives_the_same_dataset(spark, small_dir, tmp_path):
    dst = str(tmp_path / "fhv")
    n = loads.relayout_fhv(spark, small_dir, dst).count()
    assert loads.relayout_fhv(spark, small_dir, dst).count() == n


def test_full_rebuild_drops_stale_partitions(spark, tmp_path):
    table = str(tmp_path / "t")
    old = spark.createDataFrame([("2020-01-01 10:00:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))
    new = spark.createDataFrame([("2020-01-02 10:00:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))
    replace_partitioned(old, table, "ts")
    replace_partitioned(new, table, "ts")
    assert sorted(p for p in os.listdir(table) if p.startswith("pickup_date=")) == ["pickup_date=2020-01-02"]


def test_clustered_files_hold_narrow_zone_ranges(spark, small_dir, tmp_path):
    path = str(tmp_path / "c")
    loads.write_clustered_facts(spark, small_dir, path, files=8)
    per_file = (
        spark.read.parquet(path)
        .groupBy(F.col("_metadata.file_path").alias("f"))
        .agg(F.countDistinct("PickUp_Borough", "PickUp_Zone").alias("zones"))
        .collect()
    )
    total = spark.read.parquet(path).select("PickUp_Borough", "PickUp_Zone").distinct().count()
    assert len(per_file) > 1
    assert sum(r.zones for r in per_file) <= total + len(per_file)


def test_backfill_reports_the_months_it_loaded(spark, small_dir, tmp_path):
    rows = read_feed(spark, small_dir, "fhvhv")
    table = str(tmp_path / "t")
    first = sorted(r.source_month for r in backfill_months(spark, rows, table, "2021-01", "2021-03").collect())
    again = backfill_months(spark, rows, table, "2021-01", "2021-03").collect()
    wider = sorted(r.source_month for r in backfill_months(spark, rows, table, "2020-12", "2021-03").collect())
    assert first == ["2021-01", "2021-02", "2021-03"] and again == [] and wider == ["2020-12"]
