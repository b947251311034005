"""The monthly cycle, fact refresh and repair: results, and the same tables after any stop or repeat."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from cabflow.operators.sinks import append_partitioned, backfill_months, with_partition_date
from cabflow.plans import warehouse
from cabflow.plans.loads import read_monthly_table
from cabflow.plans.staging import zone_dimension
from cabflow.sources import read_feed
from tests.compare import assert_same, duck, rows_of

MONTHS = ["2021-03", "2021-04", "2021-05"]


def content(df):
    return rows_of([tuple(r) for r in df.collect()])


def data_files(table):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{table}/**/*.parquet", recursive=True)}


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    names = [f"fhvhv_tripdata_{m}.parquet" for m in MONTHS]
    return read_feed(spark, small_dir, "fhvhv").where(F.col("source_file").isin(names)).cache()


@pytest.fixture(scope="module")
def folders(spark, small_dir, trips, tmp_path_factory):
    """Three months of trips, and the same with a later copy of April that has fewer days."""
    out = []
    for rows in (trips, trips.where("source_file not like '%2021-04%' or day(pickup_datetime) < 10")):
        folder = str(tmp_path_factory.mktemp("trips"))
        rows.write.parquet(f"{folder}/hv_trips.parquet")
        spark.read.parquet(f"{small_dir}/zone_lookup.parquet").write.parquet(f"{folder}/zone_lookup.parquet")
        out.append(folder)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_facts_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(warehouse.refresh_trip_facts(spark, path), duck(path), warehouse.REFRESH_TRIP_FACTS_SQL)


def test_facts_do_not_depend_on_the_order_of_refreshes(spark, folders, tmp_path):
    full, shrunk = folders
    want, got = str(tmp_path / "want"), str(tmp_path / "got")
    warehouse.refresh_facts(spark, shrunk, want, MONTHS)
    warehouse.refresh_facts(spark, full, got, ["2021-05", "2021-04"])
    sound = data_files(f"{got}/source_month=2021-05")
    for months in (["2021-04"], ["2021-03"], ["2021-04"]):
        warehouse.refresh_facts(spark, shrunk, got, months)
    assert content(warehouse.read_facts(spark, got)) == content(warehouse.read_facts(spark, want))
    assert data_files(f"{got}/source_month=2021-05") == sound


def test_repair_rewrites_damaged_months_only(spark, trips, tmp_path):
    table = str(tmp_path / "all")
    backfill_months(spark, trips, table, "2021-03", "2021-04")
    want = str(tmp_path / "want")
    backfill_months(spark, trips, want, "2021-03", "2021-05")
    # April: as many rows as in its file, but one fare differs.
    april = read_monthly_table(spark, want).where("source_month = '2021-04'")
    changed = april.withColumn("tips", F.when(F.col("pickup_datetime") == april.agg(F.min("pickup_datetime")).first()[0], -1.0).otherwise(F.col("tips")))
    warehouse.write_months(changed, table, ["2021-04"])
    sound = data_files(f"{table}/source_month=2021-03")
    report = {r.data_month: r for r in warehouse.repair_months(spark, trips, table).collect()}
    assert {m: r.action for m, r in report.items()} == {"2021-03": "keep", "2021-04": "replace", "2021-05": "load"}
    assert all(r.rows_after == r.file_rows for r in report.values()) and report["2021-05"].rows_before == 0
    assert data_files(f"{table}/source_month=2021-03") == sound
    assert content(read_monthly_table(spark, table)) == content(read_monthly_table(spark, want))
    assert {r.action for r in warehouse.repair_months(spark, trips, table).collect()} == {"keep"}


def test_months_and_loads_do_not_mix_in_one_table(spark, trips, tmp_path):
    by_month, by_date = str(tmp_path / "months"), str(tmp_path / "dates")
    rows = trips.drop("source_file").limit(20)
    backfill_months(spark, trips, by_month, "2021-03", "2021-03")
    append_partitioned(rows, by_date, "pickup_datetime")
    before = data_files(by_month), data_files(by_date)
    with pytest.raises(ValueError, match="partitioned by source_month"):
        append_partitioned(rows, by_month, "pickup_datetime")
    with pytest.raises(ValueError, match="partitioned by pickup_date"):
        backfill_months(spark, trips, by_date, "2021-03", "2021-03")
    assert (data_files(by_month), data_files(by_date)) == before


@pytest.fixture(scope="module")
def lake(spark, trips, tmp_path_factory):
    """Monthly files, each in its place in the lake. April landed as an error page first, June only as one."""
    root = str(tmp_path_factory.mktemp("lake"))
    for m in MONTHS:
        rows = trips.where(F.col("source_file") == f"fhvhv_tripdata_{m}.parquet").drop("source_file")
        rows.write.parquet(f"{root}/raw/2021/fhvhv_tripdata_{m}.parquet")
    good, page = ("application/octet-stream", ["a:int64"]), ("text/html", None)
    landings = [(1, "2021-03", 1, good), (2, "2021-04", 1, page), (3, "2021-04", 2, good), (4, "2021-05", 1, good), (5, "2021-06", 1, page)]
    rows = [(i, f"raw/2021/fhvhv_tripdata_{m}.parquet", day, *kind) for i, m, day, kind in landings]
    listing = spark.createDataFrame(rows, "file_id bigint, object_path string, landed_at int, content_type string, column_types array<string>")
    return f"{root}/raw/{{year}}/fhvhv_tripdata_{{month}}.parquet", listing


def run(spark, small_dir, lake, root):
    zones = zone_dimension(spark.read.parquet(f"{small_dir}/zone_lookup.parquet"))
    report = content(warehouse.run_months(spark, [*MONTHS, "2021-06"], *lake, zones, root))
    tables = [content(read_monthly_table(spark, f"{root}/fhvhv_all_months")), content(warehouse.read_facts(spark, f"{root}/fact_trips"))]
    return report, tables


def test_a_cycle_stopped_anywhere_ends_like_one_clean_run(spark, small_dir, trips, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "MONTHS_AT_ONCE", 2)
    want = run(spark, small_dir, lake, str(tmp_path / "clean"))
    assert sum(want[1][0].values()) == trips.count()
    assert [r[-1] for r in sorted(want[0])] == ["loaded"] * 3 + ["no_file"]
    before = data_files(tmp_path / "clean")
    assert run(spark, small_dir, lake, str(tmp_path / "clean")) == want
    assert {p: t for p, t in data_files(tmp_path / "clean").items() if "finished_steps" not in p} == {
        p: t for p, t in before.items() if "finished_steps" not in p
    }

    write, failures = warehouse.write_months, warehouse.staging_failures
    root, calls = str(tmp_path / "stopped"), []

    def stop_after(function):
        """Every first call with the same months does its work and then stops the run."""

        def stopping(*args, **named):
            found = function(*args, **named)
            key = function.__name__, str(args[1:]) if function is write else len(calls)
            if key not in calls and len(calls) < 6:
                calls.append(key)
                raise KeyboardInterrupt
            return found

        return stopping

    monkeypatch.setattr(warehouse, "write_months", stop_after(write))
    monkeypatch.setattr(warehouse, "staging_failures", stop_after(failures))
    stops = 0
    while True:
        try:
            assert run(spark, small_dir, lake, root) == want
            break
        except KeyboardInterrupt:
            stops += 1
    assert stops == 6


def test_the_month_of_a_run():
    assert [warehouse.month_of_run(d) for d in ("2021-01-02", "2021-02-28", "2021-12-31")] == ["2020-11", "2020-12", "2021-10"]
    with pytest.raises(ValueError):
        warehouse.month_of_run("2021-1-2")


def test_rows_without_a_date_are_kept(spark, tmp_path):
    rows = spark.createDataFrame([("2021-03", None, 1)], "source_month string, pickup_datetime timestamp_ntz, n int")
    warehouse.write_months(with_partition_date(rows, "pickup_datetime"), str(tmp_path / "t"), ["2021-03"])
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1
