"""The nightly rebuild of the taxi and legacy for-hire tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow.plans import loads, warehouse
from tests.compare import assert_same, duck


def test_report_matches_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(warehouse.run_feeds_warehouse(spark, d), duck(d), warehouse.RUN_FEEDS_WAREHOUSE_SQL)


@pytest.fixture
def lake(spark, small_dir, tmp_path):
    """Two months of green trips: March landed well on the 2nd, May as an error page then and well on the 9th. Yellow has only an error page."""
    good, page = ("application/octet-stream", ["a:int64"]), ("text/html", None)
    landings = [
        (1, "green", "raw/green_tripdata_2021-03.parquet", "2021-05-02 23:59:00", good),
        (2, "green", "raw/green_tripdata_2021-05.parquet", "2021-05-02 10:00:00", page),
        (3, "green", "raw/green_tripdata_2021-05.parquet", "2021-05-09 10:00:00", good),
        (4, "yellow", "raw/yellow_tripdata_2021-03.parquet", "2021-05-02 10:00:00", page),
    ]
    rows = [(*r[:4], *r[4]) for r in landings]
    listing = spark.createDataFrame(rows, "file_id bigint, feed string, object_path string, landed_at string, content_type string, column_types array<string>")
    listing.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).write.parquet(str(tmp_path / "landed_files.parquet"))
    for feed in ("yellow", "green", "fhv"):
        spark.read.parquet(f"{small_dir}/{feed}_trips.parquet").write.parquet(str(tmp_path / f"{feed}_trips.parquet"))
    return str(tmp_path)


def test_only_usable_files_up_to_the_run_date_are_loaded(spark, lake, tmp_path):
    root = str(tmp_path / "warehouse")
    with pytest.raises(ValueError):
        warehouse.run_feeds(spark, lake, root, "2021-5-2")
    assert not (tmp_path / "warehouse").exists()

    def state(run_date):
        report = {r.file_name: (r.file_id, r.loaded_rows) for r in warehouse.run_feeds(spark, lake, root, run_date).collect()}
        return report, spark.read.parquet(f"{root}/green_trips")

    trips = spark.read.parquet(f"{lake}/green_trips.parquet")
    march, may = (trips.where(F.col("source_file") == f"green_tripdata_2021-0{m}.parquet").count() for m in (3, 5))
    assert march and may
    report, table = state("2021-05-02")
    assert report["green_tripdata_2021-03.parquet"] == (1, march) and report["green_tripdata_2021-05.parquet"] == (None, 0)
    assert report["yellow_tripdata_2021-03.parquet"] == (None, 0)
    assert table.count() == march and not (tmp_path / "warehouse" / "yellow_trips").exists()
    for _ in range(2):
        report, table = state(None)
        assert report["green_tripdata_2021-05.parquet"] == (3, may) and table.count() == march + may
    assert set(table.columns) == set(loads.FEEDS["green"].kept_columns) | {"pickup_date"}


def test_a_failing_feed_does_not_stop_the_others(spark, small_dir, tmp_path, monkeypatch):
    write = warehouse.replace_partitioned

    def fail_for_yellow(rows, table, column):
        if table.endswith("yellow_trips"):
            raise OSError("made up for the test")
        write(rows, table, column)

    monkeypatch.setattr(warehouse, "replace_partitioned", fail_for_yellow)
    with pytest.raises(ExceptionGroup):
        warehouse.run_feeds(spark, small_dir, str(tmp_path))
    assert sorted(p.name for p in tmp_path.iterdir()) == ["fhv_trips", "green_trips"]
