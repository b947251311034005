"""Streaming jobs over landing folders built by the test: final results and restarts."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from cabflow.plans import marts
from cabflow.sources import read_feed
from cabflow.streaming import (
    hourly_zone_counts,
    ingest_landed_files,
    landed_file_stream,
    read_hourly_zone_counts,
    read_validated,
)
from cabflow.streaming.ingest import append_writer


def _land(rows, landing, files):
    rows.where(F.col("source_file").isin(files)).write.mode("append").partitionBy("source_file").parquet(landing)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _months(rows):
    return sorted(r.source_file for r in rows.select("source_file").distinct().collect())


def test_ingest_survives_a_stop_and_later_arrivals(spark, odd_dir, tmp_path):
    rows = read_feed(spark, odd_dir, "fhvhv")
    files = _months(rows)
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(rows, landing, files[: len(files) // 2])
    # Start a continuous query, stop it after a couple of one-file batches.
    q = (
        landed_file_stream(spark, landing, 1)
        .writeStream.foreachBatch(append_writer(table, ckpt))
        .option("checkpointLocation", ckpt)
        .trigger(processingTime="100 milliseconds")
        .start(table)
    )
    while q.lastProgress is None or q.lastProgress["batchId"] < 2:
        time.sleep(0.2)
    q.stop()
    ingest_landed_files(spark, landing, table, ckpt, 5)
    _land(rows, landing, files[len(files) // 2 :])
    ingest_landed_files(spark, landing, table, ckpt, 5)
    ingest_landed_files(spark, landing, table, ckpt, 5)
    got = spark.read.parquet(table).drop("pickup_date", "load_id")
    assert _same(got.select(*rows.drop("source_file").columns), rows.drop("source_file"))


def test_hourly_counts_equal_the_batch_count(spark, odd_dir, tmp_path):
    rows = read_feed(spark, odd_dir, "fhvhv")
    files = _months(rows)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(rows, landing, files[:10])
    hourly_zone_counts(spark, landing, out, ckpt, 3)
    _land(rows, landing, files[10:])
    hourly_zone_counts(spark, landing, out, ckpt, 3)
    hourly_zone_counts(spark, landing, out, ckpt, 3)
    got = read_hourly_zone_counts(spark, out)
    want = rows.groupBy(
        F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("hour_start"),
        F.col("PULocationID").alias("pickup_location_id"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    assert dict(got.dtypes)["hour_start"] == "timestamp_ntz"
    assert _same(got, want)


def test_a_replayed_batch_is_not_counted_twice(spark, odd_dir, tmp_path):
    from cabflow.streaming.ingest import hourly_delta_writer, validated_batch_writer

    rows = read_feed(spark, odd_dir, "fhvhv")
    first, second = rows.where(F.col("source_file") < "fhvhv_tripdata_2020-06.parquet"), rows.where(
        F.col("source_file") >= "fhvhv_tripdata_2020-06.parquet"
    )
    out = str(tmp_path / "hourly")
    write = hourly_delta_writer(out)
    write(first, 0)
    write(second, 1)
    write(second, 1)
    assert read_hourly_zone_counts(spark, out).agg(F.sum("trips")).first()[0] == rows.count()
    checked = str(tmp_path / "checked")
    write_checked = validated_batch_writer(marts.zones(spark, odd_dir), checked)
    write_checked(first, 0)
    write_checked(first, 0)
    clean, quarantine = read_validated(spark, checked)
    assert clean.count() + quarantine.count() == first.count()


def test_snapshot_then_newer_batches_equal_the_full_sum(spark, odd_dir, tmp_path):
    from cabflow.streaming import snapshot_hourly_zone_counts
    from cabflow.streaming.ingest import hourly_delta_writer

    rows = read_feed(spark, odd_dir, "fhvhv")
    files = _months(rows)
    out = str(tmp_path / "hourly")
    write = hourly_delta_writer(out)
    write(rows.where(F.col("source_file") < files[10]), 0)
    write(rows.where((F.col("source_file") >= files[10]) & (F.col("source_file") < files[20])), 1)
    snap = str(tmp_path / "snapshot")
    snapshot_hourly_zone_counts(spark, out, snap)
    write(rows.where(F.col("source_file") >= files[20]), 2)
    full = read_hourly_zone_counts(spark, out)
    with_snapshot = read_hourly_zone_counts(spark, out, snap)
    assert _same(full, with_snapshot)
    assert with_snapshot.agg(F.sum("trips")).first()[0] == rows.count()
