"""Continuous ingest, demand counting and validation of landed high-volume files.

The landing folder holds one sub-folder per monthly file
(``source_file=<name>``). Progress is kept in a checkpoint folder under
shared storage, so a restarted query resumes from its offset log: every file
is read in exactly one micro-batch.

Sinks are exactly-once: ``foreachBatch`` writes replace the partitions of
their own batch id, so replaying a batch after a failure rewrites the same
rows instead of adding them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.calendar import clock_hour
from cabflow.operators.joins import is_small
from cabflow.operators.sinks import append_partitioned
from cabflow.plans.checks import QUARANTINE_COLUMNS, validation_reasons
from cabflow.schemas import HV_RAW_SCHEMA, with_file_column


def landed_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw high-volume rows, one file at a time in arrival order, tagged by file name."""
    reader = spark.readStream.schema(with_file_column(HV_RAW_SCHEMA)).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_landed_files(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each landed file once to the all-months table, partitioned by pickup date.

    Runs until every file present has been processed; rerun it (same
    checkpoint) to pick up later arrivals. Batch loads may append to the same table.
    """
    query = (
        landed_file_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(append_writer(table, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def append_writer(table: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer: a load named after the checkpoint and the batch, so a replayed batch replaces itself."""
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_partitioned(batch.drop("source_file"), table, "pickup_datetime", load_id=f"{stream}-{batch_id}")

    return write_batch


def hourly_zone_counts(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep pickups per (clock hour, zone) current as files arrive; late rows count in full.

    Each micro-batch aggregates its own rows and stores the partial counts
    under its batch id; the current table is their sum. No watermark drops
    late rows and no state store grows with the history.
    """
    query = (
        landed_file_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(hourly_delta_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def hourly_delta_writer(out: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer: the batch's counts per (hour, zone) replace the partition of its batch id.

    Replaying a batch after a failure rewrites the same partition, so no row is counted twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(
            clock_hour("pickup_datetime").alias("hour_start"),
            F.col("PULocationID").alias("pickup_location_id"),
        ).agg(F.count(F.lit(1)).alias("trips"))
        (
            counts.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    return write_batch


HOURLY_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("pickup_location_id", T.LongType()),
        T.StructField("trips", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_hourly_zone_counts(spark: SparkSession, out: str, snapshot: str | None = None) -> DataFrame:
    """The current counts: per-batch partial counts summed per hour and zone.

    With a ``snapshot`` written by :func:`snapshot_hourly_zone_counts`, only
    the batches after the snapshot are read (pruned on ``batch_id``) and
    added to it.
    """
    deltas = spark.read.schema(HOURLY_DELTA_SCHEMA).parquet(out)
    if snapshot is not None:
        base = spark.read.schema(HOURLY_DELTA_SCHEMA).parquet(snapshot)
        upto = base.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            deltas = base.unionByName(deltas.where(F.col("batch_id") > F.lit(upto)))
    return deltas.groupBy("hour_start", "pickup_location_id").agg(F.sum("trips").alias("trips"))


def snapshot_hourly_zone_counts(spark: SparkSession, out: str, snapshot: str) -> DataFrame:
    """Write the current counts, tagged with the last batch id they include, to a new folder ``snapshot``.

    Later reads start from the snapshot and add only newer batches; nothing is
    deleted. Returns the snapshot as stored.
    """
    deltas = spark.read.schema(HOURLY_DELTA_SCHEMA).parquet(out)
    upto = deltas.agg(F.max("batch_id")).first()[0]
    if upto is None:
        upto = -1
    current = deltas.where(F.col("batch_id") <= F.lit(upto)).groupBy("hour_start", "pickup_location_id").agg(
        F.sum("trips").alias("trips")
    )
    current.withColumn("batch_id", F.lit(upto).cast("bigint")).write.mode("errorifexists").parquet(snapshot)
    return spark.read.schema(HOURLY_DELTA_SCHEMA).parquet(snapshot)


def validate_stream(
    spark: SparkSession,
    landing: str,
    zone_seed: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Check rows as their files arrive: clean rows and quarantined rows (with reasons) go to separate tables.

    Every micro-batch writes both outcomes under its batch id in one pass.
    """
    query = (
        landed_file_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(validated_batch_writer(zone_seed, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def validated_batch_writer(zone_seed: DataFrame, out: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer: checked rows of the batch, by outcome, replace the partitions of its batch id."""
    ids = zone_seed.select(F.col("locationid").alias("_zid")).distinct()
    small = is_small(ids)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validation_reasons(batch, ids, broadcast=small)
        outcome = F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
        (
            checked.withColumn("outcome", outcome)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("outcome", "batch_id")
            .parquet(out)
        )

    return write_batch


def read_validated(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(clean table, quarantine table) written by :func:`validate_stream`."""
    stored = spark.read.parquet(out)
    clean = stored.where(F.col("outcome") == "clean").select(*with_file_column(HV_RAW_SCHEMA).fieldNames())
    quarantine = stored.where(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)
    return clean, quarantine
