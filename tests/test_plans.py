"""Plan shapes that keep jobs safe under skewed keys and large inputs."""

from __future__ import annotations

import pytest

from cabflow.plans import marts, staging


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


WINDOWED = [
    marts.wait_time_by_zone,
    marts.top_pickup_zones_monthly,
    marts.rolling_7day_zone_trips,
    marts.base_activity_monthly,
    marts.busiest_hour_per_zone,
    marts.zone_revenue_rank_in_borough,
    marts.cross_service_market_share,
    marts.zone_pair_travel_time,
]


@pytest.mark.parametrize("job", WINDOWED, ids=[j.__name__ for j in WINDOWED])
def test_windows_only_see_aggregated_rows(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    lines = plan.splitlines()
    windows = [i for i, line in enumerate(lines) if "Window " in line or line.strip().startswith("Window")]
    assert windows, plan
    for i in windows:
        below = "\n".join(lines[i + 1 :])
        assert "HashAggregate" in below, plan


def test_staging_filter_reaches_the_scan(spark, small_dir):
    formatted = staging.trip_facts_view(spark, small_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(dispatching_base_num)]" in formatted


def test_marts_read_only_the_columns_they_use(spark, small_dir):
    formatted = marts.hourly_pickups_by_zone(spark, small_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<dispatching_base_num:string,pickup_datetime:timestamp_ntz,PULocationID:bigint>" in formatted


def test_date_filters_prune_partitions_of_loaded_tables(spark, small_dir, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from cabflow.operators.sinks import backfill_months
    from cabflow.plans import loads
    from cabflow.sources import read_feed

    table = str(tmp_path / "all_months")
    backfill_months(spark, read_feed(spark, small_dir, "fhvhv"), table, "2021-01", "2021-03")
    one_day = loads.read_monthly_table(spark, table).where(F.col("pickup_date") == F.lit(dt.date(2021, 2, 10)))
    formatted = one_day._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PartitionFilters: [isnotnull(pickup_date" in formatted and "= 2021-02-10)" in formatted
    files = {r.f for r in one_day.select(F.col("_metadata.file_path").alias("f")).collect()}
    assert all("pickup_date=2021-02-10" in f for f in files)
