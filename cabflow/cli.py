"""Command-line runner: ``spark-submit cabflow/cli.py JOB DATA_DIR [--out PATH]``.

Runs one job over the tables in DATA_DIR. Jobs that store tables write them
under ``spark.checkpoint.dir``; with ``--out`` the job's result is also
written there as Parquet (replacing that folder), otherwise its row count is
printed. With ``--table``, jobs that keep a lasting table or start from files
of another form take it as their target. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans import checks, explore, fleet, insights, intake, lake, loads, marts, models, network, staging, trends, warehouse
from cabflow.schemas import FHV_CONFORMED_SCHEMA
from cabflow.sources import conform_schema, read_feed
from cabflow.streaming import hourly_zone_counts, ingest_landed_files, read_hourly_zone_counts, read_validated, validate_stream

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "stage_hv_trips": staging.stage_hv_trips,
    "zone_dimension": staging.zone_dimension_table,
    "build_trip_facts": staging.build_trip_facts,
    "preview_trip_facts": staging.preview_trip_facts,
    "union_services": marts.union_services,
    "hourly_pickups_by_zone": marts.hourly_pickups_by_zone,
    "borough_flow_matrix": marts.borough_flow_matrix,
    "top_pickup_zones_monthly": marts.top_pickup_zones_monthly,
    "shared_ride_match_rate": marts.shared_ride_match_rate,
    "wav_service_rate": marts.wav_service_rate,
    "wait_time_by_zone": marts.wait_time_by_zone,
    "speed_by_hour_borough": marts.speed_by_hour_borough,
    "rolling_7day_zone_trips": marts.rolling_7day_zone_trips,
    "base_activity_monthly": marts.base_activity_monthly,
    "busiest_hour_per_zone": marts.busiest_hour_per_zone,
    "zone_revenue_rank_in_borough": marts.zone_revenue_rank_in_borough,
    "daily_trips_by_service": marts.daily_trips_by_service,
    "month_over_month_growth": marts.month_over_month_growth,
    "trip_distance_histogram": marts.trip_distance_histogram,
    "weekday_hour_profile": marts.weekday_hour_profile,
    "company_monthly_summary": marts.company_monthly_summary,
    "airport_trip_summary": marts.airport_trip_summary,
    "congestion_surcharge_daily": marts.congestion_surcharge_daily,
    "cross_service_market_share": marts.cross_service_market_share,
    "tip_rate_by_payment_type": marts.tip_rate_by_payment_type,
    "monthly_zone_revenue": marts.monthly_zone_revenue,
    "zone_pair_travel_time": marts.zone_pair_travel_time,
    "driver_pay_per_hour": marts.driver_pay_per_hour,
    "airport_wait_by_hour": marts.airport_wait_by_hour,
    "check_unique_dispatching_base": checks.check_unique_dispatching_base,
    "check_not_null_dispatching_base": checks.check_not_null_dispatching_base,
    "check_zone_relationships": checks.check_zone_relationships,
    "hv_quality_report": checks.hv_quality_report,
    "base_cast_failures": checks.base_cast_failures,
    "quarantine_invalid_hv_trips": checks.quarantine_invalid_hv_trips,
    "late_arriving_rows": checks.late_arriving_rows,
    "duplicate_trip_rows": checks.duplicate_trip_rows,
    "tripid_collisions": checks.tripid_collisions,
    "dedupe_trips_by_base_pickup": checks.dedupe_trips_by_base_pickup,
    "taxi_total_mismatch": checks.taxi_total_mismatch,
    "base_daily_quality": checks.base_daily_quality,
    "load_hv_month_append": loads.load_hv_month_append,
    "load_hv_month_direct": loads.load_hv_month_direct,
    "load_hv_month_table": loads.load_hv_month_table,
    "backfill_hv_months": loads.backfill_hv_months,
    "refresh_hv_partitions": loads.refresh_hv_partitions,
    "land_hv_raw_months": loads.land_hv_raw_months,
    "relayout_fhv_files": loads.relayout_fhv_files,
    "yellow_trips_table": loads.yellow_trips_table,
    "green_trips_table": loads.green_trips_table,
    "fhv_trips_table": loads.fhv_trips_table,
    "write_clustered_trip_facts": loads.write_clustered_trip_facts,
    "validate_landed_files": lake.validate_landed_files,
    "check_freshness": lake.check_freshness,
    "schema_drift_report": lake.schema_drift_report,
    "target_month_per_run": lake.target_month_per_run,
    "months_to_reload": lake.months_to_reload,
    "approx_distinct_bases_daily": explore.approx_distinct_bases_daily,
    "approx_fare_quantiles_by_zone": explore.approx_fare_quantiles_by_zone,
    "approx_top_routes": explore.approx_top_routes,
    "sample_trips_by_month": explore.sample_trips_by_month,
    "zone_flow_rank": network.zone_flow_rank,
    "fare_model": models.fare_model,
    "trip_duration_model": models.trip_duration_model,
    "tip_propensity_model": models.tip_propensity_model,
    "base_churn_monthly": marts.base_churn_monthly,
    "fleet_in_use_daily": fleet.fleet_in_use_daily,
    "trip_chain_gaps": fleet.trip_chain_gaps,
    "poolable_trips_by_route": fleet.poolable_trips_by_route,
    "landed_object_loads": lake.landed_object_loads,
    "drop_dead_columns": intake.drop_dead_columns,
    "refresh_trip_facts": warehouse.refresh_trip_facts,
    "run_feeds_warehouse": warehouse.run_feeds_warehouse,
    "dashboard_cube_monthly": trends.dashboard_cube_monthly,
    "value_drift_monthly": trends.value_drift_monthly,
    "like_for_like_fare_index": trends.like_for_like_fare_index,
    "zone_demand_surges": trends.zone_demand_surges,
    "demand_forecast_zone_hour": insights.demand_forecast_zone_hour,
    "fare_anomaly_detection": insights.fare_anomaly_detection,
    "dashboard_charts": insights.dashboard_charts,
}


MONTH_LOADS = {
    "load_hv_month_append": loads.load_month_append,
    "load_hv_month_direct": loads.load_month_direct,
    "load_hv_month_table": loads.load_month_table,
}


def _ingest(spark: SparkSession, landing: str, table: str) -> DataFrame:
    ingest_landed_files(spark, landing, table, f"{table}_progress")
    return spark.read.parquet(table)


def _count_hours(spark: SparkSession, landing: str, table: str) -> DataFrame:
    hourly_zone_counts(spark, landing, table, f"{table}_progress")
    return read_hourly_zone_counts(spark, table)


def _validate(spark: SparkSession, landing: str, table: str, zones: str) -> DataFrame:
    validate_stream(spark, landing, spark.read.parquet(zones), table, f"{table}_progress")
    return read_validated(spark, table)[1]


def _refresh_facts(spark: SparkSession, data_dir: str, table: str, months: tuple[str, ...]) -> DataFrame:
    warehouse.refresh_facts(spark, data_dir, table, list(months))
    return warehouse.read_facts(spark, table)


# Jobs with a target of their own: source and ``--table``, and for some the option named.
TABLE_JOBS: dict[str, tuple[Callable[..., DataFrame], str | None]] = {
    "run_monthly": (
        lambda spark, source, table, months: warehouse.run_monthly(spark, source, table, months=list(months) or None),
        "months",
    ),
    "refresh_facts": (_refresh_facts, "months"),
    "run_feeds": (warehouse.run_feeds, None),
    "write_dashboard_cube": (trends.write_dashboard_cube, None),
    "repair_months": (lambda spark, source, table: warehouse.repair_months(spark, read_feed(spark, source, "fhvhv"), table), None),
    "load_zone_seed": (intake.load_zone_seed, None),
    "ingest_landed_files": (_ingest, None),
    "count_landed_hours": (_count_hours, None),
    "validate_landed_rows": (_validate, "zones"),
}

# Jobs over files or tables that are no folder of trip tables.
FILE_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "conform_fhv_files": lambda spark, files: conform_schema(spark, files.split(","), FHV_CONFORMED_SCHEMA),
    "union_month_tables": lambda spark, root: intake.read_month_tables(spark, root, loads.MONTH_TABLE_PREFIX),
    "count_month_tables": lambda spark, root: intake.count_month_tables(spark, root, loads.MONTH_TABLE_PREFIX),
}


def run(
    spark: SparkSession,
    job: str,
    source: str,
    out: str | None = None,
    table: str | None = None,
    months: tuple[str, ...] = (),
    zones: str | None = None,
) -> int:
    """Run one job; write its result to ``out`` when given. Returns the result's row count.

    With ``table``, a monthly load takes the one month given into that lasting table, and the backfill the range of months.
    """
    if job in TABLE_JOBS and table:
        function, option = TABLE_JOBS[job]
        result = function(spark, source, table.rstrip("/"), *([{"months": months, "zones": zones}[option]] if option else []))
    elif job in FILE_JOBS:
        result = FILE_JOBS[job](spark, source)
    elif table is None and job in JOBS:
        result = JOBS[job](spark, source)
    elif job == "backfill_hv_months" and months:
        result = loads.backfill(spark, source, table, months[0], months[-1])
    elif job in MONTH_LOADS and len(months) == 1:
        result = MONTH_LOADS[job](spark, source, months[0], table)
    else:
        raise ValueError(f"{job} does not take this table and these months")
    if out:
        result.write.mode("overwrite").parquet(out)
        return spark.read.parquet(out).count()
    return result.count()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cabflow", description="Run one cabflow job over a folder of trip tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables, or the files that the job starts from")
    parser.add_argument("--out", help="write the job's result here as Parquet")
    parser.add_argument("--table", help="lasting table, or folder of tables, that the job keeps")
    parser.add_argument("--months", nargs="+", default=[], metavar="YYYY-MM", help="months to load, or first and last month to backfill")
    parser.add_argument("--run-date", metavar="YYYY-MM-DD", help="instead of months: the day of a scheduled run, which loads one month")
    parser.add_argument("--zones", help="zone table that landed rows are validated against")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted({**JOBS, **TABLE_JOBS, **FILE_JOBS})))
        return 0
    if args.job not in {**JOBS, **TABLE_JOBS, **FILE_JOBS} or not args.data_dir:
        parser.error("give a known job name and a data folder")
    spark = SparkSession.builder.appName(f"cabflow-{args.job}").getOrCreate()
    months = (warehouse.month_of_run(args.run_date),) if args.run_date else tuple(args.months)
    rows = run(spark, args.job, args.data_dir, args.out, args.table, months, args.zones)
    print(f"{args.job}: {rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
