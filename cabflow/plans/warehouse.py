"""The monthly cycle: load what landed, refresh the trip facts, run the checks, and repair what went wrong.

All tables here are partitioned by file month and, within it, by pickup date. Every job
writes whole months, so it can stop anywhere and be run again.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import lagged_month
from cabflow.operators.joins import zone_names
from cabflow.operators.layout import BY_MONTH, read_months, require_layout
from cabflow.operators.projections import project_feed
from cabflow.operators.sinks import (
    files_by_month,
    in_groups,
    replace_partitioned,
    rows_of_months,
    with_partition_date,
    write_months,
)
from cabflow.plans.checks import staging_failures
from cabflow.plans.lake import FLOW_LAG_MONTHS, is_good_copy
from cabflow.plans.loads import HV_MONTHLY_SCHEMA, HV_PREFIX
from cabflow.plans.staging import FACT_COLUMNS, TRIP_FACTS_SQL, read_zone_seed, stage_trips, trip_facts, zone_dimension
from cabflow.schemas import FEEDS, HV_RAW_COLUMNS, HV_RAW_SCHEMA
from cabflow.session import fresh_dir
from cabflow.sources import read_feed, read_month
from cabflow.sources.readers import read_table

MONTHS_AT_ONCE = 24

# ---------------------------------------------------------------- trip facts, month by month


def read_facts(spark: SparkSession, table: str) -> DataFrame:
    """The stored trip facts, with their file month and pickup date."""
    return spark.read.parquet(table).select(*FACT_COLUMNS, *BY_MONTH)


def store_facts(rows: DataFrame, zones: DataFrame, table: str, months: list[str]) -> None:
    """Rebuild the trip facts of some months from their raw rows, which have ``source_month``; others stay as they are."""
    facts = trip_facts(stage_trips(rows, also=("source_month",)), zones, also=("source_month",))
    write_months(with_partition_date(facts, "pickup_datetime"), table, months)


def refresh_facts(spark: SparkSession, data_dir: str, table: str, months: list[str]) -> None:
    """Bring the stored trip facts of the given months up to date with their files.

    Only the raw rows of these months are read. Facts of a file that is gone or has shrunk go too; late trips in it do not
    touch the facts of the month they were driven in.
    """
    raw = read_feed(spark, data_dir, "fhvhv")
    zones = zone_dimension(read_zone_seed(spark, data_dir))
    files = files_by_month(raw)
    for group in in_groups(sorted(months), MONTHS_AT_ONCE):
        store_facts(rows_of_months(raw, files, group), zones, table, group)


def refresh_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts of all months before the newest, then refresh the newest, twice as after a retry."""
    table = fresh_dir(spark, "refresh_trip_facts") + "/fact_trips_monthly"
    *earlier, newest = sorted(files_by_month(read_feed(spark, data_dir, "fhvhv")))
    refresh_facts(spark, data_dir, table, earlier)
    refresh_facts(spark, data_dir, table, [newest])
    refresh_facts(spark, data_dir, table, [newest])
    return read_facts(spark, table)


# ---------------------------------------------------------------- repair of the all-months table


def month_sums(rows: DataFrame) -> DataFrame:
    """Per ``source_month`` the number of raw rows and a checksum of them that does not depend on their order."""
    nulls = sum(F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(0) for i, c in enumerate(HV_RAW_COLUMNS))
    row = F.xxhash64(nulls, *HV_RAW_COLUMNS).cast("decimal(20,0)")
    return rows.groupBy("source_month").agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("checksum"))


def rows_by_month(spark: SparkSession, table: str, months: list[str]) -> dict[str, int]:
    """How many rows a stored table has of each month."""
    found = read_months(spark, table, months, T.StructType([HV_MONTHLY_SCHEMA[c] for c in BY_MONTH]))
    return {r.source_month: r["count"] for r in found.groupBy("source_month").count().collect()}


REPAIR_SCHEMA = "data_month string, file_rows bigint, rows_before bigint, action string, rows_after bigint"


def repair_months(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Compare the all-months table with the monthly files and rewrite only the months that differ.

    ``raw`` holds the rows of all files with ``source_file``. A month is 'keep' when table and file have the same rows, the same
    number of times each; 'load' when the table has none of it, and 'replace' otherwise. Sound months
    keep their stored files, as do months without a file. Counts and a checksum are compared,
    so no rows are shuffled for it. Returns one row per month with its rows before and after.
    """
    require_layout(spark, table, BY_MONTH[0])
    files = files_by_month(raw)
    landed = {r.source_month: r for r in month_sums(rows_of_months(raw, files, list(files))).collect()}
    held = spark.read.schema(HV_MONTHLY_SCHEMA).parquet(table)
    before = {r.source_month: r for r in month_sums(held).collect()}
    actions = {}
    for month, file in landed.items():
        old = before.get(month)
        actions[month] = "load" if old is None else "keep" if (old.n, old.checksum) == (file.n, file.checksum) else "replace"
    damaged = sorted(m for m, action in actions.items() if action != "keep")
    for group in in_groups(damaged, MONTHS_AT_ONCE):
        write_months(with_partition_date(rows_of_months(raw, files, group), "pickup_datetime"), table, group)
    after = rows_by_month(spark, table, damaged)
    rows = [
        (m, file.n, before[m].n if m in before else 0, actions[m], file.n if actions[m] == "keep" else after.get(m, 0))
        for m, file in sorted(landed.items())
    ]
    return spark.createDataFrame(rows, REPAIR_SCHEMA)


# ---------------------------------------------------------------- the whole cycle

# One row per finished step of a month's file. Which counts are set depends on the step.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("data_month", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("step", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("repeated_bases", T.LongType()),
        T.StructField("missing_bases", T.LongType()),
        T.StructField("unknown_pickups", T.LongType()),
        T.StructField("unknown_dropoffs", T.LongType()),
    ]
)
STEPS = ("load", "facts", "checks")


def due_months(runs: DataFrame) -> list[str]:
    """The data months that the scheduled loads of a run log are for, whatever became of the runs."""
    month, _ = lagged_month("logical_date", FLOW_LAG_MONTHS["hv_load"])
    return sorted(r.m for r in runs.where(F.col("flow") == "hv_load").select(month.alias("m")).distinct().collect())


def month_of_run(run_date: str) -> str:
    """The data month that a run on 'YYYY-MM-DD' loads."""
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", run_date):
        raise ValueError(f"not a date: {run_date}")
    months = int(run_date[:4]) * 12 + int(run_date[5:7]) - 1 - FLOW_LAG_MONTHS["hv_load"]
    return f"{months // 12:04d}-{months % 12 + 1:02d}"


def usable_files(listing: DataFrame, months: list[str]) -> dict[str, int]:
    """For each month with one, the id of the landed file to load: the good copy that landed last."""
    paths = {f"raw/{m[:4]}/{HV_PREFIX}{m}.parquet": m for m in months}
    good = listing.where(F.col("object_path").isin(list(paths)) & is_good_copy())
    newest = good.groupBy("object_path").agg(F.max(F.struct("landed_at", "file_id")).alias("f")).collect()
    return {paths[r.object_path]: r.f.file_id for r in newest}


def run_months(spark: SparkSession, months: list[str], files: str, listing: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """Load the files of some months, refresh their trip facts, check their rows, and report.

    ``files`` is the path of a monthly file with ``{month}`` and perhaps ``{year}`` in it; ``listing`` says which copies landed, and only good
    ones are loaded. Under ``root`` lie the all-months table, the trip facts and a log of finished steps. A step is
    logged once its table is written, so a later run goes on where one stopped, and a run without
    anything new changes nothing. A newer copy of a file makes its month due again. Failed checks are
    reported and stop nothing. Months without a usable file are reported as 'no_file'.
    """
    log, table, facts = f"{root}/finished_steps", f"{root}/fhvhv_all_months", f"{root}/fact_trips"
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(log)
    chosen = usable_files(listing, months)
    finished = {(r.data_month, r.file_id, r.step) for r in spark.read.schema(LOG_SCHEMA).parquet(log).collect()}
    known = zone_names(zones).select(F.col("zone_id").alias("_zid")).distinct()

    def finish(step: str, group: list[str], found: dict[str, dict]) -> None:
        rows = [{"data_month": m, "file_id": chosen[m], "step": step, **found.get(m, {"rows": 0})} for m in group]
        spark.createDataFrame([tuple(r.get(c) for c in LOG_SCHEMA.names) for r in rows], LOG_SCHEMA).write.mode("append").parquet(log)

    def stored(path: str, group: list[str]) -> dict[str, dict]:
        return {m: {"rows": n} for m, n in rows_by_month(spark, path, group).items()}

    for group in in_groups(sorted(chosen), MONTHS_AT_ONCE):
        todo = {s: [m for m in group if (m, chosen[m], s) not in finished] for s in STEPS}
        if todo["load"]:
            rows = None
            for m in todo["load"]:
                one = read_month(spark, files, m, HV_RAW_SCHEMA).withColumn("source_month", F.lit(m))
                rows = one if rows is None else rows.union(one)
            write_months(with_partition_date(rows, "pickup_datetime"), table, todo["load"])
            finish("load", todo["load"], stored(table, todo["load"]))
        loaded = lambda step: read_months(spark, table, todo[step], HV_MONTHLY_SCHEMA)
        if todo["facts"]:
            store_facts(loaded("facts"), zones, facts, todo["facts"])
            finish("facts", todo["facts"], stored(facts, todo["facts"]))
        if todo["checks"]:
            staged = stage_trips(loaded("checks"), also=("source_month",))
            failures = staging_failures(staged, known, by=("source_month",)).collect()
            finish(
                "checks",
                todo["checks"],
                {
                    r.source_month: {
                        "repeated_bases": r.unique_fail,
                        "missing_bases": r.null_fail,
                        "unknown_pickups": r.pu_fail,
                        "unknown_dropoffs": r.do_fail,
                    }
                    for r in failures
                },
            )
    return cycle_report(spark, log, months, chosen)


def cycle_report(spark: SparkSession, log: str, months: list[str], chosen: dict[str, int]) -> DataFrame:
    """One row per month from the log of finished steps."""
    wanted = spark.createDataFrame([(m, chosen.get(m)) for m in sorted(set(months))], "data_month string, file_id bigint")
    steps = spark.read.schema(LOG_SCHEMA).parquet(log)
    of = lambda step, column: F.coalesce(F.max(F.when(F.col("step") == step, F.col(column))), F.lit(0))
    return (
        wanted.join(steps, ["data_month", "file_id"], "left")
        .groupBy("data_month", "file_id")
        .agg(
            of("load", "rows").alias("loaded_rows"),
            of("facts", "rows").alias("fact_rows"),
            *[of("checks", c).alias(c) for c in ("repeated_bases", "missing_bases", "unknown_pickups", "unknown_dropoffs")],
        )
        .withColumn("status", F.when(F.col("file_id").isNull(), "no_file").otherwise("loaded"))
    )


def run_monthly(
    spark: SparkSession,
    data_dir: str,
    root: str,
    files: str | None = None,
    months: list[str] | None = None,
    run_date: str | None = None,
) -> DataFrame:
    """The monthly cycle for given months, for the month that a run on ``run_date`` loads, or for every scheduled month.

    ``data_dir`` holds the landing listing, the run log and the zone seed. ``files`` is as in :func:`run_months`; by default monthly files
    lie in its folder ``raw``, by year. Tables are kept under ``root``.
    """
    if months is None:
        months = [month_of_run(run_date)] if run_date else due_months(read_table(spark, data_dir, "load_runs"))
    files = files or f"{data_dir.rstrip('/')}/raw/{{year}}/{HV_PREFIX}{{month}}.parquet"
    zones = zone_dimension(read_zone_seed(spark, data_dir))
    return run_months(spark, months, files, read_table(spark, data_dir, "landed_files"), zones, root.rstrip("/"))


# ---------------------------------------------------------------- the other feeds, rebuilt each night

NIGHTLY_FEEDS = ("yellow", "green", "fhv")


def landed_copies(listing: DataFrame, feeds: tuple[str, ...], run_date: str) -> DataFrame:
    """Per feed and file name that landed up to the end of ``run_date``, the id of its good copy that landed last; null without one."""
    landed = listing.where(F.col("feed").isin(*feeds) & (F.to_date("landed_at") <= F.lit(run_date).cast("date")))
    newest = F.max(F.when(is_good_copy(), F.struct("landed_at", "file_id")))
    return landed.groupBy("feed", F.substring_index("object_path", "/", -1).alias("file_name")).agg(newest.getField("file_id").alias("file_id"))


def run_feeds(spark: SparkSession, data_dir: str, root: str, run_date: str | None = None) -> DataFrame:
    """Rebuild the warehouse tables of the taxi and legacy for-hire feeds under ``root`` from their usable landed files.

    Files that landed after ``run_date`` ('YYYY-MM-DD', by default the day of the last landing) wait for a later run. Error pages are never
    loaded. A feed without any usable file keeps its table. If a feed fails, the others are still rebuilt, and the error is raised at the end.
    Returns for each file the copy chosen and the rows it gave; repeating a run gives the same tables.
    """
    listing = read_table(spark, data_dir, "landed_files")
    if run_date is None:
        run_date = str(listing.agg(F.to_date(F.max("landed_at")).alias("d")).first().d or dt.date.today())
    elif not re.fullmatch(r"\d{4}-\d{2}-\d{2}", run_date):
        raise ValueError(f"not a date: {run_date}")
    dt.date.fromisoformat(run_date)
    # One row per monthly file reaches the driver.
    copies = landed_copies(listing, NIGHTLY_FEEDS, run_date).collect()
    loaded: dict[tuple[str, str], int] = {}
    failed: list[Exception] = []
    for feed in NIGHTLY_FEEDS:
        names = [r.file_name for r in copies if r.feed == feed and r.file_id is not None]
        if not names:
            continue
        rows = read_feed(spark, data_dir, feed).where(F.col("source_file").isin(names))
        try:
            replace_partitioned(project_feed(rows, feed), f"{root.rstrip('/')}/{FEEDS[feed].table}", FEEDS[feed].pickup_col)
            loaded |= {(feed, r.source_file): r["count"] for r in rows.groupBy("source_file").count().collect()}
        except Exception as error:
            error.add_note(f"while rebuilding the {feed} feed")
            failed.append(error)
    if failed:
        raise ExceptionGroup("feeds not rebuilt", failed)
    report = [(r.feed, r.file_name, r.file_id, loaded.get((r.feed, r.file_name), 0), run_date[:7]) for r in copies]
    return spark.createDataFrame(report, "feed string, file_name string, file_id bigint, loaded_rows bigint, run_month string")


def run_feeds_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the yellow, green and legacy for-hire tables from everything that landed, and report each file."""
    return run_feeds(spark, data_dir, fresh_dir(spark, "run_feeds_warehouse"))


RUN_FEEDS_WAREHOUSE_SQL = f"""
WITH copies AS (
  SELECT feed, regexp_extract(object_path, '[^/]*$') AS file_name,
         arg_max(file_id, (landed_at, file_id)) FILTER (content_type = 'application/octet-stream' AND column_types IS NOT NULL) AS file_id
  FROM landed_files WHERE feed IN {NIGHTLY_FEEDS} GROUP BY 1, 2
), trips AS (
  {" UNION ALL ".join(f"SELECT '{f}' AS feed, source_file AS file_name, count(*) AS n FROM {FEEDS[f].table} GROUP BY 2" for f in NIGHTLY_FEEDS)}
)
SELECT feed, file_name, file_id, CASE WHEN file_id IS NULL THEN 0 ELSE coalesce(n, 0) END AS loaded_rows,
       (SELECT strftime(max(landed_at), '%Y-%m') FROM landed_files) AS run_month
FROM copies LEFT JOIN trips USING (feed, file_name)
"""

# The trip facts restated with the month of each trip's file and its pickup date.
REFRESH_TRIP_FACTS_SQL = TRIP_FACTS_SQL.replace(
    "AS driver_pay\nFROM", "AS driver_pay, regexp_extract(source_file, '\\d{4}-\\d{2}') AS source_month\nFROM"
).replace("s.tips, s.driver_pay", "s.tips, s.driver_pay, s.source_month, CAST(s.pickup_datetime AS DATE) AS pickup_date")
