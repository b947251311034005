"""Staging, the zone dimension and the trip facts against their SQL statements."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabflow.plans import staging
from tests.compare import assert_same, duck


def test_stage_matches_sql(spark, small_dir):
    got = staging.stage_hv_trips(spark, small_dir)
    assert got.columns == staging.STAGED_COLUMNS
    assert_same(got, duck(small_dir), staging.STAGED_TRIPS_SQL)


def test_stage_on_odd_rows(spark, odd_dir):
    assert_same(staging.stage_hv_trips(spark, odd_dir), duck(odd_dir), staging.STAGED_TRIPS_SQL)


def test_zone_dimension_matches_sql(spark, small_dir):
    got = staging.zone_dimension_table(spark, small_dir)
    assert dict(got.dtypes)["locationid"] == "decimal(38,9)"
    assert_same(got, duck(small_dir), staging.ZONE_DIMENSION_SQL)


def test_trip_facts_match_sql(spark, small_dir):
    got = staging.build_trip_facts(spark, small_dir)
    assert got.columns == staging.FACT_COLUMNS
    assert_same(got, duck(small_dir), staging.TRIP_FACTS_SQL)


def test_trip_facts_on_odd_rows(spark, odd_dir):
    assert_same(staging.build_trip_facts(spark, odd_dir), duck(odd_dir), staging.TRIP_FACTS_SQL)


def test_facts_plan_broadcasts_both_zone_joins(spark, small_dir):
    facts = staging.trip_facts_view(spark, small_dir)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    facts.collect()
    final = facts._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final and "ReusedExchange" in final


def test_preview_is_repeatable_subset(spark, small_dir):
    first = staging.preview_trip_facts(spark, small_dir)
    second = staging.preview_trip_facts(spark, small_dir)
    assert first.count() == 100
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
    full = staging.trip_facts_view(spark, small_dir)
    assert first.exceptAll(full).count() == 0


def test_base_number_parsing(spark):
    from cabflow.functions import originating_base, parse_base_number

    # Base codes made up for the test, including malformed ones.
    rows = [
        ("B02510", None, 2510, 2510),
        ("B02510 ", "", 2510, 2510),
        ("", "B00111", None, 111),
        ("", "", None, None),
        ("b02510", None, None, None),
        ("BB0042B", "xyz long text", 42, None),
        (" B123", "B00007", None, 7),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "d string, o string")
    got = df.select(
        parse_base_number("d").alias("p"), originating_base("o", "d").alias("q")
    ).collect()
    assert [(r.p, r.q) for r in got] == [(r[2], r[3]) for r in rows]


def test_strict_parsing_raises(spark):
    import pytest
    from cabflow.functions import parse_base_number

    df = spark.createDataFrame([("B0x1",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_base_number("d", strict=True)).collect()
    ok = spark.createDataFrame([("",)], "d string").select(parse_base_number("d", strict=True).alias("v"))
    assert ok.first().v is None
    assert F is not None


def test_stored_models_are_published_by_name(spark, small_dir):
    from cabflow.sources import ref

    facts = staging.build_trip_facts(spark, small_dir)
    assert ref(spark, "fact_trips").count() == facts.count()
    assert ref(spark, "dimension_zones").count() == 265


def test_preview_matches_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(staging.preview_trip_facts(spark, d), duck(d), staging.PREVIEW_TRIP_FACTS_SQL)
