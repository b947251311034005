"""Column functions and small operators on rows built by the test, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow.functions import (
    company_name,
    default_flag,
    default_wav_match,
    file_month,
    lagged_month,
    month_label,
    relabel_service_zone,
    surrogate_key,
)
from cabflow.operators.projections import drop_dead_column, project_feed
from cabflow.operators.quality import Check, check_relationships, grade, raise_on_errors


def test_flags_default_only_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("Y",), ("n",)], "f string")
    got = [tuple(r) for r in df.select(default_flag("f"), default_wav_match("f")).collect()]
    assert got == [("N", "NA"), ("N", "NA"), (" ", " "), ("Y", "Y"), ("n", "n")]


def test_company_names_compare_exactly(spark):
    # Licensee codes made up for the test, plus a lower-case and an unknown one.
    df = spark.createDataFrame([("HV0002",), ("HV0003",), ("HV0004",), ("HV0005",), ("hv0003",), ("HV0007",), (None,)], "c string")
    assert [r[0] for r in df.select(company_name("c")).collect()] == ["Juno", "Uber", "Via", "Lyft", None, None, None]


def test_relabel_touches_only_the_exact_substring(spark):
    df = spark.createDataFrame([("Boro Zone",), ("Borough Park",), ("N/A",), ("boro zone",)], "s string")
    assert [r[0] for r in df.select(relabel_service_zone("s")).collect()] == ["Green Zone", "Greenugh Park", "N/A", "boro zone"]


def test_month_label_and_a_bad_date(spark):
    ok = spark.createDataFrame([("2021-03-15",)], "d string").select(month_label("d")).first()[0]
    assert ok == "2021-03"
    with pytest.raises(Exception):
        spark.createDataFrame([("2021-13-45",)], "d string").select(month_label("d")).collect()


def test_lag_crosses_year_boundaries(spark):
    df = spark.createDataFrame([("2019-02-01 06:00:00", 3), ("2020-01-31 23:59:59", 2), ("2022-12-01 00:00:00", 0)], "t string, lag int")
    m, y = lagged_month(F.col("t").cast("timestamp_ntz"), F.col("lag"))
    assert [tuple(r) for r in df.select(m, y).collect()] == [("2018-11", "2018"), ("2019-11", "2019"), ("2022-12", "2022")]


def test_file_month_from_names(spark):
    df = spark.createDataFrame([("fhvhv_tripdata_2021-03.parquet",), ("raw/2021/fhvhv_tripdata_2021-11.parquet",), ("zones.csv",)], "n string")
    assert [r[0] for r in df.select(file_month("n")).collect()] == ["2021-03", "2021-11", None]


def test_surrogate_key_separates_null_and_equal_inputs(spark):
    df = spark.createDataFrame([("B1", "x"), ("B1", "x"), ("B1", None), (None, "x")], "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] == keys[1] and len(set(keys)) == 3


def test_feed_projections_keep_the_warehouse_columns(spark, small_dir):
    from cabflow.sources import read_feed

    assert len(project_feed(read_feed(spark, small_dir, "yellow"), "yellow").columns) == 18
    assert len(project_feed(read_feed(spark, small_dir, "green"), "green").columns) == 19
    assert project_feed(read_feed(spark, small_dir, "fhv"), "fhv").columns == [
        "dispatching_base_num", "pickup_datetime", "dropOff_datetime", "Affiliated_base_number"
    ]


def test_dead_column_drop(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "a int, dead string")
    assert drop_dead_column(df, "dead", verify=True).columns == ["a"]
    with pytest.raises(ValueError):
        drop_dead_column(spark.createDataFrame([(1, "x")], "a int, dead string"), "dead", verify=True)


def test_relationships_never_fail_on_null(spark):
    trips = spark.createDataFrame([(1,), (None,), (999,), (999,)], "z long")
    zones = spark.createDataFrame([(1,), (2,)], "id long")
    assert sorted(r.z for r in check_relationships(trips, "z", zones, "id").collect()) == [999, 999]


def test_error_severity_fails_and_warn_passes(spark):
    report = spark.createDataFrame([("unique", 3, "warn"), ("not_null", 0, "error")], "check_name string, failures long, severity string")
    graded = report.select("check_name", grade(F.col("failures"), F.col("severity")).alias("status"))
    assert [r.status for r in graded.collect()] == ["warn", "pass"]
    raise_on_errors(graded)
    failing = spark.createDataFrame([("x", 1, "error")], "check_name string, failures long, severity string")
    with pytest.raises(ValueError):
        raise_on_errors(failing.select("check_name", grade(F.col("failures"), F.col("severity")).alias("status")))
    assert Check("unique", "c").severity == "warn"
