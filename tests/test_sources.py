"""Readers on files the test writes: declared schemas, month selection, drifting types, month tables."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from cabflow.plans import staging
from cabflow.schemas import FHV_CONFORMED_SCHEMA, HV_RAW_SCHEMA
from cabflow.sources import conform_schema, read_declared, read_external, read_month, sql_over_view
from cabflow.sources.drift import schema_from_entries


def test_declared_schema_matches_by_name(spark, tmp_path):
    path = str(tmp_path / "f.parquet")
    pq.write_table(pa.table({"b": [1, 2], "extra": ["x", "y"]}), path)
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    got = read_declared(spark, path, schema)
    assert got.columns == ["a", "b"]
    assert [tuple(r) for r in got.collect()] == [(None, 1), (None, 2)]


def test_month_from_a_path_template(spark, tmp_path):
    for month in ("2021-01", "2021-02"):
        folder = tmp_path / month[:4]
        folder.mkdir(exist_ok=True)
        pq.write_table(pa.table({"trip_miles": [float(month[-1])]}), str(folder / f"fhvhv_tripdata_{month}.parquet"))
    template = str(tmp_path / "{year}" / "fhvhv_tripdata_{month}.parquet")
    got = read_month(spark, template, "2021-02", HV_RAW_SCHEMA)
    assert [r.trip_miles for r in got.collect()] == [2.0]
    assert len(got.columns) == 24


def test_external_table_typed_by_one_designated_file(spark, tmp_path):
    pq.write_table(pa.table({"a": pa.array([1], pa.int64())}), str(tmp_path / "ref.parquet"))
    pq.write_table(pa.table({"a": pa.array([2], pa.int64()), "z": [1.0]}), str(tmp_path / "other.parquet"))
    got = read_external(spark, str(tmp_path / "*.parquet"), schema_file=str(tmp_path / "ref.parquet"))
    assert got.columns == ["a"] and sorted(r.a for r in got.collect()) == [1, 2]


def test_sql_over_a_view(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert sql_over_view(df, "batch_view", "SELECT * FROM batch_view").count() == 2


def _fhv_file(path, pu_type, sr_type, n=3):
    # A legacy monthly file made up for the test, with the given physical types.
    when = [dt.datetime(2020, 1, 1, 10, i) for i in range(n)]
    cols = {
        "dispatching_base_num": ["B00001"] * n,
        "pickup_datetime": pa.array(when, pa.timestamp("us")),
        "dropOff_datetime": pa.array(when, pa.timestamp("us")),
        "PUlocationID": pa.array([132, None, 7][:n], pu_type) if pu_type != pa.float64() else pa.array([132.0, None, 7.0][:n]),
        "DOlocationID": pa.array([1.0, 2.0, None][:n]),
        "SR_Flag": pa.nulls(n) if sr_type == pa.null() else pa.array([1, None, 1][:n], sr_type),
        "Affiliated_base_number": ["B00002", None, ""][:n],
    }
    pq.write_table(pa.table(cols), path)


def test_drifting_files_conform_from_their_footers(spark, tmp_path):
    paths = []
    for i, (pu, sr) in enumerate([(pa.int64(), pa.null()), (pa.int32(), pa.int32()), (pa.float64(), pa.float64()), (pa.int64(), pa.int64())]):
        p = str(tmp_path / f"fhv_{i}.parquet")
        _fhv_file(p, pu, sr)
        paths.append(p)
    got = conform_schema(spark, paths, FHV_CONFORMED_SCHEMA)
    assert got.schema == FHV_CONFORMED_SCHEMA
    rows = got.collect()
    assert len(rows) == 12
    assert sorted((r.PUlocationID for r in rows), key=lambda v: (v is None, v)) == [7] * 4 + [132] * 4 + [None] * 4
    assert sum(1 for r in rows if r.SR_Flag == 1) == 6


def test_listing_entries_become_schemas():
    s = schema_from_entries(["PUlocationID:int64", "SR_Flag:null", "pickup_datetime:timestamp[us]", "x:double"])
    assert [f.dataType for f in s.fields] == [T.LongType(), T.NullType(), T.TimestampNTZType(), T.DoubleType()]


def test_facts_and_staging_have_equal_row_counts(spark, odd_dir):
    assert staging.trip_facts_view(spark, odd_dir).count() == staging.stage_hv_trips(spark, odd_dir).count()
    assert F is not None
