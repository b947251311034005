"""The command-line runner."""

from __future__ import annotations

import pytest

from cabflow import cli


def test_every_job_name_is_listed(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(listed) and {*cli.JOBS, *cli.TABLE_JOBS, *cli.FILE_JOBS} == set(listed)


def test_the_monthly_run_reads_files_from_the_lake(spark, small_dir, tmp_path):
    data = str(tmp_path / "data")
    for name in ("landed_files", "load_runs", "zone_lookup"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    month = spark.read.parquet(f"{small_dir}/hv_trips.parquet").where("source_file like '%2021-03%'").drop("source_file")
    month.write.parquet(f"{data}/raw/2021/fhvhv_tripdata_2021-03.parquet")
    out = str(tmp_path / "report")
    assert cli.run(spark, "run_monthly", data, out, str(tmp_path / "warehouse"), ("2021-03",)) == 1
    assert spark.read.parquet(out).first().loaded_rows == month.count()
