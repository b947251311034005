"""Date and month helpers for partitioning and for resolving run months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partition_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp, the partition key of trip tables."""
    return F.to_date(_col(ts))


def clock_hour(ts: Column | str) -> Column:
    """Start of the hour on the wall clock, in any session time zone and across clock changes."""
    c = _col(ts)
    return c.cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.extract(F.lit("SECOND"), c))


def pickup_month(ts: Column | str) -> Column:
    """'YYYY-MM' of a wall-clock timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_label(date_text: Column | str) -> Column:
    """'YYYY-MM-DD' text to 'YYYY-MM'; a malformed date fails the query."""
    return F.date_format(F.to_date(_col(date_text), "yyyy-MM-dd"), "yyyy-MM")


def lagged_month(ts: Column | str, lag_months: Column | int) -> tuple[Column, Column]:
    """The data month a run loads: its calendar month shifted back by the lag.

    Returns ('YYYY-MM', 'YYYY') columns.
    """
    lag = F.lit(lag_months) if isinstance(lag_months, int) else lag_months
    shifted = F.add_months(F.trunc(F.to_date(_col(ts)), "month"), -lag)
    return F.date_format(shifted, "yyyy-MM"), F.date_format(shifted, "yyyy")


def file_month(file_name: Column | str) -> Column:
    """The 'YYYY-MM' named in a monthly file name such as 'fhvhv_tripdata_2021-03.parquet'."""
    return F.nullif(F.regexp_extract(_col(file_name), r"(\d{4}-\d{2})", 1), F.lit(""))
