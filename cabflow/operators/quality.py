"""Generic data-quality checks and their grading.

Each check returns the failing values or rows as a DataFrame; ``grade``
turns failure counts into a status by the check's severity: 'warn' reports
and 'error' fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.operators.joins import bounded_broadcast


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with their count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationships(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``parent.field``; NULL never fails."""
    keys = bounded_broadcast(parent.select(F.col(field).alias("_parent_key")).distinct())
    present = df.where(F.col(column).isNotNull())
    return present.join(keys, present[column] == keys["_parent_key"], "left_anti")


def grade(failures: Column, severity: Column | str) -> Column:
    """'pass' without failures, otherwise the check's severity ('warn' or 'error')."""
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return F.when(failures == 0, F.lit("pass")).otherwise(sev)


@dataclass(frozen=True)
class Check:
    """A declared check: its kind, the column it guards and its severity."""

    name: str
    column: str
    severity: str = "warn"


def raise_on_errors(report: DataFrame) -> DataFrame:
    """Fail when any check graded 'error'; warnings pass through."""
    errors = report.where(F.col("status") == "error").limit(1).count()
    if errors:
        raise ValueError("a data-quality check with error severity failed")
    return report
