"""Business rules shared by marts: company names and trip totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Narrow enough that seven parts add up without Spark reducing the scale.
SUMMABLE = T.DecimalType(28, 9)

HV_FARE_PARTS = ["base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips"]
STAGED_FARE_PARTS = [
    "base_passenger_fare",
    "tolls",
    "black_car_fund",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def company_name(license_num: Column | str) -> Column:
    """Licensee code to company; any other code gives NULL. Codes compare exactly."""
    c = _col(license_num)
    # Licensee codes and the company each one stands for.
    return (
        F.when(c == "HV0002", "Juno")
        .when(c == "HV0003", "Uber")
        .when(c == "HV0004", "Via")
        .when(c == "HV0005", "Lyft")
    )


def null_as_zero(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def hv_total_amount(parts: list[str] | None = None) -> Column:
    """What a high-volume rider paid, in dollars as double.

    Fare, tolls, black car fund, sales tax, congestion surcharge, airport fee
    and tips, NULL parts counted as 0; driver pay is not part of it.
    """
    cols = parts or HV_FARE_PARTS
    total = null_as_zero(cols[0])
    for p in cols[1:]:
        total = total + null_as_zero(p)
    return total


def exact_total(parts: list[str] | None = None) -> Column:
    """The same rider total over exact decimal columns (staged trips), NULL as 0."""
    cols = parts or STAGED_FARE_PARTS
    total = None
    for p in cols:
        term = F.coalesce(_col(p).cast(SUMMABLE), F.lit(0).cast(SUMMABLE))
        total = term if total is None else total + term
    return total
