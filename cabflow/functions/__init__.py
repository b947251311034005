"""Column functions: each takes and returns a ``Column`` and runs inside Spark's codegen."""

from cabflow.functions.calendar import file_month, lagged_month, month_label, partition_date, pickup_month
from cabflow.functions.cleaning import (
    base_number_text_ok,
    default_airport_fee,
    default_flag,
    default_wav_match,
    exact,
    originating_base,
    parse_base_number,
    relabel_service_zone,
    surrogate_key,
)
from cabflow.functions.business import company_name, exact_total, hv_total_amount, null_as_zero

__all__ = [
    "base_number_text_ok",
    "company_name",
    "default_airport_fee",
    "default_flag",
    "default_wav_match",
    "exact",
    "exact_total",
    "file_month",
    "hv_total_amount",
    "lagged_month",
    "month_label",
    "null_as_zero",
    "originating_base",
    "parse_base_number",
    "partition_date",
    "pickup_month",
    "relabel_service_zone",
    "surrogate_key",
]
