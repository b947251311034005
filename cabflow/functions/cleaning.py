"""Cleaning rules applied when raw high-volume trips are staged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.schemas import EXACT

# Marker that stands in for a NULL input when trip keys are hashed.
NULL_MARKER = "_cabflow_null_"

# An integer text: ASCII digits, optionally surrounded by spaces.
_INTEGER_TEXT = r"\A *[0-9]+ *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_number_text_ok(text: Column | str) -> Column:
    """True when a base number, stripped of capital B's, is an integer text."""
    return F.btrim(_col(text), F.lit("B")).rlike(_INTEGER_TEXT)


def _strip_b(text: Column) -> Column:
    return F.btrim(text, F.lit("B"))


def parse_base_number(text: Column | str, strict: bool = False) -> Column:
    """Base code to integer: '' is NULL, capital B's are stripped at both ends.

    ``B02510`` gives 2510 and surrounding spaces are ignored. Text that is not
    an integer afterwards (lower case, other letters) gives NULL, or fails the
    query when ``strict`` is set.
    """
    raw = F.nullif(_col(text), F.lit(""))
    stripped = _strip_b(raw)
    if strict:
        return stripped.cast("bigint")
    return F.when(stripped.rlike(_INTEGER_TEXT), F.trim(stripped).try_cast("bigint"))


def originating_base(originating: Column | str, dispatching: Column | str, strict: bool = False) -> Column:
    """Originating base as an integer, falling back to the dispatching base when blank."""
    chosen = F.coalesce(F.nullif(_col(originating), F.lit("")), _col(dispatching))
    if strict:
        return _strip_b(chosen).cast("bigint")
    stripped = _strip_b(F.nullif(chosen, F.lit("")))
    return F.when(stripped.rlike(_INTEGER_TEXT), F.trim(stripped).try_cast("bigint"))


def default_flag(flag: Column | str, default: str = "N") -> Column:
    """NULL or '' becomes the default; every other value, ' ' included, is kept."""
    return F.coalesce(F.nullif(_col(flag), F.lit("")), F.lit(default))


def default_wav_match(flag: Column | str) -> Column:
    """Unknown vehicle accessibility stays 'NA' rather than 'N'."""
    return default_flag(flag, "NA")


def exact(c: Column | str) -> Column:
    """Miles and money as exact decimal(38,9), NULL kept."""
    return _col(c).cast(EXACT)


def default_airport_fee(c: Column | str) -> Column:
    """The one amount given a default: NULL airport fee becomes 0."""
    return F.coalesce(exact(c), F.lit(0).cast(EXACT))


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the dash-joined text of the inputs, NULL rendered as a marker.

    Two rows share a key exactly when all inputs are equal.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def relabel_service_zone(c: Column | str) -> Column:
    """The outer-borough service zone is called 'Green Zone': 'Boro' becomes 'Green'."""
    return F.replace(_col(c), F.lit("Boro"), F.lit("Green"))
