"""Column functions for bar values: dates in exchange time, missing values and volumes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.util import as_col

MICROS_PER_DAY = 86_400_000_000


def trade_date_of(instant, zone) -> Column:
    """Calendar date of a timestamp instant in an IANA zone, independent of the session zone.

    ``from_utc_timestamp`` shifts the instant to the zone's wall time; its epoch
    microseconds then name the local day directly, with daylight saving applied.
    """
    wall = F.from_utc_timestamp(as_col(instant), as_col(zone))
    return F.date_from_unix_date(F.floor(F.unix_micros(wall) / F.lit(MICROS_PER_DAY)).cast("int"))


def is_missing(value) -> Column:
    """True when a double is null or NaN."""
    c = as_col(value)
    return c.isNull() | F.isnan(c)


def all_missing(values) -> Column:
    """True when every one of the given doubles is null or NaN."""
    return reduce(lambda a, b: a & b, [is_missing(v) for v in values])


def nan_to_null(value) -> Column:
    """A double with NaN turned into null."""
    return F.nanvl(as_col(value), F.lit(None).cast("double"))


def is_fractional(value) -> Column:
    """True for a present, non-NaN double that no BIGINT can hold: a fraction, or too large."""
    c = as_col(value)
    return c.isNotNull() & ~F.isnan(c) & ((c != F.rint(c)) | (F.abs(c) >= F.lit(2.0**63)))


def whole_to_long(value) -> Column:
    """A whole-number double as BIGINT; null for null, NaN or a fractional value."""
    c = nan_to_null(value)
    return F.when(c == F.rint(c), c.try_cast("bigint"))


def same_value(a, b) -> Column:
    """Null-safe equality in which NaN also equals NaN."""
    return as_col(a).eqNullSafe(as_col(b))
