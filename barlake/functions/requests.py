"""Column functions for ingest requests: ticker lists, trade dates and fetch windows.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.util import as_col

# Leading or trailing white space of a ticker item: ASCII and Unicode spaces, plus the
# separator and next-line controls that a Python ``str.strip`` also removes.
EDGE_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"

# A trade date is four year digits, then one- or two-digit month and day. There is no year 0.
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_tickers(tickers) -> Column:
    """Split comma-separated ticker text into a clean symbol array.

    Items are trimmed of any white space and upper-cased; empty items and repeats are
    dropped, keeping the order of first appearance. Null text gives an empty array.
    """
    items = F.split(F.coalesce(as_col(tickers), F.lit("")), ",", -1)
    cleaned = F.transform(items, lambda s: F.upper(F.regexp_replace(s, EDGE_SPACE, "")))
    return F.array_distinct(F.filter(cleaned, lambda s: s != F.lit("")))


def parse_trade_date(text) -> Column:
    """Parse year-month-day text (one- or two-digit month and day) into a DATE.

    Anything else, including surrounding white space, other separators and dates that do
    not exist, gives null.
    """
    c = as_col(text)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-M-d"))


def fetch_window(trade_date, days: int = 7) -> Column:
    """The fetch range of a request date: a struct of ISO start and exclusive end."""
    d = as_col(trade_date)
    return F.struct(
        F.date_format(d, "yyyy-MM-dd").alias("window_start"),
        F.date_format(F.date_add(d, days), "yyyy-MM-dd").alias("window_end"),
    )


def is_weekday(day) -> Column:
    """True for Monday to Friday."""
    return F.weekday(as_col(day)) < 5
