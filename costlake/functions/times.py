"""Date and time columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cluster_time(text: Column) -> Column:
    """Cluster report time ``2026-10-11 09:00:00 +0000 UTC`` -> UTC timestamp."""
    return F.to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")


def cluster_date(text: Column) -> Column:
    """Calendar day of a cluster report time (the text is already UTC)."""
    return F.to_date(F.substring(text, 1, 10))


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.to_date(F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd"))


def azure_date(text: Column) -> Column:
    """Azure ``Date``: ``YYYY-MM-DD`` or ``MM/DD/YYYY``."""
    t = F.trim(text)
    return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "MM/dd/yyyy"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def days_in_month(d: Column) -> Column:
    return F.dayofmonth(F.last_day(d))
