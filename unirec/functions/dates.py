"""Dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unirec.functions._cols import ColumnOrName, as_col


def strict_iso_date(c: ColumnOrName) -> Column:
    """``timestamp_ntz`` at midnight for a valid calendar date written exactly ``yyyy-MM-dd``.

    Anything else (``0000-00-00``, ``dd/MM/yyyy``, ``2020-02-30``, NULL) gives NULL.
    """
    v = as_col(c)
    shaped = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(v, "yyyy-MM-dd").cast("timestamp_ntz"))


def is_bad_date(c: ColumnOrName) -> Column:
    """True for a non-NULL value that ``strict_iso_date`` cannot read."""
    v = as_col(c)
    return v.isNotNull() & strict_iso_date(v).isNull()


def utc_day(c: ColumnOrName) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(c)) / 86_400_000_000).cast("int"))


def utc_month(c: ColumnOrName) -> Column:
    """The UTC month of a timestamp written ``yyyy-MM``."""
    return F.date_format(utc_day(c), "yyyy-MM")
