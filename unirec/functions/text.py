"""Text standardisation: case, outer spaces, street prefixes and house numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unirec.functions._cols import ColumnOrName, as_col


def standardize_text(c: ColumnOrName) -> Column:
    """Upper-case, then strip leading and trailing U+0020 spaces.

    Accents, tabs, no-break spaces and inner spaces are kept; NULL stays NULL. Spark's
    ``trim`` removes only the ASCII space, which is exactly the rule wanted here.
    """
    return F.trim(F.upper(as_col(c)))


def standardize_street(c: ColumnOrName) -> Column:
    """``standardize_text`` and then a leading ``R.`` plus any spaces after it becomes ``RUA ``.

    The prefix test runs on the trimmed text and always emits a single space, so
    `` R. Sol`` and ``R.Sol`` both give ``RUA SOL``.
    """
    return F.regexp_replace(standardize_text(c), r"^R\. *", "RUA ")


def house_number_digits(c: ColumnOrName) -> Column:
    """Every ASCII digit of the value, in order (``332A`` -> ``332``, ``12-14`` -> ``1214``).

    Gives ``''`` when the value has no digit and NULL for NULL.
    """
    return F.regexp_replace(as_col(c), "[^0-9]", "")


def house_number_rest(c: ColumnOrName) -> Column:
    """Every non-digit character of the value, in order (``332A`` -> ``A``); ``''`` when none."""
    return F.regexp_replace(as_col(c), "[0-9]", "")
