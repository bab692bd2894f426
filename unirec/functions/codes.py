"""Postal codes, tax ids and hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unirec.functions._cols import ColumnOrName, as_col

# Text that stands for a NULL field inside hashed keys, so that a key is never NULL and
# published ids stay equal to those of existing consumers of the company table.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def mask_postal_code(c: ColumnOrName, trim_first: bool = False) -> Column:
    """Drop ``-``, left-pad with ``0`` to 8 characters and write as ``NNNNN-NNN``.

    Longer values keep their first 8 characters (``lpad`` truncates). With ``trim_first``
    outer spaces are stripped before anything else. NULL stays NULL.
    """
    v = as_col(c)
    if trim_first:
        v = F.trim(v)
    padded = F.lpad(F.replace(v, F.lit("-"), F.lit("")), 8, "0")
    return F.concat(F.substring(padded, 1, 5), F.lit("-"), F.substring(padded, 6, 3))


def _mask14(padded: Column) -> Column:
    return F.concat(
        F.substring(padded, 1, 2),
        F.lit("."),
        F.substring(padded, 3, 3),
        F.lit("."),
        F.substring(padded, 6, 3),
        F.lit("/"),
        F.substring(padded, 9, 4),
        F.lit("-"),
        F.substring(padded, 13, 2),
    )


def mask_tax_id(c: ColumnOrName, trim_first: bool = False) -> Column:
    """Left-pad with ``0`` to 14 characters and write as ``NN.NNN.NNN/NNNN-NN``.

    There is no check-digit test and no punctuation repair: ``''`` becomes
    ``00.000.000/0000-00`` and an already masked value is garbled. ``concat`` keeps NULL
    as NULL, so missing tax ids never match one another.
    """
    v = as_col(c)
    if trim_first:
        v = F.trim(v)
    return _mask14(F.lpad(v, 14, "0"))


def digits_only_tax_id(c: ColumnOrName) -> Column:
    """Keep the digits only, then pad and mask; NULL when no digit or more than 14 remain.

    Inputs that differ only in punctuation, spaces or a lost leading zero give the same id.
    """
    digits = F.regexp_replace(as_col(c), "[^0-9]", "")
    usable = (F.length(digits) >= 1) & (F.length(digits) <= 14)
    return F.when(usable, _mask14(F.lpad(digits, 14, "0")))


def surrogate_key(c: ColumnOrName, null_token: str = NULL_KEY_TOKEN) -> Column:
    """Lower-case hex MD5 of one natural key, cast to text; NULL hashes ``null_token``."""
    return F.md5(F.coalesce(as_col(c).cast("string"), F.lit(null_token)))


def entity_id(*cols: ColumnOrName, null_token: str = NULL_KEY_TOKEN) -> Column:
    """Lower-case hex MD5 of the fields joined by ``-``, each NULL written ``null_token``.

    The id changes whenever a record gains or loses a link, by design.
    """
    parts = [F.coalesce(as_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
