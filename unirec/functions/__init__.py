"""Column expressions used by the cleaning and linkage jobs.

All functions return :class:`pyspark.sql.Column` built from Spark built-ins, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from unirec.functions.codes import (
    NULL_KEY_TOKEN,
    digits_only_tax_id,
    entity_id,
    mask_postal_code,
    mask_tax_id,
    surrogate_key,
)
from unirec.functions.dates import strict_iso_date
from unirec.functions.geo import geo_key, plain_decimal_text
from unirec.functions.text import (
    house_number_digits,
    house_number_rest,
    standardize_street,
    standardize_text,
)

__all__ = [
    "NULL_KEY_TOKEN",
    "digits_only_tax_id",
    "entity_id",
    "geo_key",
    "house_number_digits",
    "house_number_rest",
    "mask_postal_code",
    "mask_tax_id",
    "plain_decimal_text",
    "standardize_street",
    "standardize_text",
    "strict_iso_date",
    "surrogate_key",
]
