"""Bronze staging: typed projections of the snapshots with a location key and audit columns.

Text passes through unchanged; only types are fixed. ``loaded_at`` is one value per run
(``as_of`` pins it, which keeps reruns and tests reproducible).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unirec.functions import geo_key, strict_iso_date
from unirec.functions.dates import is_bad_date


def audit_stamp(as_of: datetime | None = None) -> Column:
    """The load, processing or report time: ``as_of`` when given, else the query's start time."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def stage_places(snapshot: DataFrame, as_of: datetime | None = None) -> DataFrame:
    s = snapshot
    return s.select(
        F.col("cid").cast("decimal(20,0)").cast("string").alias("cid"),
        *[F.col(c).cast("string").alias(c) for c in (
            "name", "place_type", "street_name", "street_number", "district", "city",
            "state", "zipcode", "phone")],
        *[F.col(c).cast("double").alias(c) for c in ("rating", "rating_count")],
        F.col("is_operational").cast("string").alias("is_operational"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        geo_key("latitude", "longitude").alias("lat_lon"),
        audit_stamp(as_of).alias("loaded_at"),
        F.lit("google").alias("origin"),
    )


def stage_delivery(snapshot: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return snapshot.select(
        *[F.col(c).cast("string").alias(c) for c in (
            "slug", "name", "category", "cnpj", "street_name", "street_number", "complement",
            "district", "city", "state", "zipcode", "phone")],
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        geo_key("latitude", "longitude").alias("lat_lon"),
        audit_stamp(as_of).alias("loaded_at"),
        F.lit("ifood").alias("origin"),
    )


REGISTRY_TEXT = (
    "cnpj", "razao_social", "nome_fantasia", "logradouro", "numero", "complemento", "bairro",
    "municipio", "uf", "cep", "cnae_principal", "descricao_cnae", "situacao_cadastral",
)


def stage_registry(snapshot: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Registry rows with the opening date as ``timestamp_ntz``; unreadable dates become NULL."""
    return snapshot.select(
        *[F.col(c).cast("string").alias(c) for c in REGISTRY_TEXT],
        strict_iso_date("data_abertura").alias("data_abertura"),
        audit_stamp(as_of).alias("loaded_at"),
        F.lit("rfb").alias("origin"),
    )


def invalid_opening_dates(snapshot: DataFrame) -> DataFrame:
    """Tax ids whose non-NULL opening date is not a valid ``yyyy-MM-dd`` date, with the text."""
    return snapshot.where(is_bad_date("data_abertura")).select("cnpj", "data_abertura")
