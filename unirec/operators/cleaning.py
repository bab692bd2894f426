"""Silver cleaning of each source: standardised text, masks and surrogate keys.

Each job is one ``select`` of built-in expressions over the staged source: no shuffle, and
Catalyst collapses it with the staging projection into one code-generated stage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirec.functions import (
    house_number_digits,
    house_number_rest,
    mask_postal_code,
    mask_tax_id,
    standardize_street,
    standardize_text,
    surrogate_key,
)
from unirec.operators.staging import audit_stamp

U = standardize_text


def clean_places(staged: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Map listings: upper-cased text, ``R.`` street prefix, house number split, postal mask."""
    return staged.select(
        surrogate_key("cid").alias("sk_google"),
        F.col("cid"),
        U("name").alias("name"),
        U("place_type").alias("place_type"),
        standardize_street("street_name").alias("street_name"),
        house_number_digits("street_number").alias("street_number"),
        house_number_rest("street_number").alias("complement"),
        U("district").alias("district"),
        U("city").alias("city"),
        U("state").alias("state"),
        mask_postal_code("zipcode").alias("zipcode"),
        "phone", "rating", "rating_count", "is_operational", "latitude", "longitude", "lat_lon",
        F.lit("google").alias("origin"),
        audit_stamp(as_of).alias("processed_at"),
    )


def clean_delivery(staged: DataFrame, as_of: datetime | None = None, keep_raw_tax_id: bool = False) -> DataFrame:
    """Delivery stores: upper-cased text, ``R.`` street prefix, postal and tax id masks.

    ``keep_raw_tax_id`` appends the tax id as given, ``raw_cnpj``, for reports on raw forms.
    """
    raw = [F.col("cnpj").alias("raw_cnpj")] if keep_raw_tax_id else []
    return staged.select(
        surrogate_key("slug").alias("sk_ifood"),
        F.col("slug"),
        U("name").alias("name"),
        U("category").alias("category"),
        mask_tax_id("cnpj").alias("cnpj"),
        U("street_number").alias("street_number"),
        standardize_street("street_name").alias("street_name"),
        U("complement").alias("complement"),
        U("district").alias("district"),
        U("city").alias("city"),
        U("state").alias("state"),
        mask_postal_code("zipcode").alias("zipcode"),
        "phone", "latitude", "longitude", "lat_lon",
        F.lit("ifood").alias("origin"),
        audit_stamp(as_of).alias("processed_at"),
        *raw,
    )


def clean_registry(staged: DataFrame, as_of: datetime | None = None, keep_raw_tax_id: bool = False) -> DataFrame:
    """Tax register: shared column names, upper-cased text, trimmed tax id and postal masks.

    The street prefix rule is not applied: the register already spells ``RUA`` out. The
    surrogate key hashes the masked tax id. ``keep_raw_tax_id`` appends the tax id as given.
    """
    raw = [F.col("cnpj").alias("raw_cnpj")] if keep_raw_tax_id else []
    masked = mask_tax_id("cnpj", trim_first=True)
    return staged.select(
        surrogate_key(masked).alias("sk_rfb"),
        masked.alias("cnpj"),
        U("razao_social").alias("real_name"),
        U("nome_fantasia").alias("name"),
        U("logradouro").alias("street_name"),
        F.col("numero").alias("street_number"),
        U("complemento").alias("complement"),
        U("bairro").alias("district"),
        U("municipio").alias("city"),
        U("uf").alias("state"),
        mask_postal_code("cep", trim_first=True).alias("cep"),
        F.col("cnae_principal"),
        U("descricao_cnae").alias("cnae_description"),
        U("situacao_cadastral").alias("status"),
        F.col("data_abertura"),
        F.lit("rfb").alias("origin"),
        audit_stamp(as_of).alias("processed_at"),
        *raw,
    )
