"""Suggested links beyond exact keys: nearby listings of equal name, and tax ids with one mistyped digit."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from unirec.functions import digits_only_tax_id
from unirec.functions.geo import EARTH_RADIUS_M, great_circle_m

TAX_ID_DIGITS = 14


def fold_name(name: str | None) -> str | None:
    """Upper-case letters and digits of a name without accents, single spaces between its words."""
    if name is None:
        return None
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"[\W_]+", " ", bare.upper()).strip()


@F.pandas_udf(StringType())
def folded_names(names: pd.Series) -> pd.Series:
    return names.map(fold_name)


def _on_sphere(df: DataFrame) -> DataFrame:
    """Rows with a name and a point, and the point's x, y and z in metres."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return (
        df.where("latitude IS NOT NULL AND longitude IS NOT NULL AND name IS NOT NULL")
        .withColumn("folded", folded_names("name"))
        .where("folded <> ''")
        .withColumn("x", EARTH_RADIUS_M * F.cos(lat) * F.cos(lon))
        .withColumn("y", EARTH_RADIUS_M * F.cos(lat) * F.sin(lon))
        .withColumn("z", EARTH_RADIUS_M * F.sin(lat))
    )


def nearby_listing_candidates(
    delivery: DataFrame, places: DataFrame, links: DataFrame, within_m: float = 500.0
) -> DataFrame:
    """(slug, cid, distance_m, taken): listings of equal name near each store that no link gives a listing.

    ``delivery`` and ``places`` are the cleaned sources and ``links`` the company links. Space is cut into cubes
    twice as wide as the distance, so a store meets every listing in reach in at most eight of them, anywhere on
    the globe, and the join is on name and cube. ``taken`` tells whether a store already holds the listing.
    """
    held = links.where("ifood_slug IS NOT NULL AND google_cid IS NOT NULL")
    alone = delivery.select("slug", "name", "latitude", "longitude").join(
        held.select(F.col("ifood_slug").alias("slug")).distinct(), "slug", "left_anti"
    )
    reach = within_m * 1.001  # rounding must not lose a pair at the very edge
    stores, listings = _on_sphere(alone), _on_sphere(places.select("cid", "name", "latitude", "longitude"))
    for axis in "xyz":
        first, last = (F.floor((F.col(axis) + side) / (2 * reach)) for side in (-reach, reach))
        stores = stores.withColumn(f"c{axis}", F.explode(F.sequence(first, last)))
        listings = listings.withColumn(f"c{axis}", F.floor(F.col(axis) / (2 * reach)))
    cube = ["folded", "cx", "cy", "cz"]
    pairs = stores.select(*cube, "slug", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).join(
        listings.select(*cube, "cid", "latitude", "longitude"), cube
    )
    near = pairs.withColumn("distance_m", great_circle_m("lat", "lon", "latitude", "longitude"))
    taken = held.select(F.col("google_cid").alias("cid")).distinct().withColumn("taken", F.lit(True))
    return near.where(F.col("distance_m") <= within_m).join(taken, "cid", "left").select(
        "slug", "cid", "distance_m", F.coalesce("taken", F.lit(False)).alias("taken")
    )


def mistyped_tax_id_suggestions(delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """(slug, tax_id, suggested_tax_id, same_postal_code) for tax ids one digit away from a registered one.

    Both frames are cleaned sources with their raw tax id. Ids are joined on their 14 forms with one digit blanked;
    at most ten ids share a form, so nothing fans out, and each wrong id is looked up once for all its stores.
    """
    stores = delivery.select("slug", "zipcode", digits_only_tax_id("raw_cnpj").alias("tax_id"))
    registered = registry.select(digits_only_tax_id("raw_cnpj").alias("suggested_tax_id"), "cep").where(
        "suggested_tax_id IS NOT NULL"
    )
    known = registered.select("suggested_tax_id").distinct()
    unknown = stores.select("tax_id").where("tax_id IS NOT NULL").distinct().join(
        known, F.col("tax_id") == F.col("suggested_tax_id"), "left_anti"
    )

    def blanked(df: DataFrame, tax_id: str) -> DataFrame:
        digits = F.regexp_replace(tax_id, "[^0-9]", "")
        places = F.array(*map(F.lit, range(1, TAX_ID_DIGITS + 1)))
        forms = F.transform(places, lambda i: F.concat(
            F.substring(digits, F.lit(1), i - 1), F.lit("_"), F.substring(digits, i + 1, F.lit(TAX_ID_DIGITS))))
        return df.select(tax_id, F.explode(forms).alias("form"))

    pairs = blanked(unknown, "tax_id").join(blanked(known, "suggested_tax_id"), "form").drop("form")
    codes = registered.where("cep IS NOT NULL").select(
        "suggested_tax_id", F.col("cep").alias("zipcode"), F.lit(True).alias("same")
    ).distinct()
    return stores.join(pairs, "tax_id").join(codes, ["suggested_tax_id", "zipcode"], "left").select(
        "slug", "tax_id", "suggested_tax_id", F.coalesce("same", F.lit(False)).alias("same_postal_code")
    )
