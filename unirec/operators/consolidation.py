"""Consolidation: one link row per company, its ids and 21 attributes merged by source priority.

Three parts are unioned, each tagged with its origin:

* part A ('ifood'): every store, with each registry row of equal tax id, each place at the
  store's exact point and each place at the registry row's street and number. The three
  pairings multiply by design (m location hits and n address hits give m x n rows);
* part B ('google'): every place no store took, with its best registry row at its address;
* part C ('rfb'): every registry row that neither a store nor a part B place claimed.

Attributes ride along the joins, so the consolidated table is a projection of the link rows
and never re-joins the sources on hot keys. The two variants change which places are
orphans (``lossless``) or reduce each store to one place before joining (``one_place``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unirec.functions import entity_id, surrogate_key
from unirec.operators import linkage as L

DEFAULT = "default"
LOSSLESS = "lossless"
ONE_PLACE = "one_place"
VARIANTS = (DEFAULT, LOSSLESS, ONE_PLACE)

# Column order of the consolidated silver table (ids, 21 attributes, origin).
ATTRIBUTES = (
    "name", "address_street_name", "address_street_number", "address_district", "address_city",
    "address_state", "address_zipcode", "latitude", "longitude", "has_rfb", "rfb_document_number",
    "rfb_situation", "rfb_cnae", "rfb_social_name", "rfb_trading_name", "google_cid",
    "google_place_type", "google_rating", "google_rating_count", "ifood_slug", "ifood_category",
)
CONSOLIDATED = ("sk_ifood", "sk_google", "sk_rfb", *ATTRIBUTES, "origin")
LINK_COLUMNS = (
    "company_id", "ifood_slug", "google_cid", "rfb_document_number", "sk_ifood", "sk_google",
    "sk_rfb", "origin",
)

_TYPES = {
    "latitude": "double", "longitude": "double", "google_rating": "double",
    "google_rating_count": "double", "has_rfb": "boolean",
}


def _typed_null(name: str) -> Column:
    return F.lit(None).cast(_TYPES.get(name, "string")).alias(name)


# Address columns in which a listing fills what store and register leave open.
_FILLED = ("street_name", "district", "city", "state", "zipcode")
_LISTED = {"google_cid": "cid", "google_place_type": "place_type", "google_rating": "rating",
           "google_rating_count": "rating_count", "listed_name": "name"}


def _present_key(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), surrogate_key(name))


def _store_attributes(store_registry: DataFrame) -> DataFrame:
    """Store-registry rows with their attributes merged, so that the joins with listings move each value once."""
    def first(s: str, r: str | None = None) -> Column:
        return F.coalesce(F.col(f"s_{s}"), F.col(f"r_{r or s}"))

    return store_registry.select(
        F.col("s_slug").alias("ifood_slug"),
        F.col("s_category").alias("ifood_category"),
        F.col("s_cnpj").alias("rfb_document_number"),
        F.col("s_latitude").alias("latitude"),
        F.col("s_longitude").alias("longitude"),
        first("name").alias("name"),
        *[first(c, "cep" if c == "zipcode" else c).alias(f"address_{c}") for c in (*_FILLED, "street_number")],
        F.col("r_cnpj").isNotNull().alias("has_rfb"),
        F.col("r_status").alias("rfb_situation"),
        F.col("r_cnae_principal").alias("rfb_cnae"),
        F.col("r_real_name").alias("rfb_social_name"),
        F.col("r_name").alias("rfb_trading_name"),
        "r_street_name", "r_street_number",
        *[_typed_null(c) for c in _LISTED],
    )


def _add_places(rows: DataFrame, places: DataFrame, keys: list[str], place_keys: list[str], only_first: bool = False) -> DataFrame:
    """Pair ``rows`` with the listings of equal keys, which fill the attributes that no earlier listing gave.

    With ``only_first`` a row that has a listing takes nothing from another one.
    """
    p = L.prefixed(places, "p_", L.PLACE_COLS)
    joined = L.left_join_spread(rows, p, keys, [f"p_{k}" for k in place_keys], "ifood_slug")
    filled = _LISTED | {f"address_{c}": c for c in _FILLED}

    def fill(name: str) -> Column:
        value = F.col(f"p_{filled[name]}")
        return F.coalesce(F.col(name), F.when(F.col("google_cid").isNull(), value) if only_first else value).alias(name)

    return joined.select(*[fill(c) if c in filled else F.col(c) for c in rows.columns])


def place_pairs(store_registry: DataFrame, places: DataFrame) -> DataFrame:
    """Part A pairs: store-registry rows with each listing at the store's point, then each at the register's address."""
    rows = _add_places(_store_attributes(store_registry), places, ["latitude", "longitude"], ["latitude", "longitude"])
    return _add_places(rows, places, ["r_street_name", "r_street_number"], ["street_name", "street_number"])


def _one_place_pairs(store_registry: DataFrame, places: DataFrame) -> DataFrame:
    """Part A with at most one place: the smallest cid at the point, else at the registry address.

    Places are first reduced to their smallest cid per point and per address (grouped ``min``
    over a struct led by the numeric cid), so every join has at most one partner.
    """
    num = F.col("cid").cast("decimal(20,0)")

    def smallest(keys: list[str]) -> DataFrame:
        keyed = places.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
        others = [c for c in L.PLACE_COLS if c not in keys]
        agg = keyed.groupBy(*keys).agg(F.min(F.struct(num.alias("_n"), *others)).alias("_p"))
        return agg.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in others])

    point, address = ["latitude", "longitude"], ["street_name", "street_number"]
    rows = _add_places(_store_attributes(store_registry), smallest(point), point, point)
    return _add_places(rows, smallest(address), [f"r_{k}" for k in address], address, only_first=True)


def delivery_records(pairs: DataFrame) -> DataFrame:
    """Part A rows from :func:`place_pairs`; surrogate keys are hashed here, so no join has to move them."""
    made = {
        "sk_ifood": surrogate_key("ifood_slug"),
        "sk_google": _present_key("google_cid"),
        "sk_rfb": F.when(F.col("has_rfb"), surrogate_key("rfb_document_number")),
        "name": F.coalesce("listed_name", "name"),
        "origin": F.lit("ifood"),
    }
    return pairs.select(*[made.get(c, F.col(c)).alias(c) for c in CONSOLIDATED])


def place_records(best: DataFrame) -> DataFrame:
    """Orphan places with their best registry row (``w_*`` columns of ``best_registry_match``)."""
    def w(c: str) -> Column:
        return F.col(f"w_{c}")

    return best.select(
        _typed_null("sk_ifood"),
        surrogate_key("cid").alias("sk_google"),
        w("sk_rfb").alias("sk_rfb"),
        F.col("name"),
        F.col("street_name").alias("address_street_name"),
        w("street_number").alias("address_street_number"),
        F.col("district").alias("address_district"),
        F.col("city").alias("address_city"),
        F.col("state").alias("address_state"),
        F.col("zipcode").alias("address_zipcode"),
        F.col("latitude"),
        F.col("longitude"),
        w("cnpj").isNotNull().alias("has_rfb"),
        w("cnpj").alias("rfb_document_number"),
        w("status").alias("rfb_situation"),
        w("cnae_principal").alias("rfb_cnae"),
        w("real_name").alias("rfb_social_name"),
        w("name").alias("rfb_trading_name"),
        F.col("cid").alias("google_cid"),
        F.col("place_type").alias("google_place_type"),
        F.col("rating").alias("google_rating"),
        F.col("rating_count").alias("google_rating_count"),
        _typed_null("ifood_slug"),
        _typed_null("ifood_category"),
        F.lit("google").alias("origin"),
    )


def registry_records(orphans: DataFrame) -> DataFrame:
    return orphans.select(
        _typed_null("sk_ifood"),
        _typed_null("sk_google"),
        surrogate_key("cnpj").alias("sk_rfb"),
        F.coalesce(F.col("name"), F.col("real_name")).alias("name"),
        F.col("street_name").alias("address_street_name"),
        F.col("street_number").alias("address_street_number"),
        F.col("district").alias("address_district"),
        F.col("city").alias("address_city"),
        F.col("state").alias("address_state"),
        F.col("cep").alias("address_zipcode"),
        _typed_null("latitude"),
        _typed_null("longitude"),
        F.lit(True).alias("has_rfb"),
        F.col("cnpj").alias("rfb_document_number"),
        F.col("status").alias("rfb_situation"),
        F.col("cnae_principal").alias("rfb_cnae"),
        F.col("real_name").alias("rfb_social_name"),
        F.col("name").alias("rfb_trading_name"),
        *[_typed_null(c) for c in ("google_cid", "google_place_type", "google_rating", "google_rating_count",
                                   "ifood_slug", "ifood_category")],
        F.lit("rfb").alias("origin"),
    )


def company_records(
    places: DataFrame, delivery: DataFrame, registry: DataFrame, variant: str = DEFAULT
) -> DataFrame:
    """All link rows with ``company_id`` and the consolidated columns, parts A, B and C unioned.

    ``places``, ``delivery`` and ``registry`` are the cleaned sources. Repeated rows stay.
    """
    if variant not in VARIANTS:
        raise ValueError(f"unknown variant {variant!r}; expected one of {VARIANTS}")
    store_registry = L.stores_with_registry(delivery, registry)
    pairs = _one_place_pairs(store_registry, places) if variant == ONE_PLACE else place_pairs(store_registry, places)
    part_a = delivery_records(pairs)

    if variant == LOSSLESS:
        held = part_a.select(F.col("google_cid").alias("_cid")).where(F.col("_cid").isNotNull()).distinct()
        orphans = places.join(held, places["cid"] == held["_cid"], "left_anti")
    else:
        orphans = L.places_without_store(delivery, places)
    best = L.best_registry_match(orphans, registry)
    part_b = place_records(best)
    part_c = registry_records(L.orphan_registry(registry, delivery, best))

    return with_company_ids(part_a.unionByName(part_b).unionByName(part_c))


def with_company_ids(records: DataFrame) -> DataFrame:
    return records.select(
        entity_id("ifood_slug", "google_cid", "rfb_document_number").alias("company_id"), *CONSOLIDATED
    )


def company_links(records: DataFrame) -> DataFrame:
    """Identity columns of the link rows."""
    return records.select(*LINK_COLUMNS)


def consolidated_companies(records: DataFrame) -> DataFrame:
    """The consolidated silver table: surrogate keys, 21 attributes and origin."""
    return records.select(*CONSOLIDATED)
