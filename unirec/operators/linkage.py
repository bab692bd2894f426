"""Record linkage between delivery stores, map listings and the tax register.

All links are exact equi-joins and NULL never matches. Rows whose join key has a NULL get a
per-row *spread* value as an extra join key, so they hash to many reducers instead of one:
a quarter of stores has no tax id, and without the spread they would all land in a single
task. Hot non-NULL keys (a shared kitchen's tax id, a building's point or address) are left
to AQE's skew-join splitting; where only one partner per key is wanted, the partner side is
reduced per key *before* the join, so nothing fans out.

Cleaned frames use the column names of the cleaning jobs; see ``unirec.operators.cleaning``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unirec.functions import surrogate_key


def _zero(keys: Sequence[str]) -> Column:
    """Always 0, but computed from the keys: a literal would not be a join key, and a hash takes room in every row."""
    return F.pmod(F.xxhash64(*keys), F.lit(1))


def spread_key(keys: Sequence[str], row_id: str) -> Column:
    """Zero, or a hash of the row id where a key is NULL, so that NULL-key rows spread out."""
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return F.when(any_null, F.xxhash64(F.col(row_id))).otherwise(_zero(keys))


def left_join_spread(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    left_row_id: str,
    how: str = "left",
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on equal keys, with NULL-key rows of ``left`` spread out.

    ``how`` may also be ``left_anti``, which keeps the rows of ``left`` without a partner.
    """
    spread = "_spread"
    lft = left.withColumn(spread, spread_key(left_keys, left_row_id))
    rgt = right.withColumn(f"{spread}_r", _zero(right_keys))
    cond = [F.col(a) == F.col(b) for a, b in zip(left_keys, right_keys)]
    cond.append(F.col(spread) == F.col(f"{spread}_r"))
    return lft.join(rgt, cond, how).drop(spread, f"{spread}_r")


def prefixed(df: DataFrame, prefix: str, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


# Columns carried from each cleaned source through the joins.
STORE_COLS = (
    "sk_ifood", "slug", "name", "category", "cnpj", "street_name", "street_number",
    "district", "city", "state", "zipcode", "latitude", "longitude",
)
REGISTRY_COLS = (
    "sk_rfb", "cnpj", "real_name", "name", "street_name", "street_number", "district",
    "city", "state", "cep", "cnae_principal", "status",
)
PLACE_COLS = (
    "sk_google", "cid", "name", "place_type", "street_name", "street_number", "district",
    "city", "state", "zipcode", "rating", "rating_count", "latitude", "longitude",
)


def stores_with_registry(delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """Every store paired with each registry row of equal masked tax id (``s_*``, ``r_*``).

    A store without a partner keeps one row with the ``r_*`` columns NULL.
    """
    s = prefixed(delivery, "s_", STORE_COLS)
    r = prefixed(registry, "r_", REGISTRY_COLS)
    return left_join_spread(s, r, ["s_cnpj"], ["r_cnpj"], "s_slug")


def link_stores_to_registry(delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """(slug, store_cnpj, registry_cnpj, sk_rfb, has_rfb): one row per pair or unmatched store."""
    return stores_with_registry(delivery, registry).select(
        F.col("s_slug").alias("slug"),
        F.col("s_cnpj").alias("store_cnpj"),
        F.col("r_cnpj").alias("registry_cnpj"),
        F.col("r_sk_rfb").alias("sk_rfb"),
        F.col("r_cnpj").isNotNull().alias("has_rfb"),
    )


def stores_count_in_registry(delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """One row: stores, stores_with_tax_id, matched_stores, matched_tax_ids.

    The masked tax id is NULL exactly when the raw one is, so it also tells which stores
    have a tax id. Matching uses the distinct registry ids, so a store counts once however
    many registry rows share its id.
    """
    ids = registry.select(F.col("cnpj").alias("_rid")).where(F.col("_rid").isNotNull()).distinct()
    flagged = left_join_spread(
        delivery.select("slug", "cnpj"),
        ids.withColumn("_hit", F.lit(True)),
        ["cnpj"],
        ["_rid"],
        "slug",
    )
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return flagged.agg(
        F.count_distinct("slug").alias("stores"),
        F.count_distinct(F.when(F.col("cnpj").isNotNull(), F.col("slug"))).alias("stores_with_tax_id"),
        F.count_distinct(F.when(hit, F.col("slug"))).alias("matched_stores"),
        F.count_distinct(F.when(hit, F.col("cnpj"))).alias("matched_tax_ids"),
    )


def link_stores_to_places_by_location(delivery: DataFrame, places: DataFrame) -> DataFrame:
    """(slug, cid, matched): every place at exactly the store's coordinates, compared as doubles."""
    s = delivery.select(F.col("slug"), F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    p = places.select(F.col("cid"), F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    j = left_join_spread(s, p, ["s_lat", "s_lon"], ["p_lat", "p_lon"], "slug")
    return j.select("slug", "cid", F.col("cid").isNotNull().alias("matched"))


def link_stores_to_places_by_address(store_registry: DataFrame, places: DataFrame) -> DataFrame:
    """(slug, registry_cnpj, cid, matched): places at the address of the store's registry match.

    ``store_registry`` is :func:`stores_with_registry`. The registry street number is compared
    as given with the place's digits-only number; the store's own address is not used.
    """
    sr = store_registry.select("s_slug", "r_cnpj", "r_street_name", "r_street_number")
    p = places.select("cid", F.col("street_name").alias("pa_street"), F.col("street_number").alias("pa_number"))
    j = left_join_spread(sr, p, ["r_street_name", "r_street_number"], ["pa_street", "pa_number"], "s_slug")
    return j.select(
        F.col("s_slug").alias("slug"),
        F.col("r_cnpj").alias("registry_cnpj"),
        F.col("cid"),
        F.col("cid").isNotNull().alias("matched"),
    )


def places_with_usage(delivery: DataFrame, places: DataFrame) -> DataFrame:
    """Every cleaned place with ``by_location`` and ``by_address`` flags (never NULL).

    by_location: some store has equal coordinates. by_address: some store's cleaned street
    and number equal the place's street and digits-only number. Both right sides are distinct
    keys, so each place keeps exactly one row.
    """
    loc = (
        delivery.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
        .where(F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
        .distinct()
        .withColumn("_by_loc", F.lit(True))
    )
    addr = (
        delivery.select(F.col("street_name").alias("_st"), F.col("street_number").alias("_no"))
        .where(F.col("_st").isNotNull() & F.col("_no").isNotNull())
        .distinct()
        .withColumn("_by_addr", F.lit(True))
    )
    j = left_join_spread(places, loc, ["latitude", "longitude"], ["_lat", "_lon"], "cid")
    j = left_join_spread(j, addr, ["street_name", "street_number"], ["_st", "_no"], "cid")
    return j.select(
        *places.columns,
        F.coalesce(F.col("_by_loc"), F.lit(False)).alias("by_location"),
        F.coalesce(F.col("_by_addr"), F.lit(False)).alias("by_address"),
    )


def places_used_by_stores(usage: DataFrame) -> DataFrame:
    """(cid, by_location, by_address) for places taken by some store."""
    return usage.where(F.col("by_location") | F.col("by_address")).select("cid", "by_location", "by_address")


def orphan_places(usage: DataFrame) -> DataFrame:
    """Cleaned places no store took (``usage`` is :func:`places_with_usage`)."""
    return usage.where(~(F.col("by_location") | F.col("by_address")) & F.col("cid").isNotNull()).drop(
        "by_location", "by_address"
    )


def places_without_store(delivery: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of :func:`orphan_places`, found without flags: a listing taken by its point is not sent on."""
    left = places.where(F.col("cid").isNotNull())
    for keys in (["latitude", "longitude"], ["street_name", "street_number"]):
        taken = delivery.select(*[F.col(k).alias(f"_{k}") for k in keys]).dropna().distinct()
        left = left_join_spread(left, taken, keys, taken.columns, "cid", "left_anti")
    return left


def best_registry_match(orphans: DataFrame, registry: DataFrame) -> DataFrame:
    """Each orphan place with its registry row of smallest masked tax id at the same address.

    The address is street, district and number (place digits-only, registry as given). The
    registry is first reduced to its smallest tax id per address with a grouped ``min`` (a
    map-side combined aggregate), so a building with many registry rows sends one row to the
    join: the same winner as ranking all candidates, without the fan-out. Output columns are
    the orphan's plus ``w_*`` for the winner's fields (NULL when there is no candidate).
    """
    # The struct is ordered by the masked tax id first, so ``min`` picks the smallest id.
    # The surrogate key is a hash of that id and is made after the join.
    win_cols = ["cnpj"] + [c for c in REGISTRY_COLS if c not in ("sk_rfb", "cnpj", "street_name", "street_number", "district")]
    keyed = registry.where(
        F.col("street_name").isNotNull() & F.col("district").isNotNull() & F.col("street_number").isNotNull()
    )
    best = keyed.groupBy(
        F.col("street_name").alias("_st"), F.col("district").alias("_di"), F.col("street_number").alias("_no")
    ).agg(F.min(F.struct(*[F.col(c) for c in win_cols])).alias("_w"))
    j = left_join_spread(
        orphans, best, ["street_name", "district", "street_number"], ["_st", "_di", "_no"], "cid"
    )
    return j.select(
        *orphans.columns,
        F.when(F.col("_w.cnpj").isNotNull(), surrogate_key("_w.cnpj")).alias("w_sk_rfb"),
        F.col("_no").alias("w_street_number"),
        *[F.col(f"_w.{c}").alias(f"w_{c}") for c in win_cols],
    )


def best_registry_match_per_orphan_place(best: DataFrame) -> DataFrame:
    """(cid, registry_cnpj, sk_rfb, has_rfb) from :func:`best_registry_match`."""
    return best.select(
        "cid",
        F.col("w_cnpj").alias("registry_cnpj"),
        F.col("w_sk_rfb").alias("sk_rfb"),
        F.col("w_cnpj").isNotNull().alias("has_rfb"),
    )


def orphan_registry(registry: DataFrame, delivery: DataFrame, best: DataFrame) -> DataFrame:
    """Registry rows whose masked tax id no store carries and no orphan place won.

    Both claimed sets drop NULLs and are unioned into one distinct key set, then one
    ``left_anti`` join removes them (NULL never claims anything, unlike SQL ``NOT IN``).
    """
    claimed = (
        delivery.select(F.col("cnpj").alias("_id"))
        .unionByName(best.select(F.col("w_cnpj").alias("_id")))
        .where(F.col("_id").isNotNull())
        .distinct()
    )
    return registry.join(claimed, registry["cnpj"] == claimed["_id"], "left_anti")


def orphan_registry_columns(orphans: DataFrame) -> DataFrame:
    return orphans.select("sk_rfb", "cnpj", "name", "real_name")


def tax_ids_not_in_registry(delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """Masked store tax ids no registry row has: stores carrying each and distinct raw forms.

    ``delivery`` is :func:`~unirec.operators.cleaning.clean_delivery` with ``keep_raw_tax_id``.
    """
    ids = registry.select(F.col("cnpj").alias("_rid")).where(F.col("_rid").isNotNull()).distinct()
    missing = delivery.where(F.col("cnpj").isNotNull()).join(ids, F.col("cnpj") == F.col("_rid"), "left_anti")
    return missing.groupBy(F.col("cnpj").alias("tax_id")).agg(
        F.count_distinct("slug").alias("stores"),
        F.count_distinct("raw_cnpj").alias("raw_forms"),
    )
