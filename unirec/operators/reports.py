"""Profiles and quality reports over the snapshots, cleaned sources and link rows.

Every report is a grouped aggregate (partial aggregation before the shuffle) or a join of
aggregates; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unirec.functions import digits_only_tax_id, mask_postal_code, mask_tax_id, strict_iso_date
from unirec.functions.dates import is_bad_date, utc_day
from unirec.operators.ordered import previous_value, running_max_before
from unirec.sources.extracts import DELIVERY, PLACES, REGISTRY, SourceSpec


# -- per-source profiles ------------------------------------------------------------------------
def source_counts_by_city(places: DataFrame, delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """Records per source and cleaned city; NULL city is its own group."""
    parts = [
        places.select(F.lit("google").alias("source"), "city"),
        delivery.select(F.lit("ifood").alias("source"), "city"),
        registry.select(F.lit("rfb").alias("source"), "city"),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("source", "city").agg(F.count(F.lit(1)).alias("records"))


def activity_section_profile(registry: DataFrame, codes: DataFrame) -> DataFrame:
    """Registry rows per activity section (NULL when the code is unknown) and status."""
    small = codes.select(F.col("cnae_code"), F.col("section"))
    j = registry.join(small, registry["cnae_principal"] == small["cnae_code"], "left")
    return j.groupBy("section", "status").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("name").alias("with_trading_name"),
    )


def openings_by_year(registry: DataFrame) -> DataFrame:
    """Companies opened per year and state, with how many are active or closed."""
    return (
        registry.where(F.col("data_abertura").isNotNull())
        .groupBy(F.year("data_abertura").alias("year"), "state")
        .agg(
            F.count(F.lit(1)).alias("opened"),
            F.count(F.when(F.col("status") == "ATIVA", 1)).alias("active"),
            F.count(F.when(F.col("status") == "BAIXADA", 1)).alias("closed"),
        )
    )


def rating_summary_by_place_type(places: DataFrame) -> DataFrame:
    """Listing counts and rating statistics per place type and city."""
    return places.groupBy("place_type", "city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.sum("rating_count").alias("total_reviews"),
        F.count(F.when(F.upper("is_operational") == "TRUE", 1)).alias("operational"),
    )


def delivery_category_mix(delivery: DataFrame) -> DataFrame:
    """Stores per cleaned category and city, with tax id and coordinate coverage.

    ``delivery`` is cleaned with ``keep_raw_tax_id``: a tax id counts when the raw text is
    not NULL and not only spaces.
    """
    has_tax = F.col("raw_cnpj").isNotNull() & (F.trim("raw_cnpj") != "")
    has_xy = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return delivery.groupBy("category", "city").agg(
        F.count(F.lit(1)).alias("stores"),
        F.count(F.when(has_tax, 1)).alias("with_tax_id"),
        F.count(F.when(has_xy, 1)).alias("with_coordinates"),
    )


# -- consolidation reports ------------------------------------------------------------------------
def coverage_by_city(records: DataFrame) -> DataFrame:
    """Overlap counts per city of the link rows.

    The consolidated ``address_city`` already follows the wanted priority: store, registry
    match, location place, address place in part A; the place in B; the registry row in C.
    """
    i, g, r = (F.col(c).isNotNull() for c in ("sk_ifood", "sk_google", "sk_rfb"))
    return records.groupBy(F.col("address_city").alias("city")).agg(
        F.count(F.lit(1)).alias("total_companies"),
        F.count(F.when(i, 1)).alias("total_ifood"),
        F.count(F.when(g, 1)).alias("total_google"),
        F.count(F.when(r, 1)).alias("total_rfb"),
        F.count(F.when(i & g & r, 1)).alias("in_all_three"),
    )


def unmatched_by_source(records: DataFrame, places: DataFrame, delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """Records whose every link row holds no other source, per source and city."""

    def alone(key: str, others: tuple[str, str]) -> DataFrame:
        solo = F.col(others[0]).isNull() & F.col(others[1]).isNull()
        return (
            records.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("_k"))
            .agg(F.bool_and(solo).alias("_alone"))
            .where("_alone")
            .select("_k")
        )

    def per_city(src: DataFrame, key: str, tag: str, others: tuple[str, str]) -> DataFrame:
        a = alone(key, others)
        hit = src.join(a, src[key] == a["_k"], "left_semi")
        return hit.groupBy(F.lit(tag).alias("source"), "city").agg(F.count(F.lit(1)).alias("alone"))

    return (
        per_city(delivery, "sk_ifood", "ifood", ("sk_google", "sk_rfb"))
        .unionByName(per_city(places, "sk_google", "google", ("sk_ifood", "sk_rfb")))
        .unionByName(per_city(registry, "sk_rfb", "rfb", ("sk_ifood", "sk_google")))
    )


def link_rule_contribution(by_location: DataFrame, by_address: DataFrame, records: DataFrame) -> DataFrame:
    """Stores per linking-rule class and the part A rows they produce."""
    loc = by_location.groupBy("slug").agg(F.bool_or("matched").alias("_loc"))
    adr = by_address.groupBy("slug").agg(F.bool_or("matched").alias("_adr"))
    fan = (
        records.where(F.col("origin") == "ifood")
        .groupBy(F.col("ifood_slug").alias("slug"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    j = loc.join(adr, "slug", "full_outer").join(fan, "slug", "left")
    lo = F.coalesce(F.col("_loc"), F.lit(False))
    ad = F.coalesce(F.col("_adr"), F.lit(False))
    cls = (
        F.when(lo & ad, "both").when(lo, "location_only").when(ad, "address_only").otherwise("neither")
    )
    return j.groupBy(cls.alias("rule_class")).agg(
        F.count(F.lit(1)).alias("stores"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("fanout_rows"),
    )


def place_accounting(places: DataFrame, records: DataFrame) -> DataFrame:
    """Per listing, its part A and part B rows and whether it vanished, doubled or appears once."""
    counts = (
        records.where(F.col("google_cid").isNotNull())
        .groupBy(F.col("google_cid").alias("_cid"))
        .agg(
            F.count(F.when(F.col("origin") == "ifood", 1)).alias("_a"),
            F.count(F.when(F.col("origin") == "google", 1)).alias("_b"),
        )
    )
    j = places.select("cid").join(counts, F.col("cid") == F.col("_cid"), "left")
    a = F.coalesce(F.col("_a"), F.lit(0)).cast("long")
    b = F.coalesce(F.col("_b"), F.lit(0)).cast("long")
    status = F.when((a == 0) & (b == 0), "vanished").when((a > 0) & (b > 0), "doubled").otherwise("once")
    return j.select("cid", a.alias("part_a_rows"), b.alias("part_b_rows"), status.alias("status"))


def inactive_registry_links(store_links: DataFrame, place_best: DataFrame, registry: DataFrame) -> DataFrame:
    """Stores and orphan listings linked to registry rows whose status is not 'ATIVA'."""
    inactive = (
        registry.where(F.col("status").isNull() | (F.col("status") != "ATIVA"))
        .select(F.col("cnpj").alias("_rc"), F.col("status"))
    )
    s = store_links.where(F.col("registry_cnpj").isNotNull()).select(
        F.lit("ifood").alias("source"), F.col("slug").alias("record_key"), "registry_cnpj"
    )
    p = place_best.where(F.col("registry_cnpj").isNotNull()).select(
        F.lit("google").alias("source"), F.col("cid").alias("record_key"), "registry_cnpj"
    )
    links = s.unionByName(p).distinct()
    j = links.join(inactive, links["registry_cnpj"] == inactive["_rc"], "inner")
    return j.select("source", "record_key", "registry_cnpj", "status").distinct()


def postal_code_conflicts(store_registry: DataFrame) -> DataFrame:
    """Store-registry pairs (from ``stores_with_registry``) whose postal codes disagree."""
    sr = store_registry.where(F.col("r_cnpj").isNotNull())
    differ = F.col("s_zipcode").isNotNull() & F.col("r_cep").isNotNull() & (F.col("s_zipcode") != F.col("r_cep"))
    return sr.where(differ).select(
        F.col("s_slug").alias("slug"),
        F.col("r_cnpj").alias("registry_cnpj"),
        F.col("s_zipcode").alias("store_postal_code"),
        F.col("r_cep").alias("registry_postal_code"),
    ).distinct()


def shared_tax_id_stores(delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """Masked tax ids carried by two or more stores, with cities and registry status."""
    shared = (
        delivery.where(F.col("cnpj").isNotNull())
        .groupBy(F.col("cnpj").alias("tax_id"))
        .agg(F.count_distinct("slug").alias("stores"), F.count_distinct("city").alias("cities"))
        .where(F.col("stores") >= 2)
    )
    reg = registry.groupBy(F.col("cnpj").alias("_rc")).agg(F.min("status").alias("status"))
    j = shared.join(reg, shared["tax_id"] == reg["_rc"], "left")
    return j.select("tax_id", "stores", "cities", F.col("_rc").isNotNull().alias("in_registry"), "status")


def coordinate_collisions(places: DataFrame, delivery: DataFrame) -> DataFrame:
    """Points held by two or more records in total, with the location links they produce."""
    p = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude", F.col("cid").alias("_p"), F.lit(None).cast("string").alias("_s")
    )
    s = delivery.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude", F.lit(None).cast("string").alias("_p"), F.col("slug").alias("_s")
    )
    g = p.unionByName(s).groupBy("latitude", "longitude").agg(
        F.count_distinct("_p").alias("places"), F.count_distinct("_s").alias("stores")
    )
    return g.where(F.col("places") + F.col("stores") >= 2).select(
        "latitude", "longitude", "places", "stores", (F.col("places") * F.col("stores")).alias("pairs")
    )


def duplicate_place_listings(places: DataFrame) -> DataFrame:
    """Listings sharing point, street and digits-only number: one row per group of 2+ cids."""
    keys = ["latitude", "longitude", "street_name", "street_number"]
    keyed = places.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    g = keyed.groupBy(*keys).agg(
        F.count_distinct("cid").alias("listings"),
        F.collect_set(F.col("cid").cast("decimal(20,0)")).alias("_ids"),
    )
    return g.where(F.col("listings") >= 2).select(
        *keys, "listings", F.transform(F.array_sort("_ids"), lambda x: x.cast("string")).alias("cids")
    )


def address_hotspots(registry: DataFrame, places: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` addresses by registry rows, with listings there and the fan-out they cause."""
    def keyed(df: DataFrame) -> DataFrame:
        return df.where(F.col("street_name").isNotNull() & F.col("street_number").isNotNull())

    reg = keyed(registry).groupBy("street_name", "street_number").agg(F.count(F.lit(1)).alias("registry_rows"))
    ranked = reg.orderBy(F.col("registry_rows").desc(), "street_name", "street_number").limit(top)
    pl = keyed(places).groupBy("street_name", "street_number").agg(F.count(F.lit(1)).alias("places"))
    j = ranked.join(pl, ["street_name", "street_number"], "left")
    n = F.coalesce(F.col("places"), F.lit(0)).cast("long")
    return j.select("street_name", "street_number", "registry_rows", n.alias("places"),
                    (F.col("registry_rows") * n).alias("fanout"))


def address_fanout_by_city(delivery: DataFrame, links: DataFrame) -> DataFrame:
    """Stores per city with the link rows they make in total, on average and at most."""
    rows = links.where("origin = 'ifood'").groupBy(F.col("ifood_slug").alias("slug")).agg(F.count(F.lit(1)).alias("n"))
    return delivery.select("slug", "city").join(rows, "slug").groupBy("city").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("n").alias("part_a_rows"), F.avg("n").alias("rows_per_store"),
        F.max("n").alias("max_rows"),
    )


# -- reference lists ----------------------------------------------------------------------------
def unknown_activity_codes(registry_snapshot: DataFrame, codes: DataFrame) -> DataFrame:
    """Activity codes the code list lacks, with registry rows and distinct texts using each."""
    small = codes.select("cnae_code")
    unknown = registry_snapshot.join(small, registry_snapshot["cnae_principal"] == small["cnae_code"], "left_anti")
    return unknown.groupBy(F.col("cnae_principal").alias("code")).agg(
        F.count(F.lit(1)).alias("registry_rows"), F.count_distinct("descricao_cnae").alias("descriptions")
    )


def activity_description_mismatches(registry_snapshot: DataFrame, codes: DataFrame) -> DataFrame:
    """Registry rows whose activity text differs from the list's text for the same code."""
    small = codes.select("cnae_code", "description")
    j = registry_snapshot.join(small, registry_snapshot["cnae_principal"] == small["cnae_code"], "inner")
    differ = ~F.col("descricao_cnae").eqNullSafe(F.col("description"))
    return j.where(differ).select(
        "cnpj",
        F.col("cnae_principal").alias("code"),
        F.col("descricao_cnae").alias("registry_text"),
        F.col("description").alias("list_text"),
        F.coalesce(F.upper("descricao_cnae") == F.upper("description"), F.lit(False)).alias("case_only"),
    )


# -- raw extract reports ------------------------------------------------------------------------
def repeated_rows_report(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Verbatim repeats, keys, re-extracted keys and the most versions of one key."""
    cols = list(spec.columns)
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_versions"))
    totals = distinct.agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    keys = per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("_versions") > 1, 1)).alias("versioned_keys"),
        F.coalesce(F.max("_versions"), F.lit(0)).cast("long").alias("max_versions"),
    )
    return totals.crossJoin(keys).select(
        F.lit(spec.origin).alias("source"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("repeated_rows"),
        "keys", "versioned_keys", "max_versions",
    )


def row_count_reconciliation(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rows at raw load, after dropping verbatim repeats, and after the snapshot."""
    distinct = raw.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = distinct.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(spec.key).alias("snapshot_rows"),
    )
    return out.select(
        F.lit(spec.origin).alias("source"), "raw_rows", "distinct_rows", "snapshot_rows",
        (F.col("distinct_rows") - F.col("snapshot_rows")).alias("superseded_rows"),
    )


def store_first_seen(raw_delivery: DataFrame) -> DataFrame:
    """First and last extract time per store, and its number of distinct extract times."""
    return raw_delivery.groupBy("slug").agg(
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
        F.count_distinct("extracted_at").alias("extracts"),
    )


ARRIVAL_BLOCK_ROWS = 1 << 17


def late_arrivals(arrivals: DataFrame, origin: str, block_rows: int = ARRIVAL_BLOCK_ROWS) -> DataFrame:
    """Rows that arrived after a row with a later extract time, per UTC day of their extract time.

    ``arrivals`` comes from ``read_extract_in_arrival_order``. The running maximum of earlier
    rows is computed per file in blocks of ``block_rows`` positions (see ``ordered``), so no
    task holds more than one block.
    """
    df = arrivals.select(
        "arrival_file", "arrival_row", "extracted_at",
        F.floor(F.col("arrival_row") / block_rows).alias("_block"),
    )
    m = running_max_before(df, ["arrival_file"], "_block", "arrival_row", "extracted_at", "_prior")
    late = m.where(F.col("_prior") > F.col("extracted_at"))
    secs = F.floor((F.unix_micros("_prior") - F.unix_micros("extracted_at")) / 1_000_000).cast("long")
    return late.groupBy(F.lit(origin).alias("source"), utc_day("extracted_at").alias("day")).agg(F.count(F.lit(1)).alias("late_rows"), F.max(secs).alias("max_lateness_seconds"))


def registry_status_history(raw_registry: DataFrame) -> DataFrame:
    """Validity periods of each tax id's status from its distinct extracts.

    Consecutive extracts with the same status (NULL is a value of its own) form one period;
    ``valid_to`` is the start of the next period, NULL for the current one. Previous and next
    rows are found per (tax id, day) with a carry-over between days, so a tax id with very
    many extracts is never sorted in one task.
    """
    rows = (
        raw_registry.select("cnpj", "extracted_at", "situacao_cadastral")
        .where(F.col("cnpj").isNotNull())
        .distinct()
        .withColumn("_day", utc_day("extracted_at"))
        .withColumn("_sv", F.struct(F.col("situacao_cadastral").alias("s")))
    )
    prev = previous_value(rows, ["cnpj"], "_day", "extracted_at", "_sv", "_prev")
    starts = prev.where(F.col("_prev").isNull() | ~F.col("_prev.s").eqNullSafe(F.col("situacao_cadastral")))
    nxt = previous_value(
        starts.select("cnpj", "extracted_at", "situacao_cadastral", "_day"),
        ["cnpj"], "_day", "extracted_at", "extracted_at", "valid_to", descending=True,
    )
    return nxt.select(
        "cnpj",
        F.col("situacao_cadastral").alias("status"),
        F.col("extracted_at").alias("valid_from"),
        "valid_to",
    )


# -- tax id repair and address review ------------------------------------------------------------
def standardize_tax_ids_digits_only(delivery_snapshot: DataFrame, registry_snapshot: DataFrame) -> DataFrame:
    """Every store and registry row with its raw tax id and the digits-only repaired mask."""
    d = delivery_snapshot.select(
        F.lit("ifood").alias("source"), F.col("slug").alias("record_key"), F.col("cnpj").alias("raw_tax_id")
    )
    r = registry_snapshot.select(
        F.lit("rfb").alias("source"), F.col("cnpj").alias("record_key"), F.col("cnpj").alias("raw_tax_id")
    )
    return d.unionByName(r).withColumn("tax_id", digits_only_tax_id("raw_tax_id"))


def digits_only_match_gain(delivery_snapshot: DataFrame, registry_snapshot: DataFrame) -> DataFrame:
    """Stores and registry rows matched by tax id as masked today, and after digits-only repair."""

    def method(name: str, d_id, r_id) -> DataFrame:
        d = delivery_snapshot.select("slug", d_id.alias("_id")).where(F.col("_id").isNotNull())
        r = registry_snapshot.select(F.col("cnpj").alias("_rk"), r_id.alias("_id")).where(F.col("_id").isNotNull())
        stores = d.join(r.select("_id").distinct(), "_id", "left_semi").agg(F.count_distinct("slug").alias("n"))
        regs = r.join(d.select("_id").distinct(), "_id", "left_semi").agg(F.count_distinct("_rk").alias("m"))
        return stores.crossJoin(regs).select(
            F.lit(name).alias("method"), F.col("n").alias("matched_stores"), F.col("m").alias("matched_registry")
        )

    as_is = method("as_is", mask_tax_id("cnpj"), mask_tax_id("cnpj", trim_first=True))
    digits = method("digits_only", digits_only_tax_id("cnpj"), digits_only_tax_id("cnpj"))
    return as_is.unionByName(digits)


def standardize_addresses(places: DataFrame, delivery: DataFrame, registry_with_key: DataFrame) -> DataFrame:
    """One address table across sources, each as its cleaning job standardises it.

    ``registry_with_key`` is the cleaned register with the raw tax id as ``record_key``.
    """
    cols = ["street_name", "street_number", "district", "city", "state"]
    p = places.select(F.lit("google").alias("source"), F.col("cid").alias("record_key"), *cols,
                      F.col("zipcode").alias("postal_code"))
    d = delivery.select(F.lit("ifood").alias("source"), F.col("slug").alias("record_key"), *cols,
                        F.col("zipcode").alias("postal_code"))
    r = registry_with_key.select(F.lit("rfb").alias("source"), "record_key", *cols, F.col("cep").alias("postal_code"))
    return p.unionByName(d).unionByName(r)


def validate_source_records(
    places_snapshot: DataFrame, delivery_snapshot: DataFrame, registry_snapshot: DataFrame, codes: DataFrame
) -> DataFrame:
    """One row per (source, record_key, rule) for every broken linking rule: a quarantine list."""

    def bad_postal(c):
        digits = F.regexp_replace(F.trim(F.col(c)), "-", "")
        return F.col(c).isNull() | ~digits.rlike(r"^[0-9]{7,8}\z")

    def bad_tax(c):
        return F.col(c).isNotNull() & ~F.trim(F.col(c)).rlike(r"^[0-9]{13,14}\z")

    no_xy = F.col("latitude").isNull() | F.col("longitude").isNull()

    def flag(df: DataFrame, origin: str, key, rules: list) -> DataFrame:
        arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
        return df.select(
            F.lit(origin).alias("source"), key.alias("record_key"), F.explode(arr).alias("rule")
        ).where(F.col("rule").isNotNull())

    g = flag(places_snapshot, "google", F.col("cid").cast("string"), [
        ("no_coordinates", no_xy),
        ("no_house_digits", F.col("street_number").isNull() | ~F.col("street_number").rlike("[0-9]")),
        ("bad_postal_code", bad_postal("zipcode")),
    ])
    d = flag(delivery_snapshot, "ifood", F.col("slug"), [
        ("no_coordinates", no_xy),
        ("bad_postal_code", bad_postal("zipcode")),
        ("bad_tax_id", bad_tax("cnpj")),
        ("no_tax_id", F.col("cnpj").isNull()),
    ])
    small = codes.select(F.col("cnae_code").alias("_code")).distinct()
    reg = registry_snapshot.join(small, registry_snapshot["cnae_principal"] == small["_code"], "left")
    r = flag(reg, "rfb", F.col("cnpj"), [
        ("bad_postal_code", bad_postal("cep")),
        ("bad_tax_id", bad_tax("cnpj")),
        ("bad_opening_date", is_bad_date("data_abertura")),
        ("unknown_activity", F.col("_code").isNull()),
    ])
    return g.unionByName(d).unionByName(r)


# -- consolidation history and checks --------------------------------------------------------------
def company_id_churn(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Company ids present in only one of two consolidations, with the smallest origin there."""
    o = old_links.groupBy(F.col("company_id").alias("_id")).agg(F.min("origin").alias("_o_old"))
    n = new_links.groupBy(F.col("company_id").alias("_id")).agg(F.min("origin").alias("_o_new"))
    j = o.join(n, "_id", "full_outer")
    return j.where(F.col("_o_old").isNull() | F.col("_o_new").isNull()).select(
        F.col("_id").alias("company_id"),
        F.when(F.col("_o_old").isNull(), "added").otherwise("removed").alias("change"),
        F.coalesce("_o_new", "_o_old").alias("origin"),
    )


def consolidation_invariants(
    companies: DataFrame,
    places_bridge: DataFrame,
    delivery_bridge: DataFrame,
    registry_bridge: DataFrame,
    coverage: DataFrame,
    delivery: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """One row per cross-table check of a refresh's gold outputs, with whether it holds."""
    ids = companies.select(F.col("id").alias("_id")).distinct()
    bridge_ids = (
        places_bridge.select("company_id")
        .unionByName(delivery_bridge.select("company_id"))
        .unionByName(registry_bridge.select("company_id"))
        .distinct()
    )
    orphan_ids = bridge_ids.join(ids, bridge_ids["company_id"] == ids["_id"], "left_anti")
    cov = coverage.select(
        (F.col("total_companies") == F.col("total_ifood") + F.col("total_google") + F.col("total_rfb")
         - F.col("google_and_ifood") - F.col("google_and_rfb") - F.col("ifood_and_rfb") + F.col("in_all_three"))
        .alias("ie"),
        "total_ifood", "total_google",
    )
    counts = (
        delivery_bridge.agg(F.count(F.lit(1)).alias("_d"))
        .crossJoin(places_bridge.agg(F.count(F.lit(1)).alias("_p")))
        .crossJoin(cov)
    )
    missing_store = delivery.select("slug").join(
        delivery_bridge.select("ifood_slug").distinct(), F.col("slug") == F.col("ifood_slug"), "left_anti"
    )
    missing_reg = registry.select("sk_rfb").join(
        companies.select(F.col("sk_rfb").alias("_s")).where(F.col("_s").isNotNull()).distinct(),
        F.col("sk_rfb") == F.col("_s"),
        "left_anti",
    )
    checks = counts.crossJoin(orphan_ids.agg(F.count(F.lit(1)).alias("_orph"))).crossJoin(
        missing_store.agg(F.count(F.lit(1)).alias("_ms"))
    ).crossJoin(missing_reg.agg(F.count(F.lit(1)).alias("_mr")))
    stack = F.array(
        F.struct(F.lit("bridge_ids_in_companies").alias("check"), (F.col("_orph") == 0).alias("holds")),
        F.struct(F.lit("bridge_counts").alias("check"),
                 ((F.col("_d") == F.col("total_ifood")) & (F.col("_p") == F.col("total_google"))).alias("holds")),
        F.struct(F.lit("inclusion_exclusion").alias("check"), F.col("ie").alias("holds")),
        F.struct(F.lit("every_store_present").alias("check"), (F.col("_ms") == 0).alias("holds")),
        F.struct(F.lit("every_registry_row_present").alias("check"), (F.col("_mr") == 0).alias("holds")),
    )
    return checks.select(F.explode(stack).alias("c")).select("c.check", "c.holds")
