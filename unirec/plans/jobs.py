"""Named jobs over a source folder: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the extracts (``place_listings``, ``delivery_stores``, ``tax_registry``,
``activity_codes``) as Parquet. Jobs whose purpose is to maintain a table write it to the
warehouse of that folder (see :mod:`unirec.sources.warehouse`) and return what was stored.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirec.operators import candidates as N
from unirec.operators import consolidation as C
from unirec.operators import linkage as L
from unirec.operators import matching as M
from unirec.operators import publish as G
from unirec.operators import clusters as K
from unirec.operators import reports as R
from unirec.operators import sampling as S
from unirec.operators import similarity as SIM
from unirec.operators import staging
from unirec.plans import refresh
from unirec.plans.context import SourceBuild
from unirec.sources.csv import read_csv_extract
from unirec.sources.extracts import (
    DELIVERY,
    PLACES,
    REGISTRY,
    SOURCES,
    SourceSpec,
    read_extract,
    read_extract_in_arrival_order,
)
from unirec.sources.extracts import ingest_raw_sources as ingest
from unirec.sources.snapshot_log import SnapshotLog
from unirec.sources.warehouse import Warehouse, new_run_id


# -- snapshots -------------------------------------------------------------------------------
DATED_FOLDER = re.compile(r"(.+)/(\d{4}-?\d{2}-?\d{2})/?")


def _upsert_snapshot(spark: SparkSession, source_dir: str, spec: SourceSpec) -> DataFrame:
    """Merge a folder's extracts into the stored snapshot.

    Folders named after a date are deliveries of one dataset: they share a snapshot, and each is merged once. Any other
    folder is a dataset of its own, merged anew each time, since files may have been added.
    """
    dated = DATED_FOLDER.fullmatch(source_dir)
    dataset, batch = dated.groups() if dated else (source_dir, new_run_id())
    snapshot = SnapshotLog(Warehouse.for_sources(spark, dataset), f"merged_{spec.table}", spec.key)
    snapshot.merge(read_extract(spark, source_dir, spec.table), batch)
    return snapshot.read()


def snapshot_place_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all map listing extracts into the listing snapshot; latest extract per cid wins."""
    return _upsert_snapshot(spark, source_dir, PLACES)


def snapshot_delivery_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all store extracts into the store snapshot; latest extract per slug wins."""
    return _upsert_snapshot(spark, source_dir, DELIVERY)


def snapshot_tax_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all register extracts into the register snapshot; latest per tax id text wins."""
    return _upsert_snapshot(spark, source_dir, REGISTRY)


# -- bronze ----------------------------------------------------------------------------------
def _stage(spark: SparkSession, source_dir: str, origin: str, name: str) -> DataFrame:
    b = SourceBuild(spark, source_dir)
    return b.warehouse.publish_view(b.staged(origin), "bronze", name)


def stage_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bronze view of the listing snapshot with location key, load time and origin."""
    return _stage(spark, source_dir, PLACES.origin, "stage_places")


def stage_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bronze view of the store snapshot with location key, load time and origin."""
    return _stage(spark, source_dir, DELIVERY.origin, "stage_delivery")


def stage_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bronze view of the register snapshot; unreadable opening dates are reported.

    The report (tax id and date text) is written as ``bronze/invalid_opening_dates``.
    """
    b = SourceBuild(spark, source_dir)
    b.warehouse.write(staging.invalid_opening_dates(b.snapshot(REGISTRY.origin)), "bronze", "invalid_opening_dates")
    return b.warehouse.publish_view(b.staged(REGISTRY.origin), "bronze", "stage_registry")


# -- silver ----------------------------------------------------------------------------------
def clean_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver map listings, written as a table."""
    return SourceBuild(spark, source_dir).stored_cleaned(PLACES.origin)


def clean_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver delivery stores, written as a table."""
    return SourceBuild(spark, source_dir).stored_cleaned(DELIVERY.origin)


def clean_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver tax register, written as a table."""
    return SourceBuild(spark, source_dir).stored_cleaned(REGISTRY.origin)


# -- linkage ---------------------------------------------------------------------------------
def link_stores_to_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store with every registry row of equal masked tax id; unmatched stores kept."""
    b = SourceBuild(spark, source_dir)
    return L.link_stores_to_registry(b.delivery(), b.registry())


def stores_in_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many stores the tax register holds, matched by masked tax id."""
    b = SourceBuild(spark, source_dir)
    return L.stores_count_in_registry(b.delivery(), b.registry())


def link_stores_to_places_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store with every listing at exactly its coordinates; unmatched stores kept."""
    b = SourceBuild(spark, source_dir)
    return L.link_stores_to_places_by_location(b.delivery(), b.places())


def link_stores_to_places_by_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores paired with listings at the street and number of their registry match."""
    b = SourceBuild(spark, source_dir)
    return L.link_stores_to_places_by_address(L.stores_with_registry(b.delivery(), b.registry()), b.places())


def places_used_by_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings taken by stores through equal coordinates or the store's own address."""
    b = SourceBuild(spark, source_dir)
    return L.places_used_by_stores(L.places_with_usage(b.delivery(), b.places()))


def orphan_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings no store took: the input of the places-first pass."""
    b = SourceBuild(spark, source_dir)
    o = L.orphan_places(L.places_with_usage(b.delivery(), b.places()))
    return o.select("cid", "sk_google", "name", "street_name", "street_number", "district")


def best_registry_match_per_orphan_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each orphan listing with its registry row of smallest tax id at the same address."""
    b = SourceBuild(spark, source_dir)
    orphans = L.orphan_places(L.places_with_usage(b.delivery(), b.places()))
    return L.best_registry_match_per_orphan_place(L.best_registry_match(orphans, b.registry()))


def orphan_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry rows claimed neither by a store nor by an orphan listing."""
    b = SourceBuild(spark, source_dir)
    d, r = b.delivery(), b.registry()
    best = L.best_registry_match(L.orphan_places(L.places_with_usage(d, b.places())), r)
    return L.orphan_registry_columns(L.orphan_registry(r, d, best))


def tax_ids_not_in_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store tax ids the register lacks, with the stores and raw spellings carrying each."""
    b = SourceBuild(spark, source_dir)
    return L.tax_ids_not_in_registry(b.cleaned(DELIVERY.origin, keep_raw_tax_id=True), b.registry())


# -- consolidation and gold --------------------------------------------------------------------
def company_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of every consolidated company row: its store, listing and registry record. Writes the silver table."""
    return C.company_links(SourceBuild(spark, source_dir).records())


def company_links_lossless(spark: SparkSession, source_dir: str) -> DataFrame:
    """company_links where a listing is taken only if a store row holds it; no listing is lost."""
    return C.company_links(SourceBuild.for_report(spark, source_dir, links_only=True).link_rows(C.LOSSLESS))


def company_links_one_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """company_links with at most one listing per store and registry match."""
    return C.company_links(SourceBuild.for_report(spark, source_dir, links_only=True).link_rows(C.ONE_PLACE))


def consolidate_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The consolidated silver company table, attributes merged by source priority."""
    return C.consolidated_companies(SourceBuild(spark, source_dir).records())


def _gold(spark: SparkSession, source_dir: str, name: str, make) -> DataFrame:
    b = SourceBuild(spark, source_dir)
    return b.warehouse.write(make(b.records()), "gold", name)


def publish_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold company master table."""
    return _gold(spark, source_dir, "companies", G.publish_companies)


def _gold_from_links(spark: SparkSession, source_dir: str, name: str, make) -> DataFrame:
    """A gold table that needs no attributes: made from the link rows alone, the silver tables stay as they are."""
    links = C.company_links(SourceBuild.for_report(spark, source_dir, links_only=True).link_rows())
    return Warehouse.for_sources(spark, source_dir).write(make(links), "gold", name)


def places_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold bridge from company ids to listing ids."""
    return _gold_from_links(spark, source_dir, "places_bridge", G.places_bridge)


def delivery_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold bridge from company ids to store slugs."""
    return _gold_from_links(spark, source_dir, "delivery_bridge", G.delivery_bridge)


def registry_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold bridge from company ids to tax ids, store tax ids absent from the register included."""
    return _gold_from_links(spark, source_dir, "registry_bridge", G.registry_bridge)


def coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row gold report of how the three sources overlap."""
    return _gold_from_links(spark, source_dir, "coverage", G.coverage_report)


# -- profiles and reports -----------------------------------------------------------------------
def source_counts_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records per source and cleaned city."""
    b = SourceBuild(spark, source_dir)
    return R.source_counts_by_city(b.places(), b.delivery(), b.registry())


def activity_section_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry companies per activity section and status."""
    b = SourceBuild(spark, source_dir)
    return R.activity_section_profile(b.registry(), b.activity_codes())


def openings_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies opened per year and state, with how many are active or closed."""
    return R.openings_by_year(SourceBuild(spark, source_dir).registry())


def rating_summary_by_place_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing counts and rating statistics per place type and city."""
    return R.rating_summary_by_place_type(SourceBuild(spark, source_dir).places())


def delivery_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores per category and city, with tax id and coordinate coverage."""
    return R.delivery_category_mix(SourceBuild(spark, source_dir).cleaned(DELIVERY.origin, keep_raw_tax_id=True))


def coverage_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source overlap of the link rows per city."""
    return R.coverage_by_city(SourceBuild.for_report(spark, source_dir).link_rows())


def unmatched_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records left alone by the consolidation, per source and city: a manual-linking worklist."""
    b = SourceBuild.for_report(spark, source_dir, links_only=True)
    # Stored, since each of the three sources is looked up in them.
    recs = b.warehouse.write(b.link_rows().select("sk_ifood", "sk_google", "sk_rfb"), "silver", "linked_keys")
    p, d, r = b.stored_silver_inputs
    return R.unmatched_by_source(recs, p, d, r)


def link_rule_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores per linking rule class and the part A rows they produce."""
    b = SourceBuild.for_report(spark, source_dir)
    recs = b.link_rows()
    p, d, r = b.stored_silver_inputs
    loc = L.link_stores_to_places_by_location(d, p)
    adr = L.link_stores_to_places_by_address(L.stores_with_registry(d, r), p)
    return R.link_rule_contribution(loc, adr, recs)


def place_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing with its part A and part B rows: vanished, doubled or once."""
    b = SourceBuild.for_report(spark, source_dir)
    recs = b.link_rows()
    return R.place_accounting(b.stored_silver_inputs[0], recs)


def inactive_registry_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores and orphan listings linked to registry rows that are not active."""
    b = SourceBuild(spark, source_dir)
    p, d, r = b.places(), b.delivery(), b.registry()
    best = L.best_registry_match_per_orphan_place(L.best_registry_match(L.orphan_places(L.places_with_usage(d, p)), r))
    return R.inactive_registry_links(L.link_stores_to_registry(d, r), best, r)


def postal_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-registry pairs linked by tax id whose postal codes differ."""
    b = SourceBuild(spark, source_dir)
    return R.postal_code_conflicts(L.stores_with_registry(b.delivery(), b.registry()))


def shared_tax_id_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax ids claimed by several stores, with their registry status."""
    b = SourceBuild(spark, source_dir)
    return R.shared_tax_id_stores(b.delivery(), b.registry())


def coordinate_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points shared by several listings and stores, with the location links they make."""
    b = SourceBuild(spark, source_dir)
    return R.coordinate_collisions(b.places(), b.delivery())


def duplicate_place_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of listings at one point with the same street and number."""
    return R.duplicate_place_listings(SourceBuild(spark, source_dir).places())


def address_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 addresses with most registry rows and the fan-out they cause."""
    b = SourceBuild(spark, source_dir)
    return R.address_hotspots(b.registry(), b.places())


def unknown_activity_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity codes of the register missing from the code list."""
    b = SourceBuild(spark, source_dir)
    return R.unknown_activity_codes(b.snapshot(REGISTRY.origin), b.activity_codes())


def activity_description_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry rows whose activity text differs from the code list."""
    b = SourceBuild(spark, source_dir)
    return R.activity_description_mismatches(b.snapshot(REGISTRY.origin), b.activity_codes())


def _per_source(spark: SparkSession, source_dir: str, make) -> DataFrame:
    b = SourceBuild(spark, source_dir)
    out = None
    for spec in (PLACES, DELIVERY, REGISTRY):
        part = make(b.extract(spec.origin), spec)
        out = part if out is None else out.unionByName(part)
    return out


def repeated_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: verbatim repeats, keys, re-extracted keys and most versions of a key."""
    return _per_source(spark, source_dir, R.repeated_rows_report)


def row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: rows at raw load, after removing repeats, and in the snapshot."""
    return _per_source(spark, source_dir, R.row_count_reconciliation)


def store_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last extract time of each store."""
    return R.store_first_seen(SourceBuild(spark, source_dir).extract(DELIVERY.origin))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rows per source and UTC day, with the greatest lateness in seconds."""
    out = None
    for spec in (PLACES, DELIVERY, REGISTRY):
        part = R.late_arrivals(read_extract_in_arrival_order(spark, source_dir, spec.table), spec.origin)
        out = part if out is None else out.unionByName(part)
    return out


def registry_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity periods of each tax id's registration status."""
    return R.registry_status_history(SourceBuild(spark, source_dir).extract(REGISTRY.origin))


def standardize_tax_ids_digits_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and registry tax ids repaired to digits only before masking."""
    b = SourceBuild(spark, source_dir)
    return R.standardize_tax_ids_digits_only(b.snapshot(DELIVERY.origin), b.snapshot(REGISTRY.origin))


def digits_only_match_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores and registry rows matched with today's masks and with digits-only repair."""
    b = SourceBuild(spark, source_dir)
    return R.digits_only_match_gain(b.snapshot(DELIVERY.origin), b.snapshot(REGISTRY.origin))


def standardize_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """One address table across the three sources, each standardised by its cleaning job."""
    b = SourceBuild(spark, source_dir)
    reg = b.cleaned(REGISTRY.origin, keep_raw_tax_id=True).withColumnRenamed("raw_cnpj", "record_key")
    return R.standardize_addresses(b.places(), b.delivery(), reg)


def validate_source_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine list of snapshot records with unusable linking fields, written as a table."""
    b = SourceBuild(spark, source_dir)
    out = R.validate_source_records(
        b.snapshot(PLACES.origin), b.snapshot(DELIVERY.origin), b.snapshot(REGISTRY.origin), b.activity_codes()
    )
    return b.warehouse.write(out, "silver", "quarantine")


# Start of the second half of the extract year: the mid-year state of the consolidation.
MID_YEAR = datetime(2026, 7, 1, tzinfo=timezone.utc)


def company_id_churn(spark: SparkSession, source_dir: str, before: datetime = MID_YEAR) -> DataFrame:
    """Company ids that appear or disappear between the state before ``before`` and now."""
    old, new = (C.company_links(SourceBuild.for_report(spark, source_dir, t, links_only=True).link_rows()) for t in (before, None))
    return R.company_id_churn(old, new)


def approx_distinct_keys_per_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct keys per source and month; mergeable sketches are stored beside."""
    b = SourceBuild(spark, source_dir)
    parts = [S.approx_distinct_keys(b.extract(s.origin), s.key, s.origin) for s in (PLACES, DELIVERY, REGISTRY)]
    sketches = b.warehouse.write(parts[0].unionByName(parts[1]).unionByName(parts[2]), "gold", "key_sketches")
    return sketches.drop("sketch")


def approx_rating_quantiles_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of ratings per city."""
    return S.approx_rating_quantiles(SourceBuild(spark, source_dir).places())


def sampled_link_review(spark: SparkSession, source_dir: str, seed: int = 20260101, fraction: float = 0.01) -> DataFrame:
    """A reproducible 1% sample of the link rows for manual review."""
    return S.bernoulli_sample(C.company_links(SourceBuild.for_report(spark, source_dir, links_only=True).link_rows()), fraction, seed)


def _clusters(b: SourceBuild) -> DataFrame:
    p, d, r = b.stored_silver_inputs

    def node(origin: str, key: str):
        return F.concat(F.lit(f"{origin}:"), F.col(key)).alias("node")

    stores, listings = d.select(node("ifood", "slug"), "latitude", "longitude"), p.select(node("google", "cid"), *p.columns)
    nodes = stores.select("node").unionByName(listings.select("node")).unionByName(r.select(node("rfb", "sk_rfb")))
    registered = L.stores_with_registry(d, r).where("r_sk_rfb IS NOT NULL").select(
        node("ifood", "s_slug"), F.concat(F.lit("rfb:"), F.col("r_sk_rfb")).alias("dst"),
        F.col("r_street_name").alias("street_name"), F.col("r_street_number").alias("street_number"),
    )
    best = L.best_registry_match_per_orphan_place(L.best_registry_match(L.places_without_store(d, p), r))
    edges = (
        registered.select(F.col("node").alias("src"), "dst")
        .unionByName(K.edges_through_hubs(stores, listings, ["latitude", "longitude"]))
        .unionByName(K.edges_through_hubs(registered, listings, ["street_name", "street_number"]))
        .unionByName(best.where("has_rfb").select(
            node("google", "cid").alias("src"), F.concat(F.lit("rfb:"), F.col("sk_rfb")).alias("dst")))
    )
    return K.connected_components(nodes, edges)


def transitive_company_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of all exact links: one row per record with its cluster."""
    found = _clusters(SourceBuild.for_report(spark, source_dir, links_only=True))
    return Warehouse.for_sources(spark, source_dir).write(found, "gold", "company_clusters")


def stable_company_ids(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, before: datetime | None = None
) -> DataFrame:
    """An id for each cluster of linked records that survives later refreshes.

    Each call is one refresh, numbered from 1. It takes over the ids that the one before stored as ``gold/company_ids``
    in the warehouse. ``before`` leaves out extracts from this time on.
    """
    wh = warehouse or Warehouse.for_sources(spark, source_dir)
    refreshes = len(wh.history("gold", "company_ids"))
    stored = wh.read("gold", "company_ids") if refreshes else None
    clusters = _clusters(SourceBuild.for_report(spark, source_dir, before=before, links_only=True))
    return wh.write(K.carry_over_ids(stored, clusters, str(refreshes + 1)), "gold", "company_ids")


def cluster_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many clusters of each size, and how many mix sources."""
    return K.cluster_size_distribution(transitive_company_clusters(spark, source_dir))


def name_similarity_candidates(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Listings and registry rows in one postal code whose names share at least half their words."""
    b = SourceBuild(spark, source_dir)
    return SIM.name_similarity_candidates(b.places(), b.registry(), threshold)


def learned_match_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Similar listings and registry rows with the probability that they are one business, learned from tax ids."""
    b = SourceBuild.for_report(spark, source_dir)
    places, stores, registry = b.stored_silver_inputs
    labelled = b.warehouse.write(M.labelled_pairs(stores, registry), "silver", "labelled_pairs")
    return M.score_listings(places, registry, M.fit_matcher(labelled))


def nearby_listing_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings of equal name within 500 metres of each store that exact linking leaves without a listing."""
    b = SourceBuild.for_report(spark, source_dir)
    p, d, _ = b.stored_silver_inputs
    return N.nearby_listing_candidates(d, p, C.company_links(b.link_rows()))


def mistyped_tax_id_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered tax ids one digit away from store tax ids that the register lacks."""
    b = SourceBuild(spark, source_dir)
    return N.mistyped_tax_id_suggestions(
        b.cleaned(DELIVERY.origin, keep_raw_tax_id=True), b.cleaned(REGISTRY.origin, keep_raw_tax_id=True)
    )


def address_fanout_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link rows per store and city: how far shared kitchens and buildings multiply stores."""
    b = SourceBuild.for_report(spark, source_dir)
    return R.address_fanout_by_city(b.stored_silver_inputs[1], C.company_links(b.link_rows()))


# -- refreshes ---------------------------------------------------------------------------------
def ingest_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy each extract into its raw table and report the rows written per source."""
    return ingest(spark, source_dir, Warehouse.for_sources(spark, source_dir))


def ingest_csv_extracts(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the three extracts, delivered as CSV, into their raw tables and return all raw rows side by side.

    Register columns appear under the names of the other two sources. ``raw/loads`` holds the row count of each load.
    """
    wh = Warehouse.for_sources(spark, csv_dir)
    wh.write(ingest(spark, csv_dir, wh, read=read_csv_extract), "raw", "loads")
    shared = ("name", "street_name", "street_number", "complement", "district", "city", "state", "zipcode")
    registry = ("razao_social", "logradouro", "numero", "complemento", "bairro", "municipio", "uf", "cep")
    rows = None
    for spec in SOURCES.values():
        raw = wh.read("raw", spec.table)
        names = dict(zip(shared, registry if spec is REGISTRY else shared))
        names |= {c: c for c in ("cnpj", "latitude", "longitude", "extracted_at")}
        part = raw.select(
            F.lit(spec.origin).alias("source"), F.col(spec.key).cast("string").alias("record_key"),
            *(F.col(c).alias(name) for name, c in names.items() if c in raw.columns),
        )
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.select("source", "record_key", "cnpj", *shared, "latitude", "longitude", "extracted_at")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every layer from the extracts; returns the coverage report."""
    return refresh.full_refresh(spark, source_dir)


def refresh_selected_layers(spark: SparkSession, source_dir: str, layers: tuple[str, ...] = ("silver", "gold")) -> DataFrame:
    """Rebuild only the chosen layers from the stored layer below.

    Returns the coverage report if gold is among them, else the tables written.
    If the folder's warehouse lacks a snapshot of any source, the raw layer is built first; if it has all, the raw
    layer stays as it is.
    """
    wh = Warehouse.for_sources(spark, source_dir)
    if "raw" not in layers and not all(wh.exists("raw", f"snapshot_{s.table}") for s in SOURCES.values()):
        refresh.Refresh(spark, source_dir, wh).run(("raw",))
    return refresh.refresh_layers(spark, wh, layers, source_dir=source_dir)


def consolidation_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-table checks of a full refresh's gold tables; the refresh fails if one breaks."""
    wh = Warehouse.for_sources(spark, source_dir)
    out = refresh.Refresh(spark, source_dir, wh).run()
    return out["checks"]
