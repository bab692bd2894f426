"""Reference SQL of the linkage and consolidation jobs, for checking them with DuckDB.

Each statement reads views named after the extract tables (``place_listings``,
``delivery_stores``, ``tax_registry``, ``activity_codes``) and states the job's result the
plain way: window ranking, ``NOT IN`` subqueries, chained joins. Time columns (load,
processing and report times) are left out, since they cannot be stated.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("unirec.plans").joinpath("sql", name).read_text()


CLEANED_SOURCES = _read("cleaned_sources.sql")


def _over_sources(select: str, extra: str = "") -> str:
    return f"WITH\n{CLEANED_SOURCES}{',' + chr(10) + extra if extra else ''}\n{select}"


REFERENCE_SQL: dict[str, str] = {
    "snapshot_place_listings": _over_sources("SELECT * FROM snap_places"),
    "snapshot_delivery_stores": _over_sources("SELECT * FROM snap_delivery"),
    "snapshot_tax_registry": _over_sources("SELECT * FROM snap_registry"),
    "clean_places": _over_sources("SELECT * FROM clean_places"),
    "clean_delivery": _over_sources("SELECT * EXCLUDE (raw_cnpj) FROM clean_delivery"),
    "clean_registry": _over_sources("SELECT * EXCLUDE (raw_cnpj) FROM clean_registry"),
    "link_stores_to_registry": _over_sources(
        "SELECT s.slug, s.cnpj AS store_cnpj, r.cnpj AS registry_cnpj, r.sk_rfb, r.cnpj IS NOT NULL AS has_rfb "
        "FROM clean_delivery s LEFT JOIN clean_registry r ON s.cnpj = r.cnpj"
    ),
    "stores_in_registry": _over_sources(
        "SELECT count(DISTINCT slug) AS stores, "
        "count(DISTINCT slug) FILTER (WHERE raw_cnpj IS NOT NULL) AS stores_with_tax_id, "
        "count(DISTINCT slug) FILTER (WHERE cnpj IN (SELECT cnpj FROM clean_registry)) AS matched_stores, "
        "count(DISTINCT cnpj) FILTER (WHERE cnpj IN (SELECT cnpj FROM clean_registry)) AS matched_tax_ids "
        "FROM clean_delivery"
    ),
    "link_stores_to_places_by_location": _over_sources(
        "SELECT s.slug, p.cid, p.cid IS NOT NULL AS matched FROM clean_delivery s "
        "LEFT JOIN clean_places p ON s.latitude = p.latitude AND s.longitude = p.longitude"
    ),
    "link_stores_to_places_by_address": _over_sources(
        "SELECT s.slug, r.cnpj AS registry_cnpj, p.cid, p.cid IS NOT NULL AS matched FROM clean_delivery s "
        "LEFT JOIN clean_registry r ON s.cnpj = r.cnpj "
        "LEFT JOIN clean_places p ON p.street_name = r.street_name AND p.street_number = r.street_number"
    ),
    "tax_ids_not_in_registry": _over_sources(
        "SELECT cnpj AS tax_id, count(DISTINCT slug) AS stores, count(DISTINCT raw_cnpj) AS raw_forms "
        "FROM clean_delivery WHERE cnpj IS NOT NULL AND cnpj NOT IN (SELECT cnpj FROM clean_registry) GROUP BY cnpj"
    ),
}


REFERENCE_SQL.update({
    "digits_only_match_gain": _over_sources(
        "SELECT 'as_is' AS method, "
        "(SELECT count(DISTINCT slug) FROM clean_delivery WHERE cnpj IN (SELECT cnpj FROM clean_registry)) AS matched_stores, "
        "(SELECT count(DISTINCT raw_cnpj) FROM clean_registry "
        " WHERE cnpj IN (SELECT cnpj FROM clean_delivery WHERE cnpj IS NOT NULL)) AS matched_registry "
        "UNION ALL SELECT 'digits_only', "
        "(SELECT count(DISTINCT slug) FROM digits_d WHERE t IN (SELECT t FROM digits_r)), "
        "(SELECT count(DISTINCT k) FROM digits_r WHERE t IN (SELECT t FROM digits_d WHERE t IS NOT NULL))",
        extra=(
            "digits_d AS (SELECT slug, CASE WHEN length(d) BETWEEN 1 AND 14 THEN lpad(d, 14, '0') END AS t FROM "
            "(SELECT slug, regexp_replace(cnpj, '[^0-9]', '', 'g') AS d FROM snap_delivery)),\n"
            "digits_r AS (SELECT k, CASE WHEN length(d) BETWEEN 1 AND 14 THEN lpad(d, 14, '0') END AS t FROM "
            "(SELECT cnpj AS k, regexp_replace(cnpj, '[^0-9]', '', 'g') AS d FROM snap_registry))"
        ),
    ),
    "source_counts_by_city": _over_sources(
        "SELECT source, city, count(*) AS records FROM ("
        "SELECT 'google' AS source, city FROM clean_places UNION ALL SELECT 'ifood', city FROM clean_delivery "
        "UNION ALL SELECT 'rfb', city FROM clean_registry) GROUP BY source, city"
    ),
    "activity_section_profile": _over_sources(
        "SELECT a.section, r.status, count(*) AS companies, count(r.name) AS with_trading_name "
        "FROM clean_registry r LEFT JOIN activity_codes a ON r.cnae_principal = a.cnae_code GROUP BY a.section, r.status"
    ),
    "openings_by_year": _over_sources(
        "SELECT CAST(year(data_abertura) AS INTEGER) AS year, state, count(*) AS opened, "
        "count(*) FILTER (WHERE status = 'ATIVA') AS active, count(*) FILTER (WHERE status = 'BAIXADA') AS closed "
        "FROM clean_registry WHERE data_abertura IS NOT NULL GROUP BY 1, 2"
    ),
    "rating_summary_by_place_type": _over_sources(
        "SELECT place_type, city, count(*) AS listings, count(rating) AS rated, avg(rating) AS avg_rating, "
        "sum(rating_count) AS total_reviews, count(*) FILTER (WHERE upper(is_operational) = 'TRUE') AS operational "
        "FROM clean_places GROUP BY place_type, city"
    ),
    "delivery_category_mix": _over_sources(
        "SELECT category, city, count(*) AS stores, "
        "count(*) FILTER (WHERE raw_cnpj IS NOT NULL AND trim(raw_cnpj, ' ') <> '') AS with_tax_id, "
        "count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_coordinates "
        "FROM clean_delivery GROUP BY category, city"
    ),
    "postal_code_conflicts": _over_sources(
        "SELECT DISTINCT s.slug, r.cnpj AS registry_cnpj, s.zipcode AS store_postal_code, r.cep AS registry_postal_code "
        "FROM clean_delivery s JOIN clean_registry r ON s.cnpj = r.cnpj "
        "WHERE s.zipcode IS NOT NULL AND r.cep IS NOT NULL AND s.zipcode <> r.cep"
    ),
    "shared_tax_id_stores": _over_sources(
        "SELECT d.tax_id, d.stores, d.cities, r.cnpj IS NOT NULL AS in_registry, r.status FROM ("
        " SELECT cnpj AS tax_id, count(DISTINCT slug) AS stores, count(DISTINCT city) AS cities FROM clean_delivery "
        " WHERE cnpj IS NOT NULL GROUP BY cnpj HAVING count(DISTINCT slug) >= 2) d "
        "LEFT JOIN (SELECT cnpj, min(status) AS status FROM clean_registry GROUP BY cnpj) r ON r.cnpj = d.tax_id"
    ),
    "coordinate_collisions": _over_sources(
        "SELECT latitude, longitude, count(DISTINCT p) AS places, count(DISTINCT s) AS stores, "
        "count(DISTINCT p) * count(DISTINCT s) AS pairs FROM ("
        " SELECT latitude, longitude, cid AS p, NULL AS s FROM clean_places WHERE latitude IS NOT NULL AND longitude IS NOT NULL"
        " UNION ALL SELECT latitude, longitude, NULL, slug FROM clean_delivery WHERE latitude IS NOT NULL AND longitude IS NOT NULL"
        ") GROUP BY latitude, longitude HAVING count(DISTINCT p) + count(DISTINCT s) >= 2"
    ),
    "duplicate_place_listings": _over_sources(
        "SELECT latitude, longitude, street_name, street_number, count(DISTINCT cid) AS listings, "
        "list_transform(list_sort(list(DISTINCT CAST(cid AS DECIMAL(20,0)))), lambda x: CAST(x AS VARCHAR)) AS cids "
        "FROM clean_places WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND street_name IS NOT NULL "
        "AND street_number IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT cid) >= 2"
    ),
    "address_hotspots": _over_sources(
        "SELECT r.street_name, r.street_number, r.registry_rows, coalesce(p.places, 0) AS places, "
        "r.registry_rows * coalesce(p.places, 0) AS fanout FROM ("
        " SELECT street_name, street_number, count(*) AS registry_rows FROM clean_registry "
        " WHERE street_name IS NOT NULL AND street_number IS NOT NULL GROUP BY 1, 2 "
        " ORDER BY registry_rows DESC, street_name, street_number LIMIT 20) r "
        "LEFT JOIN (SELECT street_name, street_number, count(*) AS places FROM clean_places "
        " WHERE street_name IS NOT NULL AND street_number IS NOT NULL GROUP BY 1, 2) p "
        "ON p.street_name = r.street_name AND p.street_number = r.street_number"
    ),
    "unknown_activity_codes": _over_sources(
        "SELECT cnae_principal AS code, count(*) AS registry_rows, count(DISTINCT descricao_cnae) AS descriptions "
        "FROM snap_registry WHERE cnae_principal IS NULL OR cnae_principal NOT IN (SELECT cnae_code FROM activity_codes) "
        "GROUP BY cnae_principal"
    ),
    "activity_description_mismatches": _over_sources(
        "SELECT r.cnpj, r.cnae_principal AS code, r.descricao_cnae AS registry_text, a.description AS list_text, "
        "coalesce(upper(r.descricao_cnae) = upper(a.description), FALSE) AS case_only "
        "FROM snap_registry r JOIN activity_codes a ON r.cnae_principal = a.cnae_code "
        "WHERE r.descricao_cnae IS DISTINCT FROM a.description"
    ),
    "repeated_rows_report": _over_sources(
        "SELECT 'google' AS source, (SELECT count(*) FROM place_listings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM place_listings)) AS repeated_rows, "
        "(SELECT count(DISTINCT cid) FROM place_listings) AS keys, "
        "(SELECT count(*) FROM (SELECT cid FROM (SELECT DISTINCT * FROM place_listings) GROUP BY cid HAVING count(*) > 1)) AS versioned_keys, "
        "(SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM place_listings) GROUP BY cid)) AS max_versions "
        "UNION ALL SELECT 'ifood', (SELECT count(*) FROM delivery_stores) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_stores)), "
        "(SELECT count(DISTINCT slug) FROM delivery_stores), "
        "(SELECT count(*) FROM (SELECT slug FROM (SELECT DISTINCT * FROM delivery_stores) GROUP BY slug HAVING count(*) > 1)), "
        "(SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM delivery_stores) GROUP BY slug)) "
        "UNION ALL SELECT 'rfb', (SELECT count(*) FROM tax_registry) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tax_registry)), "
        "(SELECT count(DISTINCT cnpj) FROM tax_registry), "
        "(SELECT count(*) FROM (SELECT cnpj FROM (SELECT DISTINCT * FROM tax_registry) GROUP BY cnpj HAVING count(*) > 1)), "
        "(SELECT max(n) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM tax_registry) GROUP BY cnpj))"
    ),
    "row_count_reconciliation": _over_sources(
        "SELECT source, raw_rows, distinct_rows, snapshot_rows, distinct_rows - snapshot_rows AS superseded_rows FROM ("
        " SELECT 'google' AS source, (SELECT count(*) FROM place_listings) AS raw_rows, "
        " (SELECT count(*) FROM (SELECT DISTINCT * FROM place_listings)) AS distinct_rows, "
        " (SELECT count(DISTINCT cid) FROM place_listings) AS snapshot_rows"
        " UNION ALL SELECT 'ifood', (SELECT count(*) FROM delivery_stores), "
        " (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_stores)), (SELECT count(DISTINCT slug) FROM delivery_stores)"
        " UNION ALL SELECT 'rfb', (SELECT count(*) FROM tax_registry), "
        " (SELECT count(*) FROM (SELECT DISTINCT * FROM tax_registry)), (SELECT count(DISTINCT cnpj) FROM tax_registry))"
    ),
    "store_first_seen": _over_sources(
        "SELECT slug, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen, "
        "count(DISTINCT extracted_at) AS extracts FROM delivery_stores GROUP BY slug"
    ),
    "registry_status_history": _over_sources(
        "SELECT cnpj, situacao_cadastral AS status, extracted_at AS valid_from, "
        "lead(extracted_at) OVER (PARTITION BY cnpj ORDER BY extracted_at) AS valid_to FROM ("
        " SELECT *, lag(situacao_cadastral) OVER w AS prev, row_number() OVER w AS rn FROM ("
        "  SELECT DISTINCT cnpj, extracted_at, situacao_cadastral FROM tax_registry WHERE cnpj IS NOT NULL)"
        " WINDOW w AS (PARTITION BY cnpj ORDER BY extracted_at))"
        " WHERE rn = 1 OR prev IS DISTINCT FROM situacao_cadastral"
    ),
    "standardize_tax_ids_digits_only": _over_sources(
        "SELECT source, record_key, raw_tax_id, CASE WHEN length(d) BETWEEN 1 AND 14 THEN "
        "substr(lpad(d, 14, '0'), 1, 2) || '.' || substr(lpad(d, 14, '0'), 3, 3) || '.' || substr(lpad(d, 14, '0'), 6, 3) "
        "|| '/' || substr(lpad(d, 14, '0'), 9, 4) || '-' || substr(lpad(d, 14, '0'), 13, 2) END AS tax_id FROM ("
        " SELECT 'ifood' AS source, slug AS record_key, cnpj AS raw_tax_id, regexp_replace(cnpj, '[^0-9]', '', 'g') AS d FROM snap_delivery"
        " UNION ALL SELECT 'rfb', cnpj, cnpj, regexp_replace(cnpj, '[^0-9]', '', 'g') FROM snap_registry)"
    ),
    "standardize_addresses": _over_sources(
        "SELECT 'google' AS source, cid AS record_key, street_name, street_number, district, city, state, zipcode AS postal_code FROM clean_places "
        "UNION ALL SELECT 'ifood', slug, street_name, street_number, district, city, state, zipcode FROM clean_delivery "
        "UNION ALL SELECT 'rfb', raw_cnpj, street_name, street_number, district, city, state, cep FROM clean_registry"
    ),
    "validate_source_records": _over_sources(
        "SELECT 'google' AS source, CAST(cid AS VARCHAR) AS record_key, 'no_coordinates' AS rule FROM snap_places WHERE latitude IS NULL OR longitude IS NULL "
        "UNION ALL SELECT 'google', CAST(cid AS VARCHAR), 'no_house_digits' FROM snap_places WHERE street_number IS NULL OR NOT regexp_matches(street_number, '[0-9]') "
        "UNION ALL SELECT 'google', CAST(cid AS VARCHAR), 'bad_postal_code' FROM snap_places WHERE zipcode IS NULL OR NOT regexp_full_match(replace(trim(zipcode, ' '), '-', ''), '[0-9]{7,8}') "
        "UNION ALL SELECT 'ifood', slug, 'no_coordinates' FROM snap_delivery WHERE latitude IS NULL OR longitude IS NULL "
        "UNION ALL SELECT 'ifood', slug, 'bad_postal_code' FROM snap_delivery WHERE zipcode IS NULL OR NOT regexp_full_match(replace(trim(zipcode, ' '), '-', ''), '[0-9]{7,8}') "
        "UNION ALL SELECT 'ifood', slug, 'bad_tax_id' FROM snap_delivery WHERE cnpj IS NOT NULL AND NOT regexp_full_match(trim(cnpj, ' '), '[0-9]{13,14}') "
        "UNION ALL SELECT 'ifood', slug, 'no_tax_id' FROM snap_delivery WHERE cnpj IS NULL "
        "UNION ALL SELECT 'rfb', cnpj, 'bad_postal_code' FROM snap_registry WHERE cep IS NULL OR NOT regexp_full_match(replace(trim(cep, ' '), '-', ''), '[0-9]{7,8}') "
        "UNION ALL SELECT 'rfb', cnpj, 'bad_tax_id' FROM snap_registry WHERE cnpj IS NOT NULL AND NOT regexp_full_match(trim(cnpj, ' '), '[0-9]{13,14}') "
        "UNION ALL SELECT 'rfb', cnpj, 'bad_opening_date' FROM snap_registry WHERE data_abertura IS NOT NULL AND NOT coalesce("
        " regexp_full_match(data_abertura, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(data_abertura, '%Y-%m-%d') IS NOT NULL, FALSE) "
        "UNION ALL SELECT 'rfb', cnpj, 'unknown_activity' FROM snap_registry WHERE cnae_principal IS NULL OR cnae_principal NOT IN (SELECT cnae_code FROM activity_codes)"
    ),
})

# Jobs whose result carries a time column the SQL above leaves out.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "clean_places": ("processed_at",),
    "clean_delivery": ("processed_at",),
    "clean_registry": ("processed_at",),
}
