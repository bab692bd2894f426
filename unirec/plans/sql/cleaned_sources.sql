-- Snapshots (latest row per natural key) and cleaned sources, over views named after the
-- extract tables. Shared by the reference queries of the linkage and consolidation jobs.
snap_places AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cid ORDER BY extracted_at DESC) AS rn
        FROM (SELECT DISTINCT * FROM place_listings) WHERE cid IS NOT NULL
    ) WHERE rn = 1
),
snap_delivery AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY slug ORDER BY extracted_at DESC) AS rn
        FROM (SELECT DISTINCT * FROM delivery_stores) WHERE slug IS NOT NULL
    ) WHERE rn = 1
),
snap_registry AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY extracted_at DESC) AS rn
        FROM (SELECT DISTINCT * FROM tax_registry) WHERE cnpj IS NOT NULL
    ) WHERE rn = 1
),
clean_places AS (
    SELECT
        md5(CAST(cid AS VARCHAR)) AS sk_google,
        CAST(cid AS VARCHAR) AS cid,
        trim(upper(name), ' ') AS name,
        trim(upper(place_type), ' ') AS place_type,
        regexp_replace(trim(upper(street_name), ' '), '^R\. *', 'RUA ') AS street_name,
        regexp_replace(street_number, '[^0-9]', '', 'g') AS street_number,
        regexp_replace(street_number, '[0-9]', '', 'g') AS complement,
        trim(upper(district), ' ') AS district,
        trim(upper(city), ' ') AS city,
        trim(upper(state), ' ') AS state,
        substr(lpad(replace(zipcode, '-', ''), 8, '0'), 1, 5) || '-' || substr(lpad(replace(zipcode, '-', ''), 8, '0'), 6, 3) AS zipcode,
        phone, rating, rating_count, is_operational, latitude, longitude,
        regexp_replace(CAST(latitude AS VARCHAR), '\.0$', '') || regexp_replace(CAST(longitude AS VARCHAR), '\.0$', '') AS lat_lon,
        'google' AS origin
    FROM snap_places
),
clean_delivery AS (
    SELECT
        md5(slug) AS sk_ifood,
        slug,
        trim(upper(name), ' ') AS name,
        trim(upper(category), ' ') AS category,
        substr(lpad(cnpj, 14, '0'), 1, 2) || '.' || substr(lpad(cnpj, 14, '0'), 3, 3) || '.' || substr(lpad(cnpj, 14, '0'), 6, 3)
            || '/' || substr(lpad(cnpj, 14, '0'), 9, 4) || '-' || substr(lpad(cnpj, 14, '0'), 13, 2) AS cnpj,
        trim(upper(street_number), ' ') AS street_number,
        regexp_replace(trim(upper(street_name), ' '), '^R\. *', 'RUA ') AS street_name,
        trim(upper(complement), ' ') AS complement,
        trim(upper(district), ' ') AS district,
        trim(upper(city), ' ') AS city,
        trim(upper(state), ' ') AS state,
        substr(lpad(replace(zipcode, '-', ''), 8, '0'), 1, 5) || '-' || substr(lpad(replace(zipcode, '-', ''), 8, '0'), 6, 3) AS zipcode,
        phone, latitude, longitude,
        regexp_replace(CAST(latitude AS VARCHAR), '\.0$', '') || regexp_replace(CAST(longitude AS VARCHAR), '\.0$', '') AS lat_lon,
        'ifood' AS origin,
        cnpj AS raw_cnpj
    FROM snap_delivery
),
clean_registry AS (
    SELECT
        md5(substr(lpad(trim(cnpj, ' '), 14, '0'), 1, 2) || '.' || substr(lpad(trim(cnpj, ' '), 14, '0'), 3, 3) || '.' || substr(lpad(trim(cnpj, ' '), 14, '0'), 6, 3)
            || '/' || substr(lpad(trim(cnpj, ' '), 14, '0'), 9, 4) || '-' || substr(lpad(trim(cnpj, ' '), 14, '0'), 13, 2)) AS sk_rfb,
        substr(lpad(trim(cnpj, ' '), 14, '0'), 1, 2) || '.' || substr(lpad(trim(cnpj, ' '), 14, '0'), 3, 3) || '.' || substr(lpad(trim(cnpj, ' '), 14, '0'), 6, 3)
            || '/' || substr(lpad(trim(cnpj, ' '), 14, '0'), 9, 4) || '-' || substr(lpad(trim(cnpj, ' '), 14, '0'), 13, 2) AS cnpj,
        trim(upper(razao_social), ' ') AS real_name,
        trim(upper(nome_fantasia), ' ') AS name,
        trim(upper(logradouro), ' ') AS street_name,
        numero AS street_number,
        trim(upper(complemento), ' ') AS complement,
        trim(upper(bairro), ' ') AS district,
        trim(upper(municipio), ' ') AS city,
        trim(upper(uf), ' ') AS state,
        substr(lpad(replace(trim(cep, ' '), '-', ''), 8, '0'), 1, 5) || '-' || substr(lpad(replace(trim(cep, ' '), '-', ''), 8, '0'), 6, 3) AS cep,
        cnae_principal,
        trim(upper(descricao_cnae), ' ') AS cnae_description,
        trim(upper(situacao_cadastral), ' ') AS status,
        CASE WHEN regexp_full_match(data_abertura, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(data_abertura, '%Y-%m-%d') AS TIMESTAMP) END AS data_abertura,
        'rfb' AS origin,
        cnpj AS raw_cnpj
    FROM snap_registry
)
