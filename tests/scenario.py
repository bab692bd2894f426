"""A small hand-built world of stores, listings and registry rows (all values made up for tests).

Stores:   s1 tax id T1 at point (1,1); s2 no tax id; s3 tax id T3 at point (3,3);
          s4 no tax id and no coordinates; s5 tax id '' (masks to all zeros); s6 tax id T9.
Registry: r1 T1 at RUA A 10; r3 T3 at RUA F 60; r5 '0' (all zeros); r6 and r7 share RUA G 70
          (r7 has the smaller id); r8 alone; r9 T9 at RUA N 5.
Listings: 1001 at s1's point; 1002 at r1's address; 1003 at s2's own address (vanishes);
          1004, 1005 at s3's point; 1006, 1007 at r3's address; 1008 at RUA G 70;
          1009 without coordinates; 1010 at r9's address (attached by address, doubled).
"""

from datetime import datetime

from unirec.operators import cleaning, staging
from unirec.sources.extracts import DELIVERY, PLACES, REGISTRY

TS = datetime(2026, 3, 1, 12, 0, 0)


def _place(cid, lat, lon, street, number, district="Centro"):
    return (cid, f"Place {cid}", "restaurant", street, number, district, "Vila", "SP", "01000-000", None,
            4.0, 10.0, "true", lat, lon, TS)


def _store(slug, cnpj, lat, lon, street, number):
    return (slug, f"Store {slug}", "Pizza", cnpj, street, number, None, "Centro", "Vila", "SP", "01000000",
            None, lat, lon, TS)


def _reg(cnpj, street, number, district="CENTRO"):
    return (cnpj, f"LEGAL {cnpj}", f"TRADE {cnpj}", street, number, None, district, "VILA", "SP", "01000000",
            "5620117", "Restaurantes", "ATIVA", "2010-01-01", TS)


PLACES_ROWS = [
    _place(1001, 1.0, 1.0, "Rua Q", "1"),
    _place(1002, 9.0, 9.0, "R. A", "10A"),
    _place(1003, 8.0, 8.0, "Rua C", "30"),
    _place(1004, 3.0, 3.0, "Rua K", "2"),
    _place(1005, 3.0, 3.0, "Rua K", "3"),
    _place(1006, 11.0, 11.0, "Rua F", "60"),
    _place(1007, 12.0, 12.0, "Rua F", "60"),
    _place(1008, 7.0, 7.0, "Rua G", "70"),
    _place(1009, None, None, "Rua W", "1"),
    _place(1010, 10.0, 10.0, "Rua N", "5"),
]
STORES_ROWS = [
    _store("s1", "11111111000111", 1.0, 1.0, "Rua B", "20"),
    _store("s2", None, 2.0, 2.0, "Rua C", "30"),
    _store("s3", "33333333000133", 3.0, 3.0, "Rua E", "50"),
    _store("s4", None, None, None, "Rua Z", "99"),
    _store("s5", "", 5.0, 5.0, "Rua Y", "98"),
    _store("s6", "99999999000199", 6.0, 6.0, "Rua M", "1"),
]
REGISTRY_ROWS = [
    _reg("11111111000111", "RUA A", "10"),
    _reg("33333333000133", "RUA F", "60"),
    _reg("0", "RUA X", "1"),
    _reg("66666666000166", "RUA G", "70"),
    _reg("55555555000155", "RUA G", "70"),
    _reg("88888888000188", "RUA H", "80"),
    _reg("99999999000199", "RUA N", "5"),
]

PLACES_SCHEMA = (
    "cid bigint, name string, place_type string, street_name string, street_number string, district string, "
    "city string, state string, zipcode string, phone string, rating double, rating_count double, "
    "is_operational string, latitude double, longitude double, extracted_at timestamp"
)
STORES_SCHEMA = (
    "slug string, name string, category string, cnpj string, street_name string, street_number string, "
    "complement string, district string, city string, state string, zipcode string, phone string, "
    "latitude double, longitude double, extracted_at timestamp"
)
REGISTRY_SCHEMA = (
    "cnpj string, razao_social string, nome_fantasia string, logradouro string, numero string, "
    "complemento string, bairro string, municipio string, uf string, cep string, cnae_principal string, "
    "descricao_cnae string, situacao_cadastral string, data_abertura string, extracted_at timestamp"
)


def raw_frames(spark):
    return (
        spark.createDataFrame(PLACES_ROWS, PLACES_SCHEMA).select(*PLACES.columns),
        spark.createDataFrame(STORES_ROWS, STORES_SCHEMA).select(*DELIVERY.columns),
        spark.createDataFrame(REGISTRY_ROWS, REGISTRY_SCHEMA).select(*REGISTRY.columns),
    )


def cleaned(spark):
    p, d, r = raw_frames(spark)
    return (
        cleaning.clean_places(staging.stage_places(p)),
        cleaning.clean_delivery(staging.stage_delivery(d)),
        cleaning.clean_registry(staging.stage_registry(r)),
    )
