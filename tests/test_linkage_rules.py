"""Linkage and consolidation rules on the hand-built scenario of ``tests.scenario``."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.scenario import cleaned
from unirec.operators import consolidation as C
from unirec.operators import linkage as L
from unirec.operators import reports as R


@pytest.fixture(scope="module")
def world(spark):
    return cleaned(spark)


@pytest.fixture(scope="module")
def records(world):
    p, d, r = world
    return C.company_records(p, d, r).cache()


def _rows(df, *cols):
    return Counter(tuple(x) for x in df.select(*cols).collect())


def test_part_sizes(records):
    parts = Counter(r.origin for r in records.select("origin").collect())
    assert parts == {"ifood": 9, "google": 6, "rfb": 2}


def test_store_links(world):
    p, d, r = world
    links = {row.slug: row for row in L.link_stores_to_registry(d, r).collect()}
    assert links["s1"].has_rfb and links["s3"].has_rfb and links["s6"].has_rfb
    assert not links["s2"].has_rfb and not links["s4"].has_rfb
    # '' masks to all zeros and matches only the equal registry value.
    assert links["s5"].store_cnpj == "00.000.000/0000-00" and links["s5"].registry_cnpj == "00.000.000/0000-00"


def test_fan_out_multiplies_location_and_address_hits(records):
    s3 = records.where("ifood_slug = 's3'").select("google_cid").collect()
    assert Counter(r.google_cid for r in s3) == {"1004": 2, "1005": 2}


def test_location_place_wins_over_address_place(records):
    (s1,) = records.where("ifood_slug = 's1'").collect()
    assert s1.google_cid == "1001" and s1.rfb_document_number == "11.111.111/0001-11"
    assert s1.name == "PLACE 1001"


def test_nulls_never_link(records):
    (s4,) = records.where("ifood_slug = 's4'").collect()
    assert s4.google_cid is None and s4.sk_rfb is None and s4.rfb_document_number is None
    assert s4.has_rfb is False


def test_best_registry_match_takes_smallest_id(world):
    p, d, r = world
    orphans = L.orphan_places(L.places_with_usage(d, p))
    best = {x.cid: x.registry_cnpj for x in L.best_registry_match_per_orphan_place(L.best_registry_match(orphans, r)).collect()}
    assert best == {
        "1002": "11.111.111/0001-11",
        "1006": "33.333.333/0001-33",
        "1007": "33.333.333/0001-33",
        "1008": "55.555.555/0001-55",
        "1009": None,
        "1010": "99.999.999/0001-99",
    }


def test_orphan_registry_keeps_losers_and_unclaimed(records):
    c = {r.rfb_document_number for r in records.where("origin = 'rfb'").collect()}
    assert c == {"66.666.666/0001-66", "88.888.888/0001-88"}


def test_place_accounting_exposes_vanished_and_doubled(world, records):
    acc = {r.cid: r.status for r in R.place_accounting(world[0], records).collect()}
    assert acc["1003"] == "vanished"
    assert acc["1010"] == "doubled"
    assert acc["1001"] == "once" and acc["1002"] == "once"


def test_one_place_has_one_row_per_store_registry_pair(world):
    p, d, r = world
    recs = C.company_records(p, d, r, C.ONE_PLACE)
    part_a = recs.where("origin = 'ifood'")
    assert part_a.count() == L.link_stores_to_registry(d, r).count() == 6
    (s3,) = part_a.where("ifood_slug = 's3'").collect()
    assert s3.google_cid == "1004"
    (s6,) = part_a.where("ifood_slug = 's6'").collect()
    assert s6.google_cid == "1010"


def test_lossless_keeps_every_place(world, records):
    p, d, r = world
    recs = C.company_records(p, d, r, C.LOSSLESS)
    seen = {x.google_cid for x in recs.where("google_cid IS NOT NULL").select("google_cid").collect()}
    assert seen == {x.cid for x in p.select("cid").collect()}
    assert _rows(recs.where("origin = 'ifood'"), *C.LINK_COLUMNS) == _rows(
        records.where("origin = 'ifood'"), *C.LINK_COLUMNS
    )


def test_company_id_is_hash_of_the_three_ids(records):
    from unirec.functions import entity_id

    check = records.select(
        (F.col("company_id") == entity_id("ifood_slug", "google_cid", "rfb_document_number")).alias("ok")
    )
    assert all(r.ok for r in check.collect())
