"""Suggested links and ids that last, on small made-up records and against all-pairs versions."""

import math
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tests import scenario
from unirec.functions.geo import plain_decimal_text
from unirec.operators import candidates, clusters, consolidation, reports
from unirec.plans import jobs
from unirec.streaming import daily_extract_volume

STORE = "slug string, name string, latitude double, longitude double"
LISTING = "cid string, name string, latitude double, longitude double"
LINK = "ifood_slug string, google_cid string"


def _metres(a, b):
    la, lb = math.radians(a[0]), math.radians(b[0])
    cos = math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(math.radians(a[1] - b[1]))
    return candidates.EARTH_RADIUS_M * math.acos(min(1.0, cos))


def test_nearby_listings_equal_all_pairs(spark):
    points = [(lat + i * 0.0021, lon + i * 0.0013) for lat, lon in ((-23.5, -46.6), (0.0, 179.999), (89.99, 0.0)) for i in range(6)]
    points.append((0.0, -179.9995))
    stores = [(f"s{i}", "Café  do João!", *p) for i, p in enumerate(points)] + [("none", None, 0.0, 0.0), ("held", "cafe do joao", *points[0])]
    listings = [(str(i), "CAFE DO JOÃO", *p) for i, p in enumerate(points)] + [("99", "Other", *points[0]), ("98", "cafe do joao", None, 0.0)]
    links = [(s[0], None) for s in stores if s[0] != "held"] + [("held", "0")]
    got = candidates.nearby_listing_candidates(
        spark.createDataFrame(stores, STORE), spark.createDataFrame(listings, LISTING), spark.createDataFrame(links, LINK)
    ).collect()
    want = {(s[0], c[0]): _metres(s[2:], c[2:]) for s in stores[:-2] for c in listings[:-2] if _metres(s[2:], c[2:]) <= 500}
    assert len(got) == len(want) and {(r.slug, r.cid) for r in got} == set(want)
    assert all(abs(r.distance_m - want[r.slug, r.cid]) < 0.2 for r in got)
    assert {r.cid for r in got if r.taken} == {"0"}


def test_tax_ids_one_digit_away(spark):
    stores = [("a", "11111111000112", "1"), ("b", "1.111.111/0001-11", "1"), ("c", "11111111000222", "1"), ("d", None, "1"), ("e", "11111111000112", None)]
    known = [("11111111000111", "1"), ("11111111000111", "2"), ("01111111000111", "9"), ("11111111000122", "3")]
    got = candidates.mistyped_tax_id_suggestions(
        spark.createDataFrame(stores, "slug string, raw_cnpj string, zipcode string"),
        spark.createDataFrame(known, "raw_cnpj string, cep string"),
    ).collect()
    assert sorted((r.slug, r.suggested_tax_id, r.same_postal_code) for r in got) == [
        ("a", "11.111.111/0001-11", True), ("a", "11.111.111/0001-22", False),
        ("c", "11.111.111/0001-22", False),
        ("e", "11.111.111/0001-11", False), ("e", "11.111.111/0001-22", False),
    ]


def test_hubs_connect_only_across_sides(spark):
    left = spark.createDataFrame([("a", 0.0), ("b", 0.0), ("c", 2.0), ("d", 2.0), ("e", None)], "node string, k double")
    right = spark.createDataFrame([("x", -0.0), ("y", 3.0), ("z", None)], "node string, k double")
    edges = clusters.edges_through_hubs(left, right, ["k"])
    assert edges.count() == 3
    found = clusters.connected_components(left.select("node").unionByName(right.select("node")), edges)
    assert {r.node: (r.cluster, r.cluster_size) for r in found.collect()} == {
        **dict.fromkeys("abx", ("a", 3)), **{n: (n, 1) for n in "cdeyz"}
    }


def test_ids_follow_the_largest_shared_part(spark):
    def of(groups):
        return spark.createDataFrame([(n, min(g)) for g in groups for n in g], "node string, cluster string")

    first = clusters.carry_over_ids(None, of(["abc", "de", "f"]), "1")
    groups = ["ab", "cdeg", "f", "h"]
    second = clusters.carry_over_ids(first, of(groups), "2")
    ids = {r.node: (r.stable_id, r.previous_id) for r in second.collect()}
    assert ids["a"] == ("1:a", "1:a") and ids["c"] == ("1:d", "1:a") and ids["g"] == ("1:d", None)
    assert ids["f"] == ("1:f", "1:f") and ids["h"] == ("2:h", None)
    third = clusters.carry_over_ids(second, of(groups), "3")
    assert {r.node: r.stable_id for r in third.collect()} == {n: i for n, (i, _) in ids.items()}


def test_fanout_counts_every_link_row_of_a_store(spark):
    p, d, r = scenario.cleaned(spark)
    links = consolidation.company_links(consolidation.company_records(p, d, r))
    got = reports.address_fanout_by_city(d, links).collect()
    per_store = Counter(x.ifood_slug for x in links.where("origin = 'ifood'").collect())
    assert [(g.stores, g.part_a_rows, g.max_rows) for g in got] == [(6, sum(per_store.values()), max(per_store.values()))]


def test_csv_extracts_load_unchanged(spark, tmp_path):
    row = dict(slug="s", name=' "A", \\ b\n', cnpj="012", complement="", latitude=-0.1, extracted_at="2026-01-02T03:04:05.000006Z")
    sources = {"place_listings": dict(cid="7"), "delivery_stores": row, "tax_registry": dict(cnpj="0099", razao_social="NULL")}
    for spec in jobs.SOURCES.values():
        values = [(None if (v := sources[spec.table].get(c)) is None else str(v)) for c in spec.columns]
        spark.createDataFrame([tuple(values)], ", ".join(f"{c} string" for c in spec.columns)).write.csv(
            f"{tmp_path}/{spec.table}.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = {r.source: r for r in jobs.ingest_csv_extracts(spark, str(tmp_path)).collect()}
    store = got["ifood"]
    assert (store.name, store.cnpj, store.complement, store.city, store.latitude) == (row["name"], "012", "", None, -0.1)
    assert store.extracted_at == datetime(2026, 1, 2, 3, 4, 5, 6)
    assert got["google"].record_key == "7" and (got["rfb"].cnpj, got["rfb"].name) == ("0099", "NULL")


def test_days_close_once_and_late_rows_reopen_them(spark, sf001, tmp_path):
    days = {"a": [1, 2, 2], "b": [20], "c": [2, 21]}  # the last file brings a row 18 days late
    for spec in jobs.SOURCES.values():
        schema = spark.read.parquet(f"{sf001}/{spec.table}.parquet").select(*spec.columns).schema
        for name, found in days.items():
            rows = [{spec.key: 1 if spec.key == "cid" else "k", "extracted_at": datetime(2026, 3, d)} for d in found]
            spark.createDataFrame([tuple(r.get(c) for c in spec.columns) for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{spec.table}.parquet")
    got = daily_extract_volume(spark, str(tmp_path), max_files_per_trigger=1)
    assert sorted((r.day.day, r.rows, r.distinct_keys) for r in got.where("source = 'rfb'").collect()) == [(1, 1, 1), (2, 3, 1), (20, 1, 1), (21, 1, 1)]


def test_coordinates_never_print_an_exponent(spark):
    values = [0.0, -0.0, 1e-7, -0.0001, -23.5, 46.0, 100.25]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            got = [r[0] for r in df.select(plain_decimal_text("v")).collect()]
            assert got == ["0", "0", "0.0000001", "-0.0001", "-23.5", "46", "100.25"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
