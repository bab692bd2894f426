"""Ordered scans, clusters, sketches and samples checked against plain Python on the same rows."""

from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from unirec.operators import reports as R
from unirec.operators import sampling as S
from unirec.operators.clusters import connected_components
from unirec.sources.extracts import read_extract, read_extract_in_arrival_order


def test_late_arrivals_match_a_running_maximum(spark, sf001):
    arr = read_extract_in_arrival_order(spark, sf001, "place_listings")
    got = {(r.day, r.late_rows, r.max_lateness_seconds) for r in R.late_arrivals(arr, "google", block_rows=500).collect()}
    pdf = arr.select("arrival_row", "extracted_at").toPandas().sort_values("arrival_row")
    prior = pdf["extracted_at"].cummax().shift(1)
    late = pdf[prior > pdf["extracted_at"]].assign(lag=(prior - pdf["extracted_at"]))
    late = late.assign(day=late["extracted_at"].dt.tz_convert("UTC").dt.date if late["extracted_at"].dt.tz else late["extracted_at"].dt.date)
    exp = {
        (day, len(g), int(g["lag"].max().total_seconds() // 1))
        for day, g in late.groupby("day")
    }
    assert got == exp and len(got) > 0


def test_status_history_periods(spark):
    t = [datetime(2026, 1, 1) + timedelta(hours=7 * i) for i in range(8)]
    rows = [
        ("A", t[0], "ATIVA"), ("A", t[1], "ATIVA"), ("A", t[5], None), ("A", t[6], None),
        ("A", t[7], "ATIVA"), ("A", t[7], "ATIVA"), ("B", t[3], "BAIXADA"),
    ]
    df = spark.createDataFrame(rows, "cnpj string, extracted_at timestamp, situacao_cadastral string")
    got = [tuple(r) for r in R.registry_status_history(df).collect()]
    assert len(got) == 4 and set(got) == {
        ("A", "ATIVA", t[0], t[5]),
        ("A", "ATIVA", t[7], None),
        ("A", None, t[5], t[7]),
        ("B", "BAIXADA", t[3], None),
    }


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    edges = [("b", "a"), ("c", "b"), ("x", "y"), ("d", "c"), ("e", "d"), ("f", "e"), ("g", "f"), ("h", "g")]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    nodes = ["lonely", "a", "x"]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    exp = _union_find(nodes, edges)
    assert {r.node: (r.cluster, r.cluster_size) for r in got.collect()} == exp


def test_distinct_key_estimates_within_five_percent(spark, sf001):
    raw = read_extract(spark, sf001, "delivery_stores")
    est = {(r.month): (r.distinct_keys_estimate, r.rows) for r in S.approx_distinct_keys(raw, "slug", "ifood").collect()}
    exact = raw.groupBy(F.date_format("extracted_at", "yyyy-MM").alias("m")).agg(
        F.count_distinct("slug").alias("n"), F.count(F.lit(1)).alias("rows")
    )
    for r in exact.collect():
        e, rows = est[r.m]
        assert abs(e - r.n) <= 0.05 * r.n and rows == r["rows"]


def test_rating_quantiles_within_rank_error(spark, sf001):
    from tests.helpers import cleaned_places

    places = cleaned_places(spark, sf001)
    got = {r.city: r for r in S.approx_rating_quantiles(places).collect()}
    pdf = places.where("rating IS NOT NULL").select("city", "rating").toPandas()
    for city, g in pdf.groupby("city", dropna=False):
        vals = sorted(g["rating"])
        n = len(vals)
        r = got[None if pd.isna(city) else city]
        assert r.rated == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("seed", [1, 2])
def test_sample_is_reproducible_and_within_bounds(spark, seed):
    # Many copies of some rows, as repeated link rows would give.
    rows = [(f"id{i}", i % 3) for i in range(20000)] + [("hot", 0)] * 3000
    df = spark.createDataFrame(rows, "company_id string, part int")
    a = S.bernoulli_sample(df, 0.01, seed)
    b = S.bernoulli_sample(df.repartition(7), 0.01, seed)
    ra, rb = sorted(tuple(r) for r in a.collect()), sorted(tuple(r) for r in b.collect())
    assert ra == rb
    n = len(rows)
    assert abs(len(ra) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5
    assert sum(1 for r in ra if r[0] == "hot") <= 3000
