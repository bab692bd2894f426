"""Positions, competitors, activities, agreement and one listing per store, against plain versions in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from unirec.operators import activity, assignment
from unirec.operators.candidates import EARTH_RADIUS_M, fold_name
from unirec.operators.linkage import link_stores_to_places_by_location, link_stores_to_registry
from unirec.plans.context import SourceBuild


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def cleaned(spark, folder):
    b = SourceBuild(spark, folder)
    return {name: [r.asDict() for r in df.collect()] for name, df in
            (("places", b.places()), ("delivery", b.delivery()), ("registry", b.registry()))}


def _address(row):
    texts = [fold_name(row[c]) or None for c in ("street_name", "city", "state")]
    return tuple(texts), int(row["street_number"]) if re.fullmatch("[0-9]{1,9}", row["street_number"] or "") else None


def _usual(points):
    return min(Counter(points).items(), key=lambda x: (-x[1], x[0]))[0]


def _distances(a, b):
    (la, lo), (lb, lp) = np.radians(a).T, np.radians(b).T
    chord = np.sin((lb - la[:, None]) / 2) ** 2 + np.cos(la)[:, None] * np.cos(lb) * np.sin((lp - lo[:, None]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(chord, 1)))


def _check_competitors(got, stores):
    groups = defaultdict(list)
    for slug, category, lat, lon in stores:
        if None not in (category, lat, lon):
            groups[category].append((slug, lat, lon))
    found = {r.slug: r for r in got}
    assert len(found) == len(got) == sum(map(len, groups.values()))
    for category, rows in groups.items():
        points = np.array([r[1:] for r in rows])
        apart = _distances(points, points)
        np.fill_diagonal(apart, np.inf)
        place = {r[0]: i for i, r in enumerate(rows)}
        for i, (slug, *_) in enumerate(rows):
            r = found[slug]
            if len(rows) == 1:
                assert (r.category, r.competitor_slug, r.distance_m) == (category, None, None)
            else:
                assert r.category == category and r.competitor_slug != slug
                assert r.distance_m == pytest.approx(apart[i].min(), abs=0.01)
                assert apart[i][place[r.competitor_slug]] == pytest.approx(r.distance_m, abs=0.01)


def _greedy(pairs):
    stores, listings, kept = set(), set(), set()
    for slug, cid, similarity in sorted(pairs, key=lambda p: (-p[2], p[0].encode(), int(p[1]))):
        if slug not in stores and cid not in listings:
            stores.add(slug), listings.add(cid), kept.add((slug, cid, similarity))
    return kept


def test_equal_pairs_are_kept_in_order(spark):
    pairs = [(f"s{i}", str(c), 1.0) for i in range(12) for c in (9, 10, 11, 100)] + [("s5", "7", 0.5), ("t", "8", 0.5)]
    df = spark.createDataFrame(pairs, "slug string, cid string, similarity double")
    assert set(map(tuple, assignment.best_first(df).collect())) == _greedy(pairs)
    assert assignment.best_first(df.limit(0)).count() == 0


def test_own_code_never_tells_the_prediction(spark):
    names = ["Pizza Um", "Pizza Dois", "Pizza Um", "Bar Um", "Bar Dois", None, "Novo"]
    codes = ["1", "1", "2", "2", "3", "3", None]
    stores = [(f"s{i}", n, "FOOD" if i % 2 else None, 1.0 if i < 3 else None, 2.0) for i, n in enumerate(names)]
    delivery = spark.createDataFrame(stores, "slug string, name string, category string, latitude double, longitude double")

    def predicted(codes):
        known = spark.createDataFrame([(f"s{i}", c) for i, c in enumerate(codes)], "slug string, known_code string")
        return {r.slug: (r.predicted_code, r.probability) for r in activity.predict_activity(delivery, known).collect()}

    first = predicted(codes)
    assert set(first) == {f"s{i}" for i in range(7)} and all(0 < p <= 1 for _, p in first.values())
    for i in (0, 4):
        for other in ("1", "2", None):
            changed = predicted([*codes[:i], other, *codes[i + 1:]])[f"s{i}"]
            assert changed[0] == first[f"s{i}"][0] and changed[1] == pytest.approx(first[f"s{i}"][1])
    alone = predicted(["1"] + [None] * 6)
    assert alone["s0"] == (None, None) and all(alone[f"s{i}"] == ("1", 1.0) for i in range(1, 7))


def test_codes_of_a_store_are_never_rows_and_rare_traits_count_alike(spark, monkeypatch):
    names = ["Pizza Um", "Pizza Dois", "Pizza Um", "Bar Um", "Bar Dois", None, "Novo"]
    delivery = spark.createDataFrame(
        [(f"s{i}", n, "FOOD", 1.0, 2.0) for i, n in enumerate(names)],
        "slug string, name string, category string, latitude double, longitude double")
    known = spark.createDataFrame([(f"s{i}", c) for i, c in enumerate("112233")], "slug string, known_code string")
    results = []
    for common in (0, 2, 5000):
        monkeypatch.setattr(activity, "COMMON_TRAITS", common)
        found = activity.predict_activity(delivery, known)
        assert "inline(" not in found._jdf.queryExecution().executedPlan().toString()
        results.append({r.slug: (r.predicted_code, round(r.probability, 9)) for r in found.collect()})
    assert len(results[0]) == 7 and results[0] == results[1] == results[2]


def test_records_meet_in_one_join(spark):
    """Names come along with the records, so that neither is fetched again by id."""
    stores = spark.createDataFrame([("s", "Pão Bom", 1.0, 1.0, "R. A", "1", "VILA")], "slug string, name string, latitude double, longitude double, street_name string, street_number string, city string")
    found = assignment.similar_neighbours(stores, stores.withColumnRenamed("slug", "cid"))
    assert [tuple(r) for r in found.collect()] == [("s", "s", 1.0)]
    assert len(re.findall("Join Inner, .*=", found._jdf.queryExecution().optimizedPlan().toString())) == 1
