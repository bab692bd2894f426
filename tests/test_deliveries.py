"""Merging dated store deliveries against a plain replay, one delivery at a time."""

from collections import defaultdict

import pytest

from unirec.plans.deliveries import COMPARED, FEED, StoreDeliveries
from unirec.sources.extracts import DELIVERY, read_extract
from unirec.sources.warehouse import Warehouse


def replay(entries, extracts):
    """(snapshot, feed) as sets of rows, from lists of dictionaries."""
    rows = {(r["slug"], r["extracted_at"]): r for r in extracts}
    by_date = defaultdict(list)
    for e in entries:
        if e["withdrawn"] or (e["slug"], e["extracted_at"]) in rows:
            by_date[e["delivery_date"]].append(e)
    best, first, feed = {}, {}, set()
    for date in sorted(by_date):
        before = {e["slug"]: best.get(e["slug"]) for e in by_date[date]}
        for e in by_date[date]:
            first.setdefault((e["slug"], e["extracted_at"]), date)
            best[e["slug"]] = max(best.get(e["slug"], (e["extracted_at"], False)), (e["extracted_at"], e["withdrawn"]))
        for slug, old in before.items():
            new = best[slug]
            was, now = (None if s is None or s[1] else rows[slug, s[0]] for s in (old, new))
            changed = tuple(c for c in COMPARED if was and now and was[c] != now[c]) or None
            change = "added" if now and not was else "removed" if was and not now else "updated" if changed else None
            if change:
                feed.add((date, slug, change, changed, new[0]))
    kept = {(*(rows[s, t][c] for c in DELIVERY.columns), first[s, t]) for s, (t, gone) in best.items() if not gone}
    return kept, feed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_and_feed_equal_a_replay(spark, data_root, tmp_path, folder):
    entries = spark.read.parquet(f"{data_root}/{folder}/store_deliveries.parquet")
    extracts = read_extract(spark, f"{data_root}/{folder}", DELIVERY.table)
    kept, feed = replay([r.asDict() for r in entries.collect()], [r.asDict() for r in extracts.collect()])
    tables = StoreDeliveries(Warehouse(spark, str(tmp_path / "wh")))
    dates = sorted(r[0] for r in entries.select("delivery_date").distinct().collect())
    # In several runs, the last of which sends everything again.
    for last in (dates[len(dates) // 3], dates[len(dates) // 2], dates[-1], dates[-1]):
        tables.merge(entries.where(entries.delivery_date <= last), extracts)
    assert {tuple(r) for r in tables.stores.read().select(*DELIVERY.columns, "delivery_date").collect()} == kept
    got = tables.feed.read().select(*FEED).collect()
    assert {(*r[:3], tuple(r[3]) if r[3] else None, r[4]) for r in got} == feed and len(got) == len(feed)


def test_deliveries_in_any_order_give_the_same_stores(spark, data_root, tmp_path):
    entries = spark.read.parquet(f"{data_root}/sf0.001/store_deliveries.parquet")
    extracts = read_extract(spark, f"{data_root}/sf0.001", DELIVERY.table)
    kept, _ = replay([r.asDict() for r in entries.collect()], [r.asDict() for r in extracts.collect()])
    tables = StoreDeliveries(Warehouse(spark, str(tmp_path / "wh")))
    for half in ("month(delivery_date) % 2 = 0", "month(delivery_date) % 2 = 1"):
        tables.merge(entries.where(half), extracts)
    assert {tuple(r) for r in tables.stores.read().select(*DELIVERY.columns, "delivery_date").collect()} == kept
