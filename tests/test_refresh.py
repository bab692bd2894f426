"""Layered refreshes: reruns, selected layers and resuming give the rows of one clean run."""

from collections import Counter
from datetime import datetime

import pytest

from unirec.operators.snapshot import latest_per_key
from unirec.plans import jobs, refresh
from unirec.plans.refresh import GOLD_TABLES, InvariantError, Refresh, refresh_layers, resume_refresh
from unirec.sources.extracts import read_extract
from unirec.sources.warehouse import Warehouse

AS_OF = datetime(2026, 12, 31, 23, 0, 0)


def _gold_rows(wh, run_id=None):
    return {t: Counter(map(tuple, wh.read("gold", t, run_id).collect())) for t in GOLD_TABLES}


@pytest.fixture(scope="module")
def first(spark, sf001, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    out = Refresh(spark, sf001, wh, run_id="first", as_of=AS_OF).run()
    return wh, out


def test_full_refresh_checks_hold(first):
    _, out = first
    assert all(r.holds for r in out["checks"].collect())


def test_rerun_and_selected_layers_give_the_same_rows(spark, sf001, first):
    wh, _ = first
    base = _gold_rows(wh, "first")
    raw_versions = wh.committed("raw", "snapshot_tax_registry")["version"]
    refresh_layers(spark, wh, ("silver", "gold"), run_id="second", as_of=AS_OF)
    assert wh.committed("raw", "snapshot_tax_registry")["version"] == raw_versions
    assert _gold_rows(wh, "second") == base


def test_resume_after_failure_equals_one_run(spark, sf001, first, tmp_path):
    base = _gold_rows(first[0], "first")
    wh = Warehouse(spark, str(tmp_path / "wh"))

    class Stop(RuntimeError):
        pass

    def stop(layer, name):
        if (layer, name) == ("gold", "delivery_bridge"):
            raise Stop()

    with pytest.raises(Stop):
        Refresh(spark, sf001, wh, run_id="r", as_of=AS_OF, after_write=stop).run()
    assert not wh.exists("gold", "coverage")
    silver_version = wh.committed("silver", "consolidated_companies")["version"]
    resume_refresh(spark, sf001, wh, "r", as_of=AS_OF)
    assert wh.committed("silver", "consolidated_companies")["version"] == silver_version
    assert _gold_rows(wh, "r") == base


def test_gold_tables_that_disagree_are_not_published(spark, first, monkeypatch):
    wh, _ = first
    before = {t: wh.committed("gold", t)["version"] for t in GOLD_TABLES}
    publish = refresh.G.places_bridge
    monkeypatch.setattr(refresh.G, "places_bridge", lambda links: publish(links).limit(1))
    with pytest.raises(InvariantError):
        refresh_layers(spark, wh, ("gold",), run_id="broken", as_of=AS_OF)
    assert {t: wh.committed("gold", t)["version"] for t in GOLD_TABLES} == before


def test_any_single_layer_can_be_rebuilt(spark, first):
    wh, _ = first
    for layer in ("bronze", "silver"):
        written = {tuple(r) for r in refresh_layers(spark, wh, (layer,), run_id=f"only-{layer}", as_of=AS_OF).collect()}
        assert {name for _, name in written} == (set() if layer == "bronze" else {
            "clean_place_listings", "clean_delivery_stores", "clean_tax_registry", "consolidated_companies"})
    assert refresh_layers(spark, wh, ("gold",), run_id="only-gold", as_of=AS_OF).count() == 1


def test_dated_folders_merge_into_one_snapshot(spark, sf001, tmp_path):
    raw = read_extract(spark, sf001, "tax_registry")
    for date, part in (("2026-07-01", "extracted_at < '2026-07-01'"), ("2026-12-31", "extracted_at >= '2026-07-01'")):
        raw.where(part).write.parquet(str(tmp_path / date / "tax_registry.parquet"))
        got = jobs.snapshot_tax_registry(spark, str(tmp_path / date))
    want = Counter(map(tuple, latest_per_key(raw, "cnpj").collect()))
    assert Counter(map(tuple, got.collect())) == want
    wh = Warehouse.for_sources(spark, str(tmp_path))
    merges = len(wh.history("raw", "merged_tax_registry"))
    again = jobs.snapshot_tax_registry(spark, str(tmp_path / "2026-07-01"))
    assert Counter(map(tuple, again.collect())) == want and len(wh.history("raw", "merged_tax_registry")) == merges


def test_company_ids_last_from_refresh_to_refresh(spark, data_root, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "ids"))
    folder = f"{data_root}/sf0.001"
    ids = [{r.node: r.stable_id for r in jobs.stable_company_ids(spark, folder, wh, before).collect()} for before in (datetime(2026, 7, 1), None, None)]
    assert ids[1] == ids[2] and set(ids[0]) < set(ids[1])
    assert len(set(ids[0].values()) & set(ids[1].values())) > 0.9 * len(set(ids[0].values()))
