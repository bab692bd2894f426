"""Layer-by-layer refreshes: raw -> snapshots -> bronze views -> silver -> gold.

Each step writes a committed table version tagged with the refresh's run id (see
:mod:`unirec.sources.warehouse`). A refresh that stops part-way leaves only fully written
tables committed; rerunning with the same run id and ``resume=True`` reuses the tables that
run already committed and rebuilds the rest, so the result equals one uninterrupted run.
The gold tables are published together, after the cross-table invariants have been checked on
them; a broken invariant fails the refresh and leaves the previous gold tables in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from unirec.operators import cleaning, reports, staging
from unirec.operators import consolidation as C
from unirec.operators import publish as G
from unirec.operators.snapshot import latest_per_key
from unirec.sources.extracts import DELIVERY, PLACES, REGISTRY, SOURCES, read_extract
from unirec.sources.warehouse import Warehouse, new_run_id

LAYERS = ("raw", "bronze", "silver", "gold")
GOLD_TABLES = ("companies", "places_bridge", "delivery_bridge", "registry_bridge", "coverage")


class InvariantError(RuntimeError):
    """A gold table disagrees with another gold table or with the sources."""


class Refresh:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None,
        warehouse: Warehouse,
        run_id: str | None = None,
        as_of: datetime | None = None,
        resume: bool = False,
        after_write: Callable[[str, str], None] | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.wh = warehouse
        self.run_id = run_id or new_run_id()
        self.as_of = as_of
        self.resume = resume
        self.after_write = after_write
        self._unpublished: list[tuple] = []

    def _table(self, layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.resume:
            done = self.wh.committed(layer, name, self.run_id)
            if done is not None:
                return self.spark.read.parquet(done["path"])
        out, entry = self.wh.stage(build(), layer, name, self.run_id)
        if layer == "gold":
            self._unpublished.append(entry)
        else:
            self.wh.commit([entry])
        if self.after_write is not None:
            self.after_write(layer, name)
        return out

    # -- layers ----------------------------------------------------------------------------------
    def raw(self) -> dict[str, DataFrame]:
        """Raw copies of every extract, then their snapshots rebuilt in full from the copies."""
        snaps = {}
        for spec in SOURCES.values():
            if self.source_dir is None:
                raise ValueError("a raw refresh needs the source folder")
            raw = self._table("raw", spec.table, lambda s=spec: read_extract(self.spark, self.source_dir, s.table))
            snaps[spec.origin] = self._table(
                "raw", f"snapshot_{spec.table}", lambda r=raw, s=spec: latest_per_key(r, s.key)
            )
        return snaps

    def stored_snapshots(self) -> dict[str, DataFrame]:
        return {s.origin: self.wh.read("raw", f"snapshot_{s.table}") for s in SOURCES.values()}

    def bronze(self, snaps: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Bronze views over the stored snapshots: typed, nothing stored."""
        staged = {
            PLACES.origin: staging.stage_places(snaps[PLACES.origin], self.as_of),
            DELIVERY.origin: staging.stage_delivery(snaps[DELIVERY.origin], self.as_of),
            REGISTRY.origin: staging.stage_registry(snaps[REGISTRY.origin], self.as_of),
        }
        for origin, df in staged.items():
            self.wh.publish_view(df, "bronze", f"stage_{SOURCES[origin].table}")
        return staged

    def silver(self, staged: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        p = self._table("silver", "clean_place_listings", lambda: cleaning.clean_places(staged[PLACES.origin], self.as_of))
        d = self._table("silver", "clean_delivery_stores",
                        lambda: cleaning.clean_delivery(staged[DELIVERY.origin], self.as_of))
        r = self._table("silver", "clean_tax_registry",
                        lambda: cleaning.clean_registry(staged[REGISTRY.origin], self.as_of))
        recs = self._table("silver", "consolidated_companies", lambda: C.company_records(p, d, r))
        return p, d, r, recs

    def gold(self, records: DataFrame) -> dict[str, DataFrame]:
        links = C.company_links(records)
        out = {
            "companies": self._table("gold", "companies", lambda: G.publish_companies(records)),
            "places_bridge": self._table("gold", "places_bridge", lambda: G.places_bridge(links)),
            "delivery_bridge": self._table("gold", "delivery_bridge", lambda: G.delivery_bridge(links)),
            "registry_bridge": self._table("gold", "registry_bridge", lambda: G.registry_bridge(links)),
            "coverage": self._table("gold", "coverage", lambda: G.coverage_report(links, self.as_of)),
        }
        return out

    def check(self, gold: dict[str, DataFrame], delivery: DataFrame, registry: DataFrame) -> DataFrame:
        checks = reports.consolidation_invariants(
            gold["companies"], gold["places_bridge"], gold["delivery_bridge"], gold["registry_bridge"],
            gold["coverage"], delivery, registry,
        )
        broken = [r["check"] for r in checks.where("NOT holds").collect()]
        if broken:
            raise InvariantError(f"refresh {self.run_id} broke invariants: {broken}")
        return checks

    def run(self, layers: Sequence[str] = LAYERS) -> dict[str, DataFrame]:
        """Rebuild the chosen layers in lineage order, reading the stored layer below the lowest."""
        layers = [lay for lay in LAYERS if lay in set(layers)]
        if not layers:
            raise ValueError(f"choose layers among {LAYERS}")
        snaps = self.raw() if "raw" in layers else self.stored_snapshots()
        if layers == ["raw"]:
            return snaps
        staged = self.bronze(snaps)
        if not {"silver", "gold"} & set(layers):
            return staged
        if "silver" in layers:
            p, d, r, recs = self.silver(staged)
        else:
            p = self.wh.read("silver", "clean_place_listings")
            d = self.wh.read("silver", "clean_delivery_stores")
            r = self.wh.read("silver", "clean_tax_registry")
            recs = self.wh.read("silver", "consolidated_companies")
        result = {"places": p, "delivery": d, "registry": r, "records": recs}
        if "gold" in layers:
            gold = self.gold(recs)
            result.update(gold)
            result["checks"] = self.check(gold, d, r)
            if self._unpublished:
                self.wh.commit(self._unpublished)
                self._unpublished = []
        return result


def full_refresh(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, run_id: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rebuild every layer from the extracts and return the coverage report row."""
    wh = warehouse or Warehouse.for_sources(spark, source_dir)
    return Refresh(spark, source_dir, wh, run_id, as_of).run()["coverage"]


def refresh_layers(
    spark: SparkSession, warehouse: Warehouse, layers: Sequence[str], run_id: str | None = None,
    as_of: datetime | None = None, source_dir: str | None = None,
) -> DataFrame:
    """Rebuild only ``layers`` from the stored layer below.

    Returns the coverage report row if gold is among them, else (layer, name) of each table written.
    """
    refresh = Refresh(spark, source_dir, warehouse, run_id, as_of)
    result = refresh.run(layers)
    return result["coverage"] if "coverage" in result else warehouse.written_by(refresh.run_id)


def resume_refresh(
    spark: SparkSession, source_dir: str, warehouse: Warehouse, run_id: str, as_of: datetime | None = None
) -> DataFrame:
    """Finish the refresh ``run_id``: reuse what it committed, rebuild what is missing."""
    return Refresh(spark, source_dir, warehouse, run_id, as_of, resume=True).run()["coverage"]
