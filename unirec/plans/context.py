"""A build over one source folder: extracts -> snapshots -> bronze -> silver, lazily or stored.

``SourceBuild`` hands out each layer as a DataFrame. ``stored=True`` writes silver inputs to
the warehouse and reads them back, which cuts lineage and lets the many joins of the
consolidation read compact Parquet instead of re-running the snapshot aggregation.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirec.functions import surrogate_key
from unirec.operators import cleaning, staging
from unirec.operators.consolidation import DEFAULT, company_records
from unirec.operators.snapshot import latest_per_key
from unirec.sources.extracts import DELIVERY, PLACES, REGISTRY, SOURCES, read_activity_codes, read_extract
from unirec.sources.warehouse import Warehouse, new_run_id

# The cleaned columns that decide which records are linked, each record's id first, and the city for reports.
LINKING = {
    PLACES.origin: ("cid", "street_name", "street_number", "district", "city", "latitude", "longitude"),
    DELIVERY.origin: ("slug", "cnpj", "street_name", "street_number", "city", "latitude", "longitude"),
    REGISTRY.origin: ("cnpj", "street_name", "street_number", "district", "city"),
}


class SourceBuild:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: datetime | None = None,
        warehouse: Warehouse | None = None,
        run_id: str | None = None,
        before: datetime | None = None,
        links_only: bool = False,
    ):
        """``before`` keeps only extract rows with ``extracted_at`` earlier than it (a past state).

        With ``links_only`` the stored inputs hold the columns of ``LINKING``. Surrogate keys are hashed on reading and
        all other columns read as NULL.
        """
        self.links_only = links_only
        self.spark = spark
        self.before = before
        self.source_dir = source_dir
        self.as_of = as_of
        self.run_id = run_id
        self._warehouse = warehouse

    @classmethod
    def for_report(
        cls, spark: SparkSession, source_dir: str, before: datetime | None = None, links_only: bool = False
    ) -> "SourceBuild":
        """A build whose stored inputs stay apart from the published tables of the folder."""
        root = Warehouse.for_sources(spark, source_dir).root
        work = Warehouse(spark, f"{root}/_work/{new_run_id()}")
        return cls(spark, source_dir, before=before, warehouse=work, links_only=links_only)

    def link_rows(self, variant: str = DEFAULT) -> DataFrame:
        """Link rows over the stored inputs, not stored themselves, so only the columns in use are joined."""
        return company_records(*self.stored_silver_inputs, variant)

    @property
    def warehouse(self) -> Warehouse:
        if self._warehouse is None:
            self._warehouse = Warehouse.for_sources(self.spark, self.source_dir)
        return self._warehouse

    # -- raw and snapshots ---------------------------------------------------------------
    def extract(self, origin: str) -> DataFrame:
        df = read_extract(self.spark, self.source_dir, SOURCES[origin].table)
        if self.before is not None:
            df = df.where(F.col("extracted_at") < F.lit(self.before))
        return df

    def activity_codes(self) -> DataFrame:
        return read_activity_codes(self.spark, self.source_dir)

    def snapshot(self, origin: str) -> DataFrame:
        spec = SOURCES[origin]
        return latest_per_key(self.extract(origin), spec.key)

    # -- bronze ----------------------------------------------------------------------------
    def staged(self, origin: str) -> DataFrame:
        snap = self.snapshot(origin)
        if origin == PLACES.origin:
            return staging.stage_places(snap, self.as_of)
        if origin == DELIVERY.origin:
            return staging.stage_delivery(snap, self.as_of)
        return staging.stage_registry(snap, self.as_of)

    # -- silver ----------------------------------------------------------------------------
    def cleaned(self, origin: str, keep_raw_tax_id: bool = False) -> DataFrame:
        st = self.staged(origin)
        if origin == PLACES.origin:
            return cleaning.clean_places(st, self.as_of)
        if origin == DELIVERY.origin:
            return cleaning.clean_delivery(st, self.as_of, keep_raw_tax_id=keep_raw_tax_id)
        return cleaning.clean_registry(st, self.as_of, keep_raw_tax_id=keep_raw_tax_id)

    def places(self) -> DataFrame:
        return self.cleaned(PLACES.origin)

    def delivery(self) -> DataFrame:
        return self.cleaned(DELIVERY.origin)

    def registry(self) -> DataFrame:
        return self.cleaned(REGISTRY.origin)

    def stored_cleaned(self, origin: str) -> DataFrame:
        """The cleaned source written as a silver table of this build and read back."""
        clean = self.cleaned(origin)
        kept = LINKING[origin] if self.links_only else clean.columns
        stored = self.warehouse.write(clean.select(*kept), "silver", f"clean_{SOURCES[origin].table}", self.run_id)
        if self.links_only:
            made = {c: surrogate_key(kept[0]) if c.startswith("sk_") else F.lit(None).cast(t) for c, t in clean.dtypes}
            stored = stored.select(*[(F.col(c) if c in kept else made[c]).alias(c) for c in clean.columns])
        return stored

    @cached_property
    def stored_silver_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            self.stored_cleaned(PLACES.origin),
            self.stored_cleaned(DELIVERY.origin),
            self.stored_cleaned(REGISTRY.origin),
        )

    def records(self, variant: str = DEFAULT, stored: bool = True) -> DataFrame:
        """Consolidated link rows; with ``stored`` the inputs and the result are silver tables."""
        if stored:
            p, d, r = self.stored_silver_inputs
            recs = company_records(p, d, r, variant)
            name = "consolidated_companies" if variant == DEFAULT else f"consolidated_companies_{variant}"
            return self.warehouse.write(recs, "silver", name, self.run_id)
        return company_records(self.places(), self.delivery(), self.registry(), variant)
