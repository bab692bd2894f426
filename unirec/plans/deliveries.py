"""Dated deliveries of store extracts: the current store snapshot and a feed of what each delivery changed.

A list of entries says which extract each delivery brought, and which stores left the app. All deliveries that are not in
the ledger yet are merged in one pass: per store, the stored row and the new entries form a timeline, and the state after
each delivery is the greatest entry so far. Snapshot, feed and ledger are published in one commit, so a delivery is either
merged in all three or in none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unirec.sources.extracts import DELIVERY, read_extract
from unirec.sources.snapshot_log import SnapshotLog
from unirec.sources.warehouse import Warehouse, new_run_id

FEED = ("delivery_date", "slug", "change", "changed_columns", "extracted_at")
COMPARED = sorted(set(DELIVERY.columns) - {"slug", "extracted_at"})


class StoreDeliveries:
    """The tables that a warehouse keeps of merged store deliveries."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        # The latest entry decides; of equally late ones a withdrawal, then the earliest delivery.
        newest = F.struct("extracted_at", "withdrawn", -F.unix_date("delivery_date"))
        self.stores = SnapshotLog(warehouse, "delivered_stores", "slug", newest, gone="withdrawn")
        self.feed = SnapshotLog(warehouse, "store_changes", "change_id", newest=None, layer="gold")
        self.ledger = SnapshotLog(warehouse, "merged_deliveries", "delivery_date", newest=None)

    def merge(self, entries: DataFrame, extracts: DataFrame) -> None:
        """Merge the deliveries of ``entries`` that have not been merged before.

        ``entries`` has delivery_date, slug, extracted_at and withdrawn; ``extracts`` holds the store rows that they name.
        Entries without such a row, and rows that no entry names, are ignored. Repeated entries count once.
        """
        merged = self.ledger.stored()
        pending = entries.select("delivery_date", "slug", "extracted_at", "withdrawn")
        if merged is not None:
            pending = pending.join(merged.select("delivery_date"), "delivery_date", "left_anti")
        dates = self.warehouse.stage(pending.select("delivery_date").distinct(), "_work", "pending_deliveries")[0]
        if dates.isEmpty():
            return
        brought = pending.where("NOT withdrawn").join(extracts.dropDuplicates(["slug", "extracted_at"]), ["slug", "extracted_at"])
        events = brought.unionByName(pending.where("withdrawn"), allowMissingColumns=True)
        events = self.warehouse.stage(events.select(*DELIVERY.columns, "delivery_date", "withdrawn"), "_work", "delivered_entries")[0]
        batch = new_run_id()
        changes = self._changes(events).withColumn("change_id", F.concat_ws(" ", "delivery_date", "slug"))
        self.warehouse.commit([
            table.stage(rows, batch)[1] for table, rows in ((self.stores, events), (self.feed, changes), (self.ledger, dates))
        ])
        for table in (self.stores, self.feed, self.ledger):
            table.fold()

    def _changes(self, events: DataFrame) -> DataFrame:
        """One row per delivery and store whose row it adds, changes or removes."""
        state = F.struct("extracted_at", "withdrawn", F.struct(*COMPARED).alias("row"))
        # All entries that one delivery has for a store count together.
        timeline = events.groupBy("slug", F.col("delivery_date").alias("at")).agg(F.max(state).alias("state"))
        stored = self.stores.stored()
        if stored is not None:
            held = stored.join(events.select("slug").distinct(), "slug", "left_semi")
            timeline = timeline.unionByName(held.select("slug", F.lit(None).cast("date").alias("at"), state.alias("state")))
        by_date = Window.partitionBy("slug").orderBy(F.col("at").asc_nulls_first())
        upto = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
        states = timeline.select("slug", "at", F.max("state").over(upto).alias("new"), F.max("state").over(earlier).alias("old"))
        was, is_ = F.coalesce(~F.col("old.withdrawn"), F.lit(False)), ~F.col("new.withdrawn")
        different = F.filter(
            F.array(*(F.when(~F.col(f"old.row.{c}").eqNullSafe(F.col(f"new.row.{c}")), F.lit(c)) for c in COMPARED)), lambda c: c.isNotNull())
        change = F.when(~was & is_, "added").when(was & ~is_, "removed").when(was & is_ & (F.size(different) > 0), "updated")
        return states.where("at IS NOT NULL").select(
            F.col("at").alias("delivery_date"), "slug", change.alias("change"),
            F.when(change == "updated", different).alias("changed_columns"), F.col("new.extracted_at").alias("extracted_at"),
        ).where("change IS NOT NULL")


def _up_to_date(spark: SparkSession, source_dir: str) -> StoreDeliveries:
    tables = StoreDeliveries(Warehouse.for_sources(spark, source_dir))
    tables.merge(spark.read.parquet(f"{source_dir}/store_deliveries.parquet"), read_extract(spark, source_dir, DELIVERY.table))
    return tables


def merge_store_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stores on the app after the last delivery, each with the earliest delivery that brought its current extract."""
    return _up_to_date(spark, source_dir).stores.read().select(*DELIVERY.columns, "delivery_date")


def store_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each delivery added to, changed in and removed from the store snapshot."""
    return _up_to_date(spark, source_dir).feed.read().select(*FEED)
