"""The streaming jobs. Each takes ``(spark, source_dir)``, brings its tables up to date with
every extract file available now, and returns the maintained result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unirec.functions import mask_tax_id
from unirec.functions.dates import utc_day
from unirec.operators.linkage import left_join_spread
from unirec.operators.snapshot import latest_per_key
from unirec.plans.context import SourceBuild
from unirec.sources.extracts import DELIVERY, PLACES, REGISTRY, SourceSpec
from unirec.sources.snapshot_log import SnapshotLog, read_if_present
from unirec.sources.warehouse import Warehouse
from unirec.streaming.common import (
    extract_stream,
    read_partials,
    row_count,
    run_until_caught_up,
    stream_folder,
    write_partial,
)


# -- snapshots ---------------------------------------------------------------------------------
def maintain_snapshot(
    spark: SparkSession, folder: str, spec: SourceSpec, state: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, recursive: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Upsert every available extract file of ``spec`` into the snapshot kept under ``state``.

    Returns the snapshot and the per-batch row counts. A late row with an older extract time
    never replaces a newer one, and a replayed batch changes nothing.
    """
    snap = SnapshotLog(Warehouse(spark, state), spec.table, spec.key)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_partial(row_count(batch), f"{state}/processed", batch_id)
        snap.merge(batch, str(batch_id))
        batch.unpersist()

    stream = extract_stream(spark, folder, spec, file_glob, max_files_per_trigger, recursive)
    run_until_caught_up(stream, f"{state}/checkpoint", upsert)
    processed = read_partials(spark, f"{state}/processed", "rows long, batch_id int")
    return snap.read(), processed


def stream_delivery_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the store snapshot current from the stream of store extracts."""
    snap, _ = maintain_snapshot(spark, source_dir, DELIVERY, stream_folder(spark, source_dir, "delivery_snapshot"))
    return snap.select(*DELIVERY.columns)


# -- registry status ---------------------------------------------------------------------------
def day_summaries(rows: DataFrame) -> DataFrame:
    """Per tax id and UTC day: first and last status, time of the last one, and changes within the day."""
    in_time = Window.partitionBy("cnpj", "day").orderBy("extracted_at")
    before = F.lag(F.struct("situacao_cadastral")).over(in_time)
    changed = before.isNotNull() & ~before.situacao_cadastral.eqNullSafe(F.col("situacao_cadastral"))
    status = F.struct(F.col("situacao_cadastral").alias("status"))
    return rows.withColumn("changed", changed).groupBy("cnpj", "day").agg(
        F.min_by(status, "extracted_at").alias("first"), F.max_by(status, "extracted_at").alias("last"),
        F.max("extracted_at").alias("as_of"), F.count_if("changed").alias("inner_changes"),
    )


def status_from_summaries(days: DataFrame) -> DataFrame:
    """(cnpj, status, as_of, changes) from day summaries: changes within days and from one day to the next."""
    before = F.lag("last").over(Window.partitionBy("cnpj").orderBy("day"))
    overnight = (before.isNotNull() & ~before.status.eqNullSafe(F.col("first.status"))).cast("long")
    return days.withColumn("changes", F.col("inner_changes") + overnight).groupBy("cnpj").agg(
        F.max_by("last", "day").alias("last"), F.max("as_of").alias("as_of"), F.sum("changes").alias("changes")
    ).select("cnpj", F.col("last.status").alias("status"), "as_of", "changes")


def stream_registry_status(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current registration status per tax id, its time, and how often it changed.

    The state is a summary per tax id and day. A batch adds its rows to the stored ones of the same days and summarises
    only these days anew, so late rows find their place in time and no batch rereads the whole history.
    """
    state = stream_folder(spark, source_dir, "registry_status")
    history_schema = "cnpj string, extracted_at timestamp, situacao_cadastral string, day date, batch_id int"
    summaries = SnapshotLog(Warehouse(spark, state), "day_summaries", "tax_id_day", newest=None)

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("cnpj IS NOT NULL").select(
            "cnpj", "extracted_at", "situacao_cadastral", utc_day("extracted_at").alias("day")).distinct()
        # Files hold few days each, so that a later batch skips those it does not touch.
        write_partial(rows.repartitionByRange("day").sortWithinPartitions("day"), f"{state}/history", batch_id)
        history = read_partials(spark, f"{state}/history", history_schema)
        mine = history.where(F.col("batch_id") == batch_id)
        days = [r.day for r in mine.select("day").distinct().collect()]
        same_days = history.where(F.col("day").isin(days)).drop("batch_id").distinct()
        fresh = day_summaries(same_days.join(mine.select("cnpj", "day").distinct(), ["cnpj", "day"], "left_semi"))
        summaries.merge(fresh.withColumn("tax_id_day", F.concat_ws(" ", "day", "cnpj")), str(batch_id))

    stream = extract_stream(spark, source_dir, REGISTRY, file_glob, max_files_per_trigger)
    run_until_caught_up(stream, f"{state}/checkpoint", update)
    return status_from_summaries(summaries.read())


# -- de-duplication ----------------------------------------------------------------------------
def stream_dedup_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass each listing row once: verbatim repeats are dropped before the raw table, however late they come.

    Each batch appends the rows that the table does not hold yet, so a replayed batch adds nothing.
    """
    state = stream_folder(spark, source_dir, "dedup_listings")

    def pass_new(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch, f"{state}/table", PLACES.key)

    run_until_caught_up(extract_stream(spark, source_dir, PLACES), f"{state}/checkpoint", pass_new)
    return spark.read.parquet(f"{state}/table").select(*PLACES.columns)


def append_new_rows(rows: DataFrame, path: str, key: str) -> None:
    """Append the distinct rows that the table at ``path`` lacks; NULLs count as equal."""
    new, stored = rows.distinct(), read_if_present(rows.sparkSession, path)
    if stored is not None:
        held = stored.select(*(F.col(c).alias(f"_{c}") for c in rows.columns))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in sorted(rows.columns, key=lambda c: c != key)]
        new = new.join(held, same, "left_anti")
    new.write.mode("append").parquet(path)


# -- daily volume --------------------------------------------------------------------------------
# Rows arrive at most this many days after rows with a later extract time.
LATENESS_DAYS = 12


def _volumes(parts: DataFrame) -> DataFrame:
    per_key = parts.groupBy("source", "day", "key").agg(F.sum("n").alias("n"))
    return per_key.groupBy("source", "day").agg(
        F.sum("n").cast("long").alias("rows"), F.count("key").alias("distinct_keys")
    )


def daily_extract_volume(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows and distinct keys per source and UTC day of extract time, over the three streams.

    Each batch stores its rows counted per (source, day, key). A day is emitted to the table ``closed`` once a row of
    its source is so much newer that no row of the day can follow. Should one follow all the same, the day is emitted
    again, and the newest counts hold. The result adds the days still open when the input ends.
    """
    state = stream_folder(spark, source_dir, "daily_volume")
    part_schema = "source string, day date, key string, n long, batch_id int"
    closed_schema = "source string, day date, rows long, distinct_keys long, batch_id int"

    def keyed(spec: SourceSpec) -> DataFrame:
        s = extract_stream(spark, source_dir, spec, max_files_per_trigger=max_files_per_trigger)
        return s.select(
            F.lit(spec.origin).alias("source"), utc_day("extracted_at").alias("day"),
            F.col(spec.key).cast("string").alias("key"),
        )

    stream = keyed(PLACES).unionByName(keyed(DELIVERY)).unionByName(keyed(REGISTRY))

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("source", "day", "key").agg(F.count(F.lit(1)).alias("n"))
        write_partial(counts.sortWithinPartitions("day"), f"{state}/partials", batch_id)
        parts = read_partials(spark, f"{state}/partials", part_schema)
        write_partial(parts.where(F.col("batch_id") == batch_id).select("source", "day").distinct(), f"{state}/days", batch_id)
        days = read_partials(spark, f"{state}/days", "source string, day date, batch_id int")
        newest = days.groupBy("source").agg(F.max("day").alias("newest"))
        complete = days.join(newest, "source").where(F.col("day") < F.date_sub("newest", LATENESS_DAYS))
        emitted = read_partials(spark, f"{state}/closed", closed_schema).where(F.col("batch_id") < batch_id)
        due = (
            complete.where(F.col("batch_id") < batch_id).join(emitted, ["source", "day"], "left_anti")
            .unionByName(complete.where(F.col("batch_id") == batch_id)).select("source", "day").distinct()
        )
        span = due.agg(F.min("day"), F.max("day")).first()  # lets the scan skip files of other days
        due_parts = parts.where(F.col("day").between(*map(F.lit, span))).join(due, ["source", "day"], "left_semi")
        write_partial(_volumes(due_parts), f"{state}/closed", batch_id)

    run_until_caught_up(stream, f"{state}/checkpoint", count)
    closed = read_partials(spark, f"{state}/closed", closed_schema).groupBy("source", "day").agg(
        F.max(F.struct("batch_id", "rows", "distinct_keys")).alias("v")
    ).select("source", "day", "v.rows", "v.distinct_keys")
    parts = read_partials(spark, f"{state}/partials", part_schema)
    return closed.unionByName(_volumes(parts.join(closed, ["source", "day"], "left_anti")))


# -- store matching ------------------------------------------------------------------------------
def stream_store_registry_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each arriving store to the cleaned register by masked tax id; latest row per store kept.

    The register side is reduced to a count per masked tax id once, then joined to each batch,
    so a shared kitchen's tax id is one row on the register side.
    """
    state = stream_folder(spark, source_dir, "store_matches")
    reg = SourceBuild(spark, source_dir).registry()
    counts = reg.groupBy(F.col("cnpj").alias("_rid")).agg(F.count(F.lit(1)).alias("_m"))
    table = SnapshotLog(Warehouse(spark, state), "matches", "slug")

    def match(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, "slug").select("slug", "extracted_at", mask_tax_id("cnpj").alias("store_cnpj"))
        j = left_join_spread(latest, counts, ["store_cnpj"], ["_rid"], "slug")
        out = j.select("slug", "extracted_at", "store_cnpj", F.coalesce("_m", F.lit(0)).cast("long").alias("matches"))
        table.merge(out, str(batch_id))

    run_until_caught_up(extract_stream(spark, source_dir, DELIVERY), f"{state}/checkpoint", match)
    return table.read().select("slug", "extracted_at", "store_cnpj", "matches")
