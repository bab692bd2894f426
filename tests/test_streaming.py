"""Streaming jobs end with the same rows as the batch computation over the whole extract."""

from collections import Counter

from pyspark.sql import functions as F

from unirec import streaming
from unirec.operators import reports
from unirec.operators.snapshot import latest_per_key
from unirec.plans.context import SourceBuild
from unirec.sources.extracts import DELIVERY, PLACES, read_extract


def _same(a, b):
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_delivery_snapshot_stream_equals_batch(spark, sf001):
    got = streaming.stream_delivery_snapshot(spark, sf001)
    _same(got, latest_per_key(read_extract(spark, sf001, DELIVERY.table), "slug").select(*DELIVERY.columns))
    # Running again with nothing new changes nothing.
    _same(streaming.stream_delivery_snapshot(spark, sf001), got)


def test_dedup_stream_keeps_each_distinct_row_once(spark, sf001):
    _same(streaming.stream_dedup_listings(spark, sf001), read_extract(spark, sf001, PLACES.table).distinct())


def test_daily_volume_equals_batch_counts(spark, sf001):
    got = streaming.daily_extract_volume(spark, sf001)
    raw = read_extract(spark, sf001, DELIVERY.table)
    exp = raw.groupBy(F.lit("ifood").alias("source"), F.to_date("extracted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("slug").alias("distinct_keys")
    )
    _same(got.where("source = 'ifood'"), exp)


def test_registry_status_stream_equals_history(spark, sf001):
    got = streaming.stream_registry_status(spark, sf001)
    raw = read_extract(spark, sf001, "tax_registry")
    periods = reports.registry_status_history(raw)
    exp = periods.groupBy("cnpj").agg(
        F.max_by("status", "valid_from").alias("status"), (F.count(F.lit(1)) - 1).alias("changes")
    ).join(raw.groupBy("cnpj").agg(F.max("extracted_at").alias("as_of")), "cnpj")
    _same(got.select("cnpj", "status", "as_of", "changes"), exp.select("cnpj", "status", "as_of", "changes"))


def test_registry_status_with_late_rows_in_many_batches(spark, sf001, tmp_path):
    raw = read_extract(spark, sf001, "tax_registry")
    for n in range(4):  # every batch has rows of all days
        raw.where(F.pmod(F.xxhash64("cnpj", "extracted_at"), F.lit(4)) == n).coalesce(1).write.mode("append").parquet(str(tmp_path / "tax_registry.parquet"))
    got = streaming.stream_registry_status(spark, str(tmp_path), max_files_per_trigger=1)
    _same(got, streaming.stream_registry_status(spark, sf001))


def test_store_matches_stream_equals_batch(spark, sf001):
    got = streaming.stream_store_registry_matches(spark, sf001)
    b = SourceBuild(spark, sf001)
    d, r = b.delivery(), b.registry()
    counts = r.groupBy(F.col("cnpj").alias("_rid")).agg(F.count(F.lit(1)).alias("m"))
    snap = b.snapshot(DELIVERY.origin).select("slug", "extracted_at")
    exp = (
        d.select("slug", F.col("cnpj").alias("store_cnpj"))
        .join(snap, "slug")
        .join(counts, F.col("store_cnpj") == F.col("_rid"), "left")
        .select("slug", "extracted_at", "store_cnpj", F.coalesce("m", F.lit(0)).cast("long").alias("matches"))
    )
    _same(got, exp)
