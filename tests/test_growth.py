"""Results that must not change with the size of a group: samples, clusters, late rows, selected layers."""

from datetime import datetime

from pyspark.sql import functions as F

from unirec.operators.clusters import connected_components
from unirec.operators.linkage import left_join_spread
from unirec.operators.sampling import bernoulli_sample
from unirec.operators import clusters, consolidation
from unirec.plans import jobs
from unirec.plans.context import LINKING, SourceBuild
from unirec.sources.extracts import PLACES, SOURCES
from unirec.sources.warehouse import Warehouse
from unirec.streaming import stream_dedup_listings
from unirec.streaming.jobs import append_new_rows


def test_sample_of_a_row_with_many_copies(spark):
    rows = spark.range(25_000).select(F.lit("same").alias("x")).unionByName(spark.createDataFrame([("one",)], "x string"))
    got = bernoulli_sample(rows, 0.1, 7)
    n = got.count()
    assert 2250 < n < 2750
    assert bernoulli_sample(rows.repartition(3), 0.1, 7).count() == n
    assert bernoulli_sample(rows, 1.0, 7).count() == 25_001


def test_long_chain_is_one_cluster(spark):
    edges = spark.createDataFrame([(f"{i:04}", f"{i + 1:04}") for i in range(300)], "src string, dst string")
    found = connected_components(spark.createDataFrame([("0000",)], "node string"), edges)
    assert {(r.cluster, r.cluster_size) for r in found.collect()} == {("0000", 301)}


def test_null_keys_do_not_meet_in_one_partition(spark):
    left = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, F.col("id").cast("string")).alias("k"))
    right = spark.range(0, 4000, 8).select(F.col("id").cast("string").alias("r"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left_join_spread(left, right, ["k"], ["r"], "id")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4000 and max(sizes) < 1000
        assert joined.where("r is not null").count() == 500
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_late_rows_are_kept_once(spark, tmp_path):
    schema = "cid long, name string, extracted_at timestamp"
    path = str(tmp_path / "table")
    append_new_rows(spark.createDataFrame([(1, None, datetime(2026, 5, 1)), (1, None, datetime(2026, 5, 1))], schema), path, "cid")
    late = spark.createDataFrame([(1, None, datetime(2026, 5, 1)), (2, "late", datetime(2026, 4, 1))], schema)
    for _ in range(2):
        append_new_rows(late, path, "cid")
    assert sorted(r.cid for r in spark.read.parquet(path).collect()) == [1, 2]


def test_stream_reads_an_extract_of_many_files(spark, sf001, tmp_path):
    listings = spark.read.parquet(f"{sf001}/place_listings.parquet")
    listings.repartition(3).write.parquet(str(tmp_path / "place_listings.parquet"))
    got = stream_dedup_listings(spark, str(tmp_path))
    want = listings.select(*PLACES.columns).distinct()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_selected_layers_build_missing_raw_tables_and_keep_complete_ones(spark, sf001, tmp_path):
    source = str(tmp_path / "extracts")
    for spec in SOURCES.values():
        spark.read.parquet(f"{sf001}/{spec.table}.parquet").write.parquet(f"{source}/{spec.table}.parquet")
    jobs.snapshot_tax_registry(spark, source).count()
    first = jobs.refresh_selected_layers(spark, source).drop("reported_at").collect()
    warehouse = Warehouse.for_sources(spark, source)
    version = warehouse.committed("raw", "snapshot_place_listings")["version"]
    assert jobs.refresh_selected_layers(spark, source).drop("reported_at").collect() == first
    assert warehouse.committed("raw", "snapshot_place_listings")["version"] == version


def test_link_reports_store_only_the_columns_that_decide_links(spark, odd, monkeypatch):
    written = {}
    write = Warehouse.write
    monkeypatch.setattr(Warehouse, "write", lambda self, df, layer, name, *a: written.update({name: df.columns}) or write(self, df, layer, name, *a))
    full = SourceBuild(spark, odd)
    for variant, job in ((consolidation.LOSSLESS, jobs.company_links_lossless), (consolidation.ONE_PLACE, jobs.company_links_one_place)):
        got, want = job(spark, odd), consolidation.company_links(full.records(variant, stored=False))
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    jobs.places_bridge(spark, odd)
    assert {name: tuple(columns) for name, columns in written.items() if name != "places_bridge"} == {
        f"clean_{SOURCES[origin].table}": columns for origin, columns in LINKING.items()}


def test_records_leave_the_graph_before_stars_are_made(spark, monkeypatch):
    held = []
    cut = clusters._cut
    monkeypatch.setattr(clusters, "_cut", lambda df: held.append(cut(df)) or held[-1])
    pairs = [(f"r{i:03}", f"{clusters.HUB}{i % 9}") for i in range(500)] + [(f"r{i:03}", f"{clusters.HUB}{i + 1}") for i in range(8)]
    found = connected_components(spark.createDataFrame([("r000",)], "node string"), spark.createDataFrame(pairs, "src string, dst string"))
    assert {(r.cluster, r.cluster_size) for r in found.collect()} == {("r000", 500)}
    assert sum(df.count() > 10 for df in held) <= 3  # the links, those of the first peeling and the final roots


def test_id_churn_stores_only_the_columns_that_decide_links(spark, odd, monkeypatch):
    written = []
    write = Warehouse.write
    monkeypatch.setattr(Warehouse, "write", lambda self, df, *a: written.append(tuple(df.columns)) or write(self, df, *a))
    jobs.company_id_churn(spark, odd)
    assert written == 2 * list(LINKING.values())
