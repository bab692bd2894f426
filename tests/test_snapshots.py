"""Snapshot merging: batch order, batch boundaries and reruns do not change the result."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from unirec.operators.snapshot import latest_per_key, merge_into_snapshot
from unirec.sources.extracts import read_extract
from unirec.sources.warehouse import read_if_present


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_wins_and_repeats_count_once(spark):
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 2, 1)
    df = spark.createDataFrame(
        [("a", "old", t1), ("a", "new", t2), ("a", "new", t2), ("b", None, t1), (None, "x", t2)],
        "k string, v string, extracted_at timestamp",
    )
    assert _rows(latest_per_key(df, "k")) == [("a", "new", t2), ("b", None, t1)]


def test_batches_in_any_order_give_the_same_snapshot(spark, sf001):
    raw = read_extract(spark, sf001, "delivery_stores")
    whole = latest_per_key(raw, "slug")
    late = raw.where(F.col("extracted_at") >= "2026-07-01")
    early = raw.where(F.col("extracted_at") < "2026-07-01")
    newer_first = merge_into_snapshot(merge_into_snapshot(None, late, "slug"), early, "slug")
    twice = merge_into_snapshot(whole, raw, "slug")
    assert _rows(newer_first) == _rows(whole) == _rows(twice)


def test_only_a_missing_path_counts_as_nothing_stored(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "broken"))
