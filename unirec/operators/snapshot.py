"""Current snapshots of re-extracted sources: one row per natural key, latest extract wins.

The latest row per key is ``row_number() = 1`` over the key ordered by extract time. Catalyst
plans that as a ``WindowGroupLimit`` on both sides of the shuffle, so each map task sends at
most one row per key: a key holding a third of all rows costs one row per task, not all its
rows in one reducer. Unlike an aggregate over a struct of all columns, the window lets
column pruning reach the Parquet scan, so a job using three columns reads three columns.
Rows equal in key and extract time are copies of one another, which makes the pick
deterministic whatever the batch boundaries or arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, ts: Column | str = "extracted_at") -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``ts``, all columns as given."""
    w = Window.partitionBy(key).orderBy((F.col(ts) if isinstance(ts, str) else ts).desc())
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def merge_into_snapshot(stored: DataFrame | None, batch: DataFrame, key: str, ts: str = "extracted_at") -> DataFrame:
    """Upsert ``batch`` into ``stored``: per key the greatest ``ts`` wins, older rows never replace newer.

    Merging the input in one batch, in several, or twice gives the same rows, because the
    result is the latest row per key over everything merged so far.
    """
    combined = batch if stored is None else stored.select(*batch.columns).unionByName(batch)
    return latest_per_key(combined, key, ts)


def incremental_merge(stored: DataFrame, batch: DataFrame, key: str, ts: str = "extracted_at") -> DataFrame:
    """Merge a new batch into a stored snapshot and flag the keys it changed.

    Returns the merged snapshot with ``changed`` = true where the batch inserted a new key or
    replaced the stored row with a later one. Only those keys need rewriting; the others are
    the stored rows untouched. One full outer join on the key, with the batch reduced to its
    latest row per key first.
    """
    cols = list(stored.columns)
    fresh = latest_per_key(batch.select(*cols), key, ts)
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    b = fresh.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    joined = s.join(b, F.col(f"s_{key}") == F.col(f"b_{key}"), "full_outer")
    take_new = F.col(f"b_{key}").isNotNull() & (
        F.col(f"s_{key}").isNull() | (F.col(f"b_{ts}") > F.col(f"s_{ts}"))
    )
    return joined.select(
        *[F.when(take_new, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in cols],
        take_new.alias("changed"),
    )
