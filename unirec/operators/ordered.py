"""Ordered scans that stay distributed when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sorts every row of a key in one task. Here
the window is partitioned by ``(key, bucket)``, where the bucket is a coarse, ordered slice
of the ordering column (a day, a block of row positions). Only each bucket's first row needs
the value carried over from earlier buckets, and that comes from a per-bucket summary table
whose size is the number of buckets, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: str,
    value: str,
    out: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row by ``order`` within ``keys`` (NULL for the first).

    ``bucket`` must be monotone in ``order`` (a coarser slice of it). With ``descending``
    the previous row is the next one in ascending order, which gives a ``lead``.
    """
    keys = list(keys)
    o = F.col(order).desc() if descending else F.col(order).asc()
    local = Window.partitionBy(*keys, bucket).orderBy(o)
    with_local = df.withColumn("_prev_local", F.lag(value).over(local)).withColumn(
        "_first_in_bucket", F.row_number().over(local) == 1
    )
    pick = F.min_by if descending else F.max_by
    tails = df.groupBy(*keys, bucket).agg(pick(F.col(value), F.col(order)).alias("_tail"))
    b = F.col(bucket).desc() if descending else F.col(bucket).asc()
    tails = tails.withColumn("_prev_bucket", F.lag("_tail").over(Window.partitionBy(*keys).orderBy(b))).drop("_tail")
    joined = with_local.join(tails, [*keys, bucket], "left")
    return joined.withColumn(
        out, F.when(F.col("_first_in_bucket"), F.col("_prev_bucket")).otherwise(F.col("_prev_local"))
    ).drop("_prev_local", "_first_in_bucket", "_prev_bucket")


def running_max_before(
    df: DataFrame, keys: Sequence[str], bucket: str, order: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all earlier rows by ``order`` within ``keys``."""
    keys = list(keys)
    local = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = df.withColumn("_max_local", F.max(value).over(local))
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.max("_bmax").over(earlier)).drop("_bmax")
    joined = with_local.join(per_bucket, [*keys, bucket], "left")
    return joined.withColumn(out, _greatest_nullable(F.col("_before"), F.col("_max_local"))).drop(
        "_max_local", "_before"
    )


def _greatest_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))
