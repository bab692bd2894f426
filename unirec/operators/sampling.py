"""Reproducible samples and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirec.functions.dates import utc_month


COPIES_AT_ONCE = 10_000


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by ``seed`` and content.

    Identical rows are counted first (a map-side combined aggregate) and then numbered in blocks; a copy is kept
    if the hash of seed, row and number is below the fraction. The sample is therefore the same for the same seed
    whatever the partitioning, file order or rerun, and exact for any number of copies.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    first = F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(COPIES_AT_ONCE).cast("long"))
    blocks = counted.withColumn("_first", F.explode(first))
    last = F.least(F.col("_n"), F.col("_first") + (COPIES_AT_ONCE - 1))
    copies = blocks.withColumn("_copy", F.explode(F.sequence("_first", last)))
    draw = F.pmod(F.xxhash64(F.lit(int(seed)), "_copy", *cols), F.lit(1 << 53)) / float(1 << 53)
    return copies.where(draw < fraction).select(*cols)


def approx_distinct_keys(raw: DataFrame, key: str, origin: str, lg_config_k: int = 14) -> DataFrame:
    """Per UTC month: a mergeable HLL sketch of the keys, its estimate and the exact row count.

    With ``lg_config_k`` = 14 the relative standard error is about 0.8%; the ``sketch``
    column can be merged across months with ``hll_union_agg`` without rereading rows.
    """
    g = raw.groupBy(F.lit(origin).alias("source"), utc_month("extracted_at").alias("month")).agg(
        F.hll_sketch_agg(F.col(key), lg_config_k).alias("sketch"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.select(
        "source", "month", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_keys_estimate"),
        "rows", "sketch",
    )


def approx_rating_quantiles(places: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of ratings per cleaned city (relative rank error 1/accuracy)."""
    rated = places.where(F.col("rating").isNotNull())
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return rated.groupBy("city").agg(F.count(F.lit(1)).alias("rated"), q.alias("_q")).select(
        "city", "rated", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
