"""One map listing per store: the best pairs by name among the businesses of a building.

Exact linking joins every store with every listing at its point or address. Here pairs are ranked by how many words
their names share, and each is kept unless a better one holds its store or its listing already.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirec.operators.candidates import folded_names
from unirec.operators.clusters import connected_components
from unirec.operators.similarity import join_similar

LEAST_SIMILARITY = 0.5


def _by_building(df: DataFrame, key: str) -> DataFrame:
    """Each record once for its point and once for its address, with the distinct words of its folded name."""
    words = F.array_distinct(F.filter(F.split("folded", " "), lambda w: w != ""))
    # Adding zero makes -0.0 and 0.0 one point.
    point = F.to_json(F.struct(*((F.col(c) + 0.0).alias(c) for c in ("latitude", "longitude"))))
    parts = ("street_name", "street_number", "city")
    located = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), point)
    addressed = F.when(F.expr(" AND ".join(f"{c} <> ''" for c in parts)), F.to_json(F.struct(*parts)))
    named = df.where("name IS NOT NULL").withColumn("folded", folded_names("name")).withColumn("tokens", words)
    return named.where("size(tokens) > 0").select(
        key, "tokens", F.explode(F.array_compact(F.array(located, addressed))).alias("building")
    )


def similar_neighbours(delivery: DataFrame, places: DataFrame, threshold: float = LEAST_SIMILARITY) -> DataFrame:
    """(slug, cid, similarity): stores and listings at one point or address whose names share enough words.

    Only records that share one of the rarer words of their names meet, which loses no pair (prefix filtering).
    """
    stores, listings = _by_building(delivery, "slug"), _by_building(places, "cid")
    return join_similar(stores, listings, threshold, "building").select("slug", "cid", "similarity").distinct()


def best_first(pairs: DataFrame) -> DataFrame:
    """The pairs (slug, cid, similarity) that remain if each, best first, is kept unless its store or listing is taken.

    Equal similarities are ordered by slug, then by cid as a number. Pairs that share no store or listing, directly or
    through others, don't affect each other, so each connected group is gone through on its own, in sorted order. Its
    pairs pass one by one; only the slugs and cids taken so far are held. Needs a checkpoint folder.
    """
    pairs = pairs.checkpoint()
    ends = [F.concat(F.lit("store:"), F.col("slug")), F.concat(F.lit("listing:"), F.col("cid"))]
    edges = pairs.select(ends[0].alias("src"), ends[1].alias("dst"))
    groups = connected_components(edges.select(F.col("src").alias("node")), edges).select("node", F.col("cluster").alias("building"))
    ordered = (
        pairs.withColumn("node", ends[0]).join(groups, "node").select("building", "slug", "cid", "similarity")
        .repartition("building")
        .sortWithinPartitions("building", F.desc("similarity"), "slug", F.col("cid").cast("decimal(38,0)"))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        building, stores, listings = None, set(), set()
        for batch in batches:
            keep = []
            for at, slug, cid in zip(batch["building"], batch["slug"], batch["cid"]):
                if at != building:
                    building, stores, listings = at, set(), set()
                keep.append(slug not in stores and cid not in listings)
                if keep[-1]:
                    stores.add(slug)
                    listings.add(cid)
            yield batch.loc[keep, ["slug", "cid", "similarity"]]

    return ordered.mapInPandas(run, "slug string, cid string, similarity double")
