"""Exact top-k search by inner product with MaxScore over postings of vector components.

Every component is a query term and its postings are the vectors in which it is not zero. Sorted by the most a
term can add to any score, the terms that together stay below the score already reached are non-essential: a
vector found in none of the others cannot win. Essential postings are traversed, the other terms are only probed
for vectors that can still compete, and the best of each shard are merged.

Vectors are spread over shards of a bounded size and queries over blocks; each pair of shard and block is one
group of work, so neither side is ever held whole by a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from unirec.llm.storage import stored

SHARD, BLOCK = 8192, 1024
SEEDS = 64


def scaled(vector: str, scale: int) -> Column:
    """floor(scale * x) of each component; null if a component is null, infinite or not a number."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def best_of_shard(ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple]:
    """(query number, vector id, score) of the ``k`` best rows per query; ties go to smaller ids."""
    postings = [np.nonzero(rows[:, t])[0] for t in range(rows.shape[1])]
    values = [rows[p, t] for t, p in enumerate(postings)]
    highest = np.array([v.max(initial=0) for v in values])
    lowest = np.array([v.min(initial=0) for v in values])
    found = []
    for number, query in enumerate(queries):
        bounds = np.maximum(query * highest, query * lowest)  # what a term adds at most; absent vectors get 0
        order = np.argsort(bounds, kind="stable")
        first = order[-1]
        seeds = postings[first][np.argsort(-query[first] * values[first], kind="stable")[:SEEDS]]
        seeds = seeds[ids[seeds] != own[number]]
        reached = np.sort(rows[seeds] @ query)[-k] if len(seeds) >= k else -np.inf
        together = np.cumsum(bounds[order])
        split = int(np.searchsorted(together, reached, "left"))  # terms before it stay below the score reached
        score = np.zeros(len(ids), np.int64)
        for term in order[split:]:
            score[postings[term]] += query[term] * values[term]
        rest = together[split - 1] if split else 0
        left = np.nonzero((score + rest >= reached) & (ids != own[number]))[0]
        score = score[left]
        for term in order[:split][::-1]:
            score = score + query[term] * rows[left, term]
            rest -= bounds[term]
            competes = score + rest >= reached
            left, score = left[competes], score[competes]
        top = np.lexsort((ids[left], -score))[:k]
        found += [(number, int(ids[i]), int(s)) for i, s in zip(left[top], score[top])]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query its ``k`` highest scores among all other vectors.

    ``vectors`` needs vec_id and embedding. Rows without an id and embeddings that are null or hold null or
    non-finite components take no part. If an id repeats, its smallest vector counts. Vectors of different
    length are compared as if the shorter ended in zeros. Without another vector a query has no rows.
    """
    usable = vectors.select("vec_id", scaled("embedding", scale).alias("v")).where("vec_id is not null and v is not null")
    one_each = stored(usable.groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    queries = one_each.where(is_query)
    rows, width = one_each.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    shards, blocks = -(-max(rows, 1) // SHARD), -(-max(queries.count(), 1) // BLOCK)

    def group(count: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    here = one_each.withColumn("shard", group(shards, 1)).withColumn("block", every(blocks))
    asked = queries.withColumn("block", group(blocks, 2)).withColumn("shard", every(shards))

    def search(candidates: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(block) and width:
            own = block["vec_id"].to_numpy()
            found = best_of_shard(
                candidates["vec_id"].to_numpy(), matrix(candidates["v"], width), matrix(block["v"], width), own, k
            )
            found = [(int(own[q]), i, s) for q, i, s in found]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    pairs = here.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    merged = pairs.applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
