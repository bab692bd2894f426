"""Near-duplicate documents by ProbMinHash on weighted word shingles, banding and exact verification.

Two documents are near duplicates if their probability Jaccard similarity is at least ``LEAST``. It compares how
often each run of five words occurs relative to the document, and equals plain Jaccard similarity if no run repeats.

ProbMinHash lets every shingle arrive at random signature places in a Poisson process whose rate is its weight;
the earliest arrival holds the place. A shingle stops as soon as its next arrival comes too late for every place,
so most shingles of a long text arrive once. Documents that agree on all places of some band are candidates.

Exact copies count as one text. In every band's bucket only the text that shares most buckets, usually the original
of a family, is compared with all others, so that a bucket of n texts gives n - 1 pairs. Texts that differ from it
are compared with the bucket's other texts, in blocks that hold signatures and shingles. A block keeps track of which
texts are connected already, at first those like the central one, and verifies and reports only pairs that connect more,
so it reports fewer links than it has texts. Left out are texts so close to the central one that they cannot be similar
to any that differs from it: one minus the similarity is a distance, for which the triangle inequality holds. Connected
texts form a class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unirec.llm.storage import small_batches, stored
from unirec.llm.text import row_slices, text_buffers, text_bytes
from unirec.operators.clusters import connected_components

WIDTH, LEAST = 5, 0.8
FAR = 1 - LEAST + 1e-9  # the largest distance of near duplicates, with room for rounding
BANDS, ROWS = 24, 5
PLACES = BANDS * ROWS
SLICE = 2 << 20
BLOCK, BLOCK_BYTES = 1000, 16 << 20
# A pair of similarity 0.8 agrees on fewer than this share of 120 places about once in 100,000 times.
LIKELY = 0.64

A, B, C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * B
    x = (x ^ (x >> np.uint64(27))) * C
    return x ^ (x >> np.uint64(31))


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every word; ``offsets`` delimit the documents within ``data``."""
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = solid[heads]
    starts = np.nonzero(first)[0]
    if not len(starts):
        return np.empty(0, int), np.empty(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    powers = np.cumprod(np.full(place.max() + 1, A))
    values = np.where(solid, mix(data.astype(np.uint64) + A) * powers[place], 0)
    return np.searchsorted(offsets, starts, "right") - 1, mix(np.add.reduceat(values, starts))


def weighted_shingles(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, hash, count) of distinct five-word runs; a shorter text is one run of all its words."""
    owner, words = word_hashes(offsets, data)
    n = len(words)
    last = np.searchsorted(owner, owner, "right")
    start = np.searchsorted(owner, owner, "left")
    runs, at = np.zeros(n, np.uint64), np.arange(n)
    for i in range(WIDTH):
        inside = at + i < last
        runs = runs * A + np.where(inside, words[np.minimum(at + i, n - 1)], 0) if n else runs
    whole = (at + WIDTH <= last) | (at == start)
    owner, runs = owner[whole], mix(runs[whole])
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (runs[1:] != runs[:-1])
    heads = np.nonzero(new)[0]
    return owner[heads], runs[heads], np.diff(np.append(heads, len(runs)))


def signatures(owner: np.ndarray, runs: np.ndarray, counts: np.ndarray, documents: int) -> np.ndarray:
    """ProbMinHash: for each document and place the shingle that arrives first; 0 for documents without words."""
    earliest = np.full(documents * PLACES, np.inf)
    holder = np.zeros(documents * PLACES, np.uint32)
    alone = np.bincount(owner, minlength=documents)[owner] == 1
    holder.reshape(documents, PLACES)[owner[alone]] = runs[alone].astype(np.uint32)[:, None]
    owner, runs, counts = owner[~alone], runs[~alone], counts[~alone]
    time, state = np.zeros(len(runs)), runs
    while len(runs):
        state = mix(state + A)
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2**53) / counts
        place = owner * PLACES + (mix(state ^ C) % np.uint64(PLACES)).astype(int)
        np.minimum.at(earliest, place, time)
        won = earliest[place] == time
        holder[place[won]] = runs[won].astype(np.uint32)
        alive = time < earliest.reshape(documents, PLACES).max(1)[owner]
        owner, runs, counts, time, state = owner[alive], runs[alive], counts[alive], time[alive], state[alive]
    return holder.reshape(documents, PLACES)


def pack(runs: np.ndarray, counts: np.ndarray) -> bytes:
    """Shingles as 32-bit hashes, those that repeat first, with their counts behind."""
    order = np.argsort(counts == 1, kind="stable")
    many = counts[counts > 1].astype(np.uint32)
    return np.concatenate([[len(many)], runs[order].astype(np.uint32), many]).astype(np.uint32).tobytes()


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(packed, np.uint32)
    many = int(values[0])
    runs = values[1 : len(values) - many]
    counts = np.ones(len(runs))
    counts[:many] = values[len(values) - many :]
    order = np.argsort(runs, kind="stable")
    return runs[order], counts[order]


def similarity(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets with sorted members.

    The sum over common members d of 1 / sum(max(x[e] / x[d], y[e] / y[d]) for all members e).
    """
    (a, wa), (b, wb) = x, y
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    common = b[at] == a
    if not common.any():
        return 0.0
    p, q = wa[common], wb[at[common]]
    ratio = q / p
    order = np.argsort(ratio, kind="stable")
    p, q, ratio = p[order], q[order], ratio[order]
    upto = np.searchsorted(ratio, ratio, "right")
    low = np.concatenate([[0], np.cumsum(p)])[upto] + wa[~common].sum()  # where the first set's share is larger
    high = q.sum() - np.concatenate([[0], np.cumsum(q)])[upto] + wb.sum() - q.sum()
    return float((1 / (low / p + high / q)).sum())


def sketch(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``content`` (a digest of its words), bands, signature and packed shingles.

    Documents without words have a null ``content``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column("text"))
            for start, stop in row_slices(offsets, SLICE):
                n, part = stop - start, batch.slice(start, stop - start)
                inner = offsets[start : stop + 1] - offsets[start]
                owner, runs, counts = weighted_shingles(inner, data[offsets[start] : offsets[stop]])
                places = signatures(owner, runs, counts, n)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
                for row in range(ROWS):
                    bands = mix(bands * A + places[:, row::ROWS])
                cuts = np.searchsorted(owner, np.arange(n + 1))
                words = [text.split() for text in text_bytes(part.column("text"))]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([hashlib.md5(b" ".join(w)).digest() if w else None for w in words], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, bands.ravel().view(np.int64)),
                    pa.array([row.tobytes() for row in places], pa.binary()),
                    pa.array([pack(runs[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                ], names=["doc_id", "content", "bands", "signature", "shingles"])

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, content binary, bands array<long>, signature binary, shingles binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def verified(pairs: DataFrame, texts: DataFrame, least: float = LEAST) -> DataFrame:
    """The pairs (a, b) of contents whose shingles have at least the similarity ``least``, with it as ``alike``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, other = None, None
            alike = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                if y != last:
                    last, other = y, unpack(y)
                alike.append(similarity(unpack(x), other))
            found = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.float64())], names=["a", "b", "alike"])
            yield found.filter(pa.array([x >= least for x in alike], pa.bool_()))

    x = texts.select(F.col("content").alias("a"), F.col("shingles").alias("x"))
    y = texts.select(F.col("content").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a binary, b binary, alike double")


def connecting_pairs(places: np.ndarray, shingles: list[bytes], group: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Verified pairs of ``left`` and ``right`` texts that connect all groups which similar pairs between them connect.

    ``group`` numbers the texts that are connected from the start alike.
    """
    group, links, opened = group.copy(), [], {}

    def weighted(i: int) -> tuple[np.ndarray, np.ndarray]:
        if i not in opened:
            opened[i] = unpack(shingles[i])
        return opened[i]

    facing = places[right]
    for i in left:
        agree = (facing == places[i]).mean(1)
        open_ = np.nonzero((agree >= LIKELY) & (group[right] != group[i]))[0]
        for j in right[open_[np.argsort(-agree[open_], kind="stable")]]:
            if group[j] != group[i] and similarity(weighted(i), weighted(j)) >= LEAST:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def links_within_buckets(rest: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect the texts of each bucket with those ``unlike`` its central text, as far as similar.

    Large buckets are cut into blocks, those of unlike texts first; each of these and any other block are one group of
    at most about ``2 * BLOCK`` texts and ``2 * BLOCK_BYTES`` of shingles.
    """
    sized = rest.join(texts.select("content", F.octet_length("shingles").alias("bytes")), "content")

    def needed(which: Column) -> Column:
        size = F.coalesce(F.sum(F.when(which, F.col("bytes"))), F.lit(0))
        return F.ceil(F.greatest(F.count_if(which) / BLOCK, size / BLOCK_BYTES)).cast("int")

    blocks = sized.groupBy("bucket").agg(needed(F.col("unlike")).alias("first"), needed(~F.col("unlike")).alias("second"))
    draw = F.xxhash64("content")
    own = F.when(F.col("unlike"), F.pmod(draw, "first")).otherwise(F.col("first") + F.pmod(draw, F.greatest("second", F.lit(1))))
    others = F.col("first") + F.when(F.col("unlike"), F.col("second")).otherwise(0)
    spread = (
        rest.join(blocks, "bucket").withColumn("own", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
        .select("bucket", "own", "unlike", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "content")
        .join(texts, "content")
    )

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("content")  # so that buckets with the same texts find the same links
        places = np.stack([np.frombuffer(x, np.uint32) for x in rows["signature"]])
        content, here = rows["content"].to_numpy(), (rows["own"] == rows["p"]).to_numpy()
        left = np.nonzero(here)[0]
        right = left if rows["p"].iat[0] == rows["q"].iat[0] else np.nonzero(~here)[0]
        group = np.where(rows["unlike"], np.arange(len(rows)), -1)
        found = connecting_pairs(places, rows["shingles"].tolist(), group, left, right)
        return pd.DataFrame({"a": [content[i] for i, _ in found], "b": [content[j] for _, j in found]})

    return spread.groupBy("bucket", "p", "q").applyInPandas(run, "a binary, b binary").distinct()


def similar_texts(sketches: DataFrame) -> DataFrame:
    """Verified links (a, b) between different contents."""
    spark = sketches.sparkSession
    members = sketches.where("content is not null").select("content", F.explode("bands").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    central = members.groupBy("content").agg(F.sum("size").alias("weight"))
    hubs = (
        members.join(central, "content").groupBy("bucket")
        .agg(F.max(F.struct("weight", "content")).alias("hub")).select("bucket", F.col("hub.content").alias("b"))
    )
    to_hub = stored(members.select("bucket", F.col("content").alias("a")).join(hubs, "bucket").where("a != b"), "hubs")
    texts = (
        sketches.join(members.select("content").distinct(), "content", "left_semi")
        .groupBy("content").agg(F.first("shingles").alias("shingles"), F.first("signature").alias("signature"))
    )
    texts = stored(texts, "texts")
    with small_batches(spark):
        near = stored(verified(to_hub.select("a", "b").distinct(), texts, 1 - 2 * FAR), "links")
    links = near.where(F.col("alike") >= LEAST)
    rest = to_hub.join(near, ["a", "b"], "left").select(
        "bucket", F.col("a").alias("content"), F.coalesce("alike", F.lit(0.0)).alias("alike")
    ).withColumn("unlike", F.col("alike") < LEAST)
    closest = rest.where("unlike").groupBy("bucket").agg(F.max("alike").alias("closest"))
    rest = rest.join(closest, "bucket").where(F.col("unlike") | (F.col("alike") <= F.col("closest") + FAR))
    rest = stored(rest.select("bucket", "content", "unlike"), "rest")
    several = rest.groupBy("bucket").count().where("count > 1")
    more = stored(links_within_buckets(rest.join(several.select("bucket"), "bucket"), texts), "links")
    return links.select("a", "b").unionByName(more)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest doc_id of its class.

    ``docs`` needs doc_id and text; the result has every row. Texts that differ only in white space are copies.
    Texts of under five words are alike only if all words are. Documents without words stay alone. Rows without
    a doc_id belong to classes but never name one, unless the whole class has none.
    """
    keyed = docs.select("doc_id", "text")
    with small_batches(docs.sparkSession, 32 << 20):
        sketches = stored(sketch(keyed), "sketches")
    # As hexadecimal digits, for a digest's own bytes could look like the name of a hub.
    links = similar_texts(sketches).select(F.hex("a").alias("a"), F.hex("b").alias("b"))
    linked = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    groups = connected_components(linked, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    contents = sketches.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first_id"))
    named = stored(
        contents.join(groups.select(F.unhex("node").alias("content"), "cluster"), "content", "left")
        .withColumn("cluster", F.coalesce("cluster", F.hex("content"))), "classes",
    )
    classes = named.join(named.groupBy("cluster").agg(F.min("first_id").alias("class_id")), "cluster")
    return sketches.select("doc_id", "content").join(classes.select("content", "class_id"), "content", "left").select(
        "doc_id", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id")
    )


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per class, that of its smallest doc_id; exact repeats of this row go too.

    Rows without a doc_id stay, as nothing tells them apart.
    """
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select(F.col("doc_id").alias("_kept")).distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.struct("*").alias("_row"))
    named = rows.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").dropDuplicates(["doc_id", "_text"])
    return named.unionByName(rows.where("doc_id is null")).select("_row.*")
