"""Exact lexical ranking of documents for a set of items by dense matrix products.

Documents are read once and reduced to the terms that some item holds. Items are cut into tiles, each with the compact
vocabulary of its own terms. A tile of term weights times a tile of document impacts gives the scores of all its items
and documents at once through BLAS. Weights and impacts are whole numbers, and a product covers so few terms that its
sums stay below 2^53, so double precision holds them exactly; sums over several products are added as 64-bit integers.

Each task keeps the best documents of every item it has seen. A tile only adds scores that reach an item's last kept
score, equal ones included, so ties are decided by document id wherever the documents lie.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unirec.llm.storage import small_batches, stored
from unirec.llm.text import text_bytes

K = 10
ITEMS, TERMS, DOCUMENTS = 256, 2048, 512
# Item texts held in memory at once; more items take further passes over the documents.
ITEM_BYTES = 32 << 20
# ASCII letters and digits and all other characters outside ASCII form terms; only A-Z are lower-cased.
FOLD = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class Items:
    """Items as rows of term numbers; ``vocabulary`` numbers every term that one of them holds."""

    def __init__(self, texts: list[bytes]):
        self.vocabulary: dict[bytes, int] = {}
        held = [sorted({self.vocabulary.setdefault(t, len(self.vocabulary)) for t in terms(text)}) for text in texts]
        self.terms = [np.array(x, np.int64) for x in held]

    def tiles(self, weights: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(first item, its terms, weight of each item's terms) for each tile of items."""
        out = []
        for first in range(0, len(self.terms), ITEMS):
            some = self.terms[first : first + ITEMS]
            columns, place = np.unique(np.concatenate(some), return_inverse=True)
            matrix = np.zeros((len(some), len(columns)))
            matrix[np.repeat(np.arange(len(some)), [len(x) for x in some]), place] = weights[columns[place]]
            out.append((first, columns, matrix))
        return out


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) for every document with a term: its length and its items' terms, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers, counts = [], [], []
            for text in text_bytes(batch.column("text")):
                found = terms(text)
                held = Counter(map(vocabulary.get, found))
                held.pop(None, None)
                sizes.append(len(found))
                numbers.append(np.fromiter(held, np.int32, len(held)).tobytes())
                counts.append(np.fromiter(held.values(), np.int32, len(held)).tobytes())
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(numbers, pa.binary()), pa.array(counts, pa.binary())],
                names=["doc_id", "n", "terms", "counts"],
            )
            yield out.filter(pa.array([n > 0 for n in sizes], pa.bool_()))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms binary, counts binary")


def document_frequencies(held: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=size)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "df"])

    out = np.zeros(size, np.int64)
    for row in held.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[row.term] = row.df  # at most one row for each term of the items in memory
    return out


class Best:
    """The ``k`` highest scores of each item so far, equal ones by ascending document id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, first: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take the scores of the items from ``first`` on (rows) for ``docs`` (columns)."""
        row, column = np.nonzero(scores >= self.least[first : first + len(scores), None])
        if not len(row):
            return
        item = np.concatenate([self.item, row + first])
        doc = np.concatenate([self.doc, docs[column]])
        score = np.concatenate([self.score, scores[row, column]])
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.k
        self.item, self.doc, self.score = item[kept], doc[order][kept], score[order][kept]
        last = place[kept] == self.k - 1
        self.least[self.item[last]] = self.score[last]


def ranked(held: DataFrame, items: Items, k: int) -> DataFrame:
    """(item, doc_id, score): for each task the best documents of every item."""
    documents, length = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    frequency = document_frequencies(held, len(items.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * f + 1))) for f in frequency.tolist()], float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, best = items.tiles(weights), Best(len(items.terms), k)
        place = np.empty(len(weights), np.int64)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS):
                part = batch.slice(at, DOCUMENTS)
                numbers = part.column("terms").to_pylist()
                term = np.frombuffer(b"".join(numbers), np.int32)
                count = np.frombuffer(b"".join(part.column("counts").to_pylist()), np.int32).astype(np.int64)
                row = np.repeat(np.arange(len(part)), [len(x) // 4 for x in numbers])
                longness = np.array([10 + 90 * n * documents // length for n in part.column("n").to_pylist()], np.int64)
                impact = 1_000_000_000 * count // (1000 * count + 8 * longness[row])
                docs = part.column("doc_id").to_numpy()
                for first, columns, matrix in tiles:
                    place.fill(-1)
                    place[columns] = np.arange(len(columns))
                    mine = place[term]
                    scores = np.zeros((len(matrix), len(part)), np.int64)
                    for left in range(0, len(columns), TERMS):
                        here = (mine >= left) & (mine < left + TERMS)
                        impacts = np.zeros((min(TERMS, len(columns) - left), len(part)))
                        impacts[mine[here] - left, row[here]] = impact[here]
                        scores += (matrix[:, left : left + TERMS] @ impacts).astype(np.int64)
                    best.add(first, docs, scores)
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc), pa.array(best.score)], names=["item", "doc_id", "score"])

    return held.mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = K) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``k`` highest-scoring documents with a score above 0.

    ``items`` needs item_id and text, ``docs`` doc_id and text. Null and empty texts have no terms, so such items get no
    rows and such documents count nowhere. Equal scores go by ascending doc_id. Documents without a doc_id take no part.
    Repeated documents are ranked each on its own; repeated items count once, and different texts under one item_id get
    a ranking each. An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    items = stored(items.select("item_id", "text").where("text is not null").distinct(), "items")
    passes = -(-(items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0) // ITEM_BYTES)
    found = None
    for n in range(passes):
        some = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(passes)) == n).orderBy("item_id", "text").toArrow()
        block = Items(text_bytes(some.column("text").combine_chunks()) if len(some) else [])
        if not block.vocabulary:
            continue
        with small_batches(spark):
            held = stored(postings(docs.where("doc_id is not null"), block.vocabulary), "postings")
        names = spark.createDataFrame(some.select(["item_id"]).append_column("item", pa.array(range(len(some)), pa.int64())))
        best = ranked(held, block, k).withColumn(
            "rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        ).where(F.col("rank") <= k)
        part = stored(best.join(names, "item").select("item_id", "rank", "doc_id", "score"), "rankings")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return items.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return found
