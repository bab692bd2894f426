"""Compression of vectors to one byte for each of their parts, with codebooks learned by k-means in whole numbers.

Every component becomes ``floor(scale * x)``, so distances, sums and means are exact and do not depend on how Spark
splits the rows. Each round sends every part to the nearest entry of its codebook and then moves the entries to the
floored mean of their parts.

The nearest entry is found with pivots (LAESA): a few fixed points whose distance to every part is computed once and
stored with it. In each round the pivots' distances to the entries give, by the triangle inequality, a lower bound for
every part and entry. The entries with the lowest bounds are evaluated first, the others only if their bound does not
exceed the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirec.llm.storage import stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
PIVOTS, FIRST = 6, 8
ROWS = 1 << 12
# Larger components count as this one, which keeps squared distances within 64 bits.
MOST = 1 << 26


def whole_numbers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """One row of ``width`` whole numbers for each vector; shorter vectors are filled up with zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = np.clip(np.floor(scale * values), -MOST, MOST)
    return out


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each as far as possible from those chosen before it."""
    chosen, reach = [0], squared(points, points[0])
    while len(chosen) < min(count, len(points)):
        chosen.append(int(reach.argmax()))
        reach = np.minimum(reach, squared(points, points[chosen[-1]]))
    return points[chosen]


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of each point's nearest entry; of equally near ones the first."""
    from_entries = np.sqrt(squared(entries[:, None], pivots[None]))
    bound = np.zeros((len(points), len(entries)))
    for k in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, k, None] - from_entries[None, :, k]), out=bound)
    # The stored distances are rounded to single precision.
    bound -= 1e-6 * (to_pivots.max(1, initial=0)[:, None] + 1)
    found = np.full(bound.shape, np.iinfo(np.int64).max)
    first = np.argpartition(bound, min(FIRST, len(entries) - 1), axis=1)[:, :FIRST]
    every = np.arange(len(points))[:, None]
    found[every, first] = squared(points[:, None], entries[first])
    bound[every, first] = np.inf
    point, entry = np.nonzero(bound <= np.sqrt(found.min(1, initial=np.iinfo(np.int64).max))[:, None])
    for i in range(0, len(point), 1 << 17):
        p, e = point[i : i + (1 << 17)], entry[i : i + (1 << 17)]
        found[p, e] = squared(points[p], entries[e])
    index = found.argmin(1)
    return index, found[every[:, 0], index]


class Codebooks:
    """``entries`` and fixed ``pivots`` of each part: arrays of (part, entry or pivot, place)."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots

    def distances(self, rows: np.ndarray) -> np.ndarray:
        parts = rows.reshape(len(rows), len(self.pivots), 1, -1)
        return np.sqrt(squared(parts, self.pivots[None])).astype(np.float32)

    def assign(self, rows: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, squared distances), both of (row, part)."""
        parts = rows.reshape(len(rows), len(self.entries), -1)
        found = [nearest(parts[:, p], to_pivots[:, p], self.entries[p], self.pivots[p]) for p in range(len(self.entries))]
        return np.stack([i for i, _ in found], 1), np.stack([d for _, d in found], 1)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def unpacked(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, whole numbers, distances to the pivots) for slices of a batch of prepared vectors."""
    for start in range(0, len(batch), ROWS):
        part = batch.slice(start, ROWS)
        rows = np.frombuffer(b"".join(part.column("numbers").to_pylist()), np.int32).reshape(len(part), -1).astype(np.int64)
        reach = np.frombuffer(b"".join(part.column("reach").to_pylist()), np.float32).reshape(len(part), parts, -1)
        yield start, rows, reach


def moved(prepared: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after one round: every used entry at the floored mean of the parts nearest to it."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.entries.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, rows, reach in unpacked(batch, parts):
                codes, _ = books.assign(rows, reach)
                for p in range(parts):
                    order = np.argsort(codes[:, p], kind="stable")
                    used, starts = np.unique(codes[order, p], return_index=True)
                    sums[p, used] += np.add.reduceat(rows[order, p * width : (p + 1) * width], starts)
                    counts[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"],
        )

    partial = prepared.select("numbers", "reach").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    total = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    new = books.entries.copy()
    for row in total.collect():  # at most one row for each entry of the codebooks
        new[row.part, row.entry] = np.array(row.sums) // row.n
    return Codebooks(new, books.pivots)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of vectors that are not null and hold only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & finite)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every usable vector.

    ``vectors`` needs vec_id, embedding and label. Vectors that are null or hold a null or non-finite component get no
    row. ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance between a vector and what
    its code stands for, ``label_error`` the errors of all vectors with its label, null labels together. The codebooks
    start with the vectors of smallest vec_id (null last, equal ids by their components); with fewer vectors than
    entries they are smaller. Repeated rows each count and get a row each. Vectors shorter than the longest one, or of a
    length that the parts do not divide, are filled up with zeros. An empty table gives an empty result.
    """
    rows = usable(vectors)
    longest = rows.agg(F.max(F.size("embedding"))).first()[0]
    width = -(-max(longest or 1, 1) // parts) * parts
    seeds = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    if not len(seeds):
        return rows.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string"))))
    start = whole_numbers(seeds.column("embedding").combine_chunks(), width, scale).reshape(len(seeds), parts, -1).swapaxes(0, 1)
    books = Codebooks(start.copy(), np.stack([far_apart(part, PIVOTS) for part in start]))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                numbers = whole_numbers(part.column("embedding"), width, scale)
                packed = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (numbers.astype(np.int32), books.distances(numbers))]
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("label"), *packed], names=["vec_id", "label", "numbers", "reach"])

    kinds = dict(rows.dtypes)
    keys = f"vec_id {kinds['vec_id']}, label {kinds['label']}"
    prepared = stored(rows.mapInArrow(prepare, f"{keys}, numbers binary, reach binary"), "vector-parts")
    for _ in range(rounds):
        books = moved(prepared, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, numbers, reach in unpacked(batch, parts):
                codes, errors = books.assign(numbers, reach)
                part = batch.slice(at, len(numbers))
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id"), part.column("label"),
                    pa.array([r.tobytes().hex() for r in codes.astype(np.uint8)], pa.string()), pa.array(errors.sum(1)),
                ], names=["vec_id", "label", "code", "error"])

    coded = stored(prepared.mapInArrow(encode, f"{keys}, code string, error long"), "vector-codes")
    # Written first, so that the planner knows how small the sums are and leaves the vectors where they lie.
    by_label = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
