"""Removal of passages that an earlier document already holds, exact to the byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with a smaller doc_id. Suffixes
are sorted to find such strings, but only where a repeat is possible and only among suffixes that can match:

1. Every string of ``LENGTH`` bytes has an anchor, the run of ``GRAM`` bytes in it with the smallest hash. Equal strings
   have equal anchors, and neighbouring strings mostly share theirs, so a text has few anchors.
2. Anchors that occur in one document only are put aside. For the others the text around them is sent to the group
   of that anchor, once per distinct text in a chunk of documents: the smallest doc_id stands for its copies.
3. Each group sorts the text after its anchors and, reversed, the text before them. Shared prefixes on both sides
   tell which strings are equal, and the smallest doc_id keeps its own.

Documents are dealt to chunks of about ``CHUNK`` bytes and anchors to shards, so groups stay small as the corpus grows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unirec.llm.near_duplicates import A, mix
from unirec.llm.suffix_sort import deep_shallow_sort
from unirec.llm.text import text_buffers

LENGTH, GRAM = 50, 20
REACH = LENGTH - GRAM  # an anchor starts at most so far into its string
CHUNK, SHARD = 2 << 20, 16 << 20
STEP = 1 << 20
SHORT = 17  # bits cut from an anchor's hash: chance meetings of different anchors cost work, not exactness
CONTEXT = np.dtype([("doc", "<i8"), ("at", "<u4"), ("least", "u1"), ("most", "u1"), ("text", "u1", LENGTH + REACH)])
FOUND = np.dtype([("at", "<u4"), ("count", "u1")])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, doubling the length hashed with each step."""
    part, power, size, short = mix(data.astype(np.uint64) + A), A, 1, None
    while size * 2 <= GRAM:
        part = part[:-size] * power + part[size:]
        size *= 2
        power = np.uint64(pow(int(A), size, 1 << 64))
        short = part if size == GRAM - 16 else short
    rest = GRAM - size
    return mix(part[: len(part) - rest] * np.uint64(pow(int(A), rest, 1 << 64)) + short[size:])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``LENGTH`` bytes its anchor's position, and for every position its gram's hash."""
    hashes = gram_hashes(data)
    low = np.uint64((1 << 24) - 1)
    best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # ties go to the left
    size = 1
    while size * 2 <= REACH + 1:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    rest = REACH + 1 - size
    return (np.minimum(best[: len(best) - rest], best[rest:]) & low).astype(int), hashes


def anchor_runs(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: (first string, strings, anchor position, anchor hash)."""
    parts = []
    for begin in range(0, max(len(data) - LENGTH + 1, 0), STEP):
        place, hashes = anchors(data[begin : begin + STEP + LENGTH - 1])
        start = np.arange(begin, begin + len(place))
        inside = start + LENGTH <= offsets[np.searchsorted(offsets, start, "right")]
        place, start = place[inside], start[inside]
        new = np.ones(len(start), bool)
        new[1:] = (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)
        heads = np.nonzero(new)[0]
        parts.append((start[heads], np.diff(np.append(heads, len(start))), place[heads] + begin, hashes[place[heads]]))
    if not parts:
        return np.empty(0, int), np.empty(0, int), np.empty(0, int), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts))


class Chunk:
    """The documents of one chunk in a fixed order, as one run of bytes."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        self.offsets, data = text_buffers(self.table.column("text"))
        self.data = data[self.offsets[0] : self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]
        ids = self.table.column("doc_id")
        self.named = pc.is_valid(ids).to_numpy()
        self.ids = pc.fill_null(ids, 0).to_numpy()

    def runs(self) -> tuple[np.ndarray, ...]:
        """``anchor_runs`` of documents with an id, and each run's document."""
        if not len(self.data):
            return (*anchor_runs(self.offsets, self.data), np.empty(0, int))
        runs = anchor_runs(self.offsets, self.data)
        owner = np.searchsorted(self.offsets, runs[0], "right") - 1
        return tuple(x[self.named[owner]] for x in (*runs, owner))

    def first_copies(self, runs: tuple[np.ndarray, ...]) -> np.ndarray:
        """For every run the number of the first run with its text in the chunk, which may be itself."""
        start, count, place, anchor, _ = runs
        if not len(start):
            return np.empty(0, int)
        powers = np.cumprod(np.full(len(self.data), A))
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(self.data.astype(np.uint64) + A) * powers)])
        # Sums over equal texts differ by a power of A; bring all to the power of the last byte.
        text = (total[start + count + LENGTH - 1] - total[start]) * powers[len(self.data) - 1 - start]
        text = mix(text ^ mix(anchor + count.astype(np.uint64) + ((place - start).astype(np.uint64) << np.uint64(32))))
        _, first, same = np.unique(text, return_index=True, return_inverse=True)  # documents come in order of their id
        return first[same]

    def repeated_ranges(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first string, strings) of all repeats, given those that other chunks found in the first copies of runs."""
        runs = self.runs()
        start, count, *_, owner = runs
        first = self.first_copies(runs)
        covered = self.ids[owner] > self.ids[owner[first]]
        # Copies within the first one's own document repeat whatever the first one does.
        found = found[np.argsort(found["at"], kind="stable")]
        source = np.searchsorted(start, found["at"], "right") - 1
        rest = np.nonzero(~covered)[0]
        low, high = (np.searchsorted(source, first[rest], side) for side in ("left", "right"))
        copy = np.repeat(rest, high - low)
        each = np.arange(len(copy)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
        at = found["at"][each].astype(int) - start[first[copy]] + start[copy]
        return np.concatenate([start[covered], at]), np.concatenate([count[covered], found["count"][each].astype(int)])


def split_by_shard(values: np.ndarray, anchor: np.ndarray, shards: int, chunk: int) -> pa.Table:
    """One row per shard with the packed ``values`` of its anchors."""
    shard = (anchor % np.uint64(shards)).astype(int)
    order = np.argsort(shard, kind="stable")
    numbers, heads = np.unique(shard[order], return_index=True)
    packed = [part.tobytes() for part in np.split(values[order], heads[1:])] if len(numbers) else []
    return pa.table({
        "shard": pa.array(numbers, pa.int64()), "chunk": pa.array([chunk] * len(packed), pa.int64()), "packed": pa.array(packed, pa.binary()),
    })


def six_bytes(values: np.ndarray) -> np.ndarray:
    """48-bit values, packed."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])


def joined(table: pa.Table, kind: np.dtype | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(values, row number) of all packed rows of a table; without ``kind`` of values from ``six_bytes``."""
    rows = table.column("packed").to_pylist()
    size = kind.itemsize if kind else 6
    owner = np.repeat(np.arange(len(rows)), [len(x) // size for x in rows])
    data = np.frombuffer(b"".join(rows), np.uint8)
    if kind:
        return data.view(kind), owner
    wide = np.zeros((len(owner), 8), np.uint8)
    wide[:, :6] = data.reshape(-1, 6)
    return wide.view("<u8").ravel().astype(np.uint64), owner


def replies(table: pa.Table, values: np.ndarray, row: np.ndarray) -> pa.Table:
    """``values`` packed for the chunks from which their rows came."""
    rows, heads = np.unique(row, return_index=True)
    packed = [part.tobytes() for part in np.split(values, heads[1:])] if len(rows) else []
    return pa.table({"chunk": table.column("chunk").take(pa.array(rows)), "packed": pa.array(packed, pa.binary())})


def shared_anchors(table: pa.Table) -> pa.Table:
    """Of one shard's anchors those that occur in several documents; bit 0 says so for a single chunk."""
    anchor, row = joined(table)
    plain = anchor >> np.uint64(1)
    _, same, count = np.unique(plain, return_inverse=True, return_counts=True)
    several = (count[same] > 1) | (anchor & np.uint64(1) == 1)
    return replies(table, six_bytes(plain[several]), row[several])


def repeated_strings(table: pa.Table) -> pa.Table:
    """Of one shard's contexts the strings that also start in a document with a smaller doc_id."""
    found, row = joined(table, CONTEXT)
    most, doc = found["most"].astype(int), found["doc"]
    columns = np.arange(LENGTH + REACH)
    text = np.zeros((len(found), LENGTH + 2 * REACH), np.uint8)  # the anchor of every row starts at REACH
    np.put_along_axis(text, columns + (REACH - most)[:, None], found["text"], 1)
    sides = []
    for side in (text[:, :REACH][:, ::-1], text[:, REACH : REACH + LENGTH]):
        order, shared = deep_shallow_sort(np.ascontiguousarray(side))
        sides.append((order, shared))
    hits = np.zeros((len(found), REACH + 1), bool)
    group, rank = np.empty(len(found), int), []
    for before in range(REACH + 1):
        there = np.nonzero((found["least"] <= before) & (before <= most))[0]
        if not len(there):
            continue
        rank = []
        for (order, shared), depth in zip(sides, (before, LENGTH - before)):
            group[order] = np.cumsum(shared < depth)
            rank.append(group[there])
        key = rank[0] * (len(found) + 1) + rank[1]
        order = np.lexsort((doc[there], key))
        heads = np.ones(len(order), bool)
        heads[1:] = key[order[1:]] != key[order[:-1]]
        smallest = doc[there[order]][np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))]
        hits[there[order], before] = doc[there[order]] > smallest
    # Strings of a run start at the anchor minus `before`; neighbouring hits are sent as one range.
    hits = np.concatenate([np.zeros((len(found), 1), bool), hits[:, ::-1], np.zeros((len(found), 1), bool)], 1)
    owner, start = np.nonzero(hits[:, 1:] & ~hits[:, :-1])
    end = np.nonzero(~hits[:, 1:] & hits[:, :-1])[1]
    result = np.zeros(len(owner), FOUND)
    result["at"] = found["at"][owner] + most[owner] - REACH + start
    result["count"] = end - start
    return replies(table, result, row[owner])


def find_repeats(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Per document doc_id, n_bytes, n_removed, n_spans and kept_sha256, a digest of its remaining bytes.

    With ``whole_rows`` also the remaining text as ``kept`` and the document's columns as the struct ``row``.

    ``docs`` needs an integer doc_id and text; a null text is empty. Rows with equal doc_id never take text from each
    other. Rows without a doc_id keep all their text and take none from others. The result has every row.
    """
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash")]
    schema = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    if whole_rows:
        columns.append(F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
        schema.add("kept", "string")
    texts = docs.select(*columns)
    if whole_rows:
        schema.add(texts.schema["row"])
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks, shards = total // CHUNK + 1, total // SHARD + 1
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(chunks)))

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        *_, anchor, owner = chunk.runs()
        plain = anchor >> np.uint64(SHORT)
        order = np.lexsort((owner, plain))
        plain, owner = plain[order], owner[order]
        heads = np.nonzero(np.diff(plain, prepend=plain[:1] + np.uint64(1)))[0]
        ends = np.append(heads[1:], len(plain))[: len(heads)] - 1
        several = chunk.ids[owner[heads]] != chunk.ids[owner[ends]]
        return split_by_shard(six_bytes(plain[heads] << np.uint64(1) | several), plain[heads], shards, key[0].as_py())

    def send(key: tuple[pa.Scalar, ...], table: pa.Table, wanted: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        runs = chunk.runs()
        known = np.isin(runs[3] >> np.uint64(SHORT), joined(wanted)[0])
        known &= chunk.first_copies(runs) == np.arange(len(known))
        start, count, place, anchor, owner = (x[known] for x in runs)
        found = np.zeros(len(start), CONTEXT)
        found["doc"], found["at"] = chunk.ids[owner], start
        found["most"], found["least"] = place - start, place - start - count + 1
        columns = np.arange(LENGTH + REACH)
        inside = columns < (count + LENGTH - 1)[:, None]
        found["text"] = np.where(inside, chunk.data[np.minimum(start[:, None] + columns, max(len(chunk.data) - 1, 0))], 0) if len(start) else 0
        return split_by_shard(found, anchor >> np.uint64(SHORT), shards, key[0].as_py())

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, repeats: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        start, count = chunk.repeated_ranges(joined(repeats, FOUND)[0])
        change = np.zeros(len(chunk.data) + 1, np.int32)
        np.add.at(change, start, 1)
        np.add.at(change, start + count + LENGTH - 1, -1)
        return chunk_result(chunk, np.cumsum(change[:-1]) > 0, whole_rows)

    groups = texts.groupBy("chunk")
    packed = "chunk long, packed binary"
    asked = groups.applyInArrow(ask, f"shard long, {packed}")
    wanted = asked.groupBy("shard").applyInArrow(shared_anchors, packed)
    sent = groups.cogroup(wanted.groupBy("chunk")).applyInArrow(send, f"shard long, {packed}")
    repeats = sent.groupBy("shard").applyInArrow(repeated_strings, packed)
    return groups.cogroup(repeats.groupBy("chunk")).applyInArrow(cut, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without their repeated passages, with n_chars brought up to date.

    Documents of which nothing but white space is left go, unless they had no more before. A character that
    loses part of its bytes goes whole.
    """
    found = find_repeats(docs, whole_rows=True)
    left = found.where((F.col("n_removed") == 0) | F.col("kept").rlike(r"\S"))
    columns = {"text": F.col("kept"), "n_chars": F.length("kept").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return left.select(*(columns.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def chunk_result(chunk: Chunk, removed: np.ndarray, whole_rows: bool) -> pa.Table:
    """One row per document of the chunk, given which of its bytes go."""
    offsets = chunk.offsets
    starts = removed.copy()
    starts[1:] &= ~removed[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = removed[heads]
    gone, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (removed, starts))
    kept = [chunk.data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
    result = {
        "doc_id": chunk.table.column("doc_id"),
        "n_bytes": pa.array(np.diff(offsets), pa.int64()), "n_removed": pa.array(np.diff(gone), pa.int64()),
        "n_spans": pa.array(np.diff(spans), pa.int64()), "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
    }
    if whole_rows:
        result |= {"kept": pa.array([x.decode("utf-8", "ignore") for x in kept]), "row": chunk.table.column("row")}
    return pa.table(result)
