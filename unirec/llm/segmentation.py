"""N-best segmentation of whole texts into the pieces of a SentencePiece vocabulary, and its inverse.

A text's pieces form a lattice. A forward Viterbi pass gives the best score up to every position; a backward A*
search from the end uses those scores as its heuristic, which is exact, so complete segmentations leave the queue
in order of their score. No piece reaches over a space into the next word, so the lattice is searched word by word
and words seen before are looked up. The best segmentations of a text then differ in few words, and are given as
the best one and changes to it.

Piece scores are log probabilities by Zipf's law over the vocabulary's ranks. Text that no piece covers becomes
byte pieces, so decoding returns every text exactly.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from unirec.llm.text import row_slices, text_buffers

MODEL = "piece_bpe_32k.model"
CACHED_WORDS = 250_000
CACHED_LENGTH = 40
SLICE = 4 << 20
RESULT = (
    "n_tokens int, score double, ids array<int>, "
    "others array<struct<score: double, changes: array<struct<start: int, length: int, ids: array<int>>>>>"
)
_OTHERS = pa.list_(pa.struct([
    ("score", pa.float64()),
    ("changes", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]))),
]))


@dataclass(frozen=True)
class Vocabulary:
    """``trie`` leads by single characters, with plain spaces, to each piece's (id, score) under the key "".

    ``raw`` has each id's bytes, ``byte_ids`` each byte's id. ``words`` is the pattern of
    the parts that a text falls into.
    """

    trie: dict[str, Any]
    byte_ids: list[int]
    raw: list[bytes]
    byte_score: float
    words: str


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file with byte fallback; by default the one in ``TOKENIZER_DIR``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    size = model.get_piece_size()
    pieces, byte_ids, raw = {}, [0] * 256, [b""] * size
    total = math.log(sum(1 / r for r in range(1, size + 1)))
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            byte_ids[value], raw[i] = i, bytes([value])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = piece.replace("▁", " ")
            pieces[text], raw[i] = (i, -math.log(len(pieces) + 1) - total), text.encode()
    trie: dict[str, Any] = {}
    for piece, known in pieces.items():
        node = trie
        for char in piece:
            node = node.setdefault(char, {})
        node[""] = known
    breaks = "" if any("\n" in piece for piece in pieces) else "\n"
    words = f" *[^ {breaks}]+| +" + ("|\n" if breaks else "")
    return Vocabulary(trie, byte_ids, raw, -math.log(size) - total - 10, words)


def lattice(word: str, vocabulary: Vocabulary) -> tuple[list[float], list[list[tuple[int, float, int]]]]:
    """Forward Viterbi: the best score up to each position, and the edges (start, score, piece id) into it.

    A character that is no piece gives an edge with the id -1, which stands for its bytes.
    """
    root, size = vocabulary.trie, len(word)
    best: list[float] = [0.0] + [-math.inf] * size
    ending: list[list[tuple[int, float, int]]] = [[] for _ in best]
    for start in range(size):
        node, end = root, start
        for char in word[start:]:
            node, end = node.get(char), end + 1
            known = node.get("") if node else None
            if known is None and end == start + 1:
                known = -1, vocabulary.byte_score * len(char.encode())
            if known:
                ending[end].append((start, known[1], known[0]))
                best[end] = max(best[end], best[start] + known[1])
            if node is None:
                break
    return best, ending


def n_best(word: str, n: int, vocabulary: Vocabulary) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of ``word`` as (score, ids), best first, by backward A* search."""
    best, ending = lattice(word, vocabulary)
    found, queue, order = [], [(-best[-1], 0, len(word), 0.0, None)], 0
    while queue and len(found) < n:
        cost, _, at, behind, path = heapq.heappop(queue)
        if at == 0:
            ids, end = [], 0
            while path:
                piece, start, stop, path = path
                ids += [piece] if piece >= 0 else [vocabulary.byte_ids[b] for b in word[start:stop].encode()]
            found.append((-cost, ids))
            continue
        for start, score, piece in ending[at]:
            order += 1
            heapq.heappush(queue, (-(behind + score + best[start]), order, start, behind + score, (piece, start, at, path)))
    return found


def best_and_gap(word: str, vocabulary: Vocabulary) -> tuple[list[int], float, float]:
    """(ids, score, gap): the best segmentation and how far the second best is behind it.

    One Viterbi pass that keeps the two best scores per position; most words need no more than that.
    """
    root, size = vocabulary.trie, len(word)
    best, second, back = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1), [(0, 0)] * (size + 1)
    for start in range(size):
        node, end, here = root, start, best[start]
        for char in word[start:]:
            node = node.get(char)
            end += 1
            if node is None:
                if end > start + 1:
                    break
                known = None
            else:
                known = node.get("")
            if known is None:
                if end > start + 1:
                    continue
                known = -1, vocabulary.byte_score * len(char.encode())
            score = here + known[1]
            if score > best[end]:
                second[end] = max(best[end], second[start] + known[1])
                best[end], back[end] = score, (start, known[0])
            elif score > second[end]:
                second[end] = score
            if node is None:
                break
    ids, at = [], size
    while at:
        start, piece = back[at]
        ids += [piece] if piece >= 0 else [vocabulary.byte_ids[b] for b in reversed(word[start:at].encode())]
        at = start
    return ids[::-1], best[size], best[size] - second[size]


class Segmenter:
    """Segments texts and remembers short words as (id bytes, gap to the second best, score)."""

    def __init__(self, vocabulary: Vocabulary, n: int) -> None:
        self.vocabulary, self.n, self.words, self.older = vocabulary, n, {}, {}
        self.split = re.compile(vocabulary.words).findall

    def word(self, word: str) -> tuple[bytes, float, float]:
        entry = self.older.get(word)
        if entry is None:
            ids, score, gap = best_and_gap(word, self.vocabulary)
            entry = (array("i", ids).tobytes(), gap, score)
        if len(word) <= CACHED_LENGTH:
            if len(self.words) >= CACHED_WORDS:
                self.words, self.older = {}, self.words
            self.words[word] = entry
        return entry

    def text(self, text: str) -> tuple[bytes, float, list[dict]]:
        """(ids of the best segmentation, its score, the next best as changes to it)."""
        if not text:
            return b"", 0.0, []
        words = self.split(" " + text)
        entries = [self.words.get(w) or self.word(w) for w in words]
        score = math.fsum([e[2] for e in entries])
        gaps = [e[1] for e in entries]
        # The n best texts only change the n - 1 words with the smallest gaps.
        open_words = sorted(i for i in heapq.nsmallest(self.n - 1, range(len(gaps)), gaps.__getitem__) if gaps[i] < math.inf)
        if not open_words:
            return b"".join([e[0] for e in entries]), score, []
        starts = np.cumsum([0] + [len(e[0]) // 4 for e in entries])
        combined: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        found = {i: n_best(words[i], self.n, self.vocabulary) for i in open_words}
        for i in open_words:
            choices = [(entries[i][2] - s, j) for j, (s, _) in enumerate(found[i])]
            combined = heapq.nsmallest(self.n, ((c + d, p + ((i, j),) if j else p) for c, p in combined for d, j in choices))
        others = [
            {"score": score - cost, "changes": [
                {"start": int(starts[i]), "length": len(entries[i][0]) // 4, "ids": found[i][j][1]} for i, j in path
            ]}
            for cost, path in combined[1:]
        ]
        return b"".join([e[0] for e in entries]), score, others


_SEGMENTERS: dict[tuple[int, int], Segmenter] = {}


def remembered(vocabulary: Vocabulary, n: int) -> Segmenter:
    """The segmenter of this Python process, so that its tasks share the words already seen."""
    key = hash(tuple(vocabulary.raw)), n
    if key not in _SEGMENTERS:
        _SEGMENTERS.clear()
        _SEGMENTERS[key] = Segmenter(vocabulary, n)
    return _SEGMENTERS[key]


def encoded_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, n: int, keys: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    segmenter = remembered(vocabulary, n)
    for batch in batches:
        for start, stop in row_slices(text_buffers(batch.column("text"))[0], SLICE):
            part = batch.slice(start, stop - start)
            results = [segmenter.text(t) for t in pc.fill_null(part.column("text"), "").to_pylist()]
            sizes = np.array([len(r[0]) // 4 for r in results], np.int32)
            ids = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                pa.array(np.frombuffer(b"".join([r[0] for r in results]), np.int32)),
            )
            scores, others = pa.array([r[1] for r in results], pa.float64()), pa.array([r[2] for r in results], _OTHERS)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k) for k in keys), pa.array(sizes), scores, ids, others],
                names=[*keys, "n_tokens", "score", "ids", "others"],
            )


def decoded_texts(ids: pa.ListArray, raw: pa.BinaryArray) -> pa.StringArray:
    pieces = pa.ListArray.from_arrays(ids.offsets, raw.take(ids.values))
    return pc.utf8_slice_codeunits(pc.binary_join(pieces, b"").cast(pa.string()), 1)


def encode(docs: DataFrame, vocabulary: Vocabulary, n: int = 3, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` and per document n_tokens, score and ids of its best segmentation and up to ``n - 1`` others.

    Each of ``others`` replaces ``length`` ids from ``start`` on by its own. Null and empty texts have no ids.
    Repeated rows stay separate rows with equal results; columns other than ``keys`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_batches(batches, vocabulary, n, keys)

    kinds = dict(docs.dtypes)
    schema = ", ".join([f"`{k}` {kinds[k]}" for k in keys] + [RESULT])
    return docs.select(*keys, "text").mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary: Vocabulary, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` and the ``text`` that ``ids`` stand for; no ids give an empty text."""
    raw = pa.array(vocabulary.raw, pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = decoded_texts(batch.column("ids"), raw)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), texts], names=[*keys, "text"])

    kinds = dict(tokens.dtypes)
    columns = dict.fromkeys([*keys, "ids"])
    return tokens.select(*columns).mapInArrow(run, ", ".join([f"`{k}` {kinds[k]}" for k in keys] + ["text string"]))


def encode_and_check(docs: DataFrame, vocabulary: Vocabulary, n: int = 3) -> DataFrame:
    """``encode`` by doc_id, with ``unchanged``: whether decoding the ids gives the text back, null as an empty one.

    An empty table gives an empty one.
    """
    raw = pa.array(vocabulary.raw, pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoded_batches(batches, vocabulary, n, ("doc_id", "text")):
            same = pc.equal(decoded_texts(batch.column("ids"), raw), pc.fill_null(batch.column("text"), ""))
            columns = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), same], names=[*columns, "unchanged"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {RESULT}, unchanged boolean")
