"""Word-level language identification with a linear-chain conditional random field.

Every word is labelled with a language from its affixes, character n-grams and its place in a lexicon of known
words; learned transitions between neighbouring words let context decide unclear ones, and forward-backward gives
each word's probabilities. A text in several languages keeps a share for each; the document's language is the one
with the highest mean probability over its words.

Lines of labelled documents are shuffled into chains for the fit, so the model sees switches between languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirec.llm.storage import stored
from unirec.llm.text import row_slices, text_buffers, text_bytes

HASHED_BITS = 16
HASHED = 1 << HASHED_BITS
MIX = np.uint64(0x9E3779B97F4A7C15)
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
CHAIN = 64
STEPS = 40
CACHED_WORDS = 300_000
SLICE = 4 << 20
UNKNOWN = "und"


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word numbers, hashed features, whether a word has letters) of distinct words.

    Features are all runs of two to four bytes of the word between two boundary marks, so that those at a mark
    are its affixes, and the whole word, which makes the lexicon. ASCII case, digits and marks are ignored.
    """
    plain = [w.translate(None, NO_LETTERS).lower() for w in words]
    letters = np.array([bool(p) and (p[:1].isalpha() or any(map(str.isalpha, p.decode("utf-8", "replace")))) for p in plain], bool)
    data = np.frombuffer(b"".join([b"^%b$" % p for p in plain]), np.uint8).astype(np.uint64)
    lengths = np.array([len(p) + 2 for p in plain], int)
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1].astype(int)
    owner = np.repeat(np.arange(len(plain)), lengths)
    place = np.arange(len(data)) - starts[owner]
    owners, hashes = [], []
    if len(plain):
        powers = np.cumprod(np.full(lengths.max(), MIX, np.uint64))
        owners.append(np.arange(len(plain)))
        hashes.append(np.add.reduceat(data * powers[place], starts))
    for width in (2, 3, 4):
        run = np.zeros(max(len(data) - width + 1, 0), np.uint64)
        for i in range(width):
            run = run * MIX + data[i : i + len(run)]
        inside = place[: len(run)] + width <= lengths[owner[: len(run)]]
        owners.append(owner[: len(run)][inside])
        hashes.append(run[inside] + np.uint64(width))
    owners, hashes = np.concatenate(owners).astype(int), np.concatenate(hashes).astype(np.uint64) * MIX
    hashes = ((hashes ^ (hashes >> np.uint64(29))) * MIX >> np.uint64(64 - HASHED_BITS)).astype(int)
    return owners[letters[owners]], hashes[letters[owners]], letters


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` per hashed feature and language, ``moves`` between languages of neighbouring words."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def marginals(emitted: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``emitted`` holds exp(score) per word and language with the chains one after the other, the longest first.
    Returns word probabilities, and the scaled forward and backward messages.
    """
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    forward, backward = np.empty_like(emitted), np.ones_like(emitted)
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")  # chains longer than each step
    message = np.ones((len(lengths), emitted.shape[1]))
    for step, alive in enumerate(active):
        at = starts[:alive] + step
        message = (message[:alive] @ moves if step else message[:alive]) * emitted[at]
        message /= message.sum(1, keepdims=True)
        forward[at] = message
    message = np.ones((0, emitted.shape[1]))
    for step in range(len(active) - 1, 0, -1):
        alive = active[step]
        message = np.concatenate([message, np.ones((alive - len(message), emitted.shape[1]))])
        at = starts[:alive] + step
        message = (message * emitted[at]) @ moves.T
        message /= message.sum(1, keepdims=True)
        backward[at - 1] = message
    both = forward * backward
    return both / both.sum(1, keepdims=True), forward, backward


def fit_languages(texts: list[bytes], langs: list[str], seed: int = 5) -> LanguageModel:
    """Maximum likelihood with a small penalty, by full-batch gradient steps with adaptive sizes."""
    languages = sorted(set(langs))
    codes = {name: i for i, name in enumerate(languages)}
    count = len(languages)
    lines = [(line.split(), codes[lang]) for text, lang in zip(texts, langs) for line in text.split(b"\n")]
    np.random.default_rng(seed).shuffle(lines := [x for x in lines if x[0]])
    words = [w for line, _ in lines for w in line]
    labels = np.repeat([c for _, c in lines], [len(line) for line, _ in lines]).astype(int)
    size = len(words) // CHAIN * CHAIN or len(words)
    known: dict[bytes, int] = {}
    row = np.array([known.setdefault(w, len(known)) for w in words[:size]], int)
    labels, lengths = labels[:size], np.full(max(size // CHAIN, 1), min(CHAIN, size))
    owner, column, _ = features(list(known))

    weights, moves = np.zeros((HASHED, count)), np.eye(count) * 2
    goal = np.eye(count)[labels]
    inner = np.arange(size) % lengths[0] > 0
    pairs = np.zeros((count, count))
    np.add.at(pairs, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)
    moments = [np.zeros_like(x) for x in (weights, weights, moves, moves)]
    for step in range(1, STEPS + 1):
        per_word = np.column_stack([np.bincount(owner, weights[column, c], len(known)) for c in range(count)])
        emitted = np.exp(per_word - per_word.max(1, keepdims=True, initial=-np.inf))[row] + 1e-30
        chance, forward, backward = marginals(emitted, lengths, np.exp(moves))
        error = np.column_stack([np.bincount(row, (goal - chance)[:, c], len(known)) for c in range(count)])
        slope = np.column_stack([np.bincount(column, error[owner, c], HASHED) for c in range(count)]) / size - 1e-6 * weights
        after = (emitted * backward)[1:][inner[1:]]
        before = forward[:-1][inner[1:]]
        norm = np.einsum("ni,ij,nj->n", before, np.exp(moves), after)
        expected = np.einsum("ni,nj->ij", before / norm[:, None], after) * np.exp(moves)
        for k, (value, gradient) in enumerate(((weights, slope), (moves, (pairs - expected) / size))):
            first, second = moments[2 * k], moments[2 * k + 1]
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            value += 0.15 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, weights, moves)


class Labeller:
    """Labels batches of texts and remembers the scores of words seen before."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.words: dict[bytes, int] = {}
        self.scores = np.empty((0, len(self.model.languages) + 1))

    def learn(self, words: list[bytes]) -> None:
        """Remember exp(score) per language, and 1 if the word has letters."""
        owner, column, letters = features(words)
        total = np.column_stack([np.bincount(owner, w, len(words)) for w in self.model.weights[column].T])
        total = np.exp(np.maximum(total - total.max(1, keepdims=True), -60))
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.scores = np.concatenate([self.scores, np.column_stack([total, letters])])

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over a text's words with letters; zeros without such words."""
        split = [t.split() for t in texts]
        lengths = np.array([len(w) for w in split], int)
        order = np.argsort(-lengths, kind="stable")
        flat = [w for i in order for w in split[i]]
        if len(self.words) > CACHED_WORDS:
            self.forget()
        if new := list(set(flat).difference(self.words)):
            self.learn(new)
        table = self.scores[np.fromiter(map(self.words.__getitem__, flat), int, len(flat))]
        shares = np.zeros((len(texts), len(self.model.languages)))
        filled = order[: np.count_nonzero(lengths)]
        if len(filled):
            chance = marginals(table[:, :-1], lengths[filled], np.exp(self.model.moves))[0] * table[:, -1:]
            starts = np.concatenate([[0], np.cumsum(lengths[filled])[:-1]])
            letters = np.add.reduceat(table[:, -1], starts)
            shares[filled] = np.add.reduceat(chance, starts) / np.maximum(letters, 1)[:, None]
        return shares


def chosen_texts(docs: DataFrame, per_language: int, longest: int) -> DataFrame:
    """(text, lang): about ``per_language`` labelled texts of each language, chosen by hash.

    The choice looks at languages and hashes alone and is stored; texts then meet the few chosen hashes, so no
    text is ever moved by its language.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text") <= longest)).select(
        "lang", F.xxhash64("doc_id", "text").alias("draw"), "text"
    )
    counts = stored(usable.groupBy("lang").agg(F.count("*").alias("texts")), "language-counts")
    drawn = usable.select("lang", "draw").join(counts, "lang").where(F.pmod("draw", "texts") < per_language)
    return usable.join(stored(drawn.select("lang", "draw"), "chosen-texts"), ["lang", "draw"], "left_semi").select("text", "lang")


def training_texts(docs: DataFrame, per_language: int, longest: int) -> tuple[list[bytes], list[str]]:
    """The chosen texts and their languages, none over ``longest`` characters."""
    chosen = chosen_texts(docs, per_language, longest).toArrow()
    rows = sorted(zip(chosen.column("lang").to_pylist(), text_bytes(chosen.column("text").combine_chunks())))
    return [text for _, text in rows], [lang for lang, _ in rows]


def identify_languages(docs: DataFrame, learn_from: DataFrame, per_language: int = 150, longest: int = 20_000) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (its share of the words' probability) and ``shares``.

    ``docs`` needs doc_id and text, ``learn_from`` also lang. ``per_language`` and ``longest`` bound the sample
    that the model is fitted on. Texts without letters, and all texts if nothing is labelled, are ``und`` with
    score 0. Repeated rows stay separate rows with equal results; an empty table gives an empty one.
    """
    texts, langs = training_texts(learn_from, per_language, longest)
    model = fit_languages(texts, langs) if any(t.split() for t in texts) else None
    names = model.languages if model else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model) if model else None
        for batch in batches:
            for start, stop in row_slices(text_buffers(batch.column("text"))[0], SLICE):
                part = batch.slice(start, stop - start)
                shares = labeller.shares(text_bytes(part.column("text"))) if labeller else np.zeros((stop - start, 1))
                best, score = shares.argmax(1), np.clip(shares.max(1), 0, 1)
                found = [names[b] if s > 0 else UNKNOWN for b, s in zip(best, score)]
                listed = [dict(zip(names, map(float, row))) for row in shares]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, pa.string()), pa.array(score),
                     pa.array([list(x.items()) for x in listed], pa.map_(pa.string(), pa.float64()))],
                    names=["doc_id", "lang_pred", "score", "shares"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, shares map<string,double>")
