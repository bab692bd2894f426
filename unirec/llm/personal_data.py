"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns with checks find the usual forms. A character tagger (see ``char_tagger``) finds further ones, such as a card
number with dots or an address with ``(at)``. It learns from spans that the patterns find in a bounded sample of the
documents, half of them rewritten in unusual forms, and from stretches with digits that hold no personal data.

The tagger reads overlapping windows. Where windows overlap, their scores are averaged, with more weight for the window
in whose middle a character lies, and one best label sequence is chosen over the whole stretch. What the tagger finds
must pass the checks of its kind, and must not touch text that a pattern found or the check of card numbers refused.
Those checks need a digit, an ``@`` or an address that is spelt out, as in ``name (at) host (dot) org``. Every window
with one of these is read; in the others no span could pass, so leaving them out loses none.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirec.llm.char_tagger import Tagger, character_classes
from unirec.llm.storage import small_batches, stored

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
# The tagger learns from at most this many documents, and from at most this many spans of each kind.
SAMPLE_DOCUMENTS, SAMPLE_SPANS = 20_000, 400
BATCH_WINDOWS = 1024

Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match always begins with a whole run of digits; saying so keeps the search linear in long runs.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
EVIDENCE = re.compile("[0-9@]")
# What every span has; also read by Arrow, whose expressions know ASCII words only and no possessive repeats.
NEEDED = r"(?i)[0-9@]|\bat\b\W{0,5}[a-z0-9][a-z0-9-]*(?:\.[a-z0-9]|\W{0,5}\bdot\b|\s?[(\[{]\.|\s\.\s)"
IN_SPAN = re.compile(NEEDED, re.ASCII)
WHOLE_HOST = re.compile(
    r"(?i)\bat\b\W{0,5}[a-z0-9][a-z0-9-]*+(?:(?:\.|\W{0,5}\bdot\b\W{0,5}|\s?[(\[{]\.[)\]}]\s?)[a-z0-9][a-z0-9-]*+)+", re.ASCII
)
WRITTEN_EMAIL = re.compile(r"(?i)[a-z0-9]\W*(?:@|\bat\b)\W*[a-z0-9-]+\W*(?:\.|\bdot\b)\W*[a-z0-9]")


def luhn(digits: str) -> bool:
    twice = "0246813579"
    return sum(int(d) for d in digits[-1::-2]) % 10 == -sum(int(twice[int(d)]) for d in digits[-2::-2]) % 10


def passes(kind: str, text: str) -> bool:
    """Whether the numbers of a span fit its kind."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        numbers = [n.lstrip("0") for n in re.findall("[0-9]+", text)]
        return len(numbers) == 4 and all(len(n) <= 3 and int(n or 0) <= 255 for n in numbers)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, (end := host.end())
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(found, refused) spans: what fits a pattern and its check, and what fits only the pattern.

    Shorter runs of digits than a card's fit the card pattern everywhere, also within phone numbers, and are neither.
    """
    found = [("email", *span) for span in emails(text)]
    refused = []
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        for match in pattern.finditer(text):
            if passes(kind, match.group()):
                found.append((kind, *match.span()))
            elif kind != "card" or sum(c.isdigit() for c in match.group()) >= 14:
                refused.append((kind, *match.span()))
    return found, refused


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, by start and then in the order of ``KINDS``."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def unusual_form(kind: str, text: str, draw: random.Random) -> str:
    """A span in a form that the patterns miss."""
    if kind == "email":
        at = draw.choice([" @ ", "(at)", " (at) ", "[at]", " [at] ", "@ "])
        name, host = text.split("@", 1)
        return name + at + (host.replace(".", draw.choice([" dot ", "(dot)", "[.]"])) if draw.random() < 0.4 else host)
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return draw.choice(["[.]", " . ", "(.)"]).join(re.findall("[0-9]+", text))
    cuts = [4, 8, 12] if kind == "card" else draw.choice([[3, 6], [2, 5, 8], [1, 4, 7]])
    mark = draw.choice([".", "/", "  ", " - ", "_"] if kind == "card" else [".", " ", "-", "/"])
    form = mark.join(digits[a:b] for a, b in zip([0, *cuts], [*cuts, len(digits)]))
    return draw.choice(["", "00", "("]) + form if kind == "phone" else form


def examples(text: str, seed: int) -> Iterator[tuple[str, str, str, str]]:
    """(kind, text before, span, text after) around each span found, kind '' around other digits."""
    found, refused = pattern_spans(text)
    taken = [(a, b) for _, a, b in found + refused]
    for kind, a, b in found:
        if sum(x < b and a < y for x, y in taken) == 1:
            yield kind, text[max(0, a - WINDOW) : a], text[a:b], text[b : b + WINDOW]
    other = [m.start() for m in EVIDENCE.finditer(text) if not any(x <= m.start() < y for x, y in taken)] if len(taken) < 1000 else []
    if other:
        a = other[seed % len(other)]
        yield "", text[max(0, a - WINDOW) : a], "", text[a : a + WINDOW]


def fit_tagger(found: list[tuple[str, str, str, str]], seed: int = 0) -> Tagger | None:
    """A tagger for rows of ``examples``, each used as it is and in an unusual form; None if no row has a span."""
    if not any(kind for kind, *_ in found):
        return None
    draw = random.Random(seed)
    texts, labels = [], []
    for kind, before, span, after in found:
        for form in [span, unusual_form(kind, span, draw)] if kind else [""]:
            # Other personal data nearby would count as none.
            before_, after_ = (re.sub(r"\S*[0-9@]\S*", "x", part) if kind else part for part in (before, after))
            shift = draw.randrange(max(1, WINDOW - len(form)))
            head = before_[len(before_) - shift :] if shift else ""
            text = (head + form + after_)[:WINDOW].ljust(WINDOW)
            label = np.zeros(WINDOW, np.int64)
            if kind:
                first = 2 * KINDS.index(kind) + 1
                label[len(head) : len(head) + len(form)] = first + 1
                label[len(head)] = first
            texts.append(character_classes(text))
            labels.append(label)
    return Tagger(len(KINDS), seed).fit(np.stack(texts), np.stack(labels))


def window_starts(text: str) -> np.ndarray:
    """Starts of all windows in which a span could pass its checks."""
    points = np.fromiter((m.start() for m in IN_SPAN.finditer(text)), np.int64)
    last = max(0, -(-(len(text) - WINDOW) // STRIDE))
    slots = np.unique(np.concatenate([points // STRIDE, np.maximum(points // STRIDE - 1, 0)]))
    return np.unique(np.minimum(slots, last)) * STRIDE


def stretches(text: str, starts: np.ndarray, scores: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(start, scores) of each stretch of overlapping windows; ``scores`` is (window, step, label)."""
    near_middle = (1 + np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])).astype(np.float32)[:, None]
    out = []
    for part in np.split(np.arange(len(starts)), np.nonzero(np.diff(starts) > STRIDE)[0] + 1):
        first = int(starts[part[0]])
        total = np.zeros((int(starts[part[-1]]) + WINDOW - first, scores.shape[2]), np.float32)
        weight = np.zeros((len(total), 1), np.float32)
        for i in part:
            at = int(starts[i]) - first
            total[at : at + WINDOW] += near_middle * scores[i]
            weight[at : at + WINDOW] += near_middle
        out.append((first, (total / weight)[: len(text) - first]))
    return out


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger alone finds in each text."""
    starts = [window_starts(text) for text in texts]
    windows = [character_classes(text[s : s + WINDOW].ljust(WINDOW)) for text, some in zip(texts, starts) for s in some]
    if not windows:
        return [[] for _ in texts]
    scores = np.concatenate([
        tagger.scores(np.stack(windows[i : i + BATCH_WINDOWS], 1)).swapaxes(0, 1) for i in range(0, len(windows), BATCH_WINDOWS)
    ])
    parts, at = [], 0
    for n, some in enumerate(starts):
        if len(some):
            parts += [(n, *stretch) for stretch in stretches(texts[n], some, scores[at : at + len(some)])]
        at += len(some)
    out: list[list[Span]] = [[] for _ in texts]
    for (n, first, _), labels in zip(parts, tagger.best_labels([s for *_, s in parts])):
        for begin in np.nonzero(labels % 2 == 1)[0]:
            end = begin + 1
            while end < len(labels) and labels[end] == labels[begin] + 1:
                end += 1
            out[n].append((KINDS[labels[begin] // 2], first + int(begin), first + int(end)))
    return out


def whole_address(text: str, start: int, end: int, floor: int) -> tuple[int, int]:
    """A tagged address, if it is spelt out, with the rest of its first word from ``floor`` on and its whole host."""
    host = WHOLE_HOST.search(text, start, end + WINDOW)
    if not host or host.start() >= end:
        return start, end
    while start > floor and text[start] in LOCAL and text[start - 1] in LOCAL:
        start -= 1
    return start, max(end, host.end())


def all_spans(text: str, tagged: list[Span]) -> tuple[list[Span], list[Span]]:
    """(spans of the patterns, these and the tagged ones that pass their checks and touch no text already judged).

    Numbers that cannot be an IP address may still be a phone number; a refused card number stays refused.
    """
    found, refused = pattern_spans(text)
    judged = found + [span for span in refused if span[0] != "ip"]
    out, before = list(found), 0
    for kind, a, b in tagged:
        while a < b and text[b - 1] in " .,;:!?\n":
            b -= 1
        if kind == "email" and a < b:
            a, b = whole_address(text, a, b, before)
        before = max(before, b)
        body = text[a:b]
        if not IN_SPAN.search(body) or any(x < b and a < y for _, x, y in judged):
            continue
        if kind == "email":
            kind = kind if WRITTEN_EMAIL.search(body) else None
        else:
            kind = next((k for k in (kind, "phone") if passes(k, body)), None)
        if kind:
            out.append((kind, a, b))
    return found, out


def sampled_examples(docs: DataFrame) -> list[tuple[str, str, str, str]]:
    """Up to ``SAMPLE_SPANS`` rows of ``examples`` for each kind, from at most about ``SAMPLE_DOCUMENTS`` documents."""
    parts = 1 << 30
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    draw = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.substring("text", 1, 100)))
    chosen = docs.select("text", draw.alias("draw")).where(F.pmod("draw", F.lit(parts)) < int(share * parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (abs(seed) % 1_000_003 + n, *row)
                for text, seed in zip(batch.column("text").to_pylist(), batch.column("draw").to_pylist()) if text and EVIDENCE.search(text)
                for n, row in zip(range(20), examples(text, abs(seed)))
            ]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])], names=["draw", "kind", "before", "span", "after"])

    rows = stored(chosen.mapInArrow(run, "draw long, kind string, before string, span string, after string"), "labelled-spans")
    found = []
    for kind in ("", *KINDS):
        few = rows.where(F.col("kind") == kind).distinct().orderBy("draw", "before", "span", "after").limit(SAMPLE_SPANS)
        found += [tuple(r) for r in few.select("kind", "before", "span", "after").collect()]
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    ``docs`` needs doc_id and text. The counts and ``base_sha256``, a digest of their joined spans, cover what the
    patterns find; ``spans`` also has what the tagger adds, as ``kind:start:end`` in characters. Null and empty texts
    have no spans. Every row is judged on its own, so repeated rows have equal results. With no span to learn from,
    there is no tagger and only the patterns count. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    tagger = fit_tagger(sampled_examples(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = pc.fill_null(pc.match_substring_regex(batch.column("text"), NEEDED), False).to_pylist()
            texts = [t for t, yes in zip(batch.column("text").to_pylist(), likely) if yes]
            tagged = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
            rest = iter([all_spans(text, more) for text, more in zip(texts, tagged)])
            rows = [next(rest) if yes else ([], []) for yes in likely]
            counts = [pa.array([sum(k == kind for k, *_ in found) for found, _ in rows], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *counts,
                pa.array([hashlib.sha256(joined(found).encode()).hexdigest() for found, _ in rows]),
                pa.array([joined(spans) for _, spans in rows], pa.string()),
            ], names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = dict(docs.dtypes)["doc_id"]
    with small_batches(docs.sparkSession):
        return stored(docs.mapInArrow(run, f"doc_id {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string"), "personal-data")
