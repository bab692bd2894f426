"""Byte-level helpers for whole texts: words, per-document counts and columnar access to Arrow text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return,
which is what ``bytes.split()`` returns; other Unicode spaces belong to words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))

PROFILE = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_lower", "n_digits", "n_bangs", "n_stops", "n_distinct_words", "n_wide",
)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null becomes empty."""
    return pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a text column without copying its rows; null becomes empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return off, np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def row_slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most`` bytes; a longer text forms a range of its own."""
    start, n = 0, len(offsets) - 1
    while start < n:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, min(stop, n)
        start = stop


def count_of(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a ``width``-word window found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def profile(text: bytes) -> tuple[int, ...]:
    """The counts named in ``PROFILE`` for one whole text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (
        len(words),
        len(text.translate(None, SPACES + _CONTINUATION)),
        count_of(text, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        count_of(text, _UPPER),
        count_of(text, _LOWER),
        count_of(text, b"0123456789"),
        text.count(b"!"),
        count_of(text, b".,;:?"),
        len(set(words)),
        count_of(text, bytes(range(0xC0, 256))),
    )
