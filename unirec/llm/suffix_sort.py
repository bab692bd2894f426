"""Deep-shallow sorting of suffixes that are cut to a fixed length.

Multikey quicksort orders the suffixes by eight bytes at a time, splitting only groups that still tie, down to a
shallow depth. What then shares a prefix that long usually shares much more, so further key by key steps would be
wasted: a blind trie orders each remaining group instead. It descends by branching bits alone and compares whole
strings once per insertion.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 24


def blind_order(keys: list[int]) -> list[int]:
    """Positions of distinct integers in ascending order, by a blind trie over their bits."""
    root: list | int = 0  # a leaf is a position, an inner node [bit, lower, higher]
    for new in range(1, len(keys)):
        key, node = keys[new], root
        while type(node) is list:
            node = node[1 + (key >> node[0] & 1)]
        bit = (key ^ keys[node]).bit_length() - 1
        parent, side, node = None, 0, root
        while type(node) is list and node[0] > bit:
            parent, side = node, 1 + (key >> node[0] & 1)
            node = node[side]
        fresh = [bit, node, new] if key >> bit & 1 else [bit, new, node]
        if parent is None:
            root = fresh
        else:
            parent[side] = fresh
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if type(node) is list:
            stack += (node[2], node[1])
        else:
            order.append(node)
    return order


def deep_shallow_sort(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared) of the rows of a byte matrix: the sorted order, and the length of the prefix that each
    sorted row shares with the one before it (0 for the first). Equal rows stay next to each other.
    """
    count, width = rows.shape
    padded = np.zeros((count, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = rows
    keys = padded.view(">u8").astype(np.uint64)
    order, tied = np.arange(count), np.zeros(count, int)  # rows with the same number in `tied` are not yet told apart
    for column in keys.T[: SHALLOW // 8]:
        again = np.bincount(tied, minlength=count)[tied] > 1
        part = order[again]
        order[again] = part[np.lexsort((column[part], tied[again]))]
        new = np.ones(count, bool)
        new[1:] = (tied[1:] != tied[:-1]) | (again[1:] & (column[order[1:]] != column[order[:-1]]))
        tied = np.cumsum(new) - 1
    starts = np.nonzero(np.diff(tied, prepend=-1))[0]
    sizes = np.diff(np.append(starts, count))
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        group = order[start : start + size]
        same: dict[bytes, list[int]] = {}
        for row in group.tolist():
            same.setdefault(rows[row, SHALLOW:].tobytes(), []).append(row)
        if len(same) > 1:
            texts = list(same)
            ranked = blind_order([int.from_bytes(t, "big") for t in texts])
            order[start : start + size] = [row for i in ranked for row in same[texts[i]]]
    ordered = rows[order]
    differs = np.ones((count, width + 1), bool)
    differs[1:, :width] = ordered[1:] != ordered[:-1]
    shared = differs.argmax(1)
    shared[:1] = 0
    return order, shared
