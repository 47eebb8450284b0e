"""Strings that occur twice in a batch of text, by two-stage suffix sorting."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` (bytes) in the order of the ``depth`` bytes from there on.

    Only suffixes smaller than their successor are sorted directly.  The others
    follow by scanning the buckets of equal first bytes upwards: every suffix
    in a finished bucket puts the one that starts a byte earlier, if its first
    byte is larger, next in line in that byte's bucket.
    """
    n = len(text)
    differs = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    next_change = differs[np.searchsorted(differs, np.arange(n))]
    after = np.append(text, 0)[next_change + 1]
    rises = after > text  # up to the next other byte, so a run of equal bytes rises or falls as one
    readable = text.tobytes().decode("latin-1")
    direct = np.array(sorted(np.flatnonzero(rises).tolist(), key=lambda i: readable[i:i + depth]), np.int64)
    edges = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        falling = [np.concatenate(waiting[byte])] if waiting[byte] else []
        while falling and len(falling[-1]):  # runs of this byte, shorter ones first
            before = falling[-1] - 1
            falling.append(before[(before >= 0) & (text[before] == byte)])
        bucket = np.concatenate([*falling, direct[edges[byte]:edges[byte + 1]]]).astype(np.int64)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        firsts, at = np.unique(text[before], return_index=True)
        for first, group in zip(firsts, np.split(before, at[1:])):
            waiting[first].append(group)
        order.append(bucket)
    return np.concatenate(order)


def repeated_strings(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece of UTF-8 text, where strings of ``length`` bytes start that start elsewhere too."""
    ends = np.cumsum([len(p) + 1 for p in pieces])
    joined = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8) + np.uint8(1)  # UTF-8 has no 0xff: now 0 parts pieces
    order = suffix_order(joined, length)
    room = ends[np.searchsorted(ends, order, side="right")] - 1 - order >= length
    words = np.lib.stride_tricks.as_strided(np.append(joined, np.zeros(8, np.uint8)), (len(joined), 8), (1, 1))
    same = np.flatnonzero(room[1:] & room[:-1])
    for at in [*range(0, length - 8, 8), length - 8]:  # the common prefix of neighbours, as far as it matters
        same = same[(words[order[same] + at] == words[order[same + 1] + at]).all(axis=1)]
    found = np.zeros(len(joined), bool)
    found[order[same]] = found[order[same + 1]] = True
    return [np.flatnonzero(part) for part in np.split(found, ends[:-1])]
