"""Hashing all words of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

#: Bytes that are split into words at once.
PIECE = 1 << 18
#: 0 for white space and control characters, 2 for symbols, 1 for letters, digits and all bytes beyond ASCII.
KINDS = np.array([0 if c <= 32 else 1 if c > 127 or chr(c).isalnum() else 2 for c in range(256)], np.uint8)
FACTOR = 0x9E3779B97F4A7C15


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``FACTOR`` modulo 2^64, and their inverses."""
    up, down = (np.full(PIECE, base, np.uint64) for base in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(data: np.ndarray, symbols: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word in UTF-8 bytes, in order, and the byte each word starts at.

    A word is a run of letters and digits or, with ``symbols``, a run of symbols; case
    tells words apart. The hashes are polynomials of the bytes, taken for all words at
    once from running sums. Long data is cut at white space, or within a word of a
    thousand bytes and more.
    """
    up, down = _powers()
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        piece = data[at:at + PIECE]
        if at + PIECE < len(data):
            spaces = np.flatnonzero(KINDS[piece[-1000:]] == 0)
            piece = piece[:len(piece) - 1000 + spaces[-1] + 1] if len(spaces) else piece
        kinds = KINDS[piece]
        starts = np.concatenate([[0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1])
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece + np.uint64(1)) * up[:len(piece)], out=sums[1:])
        edges = sums[np.append(starts, len(piece))]
        words = kinds[starts] > 0 if symbols else kinds[starts] == 1
        marks = ((edges[1:] - edges[:-1]) * down[starts])[words]
        marks ^= marks >> np.uint64(29)
        hashes.append(marks * np.uint64(FACTOR))
        places.append(starts[words] + at)
        at += len(piece)
    return np.concatenate(hashes), np.concatenate(places)


def batches(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts side by side, a space after each: the bytes of about one piece, and where each text starts.

    A text longer than a piece comes alone, so its words never depend on its neighbours.
    """
    parts, size = [], 0
    for text in texts:
        part = (text or "").encode("utf-8", "replace") + b" "
        if parts and size + len(part) > PIECE:
            yield _joined(parts)
            parts, size = [], 0
        parts.append(part)
        size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])[:-1]
