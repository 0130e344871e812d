"""Splitting many texts into words at once and numbering the different words, in numpy and Arrow."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE, BREAK = 32, 10


def byte_table(lower: bool = True, spaces: bytes = b" \t", breaks: bytes = b"\n\r") -> bytes:
    """A table for ``bytes.translate`` that turns all ``spaces`` into one kind of space and all ``breaks`` into line feeds."""
    table = bytearray(range(256))
    if lower:
        table[ord("A"):ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
    for byte in spaces:
        table[byte] = SPACE
    for byte in breaks:
        table[byte] = BREAK
    return bytes(table)


def join_texts(texts: Iterable[str | None]) -> tuple[bytes, np.ndarray]:
    """All texts as UTF-8, a line feed after each, and the byte each starts at. A null text is empty."""
    parts = [(text or "").encode("utf-8", "replace") for text in texts]
    return b"\n".join([*parts, b""]), np.cumsum([0, *(len(part) + 1 for part in parts)])[:-1]


@dataclass
class Words:
    """The words of some bytes in order."""

    #: Position of each word in ``vocabulary``.
    ids: np.ndarray
    #: The different words, as UTF-8.
    vocabulary: pa.Array
    #: The byte each word starts at.
    starts: np.ndarray
    #: How many breaks come before each word; neighbours with the same number stand in one piece.
    pieces: np.ndarray


def split_words(data: bytes) -> Words:
    """Words are the runs of bytes between spaces and breaks; words are told apart exactly, not by a hash."""
    taken = np.frombuffer(data, np.uint8)
    inside = (taken != SPACE) & (taken != BREAK)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(taken[inside])]).dictionary_encode()
    return Words(words.indices.to_numpy(), words.dictionary, starts, np.searchsorted(np.flatnonzero(taken == BREAK), starts))
