"""Words and hashes of whole texts, for the tasks that work on many texts at once.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  Hashes are polynomial (Rabin-Karp) over 64-bit integers,
so the hash of a longer sequence is combined from the hashes of its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
SEGMENT = 1 << 16
PIECE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(SEGMENT, BASE)]), dtype=np.uint64)
INVERSES = np.cumprod(np.concatenate([[np.uint64(1)], np.full(SEGMENT, np.uint64(pow(int(BASE), -1, 2**64)))]),
                      dtype=np.uint64)


@dataclass
class Words:
    """The words of several texts in one buffer: byte ranges, and the text each belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word; equal words have equal hashes in every task."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            base = self.starts[at]
            stop = int(np.searchsorted(self.ends, base + SEGMENT, side="right"))
            if stop == at:  # one word longer than a segment
                digest = hashlib.blake2b(self.data[base:self.ends[at]].tobytes(), digest_size=8).digest()
                out[at] = int.from_bytes(digest, "little")
                at += 1
                continue
            values = BYTE_VALUE[self.data[base:self.ends[stop - 1]]]
            values *= POWERS[:len(values)]
            sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
            first, last = self.starts[at:stop] - base, self.ends[at:stop] - base
            out[at:stop] = (sums[last] - sums[first]) * INVERSES[first]
            at = stop
        return mix(out)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` consecutive words inside one text."""
        count = len(hashes) - size + 1
        if count <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        rolled = np.zeros(count, dtype=np.uint64)
        for i in range(size):
            rolled *= BASE
            rolled += hashes[i:count + i]
        inside = np.flatnonzero(self.text[:count] == self.text[size - 1:])
        return mix(rolled[inside]), inside


def pieces(rows: pa.RecordBatch | pa.Table, text_col: str) -> Iterator[pa.RecordBatch | pa.Table]:
    """All rows, a few MB of text at a time; a longer text comes alone and whole."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(rows[text_col]), 0), dtype=np.int64)
    piece = (np.cumsum(sizes) - sizes // 2) // PIECE_BYTES
    edges = np.flatnonzero(np.diff(piece, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        yield rows.slice(a, b - a)


def utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts as UTF-8 bytes, a null as an empty text."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def find_words(texts: list[bytes]) -> Words:
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[data].view(np.int8), prepend=np.int8(1)))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(offsets, starts, side="right") - 1
    return Words(data, starts, ends, text)
