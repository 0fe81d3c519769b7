"""Word spans and rolling hashes over whole Arrow batches of texts.

Every text of a batch lies in one byte buffer, so finding words and hashing them
costs a few NumPy passes over that buffer and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in blocks of about this many bytes; one longer text is a block of its own.
BLOCK_BYTES = 1 << 19

_GENERATOR = np.random.Generator(np.random.PCG64(20_240_517))
#: One random odd 64-bit value per byte value.
BYTE_CODES = _GENERATOR.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
#: Multipliers of the words of an n-gram, by position.
GRAM_CODES = _GENERATOR.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


def byte_class(outside: str) -> np.ndarray:
    """Truth table over byte values: all bytes are inside the class but those of ``outside`` (ASCII)."""
    table = np.ones(256, dtype=bool)
    table[list(outside.encode("ascii"))] = False
    return table


WHITE = " \t\n\x0b\x0c\r"
#: Words separated by ASCII white space.
SPACED = byte_class(WHITE)
#: Words of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class("".join(chr(i) for i in range(128) if not chr(i).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Prefixes:
    """Rabin-Karp fingerprints of any runs of consecutive items, from one polynomial over all of them modulo 2**64."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _powers(BASE, len(codes) + 1)[:-1], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each run, equal for equal runs wherever they lie."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers(INVERSE, len(self.sums))[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Texts ``first .. first + len(bounds) - 2`` of a batch: their bytes, and each text's bounds in them."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index within the block of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of true bytes, never crossing from one text to the next."""
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.bounds] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span, equal for equal spans wherever they lie."""
        return Prefixes(codes[self.data]).hashes(starts, ends)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64; tables for ordinary blocks are kept, longer ones are made when needed."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if n <= 2 * BLOCK_BYTES:
            _POWERS[int(base)] = known
    return known[:n]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a batch in order, a null as an empty text, in blocks of about ``block_bytes``."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1)
        last = min(last, len(texts))
        yield Block(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def grams(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``n`` consecutive words of one text, and the index of its first word."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out += words[i : i + count] * GRAM_CODES[i]
    at = np.flatnonzero(owner[:count] == owner[n - 1 :])
    return mix(out[at]), at


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Truth value for each of ``n`` words: lies in one of the windows of ``length`` words at ``starts``."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:-1]) > 0


def per_text(owner: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Number of items, or the sum of their whole-number weights, by owning text."""
    return np.bincount(owner, weights=weights, minlength=n).astype(np.int64)
