"""Texts as sequences of their distinct pieces, for encoders that work word by word.

Byte-level vocabularies start a new word at every space before a visible character,
so each such piece encodes alike wherever it stands. A batch has far fewer distinct
pieces than pieces; each is encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How byte-level vocabularies cut texts into words: contractions, letters, digits, other signs, white space.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A space that no visible character follows does not start a word; texts with one stay whole.
LOOSE_SPACE = " ([\\s\\x0b\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]|$)"
BATCH_BYTES = 4 << 20


class Pieces:
    """Distinct ``strings`` of some texts, and each text as places in them."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, LOOSE_SPACE)
        self.order = np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable")
        split = pc.split_pattern(texts.filter(pc.invert(whole)), " ")
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        encoded = split.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().copy()
        known = encoded.dictionary.to_pylist()
        # The first piece of a text has no space before it.
        first = [known[i] for i in codes[bounds[:-1]]] + texts.filter(whole).to_pylist()
        codes[bounds[:-1]] = len(known) + np.arange(len(lengths))
        self.strings = [" " + piece for piece in known] + first
        alone = np.arange(len(known) + len(lengths), len(self.strings))
        self.codes = np.concatenate([codes, alone])
        self.bounds = np.concatenate([bounds, bounds[-1] + 1 + np.arange(len(alone))])

    def words(self) -> list[list[str]]:
        """The words of each string. Most strings are one word of letters; only the others need the pattern."""
        return [[x] if x[x[:1] == " " :].isalpha() else PATTERN.findall(x) for x in self.strings]

    def join(self, values: list[bytes]) -> list[bytes]:
        """For each text, the values of its pieces in a row."""
        parts = np.array([*values, b""], dtype=object)[self.codes].tolist()
        joined = [b""] * len(self.order)
        for text, start, end in zip(self.order.tolist(), self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            joined[text] = b"".join(parts[start:end])
        return joined


def slices(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``size`` bytes, a longer text alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(start, end - start)
        start = end
