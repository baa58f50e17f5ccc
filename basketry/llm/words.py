"""Words of whole texts as NumPy arrays, for tasks that work on Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts are UTF-8; every byte of a multi-byte character counts as a word byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in runs of about this many bytes, so that the arrays of
# one run (eight bytes for each byte of text) stay small whatever the batch holds.
RUN_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_KEYS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection for each seed)."""
    out = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % 2**64)
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


class _Powers:
    """Powers of an odd base modulo 2**64, extended to the longest run seen."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            grown = np.full(max(n, 2 * RUN_BYTES), self.base, dtype=np.uint64)
            grown[0] = 1
            self.values = np.multiply.accumulate(grown)
        return self.values[:n]


_POWERS, _INVERSE_POWERS = _Powers(_BASE), _Powers(_INVERSE)


@dataclass
class Words:
    """Words of several texts: byte ``starts`` and ``ends`` in ``buffer``, and a hash of each.

    Words ``bounds[i]`` to ``bounds[i + 1]`` belong to text ``i``, whose first byte is ``text_starts[i]``.
    """

    buffer: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def per_text(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sum of ``values`` between consecutive ``bounds``."""
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each of ``starts`` up to its end; equal strings have equal hashes."""
        return mix((self.sums[ends - 1] - self.sums[starts - 1]) * _INVERSE_POWERS.upto(len(self.buffer))[starts])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text number and first word of each run of ``width`` words that lies within one text."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        sums = self.hashes[:n].copy()
        for k in range(1, width):
            sums *= _BASE
            sums += self.hashes[k : n + k]
        text = np.repeat(np.arange(len(self.counts)), self.counts)
        whole = np.flatnonzero(text[:n] == text[width - 1 :])
        return mix(sums[whole]), text[whole], whole


def find_words(texts: list[bytes], lower: bool = False) -> Words:
    """The words of ``texts``; ``lower`` turns A-Z into a-z first."""
    joined = b" " + b" ".join(texts) + b" "
    buffer = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    space = _SPACE[buffer]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = _BYTE_KEYS[buffer]
    sums *= _POWERS.upto(len(buffer))
    np.cumsum(sums, out=sums)
    words = Words(buffer, text_starts[:-1], starts, ends, np.searchsorted(starts, text_starts), sums, np.zeros(0, np.uint64))
    words.hashes = words.span_hashes(starts, ends)
    return words


def text_runs(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a column of texts (NULL: empty) into runs of about RUN_BYTES; yields the first row and the texts."""
    first, run, size = 0, [], 0
    for i, text in enumerate(column.cast(pa.large_binary())):
        raw = text.as_py() or b""
        if run and size + len(raw) > RUN_BYTES:
            yield first, run
            first, run, size = i, [], 0
        run.append(raw)
        size += len(raw)
    if run:
        yield first, run


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text, sorted, one after another, and the bounds of each set.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, text, _ = words.windows(width)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    whole = []
    for i in short:
        part = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        whole.append(mix((part * _POWERS.upto(width)[: len(part)]).sum(keepdims=True), seed=len(part))[0])
    hashes = np.concatenate([hashes, np.array(whole, dtype=np.uint64)])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(words.counts) + 1))
