"""Training texts for infilling: a document's middle is moved to its end, behind marks.

A text consists of units: a word with the white space before it, and white space
at the very end. Two cuts between units give a prefix, a middle and a suffix.
The cuts are drawn from the document's id, so reruns agree.

The bytes of a run of texts are sorted into classes (word, end of word, white
space; first or further byte of a character), and a wavelet matrix of the classes
counts any of them up to any place. Sums of such counts give the units and the
characters before a place, and bisection on them finds the place of a cut.

NULL texts count as empty. Empty texts, and texts that hold a mark, stay as they
are. A NULL id draws like an empty one. Repeated rows give repeated results. Only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import text_runs

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPLIT_PERCENT = 50  # texts that are rearranged at all
SUFFIX_FIRST_PERCENT = 80  # of those, texts whose suffix comes before the prefix
SEED = 42

# Classes of bytes: the lowest bit marks the first byte of a character.
WORD, WORD_START, END, END_START, SPACE = 0, 1, 2, 3, 5
UNIT_ENDS = (END, END_START)
CHARACTERS = (WORD_START, END_START, SPACE)
CLASS_BITS = 3


class Bits:
    """A row of bits that counts its ones up to any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, places: np.ndarray) -> np.ndarray:
        """Ones before each of ``places``."""
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Counts of any symbol up to any place, from one row of bits for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of ``places``."""
        ends = np.append(places, 0)  # the last one follows the first place through the levels
        for bit, row, zeros in self.levels:
            ones = row.ones(ends)
            ends = zeros + ones if symbol >> bit & 1 else ends - ones
        return ends[:-1] - ends[-1]

    def count(self, symbols: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        """How many of ``symbols`` occur before each of ``places``."""
        return sum(self.rank(s, places) for s in symbols)


class Units:
    """The units and characters of several texts."""

    def __init__(self, texts: list[bytes]):
        buffer = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        space = (buffer == 32) | ((buffer >= 9) & (buffer <= 13))
        classes = np.where(space, SPACE, (buffer & 0xC0 != 0x80).astype(np.uint8))
        classes[:-1][~space[:-1] & space[1:]] |= END
        self.matrix = WaveletMatrix(classes, CLASS_BITS)
        self.before = self.matrix.count(UNIT_ENDS, self.starts)
        self.words = self.matrix.count(UNIT_ENDS, self.ends) - self.before
        self.counts = self.words + ((lengths > 0) & space[self.ends - 1])

    def cut(self, text: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The place after the first ``units`` units of each ``text``, by bisection."""
        low, high = self.starts[text].copy(), self.ends[text].copy()
        wanted = self.before[text] + units
        whole = units > self.words[text]  # the last unit is white space alone
        low[whole] = high[whole]
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.matrix.count(UNIT_ENDS, middle) >= wanted
            high = np.where(enough, middle, high)
            low = np.where(enough, low, np.minimum(middle + 1, high))
        return low

    def characters(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.matrix.count(CHARACTERS, last) - self.matrix.count(CHARACTERS, first)


def _draws(doc_id: int | None, seed: int) -> np.ndarray:
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    return np.frombuffer(hashlib.sha256(key.encode()).digest()[:16], dtype=">u4").astype(np.int64)


def _rearranger(split_percent: int, suffix_first_percent: int, seed: int):
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_runs(batch.column("text")):
                ids = batch.column("doc_id").slice(first, len(texts))
                units = Units(texts)
                draws = np.array([_draws(i, seed) for i in ids.to_pylist()])
                split = (draws[:, 2] % 100 < split_percent) & (units.ends > units.starts)
                split = np.array([i for i in np.flatnonzero(split) if not any(m in texts[i] for m in marks)], dtype=np.int64)
                cuts = np.sort(draws[split, :2] % (units.counts[split, None] + 1), axis=1)
                starts = units.starts[split]
                places = [units.cut(split, cuts[:, i]) for i in (0, 1)]
                forms, outputs = ["plain"] * len(texts), list(texts)
                for i, a, b, draw in zip(split.tolist(), *(p - starts for p in places), draws[split, 3].tolist(), strict=True):
                    prefix, middle, suffix = texts[i][:a], texts[i][a:b], texts[i][b:]
                    if draw % 100 < suffix_first_percent:
                        forms[i], parts = "spm", (marks[1], suffix, marks[0], prefix)
                    else:
                        forms[i], parts = "psm", (marks[0], prefix, marks[1], suffix)
                    outputs[i] = b"".join([*parts, marks[2], middle])
                sizes, known = np.zeros((2, len(texts)), dtype=np.int64), np.ones(len(texts), dtype=bool)
                known[split] = False
                sizes[0, split], sizes[1, split] = units.characters(starts, places[0]), units.characters(*places)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.cast(pa.int64()),
                        pa.array(units.counts, pa.int64()),
                        pa.array(forms, pa.string()),
                        *(pa.array(s, pa.int64(), mask=known) for s in sizes),
                        pa.array(outputs, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return rearrange


def fill_in_middle(
    docs: DataFrame, split_percent: int = SPLIT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Every document as a training text (``output``), with its number of units ``n`` and its ``form``.

    ``psm`` holds prefix, suffix and middle, each behind its mark; ``spm`` begins
    with the suffix; ``plain`` is the text itself. The characters of prefix and
    middle are NULL for plain ones.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text").mapInArrow(_rearranger(split_percent, suffix_first_percent, seed), schema)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of a training text."""
    # No mark can arise where a mark and a part of the text meet, since marks begin with the only "<" they hold.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    in_order = F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.coalesce(in_order, F.col(output))
