"""What each filter of a chain removes, alone, in any order, and as its fair share.

Whether a document fails a filter doesn't depend on the other filters. So the
documents that any set of filters removes can be counted for every set at once,
and removing is a cooperative game of the filters. Its Hart-Mas-Colell potential
is built up from small sets to large ones. A filter's Shapley value is the
potential of all filters less that of all the others, and the steps of every
order are differences between the counts of two sets.

Spark counts documents by part and by the filters they fail. That leaves at most
32 rows a part for the game, whatever the number of documents.

NULL texts count as empty, and NULL parts as ''. Of equal texts, the one with the
least id is the original (NULL ids last); others are copies, also where a row is
repeated. Without documents there are no parts. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.runtime import cut_lineage

FILTERS = "ABCDE"
COPY_FILTER = 4  # place of the filter that needs the whole table
MEASURES = ["documents", "good", "toxic"]

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> Column:
    """Filters that a text fails by itself, one bit each: A few words, B repeated words, C capitals, D symbols."""
    words = F.filter(F.split(text, _WHITE_SPACE), lambda w: w != "")
    few = F.size(words) < 200
    repeated = 100 * F.size(F.array_distinct(words)) < 50 * F.size(words)
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text)
    symbols = text.rlike("[#$%&*|]")
    return sum((fails.cast("int") * 2**i for i, fails in enumerate([few, repeated, capitals, symbols])), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` by the filters they ``fail``, with how many of them are good and toxic.

    Copies are found without comparing or joining documents: equal texts are
    counted together, and the original is then moved to those that aren't copies.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), text_failures(text).alias("fails"))
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("int").alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))))
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kind = F.struct("part", "good", "toxic")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", kind.alias("kind"))
    equal = marked.groupBy("digest", "fails", "part", "good", "toxic").agg(F.count("*").alias("n"), F.min(order).alias("first"))
    equal = cut_lineage(equal, "equal-texts")
    copy = F.lit(2**COPY_FILTER)
    copies = equal.select(F.struct("part", "good", "toxic").alias("kind"), "n", (F.col("fails") + copy).alias("fails"))
    originals = equal.groupBy("digest", "fails").agg(F.min("first")["kind"].alias("kind"))
    moves = F.array(F.struct(F.lit(1).alias("n"), F.col("fails").alias("fails")), F.struct(F.lit(-1).alias("n"), (F.col("fails") + copy).alias("fails")))
    moved = originals.select("kind", F.explode(moves).alias("move")).select("kind", F.col("move.n").cast("long").alias("n"), "move.fails")
    counted = copies.unionByName(moved).select("kind.*", "n", "fails")
    sums = [F.sum("n").alias("documents"), *(F.sum(F.col("n") * F.col(m)).alias(m) for m in ("good", "toxic"))]
    return counted.groupBy("part", "fails").agg(*sums).filter("documents > 0")


def removed_by(counts: np.ndarray) -> np.ndarray:
    """Documents that each set of filters removes, from documents by the set they fail (last axis)."""
    sets = np.arange(counts.shape[-1])
    return counts @ (sets[:, None] & sets != 0)


def potentials(removed: np.ndarray) -> np.ndarray:
    """Hart-Mas-Colell potential of every set of filters, times the factorial of all filters, which makes it whole."""
    filters = removed.shape[-1].bit_length() - 1
    potential = np.zeros_like(removed)
    for members in range(1, removed.shape[-1]):
        without = [members ^ 1 << i for i in range(filters) if members >> i & 1]
        potential[..., members] = (removed[..., members] * factorial(filters) + potential[..., without].sum(axis=-1)) // len(without)
    return potential


def _steps(filters: str):
    orders = list(permutations(range(len(filters))))
    own = np.array(orders)  # the filter of each order's step
    after = np.cumsum(1 << own, axis=1)  # and the set of filters applied by then
    before, everything = after - (1 << own), 2 ** len(filters) - 1
    names = pa.array(["".join(filters[i] for i in order) for order in orders for _ in order])
    numbers = pa.array(np.tile(np.arange(1, len(filters) + 1), len(orders)), pa.int32())

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, kinds in zip(batch.column("part").to_pylist(), batch.column("kinds").to_pylist(), strict=True):
                counts = np.zeros((len(MEASURES), everything + 1), dtype=np.int64)
                for kind in kinds:
                    counts[:, kind["fails"]] += [kind[m] for m in MEASURES]
                removed = removed_by(counts)
                potential, gone = potentials(removed[0]), removed[:, after] - removed[:, before]
                columns = [
                    counts[0].sum() - removed[0, after],
                    gone[0],
                    removed[0, 1 << own] - gone[0],
                    removed[0, everything] - removed[0, everything - (1 << own)],
                    gone[1],
                    gone[2],
                    potential[everything] - potential[everything - (1 << own)],
                ]
                arrays = [pa.array([part] * len(names), pa.string()), names, numbers, *(pa.array(c.ravel()) for c in columns)]
                yield pa.RecordBatch.from_arrays(arrays, STEP_COLUMNS)

    return audit


STEP_COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each ``part``, order of the ``filters`` and ``step`` of it.

    ``counts`` has the ``documents``, ``good`` and ``toxic`` ones of each part by
    the filters they fail (``fails``, bit ``i`` for filter ``i``). ``redundant``
    documents fail the step's filter but are gone already; ``unique_fails`` fail
    no other. ``shapley`` is summed over all orders, so it is a whole number.
    """
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", *MEASURES)).alias("kinds"))
    return parts.mapInArrow(_steps(filters), "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in STEP_COLUMNS[3:]))
