"""Quality rules whose thresholds follow the data.

Each language and source gets its own thresholds, read from quantile sketches
of its documents' measures. A few documents say little about their group, so its
quartiles are those of a mixture: its own documents and a fixed number of
typical ones of its language, which in turn are mixed with those of the corpus.
The larger the group, the less the others weigh.
A document fails a rule when its measure lies far outside its group's middle
half; fixed limits catch what no group should hold.

NULL and empty texts have no words and fail. NULL languages and sources form
groups of their own. Repeated rows are judged alike. Other columns of the
input do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import Words, find_words, text_runs
from basketry.runtime import cut_lineage

REPEAT_WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED = 30  # per cent of words
TYPICAL_DOCUMENTS = 50  # what the documents around a group weigh in its quartiles
STEPS = 100  # quantiles that stand for a sketch in a mixture
SKETCH_K = 1024

# Measure: (distance from the quartile in interquartile ranges, least distance).
# The least distance keeps a group of nearly equal documents from rejecting ordinary ones.
UPPER = {"symbol_share": (6.0, 0.02), "repeat_share": (6.0, 0.3), "dup_line_share": (6.0, 0.4), "word_length": (6.0, 3.0), "echo_share": (6.0, 0.15)}
LOWER = {"word_length": (6.0, 2.0)}

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_echoes long"


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[at] > 1


def _duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those of them that equal an earlier line."""
    breaks = np.flatnonzero(words.buffer == 10)
    ends = np.sort(np.concatenate([breaks, np.append(words.text_starts[1:] - 1, len(words.buffer) - 1)]))
    starts = np.concatenate([[words.text_starts[0]], ends[:-1] + 1])
    first_word = np.searchsorted(words.starts, starts)
    filled = first_word < np.searchsorted(words.starts, ends)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(words.text_starts, starts, side="right") - 1
    order = np.lexsort((starts, words.span_hashes(starts, ends), text))
    hashes, ordered_text = words.span_hashes(starts, ends)[order], text[order]
    again = (hashes[1:] == hashes[:-1]) & (ordered_text[1:] == ordered_text[:-1])
    n = len(words.text_starts)
    return np.bincount(text, minlength=n), np.bincount(ordered_text[1:][again], minlength=n)


def _measure(texts: list[bytes]) -> list[np.ndarray]:
    words = find_words(texts)
    text_bounds = np.append(words.text_starts, len(words.buffer))
    in_word = np.zeros(len(words.buffer) + 1, dtype=np.int8)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1
    first_bytes = (words.buffer & 0xC0) != 0x80
    hashes, text, first = words.windows(REPEAT_WINDOW)
    again = first[_repeated(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))]
    cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    lines, dup_lines = _duplicate_lines(words)
    echoes = np.append(False, words.hashes[1:] == words.hashes[:-1])
    echoes[words.bounds[:-1][words.counts > 0]] = False
    return [
        words.counts,
        words.per_text((np.cumsum(in_word)[:-1] > 0) & first_bytes, text_bounds),
        words.per_text(_SYMBOL[words.buffer], text_bounds),
        dup_lines,
        words.per_text(np.cumsum(cover)[:-1] > 0, words.bounds),
        lines,
        words.per_text(echoes[: len(words.hashes)], words.bounds),
    ]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_runs(batch.column("text")):
            kept = batch.slice(first, len(texts))
            columns = [kept.column(n) for n in ("doc_id", "lang", "source")] + [pa.array(m, pa.int64()) for m in _measure(texts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "source", *(c.split()[0] for c in _MEASURES.split(", "))])


def measures(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated word windows of every whole text."""
    kinds = dict(docs.dtypes)
    schema = ", ".join(f"{n} {kinds[n]}" for n in ("doc_id", "lang", "source")) + ", " + _MEASURES
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(_measured, schema)


def base_failed() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def with_shares(measured: DataFrame) -> DataFrame:
    """Add the ratios that the adaptive rules judge."""
    return measured.withColumns(
        {
            "symbol_share": F.try_divide("n_symbols", "word_chars"),
            "repeat_share": F.try_divide("n_repeat_words", "n_words"),
            "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
            "word_length": F.try_divide("word_chars", "n_words"),
            "echo_share": F.try_divide("n_echoes", "n_words"),
        }
    )


def mixed_quantile(parts: list[tuple[Column, Column]], share: float) -> Column:
    """Quantile of a mixture of distributions, each given by evenly spaced quantiles and its weight."""

    def weighted(values: Column, weight: Column) -> Column:
        each = F.transform(values, lambda v: F.struct(v.alias("value"), (weight / STEPS).alias("weight")))
        return F.coalesce(each, F.array().cast("array<struct<value:double,weight:double>>"))

    start = F.struct(F.lit(0.0).alias("below"), F.lit(None).cast("double").alias("value"))

    def step(found: Column, x: Column) -> Column:
        value = F.when(found["below"] < share, x["value"]).otherwise(found["value"])
        return F.struct((found["below"] + x["weight"]).alias("below"), value.alias("value"))

    return F.aggregate(F.array_sort(F.concat(*(weighted(*part) for part in parts))), start, step)["value"]


def thresholds(shares: DataFrame) -> DataFrame:
    """Limits of every measure for each language and source, from merged quantile sketches."""
    names = sorted({*UPPER, *LOWER})
    groups = shares.groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *[F.kll_sketch_agg_double(n, F.lit(SKETCH_K)).alias(n) for n in names]
    )
    groups = cut_lineage(groups, "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("documents").alias("documents"), *[F.kll_merge_agg_double(n).alias(n) for n in names])

    ranks = F.array(*(F.lit((i + 0.5) / STEPS) for i in range(STEPS)))

    def quantiles(prefix: str) -> list[Column]:
        # A group whose texts all lack words has sketches without values.
        each = (F.when(F.kll_sketch_get_n_double(n) > 0, F.kll_sketch_get_quantile_double(n, ranks)).alias(f"{prefix}{n}") for n in names)
        return [F.col("documents").alias(f"{prefix}documents"), *each]

    by_lang = merged("lang").select("lang", *quantiles("lang_"))
    by_corpus = merged().select(*quantiles("all_"))
    own = groups.select("lang", "source", *quantiles("own_"))
    known = (
        own.alias("o")
        .join(by_lang.alias("l"), F.col("o.lang").eqNullSafe(F.col("l.lang")))
        .join(F.broadcast(by_corpus), how="cross")  # one row
        .drop(F.col("l.lang"))
    )
    own_weight, lang_weight = (F.col(f"{p}_documents") / (F.col(f"{p}_documents") + TYPICAL_DOCUMENTS) for p in ("own", "lang"))
    weights = {"own": own_weight, "lang": (1 - own_weight) * lang_weight, "all": (1 - own_weight) * (1 - lang_weight)}
    quartiles = [
        mixed_quantile([(F.col(f"{p}_{n}"), w) for p, w in weights.items()], share).alias(f"{end}_{n}")
        for n in names
        for end, share in (("low", 0.25), ("high", 0.75))
    ]
    mixed = cut_lineage(known.select("lang", "source", *quartiles), "quality-quartiles")

    def distance(n: str, rule: tuple[float, float]) -> Column:
        return F.greatest(rule[0] * (F.col(f"high_{n}") - F.col(f"low_{n}")), F.lit(rule[1]))

    return mixed.select(
        "lang",
        "source",
        *[(F.col(f"high_{n}") + distance(n, rule)).alias(f"most_{n}") for n, rule in UPPER.items()],
        *[(F.col(f"low_{n}") - distance(n, rule)).alias(f"least_{n}") for n, rule in LOWER.items()],
    )


def judged(docs: DataFrame) -> DataFrame:
    """The measures of every document, ``base_failed`` and the verdict ``kept``."""
    shares = cut_lineage(with_shares(measures(docs)), "quality-measures")
    limits = cut_lineage(thresholds(shares), "quality-thresholds")
    outside = [F.col(n) > F.col(f"most_{n}") for n in UPPER] + [F.col(n) < F.col(f"least_{n}") for n in LOWER]
    failed = base_failed()
    for rule in outside:
        failed = failed | F.coalesce(rule, F.lit(False))
    same_group = F.col("d.lang").eqNullSafe(F.col("t.lang")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    return (
        shares.alias("d")
        .join(limits.alias("t"), same_group, "left")
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            base_failed().alias("base_failed"),
            (~failed).alias("kept"),
            *[n for n in sorted({*UPPER, *LOWER})],
        )
    )


def of_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the rejected ones."""
    rejected = cut_lineage(judged(docs).filter(~F.col("kept")).select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
