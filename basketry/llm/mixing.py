"""Mixing document sources to target weights.

Each source gets a target number of words. Complete passes over a source come
first; the rest of its target is a weighted random selection without
replacement: every document draws an exponential key whose rate is its quality
weight (Efraimidis and Spirakis), and documents are taken by ascending key
until their words fill the budget. Keys come from a hash of the document's id,
so reruns agree.

NULL texts have no words, a NULL source is a source of its own, a NULL or
non-positive quality counts as the least weight. Rows that agree in id are
taken together. An empty table gives an empty result. Only ``doc_id``,
``text`` and ``source`` are read; other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.runtime import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
LEAST_QUALITY = 0.01
ROWS_PER_RANGE = 40_000


def text_quality() -> Column:
    """Quality weight of a text: the share of its characters that are not markup or table symbols, squared."""
    plain = F.length(F.translate("text", "#*$%&|<>{}[]=_~^", ""))
    return F.coalesce(F.pow(plain / F.nullif(F.length("text"), F.lit(0)), 2), F.lit(LEAST_QUALITY))


def exponential_key(quality: Column, seed: int) -> Column:
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / F.greatest(F.coalesce(quality, F.lit(LEAST_QUALITY)), F.lit(LEAST_QUALITY))


def key_range(key: Column, ranges: Column | int) -> Column:
    """Number of the key's range, in the order of keys.

    Quality weights only shift the logarithm of an exponential key, and its
    density never exceeds 1/e. So whatever the weights are, none of these
    ranges is expected to hold more than one document in e * ``ranges``.
    """
    return F.floor(F.log(key) * ranges)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """Target words of each source, from rows of ``source`` and ``size``.

    Sources in code point order, NULL last, take ``weights`` in turn. Together
    they share ``share`` times all words; none gets more than ``most`` times
    its own, and what it can't take goes to the others by weight. That ends at
    one level of words per weight for all sources below their bound: the
    largest level that a source, with all more tightly bound ones full, allows.
    The windows hold one row for each source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    full_before = Window.orderBy("bound_level", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    given = F.array(*[F.lit(float(w)) for w in weights])
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(full_before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full_before), F.lit(0.0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(given, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("bound", F.col("source_size") * float(most))
        .withColumn("bound_level", F.col("bound") / F.col("weight"))
        .withColumn("level", left / weight_left)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("bound_level"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("bound", F.col("level") * F.col("weight")).alias("target"))
    )


def plan_mix(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: complete ``passes`` and the last key (``cut``) of the fractional selection.

    ``sizes`` holds ``doc_id``, ``source``, ``size`` and ``key``. Keys are cut
    into ranges whose words are summed first; only the range in which a
    source's budget ends is then read document by document, so a source that
    holds most rows never meets in one task.
    """
    ranges = F.greatest(F.lit(1024), F.floor(F.count("*") / ROWS_PER_RANGE))
    ranged = sizes.join(F.broadcast(sizes.agg(ranges.alias("ranges"))), how="cross").withColumn(
        "range", key_range(F.col("key"), F.col("ranges"))
    )
    passes = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    budgets = targets.withColumn("passes", passes).withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
    up_to = Window.partitionBy("source").orderBy("range")
    totals = ranged.groupBy("source", "range").agg(F.sum("size").alias("words")).withColumn("filled", F.sum("words").over(up_to))
    last = (
        totals.alias("t")
        .join(budgets.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")) & (F.col("filled") >= F.col("budget")))
        .groupBy("t.source")
        .agg(F.min(F.struct("range", (F.col("budget") - F.col("filled") + F.col("words")).alias("rest"))).alias("last"))
        .select("source", "last.*")
    )
    in_order = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        ranged.alias("r")
        .join(last.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")) & (F.col("r.range") == F.col("l.range")))
        .select("r.source", "key", "doc_id", "size", "rest")
        .withColumn("taken", F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source")
        .agg(F.max(F.when(F.col("taken"), F.struct("key", "doc_id"))).alias("cut"), F.min("key").alias("range_start"))
    )
    # Without a taken document in the last range, the selection ends just before its first key.
    return (
        budgets.alias("b")
        .join(cuts.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source")), "left")
        .select("b.source", "source_size", "target", "passes", F.col("cut.key").alias("cut_key"), F.col("cut.doc_id").alias("cut_id"), "range_start")
    )


def copies() -> Column:
    """How often the mix takes a document, from its ``key`` and its source's plan."""
    before_range = F.col("range_start").isNull() | (F.col("key") < F.col("range_start"))
    before_cut = (F.col("key") < F.col("cut_key")) | ((F.col("key") == F.col("cut_key")) & (F.col("doc_id") <= F.col("cut_id")))
    return F.col("passes") + F.coalesce(before_range | before_cut, F.lit(False)).cast("long")


def _measured(docs: DataFrame, quality: Column | None, seed: int) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = exponential_key(text_quality() if quality is None else quality, seed)
    return docs.select("doc_id", "source", size.alias("size"), key.alias("key"))


def mix_sizes(docs: DataFrame, quality: Column | None = None, seed: int = 0, **targets) -> DataFrame:
    """For every document, its words, its source's words and target, and the words that the mix takes of it."""
    sizes = cut_lineage(_measured(docs, quality, seed), "mix-sizes")
    plan = cut_lineage(plan_mix(sizes, source_targets(sizes, **targets)), "mix-plan")
    return (
        sizes.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("doc_id", "size", "source_size", "target", (copies() * F.col("size")).alias("taken"), "d.source", copies().alias("copies"))
    )


def mix(docs: DataFrame, quality: Column | None = None, seed: int = 0, **targets) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``."""
    sizes = cut_lineage(_measured(docs, quality, seed), "mix-sizes")
    plan = cut_lineage(plan_mix(sizes, source_targets(sizes, **targets)), "mix-plan")
    key = exponential_key(text_quality() if quality is None else quality, seed)
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", "source", key.alias("key"))
    return (
        keyed.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("row", F.explode(F.array_repeat(F.lit(0), copies().cast("int"))))
        .select("row.*")
    )
