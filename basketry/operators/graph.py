"""Connected groups of ids that are linked in pairs, at once or step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.runtime import cut_lineage


def _towards_least(pairs: DataFrame, upwards: bool) -> DataFrame:
    """Link each id's neighbours to the least of them: the greater neighbours (``upwards``) or the lesser ones."""
    if upwards:
        pairs = pairs.union(pairs.select("low", "high"))
    # A column holds the id itself in "high" and its neighbour in "low".
    least = pairs.groupBy("high").agg(F.min(F.least("high", "low")).alias("least"))
    linked = pairs.join(least, "high")
    if upwards:
        return linked.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    own = least.filter("high > least").select("high", F.col("least").alias("low"))
    return linked.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")).union(own)


def connected_components(links: DataFrame) -> DataFrame:
    """The least id (``component``) that each linked ``id`` can reach, from rows of ``a`` and ``b``.

    Both ends of links move towards the least id they know, in turns for
    greater and lesser neighbours, until every id is linked to its component's
    least one. The number of rounds grows with the logarithm of the longest
    chain; rows never outnumber the links. NULL ends and links of an id to
    itself are ignored.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    pairs, before = cut_lineage(pairs.distinct(), "links"), None
    while True:
        digest = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if digest == before:
            break
        before = digest
        pairs = cut_lineage(_towards_least(_towards_least(pairs, True).distinct(), False).distinct(), "links")
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("component")).union(pairs.select("low", "low").distinct())


def _contracted(links: DataFrame, groups: DataFrame) -> DataFrame:
    """``links`` between the ``groups`` that their ends belong to within their block; links inside a group vanish."""
    for end in ("a", "b"):
        mapped = groups.select("block", F.col("id").alias(end), "component")
        links = links.join(mapped, ["block", end], "left").withColumn(end, F.coalesce("component", end)).drop("component")
    return links.where("a <> b")


def _block_components(links: DataFrame) -> DataFrame:
    """Connected ids of each ``block``, all blocks at once."""
    ends = (F.struct("block", F.col(end).alias("id")).alias(end) for end in ("a", "b"))
    return connected_components(links.select(*ends)).select("id.*", F.col("component.id").alias("component"))


def merges(links: DataFrame) -> DataFrame:
    """How components grow while links arrive: each ``id`` that stops being its component's least, with the ``step`` and the new ``component``.

    ``links`` hold ``a``, ``b`` and the number of the ``step`` they arrive in, such as a
    month. An id is absorbed at most once, so the result never has more rows than there are ids.

    The steps aren't taken one after the other. They are halved again and
    again: once the first half's components are known, the second half goes on
    between those components. Both halves are then searched together, so the
    number of searches grows with the logarithm of the steps.
    """
    steps = sorted(r.step for r in links.select("step").distinct().collect())
    numbers = F.array(*map(F.lit, steps)).cast("array<int>")
    links = links.withColumn("step", (F.array_position(numbers, F.col("step")) - 1).cast("int"))
    for bit in reversed(range(max(len(steps) - 1, 0).bit_length())):
        blocked = links.withColumn("block", F.shiftright("step", bit + 1))
        early = F.shiftright("step", bit) % 2 == 0
        groups = cut_lineage(_block_components(blocked.where(early)), "groups")
        links = cut_lineage(blocked.where(early).unionByName(_contracted(blocked.where(~early), groups)).drop("block"), "links-by-step")
    found = _block_components(links.withColumn("block", F.col("step")))
    return found.where("id > component").select("id", F.get(numbers, F.col("block")).alias("step"), "component")
