"""Conversations from messages that quote each other.

Messages are split into their own text and quoted passages by nesting level.
Quotes are joined by hash to the message that wrote them, which gives each reply
its parent; conversations are the trees of replies, in reply order and without
the quotes.

A quoted message is looked up together with the quotes nested in it, as deep as
they agree, so that a text written in several conversations is told apart by
what came before it. Where no whole message fits, single passages decide: the
least nested, then the one that the fewest messages wrote, then the message
quoted most. Among messages that fit equally the latest before the reply is
answered; only earlier ones (by ``message_id``) can be. NULL and empty texts, and messages whose quotes match nothing, start
a conversation of their own. Repeated rows with one id count as one message.
Other columns do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.words import find_words
from basketry.runtime import cut_lineage

_QUOTE = re.compile(r"(?:[ \t]?>)+[ \t]?")
_INTRODUCTION = re.compile(r".{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)\s?:\s*")


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Passages of a message in order, with their nesting level (0: its own text).

    A passage is a run of lines of one level without an empty line. The line that introduces a quote is left out.
    """
    passages: list[tuple[int, list[str]]] = []
    last = None
    for line in text.split("\n"):
        mark = _QUOTE.match(line)
        level, body = (mark[0].count(">"), line[mark.end() :]) if mark else (0, line)
        if not body.strip():
            last = None
            continue
        if passages and level > passages[-1][0] and _INTRODUCTION.fullmatch(passages[-1][1][-1]):
            passages[-1][1].pop()
        if level != last:
            passages.append((level, []))
        passages[-1][1].append(body)
        last = level
    return [(level, "\n".join(lines)) for level, lines in passages if lines]


def passage_hashes(passages: list[str]) -> np.ndarray:
    """Hash of each passage's words, whatever their case and the space between them."""
    normal = [" ".join(p.lower().split()).encode() for p in passages]
    words = find_words(normal)
    return words.span_hashes(words.text_starts, words.text_starts + [len(p) for p in normal]).view(np.int64)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, levels, hashes = [], [], []
        for text in batch.column("text").to_pylist():
            passages = quote_levels(text or "")
            own.append("\n\n".join(p for level, p in passages if not level))
            levels.append([level for level, _ in passages])
            hashes.append(passage_hashes([p for _, p in passages]).tolist() if passages else [])
        columns = [batch.column("message_id"), pa.array(own), pa.array(levels, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["message_id", "text", "levels", "hashes"])


def parsed(messages: DataFrame) -> DataFrame:
    """Own ``text`` of each message, and ``levels`` and ``hashes`` of all its passages."""
    schema = f"message_id {dict(messages.dtypes)['message_id']}, text string, levels array<int>, hashes array<long>"
    return messages.select("message_id", "text").dropDuplicates(["message_id"]).mapInArrow(_parse, schema)


def _chains(passages: Column) -> Column:
    """Hash of all ``passages`` down to each nesting level, with that level."""
    levels = F.array_distinct(F.transform(passages, lambda p: p["levels"]))
    return F.transform(
        levels, lambda d: F.struct((d + 1).alias("rank"), F.xxhash64(F.lit("chain"), F.filter(passages, lambda p: p["levels"] <= d)).alias("key"))
    )


def _singles(passages: Column) -> Column:
    """Hash of each of ``passages`` alone; these rank below all chains, and less nested ones first."""
    return F.transform(passages, lambda p: F.struct((-p["levels"]).alias("rank"), F.xxhash64(F.lit("single"), p["hashes"]).alias("key")))


def latest_writers(uses: DataFrame) -> DataFrame:
    """For each quote in ``uses`` the latest earlier message that wrote its key, and how many messages did.

    ``block`` grows with ``message_id``. Common keys are worked on block by block, with one row for each block between them.
    """
    so_far = Window.partitionBy("key", "block").orderBy("message_id", F.col("writer").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = uses.groupBy("key", "block").agg(F.max("writer").alias("latest"), F.count("writer").alias("n"))
    blocks = blocks.select("key", "block", F.max("latest").over(before).alias("earlier"), F.sum("n").over(Window.partitionBy("key")).alias("writers"))
    return (
        uses.withColumn("within", F.max("writer").over(so_far))
        .filter("writer IS NULL")
        .join(blocks.filter("writers > 0"), ["key", "block"])
        .select("message_id", "rank", "writers", F.coalesce("within", "earlier").alias("writer"))
        .filter("writer IS NOT NULL")
    )


def reply_links(passages: DataFrame) -> DataFrame:
    """The message (``parent_id``) that each reply answers."""
    placed = passages.select("message_id", F.arrays_zip("levels", "hashes").alias("all")).repartitionByRange("message_id")
    placed = cut_lineage(placed.withColumn("block", F.spark_partition_id()), "message-blocks")
    own = F.filter("all", lambda p: p["levels"] == 0)
    quoted = F.filter("all", lambda p: p["levels"] > 0)
    # Quotes as they stood in the quoted message.
    there = F.transform(quoted, lambda p: F.struct((p["levels"] - 1).alias("levels"), p["hashes"].alias("hashes")))

    def keys(chains: Column, singles: Column, writer: Column) -> DataFrame:
        each = placed.select("message_id", "block", writer.alias("writer"), F.explode(F.array_distinct(F.concat(chains, singles))).alias("k"))
        return each.select("message_id", "block", "writer", "k.rank", "k.key")

    nobody = F.lit(None).cast(passages.schema["message_id"].dataType)
    uses = keys(_chains(F.col("all")), _singles(own), F.col("message_id")).union(keys(_chains(there), _singles(quoted), nobody))
    return (
        latest_writers(cut_lineage(uses, "passage-uses"))
        .groupBy("message_id", "writer")
        .agg(F.max("rank").alias("rank"), F.min("writers").alias("writers"), F.count("*").alias("passages"))
        .groupBy("message_id")
        .agg(F.max_by("writer", F.struct("rank", -F.col("writers"), "passages", "writer")).alias("parent_id"))
    )


def conversations(messages: DataFrame) -> DataFrame:
    """Every message with its own text, its conversation (the first message's id), its parent and its ``depth``.

    Ordered by ``depth`` and ``message_id``, a conversation reads from the first message to the last replies.
    Each round triples the distance over which messages know their ancestors;
    those that have arrived at a first message take no further part.
    """
    passages = cut_lineage(parsed(messages), "passages")
    links = cut_lineage(reply_links(passages), "reply-links")
    going = links.select("message_id", F.col("parent_id").alias("ancestor"), F.lit(1).alias("depth"))
    arrived = going.limit(0)
    while True:
        further = arrived.union(going).select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("depth").alias("more"))
        for _ in range(2):
            going = going.join(further, "ancestor", "left").select(
                "message_id",
                F.coalesce("next", "ancestor").alias("ancestor"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("next").isNotNull().alias("moved"),
            )
        stepped = cut_lineage(going, "ancestors")
        arrived = arrived.union(stepped.filter("NOT moved").drop("moved"))
        going = stepped.filter("moved").drop("moved")
        if not going.count():
            break
    return (
        passages.select("message_id", "text")
        .join(links, "message_id", "left")
        .join(arrived, "message_id", "left")
        .select(
            F.coalesce("ancestor", "message_id").alias("conversation_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "message_id",
            "parent_id",
            "text",
        )
    )
