"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles. In each of several independent
trees, documents branch by a minwise token: those that agree in it share a
node. Nodes with few documents are compared exhaustively on full sets; larger
ones branch again by further tokens of their own tree, chosen by the path so
far. A pair at the threshold stays together at each step with that probability,
so the number of trees follows from the wanted recall.

Branching can't tell near copies of one text apart. A large node where nearly
all are close to one document, its pivot, is dealt into blocks that all hold the
pivot. Documents that no chain of links joins to the pivot are then compared
with the whole node, so no link between two groups is lost.

NULL texts and texts without words have no shingles and are linked with
nothing. Texts of one to four words are one shingle, the whole sequence. Equal
sets are joined beforehand and enter the trees once. A NULL id is linked with
nothing and kept. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import find_words, mix, shingle_sets, text_runs
from basketry.operators.graph import connected_components
from basketry.runtime import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 80
RECALL = 0.999999
NODE_DOCUMENTS = 4000  # nodes up to this size are compared exhaustively
BRANCH_TOKENS = 12  # for each tree
PIVOT_TOKENS = 32  # compared to tell how close a document is to its node's pivot
DEEPEST = 24  # nodes still large at this level are dealt into blocks, whatever they hold
# Beyond the first level a node branches by one token, or by two with this chance (in tenths).
# A pair at the threshold is then kept together by more than one branch on average.
SECOND_BRANCH = 5


def trees_for(percent: int, recall: float) -> int:
    """Independent trees that keep a pair at the threshold together at least once with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - percent / 100)))


def _sketcher(trees: int):
    factors = mix(np.arange(trees * (1 + BRANCH_TOKENS), dtype=np.uint64), seed=5) | np.uint64(1)

    def lists(values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_runs(batch.column("text")):
                hashes, bounds = shingle_sets(find_words(texts, lower=True), SHINGLE_WORDS)
                filled = np.flatnonzero(np.diff(bounds))
                digests = np.zeros((2, len(texts)), dtype=np.uint64)
                tokens = np.zeros((len(texts), len(factors)), dtype=np.uint64)
                if len(filled):
                    starts = bounds[filled]
                    for i in range(2):
                        digests[i, filled] = np.add.reduceat(mix(hashes, seed=i + 1), starts)
                    for i, factor in enumerate(factors):
                        tokens[filled, i] = np.minimum.reduceat(hashes * factor, starts)
                # Further tokens only tell apart the documents of one node, so half of their bits will do.
                further = (tokens[:, trees:] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)).cast(pa.int64()),
                        pa.array(np.diff(bounds), pa.int64()),
                        *(pa.array(d.view(np.int64)) for d in digests),
                        lists(tokens[:, :trees].view(np.int64)),
                        lists(further),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "roots", "tokens"],
                )

    return sketch


def sketches(docs: DataFrame, trees: int) -> DataFrame:
    """Size, digest and minwise tokens of each document's shingle set: one for the root of each tree, and further ones to branch by."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, roots array<long>, tokens array<int>"
    return docs.select("doc_id", "text").mapInArrow(_sketcher(trees), schema)


def _branches() -> Column:
    """Paths of the node's children that a document goes to."""

    def child(k: int) -> Column:
        token = F.get("tokens", F.col("tree") * BRANCH_TOKENS + F.pmod(F.xxhash64("path", F.lit(k)), F.lit(BRANCH_TOKENS)).cast("int"))
        return F.xxhash64("path", F.lit(k), token)

    two = F.pmod(F.xxhash64("path", F.lit("branches")), F.lit(10)) < SECOND_BRANCH
    return F.when(two, F.array(child(0), child(1))).otherwise(F.array(child(0)))


def _far_from_pivot(percent: int) -> Column:
    """Whether a document's minwise tokens agree with its pivot's less often than sets at the threshold do."""
    own, pivots = (F.slice(c, 1, PIVOT_TOKENS) for c in ("tokens", "pivot_tokens"))
    agreeing = F.size(F.filter(F.zip_with(own, pivots, lambda x, y: x == y), lambda same: same))
    return 100 * agreeing < percent * F.size(own)


def split_nodes(records: DataFrame, percent: int, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Branch the documents of ``records`` (``doc_id``, ``roots``, ``tokens``) until nodes are small or hold near copies.

    Returns the nodes (``path``, ``doc_id``) of two to ``most`` documents, and
    the larger ones with their ``pivot``, or None if there are none.
    """
    level = records.select("doc_id", F.posexplode("roots").alias("tree", "root")).select("doc_id", "tree", F.xxhash64("tree", "root").alias("path"))
    records = records.select("doc_id", "tokens")
    small, close = [], []
    for depth in range(DEEPEST):
        level = cut_lineage(level, "tree-level")
        sizes = level.groupBy("path").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("doc_id"), "doc_id")).alias("one"))
        sizes = cut_lineage(sizes.filter("n > 1").select("path", "n", F.col("one.doc_id").alias("pivot")), "tree-nodes")
        small.append(level.join(sizes.filter(F.col("n") <= most), "path").select("path", "doc_id"))
        large = sizes.filter(F.col("n") > most)
        if large.isEmpty():
            break
        pivots = large.join(records.select(F.col("doc_id").alias("pivot"), F.col("tokens").alias("pivot_tokens")), "pivot")
        members = level.join(pivots, "path").join(records, "doc_id")
        members = members.select("tree", "path", "doc_id", "pivot", _far_from_pivot(percent).alias("far"), _branches().alias("children"))
        members = cut_lineage(members, "large-nodes")
        few_far = F.count_if("far") <= (most // 2 if depth < DEEPEST - 1 else F.count("*"))
        settled = cut_lineage(members.groupBy("path").agg(few_far.alias("settled")).filter("settled").select("path"), "settled-nodes")
        if not settled.isEmpty():
            close.append(members.join(settled, "path").select("path", "doc_id", "pivot"))
        level = members.join(settled, "path", "left_anti").select("doc_id", "tree", F.explode("children").alias("path"))
    return reduce(DataFrame.union, small).distinct(), reduce(DataFrame.union, close).distinct() if close else None


def pivot_blocks(close: DataFrame, most: int) -> DataFrame:
    """Deal each node of near copies into blocks of about ``most`` documents that all hold its pivot."""
    nodes = close.groupBy("path", "pivot").agg(F.ceil(F.count("*") / (most - 1)).cast("int").alias("blocks"))
    dealt = close.join(nodes.drop("pivot"), "path").select("path", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"), "doc_id")
    pivots = nodes.select("path", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("pivot").alias("doc_id"))
    return dealt.union(pivots).select(F.xxhash64("path", "block").alias("path"), "doc_id").distinct()


def stray_blocks(close: DataFrame, components: DataFrame, most: int) -> DataFrame:
    """Blocks in which each document that isn't joined to its node's pivot meets every document of the node."""
    of_doc = components.select(F.col("id").alias("doc_id"), F.col("component").alias("own"))
    of_pivot = components.select(F.col("id").alias("pivot"), F.col("component").alias("pivots"))
    joined = F.coalesce("own", "doc_id") == F.coalesce("pivots", "pivot")
    members = close.join(of_doc, "doc_id", "left").join(of_pivot, "pivot", "left").select("path", "doc_id", (~joined).alias("stray"))
    half = max(1, most // 2)
    parts = members.groupBy("path").agg(
        F.ceil(F.count_if("stray") / half).cast("int").alias("stray_parts"), F.ceil(F.count("*") / half).cast("int").alias("parts")
    )
    members = members.join(parts.filter("stray_parts > 0"), "path")

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), count).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    everyone = members.select("path", "doc_id", dealt("parts").alias("part"), each("stray_parts").alias("stray_part"))
    strays = members.filter("stray").select("path", "doc_id", each("parts").alias("part"), dealt("stray_parts").alias("stray_part"))
    return everyone.union(strays).select(F.xxhash64("path", "part", "stray_part").alias("path"), "doc_id").distinct()


def _without_repeats(nodes: DataFrame) -> DataFrame:
    """Keep one of the nodes that hold the same documents, as close copies meet in most trees."""
    same = ["n", "digest", "first"]
    members = nodes.groupBy("path").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("digest"), F.min("doc_id").alias("first")
    )
    return nodes.join(members.filter("n > 1").groupBy(*same).agg(F.min("path").alias("path")).select("path"), "path")


def _member_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_runs(batch.column("text")):
            hashes, bounds = shingle_sets(find_words(texts, lower=True), SHINGLE_WORDS)
            raw, ends = hashes.tobytes(), bounds * 8
            sets = pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
            rows = batch.slice(first, len(texts))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("paths"), sets], ["doc_id", "paths", "shingles"])


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The whole numbers from each of ``first`` up to its ``last``, one range after another."""
    lengths = last - first
    return np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)


class RareShingles:
    """Which sets hold each shingle among their rarest ones.

    Two similar sets differ in few shingles, so if both are sorted by how rare
    their shingles are in the node, they share one near the start. A passage that
    is common in the node comes last, and brings no sets together by itself.
    """

    def __init__(self, codes: np.ndarray, owner: np.ndarray, shingles: int):
        order = np.argsort(codes, kind="stable")
        self.codes, self.owner, self.shingles = codes[order], owner[order], shingles
        self.bounds = np.searchsorted(self.codes, np.arange(shingles + 1))

    def sets_with(self, codes: np.ndarray) -> np.ndarray:
        return self.owner[_ranges(self.bounds[codes], self.bounds[codes + 1])]

    def only(self, wanted: np.ndarray) -> RareShingles:
        left = wanted[self.owner]
        return RareShingles(self.codes[left], self.owner[left], self.shingles)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of a node that similar pairs connect.

    Each document is compared with all that no link has reached yet and that
    share a rare enough shingle with it; no other can be similar.
    """
    sizes = np.array([len(s) for s in sets])
    bounds = np.append(0, np.cumsum(sizes))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    codes = codes[np.lexsort((codes, counts[codes], owner))]
    rarest = bounds[:-1] + sizes + percent * sizes // -100 + 1  # ends of the sets' rarest shingles
    rare = (np.arange(len(codes)) < rarest[owner]) & (counts[codes] > 1)
    index = RareShingles(codes[rare], owner[rare], len(counts))
    is_open, marked, links = np.ones(len(sets), dtype=bool), np.zeros(len(counts), dtype=bool), []
    left = indexed = len(sets)
    for seed in range(len(sets)):
        queue = [seed] if is_open[seed] else []
        left -= len(queue)
        is_open[seed] = False
        while queue and left:
            at = queue.pop()
            met = np.zeros(len(sets), dtype=bool)
            met[index.sets_with(codes[bounds[at] : rarest[at]])] = True
            others = np.flatnonzero(met & is_open)
            if not len(others):
                continue
            own = codes[bounds[at] : bounds[at + 1]]
            marked[own] = True
            held = marked[codes[_ranges(bounds[others], bounds[others + 1])]]
            marked[own] = False
            common = np.add.reduceat(held, np.append(0, np.cumsum(sizes[others])[:-1]), dtype=np.int64)
            near = others[100 * common >= percent * (sizes[at] + sizes[others] - common)]
            links += [(int(ids[at]), int(ids[x])) for x in near]
            is_open[near] = False
            queue += near.tolist()
            left -= len(near)
            if 2 * left < indexed:
                index, indexed = index.only(is_open), left
    return links


def _comparer(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the documents of each node; rows arrive sorted by path."""
        path, ids, sets = None, [], []

        def linked() -> pa.RecordBatch:
            links = link_sets(np.array(ids), sets, percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            for p, doc_id, shingles in zip(*(batch.column(n).to_pylist() for n in ("path", "doc_id", "shingles")), strict=True):
                if p != path:
                    yield linked()
                    path, ids, sets = p, [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(shingles, dtype=np.uint64))
        yield linked()

    return compare


def _links_within(nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links that connect the documents of each node that similar pairs connect, confirmed on full sets."""
    members = _without_repeats(cut_lineage(nodes, "nodes")).groupBy("doc_id").agg(F.collect_list("path").alias("paths"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(members, "doc_id")
    sets = texts.mapInArrow(_member_sets, "doc_id long, paths array<long>, shingles binary")
    placed = sets.select(F.explode("paths").alias("path"), "doc_id", "shingles")
    return placed.repartition("path").sortWithinPartitions("path").mapInArrow(_comparer(percent), "a long, b long")


def linked_sets(docs: DataFrame, records: DataFrame, percent: int, most: int) -> DataFrame:
    """Component of each document whose set is similar to another's; ``records`` holds one document for each set."""
    small, close = split_nodes(records, percent, most)
    if close is None:
        return connected_components(_links_within(small, docs, percent))
    close = cut_lineage(close, "near-copies")
    links = cut_lineage(_links_within(small.union(pivot_blocks(close, most)), docs, percent), "close-links")
    strays = stray_blocks(close, connected_components(links), most)
    return connected_components(links.union(_links_within(strays, docs, percent)))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, recall: float = RECALL, node_documents: int = NODE_DOCUMENTS) -> DataFrame:
    """For every document its set size, the least id of its group, and whether it is the one ``kept``.

    Documents are linked if their sets share at least ``percent`` of their union.
    ``recall`` holds for pairs that meet in nodes of up to ``node_documents``.
    """
    trees = trees_for(percent, recall)
    all_sketches = cut_lineage(sketches(docs, trees), "sketches")
    same_set, tokens = ["n_shingles", "set_a", "set_b"], ["roots", "tokens"]
    distinct = all_sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
    records = cut_lineage(distinct.agg(F.min("doc_id").alias("first"), *(F.any_value(c).alias(c) for c in tokens)), "distinct-sets")
    components = linked_sets(docs, records.select(F.col("first").alias("doc_id"), *tokens), percent, node_documents)
    components = components.withColumnRenamed("id", "first")
    group = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first")), "doc_id")
    return (
        all_sketches.drop(*tokens)
        .join(records.drop(*tokens).join(components, "first", "left"), same_set, "left")
        .select("doc_id", "n_shingles", group.alias("component_id"), F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``."""
    dropped = cut_lineage(near_duplicates(docs, percent).filter(~F.col("kept")).select("doc_id"), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
