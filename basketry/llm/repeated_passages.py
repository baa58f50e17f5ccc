"""Repeated passages, found with an enhanced suffix array over the whole corpus.

A passage counts as repeated if it has LENGTH bytes and starts at two places at
least. Suffixes start at anchors: of every LENGTH bytes, the place whose
GRAM-byte string hashes lowest. Equal passages have their anchors at the same
places, so only suffixes whose anchor strings repeat can matter, and Spark sorts
those into the suffix array of each anchor string.

Common prefixes of neighbouring suffixes span a tree of intervals, found with a
stack. In each interval the texts to the left of the anchors are compared too:
together, common left and right parts make the maximal repeats, with all their
occurrences. Once an interval's left parts no longer differ, one occurrence
stands for it further up.

Anchor strings in more than GROUP places would gather too much in one task.
There the passages around them are counted by hash instead, which combines on
the way, and gives the same places.

NULL and empty texts, and texts under LENGTH bytes, have nothing to remove, and
documents with a NULL id are left as they are. Equal texts are worked on once.
Documents with one id must have one text. Other columns do not matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import Words, find_words, text_runs
from basketry.runtime import cut_lineage

LENGTH = 400
REACH = 256  # places among which an anchor is chosen; a power of two
GRAM = LENGTH - REACH + 1
GROUP = 50_000  # suffixes of one anchor string that a task sorts; about 650 bytes each

_PLACE_BITS = np.uint64(28)
_PLACES = np.uint64(2**28 - 1)


def _string_hashes(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    return words.span_hashes(starts, starts + length)


def anchors_of(words: Words, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, place, hash, and first and last passage start of every anchor."""
    starts = np.arange(1, len(words.buffer) - GRAM)
    order = ((_string_hashes(words, starts, GRAM) >> _PLACE_BITS) << _PLACE_BITS) | starts.astype(np.uint64)
    width = 1
    while width < REACH:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    passages = np.maximum(lengths - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(lengths)), passages)
    first = np.arange(len(text)) + (words.text_starts - np.cumsum(passages) + passages)[text]
    place = (order[first - 1] & _PLACES).astype(np.int64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))) if len(place) else np.zeros(0, np.int64)
    last = np.append(new[1:], len(place)) - 1 if len(new) else new
    text, base = text[new], words.text_starts[text[new]]
    return text, place[new] - base, _string_hashes(words, place[new], GRAM), first[new] - base, first[last] - base


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_runs(batch.column("text")):
            lengths = np.array([len(t) for t in texts])
            if lengths.max() < LENGTH:
                continue
            text, place, key, start, end = anchors_of(find_words(texts), lengths)
            ids = batch.column("doc_id").slice(first, len(texts)).take(pa.array(text))
            columns = [ids, pa.array(key.view(np.int64)), *(pa.array(c, pa.int32()) for c in (place, start, end))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "place", "first", "last"])


def _cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text to the right of each anchor, and that to the left, read backwards."""
    for batch in batches:
        for raw, doc_id, anchors in zip(batch.column("text"), batch.column("doc_id"), batch.column("anchors"), strict=True):
            text, found = raw.as_py().encode(), [a for a in anchors.as_py() if not a["common"]]
            places = [a["place"] for a in found]
            columns = [
                pa.array([a["key"] for a in found], pa.int64()),
                pa.array([doc_id.as_py()] * len(found), pa.int64()),
                pa.array(places, pa.int32()),
                pa.array([text[p : p + LENGTH] for p in places], pa.binary()),
                pa.array([text[max(0, p - REACH + 1) : p][::-1] for p in places], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "place", "right_part", "left_part"])


def _hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all passages around the anchors whose strings are common."""
    for batch in batches:
        for raw, doc_id, anchors in zip(batch.column("text"), batch.column("doc_id"), batch.column("anchors"), strict=True):
            ranges = [np.arange(a["first"], a["last"] + 1) for a in anchors.as_py() if a["common"]]
            if ranges:
                words, starts = find_words([raw.as_py().encode()]), np.concatenate(ranges)
                hashes = _string_hashes(words, starts + words.text_starts[0], LENGTH).view(np.int64)
                ids = pa.array(np.full(len(starts), doc_id.as_py()), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes), pa.array(starts, pa.int32())], ["doc_id", "passage", "start"])


def _matrix(parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in parts])
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), dtype=np.uint8).reshape(len(parts), width), lengths


def _common(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each two neighbouring rows."""
    differ = rows[1:] != rows[:-1]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(first, np.minimum(lengths[1:], lengths[:-1]))


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals (first, last, length) of sorted suffixes with a common prefix, inner ones first."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][1] > length:
            first, inner = stack.pop()
            yield first, i, inner
        if length >= 0 and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def extents(right: list[bytes], left: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeats around each suffix's anchor reach to the left and right (0, 0: none).

    ``right`` is sorted. Every repeat contains the anchor, so their union is one stretch.
    """
    n = len(right)
    reach = np.zeros((2, n), dtype=np.int64)
    rights, right_lengths = _matrix(right, length)
    lefts, left_lengths = _matrix(left, length)
    order = np.array(sorted(range(n), key=left.__getitem__))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.arange(n)
    stands = np.ones(n, dtype=bool)
    for first, last, shared in prefix_intervals(_common(rights, right_lengths).tolist()):
        members = np.flatnonzero(stands[first : last + 1]) + first
        members = members[np.argsort(rank[members])]
        common = _common(lefts[members], left_lengths[members])
        most = np.maximum(np.append(common, 0), np.append(0, common))
        repeats = most + shared >= length
        found = members[repeats]
        reach[0, found] = np.maximum(reach[0, found], most[repeats])
        reach[1, found] = np.maximum(reach[1, found], shared)
        # Equal left parts can't reach further in the intervals around this one.
        same = (common == left_lengths[members[1:]]) & (common == left_lengths[members[:-1]]) & repeats[1:] & repeats[:-1]
        stands[members[1:][same]] = False
    return reach[0], reach[1]


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of each document; rows arrive sorted by anchor string and right part."""
    key, rows = None, []

    def repeats() -> pa.RecordBatch:
        spans = []
        if len(rows) > 1:
            before, after = extents([r[2] for r in rows], [r[3] for r in rows])
            spans = [(r[0], r[1] - b, r[1] + a) for r, b, a in zip(rows, before.tolist(), after.tolist(), strict=True) if a]
        columns = [pa.array([s[i] for s in spans], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end"])

    for batch in batches:
        names = ("key", "doc_id", "place", "right_part", "left_part")
        for k, *row in zip(*(batch.column(n).to_pylist() for n in names), strict=True):
            if k != key:
                yield repeats()
                key, rows = k, []
            rows.append(row)
    yield repeats()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for raw, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            text, merged = raw.as_py().encode(), []
            for span in sorted((s["start"], s["end"]) for s in spans.as_py()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            # Passages are bytes, so an end can fall inside a character; what is left of it isn't text.
            out.append((len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        columns = [pa.array([r[i] for r in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_removed", "n_spans", "kept_sha256", "kept"])


def repeated_stretches(texts: DataFrame, group: int = GROUP) -> tuple[DataFrame, DataFrame]:
    """Stretches (``doc_id``, ``start``, ``end``) of repeated passages in different texts, and the texts they may lie in."""
    anchors = cut_lineage(texts.mapInArrow(_find_anchors, "doc_id long, key long, place int, first int, last int"), "anchors")
    counts = anchors.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key", (F.col("n") > group).alias("common"))
    by_text = anchors.join(counts, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "place", "first", "last", "common")).alias("anchors"))
    held = cut_lineage(texts.join(by_text, "doc_id"), "texts-with-repeats")
    suffixes = held.mapInArrow(_cut_suffixes, "key long, doc_id long, place int, right_part binary, left_part binary")
    found = suffixes.repartition("key").sortWithinPartitions("key", "right_part").mapInArrow(_find_repeats, "doc_id long, start int, end int")
    passages = held.filter(F.exists("anchors", lambda a: a["common"])).mapInArrow(_hash_passages, "doc_id long, passage long, start int")
    again = passages.groupBy("passage").agg(F.count("*").alias("n")).filter("n > 1").select("passage")
    common = passages.join(again, "passage").select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))
    return found.union(common), held


def without_repeats(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """Every document's ``text`` without repeated passages, with the bytes before, those removed, and a digest of the rest."""
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n_bytes, sha256 = F.octet_length("text").cast("long"), F.sha2("text", 256)
    sizes = cut_lineage(whole.filter(n_bytes >= LENGTH).select("doc_id", n_bytes.alias("n_bytes"), sha256.alias("sha256")), "text-digests")
    equal = sizes.groupBy("sha256").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    equal = cut_lineage(equal, "equal-texts")
    texts = whole.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    stretches, held = repeated_stretches(texts, group)
    spans = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = held.select("doc_id", "text").join(spans, "doc_id").mapInArrow(
        _remove, "doc_id long, n_removed long, n_spans long, kept_sha256 string, kept string"
    )
    nothing_left = F.lit(1).cast("long").alias("n_spans"), F.sha2(F.lit(""), 256).alias("kept_sha256"), F.lit("").alias("kept")
    copied = sizes.join(equal.filter("copies > 1"), "sha256").select("doc_id", F.col("n_bytes").alias("n_removed"), *nothing_left)
    changed = copied.unionByName(cut.join(copied, "doc_id", "left_anti")).dropDuplicates(["doc_id"])
    return whole.join(changed, "doc_id", "left").select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", sha256).alias("kept_sha256"),
        F.coalesce("kept", "text").alias("text"),
    )
