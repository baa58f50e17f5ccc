"""Secret scans over an inverted trigram index.

From each rule's pattern a Boolean query is derived: which trigrams a text must
hold for the pattern to match at all. Every run of texts gets an index from
those trigrams to the texts that hold them; its postings are intersected and
united as the query says, and only the texts that remain are searched with the
pattern. A rule without a mandatory trigram searches every text.

NULL and empty texts hold no secrets. Repeated rows are scanned alike. Other
columns of the input do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import text_runs

MOST_LITERALS = 64  # alternatives followed while literal text is put together
SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``least`` characters are needed in ``group`` of the match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of hexadecimal digits of at least this length; shorter runs never match.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)
BASE_KINDS = ("assign", "access", "hex")


def _all_of(parts: list) -> tuple | None:
    parts = [p for p in parts if p is not None]
    return ("and", *parts) if parts else None


def _any_of(parts: list) -> tuple | None:
    return ("or", *parts) if parts and all(p is not None for p in parts) else None


def _of_literals(texts: set[str]) -> tuple | None:
    """Every literal's trigrams, or the next one's; none if a literal is too short for a trigram."""
    return _any_of([_all_of([t[i : i + 3] for i in range(len(t) - 2)]) for t in sorted(texts)])


def _read(node: tuple) -> tuple[set[str] | None, tuple | None]:
    """The literal texts that a part of a pattern can match (None: too many), and the trigrams it needs."""
    kind, value = node
    if kind is kinds.LITERAL:
        return {chr(value).lower()}, None
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}, None
    if kind is kinds.AT:
        return {""}, None
    if kind is kinds.SUBPATTERN:
        return _read_all(value[-1])
    if kind is kinds.BRANCH:
        sides = [_read_all(side) for side in value[1]]
        if all(texts is not None for texts, _ in sides):
            return set().union(*(texts for texts, _ in sides)), None
        return None, _any_of([query if texts is None else _of_literals(texts) for texts, query in sides])
    if kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT):
        least, most, inner = value
        texts, query = _read_all(inner)
        if most == 1 and texts is not None:
            return texts | {""}, None
        return None, query if least and texts is None else _of_literals(texts) if least and texts else None
    return None, None


def _read_all(nodes) -> tuple[set[str] | None, tuple | None]:
    together, queries, exact = {""}, [], True
    for node in nodes:
        texts, query = _read(node)
        if texts is not None and len(texts) * len(together) <= MOST_LITERALS:
            together = {a + b for a in together for b in texts}
            continue
        queries += [_of_literals(together), query]
        together, exact = texts if texts is not None else {""}, False
    return (together, None) if exact else (None, _all_of([*queries, _of_literals(together)]))


def trigram_query(pattern: str) -> tuple | None:
    """Trigrams (lower case) that a text needs to match: nested ("and" | "or", ...), None if there are none."""
    texts, query = _read_all(parser.parse(pattern))
    return query if texts is None else _of_literals(texts)


def _trigrams(query: tuple | str | None) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set().union(*(_trigrams(q) for q in query[1:])) if query else set()


class TrigramIndex:
    """Postings of the wanted trigrams over runs of texts."""

    def __init__(self, wanted: set[str]):
        # Trigrams of ASCII letters; others can't be looked up by three bytes and are left to the search itself.
        self.numbers = {t: i + 1 for i, t in enumerate(sorted(t for t in wanted if t.isascii()))}
        self.table = np.zeros(1 << 24, dtype=np.uint16)
        for trigram, number in self.numbers.items():
            self.table[int.from_bytes(trigram.encode(), "big")] = number

    def postings(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        joined = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0", dtype=np.uint8).astype(np.uint32)
        found = self.table[(joined[:-2] << 16) | (joined[1:-1] << 8) | joined[2:]]
        at = np.flatnonzero(found)
        text = np.searchsorted(np.cumsum([len(t) + 2 for t in texts]), at, side="right")
        pairs = np.unique(found[at].astype(np.int64) * len(texts) + text)
        return {t: pairs[np.searchsorted(pairs, n * len(texts)) : np.searchsorted(pairs, (n + 1) * len(texts))] % len(texts) for t, n in self.numbers.items()}


def matching(query: tuple | str | None, postings: dict[str, np.ndarray], everything: np.ndarray) -> np.ndarray:
    """Numbers of the texts that satisfy a trigram query."""
    if query is None:
        return everything
    if isinstance(query, str):
        return postings.get(query, everything)
    out = matching(query[1], postings, everything)
    for part in query[2:]:
        out = (np.intersect1d if query[0] == "and" else np.union1d)(out, matching(part, postings, everything))
    return out


def _scanner(rules: tuple[Rule, ...]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [(rule, trigram_query(rule.pattern), re.compile(rule.pattern, re.ASCII)) for rule in rules]
        index = TrigramIndex(set().union(*(_trigrams(query) for _, query, _ in queries)))
        for batch in batches:
            for first, texts in text_runs(batch.column("text")):
                postings, everything = index.postings(texts), np.arange(len(texts))
                spans: list[list] = [[] for _ in texts]
                decoded: dict[int, str] = {}
                for rank, (rule, query, pattern) in enumerate(queries):
                    for i in matching(query, postings, everything).tolist():
                        if i not in decoded:
                            decoded[i] = texts[i].decode()
                        for m in pattern.finditer(decoded[i]):
                            if len(m.group(rule.group)) >= rule.least:
                                spans[i].append((m.start(), rank, m.end()))
                found = [[{"kind": rules[rank].kind, "start": start, "end": end} for start, rank, end in sorted(s)] for s in spans]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), pa.array(found, kind)], ["doc_id", "spans"])

    return scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For every document its ``spans``: kind, first character and end (exclusive), by start, then order of the rules."""
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, spans {SPANS}"
    return docs.select("doc_id", "text").mapInArrow(_scanner(rules), schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets in every document, with a digest of the basic kinds."""
    found = find_secrets(docs)
    kinds_found = F.col("spans.kind")
    counts = [(F.size(kinds_found) - F.size(F.array_remove(kinds_found, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
