"""Token ids of documents in binary files, every id in as few bits as the vocabulary needs.

A file holds whole documents, as little-endian integers:

* eight 64-bit numbers: MAGIC, bits of an id, number of documents, partition and
  position of the file (files in this order hold ascending ids), three unused
* for each document its id (64 bits), and its number of tokens (64 bits)
* for each document the byte at which its block begins, and the end of the last one
* the blocks: ids one after another, highest bit first, filled up to a whole byte
* one line feed

All ids of a block have one width, so NumPy unpacks any stretch of them at once.
:class:`TokenFile` reads a document, or a part of one, from a mapped file without
touching the rest.

Documents are sorted by id first, and each task then encodes its part of them into
files, so that ids are written once and never moved. Spark's own writer stores
the files, on any file system it knows, and leaves none of a failed task's. NULL
and empty texts have the end id alone.
NULL document ids come first and read back as NULL. Rows with one id keep no
particular order. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.runtime import cut_lineage

END_ID = 2
FILE_BYTES = 1 << 25  # of text for a task, and of packed ids in a file, unless one document has more
KNOWN_PIECES = 300_000  # whose ids a process remembers
MAGIC = 0x31534449  # "IDS1"
HEADER = 8
UNPACK_IDS = 1 << 16  # ids unpacked at once take 32 times their number in bytes
_NO_ID = np.iinfo(np.int64).min


def id_bits(vocabulary: int) -> int:
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, filled up to a whole byte."""
    parts = []
    for first in range(0, len(ids), UNPACK_IDS):  # a multiple of eight, so every part but the last is whole bytes
        wide = np.ascontiguousarray(ids[first : first + UNPACK_IDS], dtype=">u4").view(np.uint8).reshape(-1, 4)
        parts.append(np.packbits(np.unpackbits(wide, axis=1)[:, 32 - bits :]).tobytes())
    return b"".join(parts)


def unpack(block: np.ndarray, bits: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a block of bytes."""
    out = np.empty(max(0, last - first), dtype="<u4")
    for at in range(first, last, UNPACK_IDS):
        n, start = min(UNPACK_IDS, last - at), at * bits
        held = np.unpackbits(block[start // 8 : (start + n * bits + 7) // 8])[start % 8 :][: n * bits]
        wide = np.zeros((n, 32), dtype=np.uint8)
        wide[:, 32 - bits :] = held.reshape(n, bits)
        out[at - first : at - first + n] = np.packbits(wide, axis=1).view(">u4").ravel()
    return out


class TokenFile:
    """Random access to the documents of one file, given its bytes or a memory map of them."""

    def __init__(self, content: bytes | np.ndarray):
        self.content = np.frombuffer(content, dtype=np.uint8) if isinstance(content, bytes) else content
        magic, self.bits, n, self.partition, self.position = self._numbers(0, 5).tolist()
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        self.doc_ids, self.counts = self._numbers(HEADER, n), self._numbers(HEADER + n, n)
        self.offsets = self._numbers(HEADER + 2 * n, n + 1)

    def _numbers(self, first: int, n: int) -> np.ndarray:
        return self.content[8 * first : 8 * (first + n)].view("<i8")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def tokens(self, document: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids of a document of the file, or those from ``first`` up to ``last``."""
        count = int(self.counts[document])
        block = self.content[self.offsets[document] : self.offsets[document + 1]]
        return unpack(block, self.bits, first, count if last is None else min(last, count))


@cache
def _tokenizer(path: str):
    """The tokenizer at ``path``, loaded once a process; threads of its own would each hold memory beside the task's."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Encoder:
    """Encodes texts, and each piece of them once as long as it is remembered.

    A byte-level tokenizer never joins a space that a printable ASCII character
    follows with what stands before it. Texts fall into pieces there, mostly
    words, whose ids make up those of the text. Pieces that aren't known yet are
    encoded together, as one text. Its tokens have as many characters in the
    vocabulary as bytes, which tells where each piece ends. Other tokenizers get
    whole texts.
    """

    _PIECES = re.compile("(?= [!-~])")

    def __init__(self, path: str, end_id: int):
        self.tokenizer, self.end = _tokenizer(path), np.array([end_id], dtype="<u4").tobytes()
        self.bits = id_bits(max(self.tokenizer.get_vocab_size(), end_id + 1))
        parts = json.loads(self.tokenizer.to_str())
        splitter = parts["pre_tokenizer"] or {}
        bare = not parts["normalizer"] and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in parts["added_tokens"])
        self.splits = bare and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        self.known: dict[str, bytes] = {}
        self.lengths = np.zeros(2**self.bits, dtype=np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.lengths[number] = len(token)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def ids(self, text: str) -> np.ndarray:
        """Ids of the text and the end id."""
        if not self.splits:
            return np.frombuffer(self._encode(text).tobytes() + self.end, dtype="<u4")
        first, *pieces = self._PIECES.split(text)
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        new = [p for p in set(pieces) if p not in self.known]
        found = self._encode("".join([first, *new]))
        ends = np.cumsum([len(p.encode()) for p in (first, *new)])
        cuts = (4 * np.searchsorted(np.cumsum(self.lengths[found]), ends, side="right")).tolist()
        raw = found.tobytes()
        self.known.update(zip(new, (raw[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))
        return np.frombuffer(b"".join([raw[: cuts[0]], *map(self.known.__getitem__, pieces), self.end]), dtype="<u4")


def _file(documents: list[tuple], partition: int, position: int) -> bytes:
    n = len(documents)
    ids = [_NO_ID if d[0] is None else d[0] for d in documents]
    offsets = 8 * (HEADER + 3 * n + 1) + np.cumsum([0, *(len(d[3]) for d in documents)])
    numbers = [MAGIC, documents[0][2], n, partition, position, 0, 0, 0, *ids, *(d[1] for d in documents), *offsets.tolist()]
    return np.array(numbers, dtype="<i8").tobytes() + b"".join(d[3] for d in documents)


def _file_writer(tokenizer_path: str, end_id: int, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode the sorted documents of a partition and join them into files."""
        from pyspark import TaskContext

        encoder, partition = Encoder(tokenizer_path, end_id), TaskContext.get().partitionId()
        position, held, size = 0, [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([_file(held, partition, position)], pa.binary())], ["content"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.ids(text.as_py() or "")
                block = pack(ids, encoder.bits)
                if held and size + len(block) > file_bytes:
                    yield file()
                    position, held, size = position + 1, [], 0
                held.append((doc_id, len(ids), encoder.bits, block))
                size += len(block)
        if held:
            yield file()

    return write


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> None:
    """Encode all documents and write them to files under ``path``, by ascending id; fails if ``path`` exists.

    ``tokenizer_path`` is a file of the tokenizers library that every executor can read.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(total // file_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism)
    placed = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    # The text writer stores a string's bytes as they are, and a line feed after each: one row is one file.
    files = placed.mapInArrow(_file_writer(tokenizer_path, end_id, file_bytes), "content binary").select(F.col("content").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            if not len(content.as_buffer()):
                continue
            file = TokenFile(np.frombuffer(content.as_buffer(), dtype=np.uint8))
            n = len(file)
            columns = [
                pa.array(np.full(n, file.partition), pa.int64()),
                pa.array(np.full(n, file.position), pa.int64()),
                pa.array(np.arange(n), pa.int64()),
                pa.array(file.doc_ids, pa.int64(), mask=file.doc_ids == _NO_ID),
                pa.array(file.counts, pa.int64()),
                pa.array([zlib.crc32(file.tokens(i)) for i in range(n)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["partition", "position", "place", "doc_id", "n_tokens", "ids_crc32"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """For every document in the files: the ids before it (``start``), its number of tokens, and a checksum of its ids.

    The checksum is that of the ids as 32-bit integers. Files are summed up
    first, so that documents are only numbered within their own.
    """
    schema = "partition long, position long, place long, doc_id long, n_tokens long, ids_crc32 long"
    files = spark.read.format("binaryFile").load(path).select("content")
    found = cut_lineage(files.mapInArrow(_documents, schema), "documents-read")
    within = Window.partitionBy("partition", "position").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    # One row a file, so that a single task can add them up.
    earlier = Window.orderBy("partition", "position").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.groupBy("partition", "position").agg(F.sum("n_tokens").alias("n"))
    offsets = totals.select("partition", "position", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return found.join(offsets, ["partition", "position"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
