"""Infilling texts, filter audits and token files against plain versions, on small rows with odd ones among them."""

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import fill_in_middle, filter_audit, token_files
from tests.llm.test_corpus import SCHEMA, WORD, corpus

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
EXTRA = ["a <P> b", "ends with <S", "P> begins", " lead", "trail  ", "\x85 next line \x1c x", "日本 語\n\n語", "CAPS CAPS CAPS", "a # b", "𝔘𝔫𝔦 x " * 30]


def rows() -> list[tuple]:
    # Ids far apart, so that the draws of many documents are tried.
    texts = [r[1] for r in corpus()] + EXTRA * 3
    return [(7 * i - 3, t, "en", [None, "", "a", "b"][i % 4], "s", "s", "s") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def infilled(doc_id: int, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    first, last = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:last]), "".join(units[last:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    sizes = len(prefix), len(middle)
    if draws[3] % 100 < 80:
        return len(units), "spm", *sizes, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", *sizes, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_texts_are_cut_where_drawn_and_can_be_rebuilt(docs, nothing):
    made = fill_in_middle.fill_in_middle(docs).withColumn("restored", fill_in_middle.restored()).collect()
    expected = {r[0]: infilled(r[0], r[1] or "") for r in rows()}
    assert {r.doc_id: tuple(r)[1:6] for r in made} == expected
    assert {r.doc_id: r.restored for r in made} == {r[0]: r[1] or "" for r in rows()}
    assert {e[1] for e in expected.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(nothing).count() == 0


def test_a_text_in_pieces_of_any_size_is_rebuilt(spark):
    some = spark.createDataFrame([(None, "x y"), (1, "x y"), (1, "x y")], "doc_id long, text string")
    made = fill_in_middle.fill_in_middle(some, split_percent=100, suffix_first_percent=0).withColumn("restored", fill_in_middle.restored())
    assert [(r.form, r.restored) for r in made.collect()] == [("psm", "x y")] * 3


def test_wavelet_matrix_counts_every_symbol_up_to_every_place():
    symbols = np.random.default_rng(1).integers(0, 8, 300).astype(np.uint8)
    matrix, places = fill_in_middle.WaveletMatrix(symbols, 3), np.arange(301)
    for symbol in range(8):
        assert matrix.rank(symbol, places).tolist() == [0, *np.cumsum(symbols == symbol).tolist()]


def failing(docs: list[tuple]) -> list[tuple]:
    """Part, failed filters, and marks of each document, counted in plain Python."""
    seen, out = set(), []
    for doc_id, text, part in sorted((r[0], r[1] or "", r[3] or "") for r in docs):
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        out.append((part, "".join(f for f in fails if fails[f]), doc_id % 3 == 0, doc_id % 5 == 0))
    return out


def test_filter_audit_matches_running_every_order(spark, docs, nothing):
    marks = [(r[0], int(r[0] % 3 == 0), int(r[0] % 5 == 0)) for r in rows() if r[0] % 3 == 0 or r[0] % 5 == 0] + [(10**6, 1, 1), (None, 1, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    documents, expected = failing(rows()), {}
    for part in {d[0] for d in documents}:
        shares = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in documents if d[0] == part]
            failed = Counter(f for d in left for f in d[1])
            alone = Counter(d[1] for d in left)
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                shares[f] += len(gone)
                lost = sum(d[2] for d in gone), sum(d[3] for d in gone)
                expected[part, order, step] = [len(left), len(gone), failed[f] - len(gone), alone[f], *lost]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shares[order[step - 1]])
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit(filter_audit.failure_counts(docs, labels)).collect()}
    assert got == expected and len(got) == 3 * 120 * 5
    assert filter_audit.audit(filter_audit.failure_counts(nothing, labels)).count() == 0


def test_potentials_give_fair_shares_of_any_game():
    worth = np.random.default_rng(2).integers(0, 50, 8)
    worth[0] = 0
    potential = filter_audit.potentials(worth)
    for player in range(3):
        share = 0
        for order in permutations(range(3)):
            before = sum(1 << p for p in order[: order.index(player)])
            share += worth[before | 1 << player] - worth[before]
        assert potential[7] - potential[7 - (1 << player)] == share


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("file_bytes", [1 << 25, 1000])
def test_tokens_come_back_from_files(spark, docs, nothing, tokenizer_path, scratch, file_bytes):
    from tokenizers import Tokenizer

    tokenizer, start, expected = Tokenizer.from_file(tokenizer_path), 0, {}
    for doc_id, text in sorted((r[0], r[1] or "") for r in rows()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID], dtype="<u4")
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids.tobytes())), start + len(ids)
    token_files.write_tokens(docs, f"{scratch}/ids", tokenizer_path, file_bytes=file_bytes)
    assert {r.doc_id: tuple(r)[1:] for r in token_files.read_tokens(spark, f"{scratch}/ids").collect()} == expected
    token_files.write_tokens(nothing, f"{scratch}/none", tokenizer_path)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_pieces_encode_like_whole_texts(tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_PIECES", 300)
    encoder, rng = token_files.Encoder(tokenizer_path, token_files.END_ID), np.random.default_rng(3)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\x1c", "\x85", "\u3000", "a", "Word", "it's", "'s", "12", "#!", "é", "日本", "<|endoftext|>", "_", "\u0301", "𝔘"]
    assert encoder.splits
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(0, 12)))
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text).tolist() == [*whole, token_files.END_ID], repr(text)


def test_a_file_gives_parts_of_documents(spark, tokenizer_path, scratch):
    from tokenizers import Tokenizer

    text = "some words to encode " * 5000
    some = spark.createDataFrame([(3, text), (None, "no id"), (5, "last")], "doc_id long, text string")
    token_files.write_tokens(some, scratch + "/ids", tokenizer_path)
    found = spark.read.format("binaryFile").load(scratch + "/ids").filter(F.col("length") > 0).collect()
    files = sorted((token_files.TokenFile(bytes(r.content)) for r in found), key=lambda f: (f.partition, f.position))
    documents = [(f, i) for f in files for i in range(len(f))]
    file, at = documents[1]
    ids = Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids
    assert len(documents) == 3 and file.tokens(at).tolist() == [*ids, token_files.END_ID]
    assert file.tokens(at, 7001, 7013).tolist() == ids[7001:7013]
    with pytest.raises(ValueError):
        token_files.TokenFile(bytes(64))


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_ids_are_packed_without_gaps(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 70_001)
    block = token_files.pack(ids, bits)
    assert len(block) == -(-len(ids) * bits // 8)
    packed = np.frombuffer(block, dtype=np.uint8)
    assert (token_files.unpack(packed, bits, 0, len(ids)) == ids).all()
    assert (token_files.unpack(packed, bits, 65_533, 65_545) == ids[65_533:65_545]).all()
