"""Corpus operators against plain versions of themselves, on small rows with odd ones among them."""

import hashlib
import pathlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import decontamination, mixing, near_duplicates, quality, quoted_threads, repeated_passages, secrets, sharding, url_trust

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def corpus() -> list[tuple]:
    """Texts of all kinds; the last three columns only clash with names that the operators use."""
    base, shared = sentence(1, 300), sentence(2, 120)
    texts = [None, "", " \n\t ", "Word", "two words", base, base, base.upper(), base + " tail", "x " + base + " y z", "é" * 700, "ab " * 400]
    texts += [f"{sentence(10 + i, 40)}\n{shared}\n{sentence(50 + i, 30)}" for i in range(8)]
    texts += [sentence(100 + i, 60) + "\nsame line\nsame line\n" for i in range(6)] + [sentence(200, 20_000)]
    sources = [None, "a", "b", "ü"]
    return [(i, t, "en" if i % 5 else None, sources[i % 4], "s", "s", "s") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts() -> dict[int, str]:
    return {row[0]: row[1] or "" for row in corpus()}


def shingles(text: str) -> frozenset:
    w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    return frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) if len(w) > 4 else frozenset([tuple(w)] if w else [])


def test_near_duplicates_are_the_components_of_all_similar_pairs(docs, nothing):
    sets = {i: shingles(t) for i, t in texts().items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 85).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_nodes_branch_until_they_are_small(spark):
    rng = np.random.default_rng(0)
    further = 8 * near_duplicates.BRANCH_TOKENS
    tokens = rng.integers(0, 3, (60, 8 + further)).tolist() + [[1] * (8 + further)] * 30
    records = spark.createDataFrame([(i, t[:8], t[8:]) for i, t in enumerate(tokens)], "doc_id long, roots array<long>, tokens array<int>")
    small, close = near_duplicates.split_nodes(records, 80, most=10)
    nodes: dict[int, set] = {}
    for r in small.collect():
        nodes.setdefault(r.path, set()).add(r.doc_id)
    assert max(map(len, nodes.values())) <= 10
    whole: dict[int, set] = {}
    for r in close.collect():
        whole.setdefault(r.path, set()).add(r.doc_id)
    assert all(set(range(60, 90)) <= ids for ids in whole.values())
    blocks: dict[int, set] = {}
    for r in near_duplicates.pivot_blocks(close, 10).collect():
        blocks.setdefault(r.path, set()).add(r.doc_id)
    assert max(map(len, blocks.values())) <= 30  # blocks are even only on average
    assert set(range(60, 90)) <= set().union(*blocks.values())


@pytest.mark.parametrize("percent", [80, 85, 100])
def test_comparing_by_rare_shingles_misses_no_link(percent):
    rng, sets = np.random.default_rng(percent), []
    for family in range(12):  # sets around a few centres, all with a common passage
        centre, passage = rng.integers(0, 10**6, rng.integers(1, 90)), np.arange(10**7, 10**7 + 40)
        for _ in range(rng.integers(1, 20)):
            changed = np.where(rng.random(len(centre)) < 0.08, rng.integers(0, 10**6, len(centre)), centre)
            sets.append(np.unique(np.concatenate([changed, passage[: 40 * (family % 3 > 0)]])).astype(np.uint64))
    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        return group
    held = [set(s.tolist()) for s in sets]
    similar = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(held[a] & held[b]) >= percent * len(held[a] | held[b])]
    found = near_duplicates.link_sets(np.arange(len(sets)), sets, percent)
    assert {(max(x), min(x)) for x in found} <= set(similar) and groups(found) == groups(similar)


def test_documents_far_from_the_pivot_meet_the_whole_node(spark):
    close = spark.createDataFrame([(1, i, 0) for i in range(40)], "path long, doc_id long, pivot long")
    components = spark.createDataFrame([(i, 0) for i in range(35)] + [(35, 35), (36, 35)], "id long, component long")
    blocks: dict[int, set] = {}
    for r in near_duplicates.stray_blocks(close, components, 6).collect():
        blocks.setdefault(r.path, set()).add(r.doc_id)
    met = {(a, b) for ids in blocks.values() for a in ids for b in ids}
    assert {(a, b) for a in range(35, 40) for b in range(40)} <= met
    assert near_duplicates.stray_blocks(close, components.filter("id < 35").union(spark.range(35, 40).selectExpr("id", "0L")), 6).count() == 0


def test_near_copies_beyond_a_node_are_linked_as_in_full_comparison(spark):
    rng = np.random.default_rng(4)
    base, rows = sentence(7, 120).split(), []
    for i in range(150):  # copies with one to four changed words: some are linked only through others
        words = list(base)
        for at in rng.choice(120, rng.integers(1, 5), replace=False):
            words[at] = f"changed{i}"
        rows.append((i, " ".join(words)))
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame, 85, node_documents=12).collect()}
    assert 1 < len(set(group)) < len(group) and got == dict(enumerate(group))


@pytest.mark.parametrize("group", [50_000, 1])
def test_repeated_passages_are_removed_byte_for_byte(docs, nothing, group):
    raw, length = {i: t.encode() for i, t in texts().items()}, repeated_passages.LENGTH
    seen = Counter(t[i : i + length] for t in raw.values() for i in range(len(t) - length + 1))
    expected = {}
    for doc_id, t in raw.items():
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        expected[doc_id] = (len(t), int(gone.sum()), int(np.diff(np.append(0, gone.astype(int))).clip(0).sum()), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"))
    got = {r[0]: tuple(r)[1:] for r in repeated_passages.without_repeats(docs, group).collect()}
    assert got == expected and any(e[1] for e in expected.values())
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_repeated_rows_and_missing_ids_give_one_result_each(spark):
    text = sentence(9, 200)
    rows = [(1, text), (1, text), (2, "short"), (2, "short"), (None, text), (3, sentence(10, 200))]
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, "" if i == 1 else t) for i, t in rows)


def test_prefix_intervals_of_a_suffix_array():
    text = "banana"
    order = sorted(range(6), key=lambda i: text[i:])
    common = [next((k for k in range(6) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or not text[b + k : b + k + 1]), 6) for a, b in zip(order, order[1:])]
    found = {text[order[a] : order[a] + n]: b - a + 1 for a, b, n in repeated_passages.prefix_intervals(common)}
    assert found == {"ana": 2, "a": 3, "na": 2, "": 6}


def test_quality_measures_match_plain_counts(docs, nothing):
    def plain(text: str) -> tuple:
        w, seen, dup, repeated = WORD.findall(text), set(), 0, set()
        windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        for i in range(len(w) - 7):
            if windows[tuple(w[i : i + 8])] > 1:
                repeated |= set(range(i, i + 8))
        for line in text.split("\n"):
            if WORD.search(line):
                dup += line in seen
                seen.add(line)
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), dup, len(repeated)

    rows = quality.judged(docs).collect()
    assert {r[0]: tuple(r)[1:6] for r in rows} == {i: plain(t) for i, t in texts().items()}
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.base_failed and r.kept) for r in rows)
    assert quality.judged(nothing).count() == 0


def test_quality_limits_follow_each_group(spark):
    plain = [(i, sentence(i, 60), "en", "prose", None, None, None) for i in range(600)]
    tables = [(1000 + i, " ".join(f"{w} |" for w in sentence(i, 60).split()), "en", "tables", None, None, None) for i in range(600)]
    stray = [(5000, tables[0][1], "en", "prose", None, None, None)]
    kept = {r.doc_id: r.kept for r in quality.judged(spark.createDataFrame(plain + tables + stray, SCHEMA)).collect()}
    assert not kept.pop(5000) and all(kept.values())


@pytest.mark.parametrize("n", [200, 499, 500])
def test_quality_limits_do_not_jump_with_the_size_of_a_group(spark, n):
    plain = [(i, sentence(i, 60), "en", "prose", None, None, None) for i in range(2000)]
    tables = [(5000 + i, " ".join(f"{w} |" for w in sentence(i, 60).split()), "en", "tables", None, None, None) for i in range(n)]
    few = [(9000 + i, tables[i][1], "en", "new", None, None, None) for i in range(3)]
    kept = {r.doc_id: r.kept for r in quality.judged(spark.createDataFrame(plain + tables + few, SCHEMA)).collect()}
    assert not any(kept.pop(9000 + i) for i in range(3)) and all(kept.values())


def test_groups_without_any_words_are_rejected(spark):
    rows = [(i, sentence(i, 60), "en", "web") for i in range(20)] + [(100, None, None, None), (101, "", "de", "web"), (102, " \n", "en", "mail")]
    judged = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.collect() if not r.kept} == {100, 101, 102}


def test_secrets_are_found_where_the_patterns_match(spark, nothing):
    # Made-up credentials for the test.
    rows = ["ApI_KEY = 'abcdef123'", "token: short", "é AKIA" + "Q" * 16, "0123456789abcdef" * 2, "ſecret=abcdefgh", "secret=secret=abcdefgh", None, "", "http://u:pw@host"]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secrets.secret_report(frame).collect()}
    expected = ["assign:0:20", "", "access:2:22", "hex:0:32", "", "assign:0:22", "", "", "url_login:4:12"]
    assert [got[i] for i in range(len(rows))] == expected
    assert secrets.secret_report(nothing).count() == 0


def test_trigram_queries_never_miss_a_match():
    for pattern, text in [(r"(?i:ab?c+d)efg", "xABCCDefg"), (r"foo(bar|b)z{2,3}", "foobzz"), (r"[xy]abc?", "yab"), (r"a.c", "abc")]:
        query = secrets.trigram_query(pattern)
        index = secrets.TrigramIndex(secrets._trigrams(query))
        assert re.search(pattern, text)
        assert secrets.matching(query, index.postings([b"none", text.encode()]), np.arange(2)).tolist()[-1] == 1


def test_mix_fills_targets_and_reruns_agree(docs, nothing):
    rows = mixing.mix_sizes(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t)) for i, t in texts().items()}
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in mixing.mix_sizes(docs.repartition(5)).collect()}
    totals = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in totals.values()) == pytest.approx(1.5 * sum(s for s, _ in totals.values()))
    assert all(t <= 2 * s + 1e-6 for s, t in totals.values()) and all(r.taken <= 2 * r["size"] for r in rows)
    for source, (_, target) in totals.items():
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own) / 2 + 1
    assert mixing.mix(docs).count() == sum(r.copies for r in rows) and mixing.mix(docs).columns == docs.columns
    assert mixing.mix_sizes(nothing).count() == 0


def test_shards_are_balanced_and_positions_have_no_gaps(spark, nothing):
    rows = [(i, "x" * (i % 90), None, None, None, None, None) for i in range(3000)]
    placed = sharding.shard_positions(spark.createDataFrame(rows, SCHEMA), 7).collect()
    loads, places = Counter(), {}
    for r in placed:
        loads[r.shard] += r["size"]
        places.setdefault(r.shard, []).append(r.slot)
    assert max(loads.values()) - min(loads.values()) < 100 and len(loads) == 7
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.shard_positions(nothing, 7).count() == 0


def test_rebalancing_moves_few_slots(spark):
    totals = spark.createDataFrame([(i, 100 + i % 7, 1) for i in range(700)], "virtual_slot int, bytes long, rows long")
    first = {r.virtual_slot: r.shard for r in sharding.assign_slots(totals, 7).collect()}
    current = spark.createDataFrame(list(first.items()), "virtual_slot int, shard int")
    second = {r.virtual_slot: r.shard for r in sharding.assign_slots(totals, 8, current).collect()}
    moved = [s for s in first if first[s] != second[s]]
    assert len(second) == 700 and 70 <= len(moved) <= 110


def test_a_kept_map_is_edited_and_moves_only_what_it_must(spark, nothing, scratch):
    rows = [(i, "x" * (i % 90), i) for i in range(30_000)] + [(None, None, -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, virtual_slot int")

    def shards(n, docs=docs):
        placed = sharding.add_shards(docs, n, map_folder=scratch)
        assert placed.columns == ["doc_id", "text", "virtual_slot", "shard"]
        return {r.virtual_slot: r.shard for r in placed.collect()}

    first, again, more = shards(7), shards(7), shards(8)
    assert len(first) == 30_001 and first == again
    moved = [i for i in first if first[i] != more[i]]
    assert 30_001 / 8 * 0.9 < len(moved) < 30_001 / 8 * 1.2
    # Slots that are empty in one run keep their shard for the next.
    shards(8, docs.limit(0))
    assert shards(8) == more
    assert sorted(p.name for p in pathlib.Path(scratch, "4096-slots").iterdir()) == [f"version={v}" for v in range(1, 6)]
    assert set(shards(3).values()) == {0, 1, 2}


@pytest.mark.parametrize("weight", [0.1, 1.0, 100.0])
def test_key_ranges_stay_small_for_every_quality(spark, weight):
    ids = spark.range(100_000).withColumnRenamed("id", "doc_id")
    ranged = ids.select(mixing.key_range(mixing.exponential_key(F.lit(weight), 0), 100).alias("range"))
    assert max(r["count"] for r in ranged.groupBy("range").count().collect()) < 100_000 / 100 / np.e * 1.3


def test_source_targets_match_handing_out_again_and_again(spark):
    sizes = {"a": 100, "b": 5000, "c": 10, "d": 900, "e": 0, None: 300}
    weights = dict(zip(sizes, [3, 1, 2, 3, 1, 2]))
    targets, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), 1.5 * sum(sizes.values())
    while left > 1e-9 and open_:
        share, left = left / sum(weights[s] for s in open_), 0.0
        for s in list(open_):
            targets[s] += share * weights[s]
            if targets[s] >= 2 * sizes[s]:
                left += targets[s] - 2 * sizes[s]
                targets[s] = 2.0 * sizes[s]
                open_.remove(s)
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(targets)


def test_benchmark_leaks_do_not_depend_on_how_windows_are_joined(spark):
    # Made-up questions; documents without an id and repeated rows are among those that hold them.
    items = [(i, f"{sentence(900 + i, 12)} and {i} of them?") for i in range(30)]
    rows = [(i if i % 7 else None, f"{sentence(i, 50)} {items[i % 30][1]} {sentence(i + 500, 400)}") for i in range(60)] * 2
    rows += [(1000 + i, sentence(2000 + i, 300)) for i in range(40)] + [(2000, ""), (2001, None)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    expected = {(d, i) for d, text in rows for i, item in items if text and item in text}

    def found():
        got = [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()]
        assert len(got) == len(set(got))
        return set(got)

    assert found() == expected
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert found() == expected
        met = decontamination.meetings(docs, benchmark)
        assert met.columns == ["doc_id", "text_hash", "item_id", "shifts"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_changed_questions_are_found_only_when_consistent(spark, nothing):
    question = "If {a} buys {n} apples and {b} buys 5 apples for 12 km then how many apples does {a} have after {b} gives 2 more?"
    items = spark.createDataFrame([(1, question.format(a="Anna", b="Bob", n=3)), (2, None), (3, "")], "item_id int, text string")
    rows = [question.format(a="Carl", b="Dora", n=9), question.format(a="Carl", b="Dora", n=9).replace("does Carl", "does Emil").replace("after Dora", "after Fritz")]
    rows = [f"Some words before. {r} Some after." for r in rows] + [None, "", "nothing alike at all here"]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.reparameterised) for r in decontamination.contaminated(frame, items).collect()] == [(0, 1, True)]
    assert {r.doc_id for r in decontamination.without_benchmark(frame, items).collect()} == {1, 2, 3, 4}
    assert decontamination.contaminated(nothing, items).count() == 0


def test_short_items_are_found_at_every_place(spark):
    # Made-up benchmark items for the test.
    texts = ["Why do cats sleep so long at night?", "What is 3 plus 5?", "Paris", "42", "Name the largest of all known moons near Saturn today"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    rows = [(10 * i + k, " ".join(["word"] * k + [t, "and more"])) for i, t in enumerate(texts) for k in range(6)]
    rows += [(100, "there were 17 of them in London"), (101, "they said What is 4 plus 9? and left")]
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert got == {(10 * i + k, i) for i in range(5) for k in range(6)} | {(101, 1)}


def test_each_occurrence_of_an_item_is_judged_by_itself(spark):
    # Made-up benchmark items for the test.
    question = "If {a} buys {n} apples and {b} buys 5 apples then how many apples does {a} have after {b} gives {n} more?"
    original, numbers = question.format(a="Anna", b="Bob", n=3), " ".join(str(x) for x in (4, 8, 15, 16, 23, 42, 4, 8, 99, 7, 1, 4, 12, 8))
    items = spark.createDataFrame([(1, original), (2, numbers)], "item_id int, text string")
    variants = " Then: ".join([original, question.format(a="Carl", b="Dora", n=9), question.format(a="Emil", b="Fritz", n=7)])
    head, tail = original.split(" then ")
    rows = [f"So: {variants}", f"Row {numbers} end", " ".join(str(x) for x in range(100, 160)), f"So: {head} and a few other words then {tail}"]
    found = decontamination.contaminated(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id, r.reparameterised) for r in found.collect()} == {(0, 1, False), (1, 2, False), (3, 1, False)}


def test_replies_follow_their_quotes(spark):
    # Made-up messages for the test.
    rows = [
        (1, "Shall we meet?"),
        (2, "On Monday A wrote:\n> Shall we  MEET?\nYes, at noon."),
        (3, "> > Shall we meet?\n> Yes, at noon.\n\nFine."),
        (4, "> never written by anyone\nHello"),
        (5, None),
        (6, "> Fine.\nSee you."),
    ]
    got = {r.message_id: r for r in quoted_threads.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in got.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, None, 0), 5: (5, None, 0), 6: (1, 3, 3),
    }
    assert [got[i].text for i in (2, 3, 5)] == ["Yes, at noon.", "Fine.", ""]


def test_replies_stay_in_their_conversation_when_texts_recur(spark):
    # Made-up messages for the test.
    rows = [
        (1, "Is it open?"),
        (2, "> Is it open?\nYes."),
        (3, "Is it far?"),
        (4, "> Is it far?\nYes."),
        (5, "> > Is it open?\n> Yes.\nThen I come."),
        (6, "> > Is it far?\n> Yes.\nThen I stay."),
        (7, "Is it open?"),
        (8, "> Is it open?\nNot today."),
        (9, "First part.\n\nThanks."),
        (10, "Thanks."),
        (11, "Left out.\n\nFirst part.\n\nThanks."),
        (12, "Thanks."),
        (13, "> Left out.\n\n> Thanks.\nWelcome."),
    ]
    frame = spark.createDataFrame(rows, "message_id long, text string").repartition(3)
    got = {r.message_id: r.parent_id for r in quoted_threads.conversations(frame).collect()}
    assert got == {1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: 4, 7: None, 8: 7, 9: None, 10: None, 11: None, 12: None, 13: 11}


def test_urls_follow_rules_then_links(spark):
    urls = ["https://A.example.com/x", "http://example.com/en/1?q", "http://www.example.com/en/1", "http://bad.net/fr/2", "http://farm.org/a", "http://good.org/", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([(urls[4], urls[3]), (urls[0], urls[5]), (None, urls[5]), (urls[0], None)], "url string, target string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judged_pages(pages, links).collect()}
    assert got == {
        0: ("a.example.com", "/x", "com/", "allow"),
        1: ("example.com", "/en/1", "example.com/en/", "block"),
        2: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        3: ("bad.net", "/fr/2", "net/fr/", "block"),
        4: ("farm.org", "/a", None, "block"),
        5: ("good.org", "/", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }


def test_trust_and_distrust_equal_a_plain_power_iteration(spark):
    rng, n = np.random.default_rng(5), 40
    names = [f"h{i}.{'com' if i % 5 == 0 else 'net' if i % 5 == 1 else 'org'}" for i in range(n)]
    ends = rng.zipf(1.4, size=(600, 2)) % n  # a few hosts get many of the links
    links = spark.createDataFrame([(f"http://{names[a]}/p", f"HTTP://{names[b].upper()}/q") for a, b in ends.tolist()], "url string, target string")
    pages = [(i, f"http://{name}/fr/{i}", "x") for i, name in enumerate(names)] + [(n, names[0], "x"), (n + 1, None, "x"), (n + 1, f"http://{names[6]}/fr/", "x")]
    judged = url_trust.judged_pages(spark.createDataFrame(pages, "page_id long, url string, trust string"), links).collect()

    edges = np.zeros((n, n))
    np.add.at(edges, tuple(ends.T), 1)
    np.fill_diagonal(edges, 0)
    seeds = {"trust": np.array([float(i % 5 == 0) for i in range(n)]), "distrust": np.array([(i % 5 == 1) * (1.0 + (i == 6)) for i in range(n)])}
    expected = {}
    for kind, seed in seeds.items():
        flows, seed = edges if kind == "trust" else edges.T, seed / seed.sum()
        shares, score = flows / np.maximum(1, flows.sum(axis=1, keepdims=True)), seed
        for _ in range(url_trust.STEPS):
            score = (1 - url_trust.DAMPING) * seed + url_trust.DAMPING * score @ shares
        expected[kind] = score
    assert len(judged) == len(pages)
    verdicts = set()
    for row in judged:
        if row.host:
            i = names.index(row.host)
            assert (row.trust or 0, row.distrust or 0) == pytest.approx((expected["trust"][i], expected["distrust"][i]))
            if row.rule is None:
                assert row.verdict == ("block" if expected["distrust"][i] > expected["trust"][i] else "allow")
                verdicts.add(row.verdict)
        else:
            assert (row.rule, row.verdict) == (None, "allow")
    assert verdicts == {"allow", "block"}


def test_urls_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_trust.judged_pages(pages, url_trust.page_links(pages)).collect() == []
