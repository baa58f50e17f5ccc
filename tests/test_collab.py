"""Factor model, dense indices and approximate distinct counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import collab


def ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id string, product_id string, visits bigint")


def test_dense_index_matches_a_global_ranking(spark):
    rng = np.random.default_rng(7)
    rows = [(f"u{int(u)}", f"p{int(p)}", 1) for u, p in rng.integers(0, 300, size=(3000, 2))]
    r = ratings(spark, rows).repartition(7)
    got = {row.user_id: row.user_idx for row in collab.user_index(r).collect()}
    counts = {}
    for u, _, _ in rows:
        counts[u] = counts.get(u, 0) + 1
    expected = {u: i for i, u in enumerate(sorted(counts, key=lambda u: (-counts[u], u)))}
    assert got == expected


def planted(spark):
    rows = []
    for u in range(40):
        group = "a" if u < 20 else "b"
        for i in range(6):
            if (u + i) % 3:
                rows.append((f"{group}user{u}", f"{group}item{i}", 1 + (u * i) % 4))
    return ratings(spark, rows)


def test_scores_are_factor_dot_products_and_top_k_is_the_best_k(spark):
    cm = collab.fit_cohort(planted(spark), rank=4, iterations=15, alpha=1.0, seed=1)
    users = {r.id: np.array(r.features) for r in cm.model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in cm.model.itemFactors.collect()}
    pairs = spark.createDataFrame([(u, i) for u in users for i in items], "user_idx int, item_idx int")
    for r in collab.score_pairs(cm, pairs).collect():
        assert abs(r.score - float(users[r.user_idx] @ items[r.item_idx])) < 1e-4
    id_of_item = {r.item_idx: r.product_id for r in cm.items.collect()}
    id_of_user = {r.user_idx: r.user_id for r in cm.users.collect()}
    expected = {}
    for u, uf in users.items():
        ranked = sorted(items, key=lambda i: (-float(uf @ items[i]), i))[:3]
        expected[id_of_user[u]] = [id_of_item[i] for i in ranked]
    got = {r.user_id: r.products for r in collab.top_k(cm, 3).collect()}
    assert got == expected
    for user, products in got.items():
        assert all(p[0] == user[0] for p in products)


def test_factors_have_one_row_per_index(spark):
    cm = collab.fit_cohort(planted(spark), rank=3, iterations=2)
    f = collab.factors(cm)
    assert f.where("kind = 'user'").count() == 40 and f.where("kind = 'item'").count() == 12
    assert f.select(F.size("factors")).distinct().collect()[0][0] == 3


def test_empty_cohort_gives_no_rows(spark):
    cm = collab.fit_cohort(ratings(spark, []))
    assert collab.top_k(cm).count() == 0 and collab.factors(cm).count() == 0


def test_distinct_estimate_is_exact_for_small_groups(spark):
    rows = [(f"u{n}", f"p{k}") for n in range(1, 101, 9) for k in range(n)]
    rows += [("big", f"p{k}") for k in range(20000)] + [(None, "x"), (None, "y"), ("dup", "z"), ("dup", "z")]
    df = spark.createDataFrame(rows, "user_id string, product_id string")
    df = df.union(spark.createDataFrame([("none", None)], df.schema))
    got = {r.user_id: r.products_estimate for r in collab.distinct_count_estimate(df, "user_id", "product_id", "products_estimate").collect()}
    for n in range(1, 101, 9):
        assert got[f"u{n}"] == n
    assert got[None] == 2 and got["dup"] == 1 and got["none"] == 0
    assert abs(got["big"] - 20000) / 20000 < 0.05


def test_null_user_is_indexed_and_rated(spark):
    rows = [(None, "p1", 2), (None, "p2", 1), ("u1", "p1", 1), ("u2", "p2", 3)]
    r = ratings(spark, rows)
    users = collab.user_index(r)
    items = collab.item_index(r)
    assert collab.indexed_ratings(r, users, items).count() == 4


def test_rated_pair_scores_match_factor_dot_products(spark):
    r = planted(spark)
    cm = collab.fit_cohort(r, rank=4, iterations=5)
    indexed = collab.indexed_ratings(r, cm.users, cm.items)
    users = {x.id: np.array(x.features) for x in cm.model.userFactors.collect()}
    items = {x.id: np.array(x.features) for x in cm.model.itemFactors.collect()}
    scored = collab.score_pairs(cm, indexed).collect()
    assert len(scored) == r.count()
    for x in scored:
        assert abs(x.score - float(users[x.user_idx] @ items[x.item_idx])) < 1e-4


def test_exact_score_ties_are_ordered_by_item_index_even_past_the_cut(spark):
    rows = []
    for u in range(12):
        for i in range(8):
            rows.append((f"user{u:02d}", f"tie{i}", 1))
        rows.append((f"user{u:02d}", f"solo{u:02d}", 1 + u % 3))
    r = ratings(spark, rows)
    cm = collab.fit_cohort(r, rank=3, iterations=4)
    items = {x.product_id: x.item_idx for x in cm.items.collect()}
    names = {v: k for k, v in items.items()}
    tied = [items[p] for p in items if p.startswith("tie")]
    users = {x.id: np.array(x.features, dtype=np.float64) for x in cm.model.userFactors.collect()}
    factors = {x.id: np.array(x.features, dtype=np.float64) for x in cm.model.itemFactors.collect()}
    assert len({tuple(factors[i]) for i in tied}) == 1
    ids = {x.user_idx: x.user_id for x in cm.users.collect()}
    got = {x.user_id: x.products for x in collab.top_k(cm, 3).collect()}
    for u, uf in users.items():
        order = sorted(factors, key=lambda i: (-float(uf @ factors[i]), i))[:3]
        assert got[ids[u]] == [names[i] for i in order]
    assert collab.top_k_indices(cm.model, 3).count() == 12


def factor_frame(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id int, features array<float>")


def test_both_cohorts_come_from_one_read_of_the_counts(spark):
    rows = [(f"u{u}", f"p{(u * 7 + i) % 11}", 1 + i) for u in range(30) for i in range(u % 8)] + [(None, "p1", 2)]
    low, high = collab.fit_cohorts(collab.cohort_ratings(ratings(spark, rows)), rank=3, iterations=2)
    few = {f"u{u}" for u in range(30) if 1 <= u % 8 <= 3} | {None}
    assert {r.user_id for r in low.users.collect()} == few
    assert {r.user_id for r in high.users.collect()} == {f"u{u}" for u in range(30) if u % 8 > 3}
    assert low.indexed.count() + high.indexed.count() == len(rows)
    assert {r.user_id for r in collab.top_k(low).union(collab.top_k(high)).collect()} == {r[0] for r in rows}
    alone = collab.fit_cohort(collab.cohort_ratings(ratings(spark, rows)).filter("cohort = 'low'").drop("cohort"), rank=3, iterations=2)
    assert sorted(alone.users.collect(), key=str) == sorted(low.users.select("user_id", "user_idx").collect(), key=str)


def test_factor_blocks_follow_the_ratings():
    assert [collab.als_blocks(n, 8) for n in (0, 2_500, 1_000_000, 100_000_000)] == [1, 3, 8, 20]
    assert collab.als_blocks(10_000_000_000, 2) == 2000


def implicit_loss(preferred, confidence, users, items, reg):
    """Confidence-weighted squared error plus the penalty, each factor weighted by its number of ratings."""
    error = (confidence * (preferred - users @ items.T) ** 2).sum()
    return error + reg * ((preferred.sum(1) * (users**2).sum(1)).sum() + (preferred.sum(0) * (items**2).sum(1)).sum())


def test_fit_reaches_the_objective_of_a_plain_fit(spark):
    rank, reg, alpha = 3, 0.05, 2.0
    cm = collab.fit_cohort(planted(spark), rank=rank, iterations=40, alpha=alpha, reg_param=reg, seed=3)
    visits = np.zeros((cm.users.count(), cm.items.count()))
    for r in cm.indexed.collect():
        visits[r.user_idx, r.item_idx] = r.visits
    preferred, confidence = (visits > 0).astype(float), 1 + alpha * visits

    def solve(fixed, p, c):
        return np.array([
            np.linalg.solve((fixed * w[:, None]).T @ fixed + reg * row.sum() * np.eye(rank), (fixed * w[:, None]).T @ row)
            for row, w in zip(p, c, strict=True)
        ])

    losses = []
    for seed in range(5):
        items = np.random.default_rng(seed).normal(size=(visits.shape[1], rank))
        for _ in range(40):
            users = solve(items, preferred, confidence)
            items = solve(users, preferred.T, confidence.T)
        losses.append(implicit_loss(preferred, confidence, users, items, reg))
    fitted = [np.array([r.features for r in f.orderBy("id").collect()]) for f in (cm.model.userFactors, cm.model.itemFactors)]
    assert implicit_loss(preferred, confidence, *fitted, reg) <= 1.01 * min(losses)
