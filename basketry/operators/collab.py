"""Variety cohorts and implicit-feedback ALS recommendations.

Users are split by how many different products they bought (1-3 or 4 and
more), and each cohort gets its own factor model trained on purchase counts.
Ids are mapped to dense integer indices by a distributed ranking, the model is
fitted by alternating least squares (:mod:`.factor_model`), and each user's top
products come from a search that leaves out the items whose factors are too
short to matter (:mod:`.best_items`).
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.lists import list_text
from basketry.operators import factor_model
from basketry.operators.best_items import best_items
from basketry.operators.factor_model import FactorModel
from basketry.runtime import cut_lineage

LOW_VARIETY = (1, 3)
HIGH_VARIETY = (4, None)

# Factor model settings of the production job: rank, iterations, L2
# regularisation and the implicit-feedback confidence weight alpha.
RANK = 100
ITERATIONS = 10
REG_PARAM = 0.01
ALPHA = 0.01
SEED = 42
TOP_K = 10


def user_variety(sales: DataFrame) -> DataFrame:
    """Number of distinct non-NULL products per user (a NULL user is a group of its own)."""
    return sales.groupBy("user_id").agg(F.count_distinct("product_id").alias("products"))


def user_cohorts(variety: DataFrame) -> DataFrame:
    """'low' for 1-3 distinct products, 'high' for 4 or more; users without products are absent."""
    return variety.where(F.col("products") >= 1).select(
        "user_id", "products", F.when(F.col("products") <= 3, F.lit("low")).otherwise(F.lit("high")).alias("cohort")
    )


def _null_safe_semi(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    r = right.select(F.col(key).alias("_k")).distinct()
    return left.join(r, left[key].eqNullSafe(r["_k"]), "left_semi")


def cohort_sales(sales: DataFrame, variety: DataFrame, lo: int, hi: int | None) -> DataFrame:
    """Sales rows of users whose variety lies in [lo, hi] (hi None: unbounded)."""
    cond = F.col("products") >= lo
    if hi is not None:
        cond = cond & (F.col("products") <= hi)
    return _null_safe_semi(sales, variety.where(cond), "user_id")


def ratings(cohort: DataFrame) -> DataFrame:
    """Purchase counts per (user, product) of a cohort's sales rows."""
    return (
        cohort.where(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def cohort_ratings(counts: DataFrame) -> DataFrame:
    """Purchase counts of all users with the ``cohort`` that the number of their products puts them in.

    ``counts`` has one row for each user and product, so variety is a count of
    its rows and the sales need not be read again. A user has no more rows than
    there are products.
    """
    variety = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return counts.withColumn("cohort", F.when(variety <= LOW_VARIETY[1], "low").otherwise("high"))


def dense_index(keys_with_weight: DataFrame, key: str, weight: str, out: str) -> DataFrame:
    """Number the keys 0, 1, 2 ... by ``weight`` descending, ties by key ascending."""
    return numbered(keys_with_weight, [key], [F.col(weight).desc(), F.col(key).asc()], out)


def numbered(rows: DataFrame, columns: list[str], order: list[Column], out: str) -> DataFrame:
    """The ``columns`` of all rows, numbered 0, 1, 2 ... in the given order.

    The rows are range-partitioned and sorted by that order; each partition
    numbers its rows locally, and the partition offsets, one row per
    partition, are summed up and broadcast. The numbered rows are
    materialised first, so every later read sees the same numbers.
    """
    local = rows.orderBy(*order).select(
        *columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    local = cut_lineage(local)
    local = local.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").select(
        *columns, (F.col("_offset") + F.col("_pos")).cast("int").alias(out)
    )


def user_index(rating_rows: DataFrame) -> DataFrame:
    """Dense user index, the user with most rating rows first."""
    counts = rating_rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return dense_index(counts, "user_id", "_n", "user_idx")


def item_index(rating_rows: DataFrame) -> DataFrame:
    """Dense product index, the product with most rating rows first."""
    counts = rating_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return dense_index(counts, "product_id", "_n", "item_idx")


def indexed_ratings(rating_rows: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Ratings keyed by the dense indices; a NULL user id is a user like any other."""
    u = users.withColumnRenamed("user_id", "_uid")
    with_users = rating_rows.join(u, rating_rows["user_id"].eqNullSafe(u["_uid"]))
    return with_users.join(items, "product_id").select("user_idx", "item_idx", "visits")


@dataclass
class CohortModel:
    """A fitted factor model together with the id maps and the indexed ratings it was trained with."""

    model: FactorModel | None
    users: DataFrame
    items: DataFrame
    indexed: DataFrame


# Rating rows per ALS block. Every core should have a block as long as none is
# nearly empty; beyond that, a block is sorted by one task, so its size is bounded
# whatever the cores that happen to be there when the fit starts.
MIN_RATINGS_PER_BLOCK = 1_000
MAX_RATINGS_PER_BLOCK = 5_000_000


def als_blocks(n_ratings: int, parallelism: int) -> int:
    for_cores = min(parallelism, math.ceil(n_ratings / MIN_RATINGS_PER_BLOCK))
    return max(1, for_cores, math.ceil(n_ratings / MAX_RATINGS_PER_BLOCK))


def fit_implicit_als(
    indexed: DataFrame,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    reg_param: float = REG_PARAM,
    alpha: float = ALPHA,
    seed: int = SEED,
    blocks: int | None = None,
) -> FactorModel:
    """Implicit-feedback matrix factorisation (confidence 1 + alpha * visits)."""
    if blocks is None:
        sc = indexed.sparkSession.sparkContext
        blocks = als_blocks(indexed.count(), sc.defaultParallelism)
    return factor_model.fit(indexed, rank, iterations, reg_param, alpha, seed, blocks)


def fit_cohort(rating_rows: DataFrame, **params) -> CohortModel:
    """Index a cohort's ids and fit its model; an empty cohort gets no model.

    The ratings feed both indices and the model, so they are materialised once.
    """
    rating_rows = cut_lineage(rating_rows)
    users = user_index(rating_rows)
    items = item_index(rating_rows)
    indexed = cut_lineage(indexed_ratings(rating_rows, users, items))
    n = indexed.count()
    if n == 0:
        return CohortModel(None, users, items, indexed)
    if "blocks" not in params:
        params["blocks"] = als_blocks(n, indexed.sparkSession.sparkContext.defaultParallelism)
    return CohortModel(fit_implicit_als(indexed, **params), users, items, indexed)


def fit_cohorts(rated: DataFrame, **params) -> list[CohortModel]:
    """Fit the models of both cohorts at once, from the rows of :func:`cohort_ratings`.

    One table of users and one of products number those of both cohorts, low
    ones first; each model is trained on its own. Fitting is a long row of short
    steps, so the two models run side by side.
    """
    rated = cut_lineage(rated, "ratings")

    def index(key: str, out: str) -> DataFrame:
        counts = rated.groupBy("cohort", key).agg(F.count(F.lit(1)).alias("_n"))
        return numbered(counts, ["cohort", key], [F.col("cohort").desc(), F.col("_n").desc(), F.col(key).asc()], out)

    users, items = index("user_id", "user_idx"), index("product_id", "item_idx")
    of_user = rated["user_id"].eqNullSafe(users["user_id"]) & (rated["cohort"] == users["cohort"])
    indexed = rated.join(users, of_user).select(rated["cohort"], "product_id", "user_idx", "visits").join(items, ["cohort", "product_id"])
    indexed = cut_lineage(indexed.select("cohort", "user_idx", "item_idx", "visits"), "indexed-ratings")

    def fit(cohort: str) -> CohortModel:
        own_users, own_items, own = (df.filter(F.col("cohort") == cohort).drop("cohort") for df in (users, items, indexed))
        return CohortModel(None if own.isEmpty() else fit_implicit_als(own, **params), own_users, own_items, own)

    with ThreadPoolExecutor(2) as pool:
        return list(pool.map(fit, ["low", "high"]))


def factors(cm: CohortModel) -> DataFrame:
    """User and item factor vectors as (kind, idx, factors)."""
    spark = cm.users.sparkSession
    if cm.model is None:
        return spark.createDataFrame([], "kind string, idx int, factors array<float>")
    u = cm.model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("idx"), F.col("features").alias("factors"))
    i = cm.model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").alias("idx"), F.col("features").alias("factors"))
    return u.unionByName(i)


def score_pairs(cm: CohortModel, pairs: DataFrame) -> DataFrame:
    """Predicted preference (factor dot product) for given (user_idx, item_idx) pairs, beside their columns."""
    users = cm.model.userFactors.select(F.col("id").alias("user_idx"), F.col("features").alias("_user"))
    items = cm.model.itemFactors.select(F.col("id").alias("item_idx"), F.col("features").alias("_item"))
    products = F.zip_with("_user", "_item", lambda u, i: u.cast("double") * i)
    score = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return pairs.join(users, "user_idx").join(items, "item_idx").select(*pairs.columns, score.alias("score"))


def top_k_indices(model: FactorModel, k: int = TOP_K) -> DataFrame:
    """Each user's k best item indices, score descending and ties by index ascending."""
    return best_items(model.userFactors, model.itemFactors, model.rank, k)


def top_k(cm: CohortModel, k: int = TOP_K) -> DataFrame:
    """Each cohort user's k highest-scoring products as business ids, in rank order.

    Products the user already bought are not excluded; equal scores are
    ordered by item index.
    """
    spark = cm.users.sparkSession
    if cm.model is None:
        return spark.createDataFrame([], "user_id string, products array<string>")
    recs = top_k_indices(cm.model, k).select("user_idx", F.posexplode("items").alias("pos", "item_idx"))
    decoded = recs.join(cm.items, "item_idx")
    lists = decoded.groupBy("user_idx").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "product_id"))), lambda s: s["product_id"]).alias("products")
    )
    return lists.join(cm.users, "user_idx").select("user_id", "products")


def recommend_text(top: DataFrame) -> DataFrame:
    return top.select("user_id", list_text(F.col("products")).alias("recommend"))


def distinct_count_estimate(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """About how many distinct non-NULL ``col`` values each ``key`` has, from one theta sketch per key.

    Counts up to some thousands are exact; larger ones are off by a per cent
    or so. A sketch holds no more than its key's values, combines before the
    shuffle, and is at most 128 KB. NULL keys form a group of their own.
    """
    value = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    return df.groupBy(key).agg(F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, 14)), F.lit(0)).cast("double").alias(out))
