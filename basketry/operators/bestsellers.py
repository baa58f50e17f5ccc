"""Best-seller scoring: product scores, category breadth and segment rankings.

All five rankings of the best-seller matrix roll up from one aggregate of the
enriched lines per (gender, age band, category, product): sums of exact
millionth weights and price maxima roll up without loss, so the wide line
table is scanned and shuffled once, and everything after works on a table
bounded by segments x catalogue.

Joins between these derived tables are left to adaptive query execution: it
broadcasts a side only after measuring its materialised size at run time, and
keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import rules
from basketry.functions.lists import list_text, ranked, top_k_lists

SEGMENT_KEYS = ["gender", "age_band", "category", "product_id"]
GENDERS = ["male", "female"]
SLOTS = 7


def segment_product_aggregates(enriched: DataFrame) -> DataFrame:
    """One row per (gender, age band, category, product) of the enriched lines.

    ``demand_m`` is the sum of line weights in millionths over lines with a
    positive list price (NULL when there are none), ``lines`` counts all lines,
    and the price maxima are taken over all lines.
    """
    weight = F.when(F.col("list_price") > 0, rules.line_weight_millionths(F.col("paid_price"), F.col("list_price")))
    return (
        enriched.select(
            "gender",
            rules.age_band(F.col("age")).alias("age_band"),
            "category",
            "product_id",
            weight.alias("_w"),
            "list_price",
            "paid_price",
        )
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.sum("_w").alias("demand_m"),
            F.count(F.lit(1)).alias("lines"),
            F.max("list_price").alias("max_list_price"),
            F.max("paid_price").alias("max_paid_price"),
        )
    )


def millionths_to_double(col: F.Column) -> F.Column:
    return col.cast("double") / F.lit(1_000_000.0)


def price_snapshot(segments: DataFrame) -> DataFrame:
    """Highest list price and highest paid price per product, each on its own."""
    return segments.groupBy("product_id").agg(
        F.max("max_list_price").alias("list_price"), F.max("max_paid_price").alias("paid_price")
    )


def product_discounts(snapshot: DataFrame) -> DataFrame:
    """Whole-number discount of each product from its truncated price maxima.

    Products whose ratio is undefined (list price below 1) or negative (a
    mark-up) are left out.
    """
    list_int, paid_int, ratio, pct = rules.discount_pct(F.col("list_price"), F.col("paid_price"))
    return (
        snapshot.select("product_id", list_int.alias("list_int"), paid_int.alias("paid_int"), ratio.alias("_r"), pct.alias("pct"))
        .where(F.col("_r").isNotNull() & (F.col("_r") >= 0))
        .drop("_r")
    )


def product_demand_m(segments: DataFrame) -> DataFrame:
    """Demand in millionths per (category, product), over lines with a positive list price."""
    return (
        segments.where(F.col("demand_m").isNotNull())
        .groupBy("category", "product_id")
        .agg(F.sum("demand_m").alias("demand_m"))
    )


def product_demand(segments: DataFrame) -> DataFrame:
    d = product_demand_m(segments)
    return d.select("category", "product_id", millionths_to_double(F.col("demand_m")).alias("demand"))


def product_scores(segments: DataFrame, discounts: DataFrame) -> DataFrame:
    """Demand boosted by the product's discount tier; products without a pct drop out."""
    pct = discounts.select("product_id", "pct")
    scored = product_demand_m(segments).join(pct, "product_id")
    score_m = F.col("demand_m") * rules.discount_tier(F.col("pct"))
    return scored.select(
        "category",
        "product_id",
        millionths_to_double(F.col("demand_m")).alias("demand"),
        "pct",
        millionths_to_double(score_m).alias("score"),
    )


def top_products_per_category(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k best-scoring products of each category, ties by product id."""
    return top_k_lists(
        scores, ["category"], "product_id", [F.col("score").desc(), F.col("product_id").asc()], k
    )


def category_breadth(segments: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per segment and category: products sold, their mean discount and the boosted breadth.

    Segments are the level 'all', 'gender' (male, female), 'age' (any band)
    and 'gender_age'. A product counts once per segment and category when it
    has lines with a positive list price there and a discount row (pct taken
    over all segments). Each aggregate row is expanded to the segments it
    belongs to and reduced to one row per product before counting, because
    breadth does not add up across segments.
    """
    pct = discounts.select("product_id", "pct")
    base = segments.where(F.col("demand_m").isNotNull()).select(*SEGMENT_KEYS).join(pct, "product_id")
    null = F.lit(None).cast("string")
    g, a = F.col("gender"), F.col("age_band")
    known_gender = g.isin(*GENDERS)
    memberships = F.array(
        F.struct(F.lit("all").alias("level"), null.alias("seg_gender"), null.alias("seg_age_band")),
        F.when(known_gender, F.struct(F.lit("gender").alias("level"), g.alias("seg_gender"), null.alias("seg_age_band"))),
        F.when(a.isNotNull(), F.struct(F.lit("age").alias("level"), null.alias("seg_gender"), a.alias("seg_age_band"))),
        F.when(known_gender & a.isNotNull(), F.struct(F.lit("gender_age").alias("level"), g.alias("seg_gender"), a.alias("seg_age_band"))),
    )
    expanded = base.select(
        F.inline(F.filter(memberships, lambda m: m.isNotNull())), "category", "product_id", "pct"
    )
    per_product = expanded.groupBy("level", "seg_gender", "seg_age_band", "category", "product_id").agg(
        F.max("pct").alias("pct")
    )
    breadth = per_product.groupBy("level", "seg_gender", "seg_age_band", "category").agg(
        F.count(F.lit(1)).alias("breadth"), F.avg("pct").alias("mean_pct")
    )
    return breadth.select(
        "level",
        F.col("seg_gender").alias("gender"),
        F.col("seg_age_band").alias("age_band"),
        "category",
        "breadth",
        "mean_pct",
        (F.col("breadth") * rules.discount_tier(F.col("mean_pct"))).cast("bigint").alias("score"),
    )


def top_categories_overall(breadth: DataFrame, k: int = SLOTS) -> DataFrame:
    """The k categories with the highest boosted breadth over all buyers.

    ``rank`` numbers all categories by raw breadth (not by score), so a kept
    category can carry a rank above k. The window runs over one row per
    top-level category, a table bounded by the catalogue.
    """
    from pyspark.sql import Window

    overall = breadth.where(F.col("level") == "all")
    by_breadth = Window.orderBy(F.col("breadth").desc(), F.col("category").asc_nulls_last())
    numbered = overall.withColumn("rank", F.row_number().over(by_breadth))
    return (
        numbered.orderBy(F.col("score").desc(), F.col("category").asc_nulls_last())
        .limit(k)
        .select("category", "mean_pct", "rank", "score")
    )


def _top_by(breadth: DataFrame, level: str, keys: list[str], k: int) -> DataFrame:
    rows = breadth.where(F.col("level") == level)
    out = ranked(rows, keys, [F.col("score").desc(), F.col("category").asc_nulls_last()], k)
    if "gender" in keys:
        out = out.withColumn("gender", F.initcap("gender"))
    return out.select(*keys, "category", "score", F.col("rank").cast("int").alias("rank"))


def top_categories_by_gender(breadth: DataFrame, k: int = SLOTS) -> DataFrame:
    return _top_by(breadth, "gender", ["gender"], k)


def top_categories_by_age(breadth: DataFrame, k: int = SLOTS) -> DataFrame:
    return _top_by(breadth, "age", ["age_band"], k)


def top_categories_by_gender_age(breadth: DataFrame, k: int = SLOTS) -> DataFrame:
    return _top_by(breadth, "gender_age", ["gender", "age_band"], k)


def stack_segments(overall: DataFrame, by_gender: DataFrame, by_age: DataFrame, by_gender_age: DataFrame) -> DataFrame:
    """All category rankings in one table labelled by (age, gender).

    Overall rows are ('All', 'All'), gender rows (Gender, 'No'), age rows
    (band, '0') and the pairs (band, Gender).
    """
    cols = ["age", "gender", "rank", "category"]
    return (
        overall.select(F.lit("All").alias("age"), F.lit("All").alias("gender"), "rank", "category")
        .unionByName(by_gender.select(F.lit("No").alias("age"), "gender", "rank", "category"))
        .unionByName(by_age.select(F.col("age_band").alias("age"), F.lit("0").alias("gender"), "rank", "category"))
        .unionByName(by_gender_age.select(F.col("age_band").alias("age"), "gender", "rank", "category"))
        .select(*cols)
    )


def segment_report(stacked: DataFrame, top_products: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One row per segment: slot N holds the product list of its rank-N category.

    A NULL category matches no product list; missing ranks and ranks above
    ``slots`` leave NULL slots, and later slots do not move up.
    """
    lists = top_products.select("category", "products")
    joined = stacked.join(lists, "category")
    slot_cols = [
        F.first(F.when(F.col("rank") == i, F.col("products")), ignorenulls=True).alias(f"top{i}")
        for i in range(1, slots + 1)
    ]
    return joined.groupBy("age", "gender").agg(*slot_cols)


def matrix_text(report: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The segment report with each slot rendered as ``[id,id]`` text, sorted by age then gender."""
    return report.select(
        "age", "gender", *[list_text(F.col(f"top{i}")).alias(f"top{i}") for i in range(1, slots + 1)]
    ).orderBy("age", "gender")
