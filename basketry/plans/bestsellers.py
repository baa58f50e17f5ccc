"""Best-seller jobs over a folder of shop tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame; parameters default to the production run (``as_of`` 2018-07-01, a
50-day look-back, ten products and seven category slots).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import bestsellers as bs
from basketry.operators import catalog, orders
from basketry.runtime import cut_lineage, output_root
from basketry.sources import sinks
from basketry.sources.readers import read_table

AS_OF = "2018-07-01"


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-down paths of the department tree, at most three levels deep."""
    return catalog.category_paths(read_table(spark, data_dir, "departments"))


def category_paths_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category paths plus one all-zero path per root carrying its local-language name."""
    return catalog.category_paths_with_fallback(read_table(spark, data_dir, "departments"))


def department_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root, depth and full id path of every department, at any depth (NULL for broken chains)."""
    return catalog.department_ancestry(read_table(spark, data_dir, "departments"))


def style_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three category names (top, second, third level) per product style."""
    departments = read_table(spark, data_dir, "departments")
    return catalog.style_categories(
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "product_groups"),
        catalog.category_paths_with_fallback(departments),
    )


def user_demographics(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Gender label, age in whole years and age band of every shop user as of ``as_of``."""
    return orders.user_demographics(read_table(spark, data_dir, "shop_users"), as_of)


def enrich_order_lines(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recent, paid, in-stock order lines with buyer demographics and style categories."""
    return orders.enrich_order_lines(
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "shop_users"),
        style_categories(spark, data_dir),
        as_of,
    )


def _segments(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    """The per-segment product aggregate, materialised once in the shared checkpoint folder.

    Every ranking reads a different projection of it; without materialising,
    column pruning gives each branch its own aggregate and the enrichment join
    would run once per branch.
    """
    return cut_lineage(bs.segment_product_aggregates(enrich_order_lines(spark, data_dir, as_of)))


def segment_product_aggregates(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Weighted demand, line count and price maxima per gender, age band, category and product."""
    seg = _segments(spark, data_dir, as_of)
    return seg.select(
        *bs.SEGMENT_KEYS,
        bs.millionths_to_double(F.col("demand_m")).alias("demand"),
        "lines",
        "max_list_price",
        "max_paid_price",
    )


def price_snapshot(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Highest list price and highest paid price per recently sold product."""
    return bs.price_snapshot(_segments(spark, data_dir, as_of))


def product_discounts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Whole-number discount percentage per recently sold product."""
    return bs.product_discounts(bs.price_snapshot(_segments(spark, data_dir, as_of)))


def product_demand(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Discount-weighted count of recent sales lines per category and product."""
    return bs.product_demand(_segments(spark, data_dir, as_of))


def _scores(seg: DataFrame) -> DataFrame:
    return bs.product_scores(seg, bs.product_discounts(bs.price_snapshot(seg)))


def product_scores(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per category and product, demand boosted by the product's discount tier."""
    return _scores(_segments(spark, data_dir, as_of))


def top_products_per_category(spark: SparkSession, data_dir: str, as_of: str = AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` best-scoring products of each top-level category."""
    return bs.top_products_per_category(_scores(_segments(spark, data_dir, as_of)), k)


def _breadth(seg: DataFrame) -> DataFrame:
    return bs.category_breadth(seg, bs.product_discounts(bs.price_snapshot(seg)))


def category_breadth(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Products sold, mean discount and boosted breadth per customer segment and category."""
    return _breadth(_segments(spark, data_dir, as_of))


def top_categories_overall(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The seven categories with the highest boosted breadth over all buyers."""
    return bs.top_categories_overall(category_breadth(spark, data_dir, as_of))


def top_categories_by_gender(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The seven best categories for male and for female buyers."""
    return bs.top_categories_by_gender(category_breadth(spark, data_dir, as_of))


def top_categories_by_age(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The seven best categories for each age band."""
    return bs.top_categories_by_age(category_breadth(spark, data_dir, as_of))


def top_categories_by_gender_age(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The seven best categories for each gender and age band pair."""
    return bs.top_categories_by_gender_age(category_breadth(spark, data_dir, as_of))


def build_segment_report(seg: DataFrame, top_k: int = 10, slots: int = bs.SLOTS) -> DataFrame:
    """The segment report from the per-segment aggregate, sharing it across all rankings.

    The discount table feeds the product scores and all four category
    rankings; it is materialised once rather than re-aggregated per branch.
    """
    discounts = cut_lineage(bs.product_discounts(bs.price_snapshot(seg)), "discounts")
    breadth = bs.category_breadth(seg, discounts)
    stacked = bs.stack_segments(
        bs.top_categories_overall(breadth, slots),
        bs.top_categories_by_gender(breadth, slots),
        bs.top_categories_by_age(breadth, slots),
        bs.top_categories_by_gender_age(breadth, slots),
    )
    lists = bs.top_products_per_category(bs.product_scores(seg, discounts), top_k)
    return bs.segment_report(stacked, lists, slots)


def segment_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per customer segment, the product lists of its seven best categories, one slot per rank."""
    return build_segment_report(_segments(spark, data_dir, as_of))


def bestseller_matrix(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    publish_root: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Flagship job: six shop tables to the published best-seller matrix.

    Publishes ``matrix`` with a dated copy written first and returns this
    run's published rows (its dated copy), sorted by age then gender.
    """
    report = build_segment_report(_segments(spark, data_dir, as_of))
    published = sinks.publish_with_backup(bs.matrix_text(report), "matrix", publish_root or output_root(spark), run_ts=run_ts)
    return spark.read.parquet(published.dated).orderBy("age", "gender")


def approx_category_breadth(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate distinct products per category of the product scores, exact for small categories."""
    from basketry.operators.collab import distinct_count_estimate

    return distinct_count_estimate(product_scores(spark, data_dir, as_of), "category", "product_id", "breadth_estimate")
