"""A check of the tables' links: how many rows the jobs' joins would lose."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.readers import read_table

# Links between columns of two tables, child first.
LINKS = [
    ("product_groups.department_id", "departments.department_id"),
    ("products.group_id", "product_groups.group_id"),
    ("order_lines.style_id", "products.style_id"),
    ("order_lines.product_id", "products.product_id"),
    ("order_lines.order_id", "shop_orders.order_id"),
    ("shop_orders.email", "shop_users.email"),
    ("store_sales.card_no", "loyalty_cards.card_no"),
    ("web_sessions.transaction_id", "shop_orders.order_id"),
    ("web_sessions.product_id", "products.product_id"),
]


def _values(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """The values of a column as text; those of sessions come from every hit."""
    table, name = column.split(".")
    rows = read_table(spark, data_dir, table)
    if column == "web_sessions.transaction_id":
        return rows.select(F.explode("hits.transaction.id").alias("value"))
    if column == "web_sessions.product_id":
        return rows.select(F.explode("hits.products").alias("p")).select(F.explode("p").alias("p")).select(F.col("p.product_id").alias("value"))
    return rows.select(F.col(name).cast("string").alias("value"))


def link_coverage(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Total, NULL and unmatched ``value`` rows of ``children``; values are counted before they are joined."""
    counts = children.groupBy("value").agg(F.count("*").alias("n"))
    known = parents.where("value IS NOT NULL").distinct().withColumn("known", F.lit(True))

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(of), F.lit(0)).cast("bigint")

    return counts.join(known, "value", "left").agg(
        total(F.col("n")).alias("total"),
        total(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        total(F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("n"))).alias("unmatched"),
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link: how many child values there are, are NULL, and are unknown to the parent."""
    rows = [
        link_coverage(_values(spark, data_dir, child), _values(spark, data_dir, parent)).select(
            F.lit(child).alias("child"), F.lit(parent).alias("parent"), "total", "nulls", "unmatched"
        )
        for child, parent in LINKS
    ]
    return reduce(DataFrame.union, rows)
