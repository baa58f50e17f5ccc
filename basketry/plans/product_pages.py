"""Jobs that fill product pages, baskets and the home page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.lists import fold_ranked, ranked
from basketry.operators import bestsellers as bs
from basketry.operators import orders
from basketry.plans import bestsellers, clicks
from basketry.runtime import cut_lineage, output_root
from basketry.sources import sinks
from basketry.sources.readers import read_table

FEED_LENGTH = 20
MIN_STOCK = 3


def companions(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each product's ``k`` most similar companions: orders with both over orders with either.

    Each pair is formed once per order and counted before it is turned around, so
    a product found in most orders costs one row per companion after the count.
    """
    sold = lines.where((F.col("quantity") > 0) & F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
    held = cut_lineage(sold.select("order_id", "product_id").distinct(), "baskets")
    held_by = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    other = held.withColumnRenamed("product_id", "other_id")
    together = held.join(other, "order_id").where("product_id < other_id").groupBy("product_id", "other_id").agg(F.count("*").alias("together"))
    either = F.col("orders") + F.col("other_orders") - F.col("together")
    pairs = (
        together.join(held_by, "product_id")
        .join(held_by.select(F.col("product_id").alias("other_id"), F.col("orders").alias("other_orders")), "other_id")
        .select("product_id", "other_id", "together", (F.col("together") / either).alias("similarity"))
    )
    ways = F.array(F.struct("product_id", "other_id"), F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id")))
    both = pairs.select(F.explode(ways).alias("way"), "together", "similarity").select("way.*", "together", "similarity")
    best = ranked(both, ["product_id"], [F.col("similarity").desc(), F.col("other_id").asc()], k)
    return best.select("product_id", "rank", "other_id", "together", "similarity")


def bought_together(
    spark: SparkSession, data_dir: str, publish_root: str | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Job: publish the ten products most typically bought in the same order as each product (``together``)."""
    best = companions(read_table(spark, data_dir, "order_lines"))
    published = sinks.publish_with_backup(best, "together", publish_root or output_root(spark), run_ts=run_ts)
    return spark.read.parquet(published.dated)


def suggested(clicks_by_visitor: DataFrame, similar: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products in stock that were most often bought with what each visitor clicked, without the clicked ones.

    A companion earns the clicks times its similarity in millionths, rounded
    from the exact fraction. Each clicked product adds at most as many rows as it
    has companions, and a visitor's rows are summed before they are ranked.
    """
    # Counts below 2^50 come back exactly from the quotient.
    either = F.round(F.col("together") / F.col("similarity")).cast("long")
    points = similar.withColumn("either", either).select("product_id", "other_id", F.expr("(2000000 * together + either) div (2 * either)").alias("points"))
    scored = (
        clicks_by_visitor.join(points, "product_id")
        .groupBy("visitor_id", F.col("other_id").alias("product_id"))
        .agg(F.sum(F.col("clicks") * F.col("points")).alias("score"))
    )
    stocked = products.where(F.col("stock") >= MIN_STOCK).select("product_id")
    fresh = scored.join(stocked, "product_id", "left_semi").join(clicks_by_visitor, ["visitor_id", "product_id"], "left_anti")
    return ranked(fresh, ["visitor_id"], [F.col("score").desc(), F.col("product_id").asc()], k).select("visitor_id", "rank", "product_id", "score")


def visitor_recommendations(
    spark: SparkSession,
    data_dir: str,
    start: str = clicks.SINCE,
    end: str = clicks.AS_OF,
    publish_root: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Job: publish ten products for every web visitor with clicks, known to the shop or not (``visitors``)."""
    clicked = cut_lineage(clicks.visitor_product_clicks(spark, data_dir, start, end), "visitor-clicks")
    lists = suggested(clicked, companions(read_table(spark, data_dir, "order_lines")), read_table(spark, data_dir, "products"))
    published = sinks.publish_with_backup(lists, "visitors", publish_root or output_root(spark), run_ts=run_ts)
    return spark.read.parquet(published.dated)


def feed(users: DataFrame, suggestions: DataFrame, report: DataFrame, products: DataFrame, length: int = FEED_LENGTH) -> DataFrame:
    """One product list per user: own click suggestions first, then the best sellers of the user's segment.

    ``users`` carry ``gender`` and ``age_band``, ``suggestions`` one row per user,
    rank and product, ``report`` the product lists of each segment. Only products
    in stock are listed, each once. Users without a segment row get that of all buyers.
    """
    stocked = products.where(F.col("stock") >= MIN_STOCK).select("product_id")
    own = fold_ranked(suggestions.join(stocked, "product_id"), ["user_id"], "product_id", out="own")

    slots = [F.coalesce(F.col(f"top{i}"), F.array().cast("array<string>")) for i in range(1, bs.SLOTS + 1)]
    listed = report.select("age", "gender", F.posexplode(F.concat(*slots)).alias("rank", "product_id"))
    sellers = fold_ranked(listed.join(stocked, "product_id"), ["age", "gender"], "product_id", out="sellers")
    # A row for every segment of the report, also for one whose products are all out of stock.
    segments = cut_lineage(report.select("age", "gender").join(sellers, ["age", "gender"], "left"), "segments")

    known, banded = F.col("gender").isin("male", "female"), F.col("age_band").isNotNull()
    keyed = users.select(
        "user_id",
        F.when(known, F.initcap("gender")).when(banded, F.lit("0")).otherwise(F.lit("All")).alias("gender"),
        F.when(banded, F.col("age_band")).when(known, F.lit("No")).otherwise(F.lit("All")).alias("age"),
    )
    everyone = segments.where("age = 'All' AND gender = 'All'").select(F.col("sellers").alias("everyone"), F.lit(True).alias("any"))
    # Both broadcasts hold at most one row per gender and age band, with at most seven lists of ten.
    placed = (
        keyed.join(F.broadcast(segments.withColumn("found", F.lit(True))), ["age", "gender"], "left")
        .withColumn("any", F.lit(True))
        .join(F.broadcast(everyone), "any", "left")
        .join(own, "user_id", "left")
    )
    none = F.array().cast("array<string>")
    mine = F.slice(F.array_distinct(F.coalesce("own", none)), 1, length)
    rest = F.coalesce(F.when(F.col("found"), F.col("sellers")).otherwise(F.col("everyone")), none)
    return placed.select(
        "user_id", F.slice(F.array_distinct(F.concat(mine, rest)), 1, length).alias("products"), F.size(mine).alias("from_clicks")
    )


def homepage_feed(
    spark: SparkSession,
    data_dir: str,
    as_of: str = bestsellers.AS_OF,
    publish_root: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Job: publish one ready-to-serve product list per online account (``feed``)."""
    scores = clicks.click_scores(spark, data_dir, as_of=as_of)
    suggestions = ranked(scores, ["user_id"], [F.col("score").desc_nulls_last(), F.col("product_id").asc()], FEED_LENGTH)
    users = orders.user_demographics(read_table(spark, data_dir, "shop_users"), as_of)
    lists = feed(users, suggestions, bestsellers.segment_report(spark, data_dir, as_of), read_table(spark, data_dir, "products"))
    published = sinks.publish_with_backup(lists, "feed", publish_root or output_root(spark), run_ts=run_ts)
    return spark.read.parquet(published.dated)
