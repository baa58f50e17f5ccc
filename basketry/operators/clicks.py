"""Click-based recommendations from web sessions and orders.

Web visitors are stitched to shop users through order ids that the web
analytics recorded as transactions; each linked user is credited with the
visitor's product clicks, weighted by how recently the user bought the
product, and the best twenty are published as two pages of ten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import rules
from basketry.functions.lists import fold_ranked, list_text, ranked
from basketry.runtime import cut_lineage

CLICK_ACTION = "Product Click"
HIT_COLUMNS = ["session_date", "visitor_id", "visit_number", "transaction_id", "action", "label", "product_id"]


def hit_fields(sessions: DataFrame, fields: dict[str, str], keep: list[str]) -> DataFrame:
    """One row per hit carrying only the named hit fields.

    The fields are first taken from the hit array as arrays of leaves
    (``hits.event.action`` ...), which lets Parquet read just those nested
    columns, then zipped back into one struct per hit and exploded. Sessions
    with NULL or empty hit lists give no rows.
    """
    arrays = [F.col(f"hits.{path}").alias(name) for name, path in fields.items()]
    zipped = sessions.select(*keep, *arrays).select(*keep, F.explode(F.arrays_zip(*fields)).alias("hit"))
    return zipped.select(*keep, *[F.col(f"hit.{name}").alias(name) for name in fields])


def session_hits(sessions: DataFrame) -> DataFrame:
    """One row per hit and product; a hit without products gives one row with a NULL product."""
    hits = hit_fields(
        sessions,
        {"transaction_id": "transaction.id", "action": "event.action", "label": "event.label", "products": "products"},
        ["session_date", "visitor_id", "visit_number"],
    )
    exploded = hits.select(*HIT_COLUMNS[:-1], F.explode_outer("products").alias("p"))
    return exploded.select(*HIT_COLUMNS[:-1], F.col("p.product_id").alias("product_id"))


def visitor_product_clicks(sessions: DataFrame, action: str = CLICK_ACTION) -> DataFrame:
    """Product clicks per (visitor, product): hits with exactly ``action``, one per named product.

    Click hits are filtered before their product lists are exploded, and the
    count is aggregated partially on the map side, so a crawler visitor with a
    large share of all hits is pre-reduced before the shuffle.
    """
    hits = hit_fields(sessions, {"action": "event.action", "products": "products"}, ["visitor_id"])
    clicks = hits.where(F.col("action") == action).select("visitor_id", F.explode("products").alias("p"))
    return (
        clicks.where(F.col("p.product_id").isNotNull())
        .groupBy("visitor_id", F.col("p.product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def visitor_transactions(sessions: DataFrame) -> DataFrame:
    """Distinct (visitor, transaction id) pairs of hits that carry a transaction."""
    tx = sessions.select("visitor_id", F.explode(F.col("hits.transaction.id")).alias("transaction_id"))
    return tx.where(F.col("transaction_id").isNotNull()).distinct()


def append_click_batches(*batches: DataFrame) -> DataFrame:
    """Append click counts of adjacent date ranges; duplicates stay, later sums merge them."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def user_order_products(orders: DataFrame, lines: DataFrame, since: dt.date | str) -> DataFrame:
    """Distinct (user, order, product, line booking date) of orders paid on or after ``since``."""
    paid = orders.where(F.col("txn_time") >= F.lit(rules.utc_midnight(since))).select("order_id", "user_id")
    bought = lines.select("order_id", "product_id", rules.utc_date(F.col("txn_time")).alias("txn_date"))
    return paid.join(bought, "order_id").select("user_id", "order_id", "product_id", "txn_date").distinct()


def visitor_user_links(user_orders: DataFrame, visitor_tx: DataFrame) -> DataFrame:
    """Distinct (user, visitor) pairs whose order id, as text, is a web transaction id."""
    user_order_ids = user_orders.select(
        "user_id", F.col("order_id").cast("string").alias("transaction_id")
    ).distinct()
    return user_order_ids.join(visitor_tx, "transaction_id").select("user_id", "visitor_id").distinct()


def user_product_clicks(links: DataFrame, visitor_clicks: DataFrame) -> DataFrame:
    """Clicks per (user, product), summed over every visitor linked to the user."""
    return (
        links.join(visitor_clicks, "visitor_id")
        .groupBy("user_id", "product_id")
        .agg(F.sum("clicks").cast("bigint").alias("clicks"))
    )


def purchase_recency(user_orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Days from each user's latest booking of each product to ``as_of`` (NULL dates ignored)."""
    latest = user_orders.groupBy("user_id", "product_id").agg(F.max("txn_date").alias("_last"))
    return latest.select(
        "user_id", "product_id", F.datediff(F.lit(rules.to_date_literal(as_of)), F.col("_last")).alias("days")
    )


def click_scores(user_clicks: DataFrame, recency: DataFrame) -> DataFrame:
    """Clicks times a recency weight; a purchase on or after the scoring date gets a NULL score."""
    joined = user_clicks.join(recency, ["user_id", "product_id"], "left")
    weight = rules.recency_weight(F.col("days"))
    return joined.select(
        "user_id", "product_id", "clicks", "days", (F.col("clicks") * weight).cast("double").alias("score")
    )


def click_rank_pages(scores: DataFrame, page_size: int = 10, pages: int = 2) -> DataFrame:
    """Per user, ranks 1-10 and 11-20 (score descending, NULLs last, ties by product) as text lists."""
    k = page_size * pages
    top = ranked(scores, ["user_id"], [F.col("score").desc_nulls_last(), F.col("product_id").asc()], k)
    lists = fold_ranked(top, ["user_id"], "product_id", out="_all")
    return lists.select(
        "user_id",
        list_text(F.slice("_all", 1, page_size), quoted=True).alias("top10"),
        list_text(F.slice("_all", page_size + 1, page_size), quoted=True).alias("top11_20"),
    )


def credited_lists(sessions: DataFrame, lines: DataFrame, days: int = 30) -> DataFrame:
    """Web sales per product list whose click came last before the purchase.

    A purchase is a visitor's order, timed by its first transaction hit. Each of
    its lines is credited to the visitor's latest click on that product in the
    ``days`` before. Clicks and lines of a visitor and product are put in one
    order of time and read once, so no click is paired with every later purchase;
    only clicks on something the visitor bought get that far.
    """
    hits = hit_fields(
        sessions,
        {"time": "hit_time", "tx": "transaction.id", "action": "event.action", "label": "event.label", "products": "products"},
        ["visitor_id"],
    ).where(F.col("time").isNotNull())
    order_id = F.col("tx").try_cast("bigint")
    purchases = (
        hits.where(order_id.cast("string") == F.col("tx"))
        .groupBy("visitor_id", order_id.alias("order_id"))
        .agg(F.min("time").alias("time"))
    )
    bought = (
        lines.select("order_id", "line_no", "product_id", "quantity", "paid_price")
        .join(purchases, "order_id")
        .dropDuplicates(["visitor_id", "order_id", "line_no"])
        .select("visitor_id", "product_id", "time", (F.col("quantity") * F.coalesce("paid_price", F.lit(0))).alias("amount"))
    )
    bought = cut_lineage(bought, "web-purchases")
    clicked = (
        hits.where(F.col("action") == CLICK_ACTION)
        .select("visitor_id", F.explode("products.product_id").alias("product_id"), "time", "label")
        .join(bought.select("visitor_id", "product_id").distinct(), ["visitor_id", "product_id"], "left_semi")
        .groupBy("visitor_id", "product_id", "time")
        .agg(F.min("label").alias("label"))
    )
    events = clicked.withColumn("click", F.struct("time", "label")).drop("label").unionByName(
        bought.withColumn("line", F.lit(True)), allowMissingColumns=True
    )
    so_far = Window.partitionBy("visitor_id", "product_id").orderBy("time", F.col("line").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    credited = events.withColumn("click", F.last("click", ignorenulls=True).over(so_far)).where("line")
    in_time = F.unix_micros("time") - F.unix_micros("click.time") <= days * rules.MICROS_PER_DAY
    found = F.coalesce(in_time, F.lit(False))
    return (
        credited.groupBy(found.alias("clicked"), F.when(found, F.col("click.label")).alias("label"))
        .agg(F.count("*").alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("revenue"))
    )
