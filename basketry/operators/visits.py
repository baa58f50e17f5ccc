"""What happens in and across web visits: products' ways to the order, abandoned carts and trends.

All of it follows from hits, taken with exactly the named actions. Repeated
sessions and repeated hits change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.lists import ranked
from basketry.operators.clicks import CLICK_ACTION, hit_fields

VISIT = ["session_date", "visitor_id", "visit_number", "visit_start"]
CART_ACTION = "Add to Cart"
REMOVE_ACTION = "Remove from Cart"
KEEP_MICROS = 24 * 3600 * 10**6  # how long after an addition an order or a removal settles it
TREND_DAYS = 7
TREND_PRODUCTS = 20


def product_hits(sessions: DataFrame, actions: list[str], keep: list[str], at: str) -> DataFrame:
    """One row per product of the hits with one of the ``actions``, with the columns to ``keep`` and the hit's place ``at``."""
    hits = hit_fields(sessions, {"action": "event.action", "products": "products", at: at}, keep)
    named = hits.where(F.col("action").isin(actions) & F.col(at).isNotNull()).select(*keep, "action", at, F.explode("products").alias("p"))
    return named.select(*keep, "action", at, F.col("p.product_id").alias("product_id")).where(F.col("product_id").isNotNull())


def order_hits(sessions: DataFrame, keep: list[str], at: str) -> DataFrame:
    """One row per hit that carries a transaction."""
    hits = hit_fields(sessions, {"transaction_id": "transaction.id", at: at}, keep)
    return hits.where(F.col("transaction_id").isNotNull() & F.col(at).isNotNull())


def product_funnel(sessions: DataFrame, lines: DataFrame) -> DataFrame:
    """Visits in which each product was clicked, then put into the cart, then ordered, in that order.

    Places in a visit are hit numbers. A visit's steps for a product are folded
    into one row before visits are counted, and only transactions of web visits
    look up order lines, by the lines' own key.
    """
    steps = product_hits(sessions, [CLICK_ACTION, CART_ACTION], VISIT, "hit_number")
    steps = steps.select(*VISIT, "product_id", *(F.when(F.col("action") == a, F.col("hit_number")).alias(n) for a, n in ((CLICK_ACTION, "click"), (CART_ACTION, "cart"))))
    orders = order_hits(sessions, VISIT, "hit_number").withColumn("order_id", F.expr("try_cast(transaction_id AS BIGINT)"))
    orders = orders.where(F.col("order_id").cast("string") == F.col("transaction_id"))
    bought = lines.select("order_id", "product_id").join(orders, "order_id")
    steps = steps.withColumn("ordered", F.lit(None).cast("int")).unionByName(bought.select(*VISIT, "product_id", F.lit(None).cast("int").alias("click"), F.lit(None).cast("int").alias("cart"), F.col("hit_number").alias("ordered")))
    # A set holds no more than the hits of one visit.
    visits = steps.groupBy(*VISIT, "product_id").agg(F.min("click").alias("click"), F.collect_set("cart").alias("carts"), F.max("ordered").alias("ordered"))
    visits = visits.where(F.col("click").isNotNull()).withColumn("cart", F.array_min(F.filter("carts", lambda n: n > F.col("click"))))
    return visits.groupBy("product_id").agg(
        F.count("*").alias("clicked"), F.count("cart").alias("carted"), F.count_if(F.col("ordered") > F.col("cart")).alias("ordered")
    )


def cart_events(sessions: DataFrame) -> DataFrame:
    """Additions to carts and what can settle them: removals, and orders of anything (without a product)."""
    changes = product_hits(sessions, [CART_ACTION, REMOVE_ACTION], ["visitor_id"], "hit_time")
    orders = order_hits(sessions, ["visitor_id"], "hit_time").select("visitor_id", F.lit("order").alias("action"), "hit_time", F.lit(None).cast("string").alias("product_id"))
    events = changes.unionByName(orders).distinct()
    return events.withColumn("day", F.to_date("hit_time"))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Additions that no order, removal or further addition of the product follows within a day, with their ``day``.

    A visitor's events are looked at day by day, each with those of the day
    after, so that a crawler's whole history never meets in one task.
    """
    seen = events.distinct().select("*", F.explode(F.array("day", F.date_sub("day", 1))).alias("of_day"))
    seen = seen.withColumn("micros", F.unix_micros("hit_time"))
    orders = Window.partitionBy("visitor_id", "of_day").orderBy("micros").rangeBetween(1, KEEP_MICROS)
    own = Window.partitionBy("visitor_id", "of_day", "product_id").orderBy("micros").rangeBetween(1, KEEP_MICROS)
    judged = seen.select("*", F.count_if(F.col("action") == "order").over(orders).alias("ordered"), F.count("*").over(own).alias("changed"))
    left = judged.where((F.col("action") == CART_ACTION) & (F.col("day") == F.col("of_day")) & (F.col("ordered") == 0) & (F.col("changed") == 0))
    return left.select("visitor_id", "product_id", F.col("hit_time").alias("carted_at"), "day")


def daily_visitors(sessions: DataFrame) -> DataFrame:
    """Who clicked which product on each day, once; the summary that trends are computed from."""
    hits = hit_fields(sessions, {"action": "event.action", "products": "products"}, ["session_date", "visitor_id"])
    clicks = hits.where(F.col("action") == CLICK_ACTION).select(F.col("session_date").alias("day"), "visitor_id", F.explode("products.product_id").alias("product_id"))
    return clicks.where(F.col("product_id").isNotNull()).distinct()


def weekly_visitors(daily: DataFrame) -> DataFrame:
    """Distinct visitors of each product in the seven days up to each ``day``, for all days with any.

    A visitor counts from a click until seven days later or the next click,
    whichever is first. So every click adds one and takes one away, and sums of
    these changes replace a distinct count for every day.
    """
    day = F.unix_date("day")
    following = F.lead(day).over(Window.partitionBy("product_id", "visitor_id").orderBy("day"))
    spans = daily.select("product_id", day.alias("first"), F.least(day + TREND_DAYS, following).alias("end"))
    both = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n"))))
    changes = spans.select("product_id", both.alias("c")).groupBy("product_id", F.col("c.at").alias("at")).agg(F.sum("c.n").alias("n"))
    # As many rows a product as the calendar has days.
    in_order = Window.partitionBy("product_id").orderBy("at")
    levels = changes.select("product_id", "at", F.sum("n").over(in_order).alias("visitors"), F.lead("at").over(in_order).alias("until"))
    levels = levels.where("visitors > 0")
    days = F.explode(F.sequence(F.col("at"), F.col("until") - 1))
    return levels.select("product_id", "visitors", days.alias("number"))


def trending(daily: DataFrame, days: DataFrame, k: int = TREND_PRODUCTS) -> DataFrame:
    """For each of the ``days``, the ``k`` products that gained most visitors over the seven days before."""
    weekly = weekly_visitors(daily)
    a_week_ago = Window.partitionBy("product_id").orderBy("number").rangeBetween(-TREND_DAYS, -TREND_DAYS)
    compared = weekly.select("*", F.coalesce(F.max("visitors").over(a_week_ago), F.lit(0)).alias("visitors_before"))
    compared = compared.where("visitors > visitors_before").withColumn("day", F.date_from_unix_date("number"))
    # One row a day of the calendar.
    wanted = compared.join(F.broadcast(days.select("day")), "day")
    gain = F.col("visitors") - F.col("visitors_before")
    return ranked(wanted, ["day"], [gain.desc(), F.col("product_id").asc()], k).select("day", "rank", "product_id", "visitors", "visitors_before")
