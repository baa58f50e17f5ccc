"""Order-side operators: buyer demographics, enriched sales lines, rejects, upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import rules

ORDER_LINE_COLUMNS = ["order_id", "line_no", "product_id", "style_id", "quantity", "paid_price", "txn_time"]
ORDER_LINE_KEY = ["order_id", "line_no"]

ENRICHED_COLUMNS = [
    "order_id", "order_date", "user_id", "gender", "age", "product_id", "quantity", "stock",
    "list_price", "paid_price", "style_id", "category", "category_l1", "category_l2",
]


def user_demographics(users: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Gender label, age in whole years and age band of every user as of a date."""
    age = rules.age_years(F.col("birthdate"), as_of)
    return users.select(
        "user_id",
        rules.decode_gender(F.col("gender_code")).alias("gender"),
        age.alias("age"),
        rules.age_band(age).alias("age_band"),
    )


def recent_orders(orders: DataFrame, as_of: dt.date | str, days: int = 50) -> DataFrame:
    """Orders placed at most ``days`` days before ``as_of`` (later ones included).

    The bound is a comparison of the raw timestamp with a UTC literal, so the
    Parquet scan skips row groups of older orders.
    """
    since = rules.to_date_literal(as_of) - dt.timedelta(days=days)
    return orders.where(F.col("order_time") >= F.lit(rules.utc_midnight(since)))


def enrich_order_lines(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    users: DataFrame,
    styles: DataFrame,
    as_of: dt.date | str,
    days: int = 50,
    min_stock: int = 3,
) -> DataFrame:
    """Recent, paid, in-stock order lines with order, buyer, catalogue and categories.

    Orders join users on the exact e-mail text, so a shared address multiplies
    an order's lines, and no match keeps the line with 'not specify' and age 0.
    The order filters run before the joins. Spark broadcasts the catalogue and
    the style categories while their bytes allow it, which also keeps the hot
    paper-bag product from piling into one shuffle partition.
    """
    buyers = users.where(F.col("email").isNotNull()).select(
        "email",
        rules.decode_gender(F.col("gender_code")).alias("gender"),
        rules.age_years(F.col("birthdate"), as_of).alias("age"),
    )
    recent = recent_orders(orders, as_of, days).select(
        "order_id", "user_id", "email", rules.utc_date(F.col("order_time")).alias("order_date")
    )
    recent = recent.where(F.datediff(F.lit(rules.to_date_literal(as_of)), F.col("order_date")) <= days)
    ordered = recent.join(buyers, "email", "left").select(
        "order_id", "order_date", "user_id",
        F.coalesce(F.col("gender"), F.lit(rules.UNKNOWN_GENDER)).alias("gender"),
        F.coalesce(F.col("age"), F.lit(0).cast("bigint")).alias("age"),
    )
    sold = lines.where((F.col("paid_price") > 0) & (F.col("quantity") > 0)).select(
        "order_id", "product_id", "quantity", "paid_price", "style_id"
    )
    stocked = products.where(F.col("stock") >= min_stock).select("product_id", "stock", "list_price")
    cats = styles.select("style_id", "category", "category_l1", "category_l2")
    out = (
        sold.join(stocked, "product_id")
        .join(ordered, "order_id")
        .join(cats, "style_id", "left")
    )
    return out.select(*ENRICHED_COLUMNS)


def order_line_rejects(lines: DataFrame, orders: DataFrame, products: DataFrame, min_stock: int = 3) -> DataFrame:
    """Order lines that cannot be scored, each with the first reason that applies.

    Checks in order: no_order, no_product, no_price, no_quantity, no_stock.
    Lines keep their own columns; passing lines are absent.
    """
    known_orders = orders.select(F.col("order_id").alias("_oid"), F.lit(True).alias("_has_order")).dropDuplicates(["_oid"])
    stock = products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_has_product"), F.col("stock").alias("_stock"))
    checked = lines.select(*ORDER_LINE_COLUMNS)
    checked = checked.join(known_orders, checked.order_id == known_orders._oid, "left")
    checked = checked.join(stock, checked.product_id == stock._pid, "left")
    reason = (
        F.when(F.col("_has_order").isNull(), F.lit("no_order"))
        .when(F.col("_has_product").isNull(), F.lit("no_product"))
        .when(F.col("paid_price").isNull() | (F.col("paid_price") <= 0), F.lit("no_price"))
        .when(F.col("quantity") <= 0, F.lit("no_quantity"))
        .when(F.col("_stock").isNull() | (F.col("_stock") < min_stock), F.lit("no_stock"))
    )
    return checked.select(*ORDER_LINE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def new_order_lines(delivered: DataFrame, target_keys: DataFrame | None) -> DataFrame:
    """Delivered lines whose (order_id, line_no) key is not yet in the target.

    Rows sharing a key are identical copies, so one row per key is kept. The
    keys the target already holds are found by a semi-join of the target's two
    key columns against the delivered keys: a small delivery is broadcast into
    the target scan, so the large table is not shuffled; only that (small)
    overlap is then anti-joined with the delivery.
    """
    fresh = delivered.select(*ORDER_LINE_COLUMNS).dropDuplicates(ORDER_LINE_KEY)
    if target_keys is None:
        return fresh
    existing = target_keys.select(*ORDER_LINE_KEY).join(delivered.select(*ORDER_LINE_KEY), ORDER_LINE_KEY, "left_semi")
    return fresh.join(existing, ORDER_LINE_KEY, "left_anti")


def booking_month(txn_time: Column) -> Column:
    """First day of the UTC month in which a line was booked; NULL when it was not."""
    return F.trunc(rules.utc_date(txn_time), "month")
