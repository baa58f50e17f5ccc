"""Cleaning and merging of the two all-text sales extracts.

The earlier extract carries dates as month/day/two-digit-year text and prices
as text; the current one carries the date in three text parts. Both become one
de-duplicated online sales history of ten columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Product ids left out of the earlier extract: a service fee, not merchandise.
BLOCKED_PRODUCTS = ["SV000001"]
# Product names containing this phrase (any case) are free giveaways.
GIVEAWAY_PHRASE = "get free"
# Months of the earlier extract's year that join the merged history.
PRIOR_MONTHS = (5, 12)

PRIOR_RENAMES = [
    ("user_id", "user_id"), ("pid", "product_id"), ("product_name", "product_name"),
    ("sale_order_pay_quantity", "quantity"), ("sale_order_gmv", "price"), ("discountamt", "discount"),
    ("gender", "gender"), ("age", "age"), ("dept_name_en", "dept"), ("sub_dept_name_en", "sub_dept"),
    ("class_name_en", "class"), ("sub_class_name_en", "sub_class"), ("brand_name", "brand"),
    ("order_id", "order_id"), ("ship_province", "ship_province"),
]

MERGED_COLUMNS = ["user_id", "order_date", "year", "month", "order_id", "gender", "age", "product_id", "quantity", "price"]


def _positive_number(text: Column) -> Column:
    """True when the text reads as a decimal number above zero; empty or unreadable text fails."""
    return F.coalesce(text.try_cast("decimal(38,18)") > 0, F.lit(False))


def clean_prior_sales(raw: DataFrame, year: int = 2017, blocked: Sequence[str] = BLOCKED_PRODUCTS) -> DataFrame:
    """Parse, filter and rename the earlier extract.

    ``order_date`` is read as M/d/yy (leading zeros optional); rows must fall
    in ``year``, have price and quantity above zero, a department that is
    neither NULL nor the text 'NULL', and a product that is not blocked.
    """
    order_date = F.try_to_date(F.col("order_date"), "M/d/yy")
    parsed = raw.select(*[F.col(src).alias(dst) for src, dst in PRIOR_RENAMES], order_date.alias("order_date"))
    kept = parsed.where(
        (F.year("order_date") == year)
        & _positive_number(F.col("price"))
        & _positive_number(F.col("quantity"))
        & F.col("dept").isNotNull()
        & (F.col("dept") != F.lit("NULL"))
        & ~F.col("product_id").isin(*blocked)
    )
    return kept.select(
        *[dst for _, dst in PRIOR_RENAMES], "order_date",
        F.dayofmonth("order_date").alias("day"), F.month("order_date").alias("month"), F.year("order_date").alias("year"),
    )


def conform_current_sales(raw: DataFrame, giveaway: str = GIVEAWAY_PHRASE) -> DataFrame:
    """Build the date of the current extract and drop anonymous lines and giveaways.

    An impossible date such as 2018-02-30 becomes NULL and the row stays.
    """
    order_date = F.try_to_date(F.concat_ws("-", "year", "month", "day"), "y-M-d")
    kept = raw.where(
        F.col("user_id").isNotNull()
        & F.col("product").isNotNull()
        & ~F.lower(F.col("product")).contains(giveaway)
    )
    return kept.select(
        "user_id",
        order_date.alias("order_date"),
        F.col("year").try_cast("int").alias("year"),
        F.col("month").try_cast("int").alias("month"),
        "order_id", "gender", "age",
        F.col("pid").alias("product_id"),
        "quantity", "price",
    )


def merge_sales(prior: DataFrame, current: DataFrame, months: tuple[int, int] = PRIOR_MONTHS) -> DataFrame:
    """Distinct union of the prior year's chosen months with the current extract."""
    lo, hi = months
    return (
        prior.where(F.col("month").between(lo, hi)).select(*MERGED_COLUMNS)
        .unionByName(current.select(*MERGED_COLUMNS))
        .distinct()
    )
