"""Click-recommendation jobs over a folder of shop tables.

Sessions are read for an inclusive date range (only the shards of the range),
click counts are loaded in two date batches as the job does in production, and
purchases are orders paid since ``since``. Results are scored as of ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import clicks as ck
from basketry.runtime import cut_lineage, output_root
from basketry.sources import sinks
from basketry.sources.readers import read_sessions, read_table

SINCE = "2018-01-01"
AS_OF = "2018-07-01"
# The production job loads click counts in two date batches split here.
BATCH_SPLIT = ("2018-04-30", "2018-05-01")


def session_hits(spark: SparkSession, data_dir: str, start: str = SINCE, end: str = AS_OF) -> DataFrame:
    """Sessions of a date range flattened to one row per hit and product."""
    return ck.session_hits(read_sessions(spark, data_dir, start, end))


def visitor_product_clicks(spark: SparkSession, data_dir: str, start: str = SINCE, end: str = AS_OF) -> DataFrame:
    """Product clicks per web visitor and product over a date range."""
    return ck.visitor_product_clicks(read_sessions(spark, data_dir, start, end))


def visitor_transactions(spark: SparkSession, data_dir: str, start: str = SINCE, end: str = AS_OF) -> DataFrame:
    """Distinct (visitor, transaction id) pairs seen in a date range."""
    return ck.visitor_transactions(read_sessions(spark, data_dir, start, end))


def click_batches_union(
    spark: SparkSession, data_dir: str, start: str = SINCE, end: str = AS_OF, split: tuple[str, str] = BATCH_SPLIT
) -> DataFrame:
    """Click counts of two adjacent date ranges appended, as the job loads them in batches."""
    first = visitor_product_clicks(spark, data_dir, start, split[0])
    second = visitor_product_clicks(spark, data_dir, split[1], end)
    return ck.append_click_batches(first, second)


def user_order_products(spark: SparkSession, data_dir: str, since: str = SINCE) -> DataFrame:
    """Distinct products each user bought in orders paid since ``since``, with booking dates."""
    return ck.user_order_products(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines"), since)


def visitor_user_links(spark: SparkSession, data_dir: str, since: str = SINCE, as_of: str = AS_OF) -> DataFrame:
    """Web visitors stitched to shop users through order ids recorded as transactions."""
    return ck.visitor_user_links(user_order_products(spark, data_dir, since), visitor_transactions(spark, data_dir, since, as_of))


def user_product_clicks(spark: SparkSession, data_dir: str, since: str = SINCE, as_of: str = AS_OF) -> DataFrame:
    """Clicks credited to each user per product through all the user's linked visitors."""
    links = visitor_user_links(spark, data_dir, since, as_of)
    return ck.user_product_clicks(links, click_batches_union(spark, data_dir, since, as_of))


def purchase_recency(spark: SparkSession, data_dir: str, since: str = SINCE, as_of: str = AS_OF) -> DataFrame:
    """Days since each user last bought each product, as of ``as_of``."""
    return ck.purchase_recency(user_order_products(spark, data_dir, since), as_of)


def build_click_scores(sessions_clicks: DataFrame, visitor_tx: DataFrame, user_orders: DataFrame, as_of: str) -> DataFrame:
    """Click scores from click counts, transaction pairs and the users' purchases.

    The purchases feed both the visitor links and the recency; they are
    materialised once, because the optimiser prunes and filters the two uses
    differently and would otherwise join orders with lines twice.
    """
    user_orders = cut_lineage(user_orders)
    links = ck.visitor_user_links(user_orders, visitor_tx)
    return ck.click_scores(ck.user_product_clicks(links, sessions_clicks), ck.purchase_recency(user_orders, as_of))


def click_scores(spark: SparkSession, data_dir: str, since: str = SINCE, as_of: str = AS_OF) -> DataFrame:
    """Each user's clicked products scored by clicks times a purchase-recency weight."""
    return build_click_scores(
        click_batches_union(spark, data_dir, since, as_of),
        visitor_transactions(spark, data_dir, since, as_of),
        user_order_products(spark, data_dir, since),
        as_of,
    )


def click_recommendations(
    spark: SparkSession,
    data_dir: str,
    since: str = SINCE,
    as_of: str = AS_OF,
    publish_root: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Job: two published pages of twenty click-based suggestions per user.

    Publishes ``clicks`` with a dated copy written first and returns this run's
    published rows (its dated copy).
    """
    pages = ck.click_rank_pages(click_scores(spark, data_dir, since, as_of))
    published = sinks.publish_with_backup(pages, "clicks", publish_root or output_root(spark), run_ts=run_ts)
    return spark.read.parquet(published.dated)


def list_attribution(
    spark: SparkSession,
    data_dir: str,
    start: str = SINCE,
    end: str = AS_OF,
    publish_root: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Job: publish the lines and revenue that each product list's clicks led to (``lists``)."""
    credited = ck.credited_lists(read_sessions(spark, data_dir, start, end), read_table(spark, data_dir, "order_lines"))
    published = sinks.publish_with_backup(credited, "lists", publish_root or output_root(spark), run_ts=run_ts)
    return spark.read.parquet(published.dated)
