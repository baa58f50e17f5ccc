"""Sales-history jobs: cleaned extracts, favourites, variety cohorts and ALS models.

``sales_history`` and ``sales_recent`` are the earlier and current all-text
extracts; ``store_sales`` and ``loyalty_cards`` feed the in-store favourites.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import collab, extracts, favourites
from basketry.runtime import cut_lineage, output_root
from basketry.sources import schemas, sinks
from basketry.sources.readers import read_table, read_text_extract

PRIOR_YEAR = 2017
EXTRACT_COLUMNS = {"sales_history": schemas.SALES_HISTORY_COLUMNS, "sales_recent": schemas.SALES_RECENT_COLUMNS}


def read_extract(spark: SparkSession, data_dir: str, name: str, extract_format: str = "parquet") -> DataFrame:
    """One of the two sales extracts, every column as text, taken by header name.

    ``extract_format`` "parquet" reads ``<name>.parquet``; "csv" (or any other
    format) reads ``<name>.<format>`` with its header line.
    """
    if extract_format == "parquet":
        return read_table(spark, data_dir, name)
    return read_text_extract(spark, f"{data_dir.rstrip('/')}/{name}.{extract_format}", EXTRACT_COLUMNS[name], extract_format)


def clean_prior_sales(spark: SparkSession, data_dir: str, year: int = PRIOR_YEAR, extract_format: str = "parquet") -> DataFrame:
    """The earlier all-text extract with parsed dates, one year of valid priced lines, no blocked products."""
    return extracts.clean_prior_sales(read_extract(spark, data_dir, "sales_history", extract_format), year)


def conform_current_sales(spark: SparkSession, data_dir: str, extract_format: str = "parquet") -> DataFrame:
    """The current-year extract with built dates, without anonymous lines and free giveaways."""
    return extracts.conform_current_sales(read_extract(spark, data_dir, "sales_recent", extract_format))


def merged_sales(spark: SparkSession, data_dir: str, year: int = PRIOR_YEAR, extract_format: str = "parquet") -> DataFrame:
    """The merged, de-duplicated online sales history (not written)."""
    return extracts.merge_sales(
        clean_prior_sales(spark, data_dir, year, extract_format), conform_current_sales(spark, data_dir, extract_format)
    )


def merged_sales_history(
    spark: SparkSession,
    data_dir: str,
    year: int = PRIOR_YEAR,
    table_path: str | None = None,
    extract_format: str = "parquet",
) -> DataFrame:
    """Job: read both extracts, write the merged history as a table (a rerun replaces it) and return it."""
    path = table_path or f"{output_root(spark)}/sales_history_merged"
    sinks.write_table(merged_sales(spark, data_dir, year, extract_format), path)
    return spark.read.parquet(path)


def online_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each online user bought each product in the merged history."""
    return favourites.purchase_counts(merged_sales(spark, data_dir), "user_id")


def frequent_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each online user's fifteen most often bought products."""
    return favourites.frequent_products(online_purchase_counts(spark, data_dir), "user_id")


def instore_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each loyalty card bought each product in store."""
    return favourites.purchase_counts(read_table(spark, data_dir, "store_sales"), "card_no")


def frequent_instore_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loyalty card's fifteen most often bought in-store products."""
    return favourites.frequent_products(instore_purchase_counts(spark, data_dir), "card_no")


def _instore_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return favourites.cards_to_users(frequent_instore_by_card(spark, data_dir), read_table(spark, data_dir, "loyalty_cards"))


def instore_favourites(
    spark: SparkSession, data_dir: str, publish_root: str | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Job: publish each online user's in-store favourites (``instore``, dated copy first)."""
    published = sinks.publish_with_backup(_instore_lists(spark, data_dir), "instore", publish_root or output_root(spark), run_ts=run_ts)
    return spark.read.parquet(published.dated)


def user_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct products each user bought in the merged history."""
    return collab.user_variety(merged_sales(spark, data_dir))


def approx_user_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per user, exact for ordinary users and sketched for heavy ones."""
    return collab.distinct_count_estimate(merged_sales(spark, data_dir), "user_id", "product_id", "products_estimate")


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user of the merged history assigned to the low (1-3) or high (4+) variety cohort."""
    return collab.user_cohorts(user_variety(spark, data_dir))


def cohort_sales(spark: SparkSession, data_dir: str, lo: int = 1, hi: int | None = 3) -> DataFrame:
    """Merged sales lines of users whose variety lies in ``[lo, hi]``."""
    sales = merged_sales(spark, data_dir)
    return collab.cohort_sales(sales, collab.user_variety(sales), lo, hi)


def low_variety_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase counts per user and product in the 1-3 variety cohort."""
    return collab.ratings(cohort_sales(spark, data_dir, *collab.LOW_VARIETY))


def high_variety_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase counts per user and product in the 4-or-more variety cohort."""
    return collab.ratings(cohort_sales(spark, data_dir, *collab.HIGH_VARIETY))


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense index of the low-variety cohort's users, most active first."""
    return collab.user_index(low_variety_ratings(spark, data_dir))


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense index of the low-variety cohort's products, most rated first."""
    return collab.item_index(low_variety_ratings(spark, data_dir))


def implicit_als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent factors of the low-variety cohort's users and products."""
    return collab.factors(collab.fit_cohort(low_variety_ratings(spark, data_dir)))


def als_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each low-variety user's ten best products from the factor model."""
    return collab.top_k(collab.fit_cohort(low_variety_ratings(spark, data_dir)))


def cohort_lists(counts: DataFrame) -> DataFrame:
    """Ten products per user from one model per variety cohort, each with its own id maps.

    ``counts`` holds how often each user bought each product. Both cohorts and
    both models follow from it.
    """
    low, high = (collab.top_k(model) for model in collab.fit_cohorts(collab.cohort_ratings(counts)))
    return low.unionByName(high)


def cohort_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: one factor model per variety cohort, ten recommendations per user, as text."""
    return collab.recommend_text(cohort_lists(online_purchase_counts(spark, data_dir)))


def user_profiles(
    spark: SparkSession, data_dir: str, publish_root: str | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Job: per online user, frequent online products, in-store favourites and model picks.

    Publishes ``instore`` and ``profiles``, each with a dated copy first, and
    returns this run's published profiles (their dated copy).
    """
    root = publish_root or output_root(spark)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    counts = cut_lineage(online_purchase_counts(spark, data_dir), "purchase-counts")
    instore = sinks.publish_with_backup(_instore_lists(spark, data_dir), "instore", root, run_ts=run_ts)
    online = favourites.frequent_products(counts, "user_id")
    profiles = favourites.combine_profiles(online, spark.read.parquet(instore.dated), collab.recommend_text(cohort_lists(counts)))
    published = sinks.publish_with_backup(profiles, "profiles", root, run_ts=run_ts)
    return spark.read.parquet(published.dated)


def als_rated_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted preference of every rated (user, product) pair of the low-variety cohort.

    Scores only the pairs that exist, so the work grows with the ratings and
    not with users x items; beside each score stands the purchase count it was
    fitted on, which shows how well the model reproduces the data.
    """
    cm = collab.fit_cohort(low_variety_ratings(spark, data_dir))
    if cm.model is None:
        return spark.createDataFrame([], "user_id string, product_id string, visits bigint, score double")
    scored = collab.score_pairs(cm, cm.indexed)
    return scored.join(cm.users, "user_idx").join(cm.items, "item_idx").select("user_id", "product_id", "visits", "score")
