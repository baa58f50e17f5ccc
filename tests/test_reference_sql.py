"""Every job with reference SQL returns the same rows as that SQL on the test tables."""

import pytest

from basketry.plans import bestsellers, clicks, coverage, histories, order_lines, product_pages, visits
from basketry.plans import reference_sql as ref
from basketry.streaming import carts, funnel
from basketry.streaming import sessions as streaming
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    ("category_paths", bestsellers.category_paths, ref.CATEGORY_PATHS),
    ("category_paths_with_fallback", bestsellers.category_paths_with_fallback, ref.CATEGORY_PATHS_WITH_FALLBACK),
    ("style_categories", bestsellers.style_categories, ref.STYLE_CATEGORIES),
    ("department_ancestry", bestsellers.department_ancestry, ref.DEPARTMENT_ANCESTRY),
    ("user_demographics", bestsellers.user_demographics, ref.USER_DEMOGRAPHICS),
    ("enrich_order_lines", bestsellers.enrich_order_lines, ref.ENRICH_ORDER_LINES),
    ("segment_product_aggregates", bestsellers.segment_product_aggregates, ref.SEGMENT_PRODUCT_AGGREGATES),
    ("price_snapshot", bestsellers.price_snapshot, ref.PRICE_SNAPSHOT),
    ("product_discounts", bestsellers.product_discounts, ref.PRODUCT_DISCOUNTS),
    ("product_demand", bestsellers.product_demand, ref.PRODUCT_DEMAND),
    ("product_scores", bestsellers.product_scores, ref.PRODUCT_SCORES),
    ("top_products_per_category", bestsellers.top_products_per_category, ref.TOP_PRODUCTS_PER_CATEGORY),
    ("category_breadth", bestsellers.category_breadth, ref.CATEGORY_BREADTH),
    ("top_categories_overall", bestsellers.top_categories_overall, ref.TOP_CATEGORIES_OVERALL),
    ("top_categories_by_gender", bestsellers.top_categories_by_gender, ref.TOP_CATEGORIES_BY_GENDER),
    ("top_categories_by_age", bestsellers.top_categories_by_age, ref.TOP_CATEGORIES_BY_AGE),
    ("top_categories_by_gender_age", bestsellers.top_categories_by_gender_age, ref.TOP_CATEGORIES_BY_GENDER_AGE),
    ("segment_report", bestsellers.segment_report, ref.SEGMENT_REPORT),
    ("session_hits", clicks.session_hits, ref.SESSION_HITS),
    ("visitor_product_clicks", clicks.visitor_product_clicks, ref.VISITOR_PRODUCT_CLICKS),
    ("visitor_transactions", clicks.visitor_transactions, ref.VISITOR_TRANSACTIONS),
    ("click_batches_union", clicks.click_batches_union, ref.CLICK_BATCHES_UNION),
    ("user_order_products", clicks.user_order_products, ref.USER_ORDER_PRODUCTS),
    ("visitor_user_links", clicks.visitor_user_links, ref.VISITOR_USER_LINKS),
    ("user_product_clicks", clicks.user_product_clicks, ref.USER_PRODUCT_CLICKS),
    ("purchase_recency", clicks.purchase_recency, ref.PURCHASE_RECENCY),
    ("click_scores", clicks.click_scores, ref.CLICK_SCORES),
    ("clean_prior_sales", histories.clean_prior_sales, ref.CLEAN_PRIOR_SALES),
    ("conform_current_sales", histories.conform_current_sales, ref.CONFORM_CURRENT_SALES),
    ("online_purchase_counts", histories.online_purchase_counts, ref.ONLINE_PURCHASE_COUNTS),
    ("frequent_online", histories.frequent_online, ref.FREQUENT_ONLINE),
    ("instore_purchase_counts", histories.instore_purchase_counts, ref.INSTORE_PURCHASE_COUNTS),
    ("frequent_instore_by_card", histories.frequent_instore_by_card, ref.FREQUENT_INSTORE_BY_CARD),
    ("user_variety", histories.user_variety, ref.USER_VARIETY),
    ("user_cohorts", histories.user_cohorts, ref.USER_COHORTS),
    ("cohort_sales", histories.cohort_sales, ref.COHORT_SALES),
    ("low_variety_ratings", histories.low_variety_ratings, ref.LOW_VARIETY_RATINGS),
    ("high_variety_ratings", histories.high_variety_ratings, ref.HIGH_VARIETY_RATINGS),
    ("user_index", histories.user_index, ref.USER_INDEX),
    ("item_index", histories.item_index, ref.ITEM_INDEX),
    ("product_funnel", visits.product_funnel, ref.PRODUCT_FUNNEL),
    ("join_coverage", coverage.join_coverage, ref.JOIN_COVERAGE),
]

# Jobs that publish or write tables; they are compared on what they published.
PUBLISHING = [
    ("bestseller_matrix", bestsellers.bestseller_matrix, ref.BESTSELLER_MATRIX),
    ("click_recommendations", clicks.click_recommendations, ref.CLICK_RECOMMENDATIONS),
    ("merged_sales_history", histories.merged_sales_history, ref.MERGED_SALES_HISTORY),
    ("instore_favourites", histories.instore_favourites, ref.INSTORE_FAVOURITES),
    ("order_line_rejects", order_lines.order_line_rejects, ref.ORDER_LINE_REJECTS),
    ("order_lines_upsert", order_lines.order_lines_upsert, ref.KEYED_ORDER_LINES),
    ("streaming_order_lines_ingest", streaming.streaming_order_lines_ingest, ref.KEYED_ORDER_LINES),
    ("streaming_visitor_clicks", streaming.streaming_visitor_clicks, ref.STREAMING_VISITOR_CLICKS),
    ("streaming_visitor_transactions", streaming.streaming_visitor_transactions, ref.STREAMING_VISITOR_TRANSACTIONS),
    ("streaming_click_recommendations", streaming.streaming_click_recommendations, ref.STREAMING_CLICK_RECOMMENDATIONS),
    ("bought_together", product_pages.bought_together, ref.BOUGHT_TOGETHER),
    ("visitor_recommendations", product_pages.visitor_recommendations, ref.VISITOR_RECOMMENDATIONS),
    ("homepage_feed", product_pages.homepage_feed, ref.HOMEPAGE_FEED),
    ("list_attribution", clicks.list_attribution, ref.LIST_ATTRIBUTION),
    ("streaming_daily_funnel", funnel.streaming_daily_funnel, ref.DAILY_FUNNEL),
    ("streaming_abandoned_carts", carts.streaming_abandoned_carts, ref.ABANDONED_CARTS),
    ("trending_products", visits.trending_products, ref.TRENDING_PRODUCTS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, sf):
    d = data_dir(sf)
    assert_same_rows(job(spark, d), sql, d)


@pytest.mark.parametrize("name,job,sql", PUBLISHING, ids=[c[0] for c in PUBLISHING])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_publishing_jobs_match_reference_sql(spark, name, job, sql, sf, monkeypatch, scratch):
    spark.conf.set("spark.basketry.output.dir", scratch)
    try:
        d = data_dir(sf)
        assert_same_rows(job(spark, d), sql, d)
    finally:
        spark.conf.unset("spark.basketry.output.dir")
