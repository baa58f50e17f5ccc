"""Learned chances that clicked products are bought: held-out error, and what may not change them."""

import duckdb
import pytest
from pyspark.sql import functions as F

from basketry.operators import likelihood
from basketry.plans import visits
from basketry.sources.readers import read_table
from basketry.sources.schemas import ORDER_LINES, WEB_SESSIONS
from tests.conftest import data_dir

# Clicked products of every visit, with their click hits (copies once) and whether an order of the visit holds them.
CLICKED = """
WITH hits AS (
    SELECT DISTINCT session_date, visitor_id, visit_number, visit_start, hit
    FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM sessions)
), clicks AS (
    SELECT session_date, visitor_id, visit_number, visit_start, product_id, least(count(*), 3) AS clicks
    FROM (SELECT DISTINCT * EXCLUDE (hit), hit, unnest(hit.products).product_id AS product_id FROM hits WHERE hit.event.action = 'Product Click')
    WHERE product_id IS NOT NULL GROUP BY ALL
), bought AS (
    SELECT DISTINCT session_date, visitor_id, visit_number, visit_start, product_id, 1 AS bought
    FROM hits JOIN lines ON hit.transaction.id = CAST(order_id AS VARCHAR)
), pairs AS (
    SELECT clicks.*, coalesce(bought, 0) AS bought
    FROM clicks LEFT JOIN bought USING (session_date, visitor_id, visit_number, visit_start, product_id)
), guesses AS (SELECT clicks, avg(bought) AS guess FROM pairs WHERE session_date < '2018-06-01' GROUP BY clicks)
"""
ERRORS = f"""{CLICKED}
SELECT count(*), count(likelihood), avg((likelihood - bought) ** 2), avg((guess - bought) ** 2), min(likelihood), max(likelihood)
FROM pairs LEFT JOIN scored USING (session_date, visitor_id, visit_number, visit_start, product_id) LEFT JOIN guesses USING (clicks)
WHERE session_date >= '2018-06-01'
"""


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_later_purchases_are_foreseen_better_than_from_click_counts(spark, sf, scratch):
    result = visits.purchase_likelihood(spark, data_dir(sf), publish_root=scratch)
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for name, table in (("sessions", "web_sessions"), ("lines", "order_lines")):
        db.execute(f"CREATE VIEW {name} AS FROM '{data_dir(sf)}/{table}.parquet'")
    scored = result.toPandas()
    db.register("scored_rows", scored)
    db.execute("CREATE TABLE scored AS SELECT * REPLACE (CAST(session_date AS DATE) AS session_date) FROM scored_rows")
    pairs, found, error, guess_error, low, high = db.execute(ERRORS).fetchone()
    assert pairs == found == len(scored) > 0
    assert error <= guess_error
    assert 0 <= low <= high <= 1


def _without_later_orders(sessions):
    """Sessions whose hits from June on carry no transaction."""
    hits = F.transform("hits", lambda hit: hit.withField("transaction.id", F.lit(None).cast("string")))
    return sessions.withColumn("hits", F.when(F.col("session_date") >= "2018-06-01", hits).otherwise(F.col("hits")))


def test_later_orders_change_nothing_and_a_kept_model_needs_no_earlier_data(spark, scratch):
    shop, model_dir = data_dir("sf0.001"), f"{scratch}/models"
    sessions, lines = read_table(spark, shop, "web_sessions"), read_table(spark, shop, "order_lines")
    expected = sorted(visits.purchase_likelihood(spark, shop, model_dir=model_dir, publish_root=f"{scratch}/a").collect())

    _without_later_orders(sessions).write.parquet(f"{scratch}/unordered/web_sessions.parquet")
    lines.write.parquet(f"{scratch}/unordered/order_lines.parquet")
    assert sorted(visits.purchase_likelihood(spark, f"{scratch}/unordered", publish_root=f"{scratch}/b").collect()) == expected

    sessions.where("session_date >= '2018-06-01'").write.parquet(f"{scratch}/later/web_sessions.parquet")  # and no order lines
    assert sorted(visits.purchase_likelihood(spark, f"{scratch}/later", model_dir=model_dir, publish_root=f"{scratch}/c").collect()) == expected


def test_a_shop_without_visits_gets_a_model_and_no_rows(spark):
    sessions, lines = spark.createDataFrame([], WEB_SESSIONS), spark.createDataFrame([], ORDER_LINES)
    clicked = likelihood.clicked_products(sessions)
    model = likelihood.fit(clicked, likelihood.bought_products(sessions, lines))
    assert likelihood.score(clicked, model).collect() == []
    assert model.intercept == pytest.approx(0)
