"""Hot keys and partitioning: results stay whole and skewed joins are split."""

import contextlib
import datetime as dt
import io
from decimal import Decimal

from basketry.operators import orders
from basketry.plans import clicks
from basketry.sources import schemas
from tests.compare import normalise
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_guest_email_join_is_split_by_adaptive_execution(spark):
    # Made-up accounts: one guest address places most of the orders.
    users = spark.createDataFrame(
        [(1, "guest@shop", 1, dt.date(1990, 1, 1), dt.datetime(2017, 1, 1, tzinfo=UTC))]
        + [(i, f"u{i}@shop", 2, dt.date(1980, 1, 1), dt.datetime(2017, 1, 1, tzinfo=UTC)) for i in range(2, 200)],
        schemas.SHOP_USERS,
    )
    n = 20000
    shop_orders = spark.createDataFrame(
        [(o, 1 if o % 10 else o % 199 + 2, "guest@shop" if o % 10 else f"u{o % 199 + 2}@shop",
          dt.datetime(2018, 6, 20, tzinfo=UTC), None) for o in range(n)],
        schemas.SHOP_ORDERS,
    )
    lines = spark.createDataFrame([(o, 1, "P", "s", 1, Decimal("5"), None) for o in range(n)], schemas.ORDER_LINES)
    products = spark.createDataFrame([("P", "s", 1, "x", 9, Decimal("10"))], schemas.PRODUCTS)
    styles = spark.createDataFrame([("s", "c", "c1", "c2")], "style_id string, category string, category_l1 string, category_l2 string")
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = orders.enrich_order_lines(shop_orders.repartition(8), lines.repartition(8), products, users, styles, "2018-07-01")
        rows = df.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        plan = out.getvalue()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == n
    assert sum(1 for r in rows if r.gender == "male") == n - n // 10
    assert "skew=true" in plan


def test_click_scores_do_not_depend_on_partitioning(spark):
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(normalise(clicks.click_scores(spark, data_dir("sf0.001")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert results[0] == results[1] and sum(results[0].values()) > 0
