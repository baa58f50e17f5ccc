"""Click recommendations on small hand-built sessions and orders."""

import datetime as dt
from decimal import Decimal

from basketry.operators import clicks as ck
from basketry.sources import schemas

UTC = dt.timezone.utc


def hit(action=None, products=None, tx=None):
    prods = None if products is None else [(p,) for p in products]
    return (1, None, (tx,) if tx is not None else None, (action, None), prods)


def sessions(spark, rows):
    """rows: (date, visitor, hits)."""
    return spark.createDataFrame(
        [(d, v, 1, dt.datetime(2018, 1, 1, tzinfo=UTC), h) for d, v, h in rows], schemas.WEB_SESSIONS
    )


def test_session_hits_keep_productless_hits_and_drop_empty_sessions(spark):
    s = sessions(spark, [
        (dt.date(2018, 1, 2), "v1", [hit("Product Click", ["a", "b"]), hit("Checkout", [], tx="7"), hit(None, None)]),
        (dt.date(2018, 1, 2), "v2", []),
        (dt.date(2018, 1, 2), "v3", None),
    ])
    rows = sorted((r.visitor_id, r.action or "", r.product_id or "", r.transaction_id or "") for r in ck.session_hits(s).collect())
    assert rows == [("v1", "", "", ""), ("v1", "Checkout", "", "7"), ("v1", "Product Click", "a", ""), ("v1", "Product Click", "b", "")]


def test_clicks_count_exact_action_per_named_product(spark):
    s = sessions(spark, [
        (dt.date(2018, 1, 2), "v1", [hit("Product Click", ["a", "b"]), hit("product click", ["a"]), hit("Product Click ", ["a"])]),
        (dt.date(2018, 1, 2), "v1", [hit("Product Click", ["a", None]), hit("Product Click", ["A"])]),
    ])
    got = {(r.visitor_id, r.product_id): r.clicks for r in ck.visitor_product_clicks(s).collect()}
    assert got == {("v1", "a"): 2, ("v1", "b"): 1, ("v1", "A"): 1}


def test_click_scores_and_pages(spark):
    as_of = "2018-07-01"
    day = dt.date(2018, 3, 1)
    clicks = [hit("Product Click", [p]) for p in "abcde" for _ in range(3)] + [hit("Product Click", ["f"])] * 100
    s = sessions(spark, [(day, "v1", clicks + [hit("Checkout", None, tx="100")]), (day, "v1", [hit("Checkout", None, tx="101")]),
                         (day, "v1", [hit("Checkout", None, tx="200")])])
    as_of_d = dt.date(2018, 7, 1)

    def ts(days_before):
        d = as_of_d - dt.timedelta(days=days_before)
        return dt.datetime(d.year, d.month, d.day, 12, tzinfo=UTC)

    orders = spark.createDataFrame(
        [(100, 1, "u1", ts(200), ts(200)), (101, 1, "u1", ts(100), ts(100)), (200, 2, "u2", ts(100), ts(100))], schemas.SHOP_ORDERS
    )
    lines = spark.createDataFrame(
        [(100, 1, "z", None, 1, Decimal("1"), ts(200)), (101, 1, "b", None, 1, Decimal("1"), ts(91)),
         (101, 2, "c", None, 1, Decimal("1"), ts(31)), (101, 3, "d", None, 1, Decimal("1"), ts(16)),
         (101, 4, "e", None, 1, Decimal("1"), ts(15)), (101, 5, "f", None, 1, Decimal("1"), ts(0)),
         (200, 1, "a", None, 1, Decimal("1"), None)],
        schemas.ORDER_LINES,
    )
    user_orders = ck.user_order_products(orders, lines, "2018-01-01")
    links = ck.visitor_user_links(user_orders, ck.visitor_transactions(s))
    assert sorted(tuple(r) for r in links.collect()) == [(1, "v1"), (2, "v1")]
    scores = ck.click_scores(ck.user_product_clicks(links, ck.visitor_product_clicks(s)), ck.purchase_recency(user_orders, as_of))
    u1 = {r.product_id: (r.clicks, r.days, r.score) for r in scores.where("user_id = 1").collect()}
    assert u1 == {"a": (3, None, 6.0), "b": (3, 91, 5.4), "c": (3, 31, 4.8), "d": (3, 16, 3.0), "e": (3, 15, 2.4), "f": (100, 0, None)}
    u2 = {r.product_id: (r.clicks, r.days) for r in scores.where("user_id = 2").collect()}
    assert u2["a"] == (3, None) and u2["f"] == (100, None)
    pages = {r.user_id: (r.top10, r.top11_20) for r in ck.click_rank_pages(scores).collect()}
    assert pages[1] == ("['a','b','c','d','e','f']", "[]")


def test_pages_split_at_ten(spark):
    rows = [(1, f"p{i:02d}", 1, None, float(100 - i)) for i in range(25)]
    scores = spark.createDataFrame(rows, "user_id bigint, product_id string, clicks bigint, days int, score double")
    row = ck.click_rank_pages(scores).collect()[0]
    assert row.top10 == "[" + ",".join(f"'p{i:02d}'" for i in range(10)) + "]"
    assert row.top11_20 == "[" + ",".join(f"'p{i:02d}'" for i in range(10, 20)) + "]"


def test_batches_sum_to_the_whole_range(spark):
    s = sessions(spark, [
        (dt.date(2018, 1, d), f"v{d % 3}", [hit("Product Click", [f"p{d % 4}"])]) for d in range(1, 31)
    ])
    whole = {(r.visitor_id, r.product_id): r.clicks for r in ck.visitor_product_clicks(s).collect()}
    for split in (dt.date(2018, 1, 5), dt.date(2018, 1, 17)):
        first = ck.visitor_product_clicks(s.where(s.session_date < split))
        second = ck.visitor_product_clicks(s.where(s.session_date >= split))
        summed = ck.append_click_batches(first, second).groupBy("visitor_id", "product_id").sum("clicks")
        assert {(r[0], r[1]): r[2] for r in summed.collect()} == whole


def test_clicks_without_a_user_do_not_take_days_from_purchases_without_one(spark):
    clicks = spark.createDataFrame([(None, "a", 3), (1, "a", 2)], "user_id bigint, product_id string, clicks bigint")
    recency = spark.createDataFrame([(None, "a", 5), (1, "a", 5)], "user_id bigint, product_id string, days int")
    got = {r.user_id: (r.days, r.score) for r in ck.click_scores(clicks, recency).collect()}
    assert got == {None: (None, 6.0), 1: (5, 1.6)}


def test_sales_are_credited_to_the_latest_click_within_thirty_days(spark):
    bought_at = dt.datetime(2018, 3, 31, 12, tzinfo=UTC)

    def click(before, label, product, action="Product Click"):
        return (1, bought_at - before, None, (action, label), [(product,)])

    day, second = dt.timedelta(days=1), dt.timedelta(seconds=1)
    s = sessions(spark, [
        (dt.date(2018, 3, 1), "v", [click(30 * day, "mail", "edge"), click(30 * day + second, "mail", "late")]),
        (dt.date(2018, 3, 2), "v", [click(2 * day, "search", "a"), click(day, None, "a"), click(day, "sale", "a"), click(-second, "after", "a")]),
        (dt.date(2018, 3, 3), "v", [click(day, None, "b"), click(second, "cart", "b", "Add to Cart"), (9, bought_at, ("7",), None, None)]),
        (dt.date(2018, 3, 4), "v", [(9, bought_at + day, ("7",), None, None), (9, bought_at, ("07",), None, None)]),
        (dt.date(2018, 3, 4), "w", [click(second, "other", "late")]),
    ])
    price = Decimal("2.5000")
    lines = [(7, n, p, None, 2, price if p != "late" else None, None) for n, p in enumerate(["a", "b", "edge", "late", "a", "a"], 1)]
    orders = spark.createDataFrame([*lines, lines[0]], schemas.ORDER_LINES)
    got = {(r.clicked, r.label): (r.lines, r.revenue) for r in ck.credited_lists(s, orders).collect()}
    assert got == {(True, "sale"): (3, 15), (True, None): (1, 5), (True, "mail"): (1, 5), (False, None): (1, 0)}
