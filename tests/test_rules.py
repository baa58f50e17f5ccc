"""Business rules checked against exact arithmetic on random prices."""

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.functions import rules

money = st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("99999999.9999"), places=4, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=50, max_size=200))
def test_line_weight_is_exact_rounded_millionths(spark, prices):
    df = spark.createDataFrame(prices, "list_price decimal(14,4), paid_price decimal(14,4)")
    got = [r[0] for r in df.select(rules.line_weight_millionths(F.col("paid_price"), F.col("list_price"))).collect()]
    for (lp, pp), w in zip(prices, got):
        ratio = Fraction(pp) / Fraction(lp)
        expected = math.floor(min(ratio, Fraction(1)) * 1_000_000 + Fraction(1, 2))
        assert w == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=50, max_size=200))
def test_discount_pct_truncates_in_double_precision(spark, prices):
    df = spark.createDataFrame(prices, "list_price decimal(14,4), paid_price decimal(14,4)")
    list_int, paid_int, ratio, pct = rules.discount_pct(F.col("list_price"), F.col("paid_price"))
    rows = df.select(list_int.alias("l"), paid_int.alias("p"), ratio.alias("r"), pct.alias("pct")).collect()
    for (lp, pp), row in zip(prices, rows):
        li, pi = int(lp), int(pp)
        assert (row.l, row.p) == (li, pi)
        if li == 0:
            assert row.r is None
            continue
        r = float(li - pi) / float(li)
        assert row.r == r and row.pct == (int(r * 100.0) if r >= 0 else None)


def test_recency_weights_and_tiers(spark):
    days = [None, 400, 91, 90, 31, 30, 16, 15, 1, 0, -3]
    df = spark.createDataFrame([(d,) for d in days], "days int")
    got = [r[0] for r in df.select(rules.recency_weight(F.col("days"))).collect()]
    expected = ["2.0", "1.8", "1.8", "1.6", "1.6", "1.0", "1.0", "0.8", "0.8", None, None]
    assert [None if g is None else str(g) for g in got] == expected
    pcts = spark.createDataFrame([(x,) for x in (0.0, 0.5, 1.0, 24.0, 24.5, 25.0, 50.0, 50.5, 51.0, 99.0, 99.5, 100.0)], "p double")
    tiers = [r[0] for r in pcts.select(rules.discount_tier(F.col("p"))).collect()]
    assert tiers == [1, 1, 2, 2, 1, 3, 3, 1, 4, 4, 1, 1]
