"""Business rules as Spark column expressions.

All rules are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Gender codes of the shop's user table and their labels.
GENDER_LABELS = {1: "male", 2: "female"}
UNKNOWN_GENDER = "not specify"

# Age bands (inclusive bounds in whole years) used for customer segments.
AGE_BANDS = [
    ("Student", 15, 22),
    ("Junior Worker", 23, 35),
    ("Senior Worker", 36, 50),
    ("Elder", 51, 70),
]

# Recency weights for click scores: (lowest and highest days since the last
# purchase, weight);
# never bought since the cut-off date weighs 2.0, a purchase on or after the
# scoring date gets no weight at all.
NEVER_BOUGHT_WEIGHT = Decimal("2.0")
RECENCY_WEIGHTS = [
    (91, None, Decimal("1.8")),
    (31, 90, Decimal("1.6")),
    (16, 30, Decimal("1.0")),
    (1, 15, Decimal("0.8")),
]


def to_date_literal(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def utc_midnight(value: dt.date | str) -> dt.datetime:
    """The UTC instant at which a calendar day starts, as a timestamp literal."""
    d = to_date_literal(value)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def decode_gender(code: Column) -> Column:
    """1 -> 'male', 2 -> 'female', anything else (NULL included) -> 'not specify'."""
    out = F.when(code == 1, F.lit(GENDER_LABELS[1])).when(code == 2, F.lit(GENDER_LABELS[2]))
    return out.otherwise(F.lit(UNKNOWN_GENDER))


def age_years(birthdate: Column, as_of: dt.date | str) -> Column:
    """Whole years from ``birthdate`` to ``as_of``: floor(days / 365.25); 0 when unknown."""
    days = F.datediff(F.lit(to_date_literal(as_of)), birthdate)
    return F.coalesce(F.floor(days / F.lit(365.25)), F.lit(0)).cast("bigint")


def age_band(age: Column) -> Column:
    """Age band label, NULL outside every band (so unknown age 0 has none)."""
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def line_weight_millionths(paid_price: Column, list_price: Column) -> Column:
    """Weight of one sales line in whole millionths.

    The weight is paid / list when that is below 1 (a discounted sale) and 1
    otherwise, rounded half up to millionths: floor(w * 1e6 + 0.5). It is
    computed exactly in whole ten-thousandths of money as
    the integer quotient of (2 * paid * 1e6 + list) by (2 * list), so sums and ties do not depend on
    floating-point rounding or on the order of addition.
    """
    paid = (paid_price * F.lit(10_000)).cast("decimal(38,0)")
    full = (list_price * F.lit(10_000)).cast("decimal(38,0)")
    num = paid * F.lit(2_000_000) + full
    den = full * F.lit(2)
    quotient = (num - F.pmod(num, den)) / den
    return F.when(paid < full, quotient).otherwise(F.lit(1_000_000)).cast("bigint")


def discount_pct(list_price: Column, paid_price: Column) -> tuple[Column, Column, Column, Column]:
    """Whole-number discount percentage from two price maxima.

    Both prices are truncated to whole numbers; r = (list - paid) / list in
    double precision and pct = trunc(r * 100). Returns (list_int, paid_int,
    ratio, pct); callers drop rows whose ratio is NULL or negative. A price
    too large for an int keeps its ratio and percentage; only its own whole
    number is NULL.
    """
    list_int = list_price.try_cast("bigint")
    paid_int = paid_price.try_cast("bigint")
    ratio = F.try_divide((list_int - paid_int).cast("double"), list_int.cast("double"))
    ratio = F.when(list_int != 0, ratio)
    # Only discounts (0 <= r <= 1) have a percentage; a large mark-up would overflow an int.
    pct = F.when(ratio >= 0, (ratio * F.lit(100.0)).cast("int"))
    return list_int.try_cast("int"), paid_int.try_cast("int"), ratio, pct


def discount_tier(pct: Column) -> Column:
    """Boost factor of a discount percentage (whole or fractional mean).

    x1 at 0, x2 for 1-24, x3 for 25-50, x4 for 51-99, x1 otherwise; a
    fractional value strictly between two ranges falls to x1.
    """
    return (
        F.when(pct == 0, F.lit(1))
        .when(pct.between(1, 24), F.lit(2))
        .when(pct.between(25, 50), F.lit(3))
        .when(pct.between(51, 99), F.lit(4))
        .otherwise(F.lit(1))
    )


def recency_weight(days: Column) -> Column:
    """Click weight that favours products the user has not bought lately."""
    out = F.when(days.isNull(), F.lit(NEVER_BOUGHT_WEIGHT))
    for lo, hi, weight in RECENCY_WEIGHTS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        out = out.when(cond, F.lit(weight))
    return out
