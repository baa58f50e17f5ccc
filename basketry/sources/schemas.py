"""Declared schemas of the shop's raw tables.

Jobs read with these schemas instead of trusting whatever a file carries, so a
drifting upstream column type fails loudly at the scan rather than deep inside
a join. Timestamps are UTC instants; money is ``decimal(14,4)``.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(14, 4)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _struct(
    ("department_id", IntegerType()),
    ("parent_id", IntegerType()),
    ("name", StringType()),
    ("local_name", StringType()),
)

PRODUCT_GROUPS = _struct(("group_id", LongType()), ("department_id", IntegerType()))

PRODUCTS = _struct(
    ("product_id", StringType()),
    ("style_id", StringType()),
    ("group_id", LongType()),
    ("product_name", StringType()),
    ("stock", IntegerType()),
    ("list_price", MONEY),
)

SHOP_USERS = _struct(
    ("user_id", LongType()),
    ("email", StringType()),
    ("gender_code", IntegerType()),
    ("birthdate", DateType()),
    ("created_time", TimestampType()),
)

LOYALTY_CARDS = _struct(("user_id", LongType()), ("card_no", StringType()))

SHOP_ORDERS = _struct(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("email", StringType()),
    ("order_time", TimestampType()),
    ("txn_time", TimestampType()),
)

ORDER_LINES = _struct(
    ("order_id", LongType()),
    ("line_no", IntegerType()),
    ("product_id", StringType()),
    ("style_id", StringType()),
    ("quantity", IntegerType()),
    ("paid_price", MONEY),
    ("txn_time", TimestampType()),
)

HIT = _struct(
    ("hit_number", IntegerType()),
    ("hit_time", TimestampType()),
    ("transaction", _struct(("id", StringType()))),
    ("event", _struct(("action", StringType()), ("label", StringType()))),
    ("products", ArrayType(_struct(("product_id", StringType())), True)),
)

WEB_SESSIONS = _struct(
    ("session_date", DateType()),
    ("visitor_id", StringType()),
    ("visit_number", IntegerType()),
    ("visit_start", TimestampType()),
    ("hits", ArrayType(HIT, True)),
)

STORE_SALES = _struct(
    ("card_no", StringType()),
    ("product_id", StringType()),
    ("store_id", IntegerType()),
    ("sale_time", TimestampType()),
    ("quantity", IntegerType()),
    ("amount", MONEY),
)

# The two sales extracts come from CSV: every column is text, read by header name.
SALES_HISTORY_COLUMNS = [
    "user_id", "pid", "product_name", "sale_order_pay_quantity", "sale_order_gmv",
    "discountamt", "gender", "age", "dept_name_en", "sub_dept_name_en", "class_name_en",
    "sub_class_name_en", "brand_name", "order_id", "ship_province", "order_date",
]
SALES_RECENT_COLUMNS = [
    "user_id", "year", "month", "day", "order_id", "gender", "age", "pid", "quantity",
    "price", "product",
]

SALES_HISTORY = _struct(*[(c, StringType()) for c in SALES_HISTORY_COLUMNS])
SALES_RECENT = _struct(*[(c, StringType()) for c in SALES_RECENT_COLUMNS])

# CSV files of both extracts as delivered, one row per file.
SALES_FILES = _struct(("file_name", StringType()), ("content", StringType()))

TABLES = {
    "departments": DEPARTMENTS,
    "product_groups": PRODUCT_GROUPS,
    "products": PRODUCTS,
    "shop_users": SHOP_USERS,
    "loyalty_cards": LOYALTY_CARDS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "web_sessions": WEB_SESSIONS,
    "store_sales": STORE_SALES,
    "sales_history": SALES_HISTORY,
    "sales_recent": SALES_RECENT,
    "sales_files": SALES_FILES,
}
