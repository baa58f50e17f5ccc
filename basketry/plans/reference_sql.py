"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant is a self-contained query over the raw tables registered as
views under their own names, written independently of the Spark plans, with
the production parameters (as_of 2018-07-01, sessions and purchases since
2018-01-01, prior year 2017). The test suite runs them with DuckDB and
compares their rows with the Spark jobs. Learned (ALS) and approximate
results have no reference SQL.
"""

# --- shared building blocks -------------------------------------------------

_PATHS = """
paths AS (
  SELECT r.department_id AS level0_id, r.name AS level0_name,
         c.department_id AS level1_id, c.name AS level1_name,
         g.department_id AS level2_id, g.name AS level2_name
  FROM departments r
  LEFT JOIN departments c ON c.parent_id = r.department_id
  LEFT JOIN departments g ON g.parent_id = c.department_id
  WHERE r.parent_id IS NULL
)"""

_FALLBACK_PATHS = _PATHS + """,
fallback_paths AS (
  SELECT * FROM paths
  UNION
  SELECT 0, local_name, 0, local_name, 0, local_name FROM departments WHERE parent_id IS NULL
)"""

_STYLE_CATEGORIES = _FALLBACK_PATHS + """,
style_categories AS (
  SELECT p.style_id,
         COALESCE(MAX(fp.level0_name), 'OTHER') AS category,
         COALESCE(MAX(fp.level1_name), 'OTHER') AS category_l1,
         COALESCE(MAX(fp.level2_name), 'OTHER') AS category_l2
  FROM products p
  LEFT JOIN product_groups g ON p.group_id = g.group_id
  LEFT JOIN fallback_paths fp
    ON g.department_id = fp.level0_id OR g.department_id = fp.level1_id OR g.department_id = fp.level2_id
  WHERE p.style_id IS NOT NULL
  GROUP BY p.style_id
)"""

_AGE = "COALESCE(CAST(FLOOR(CAST(datediff('day', birthdate, DATE '2018-07-01') AS DOUBLE) / 365.25) AS BIGINT), 0)"


def _band(col: str) -> str:
    return (
        f"CASE WHEN {col} BETWEEN 15 AND 22 THEN 'Student' WHEN {col} BETWEEN 23 AND 35 THEN 'Junior Worker' "
        f"WHEN {col} BETWEEN 36 AND 50 THEN 'Senior Worker' WHEN {col} BETWEEN 51 AND 70 THEN 'Elder' END"
    )


_GENDER = "CASE gender_code WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'not specify' END"

_ENRICHED = _STYLE_CATEGORIES + f""",
buyers AS (
  SELECT email, {_GENDER} AS gender, {_AGE} AS age FROM shop_users
),
enriched AS (
  SELECT o.order_id, CAST(o.order_time AT TIME ZONE 'UTC' AS DATE) AS order_date, o.user_id,
         COALESCE(u.gender, 'not specify') AS gender, COALESCE(u.age, 0) AS age,
         l.product_id, l.quantity, p.stock, p.list_price, l.paid_price, l.style_id,
         sc.category, sc.category_l1, sc.category_l2
  FROM order_lines l
  JOIN shop_orders o ON l.order_id = o.order_id
  JOIN products p ON l.product_id = p.product_id
  LEFT JOIN buyers u ON o.email = u.email
  LEFT JOIN style_categories sc ON l.style_id = sc.style_id
  WHERE datediff('day', CAST(o.order_time AT TIME ZONE 'UTC' AS DATE), DATE '2018-07-01') <= 50
    AND l.paid_price > 0 AND l.quantity > 0 AND p.stock >= 3
)"""

# Line weight in whole millionths, exactly: floor(min(paid/list, 1) * 1e6 + 0.5).
_WEIGHT_M = """CASE WHEN list_price > 0 THEN
    CASE WHEN paid_price < list_price
         THEN (2 * CAST(paid_price * 10000 AS HUGEINT) * 1000000 + CAST(list_price * 10000 AS HUGEINT))
              // (2 * CAST(list_price * 10000 AS HUGEINT))
         ELSE 1000000 END
  END"""

_SEGMENTS = _ENRICHED + f""",
seg AS (
  SELECT gender, {_band('age')} AS age_band, category, product_id,
         SUM({_WEIGHT_M}) AS demand_m, COUNT(*) AS lines,
         MAX(list_price) AS max_list_price, MAX(paid_price) AS max_paid_price
  FROM enriched
  GROUP BY ALL
),
price_snapshot AS (
  SELECT product_id, MAX(list_price) AS list_price, MAX(paid_price) AS paid_price FROM enriched GROUP BY product_id
),
discount_ratio AS (
  SELECT product_id, CAST(trunc(list_price) AS INTEGER) AS list_int, CAST(trunc(paid_price) AS INTEGER) AS paid_int,
         CASE WHEN CAST(trunc(list_price) AS INTEGER) <> 0 THEN
           CAST(CAST(trunc(list_price) AS INTEGER) - CAST(trunc(paid_price) AS INTEGER) AS DOUBLE)
           / CAST(CAST(trunc(list_price) AS INTEGER) AS DOUBLE) END AS r
  FROM price_snapshot
),
product_discounts AS (
  SELECT product_id, list_int, paid_int, CAST(trunc(r * 100) AS INTEGER) AS pct FROM discount_ratio WHERE r >= 0
),
demand AS (
  SELECT category, product_id, SUM(demand_m) AS demand_m FROM seg WHERE demand_m IS NOT NULL GROUP BY ALL
),
scores AS (
  SELECT d.category, d.product_id, CAST(d.demand_m AS DOUBLE) / 1000000 AS demand, x.pct,
         CAST(d.demand_m * CASE WHEN x.pct = 0 THEN 1 WHEN x.pct BETWEEN 1 AND 24 THEN 2
                                WHEN x.pct BETWEEN 25 AND 50 THEN 3 WHEN x.pct BETWEEN 51 AND 99 THEN 4 ELSE 1 END
              AS DOUBLE) / 1000000 AS score
  FROM demand d JOIN product_discounts x ON d.product_id = x.product_id
),
top_products AS (
  SELECT category, list(product_id ORDER BY rn) AS products
  FROM (SELECT category, product_id,
               row_number() OVER (PARTITION BY category ORDER BY score DESC, product_id) AS rn
        FROM scores)
  WHERE rn <= 10
  GROUP BY category
),
members AS (
  SELECT s.gender, s.age_band, s.category, s.product_id, x.pct
  FROM seg s JOIN product_discounts x ON s.product_id = x.product_id
  WHERE s.demand_m IS NOT NULL
),
per_product AS (
  SELECT DISTINCT 'all' AS level, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS VARCHAR) AS age_band, category, product_id, pct FROM members
  UNION ALL
  SELECT DISTINCT 'gender', gender, NULL, category, product_id, pct FROM members WHERE gender IN ('male', 'female')
  UNION ALL
  SELECT DISTINCT 'age', NULL, age_band, category, product_id, pct FROM members WHERE age_band IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'gender_age', gender, age_band, category, product_id, pct FROM members
  WHERE gender IN ('male', 'female') AND age_band IS NOT NULL
),
breadth AS (
  SELECT level, gender, age_band, category, COUNT(*) AS breadth, AVG(pct) AS mean_pct,
         CAST(COUNT(*) * CASE WHEN AVG(pct) = 0 THEN 1 WHEN AVG(pct) BETWEEN 1 AND 24 THEN 2
                              WHEN AVG(pct) BETWEEN 25 AND 50 THEN 3 WHEN AVG(pct) BETWEEN 51 AND 99 THEN 4
                              ELSE 1 END AS BIGINT) AS score
  FROM per_product
  GROUP BY level, gender, age_band, category
),
cat_overall AS (
  SELECT category, mean_pct, rank, score FROM (
    SELECT category, mean_pct, score,
           CAST(row_number() OVER (ORDER BY breadth DESC, category ASC NULLS LAST) AS INTEGER) AS rank
    FROM breadth WHERE level = 'all')
  ORDER BY score DESC, category ASC NULLS LAST
  LIMIT 7
),
cat_ranked AS (
  SELECT level, gender, age_band, category, score,
         CAST(row_number() OVER (PARTITION BY level, gender, age_band
                                 ORDER BY score DESC, category ASC NULLS LAST) AS INTEGER) AS rank
  FROM breadth WHERE level <> 'all'
),
stacked AS (
  SELECT 'All' AS age, 'All' AS gender, rank, category FROM cat_overall
  UNION ALL
  SELECT 'No', upper(gender[1]) || gender[2:], rank, category FROM cat_ranked WHERE level = 'gender' AND rank <= 7
  UNION ALL
  SELECT age_band, '0', rank, category FROM cat_ranked WHERE level = 'age' AND rank <= 7
  UNION ALL
  SELECT age_band, upper(gender[1]) || gender[2:], rank, category FROM cat_ranked WHERE level = 'gender_age' AND rank <= 7
),
report AS (
  SELECT s.age, s.gender,
         any_value(t.products) FILTER (WHERE s.rank = 1) AS top1,
         any_value(t.products) FILTER (WHERE s.rank = 2) AS top2,
         any_value(t.products) FILTER (WHERE s.rank = 3) AS top3,
         any_value(t.products) FILTER (WHERE s.rank = 4) AS top4,
         any_value(t.products) FILTER (WHERE s.rank = 5) AS top5,
         any_value(t.products) FILTER (WHERE s.rank = 6) AS top6,
         any_value(t.products) FILTER (WHERE s.rank = 7) AS top7
  FROM stacked s JOIN top_products t ON s.category = t.category
  GROUP BY s.age, s.gender
)"""


def _with(ctes: str, body: str) -> str:
    return "WITH" + ctes + "\n" + body.strip() + "\n"


def _hits(start: str, end: str | None) -> str:
    upper = f" AND session_date <= DATE '{end}'" if end else ""
    return f"""
hit_rows AS (
  SELECT session_date, visitor_id, visit_number, UNNEST(hits) AS hit
  FROM web_sessions WHERE session_date >= DATE '{start}'{upper}
),
product_rows AS (
  SELECT session_date, visitor_id, visit_number,
         hit.transaction.id AS transaction_id, hit.event.action AS action, hit.event.label AS label,
         UNNEST(CASE WHEN hit.products IS NULL OR len(hit.products) = 0
                     THEN [CAST(NULL AS STRUCT(product_id VARCHAR))] ELSE hit.products END) AS p
  FROM hit_rows
),
session_hits AS (
  SELECT session_date, visitor_id, visit_number, transaction_id, action, label, p.product_id AS product_id
  FROM product_rows
)"""


def _clicks(name: str, start: str, end: str | None) -> str:
    upper = f" AND session_date <= DATE '{end}'" if end else ""
    return f"""
{name} AS (
  SELECT visitor_id, product_id, COUNT(*) AS clicks FROM session_hits
  WHERE action = 'Product Click' AND product_id IS NOT NULL AND session_date >= DATE '{start}'{upper}
  GROUP BY visitor_id, product_id
)"""


_USER_ORDERS = """
user_orders AS (
  SELECT DISTINCT o.user_id, o.order_id, l.product_id, CAST(l.txn_time AT TIME ZONE 'UTC' AS DATE) AS txn_date
  FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
  WHERE CAST(o.txn_time AT TIME ZONE 'UTC' AS DATE) >= DATE '2018-01-01'
)"""


def _click_chain(end: str | None) -> str:
    return _hits("2018-01-01", end) + "," + _clicks("visitor_clicks", "2018-01-01", end) + "," + _USER_ORDERS + """,
visitor_tx AS (
  SELECT DISTINCT visitor_id, transaction_id FROM session_hits WHERE transaction_id IS NOT NULL
),
links AS (
  SELECT DISTINCT u.user_id, t.visitor_id
  FROM user_orders u JOIN visitor_tx t ON CAST(u.order_id AS VARCHAR) = t.transaction_id
),
user_clicks AS (
  SELECT l.user_id, c.product_id, CAST(SUM(c.clicks) AS BIGINT) AS clicks
  FROM links l JOIN visitor_clicks c ON l.visitor_id = c.visitor_id
  GROUP BY l.user_id, c.product_id
),
recency AS (
  SELECT user_id, product_id, CAST(datediff('day', MAX(txn_date), DATE '2018-07-01') AS INTEGER) AS days
  FROM user_orders GROUP BY user_id, product_id
),
click_scores AS (
  SELECT c.user_id, c.product_id, c.clicks, r.days,
         CAST(c.clicks * CASE WHEN r.days IS NULL THEN 2.0 WHEN r.days >= 91 THEN 1.8
                              WHEN r.days BETWEEN 31 AND 90 THEN 1.6 WHEN r.days BETWEEN 16 AND 30 THEN 1.0
                              WHEN r.days BETWEEN 1 AND 15 THEN 0.8 END AS DOUBLE) AS score
  FROM user_clicks c LEFT JOIN recency r ON c.user_id = r.user_id AND c.product_id = r.product_id
),
click_pages AS (
  SELECT user_id,
         '[' || COALESCE(string_agg('''' || product_id || '''', ',' ORDER BY rn) FILTER (WHERE rn <= 10), '') || ']' AS top10,
         '[' || COALESCE(string_agg('''' || product_id || '''', ',' ORDER BY rn) FILTER (WHERE rn > 10), '') || ']' AS top11_20
  FROM (SELECT user_id, product_id,
               row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, product_id) AS rn
        FROM click_scores)
  WHERE rn <= 20
  GROUP BY user_id
)"""


_PRIOR = """
prior AS (
  SELECT user_id, pid AS product_id, product_name, sale_order_pay_quantity AS quantity, sale_order_gmv AS price,
         discountamt AS discount, gender, age, dept_name_en AS dept, sub_dept_name_en AS sub_dept,
         class_name_en AS class, sub_class_name_en AS sub_class, brand_name AS brand, order_id, ship_province,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
              THEN CAST(try_strptime(order_date, '%m/%d/%y') AS DATE) END AS order_date
  FROM sales_history
),
clean_prior AS (
  SELECT *, CAST(day(order_date) AS INTEGER) AS day, CAST(month(order_date) AS INTEGER) AS month,
         CAST(year(order_date) AS INTEGER) AS year
  FROM prior
  WHERE year(order_date) = 2017
    AND COALESCE(TRY_CAST(price AS DECIMAL(38, 18)) > 0, false)
    AND COALESCE(TRY_CAST(quantity AS DECIMAL(38, 18)) > 0, false)
    AND dept IS NOT NULL AND dept <> 'NULL'
    AND product_id NOT IN ('SV000001')
)"""

_CURRENT = """
conform_current AS (
  SELECT user_id,
         CAST(try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') AS DATE) AS order_date,
         TRY_CAST(year AS INTEGER) AS year, TRY_CAST(month AS INTEGER) AS month,
         order_id, gender, age, pid AS product_id, quantity, price
  FROM sales_recent
  WHERE user_id IS NOT NULL AND product IS NOT NULL AND lower(product) NOT LIKE '%get free%'
)"""

_MERGED = _PRIOR + "," + _CURRENT + """,
merged AS (
  SELECT user_id, order_date, year, month, order_id, gender, age, product_id, quantity, price
  FROM clean_prior WHERE month BETWEEN 5 AND 12
  UNION
  SELECT user_id, order_date, year, month, order_id, gender, age, product_id, quantity, price FROM conform_current
),
online_counts AS (
  SELECT user_id, product_id, COUNT(*) AS visits FROM merged WHERE product_id IS NOT NULL GROUP BY user_id, product_id
),
variety AS (
  SELECT user_id, COUNT(DISTINCT product_id) AS products FROM merged GROUP BY user_id
)"""

_INSTORE = """
instore_counts AS (
  SELECT card_no, product_id, COUNT(*) AS visits FROM store_sales WHERE product_id IS NOT NULL GROUP BY card_no, product_id
),
card_lists AS (
  SELECT card_no, list(product_id ORDER BY rn) AS products
  FROM (SELECT card_no, product_id,
               row_number() OVER (PARTITION BY card_no ORDER BY visits DESC, product_id) AS rn
        FROM instore_counts)
  WHERE rn <= 15
  GROUP BY card_no
)"""


def _cohort(lo: int, hi: int | None) -> str:
    upper = f" AND products <= {hi}" if hi is not None else ""
    return f"""
cohort AS (
  SELECT DISTINCT m.* FROM merged m
  WHERE EXISTS (SELECT 1 FROM variety v WHERE v.user_id IS NOT DISTINCT FROM m.user_id AND products >= {lo}{upper})
),
ratings AS (
  SELECT user_id, product_id, COUNT(*) AS visits FROM cohort WHERE product_id IS NOT NULL GROUP BY user_id, product_id
)"""


# --- catalogue ------------------------------------------------------------------

CATEGORY_PATHS = _with(_PATHS, "SELECT * FROM paths")
CATEGORY_PATHS_WITH_FALLBACK = _with(_FALLBACK_PATHS, "SELECT * FROM fallback_paths")
STYLE_CATEGORIES = _with(_STYLE_CATEGORIES, "SELECT * FROM style_categories")

DEPARTMENT_ANCESTRY = """
WITH RECURSIVE walk(department_id, cursor_id, path, at_root) AS (
  SELECT department_id, parent_id, [department_id], parent_id IS NULL FROM departments
  UNION ALL
  SELECT w.department_id, d.parent_id, list_prepend(d.department_id, w.path), d.parent_id IS NULL
  FROM walk w JOIN departments d ON d.department_id = w.cursor_id
  WHERE NOT w.at_root AND NOT list_contains(w.path, w.cursor_id)
)
SELECT d.department_id, w.path[1] AS root_id, CAST(len(w.path) - 1 AS INTEGER) AS depth, w.path
FROM departments d LEFT JOIN walk w ON w.department_id = d.department_id AND w.at_root
"""

# --- demographics and enriched lines ----------------------------------------------

USER_DEMOGRAPHICS = f"""
SELECT user_id, {_GENDER} AS gender, {_AGE} AS age, {_band(_AGE)} AS age_band FROM shop_users
"""

ENRICH_ORDER_LINES = _with(_ENRICHED, "SELECT * FROM enriched")

# --- best sellers -----------------------------------------------------------------

SEGMENT_PRODUCT_AGGREGATES = _with(
    _SEGMENTS,
    "SELECT gender, age_band, category, product_id, CAST(demand_m AS DOUBLE) / 1000000 AS demand, lines, "
    "max_list_price, max_paid_price FROM seg",
)
PRICE_SNAPSHOT = _with(_SEGMENTS, "SELECT * FROM price_snapshot")
PRODUCT_DISCOUNTS = _with(_SEGMENTS, "SELECT * FROM product_discounts")
PRODUCT_DEMAND = _with(_SEGMENTS, "SELECT category, product_id, CAST(demand_m AS DOUBLE) / 1000000 AS demand FROM demand")
PRODUCT_SCORES = _with(_SEGMENTS, "SELECT * FROM scores")
TOP_PRODUCTS_PER_CATEGORY = _with(_SEGMENTS, "SELECT * FROM top_products")
CATEGORY_BREADTH = _with(_SEGMENTS, "SELECT * FROM breadth")
TOP_CATEGORIES_OVERALL = _with(_SEGMENTS, "SELECT * FROM cat_overall")
TOP_CATEGORIES_BY_GENDER = _with(
    _SEGMENTS,
    "SELECT upper(gender[1]) || gender[2:] AS gender, category, score, rank FROM cat_ranked WHERE level = 'gender' AND rank <= 7",
)
TOP_CATEGORIES_BY_AGE = _with(
    _SEGMENTS, "SELECT age_band, category, score, rank FROM cat_ranked WHERE level = 'age' AND rank <= 7"
)
TOP_CATEGORIES_BY_GENDER_AGE = _with(
    _SEGMENTS,
    "SELECT upper(gender[1]) || gender[2:] AS gender, age_band, category, score, rank FROM cat_ranked "
    "WHERE level = 'gender_age' AND rank <= 7",
)
SEGMENT_REPORT = _with(_SEGMENTS, "SELECT * FROM report")
BESTSELLER_MATRIX = _with(
    _SEGMENTS,
    "SELECT age, gender, "
    + ", ".join(f"'[' || array_to_string(top{i}, ',') || ']' AS top{i}" for i in range(1, 8))
    + " FROM report ORDER BY age, gender",
)

# --- clicks -------------------------------------------------------------------------

SESSION_HITS = _with(_hits("2018-01-01", "2018-07-01"), "SELECT * FROM session_hits")
VISITOR_PRODUCT_CLICKS = _with(
    _hits("2018-01-01", "2018-07-01") + "," + _clicks("visitor_clicks", "2018-01-01", "2018-07-01"),
    "SELECT * FROM visitor_clicks",
)
VISITOR_TRANSACTIONS = _with(
    _hits("2018-01-01", "2018-07-01"),
    "SELECT DISTINCT visitor_id, transaction_id FROM session_hits WHERE transaction_id IS NOT NULL",
)
CLICK_BATCHES_UNION = _with(
    _hits("2018-01-01", "2018-07-01") + ","
    + _clicks("first_batch", "2018-01-01", "2018-04-30") + ","
    + _clicks("second_batch", "2018-05-01", "2018-07-01"),
    "SELECT * FROM first_batch UNION ALL SELECT * FROM second_batch",
)
USER_ORDER_PRODUCTS = _with(_USER_ORDERS, "SELECT * FROM user_orders")
VISITOR_USER_LINKS = _with(_click_chain("2018-07-01"), "SELECT * FROM links")
USER_PRODUCT_CLICKS = _with(_click_chain("2018-07-01"), "SELECT * FROM user_clicks")
PURCHASE_RECENCY = _with(_click_chain("2018-07-01"), "SELECT * FROM recency")
CLICK_SCORES = _with(_click_chain("2018-07-01"), "SELECT * FROM click_scores")
CLICK_RECOMMENDATIONS = _with(_click_chain("2018-07-01"), "SELECT * FROM click_pages")

# Streams take in every session from the start date on, with no upper bound.
STREAMING_VISITOR_CLICKS = _with(
    _hits("2018-01-01", None) + "," + _clicks("visitor_clicks", "2018-01-01", None), "SELECT * FROM visitor_clicks"
)
STREAMING_VISITOR_TRANSACTIONS = _with(
    _hits("2018-01-01", None),
    "SELECT DISTINCT visitor_id, transaction_id FROM session_hits WHERE transaction_id IS NOT NULL",
)
STREAMING_CLICK_RECOMMENDATIONS = _with(_click_chain(None), "SELECT * FROM click_pages")

# --- sales extracts, favourites and cohorts ----------------------------------------------

CLEAN_PRIOR_SALES = _with(_PRIOR, "SELECT * FROM clean_prior")
CONFORM_CURRENT_SALES = _with(_CURRENT, "SELECT * FROM conform_current")
MERGED_SALES_HISTORY = _with(_MERGED, "SELECT * FROM merged")
ONLINE_PURCHASE_COUNTS = _with(_MERGED, "SELECT * FROM online_counts")
FREQUENT_ONLINE = _with(
    _MERGED,
    """SELECT user_id, list(product_id ORDER BY rn) AS products
       FROM (SELECT user_id, product_id,
                    row_number() OVER (PARTITION BY user_id ORDER BY visits DESC, product_id) AS rn
             FROM online_counts)
       WHERE rn <= 15 GROUP BY user_id""",
)
INSTORE_PURCHASE_COUNTS = _with(_INSTORE, "SELECT * FROM instore_counts")
FREQUENT_INSTORE_BY_CARD = _with(_INSTORE, "SELECT * FROM card_lists")
INSTORE_FAVOURITES = _with(
    _INSTORE,
    """SELECT DISTINCT c.user_id,
              '[' || array_to_string(list_transform(f.products, lambda x: '''' || x || ''''), ',') || ']' AS products
       FROM card_lists f JOIN loyalty_cards c ON f.card_no = c.card_no""",
)
USER_VARIETY = _with(_MERGED, "SELECT * FROM variety")
USER_COHORTS = _with(
    _MERGED,
    "SELECT user_id, products, CASE WHEN products <= 3 THEN 'low' ELSE 'high' END AS cohort FROM variety WHERE products >= 1",
)
COHORT_SALES = _with(_MERGED + "," + _cohort(1, 3), "SELECT * FROM cohort")
LOW_VARIETY_RATINGS = _with(_MERGED + "," + _cohort(1, 3), "SELECT * FROM ratings")
HIGH_VARIETY_RATINGS = _with(_MERGED + "," + _cohort(4, None), "SELECT * FROM ratings")
USER_INDEX = _with(
    _MERGED + "," + _cohort(1, 3),
    """SELECT user_id, CAST(row_number() OVER (ORDER BY n DESC, user_id) - 1 AS INTEGER) AS user_idx
       FROM (SELECT user_id, COUNT(*) AS n FROM ratings GROUP BY user_id)""",
)
ITEM_INDEX = _with(
    _MERGED + "," + _cohort(1, 3),
    """SELECT product_id, CAST(row_number() OVER (ORDER BY n DESC, product_id) - 1 AS INTEGER) AS item_idx
       FROM (SELECT product_id, COUNT(*) AS n FROM ratings GROUP BY product_id)""",
)

# The user profiles without the learned column: online and in-store favourites per user.
USER_PROFILES_EXACT_COLUMNS = (
    "WITH"
    + _MERGED + "," + _INSTORE + """,
online_lists AS (
  SELECT user_id, '[' || array_to_string(list_transform(list(product_id ORDER BY rn), lambda x: '''' || x || ''''), ',') || ']' AS frequency_on
  FROM (SELECT user_id, product_id,
               row_number() OVER (PARTITION BY user_id ORDER BY visits DESC, product_id) AS rn FROM online_counts)
  WHERE rn <= 15 GROUP BY user_id
),
instore AS (
  SELECT DISTINCT CAST(c.user_id AS VARCHAR) AS user_id,
         '[' || array_to_string(list_transform(f.products, lambda x: '''' || x || ''''), ',') || ']' AS products
  FROM card_lists f JOIN loyalty_cards c ON f.card_no = c.card_no
)
SELECT DISTINCT o.user_id, o.frequency_on, i.products AS frequency_off
FROM online_lists o LEFT JOIN instore i ON o.user_id = i.user_id
"""
)


# --- order lines ------------------------------------------------------------------------

ORDER_LINE_REJECTS = """
SELECT l.order_id, l.line_no, l.product_id, l.style_id, l.quantity, l.paid_price, l.txn_time,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN l.paid_price IS NULL OR l.paid_price <= 0 THEN 'no_price'
            WHEN l.quantity <= 0 THEN 'no_quantity'
            WHEN p.stock IS NULL OR p.stock < 3 THEN 'no_stock' END AS reason
FROM order_lines l
LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) o ON l.order_id = o.order_id
LEFT JOIN products p ON l.product_id = p.product_id
WHERE o.order_id IS NULL OR p.product_id IS NULL OR l.paid_price IS NULL OR l.paid_price <= 0
   OR l.quantity <= 0 OR p.stock IS NULL OR p.stock < 3
"""

KEYED_ORDER_LINES = "SELECT DISTINCT order_id, line_no, product_id, style_id, quantity, paid_price, txn_time FROM order_lines\n"

# --- product pages, attribution and checks -----------------------------------------------

BOUGHT_TOGETHER = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0),
held_by AS (SELECT product_id, count(*) AS n FROM held GROUP BY ALL),
pairs AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
scored AS (SELECT p.*, together / (x.n + y.n - together)::DOUBLE AS similarity
            FROM pairs p JOIN held_by x USING (product_id) JOIN held_by y ON y.product_id = p.other_id)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_id)::INT AS rank,
       other_id, together, similarity
FROM scored QUALIFY rank <= 10
"""

VISITOR_RECOMMENDATIONS = f"""
WITH clicked AS ({VISITOR_PRODUCT_CLICKS}), together AS ({BOUGHT_TOGETHER}),
points AS (SELECT *, round(together / similarity)::BIGINT AS either FROM together),
scored AS (SELECT visitor_id, other_id AS product_id, sum(clicks * ((2000000 * together + either) // (2 * either)))::BIGINT AS score
           FROM clicked JOIN points USING (product_id) GROUP BY ALL)
SELECT visitor_id, row_number() OVER (PARTITION BY visitor_id ORDER BY score DESC, product_id)::INT AS rank, product_id, score
FROM scored WHERE product_id IN (SELECT product_id FROM products WHERE stock >= 3)
  AND (visitor_id, product_id) NOT IN (SELECT (visitor_id, product_id) FROM clicked)
QUALIFY rank <= 10
"""

HOMEPAGE_FEED = f"""
WITH report AS ({SEGMENT_REPORT}), scores AS ({CLICK_SCORES}), people AS ({USER_DEMOGRAPHICS}),
named AS (
  SELECT user_id,
         CASE WHEN gender <> 'not specify' THEN upper(gender[1]) || gender[2:] WHEN age_band IS NULL THEN 'All' ELSE '0' END AS gender,
         CASE WHEN age_band IS NOT NULL THEN age_band WHEN gender = 'not specify' THEN 'All' ELSE 'No' END AS age
  FROM people),
segment AS (
  SELECT user_id, CASE WHEN r.age IS NULL THEN 'All' ELSE n.age END AS age, CASE WHEN r.age IS NULL THEN 'All' ELSE n.gender END AS gender
  FROM named n LEFT JOIN report r ON r.age = n.age AND r.gender = n.gender),
clicked AS (
  SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, product_id) AS place
  FROM scores QUALIFY place <= 20),
seller_lists AS (SELECT age, gender, flatten([{", ".join(f"coalesce(top{i}, [])" for i in range(1, 8))}]) AS ids FROM report),
sellers AS (SELECT age, gender, unnest(ids) AS product_id, 100 + generate_subscripts(ids, 1) AS place FROM seller_lists),
candidates AS (
  SELECT user_id, product_id, place FROM clicked
  UNION ALL SELECT user_id, product_id, place FROM segment JOIN sellers USING (age, gender)),
firsts AS (
  SELECT user_id, product_id, min(place) AS place FROM candidates
  WHERE product_id IN (SELECT product_id FROM products WHERE stock >= 3) GROUP BY ALL),
kept AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY place) AS rn FROM firsts QUALIFY rn <= 20)
SELECT u.user_id, coalesce(list(product_id ORDER BY rn) FILTER (product_id IS NOT NULL), []) AS products,
       count(*) FILTER (place <= 20)::INT AS from_clicks
FROM shop_users u LEFT JOIN kept k ON k.user_id = u.user_id GROUP BY u.user_id
"""

LIST_ATTRIBUTION = """
WITH hits AS (
  SELECT visitor_id, unnest(hits) AS h FROM web_sessions WHERE session_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-01'),
timed AS (SELECT visitor_id, h FROM hits WHERE h.hit_time IS NOT NULL),
lines AS (SELECT DISTINCT * FROM order_lines),
purchases AS (
  SELECT visitor_id, order_id, min(h.hit_time) AS bought
  FROM timed JOIN (SELECT DISTINCT order_id FROM lines) o ON h.transaction.id = o.order_id::VARCHAR GROUP BY ALL),
clicks AS (
  SELECT visitor_id, h.hit_time AS clicked_at, h.event.label AS label, unnest(h.products).product_id AS product_id
  FROM timed WHERE h.event.action = 'Product Click'),
credited AS (
  SELECT p.visitor_id, l.order_id, l.line_no, l.quantity * coalesce(l.paid_price, 0) AS amount, c.clicked_at, c.label,
         row_number() OVER (PARTITION BY p.visitor_id, l.order_id, l.line_no ORDER BY c.clicked_at DESC NULLS LAST, c.label NULLS LAST) AS rn
  FROM purchases p JOIN lines l USING (order_id)
  LEFT JOIN clicks c ON c.visitor_id = p.visitor_id AND c.product_id = l.product_id
       AND c.clicked_at BETWEEN p.bought - INTERVAL 720 HOUR AND p.bought)
SELECT clicked_at IS NOT NULL AS clicked, label, count(*) AS lines, sum(amount)::DECIMAL(38, 4) AS revenue
FROM credited WHERE rn = 1 GROUP BY ALL
"""


def _link(child: str, parent: str, children: str | None = None) -> str:
    (table, column), (of, key) = child.split("."), parent.split(".")
    rows = children or f"SELECT {column}::VARCHAR AS v FROM {table}"
    unknown = f"v IS NOT NULL AND v NOT IN (SELECT {key}::VARCHAR FROM {of} WHERE {key} IS NOT NULL)"
    return (
        f"SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS total, count(*) FILTER (v IS NULL) AS nulls, "
        f"count(*) FILTER ({unknown}) AS unmatched FROM ({rows})"
    )


_WEB_HITS = "(SELECT unnest(hits) AS h FROM web_sessions)"
JOIN_COVERAGE = " UNION ALL ".join([
    _link("product_groups.department_id", "departments.department_id"),
    _link("products.group_id", "product_groups.group_id"),
    _link("order_lines.style_id", "products.style_id"),
    _link("order_lines.product_id", "products.product_id"),
    _link("order_lines.order_id", "shop_orders.order_id"),
    _link("shop_orders.email", "shop_users.email"),
    _link("store_sales.card_no", "loyalty_cards.card_no"),
    _link("web_sessions.transaction_id", "shop_orders.order_id", f"SELECT h.transaction.id AS v FROM {_WEB_HITS}"),
    _link("web_sessions.product_id", "products.product_id", f"SELECT p.product_id AS v FROM (SELECT unnest(h.products) AS p FROM {_WEB_HITS})"),
])

DAILY_FUNNEL = """
WITH visits AS (
  SELECT session_date, visitor_id, visit_number, visit_start, flatten(list(coalesce(hits, []))) AS hits FROM web_sessions GROUP BY ALL)
SELECT session_date, count(*) AS sessions,
       count(*) FILTER (len(list_filter(hits, lambda h: h.event.action = 'Product Click')) > 0) AS clicked,
       count(*) FILTER (len(list_filter(hits, lambda h: h.event.action = 'Add to Cart')) > 0) AS carted,
       count(*) FILTER (len(list_filter(hits, lambda h: h.transaction.id IS NOT NULL)) > 0) AS ordered
FROM visits GROUP BY session_date
"""

PRODUCT_FUNNEL = """
WITH hits AS (
  SELECT session_date, visitor_id, visit_number, visit_start, unnest(hits) AS h FROM web_sessions),
named AS (
  SELECT *, unnest(h.products).product_id AS product_id FROM hits WHERE h.event.action IN ('Product Click', 'Add to Cart')),
clicks AS (SELECT * FROM named WHERE h.event.action = 'Product Click' AND h.hit_number IS NOT NULL AND product_id IS NOT NULL),
carts AS (
  SELECT DISTINCT n.* FROM named n JOIN clicks c USING (session_date, visitor_id, visit_number, visit_start, product_id)
  WHERE n.h.event.action = 'Add to Cart' AND n.h.hit_number > c.h.hit_number),
orders AS (
  SELECT DISTINCT c.* FROM carts c JOIN hits o USING (session_date, visitor_id, visit_number, visit_start)
  JOIN order_lines l ON CAST(l.order_id AS VARCHAR) = o.h.transaction.id AND l.product_id = c.product_id
  WHERE o.h.hit_number > c.h.hit_number),
steps AS (
  SELECT 1 AS step, * FROM clicks UNION ALL SELECT 2, * FROM carts UNION ALL SELECT 3, * FROM orders),
visits AS (
  SELECT product_id, session_date, visitor_id, visit_number, visit_start, max(step) AS step FROM steps GROUP BY ALL)
SELECT product_id, count(*) AS clicked, count(*) FILTER (step > 1) AS carted, count(*) FILTER (step > 2) AS ordered
FROM visits GROUP BY product_id
"""

TRENDING_PRODUCTS = """
WITH clicks AS (
  SELECT DISTINCT session_date AS day, visitor_id, unnest(h.products).product_id AS product_id
  FROM (SELECT session_date, visitor_id, unnest(hits) AS h FROM web_sessions) WHERE h.event.action = 'Product Click'),
days AS (
  SELECT DISTINCT session_date AS day FROM web_sessions WHERE session_date >= (SELECT min(session_date) + 13 FROM web_sessions)),
counted AS (
  SELECT d.day, product_id, count(DISTINCT visitor_id) FILTER (c.day > d.day - 7) AS visitors,
         count(DISTINCT visitor_id) FILTER (c.day <= d.day - 7) AS visitors_before
  FROM days d JOIN clicks c ON c.day > d.day - 14 AND c.day <= d.day WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY visitors - visitors_before DESC, product_id) AS INT) AS rank,
       product_id, visitors, visitors_before
FROM counted WHERE visitors > visitors_before QUALIFY rank <= 20
"""

ABANDONED_CARTS = """
WITH hits AS (SELECT visitor_id, unnest(hits) AS h FROM web_sessions),
changes AS (
  SELECT DISTINCT visitor_id, h.event.action AS action, h.hit_time AS moment, unnest(h.products).product_id AS product_id
  FROM hits WHERE h.event.action IN ('Add to Cart', 'Remove from Cart') AND h.hit_time IS NOT NULL)
SELECT visitor_id, product_id, moment AS carted_at FROM changes a
WHERE action = 'Add to Cart' AND product_id IS NOT NULL
  AND NOT EXISTS (FROM changes c WHERE c.visitor_id = a.visitor_id AND c.product_id = a.product_id AND c.moment > a.moment AND c.moment <= a.moment + INTERVAL 24 HOURS)
  AND NOT EXISTS (FROM hits o WHERE o.visitor_id = a.visitor_id AND o.h.transaction.id IS NOT NULL
                  AND o.h.hit_time > a.moment AND o.h.hit_time <= a.moment + INTERVAL 24 HOURS)
"""
