"""Reference SQL (DuckDB dialect) for jobs whose result does not depend on
file order, over views named after the raw exports.

Each constant states what a job returns, independently of how the job
computes it; the test suite runs both and compares the rows.
"""

from __future__ import annotations

from strata.functions.text import MISSING_TOKENS, WHITESPACE

# The whitespace set as a DuckDB expression, one chr() per character.
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMBER = r"-?[0-9]+(\.[0-9]+)?"


def null_token_sql(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _strip(col: str) -> str:
    return f"trim({col}, {_WS})"


def _number(col: str, sql_type: str) -> str:
    s = _strip(col)
    return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN TRY_CAST({s} AS {sql_type}) END"


def tokens_sql(cols: list[str]) -> str:
    return ", ".join(f"{null_token_sql(c)} AS {c}" for c in cols)


CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
SELLER_COLUMNS = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
GEO_COLUMNS = [
    "geolocation_zip_code_prefix",
    "geolocation_lat",
    "geolocation_lng",
    "geolocation_city",
    "geolocation_state",
]
PRODUCT_COLUMNS = [
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
REVIEW_TEXT_COLUMNS = [
    "review_id",
    "order_id",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
]
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def _row_counts(pairs: list[tuple[str, str, str]]) -> str:
    parts = [
        f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count, '{cols}' AS column_names FROM {view}"
        for name, view, cols in pairs
    ]
    return "\nUNION ALL\n".join(parts)


EXTRACT_SOURCES_COUNTS = _row_counts(
    [
        ("customers", "shop_customers", ",".join(CUSTOMER_COLUMNS)),
        ("orders", "shop_orders", ",".join(ORDER_COLUMNS)),
        (
            "order_items",
            "order_lines",
            "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value",
        ),
        ("payments", "order_payments", "order_id,payment_sequential,payment_type,payment_installments,payment_value"),
        ("reviews", "order_reviews", "review_id,order_id,review_score," + ",".join(REVIEW_TEXT_COLUMNS[2:])),
        ("products", "catalog_products", ",".join(PRODUCT_COLUMNS)),
        ("translation", "category_names", "product_category_name,product_category_name_english"),
        ("sellers", "shop_sellers", ",".join(SELLER_COLUMNS)),
        ("geolocation", "zip_geo", ",".join(GEO_COLUMNS)),
    ]
)

ORDERS_WITH_LINEAGE = f"""
SELECT {", ".join(ORDER_COLUMNS)}, 'marketplace_etl' AS pipeline_name, 'orders.csv' AS source_file,
       TIMESTAMP '2024-01-01 00:00:00' AS load_timestamp
FROM shop_orders
"""

ORDERS_AS_STORED = f"SELECT {', '.join(ORDER_COLUMNS)} FROM shop_orders"


CUSTOMERS_WITH_CRITICAL_NULLS = f"""
SELECT *, 'nulls' AS reject_reason FROM (SELECT {tokens_sql(CUSTOMER_COLUMNS)} FROM shop_customers) c
WHERE {" OR ".join(f"{col} IS NULL" for col in CUSTOMER_COLUMNS)}
"""

GEOLOCATION_EXTRA_COPIES = f"""
WITH g AS (SELECT {tokens_sql(GEO_COLUMNS)} FROM zip_geo),
n AS (SELECT {", ".join(GEO_COLUMNS)}, count(*) AS copies FROM g GROUP BY ALL)
SELECT {", ".join(GEO_COLUMNS)}, 'duplicates' AS reject_reason
FROM n, range(copies - 1)
"""

CUSTOMERS_STRIPPED = f"SELECT {', '.join(f'{_strip(null_token_sql(c))} AS {c}' for c in CUSTOMER_COLUMNS)} FROM shop_customers"


SINK_PARQUET_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}"
    for t in ("shop_customers", "shop_orders", "order_lines", "order_payments", "order_reviews")
)

# Silver payments: distinct rows with no critical NULL, stripped and typed.
_SILVER_PAYMENTS = f"""
SELECT {_strip('order_id')} AS order_id, payment_sequential, {_strip('payment_type')} AS payment_type,
       payment_installments, TRY_CAST(payment_value AS DECIMAL(18,2)) AS payment_value
FROM (SELECT DISTINCT * FROM order_payments)
WHERE order_id IS NOT NULL AND payment_type IS NOT NULL AND payment_value IS NOT NULL AND NOT isnan(payment_value)
"""

PAYMENT_TYPE_MIX = f"""
SELECT payment_type, count(*)::BIGINT AS payments, count(DISTINCT order_id)::BIGINT AS orders,
       CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS total_value,
       sum(payment_installments)::DOUBLE / nullif(count(payment_installments), 0) AS avg_installments
FROM ({_SILVER_PAYMENTS}) p
GROUP BY payment_type
"""

# Silver order items: distinct raw rows with no critical NULL, typed.
_SILVER_ITEMS = f"""
SELECT {_strip('order_id')} AS order_id, {_strip('product_id')} AS product_id, {_strip('seller_id')} AS seller_id,
       {_number('price', 'DECIMAL(18,2)')} AS price, {_number('freight_value', 'DECIMAL(18,2)')} AS freight_value
FROM (SELECT DISTINCT * FROM order_lines)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
  AND price IS NOT NULL AND freight_value IS NOT NULL
"""

# Silver sellers: rows equal in seller_id are copies, so any copy is the first.
_SILVER_SELLERS = f"""
SELECT DISTINCT {_strip('seller_id')} AS seller_id, {_strip('seller_city')} AS seller_city,
       {_strip('seller_state')} AS seller_state
FROM (SELECT {tokens_sql(SELLER_COLUMNS)} FROM shop_sellers)
WHERE seller_id IS NOT NULL AND seller_city IS NOT NULL AND seller_state IS NOT NULL
"""

SELLER_REVENUE = f"""
WITH i AS ({_SILVER_ITEMS}), s AS ({_SILVER_SELLERS})
SELECT i.seller_id, s.seller_state, count(*)::BIGINT AS item_lines, count(DISTINCT i.order_id)::BIGINT AS orders,
       CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS item_revenue,
       CAST(coalesce(sum(freight_value), 0) AS DECIMAL(28,2)) AS freight_total
FROM i LEFT JOIN s ON i.seller_id = s.seller_id
GROUP BY i.seller_id, s.seller_state
"""

SELLER_DIMENSION = _SILVER_SELLERS

# Silver geolocation: distinct raw rows without critical NULLs, then typed.
_SILVER_GEO = f"""
SELECT {_strip('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix,
       {_number('geolocation_lat', 'DOUBLE')} AS geolocation_lat,
       {_number('geolocation_lng', 'DOUBLE')} AS geolocation_lng,
       {_strip('geolocation_city')} AS geolocation_city,
       {_strip('geolocation_state')} AS geolocation_state
FROM (SELECT DISTINCT {tokens_sql(GEO_COLUMNS)} FROM zip_geo)
WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
"""

GEOLOCATION_DIMENSION = f"SELECT DISTINCT * FROM ({_SILVER_GEO})"

ZIP_CENTROIDS = f"""
SELECT CASE WHEN length(geolocation_zip_code_prefix) < 5 THEN lpad(geolocation_zip_code_prefix, 5, '0')
            ELSE geolocation_zip_code_prefix END AS zip_code_prefix,
       count(*)::BIGINT AS readings, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
       count(DISTINCT geolocation_state)::BIGINT AS states
FROM ({GEOLOCATION_DIMENSION}) g
WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -33
GROUP BY 1
"""


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL over views named after the raw exports."""
    return {
        "extract_sources": EXTRACT_SOURCES_COUNTS,
        "add_lineage": ORDERS_WITH_LINEAGE,
        "drop_lineage": ORDERS_AS_STORED,
        "sink_parquet": SINK_PARQUET_COUNTS,
        "reject_critical_nulls": CUSTOMERS_WITH_CRITICAL_NULLS,
        "reject_duplicate_rows": GEOLOCATION_EXTRA_COPIES,
        "strip_strings": CUSTOMERS_STRIPPED,
        "payment_type_mix": PAYMENT_TYPE_MIX,
        "seller_revenue_mart": SELLER_REVENUE,
        "dim_seller": SELLER_DIMENSION,
        "dim_geolocation": GEOLOCATION_DIMENSION,
        "zip_centroids": ZIP_CENTROIDS,
        **position_free_extra(),
        **validation_queries(),
    }


# --------------------------------------------------------------------------
# Reference SQL for jobs that depend on file order. These expect every raw
# view to carry the row's position in its file as an extra column ``_pos``
# (DuckDB: read_parquet(..., file_row_number = true)).

_TS_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?)?"


def _timestamp(col: str) -> str:
    s = _strip(col)
    return (
        f"CASE WHEN regexp_full_match({s}, '{_TS_PATTERN}') "
        f"THEN TRY_CAST(replace(replace({s}, 'T', ' '), 'Z', '') AS TIMESTAMP) END"
    )


def _validated(view: str, cols: list[str], critical: list[str], key: str | None, tokens: bool) -> str:
    """Distinct rows (first position kept), no critical NULL, first row per key."""
    select = tokens_sql(cols) if tokens else ", ".join(cols)
    not_null = " AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("payment_value", "review_score") else "") for c in critical)
    qualify = f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY _pos) = 1" if key else ""
    return f"""(SELECT * FROM (
        SELECT {", ".join(cols)}, min(_pos) AS _pos
        FROM (SELECT {select}, _pos FROM {view}) GROUP BY ALL
    ) WHERE {not_null} {qualify})"""


def silver_ctes() -> str:
    """WITH-clause bodies for the nine Silver tables, each keeping ``_pos``."""
    s = _strip
    return f"""
customers AS (
  SELECT {s('customer_id')} AS customer_id, {s('customer_unique_id')} AS customer_unique_id,
         {s('customer_zip_code_prefix')} AS customer_zip_code_prefix, {s('customer_city')} AS customer_city,
         {s('customer_state')} AS customer_state, _pos
  FROM {_validated('shop_customers', CUSTOMER_COLUMNS, CUSTOMER_COLUMNS, 'customer_id', True)}),
orders AS (
  SELECT {s('order_id')} AS order_id, {s('customer_id')} AS customer_id, {s('order_status')} AS order_status,
         {_timestamp('order_purchase_timestamp')} AS order_purchase_timestamp,
         {_timestamp('order_approved_at')} AS order_approved_at,
         {_timestamp('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {_timestamp('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_timestamp('order_estimated_delivery_date')} AS order_estimated_delivery_date, _pos
  FROM {_validated('shop_orders', ORDER_COLUMNS, ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp'], 'order_id', False)}),
items AS (
  SELECT {s('order_id')} AS order_id, {s('order_item_id')} AS order_item_id, {s('product_id')} AS product_id,
         {s('seller_id')} AS seller_id, {_number('price', 'DECIMAL(18,2)')} AS price,
         {_number('freight_value', 'DECIMAL(18,2)')} AS freight_value, _pos
  FROM {_validated('order_lines', ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value'], ['order_id', 'product_id', 'seller_id', 'price', 'freight_value'], None, False)}),
payments AS (
  SELECT {s('order_id')} AS order_id, payment_sequential, {s('payment_type')} AS payment_type, payment_installments,
         TRY_CAST(payment_value AS DECIMAL(18,2)) AS payment_value, _pos
  FROM {_validated('order_payments', ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value'], ['order_id', 'payment_type', 'payment_value'], None, False)}),
reviews AS (
  SELECT {s('review_id')} AS review_id, {s('order_id')} AS order_id, review_score,
         {_timestamp('review_creation_date')} AS review_creation_date,
         {_timestamp('review_answer_timestamp')} AS review_answer_timestamp, _pos
  FROM {_validated('order_reviews', ['review_id', 'order_id', 'review_score', 'review_comment_title', 'review_comment_message', 'review_creation_date', 'review_answer_timestamp'], ['review_id', 'order_id', 'review_score'], 'review_id', False)}),
products AS (
  SELECT {s('product_id')} AS product_id, {s('product_category_name')} AS product_category_name,
         {_number('product_weight_g', 'DOUBLE')} AS product_weight_g, {_number('product_length_cm', 'DOUBLE')} AS product_length_cm,
         {_number('product_height_cm', 'DOUBLE')} AS product_height_cm, {_number('product_width_cm', 'DOUBLE')} AS product_width_cm, _pos
  FROM {_validated('catalog_products', PRODUCT_COLUMNS, ['product_id'], 'product_id', True)}),
translation AS (
  SELECT {s('product_category_name')} AS product_category_name,
         {s('product_category_name_english')} AS product_category_name_english, _pos
  FROM {_validated('category_names', ['product_category_name', 'product_category_name_english'], ['product_category_name', 'product_category_name_english'], None, True)}),
sellers AS (
  SELECT {s('seller_id')} AS seller_id, {s('seller_city')} AS seller_city, {s('seller_state')} AS seller_state, _pos
  FROM {_validated('shop_sellers', SELLER_COLUMNS, ['seller_id', 'seller_city', 'seller_state'], 'seller_id', True)}),
sales AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
         c.customer_unique_id, c.customer_city, c.customer_state,
         i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         p.payment_sequential, p.payment_type, p.payment_value, r.review_id, r.review_score,
         pr.product_category_name, t.product_category_name_english, se.seller_city, se.seller_state,
         CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS total_sale,
         floor(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0)::BIGINT AS delivery_days,
         o._pos AS po, i._pos AS pi, p._pos AS pp, r._pos AS pr_pos
  FROM orders o
  LEFT JOIN items i ON i.order_id = o.order_id
  LEFT JOIN payments p ON p.order_id = o.order_id
  LEFT JOIN reviews r ON r.order_id = o.order_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN products pr ON pr.product_id = i.product_id
  LEFT JOIN sellers se ON se.seller_id = i.seller_id
  LEFT JOIN translation t ON t.product_category_name = pr.product_category_name)
"""


_SOURCE_ORDER = "po, pi NULLS FIRST, pp NULLS FIRST, pr_pos NULLS FIRST"

KPI_SUMMARY_IN_FILE_ORDER = f"""WITH {silver_ctes()}
SELECT count(DISTINCT customer_id)::BIGINT AS total_customers, count(DISTINCT order_id)::BIGINT AS total_orders,
       count(DISTINCT product_id)::BIGINT AS total_products, count(DISTINCT seller_id)::BIGINT AS total_sellers,
       CAST(coalesce(sum(total_sale), 0) AS DECIMAL(28,2)) AS total_revenue,
       sum(total_sale)::DOUBLE / nullif(count(total_sale), 0) AS average_order_value,
       sum(review_score) / nullif(count(review_score), 0) AS average_review_score
FROM sales"""

REVENUE_MART_IN_FILE_ORDER = f"""WITH {silver_ctes()}
SELECT customer_state, count(*)::BIGINT AS total_orders, CAST(coalesce(sum(total_sale), 0) AS DECIMAL(28,2)) AS total_revenue,
       sum(total_sale)::DOUBLE / nullif(count(total_sale), 0) AS average_order_value
FROM sales WHERE customer_state IS NOT NULL GROUP BY customer_state"""

RUNNING_CUSTOMER_SALES_IN_FILE_ORDER = f"""WITH {silver_ctes()}
SELECT order_id, order_item_id, payment_sequential, review_id, customer_id,
       row_number() OVER w::INTEGER AS customer_order_rank,
       CASE WHEN total_sale IS NOT NULL THEN CAST(sum(coalesce(total_sale, 0)) OVER w AS DECIMAL(28,2)) END AS running_customer_sales
FROM sales
WINDOW w AS (PARTITION BY customer_id ORDER BY {_SOURCE_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CUSTOMER_HISTORY_IN_FILE_ORDER = f"""WITH {silver_ctes()}
SELECT customer_id, customer_unique_id, customer_city, customer_state, order_purchase_timestamp,
       order_purchase_timestamp AS effective_start_date,
       row_number() OVER w::INTEGER AS version,
       lead(order_purchase_timestamp) OVER w AS effective_end_date,
       row_number() OVER w = count(*) OVER (PARTITION BY customer_id) OR lead(order_purchase_timestamp) OVER w IS NULL AS is_current
FROM sales
WINDOW w AS (PARTITION BY customer_id ORDER BY order_purchase_timestamp NULLS LAST, {_SOURCE_ORDER})"""

DIM_CUSTOMER_IN_FILE_ORDER = f"""WITH {silver_ctes()}
SELECT customer_id, customer_unique_id, customer_city, customer_state FROM sales
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY po DESC, pi DESC NULLS LAST, pp DESC NULLS LAST, pr_pos DESC NULLS LAST) = 1"""

DIM_PRODUCT_IN_FILE_ORDER = f"""WITH {silver_ctes()}
SELECT p.product_id, p.product_category_name, t.product_category_name_english,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN (
  SELECT * FROM translation QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY _pos) = 1
) t ON t.product_category_name = p.product_category_name"""

FACT_REVIEWS_IN_FILE_ORDER = f"""WITH {silver_ctes()}
SELECT DISTINCT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM reviews"""

DIM_DATE_IN_FILE_ORDER = f"""WITH {silver_ctes()}
SELECT DISTINCT order_purchase_timestamp AS date, year(order_purchase_timestamp)::INTEGER AS order_year,
       month(order_purchase_timestamp)::INTEGER AS order_month, day(order_purchase_timestamp)::INTEGER AS day,
       monthname(order_purchase_timestamp) AS month_name, quarter(order_purchase_timestamp)::INTEGER AS quarter,
       year(order_purchase_timestamp)::INTEGER AS year, dayname(order_purchase_timestamp) AS weekday
FROM sales"""

DELIVERY_PERFORMANCE_IN_FILE_ORDER = f"""WITH {silver_ctes()}, d AS (
  SELECT c.customer_state, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
         floor(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS days
  FROM orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE lower(o.order_status) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND c.customer_state IS NOT NULL)
SELECT customer_state, count(*)::BIGINT AS delivered_orders, count_if(late)::BIGINT AS late_orders,
       count_if(late) / count(*) AS late_share, sum(days)::DOUBLE / nullif(count(days), 0) AS avg_delivery_days
FROM d GROUP BY customer_state"""

REPEAT_CUSTOMERS_IN_FILE_ORDER = f"""WITH {silver_ctes()}
SELECT c.customer_unique_id, count(DISTINCT o.customer_id)::BIGINT AS accounts, count(DISTINCT o.order_id)::BIGINT AS orders,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM orders o JOIN customers c ON c.customer_id = o.customer_id GROUP BY c.customer_unique_id"""

DEDUPE_LAST_ORDER_IN_FILE_ORDER = f"""
SELECT {", ".join(ORDER_COLUMNS)} FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _pos DESC) = 1"""

def ordered_queries() -> dict[str, str]:
    """Job name -> reference SQL that needs ``_pos`` on the raw views."""
    return {
        "kpi_summary": KPI_SUMMARY_IN_FILE_ORDER,
        "revenue_mart": REVENUE_MART_IN_FILE_ORDER,
        "running_customer_sales": RUNNING_CUSTOMER_SALES_IN_FILE_ORDER,
        "dim_customer_history": CUSTOMER_HISTORY_IN_FILE_ORDER,
        "dim_customer": DIM_CUSTOMER_IN_FILE_ORDER,
        "dim_product": DIM_PRODUCT_IN_FILE_ORDER,
        "fact_reviews": FACT_REVIEWS_IN_FILE_ORDER,
        "dim_date": DIM_DATE_IN_FILE_ORDER,
        "delivery_performance_by_state": DELIVERY_PERFORMANCE_IN_FILE_ORDER,
        "repeat_customers": REPEAT_CUSTOMERS_IN_FILE_ORDER,
        "dedupe_by_key": DEDUPE_LAST_ORDER_IN_FILE_ORDER,
        **ordered_extra(),
        **gold_count_queries(),
    }


# Position-free reference SQL for per-row parsing and the product lookup.

COERCED_ORDER_TIMES = f"""
SELECT order_id, {_timestamp('order_purchase_timestamp')} AS order_purchase_timestamp,
       {_timestamp('order_approved_at')} AS order_approved_at,
       {_timestamp('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {_timestamp('order_delivered_customer_date')} AS order_delivered_customer_date,
       {_timestamp('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM shop_orders"""

COERCED_ITEM_MONEY = f"""
SELECT order_id, order_item_id, {_number('price', 'DECIMAL(18,2)')} AS price,
       {_number('freight_value', 'DECIMAL(18,2)')} AS freight_value
FROM order_lines"""

# Rows equal in product_id are copies, so distinct rows are the valid products.
PRODUCTS_WITH_ENGLISH_NAMES = f"""
WITH p AS (
  SELECT DISTINCT {_strip('product_id')} AS product_id, {_strip('product_category_name')} AS product_category_name
  FROM (SELECT DISTINCT {tokens_sql(PRODUCT_COLUMNS)} FROM catalog_products) WHERE product_id IS NOT NULL),
t AS (
  SELECT {_strip('product_category_name')} AS product_category_name,
         {_strip('product_category_name_english')} AS product_category_name_english
  FROM (SELECT DISTINCT {tokens_sql(['product_category_name', 'product_category_name_english'])} FROM category_names)
  WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL)
SELECT p.product_id, p.product_category_name, t.product_category_name_english
FROM p LEFT JOIN t ON t.product_category_name = p.product_category_name"""


def position_free_extra() -> dict[str, str]:
    return {
        "coerce_timestamps": COERCED_ORDER_TIMES,
        "coerce_numerics": COERCED_ITEM_MONEY,
        "join_product_translation": PRODUCTS_WITH_ENGLISH_NAMES,
    }


# More reference SQL over positioned views.

_KEYS = "order_id, order_item_id, payment_sequential, review_id"


def _with(body: str) -> str:
    return f"WITH {silver_ctes()}\n{body}"


SALES_DATASET_IN_FILE_ORDER = _with(
    "SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date, "
    "customer_unique_id, customer_city, customer_state, order_item_id, product_id, seller_id, price, freight_value, "
    "payment_sequential, payment_type, payment_value, review_id, review_score, product_category_name, "
    "product_category_name_english, seller_city, seller_state FROM sales"
)

FACT_SALES_IN_FILE_ORDER = _with(
    "SELECT order_id, customer_id, product_id, seller_id, payment_type, payment_value, price, freight_value, "
    "total_sale, review_score, order_purchase_timestamp, delivery_days FROM sales"
)

TOTAL_SALE_IN_FILE_ORDER = _with(f"SELECT {_KEYS}, price, freight_value, total_sale FROM sales")

BUSINESS_ROWS_IN_FILE_ORDER = _with(
    f"""SELECT order_id, customer_id, product_id, payment_type, review_id, total_sale,
       year(order_purchase_timestamp)::INTEGER AS order_year, month(order_purchase_timestamp)::INTEGER AS order_month,
       delivery_days, row_number() OVER w::INTEGER AS customer_order_rank,
       CASE WHEN total_sale IS NOT NULL THEN CAST(sum(coalesce(total_sale, 0)) OVER w AS DECIMAL(28,2)) END AS running_customer_sales
FROM sales
WINDOW w AS (PARTITION BY customer_id ORDER BY {_SOURCE_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

CUSTOMER_ORDER_RANK_IN_FILE_ORDER = _with(
    f"""SELECT {_KEYS}, customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY {_SOURCE_ORDER})::INTEGER AS customer_order_rank
FROM sales"""
)

_VERSION_WINDOW = f"PARTITION BY customer_id ORDER BY order_purchase_timestamp NULLS LAST, {_SOURCE_ORDER}"

VERSION_NUMBER_IN_FILE_ORDER = _with(
    f"""SELECT {_KEYS}, customer_id, order_purchase_timestamp, row_number() OVER ({_VERSION_WINDOW})::INTEGER AS version
FROM sales"""
)

EFFECTIVE_RANGE_IN_FILE_ORDER = _with(
    f"""SELECT {_KEYS}, customer_id, row_number() OVER w::INTEGER AS version,
       order_purchase_timestamp AS effective_start_date, lead(order_purchase_timestamp) OVER w AS effective_end_date,
       lead(order_purchase_timestamp) OVER w IS NULL AS is_current
FROM sales WINDOW w AS ({_VERSION_WINDOW})"""
)

JOIN_CUSTOMERS_IN_FILE_ORDER = _with(
    "SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state "
    "FROM orders o LEFT JOIN customers c ON c.customer_id = o.customer_id"
)

_ORDERS_ITEMS = "orders o LEFT JOIN items i ON i.order_id = o.order_id"

JOIN_ITEMS_IN_FILE_ORDER = _with(
    f"SELECT o.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value FROM {_ORDERS_ITEMS}"
)

JOIN_PAYMENTS_IN_FILE_ORDER = _with(
    f"SELECT o.order_id, i.order_item_id, p.payment_sequential, p.payment_type, p.payment_value "
    f"FROM {_ORDERS_ITEMS} LEFT JOIN payments p ON p.order_id = o.order_id"
)

JOIN_REVIEWS_IN_FILE_ORDER = _with(
    f"SELECT o.order_id, i.order_item_id, p.payment_sequential, r.review_id, r.review_score "
    f"FROM {_ORDERS_ITEMS} LEFT JOIN payments p ON p.order_id = o.order_id LEFT JOIN reviews r ON r.order_id = o.order_id"
)

JOIN_PRODUCTS_IN_FILE_ORDER = _with(
    f"SELECT o.order_id, i.order_item_id, i.product_id, pr.product_category_name, pr.product_weight_g "
    f"FROM {_ORDERS_ITEMS} LEFT JOIN products pr ON pr.product_id = i.product_id"
)

JOIN_SELLERS_IN_FILE_ORDER = _with(
    f"SELECT o.order_id, i.order_item_id, i.seller_id, s.seller_city, s.seller_state "
    f"FROM {_ORDERS_ITEMS} LEFT JOIN sellers s ON s.seller_id = i.seller_id"
)

JOIN_TRANSLATION_IN_FILE_ORDER = _with(
    f"SELECT o.order_id, i.order_item_id, pr.product_category_name, t.product_category_name_english "
    f"FROM {_ORDERS_ITEMS} LEFT JOIN products pr ON pr.product_id = i.product_id "
    f"LEFT JOIN translation t ON t.product_category_name = pr.product_category_name"
)

ORDER_YEAR_MONTH_IN_FILE_ORDER = _with(
    "SELECT order_id, year(order_purchase_timestamp)::INTEGER AS order_year, "
    "month(order_purchase_timestamp)::INTEGER AS order_month FROM orders"
)

DELIVERY_DAYS_IN_FILE_ORDER = _with(
    "SELECT order_id, floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) "
    "/ 86400000000.0)::BIGINT AS delivery_days FROM orders"
)

CALENDAR_ATTRIBUTES_IN_FILE_ORDER = _with(
    """SELECT DISTINCT order_purchase_timestamp AS date, day(order_purchase_timestamp)::INTEGER AS day,
       monthname(order_purchase_timestamp) AS month_name, quarter(order_purchase_timestamp)::INTEGER AS quarter,
       year(order_purchase_timestamp)::INTEGER AS year, dayname(order_purchase_timestamp) AS weekday FROM orders"""
)

DISTINCT_ADDRESSES_IN_FILE_ORDER = _with(
    "SELECT DISTINCT customer_zip_code_prefix, customer_city, customer_state FROM customers"
)

CATEGORY_REVENUE_IN_FILE_ORDER = _with(
    """SELECT pr.product_category_name, year(o.order_purchase_timestamp)::INTEGER AS order_year,
       month(o.order_purchase_timestamp)::INTEGER AS order_month, count(*)::BIGINT AS item_lines,
       CAST(coalesce(sum(i.price), 0) AS DECIMAL(28,2)) AS item_revenue
FROM items i JOIN orders o ON o.order_id = i.order_id LEFT JOIN products pr ON pr.product_id = i.product_id
WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY ALL"""
)

REVIEW_SCORE_BY_CATEGORY_IN_FILE_ORDER = _with(
    """, dp AS (
  SELECT p.product_id, t.product_category_name_english FROM products p LEFT JOIN (
    SELECT * FROM translation QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY _pos) = 1
  ) t ON t.product_category_name = p.product_category_name),
pairs AS (SELECT r.review_score, x.product_id FROM reviews r JOIN (SELECT DISTINCT order_id, product_id FROM items) x
          ON x.order_id = r.order_id)
SELECT dp.product_category_name_english, count(*)::BIGINT AS reviews, avg(review_score) AS avg_score,
       count_if(review_score <= 2) / count(*) AS low_share
FROM pairs LEFT JOIN dp ON dp.product_id = pairs.product_id GROUP BY 1"""
)

TOP_SELLERS_IN_FILE_ORDER = _with(
    """SELECT se.seller_state, row_number() OVER (PARTITION BY se.seller_state ORDER BY r.item_revenue DESC, r.seller_id)::INTEGER AS rank,
       r.seller_id, r.item_revenue
FROM (SELECT seller_id, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS item_revenue FROM items GROUP BY seller_id) r
JOIN sellers se ON se.seller_id = r.seller_id WHERE se.seller_state IS NOT NULL
QUALIFY rank <= 10"""
)

SORTED_SELLERS_IN_FILE_ORDER = _with(
    """SELECT seller_id, seller_city, seller_state,
       row_number() OVER (ORDER BY seller_state NULLS LAST, seller_city NULLS LAST, seller_id NULLS LAST)::BIGINT AS position
FROM sellers"""
)

ADDRESS_HISTORY_IN_FILE_ORDER = f"""
WITH c AS (
  SELECT {_strip(null_token_sql('customer_id'))} AS customer_id,
         {_strip(null_token_sql('customer_zip_code_prefix'))} AS customer_zip_code_prefix,
         {_strip(null_token_sql('customer_city'))} AS customer_city,
         {_strip(null_token_sql('customer_state'))} AS customer_state, _pos
  FROM shop_customers),
flagged AS (
  SELECT *, lag(struct_pack(customer_zip_code_prefix, customer_city, customer_state)) OVER w AS prev,
         row_number() OVER w AS rn
  FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY _pos)),
changes AS (
  SELECT * FROM flagged
  WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(customer_zip_code_prefix, customer_city, customer_state))
SELECT customer_id, row_number() OVER w::INTEGER AS version, customer_zip_code_prefix, customer_city, customer_state,
       lead(_pos) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY _pos)"""


SELLER_DELIVERY_SLA_IN_FILE_ORDER = _with(
    """, d AS (
  SELECT order_id, order_delivered_customer_date > order_estimated_delivery_date AS late,
         floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0) AS days_late
  FROM orders WHERE lower(order_status) = 'delivered' AND order_delivered_customer_date IS NOT NULL),
pairs AS (SELECT DISTINCT order_id, seller_id FROM items)
SELECT seller_id, count(*)::BIGINT AS delivered_orders, count_if(coalesce(late, false))::BIGINT AS late_orders,
       count_if(coalesce(late, false)) / count(*) AS late_share,
       sum(CASE WHEN late THEN days_late END)::DOUBLE / nullif(count_if(coalesce(late, false)), 0) AS avg_days_late
FROM pairs JOIN d ON d.order_id = pairs.order_id GROUP BY seller_id"""
)

CUSTOMER_COHORTS_IN_FILE_ORDER = _with(
    """, b AS (
  SELECT c.customer_unique_id, date_trunc('month', o.order_purchase_timestamp)::DATE AS m
  FROM orders o JOIN customers c ON c.customer_id = o.customer_id WHERE o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT customer_unique_id, min(m) AS cohort_month FROM b GROUP BY 1)
SELECT f.cohort_month, date_diff('month', f.cohort_month, b.m)::INTEGER AS month_offset,
       count(DISTINCT b.customer_unique_id)::BIGINT AS customers
FROM b JOIN f ON f.customer_unique_id = b.customer_unique_id GROUP BY 1, 2"""
)


def ordered_extra() -> dict[str, str]:
    return {
        "seller_delivery_sla": SELLER_DELIVERY_SLA_IN_FILE_ORDER,
        "customer_cohorts": CUSTOMER_COHORTS_IN_FILE_ORDER,
        "sales_dataset": SALES_DATASET_IN_FILE_ORDER,
        "fact_sales": FACT_SALES_IN_FILE_ORDER,
        "total_sale": TOTAL_SALE_IN_FILE_ORDER,
        "business_layer": BUSINESS_ROWS_IN_FILE_ORDER,
        "customer_order_rank": CUSTOMER_ORDER_RANK_IN_FILE_ORDER,
        "version_number": VERSION_NUMBER_IN_FILE_ORDER,
        "effective_range": EFFECTIVE_RANGE_IN_FILE_ORDER,
        "join_customers": JOIN_CUSTOMERS_IN_FILE_ORDER,
        "join_items": JOIN_ITEMS_IN_FILE_ORDER,
        "join_payments": JOIN_PAYMENTS_IN_FILE_ORDER,
        "join_reviews": JOIN_REVIEWS_IN_FILE_ORDER,
        "join_products": JOIN_PRODUCTS_IN_FILE_ORDER,
        "join_sellers": JOIN_SELLERS_IN_FILE_ORDER,
        "join_translation": JOIN_TRANSLATION_IN_FILE_ORDER,
        "order_year_month": ORDER_YEAR_MONTH_IN_FILE_ORDER,
        "delivery_days": DELIVERY_DAYS_IN_FILE_ORDER,
        "calendar_attributes": CALENDAR_ATTRIBUTES_IN_FILE_ORDER,
        "distinct_rows": DISTINCT_ADDRESSES_IN_FILE_ORDER,
        "category_revenue_by_month": CATEGORY_REVENUE_IN_FILE_ORDER,
        "review_score_by_category": REVIEW_SCORE_BY_CATEGORY_IN_FILE_ORDER,
        "top_sellers_by_state": TOP_SELLERS_IN_FILE_ORDER,
        "sort_rows": SORTED_SELLERS_IN_FILE_ORDER,
        "customer_address_history": ADDRESS_HISTORY_IN_FILE_ORDER,
        "incremental_order_upsert": DEDUPE_LAST_ORDER_IN_FILE_ORDER,
    }


# Validation counts do not depend on which copy is first: duplicates are the
# surplus copies of identical rows, nulls the distinct rows with a critical
# NULL, and key conflicts come from key counts over the surviving rows.

_VALIDATION_SOURCES = [
    ("customers", "shop_customers", CUSTOMER_COLUMNS, CUSTOMER_COLUMNS, "customer_id", True),
    ("orders", "shop_orders", ORDER_COLUMNS, ["order_id", "customer_id", "order_status", "order_purchase_timestamp"], "order_id", False),
    (
        "order_items",
        "order_lines",
        ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
        ["order_id", "product_id", "seller_id", "price", "freight_value"],
        None,
        False,
    ),
    (
        "payments",
        "order_payments",
        ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
        ["order_id", "payment_type", "payment_value"],
        None,
        False,
    ),
    (
        "reviews",
        "order_reviews",
        ["review_id", "order_id", "review_score"] + REVIEW_TEXT_COLUMNS[2:],
        ["review_id", "order_id", "review_score"],
        "review_id",
        False,
    ),
    ("products", "catalog_products", PRODUCT_COLUMNS, ["product_id"], "product_id", True),
    (
        "translation",
        "category_names",
        ["product_category_name", "product_category_name_english"],
        ["product_category_name", "product_category_name_english"],
        None,
        True,
    ),
    ("sellers", "shop_sellers", SELLER_COLUMNS, ["seller_id", "seller_city", "seller_state"], "seller_id", True),
    (
        "geolocation",
        "zip_geo",
        GEO_COLUMNS,
        ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"],
        None,
        True,
    ),
]


def _counts_for(name: str, view: str, cols: list[str], critical: list[str], key: str | None, tokens: bool) -> str:
    select = tokens_sql(cols) if tokens else ", ".join(cols)
    null = " OR ".join(
        f"{c} IS NULL" + (f" OR isnan({c})" if c in ("payment_value", "review_score") else "") for c in critical
    )
    valid = "(SELECT count(*) FROM k)" if key else "(SELECT count(*) FROM s)"
    dup_pk = "(SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM k)" if key else "0"
    k = f", k AS (SELECT {key}, count(*) AS n FROM s GROUP BY {key})" if key else ""
    return f"""(WITH g AS (SELECT {", ".join(cols)}, count(*) AS copies FROM (SELECT {select} FROM {view}) GROUP BY ALL),
s AS (SELECT * FROM g WHERE NOT ({null})){k}
SELECT '{name}' AS table_name, {valid}::BIGINT AS valid_rows,
       (SELECT coalesce(sum(copies - 1), 0) FROM g)::BIGINT AS duplicates,
       (SELECT count(*) FROM g WHERE {null})::BIGINT AS nulls, {dup_pk}::BIGINT AS duplicate_pk)"""


VALIDATION_COUNTS = "\nUNION ALL\n".join(f"SELECT * FROM {_counts_for(*src)}" for src in _VALIDATION_SOURCES)

REJECTED_ROWS_TOTAL = f"""
SELECT coalesce(sum(duplicates + nulls + duplicate_pk), 0)::BIGINT AS records_rejected FROM ({VALIDATION_COUNTS})"""

BRONZE_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count, '{name}.csv' AS source_file, "
    f"'marketplace_etl' AS pipeline_name, TIMESTAMP '2024-01-01 00:00:00' AS load_timestamp FROM {view}"
    for name, view, *_ in _VALIDATION_SOURCES
)


def validation_queries() -> dict[str, str]:
    return {
        "validate_tables": VALIDATION_COUNTS,
        "records_rejected": REJECTED_ROWS_TOTAL,
        "bronze_layer": BRONZE_TABLES,
        "sink_rejects": REJECT_SET_COUNTS,
        "heavy_hitter_products": HOT_PRODUCTS,
    }


_GOLD_COUNTS = f"""WITH {silver_ctes()},
geo AS ({GEOLOCATION_DIMENSION}),
counts AS (
  SELECT 'dim_customer' AS table_name, (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM sales) AS row_count
  UNION ALL SELECT 'dim_customer_history', (SELECT count(*) FROM sales)
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM products)
  UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM sellers)
  UNION ALL SELECT 'dim_geolocation', (SELECT count(*) FROM geo)
  UNION ALL SELECT 'dim_date', (SELECT count(DISTINCT order_purchase_timestamp) + max(CASE WHEN order_purchase_timestamp IS NULL THEN 1 ELSE 0 END) FROM sales)
  UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM sales)
  UNION ALL SELECT 'fact_reviews', (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM reviews))
  UNION ALL SELECT 'revenue_mart', (SELECT count(DISTINCT customer_state) FROM sales)
  UNION ALL SELECT 'kpi_summary', 1)"""

GOLD_TABLE_COUNTS_IN_FILE_ORDER = f"{_GOLD_COUNTS}\nSELECT table_name, row_count::BIGINT AS row_count FROM counts"

GOLD_ROWS_TOTAL_IN_FILE_ORDER = f"{_GOLD_COUNTS}\nSELECT sum(row_count)::BIGINT AS records_processed FROM counts"

SCD_TABLE_COUNTS_IN_FILE_ORDER = (
    f"{_GOLD_COUNTS}\nSELECT table_name, row_count::BIGINT AS row_count FROM counts "
    "WHERE table_name IN ('dim_customer', 'dim_customer_history')"
)


def gold_count_queries() -> dict[str, str]:
    return {
        "gold_layer": GOLD_TABLE_COUNTS_IN_FILE_ORDER,
        "records_processed": GOLD_ROWS_TOTAL_IN_FILE_ORDER,
        "scd_layer": SCD_TABLE_COUNTS_IN_FILE_ORDER,
        "warehouse_load": WAREHOUSE_TABLES_IN_FILE_ORDER,
        "silver_layer": SILVER_COLUMNS_IN_FILE_ORDER,
        "reject_duplicate_keys": CUSTOMER_KEY_CONFLICTS_IN_FILE_ORDER,
    }


_REJECT_SETS = {"customers": "shop_customers", "order_items": "order_lines", "reviews": "order_reviews", "geolocation": "zip_geo"}

REJECT_SET_COUNTS = f"""
WITH c AS ({VALIDATION_COUNTS}),
r AS (
  SELECT table_name, 'duplicates' AS reject_reason, duplicates AS row_count FROM c
  UNION ALL SELECT table_name, 'nulls', nulls FROM c
  UNION ALL SELECT table_name, 'duplicate_pk', duplicate_pk FROM c)
SELECT CASE table_name {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _REJECT_SETS.items())} END AS table_name,
       reject_reason, row_count::BIGINT AS row_count
FROM r WHERE table_name IN ({", ".join(f"'{k}'" for k in _REJECT_SETS)}) AND row_count > 0"""

# The job reports exact line counts, so the reference states them exactly.
HOT_PRODUCTS = f"""
WITH i AS ({_SILVER_ITEMS}), n AS (SELECT count(*) AS total FROM i)
SELECT product_id, count(*)::BIGINT AS approx_lines FROM i
WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT total FROM n)"""

# Columns of each Gold table, as loaded into the warehouse.
_GOLD_WIDTHS = {
    "dim_customer": 4,
    "dim_customer_history": 9,
    "dim_product": 7,
    "dim_seller": 3,
    "dim_geolocation": 5,
    "dim_date": 8,
    "fact_sales": 12,
    "fact_reviews": 5,
    "revenue_mart": 4,
    "kpi_summary": 7,
}

WAREHOUSE_TABLES_IN_FILE_ORDER = (
    f"{_GOLD_COUNTS}\nSELECT table_name, row_count::BIGINT AS row_count, "
    f"(CASE table_name {' '.join(f'WHEN {chr(39)}{k}{chr(39)} THEN {v}' for k, v in _GOLD_WIDTHS.items())} END)::INTEGER "
    "AS column_count FROM counts"
)


# Every Silver column with its Spark type, for the Silver layer report.
_SILVER_SPECS = [
    ("customers", "shop_customers", [(c, "text") for c in CUSTOMER_COLUMNS], CUSTOMER_COLUMNS, "customer_id", True),
    (
        "orders",
        "shop_orders",
        [("order_id", "text"), ("customer_id", "text"), ("order_status", "text")] + [(c, "ts") for c in ORDER_COLUMNS[3:]],
        ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
        "order_id",
        False,
    ),
    (
        "order_items",
        "order_lines",
        [("order_id", "text"), ("order_item_id", "text"), ("product_id", "text"), ("seller_id", "text"),
         ("shipping_limit_date", "ts"), ("price", "money"), ("freight_value", "money")],
        ["order_id", "product_id", "seller_id", "price", "freight_value"],
        None,
        False,
    ),
    (
        "payments",
        "order_payments",
        [("order_id", "text"), ("payment_sequential", "bigint"), ("payment_type", "text"),
         ("payment_installments", "bigint"), ("payment_value", "money_number")],
        ["order_id", "payment_type", "payment_value"],
        None,
        False,
    ),
    (
        "reviews",
        "order_reviews",
        [("review_id", "text"), ("order_id", "text"), ("review_score", "double_number"),
         ("review_comment_title", "text"), ("review_comment_message", "text"),
         ("review_creation_date", "ts"), ("review_answer_timestamp", "ts")],
        ["review_id", "order_id", "review_score"],
        "review_id",
        False,
    ),
    (
        "products",
        "catalog_products",
        [("product_id", "text"), ("product_category_name", "text")] + [(c, "double") for c in PRODUCT_COLUMNS[2:]],
        ["product_id"],
        "product_id",
        True,
    ),
    (
        "translation",
        "category_names",
        [("product_category_name", "text"), ("product_category_name_english", "text")],
        ["product_category_name", "product_category_name_english"],
        None,
        True,
    ),
    ("sellers", "shop_sellers", [(c, "text") for c in SELLER_COLUMNS], ["seller_id", "seller_city", "seller_state"], "seller_id", True),
    (
        "geolocation",
        "zip_geo",
        [("geolocation_zip_code_prefix", "text"), ("geolocation_lat", "double"), ("geolocation_lng", "double"),
         ("geolocation_city", "text"), ("geolocation_state", "text")],
        ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"],
        None,
        True,
    ),
]

_SPARK_TYPES = {
    "text": "string",
    "ts": "timestamp_ntz",
    "money": "decimal(18,2)",
    "money_number": "decimal(18,2)",
    "double": "double",
    "double_number": "double",
    "bigint": "bigint",
}


def _clean(col: str, kind: str) -> str:
    if kind == "text":
        return _strip(col)
    if kind == "ts":
        return _timestamp(col)
    if kind == "money":
        return _number(col, "DECIMAL(18,2)")
    if kind == "money_number":
        return f"TRY_CAST({col} AS DECIMAL(18,2))"
    if kind == "double":
        return _number(col, "DOUBLE")
    return col


def _silver_report(name: str, view: str, cols: list, critical: list, key: str | None, tokens: bool) -> str:
    names = [c for c, _ in cols]
    source = _validated(view, names, critical, key, tokens)
    cleaned = ", ".join(f"{_clean(c, k)} AS {c}" for c, k in cols)
    parts = [
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, '{_SPARK_TYPES[k]}' AS spark_type, count({c})::BIGINT AS non_null FROM t"
        for c, k in cols
    ] + [
        f"SELECT '{name}', '{c}', '{t}', count(*)::BIGINT FROM t"
        for c, t in (("pipeline_name", "string"), ("source_file", "string"), ("load_timestamp", "timestamp_ntz"))
    ]
    return f"SELECT * FROM (WITH t AS (SELECT {cleaned} FROM {source})\n" + "\nUNION ALL\n".join(parts) + ")"


SILVER_COLUMNS_IN_FILE_ORDER = "\nUNION ALL\n".join(_silver_report(*spec) for spec in _SILVER_SPECS)

CUSTOMER_KEY_CONFLICTS_IN_FILE_ORDER = f"""
WITH s AS {_validated('shop_customers', CUSTOMER_COLUMNS, CUSTOMER_COLUMNS, None, True)},
k AS (SELECT customer_id FROM s GROUP BY customer_id HAVING count(*) > 1)
SELECT {", ".join(f"s.{c}" for c in CUSTOMER_COLUMNS)},
       s._pos = min(s._pos) OVER (PARTITION BY s.customer_id) AS kept
FROM s JOIN k ON k.customer_id = s.customer_id"""
