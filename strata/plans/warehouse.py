"""Declared warehouse schemas of the Gold tables, and conformance to them.

Names and order follow the warehouse table definitions; types are the Spark
equivalents: identifiers and names text, times ``timestamp_ntz``, counts and
calendar parts and versions int, flags boolean, money decimal(18,2), scores,
sizes, coordinates and averages double, delivery days bigint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.operators.columns import conform

_TYPES = {
    "text": T.StringType(),
    "ts": T.TimestampNTZType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "bool": T.BooleanType(),
    "money": T.DecimalType(18, 2),
    "double": T.DoubleType(),
}

# Declared column names, order and types of each warehouse table.
DECLARED = {
    "dim_customer": [
        ("customer_id", "text"),
        ("customer_unique_id", "text"),
        ("customer_city", "text"),
        ("customer_state", "text"),
    ],
    "dim_customer_history": [
        ("customer_id", "text"),
        ("customer_unique_id", "text"),
        ("customer_city", "text"),
        ("customer_state", "text"),
        ("order_purchase_timestamp", "ts"),
        ("effective_start_date", "ts"),
        ("effective_end_date", "ts"),
        ("version", "int"),
        ("is_current", "bool"),
    ],
    "dim_product": [
        ("product_id", "text"),
        ("product_category_name", "text"),
        ("product_category_name_english", "text"),
        ("product_weight_g", "double"),
        ("product_length_cm", "double"),
        ("product_height_cm", "double"),
        ("product_width_cm", "double"),
    ],
    "dim_seller": [("seller_id", "text"), ("seller_city", "text"), ("seller_state", "text")],
    "dim_geolocation": [
        ("geolocation_zip_code_prefix", "text"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "text"),
        ("geolocation_state", "text"),
    ],
    "dim_date": [
        ("date", "ts"),
        ("order_year", "int"),
        ("order_month", "int"),
        ("day", "int"),
        ("month_name", "text"),
        ("quarter", "int"),
        ("year", "int"),
        ("weekday", "text"),
    ],
    "fact_sales": [
        ("order_id", "text"),
        ("customer_id", "text"),
        ("product_id", "text"),
        ("seller_id", "text"),
        ("payment_type", "text"),
        ("payment_value", "money"),
        ("price", "money"),
        ("freight_value", "money"),
        ("total_sale", "money"),
        ("review_score", "double"),
        ("order_purchase_timestamp", "ts"),
        ("delivery_days", "bigint"),
    ],
    "fact_reviews": [
        ("review_id", "text"),
        ("order_id", "text"),
        ("review_score", "double"),
        ("review_creation_date", "ts"),
        ("review_answer_timestamp", "ts"),
    ],
    "revenue_mart": [
        ("customer_state", "text"),
        ("total_orders", "int"),
        ("total_revenue", "money"),
        ("average_order_value", "double"),
    ],
    "kpi_summary": [
        ("total_customers", "int"),
        ("total_orders", "int"),
        ("total_products", "int"),
        ("total_sellers", "int"),
        ("total_revenue", "money"),
        ("average_order_value", "double"),
        ("average_review_score", "double"),
    ],
}


def declared_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in DECLARED[table]])


def conform_gold(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each Gold table projected and cast to its declared warehouse schema.

    Fails on a declared column that is missing; drops extra columns.
    """
    return {n: conform(df, declared_schema(n)) for n, df in tables.items()}
