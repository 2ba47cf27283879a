"""Table contracts of the marketplace model.

A contract names a raw source, its format, its primary key, the columns that
must not be NULL and the columns each cleaning step types. Operators take
these as arguments; only this module knows the marketplace's column names.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableContract:
    name: str
    source: str
    fmt: str
    key: tuple[str, ...] = ()
    critical: tuple[str, ...] = ()
    expected: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    decimals: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    ordinal_columns: tuple[str, ...] = field(default=())

    @property
    def applies_missing_tokens(self) -> bool:
        """CSV and XML readers turn missing-value tokens into NULL."""
        return self.fmt in ("csv", "xml")


PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

CUSTOMERS = TableContract(
    name="customers",
    source="shop_customers",
    fmt="csv",
    key=("customer_id",),
    critical=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    expected=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
)

ORDERS = TableContract(
    name="orders",
    source="shop_orders",
    fmt="json",
    key=("order_id",),
    critical=("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    expected=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    timestamps=("order_approved_at",),
)

ORDER_ITEMS = TableContract(
    name="order_items",
    source="order_lines",
    fmt="json",
    critical=("order_id", "product_id", "seller_id", "price", "freight_value"),
    decimals=("price", "freight_value"),
)

PAYMENTS = TableContract(
    name="payments",
    source="order_payments",
    fmt="jdbc",
    critical=("order_id", "payment_type", "payment_value"),
    decimals=("payment_value",),
    ordinal_columns=("order_id", "payment_sequential"),
)

REVIEWS = TableContract(
    name="reviews",
    source="order_reviews",
    fmt="jdbc",
    key=("review_id",),
    critical=("review_id", "order_id", "review_score"),
    doubles=("review_score",),
    ordinal_columns=("review_id", "order_id"),
)

PRODUCTS = TableContract(
    name="products",
    source="catalog_products",
    fmt="xml",
    key=("product_id",),
    critical=("product_id",),
    expected=("product_id", "product_category_name") + PRODUCT_MEASURES,
    doubles=PRODUCT_MEASURES,
)

TRANSLATION = TableContract(
    name="translation",
    source="category_names",
    fmt="xml",
    critical=("product_category_name", "product_category_name_english"),
)

SELLERS = TableContract(
    name="sellers",
    source="shop_sellers",
    fmt="csv",
    key=("seller_id",),
    critical=("seller_id", "seller_city", "seller_state"),
    expected=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
)

GEOLOCATION = TableContract(
    name="geolocation",
    source="zip_geo",
    fmt="csv",
    critical=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    doubles=("geolocation_lat", "geolocation_lng"),
)

# Canonical order of the nine sources.
CONTRACTS: dict[str, TableContract] = {
    c.name: c
    for c in (
        CUSTOMERS,
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        REVIEWS,
        PRODUCTS,
        TRANSLATION,
        SELLERS,
        GEOLOCATION,
    )
}

# Gold tables in the order runs report them.
GOLD_TABLES = (
    "dim_customer",
    "dim_customer_history",
    "dim_product",
    "dim_seller",
    "dim_geolocation",
    "dim_date",
    "fact_sales",
    "fact_reviews",
    "revenue_mart",
    "kpi_summary",
)


def is_timestamp_column(name: str, contract: TableContract | None = None) -> bool:
    """Name rule for time columns: contains 'date' or 'timestamp' (case-sensitive),
    plus any column the contract lists explicitly."""
    extra = contract.timestamps if contract is not None else ()
    return "date" in name or "timestamp" in name or name in extra
