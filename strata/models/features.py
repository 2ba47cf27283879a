"""Per-order features from the Silver tables, for the prediction models.

Items and payments are aggregated per order first (map-side combined), then
joined to orders on ``order_id``; every feature is numeric, with NULLs
replaced by -1 next to an explicit "missing" flag where it matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import elapsed_days
from strata.operators.lineage import drop_lineage
from strata.plans.marketplace import Tables


def order_items_summary(s: Tables) -> DataFrame:
    items = drop_lineage(s["order_items"])
    # Sets keep one row per order in the shuffle; distinct counts of two
    # columns would send each item three times.
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.size(F.collect_set("seller_id")).alias("n_sellers"),
        F.size(F.collect_set("product_id")).alias("n_products"),
        F.sum("price").cast("double").alias("items_price"),
        F.sum("freight_value").cast("double").alias("items_freight"),
    )


def order_payments_summary(s: Tables) -> DataFrame:
    pay = drop_lineage(s["payments"])
    return pay.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("payment_value").cast("double").alias("paid_value"),
        F.max("payment_installments").cast("double").alias("max_installments"),
        F.sum((F.col("payment_type") == "voucher").cast("int")).alias("n_vouchers"),
    )


def customer_states(s: Tables) -> DataFrame:
    """A number for each customer's state, in the order of state codes."""
    state = F.col("customer_state")
    code = F.ascii(state) * 128 + F.ascii(F.substring(state, 2, 1))
    return drop_lineage(s["customers"]).select("customer_id", code.cast("double").alias("customer_state_code"))


def seller_distance(s: Tables) -> DataFrame:
    """Per order, the share of items whose seller is in the customer's state."""
    items = drop_lineage(s["order_items"]).select("order_id", "seller_id")
    sellers = drop_lineage(s["sellers"]).select("seller_id", "seller_state")
    homes = drop_lineage(s["orders"]).select("order_id", "customer_id")
    homes = homes.join(drop_lineage(s["customers"]).select("customer_id", "customer_state"), "customer_id")
    near = (F.col("seller_state") == F.col("customer_state")).cast("double")
    return items.join(sellers, "seller_id").join(homes, "order_id").groupBy("order_id").agg(F.avg(near).alias("same_state_items"))


#: Known when the order is placed; nothing here may come from a later time.
PURCHASE_TIME_FEATURES = [
    "estimated_days",
    "purchase_month",
    "purchase_dow",
    "purchase_hour",
    "customer_state_code",
    "same_state_items",
    "n_items",
    "n_sellers",
    "n_products",
    "items_price",
    "items_freight",
    "n_payments",
    "paid_value",
    "max_installments",
    "n_vouchers",
]

DELIVERY_FEATURES = [
    "approval_hours",
    "status_delivered",
    "status_canceled",
    "status_unavailable",
    "status_shipped",
    "days_late_positive",
    "delivered",
    "delivery_days",
    "days_late",
    "is_late",
    "carrier_days",
]


#: What a customer knows when writing a review. Where partners live adds
#: little to the delivery times and invites overfitting.
REVIEW_FEATURES = [c for c in PURCHASE_TIME_FEATURES if c not in ("customer_state_code", "same_state_items")] + DELIVERY_FEATURES


def order_features(s: Tables) -> DataFrame:
    """One row per Silver order with purchase-time and delivery features."""
    o = drop_lineage(s["orders"])
    status_col = F.col("order_status")
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    base = o.select(
        "order_id",
        "customer_id",
        "order_status",
        delivered.isNotNull().cast("double").alias("delivered"),
        elapsed_days(purchase, delivered).cast("double").alias("delivery_days"),
        elapsed_days(estimated, delivered).cast("double").alias("days_late"),
        (delivered > estimated).cast("double").alias("is_late"),
        elapsed_days(purchase, F.col("order_delivered_carrier_date")).cast("double").alias("carrier_days"),
        elapsed_days(purchase, estimated).cast("double").alias("estimated_days"),
        F.month(purchase).cast("double").alias("purchase_month"),
        F.dayofweek(purchase).cast("double").alias("purchase_dow"),
        F.hour(purchase).cast("double").alias("purchase_hour"),
        (F.timestamp_diff("MINUTE", purchase, F.col("order_approved_at")) / 60.0).alias("approval_hours"),
        (delivered > estimated).alias("late_label"),
        *[
            (F.lower(status_col) == status).cast("double").alias(f"status_{status}")
            for status in ("delivered", "canceled", "unavailable", "shipped")
        ],
        F.greatest(elapsed_days(estimated, delivered), F.lit(0)).cast("double").alias("days_late_positive"),
    )
    out = base.join(customer_states(s), "customer_id", "left").join(seller_distance(s), "order_id", "left")
    out = out.join(order_items_summary(s), "order_id", "left").join(order_payments_summary(s), "order_id", "left")
    numeric = PURCHASE_TIME_FEATURES + DELIVERY_FEATURES
    return out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in numeric})


def held_out(id_col: str) -> F.Column:
    """Rows whose id ends in '0', '1' or '2' are held out from training."""
    return F.substring(F.col(id_col), -1, 1).isin("0", "1", "2")
