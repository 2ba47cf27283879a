"""Marketplace reports over the Silver tables.

Where a report needs a dimension attribute (seller state, product category),
the fact rows are aggregated to one row per dimension key first and joined
afterwards, so hot sellers and products are combined map-side and the join
sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import elapsed_days
from strata.operators.joins import lookup_join
from strata.operators.lineage import drop_lineage
from strata.plans.marketplace import Tables, dim_product, mean


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(28,2)")


def seller_revenue_mart(s: Tables) -> DataFrame:
    """Per seller of order items: lines, distinct orders, item revenue and
    freight (each line once, no payment or review fan-out), seller state."""
    items = drop_lineage(s["order_items"])
    per_seller = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_distinct("order_id").alias("orders"),
        _money_sum("price").alias("item_revenue"),
        _money_sum("freight_value").alias("freight_total"),
    )
    sellers = drop_lineage(s["sellers"]).select("seller_id", "seller_state")
    out = lookup_join(per_seller, sellers, "seller_id")
    return out.select("seller_id", "seller_state", "item_lines", "orders", "item_revenue", "freight_total")


def category_revenue_by_month(s: Tables) -> DataFrame:
    """Item lines and revenue per (product category, purchase year, month).

    Items are joined to their order (inner; NULL purchase times dropped),
    pre-aggregated per (product, year, month), then given their category.
    """
    items = drop_lineage(s["order_items"]).select("order_id", "product_id", "price")
    orders = (
        drop_lineage(s["orders"])
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select(
            "order_id",
            F.year("order_purchase_timestamp").alias("order_year"),
            F.month("order_purchase_timestamp").alias("order_month"),
        )
    )
    per_product = (
        items.join(orders, "order_id", "inner")
        .groupBy("product_id", "order_year", "order_month")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_rev"))
    )
    products = drop_lineage(s["products"]).select("product_id", "product_category_name")
    joined = lookup_join(per_product, products, "product_id")
    return joined.groupBy("product_category_name", "order_year", "order_month").agg(
        F.sum("_lines").cast("bigint").alias("item_lines"),
        _money_sum("_rev").alias("item_revenue"),
    )


def delivered_orders(s: Tables) -> DataFrame:
    """Delivered orders with their customer's state and delivery days."""
    orders = drop_lineage(s["orders"])
    customers = drop_lineage(s["customers"]).select("customer_id", "customer_state")
    delivered = orders.where(
        (F.lower(F.col("order_status")) == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )
    return (
        delivered.join(customers, "customer_id", "inner")
        .where(F.col("customer_state").isNotNull())
        .withColumn(
            "delivery_days", elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")
        )
    )


def delivery_performance_by_state(s: Tables) -> DataFrame:
    """Per customer state: delivered orders, late ones, late share and mean
    delivery days. A NULL estimated date is never late."""
    d = delivered_orders(s)
    late = (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("int")
    return d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.coalesce(F.sum(late), F.lit(0)).cast("bigint").alias("late_orders"),
        (F.coalesce(F.sum(late), F.lit(0)) / F.count(F.lit(1))).cast("double").alias("late_share"),
        mean("delivery_days").alias("avg_delivery_days"),
    )


def payment_type_mix(s: Tables) -> DataFrame:
    """Per payment type: payments, distinct orders, total value, mean installments."""
    p = drop_lineage(s["payments"])
    return p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        _money_sum("payment_value").alias("total_value"),
        mean("payment_installments").alias("avg_installments"),
    )


def normalized_zip(col: str) -> F.Column:
    """Zip prefix left-padded with '0' to five characters (longer ones kept)."""
    c = F.col(col)
    return F.when(F.length(c) < 5, F.lpad(c, 5, "0")).otherwise(c)


def zip_centroids(geolocation_dim: DataFrame) -> DataFrame:
    """Mean coordinates per five-digit zip prefix from plausible readings
    (lat in [-35, 6], lng in [-75, -33])."""
    g = geolocation_dim.where(
        F.col("geolocation_lat").between(-35.0, 6.0) & F.col("geolocation_lng").between(-75.0, -33.0)
    ).withColumn("zip_code_prefix", normalized_zip("geolocation_zip_code_prefix"))
    return g.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.count_distinct("geolocation_state").alias("states"),
    )


def repeat_customers(s: Tables) -> DataFrame:
    """Per person: accounts, orders, first and last purchase time."""
    orders = drop_lineage(s["orders"]).select("order_id", "customer_id", "order_purchase_timestamp")
    customers = drop_lineage(s["customers"]).select("customer_id", "customer_unique_id")
    return (
        orders.join(customers, "customer_id", "inner")
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("customer_id").alias("accounts"),
            F.count_distinct("order_id").alias("orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )


def top_sellers_by_state(s: Tables, k: int = 10) -> DataFrame:
    """The ``k`` sellers with most item revenue per seller state.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so a state with many sellers ships only its local
    top ``k`` from each task.
    """
    revenue = (
        drop_lineage(s["order_items"])
        .groupBy("seller_id")
        .agg(_money_sum("price").alias("item_revenue"))
    )
    sellers = drop_lineage(s["sellers"]).where(F.col("seller_state").isNotNull()).select("seller_id", "seller_state")
    ranked = lookup_join(revenue, sellers, "seller_id", how="inner")
    w = Window.partitionBy("seller_state").orderBy(F.col("item_revenue").desc(), F.col("seller_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("seller_state", F.col("rank").cast("int").alias("rank"), "seller_id", "item_revenue")
    )


def review_score_by_category(s: Tables) -> DataFrame:
    """Per English category: review-product pairs, mean score, share <= 2.

    Each review pairs once with each distinct product of its order's items;
    pairs are summed per product before the category lookup.
    """
    products_of_order = drop_lineage(s["order_items"]).select("order_id", "product_id").distinct()
    reviews = drop_lineage(s["reviews"]).select("order_id", "review_score")
    per_product = (
        reviews.join(products_of_order, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count("review_score").alias("_scored"),
            F.sum("review_score").alias("_sum"),
            F.sum((F.col("review_score") <= 2).cast("int")).alias("_low"),
        )
    )
    categories = dim_product(s).select("product_id", "product_category_name_english")
    joined = lookup_join(per_product, categories, "product_id")
    return joined.groupBy("product_category_name_english").agg(
        F.sum("_n").cast("bigint").alias("reviews"),
        F.try_divide(F.sum("_sum"), F.sum("_scored").cast("double")).alias("avg_score"),
        F.try_divide(F.sum("_low").cast("double"), F.sum("_n").cast("double")).alias("low_share"),
    )


def seller_delivery_sla(s: Tables) -> DataFrame:
    """Per seller: delivered orders it shipped in, how many arrived after the
    estimated date, that share, and mean days late among late ones.

    An order counts once per seller even with several of its items; orders
    are matched to sellers through distinct (order, seller) pairs, which are
    bounded by the item lines, before the per-seller aggregation.
    """
    orders = drop_lineage(s["orders"])
    delivered = orders.where(
        (F.lower(F.col("order_status")) == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"),
        elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("_days_late"),
    )
    pairs = drop_lineage(s["order_items"]).select("order_id", "seller_id").distinct()
    joined = pairs.join(delivered, "order_id", "inner")
    late = F.coalesce(F.col("_late"), F.lit(False))
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(late.cast("int")).cast("bigint").alias("late_orders"),
        (F.sum(late.cast("int")) / F.count(F.lit(1))).cast("double").alias("late_share"),
        F.try_divide(
            F.sum(F.when(late, F.col("_days_late"))).cast("double"), F.count(F.when(late, F.lit(1))).cast("double")
        ).alias("avg_days_late"),
    )


def customer_cohorts(s: Tables) -> DataFrame:
    """Retention by first-purchase month: for each person's cohort (month of
    their first purchase) and each later month offset, the persons who
    bought again in that month.

    First purchases are one aggregate per person; orders then join their
    person's cohort (one row per person, a unique key), and counting is a
    distinct aggregation per (cohort, offset).
    """
    orders = drop_lineage(s["orders"]).where(F.col("order_purchase_timestamp").isNotNull())
    customers = drop_lineage(s["customers"]).select("customer_id", "customer_unique_id")
    bought = orders.join(customers, "customer_id", "inner").select(
        "customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("_month")
    )
    first = bought.groupBy("customer_unique_id").agg(F.min("_month").alias("cohort_month"))
    return (
        bought.join(first, "customer_unique_id")
        .withColumn("month_offset", F.months_between("_month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count_distinct("customer_unique_id").alias("customers"))
    )
