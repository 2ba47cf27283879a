"""Reports that relate orders, people, products and runs to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.integrity import check_column
from strata.operators.joins import fits_broadcast, frequent_keys, lookup_join
from strata.operators.lineage import drop_lineage
from strata.operators.rows import count_smaller
from strata.plans.analytics import normalized_zip, zip_centroids
from strata.plans.marketplace import HOT_KEY_SHARE, Tables, dim_geolocation, mean

MONEY = "decimal(28,2)"
# Products of one basket that a task pairs with the whole basket.
BASKET_SLICE = 1000
EARTH_RADIUS_KM = 6371.0
SCORES = 5


def bought_together(s: Tables, basket_slice: int = BASKET_SLICE) -> DataFrame:
    """Pairs of products that share a basket, and how much more often than by
    chance (lift).

    Large baskets are cut into slices: each product is in one slice, and meets
    the whole basket there, so the pairs of one order are made by many tasks.
    """
    baskets = drop_lineage(s["order_items"]).select("order_id", "product_id").distinct()
    slices = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / basket_slice).alias("_slices"))
    sliced = baskets.join(slices, "order_id")
    first = sliced.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "_slices").alias("_slice"))
    second = sliced.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1)).alias("_slice"))
    pairs = first.join(second, ["order_id", "_slice"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    # Baskets are distinct, so their rows per product are orders.
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    small = fits_broadcast(per_product)
    for side in ("a", "b"):
        renamed = per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = lookup_join(pairs, renamed, f"product_{side}", how="inner", small=small)
    orders = slices.count()
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def customer_segments(s: Tables) -> DataFrame:
    """Every person's last purchase, orders and spending, each with a score
    from 1 to 5 by the share of persons below; equal values score the same."""
    items = drop_lineage(s["order_items"]).groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0))).alias("_spent")
    )
    orders = drop_lineage(s["orders"]).select("order_id", "customer_id", "order_purchase_timestamp")
    people = drop_lineage(s["customers"]).select("customer_id", "customer_unique_id")
    persons = (
        orders.join(people, "customer_id")
        .join(items, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("_spent"), F.lit(0)).cast(MONEY).alias("spent"),
        )
        .checkpoint(eager=True)
    )
    total, out = persons.count(), persons
    for column, score in (("last_purchase", "recency_score"), ("orders", "frequency_score"), ("spent", "value_score")):
        below = count_smaller(persons, column, "_below").withColumnRenamed(column, "_value")
        below = F.broadcast(below) if fits_broadcast(below) else below
        out = out.join(below, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")
        out = out.withColumn(score, (1 + F.floor(SCORES * F.col("_below") / total)).cast("int")).drop("_below")
    return out


def review_terms(s: Tables) -> DataFrame:
    """Every word of review titles and messages with the number of reviews
    that hold it, their mean score and the share of low ones."""

    def words(column: str) -> Column:
        found = F.regexp_extract_all(F.col(column), F.lit(r"(\p{L}[\p{L}\p{M}]*+)"), F.lit(1))
        return F.transform(F.coalesce(found, F.array().cast("array<string>")), F.lower)

    reviews = drop_lineage(s["reviews"])
    both = F.array_union(words("review_comment_title"), words("review_comment_message"))
    return (
        reviews.select("review_score", F.explode(both).alias("word"))
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            mean("review_score").alias("avg_score"),
            (F.count(F.when(F.col("review_score") <= 2, F.lit(1))) / F.count(F.lit(1))).alias("low_share"),
        )
    )


def gold_integrity(gold: Tables) -> DataFrame:
    """One row per key and reference of the star schema: how many rows and
    values break it."""
    keys = {"dim_customer": "customer_id", "dim_product": "product_id", "dim_seller": "seller_id", "dim_date": "date", "fact_reviews": "review_id"}
    references = [
        ("fact_sales", "customer_id", "dim_customer", "customer_id"),
        ("fact_sales", "product_id", "dim_product", "product_id"),
        ("fact_sales", "seller_id", "dim_seller", "seller_id"),
        ("fact_sales", "order_purchase_timestamp", "dim_date", "date"),
        ("dim_customer_history", "customer_id", "dim_customer", "customer_id"),
        ("fact_reviews", "order_id", "fact_sales", "order_id"),
    ]
    checks = [check_column(table, gold[table], column) for table, column in keys.items()]
    checks += [check_column(t, gold[t], c, gold[other], key) for t, c, other, key in references]
    out = checks[0]
    for check in checks[1:]:
        out = out.unionByName(check)
    return out


def reject_trend(audit: DataFrame, rejects: DataFrame) -> DataFrame:
    """Rejected rows of every run by table and reason, also where there were
    none, and the change since the latest earlier run that succeeded.

    ``audit`` may hold several records of a run, or none. A run without a start
    time has no place among the others, so no change is given for it.
    """
    pair = ["table_name", "reject_reason"]
    counts = rejects.groupBy("run_id", *pair).agg(F.count(F.lit(1)).alias("rejected_rows"))
    records = audit.groupBy("run_id").agg(
        F.min("start_time").alias("start_time"), F.coalesce(F.bool_or(F.col("status") == "SUCCESS"), F.lit(False)).alias("succeeded")
    )
    runs = records.join(counts.select("run_id").distinct(), "run_id", "full")
    # As many pairs as there are tables and checks, however many rows.
    pairs = counts.select(*pair).distinct().agg(F.collect_list(F.struct(*pair)).alias("_pairs")).first()["_pairs"]
    known = F.array(*(F.struct(*(F.lit(v).alias(c) for c, v in zip(pair, p))) for p in pairs)).cast("array<struct<table_name:string,reject_reason:string>>")
    grid = runs.select("run_id", "start_time", F.coalesce("succeeded", F.lit(False)).alias("succeeded"), F.explode(known).alias("_pair"))
    grid = grid.select("run_id", "start_time", "succeeded", "_pair.*").join(counts, ["run_id", *pair], "left")
    grid = grid.withColumn("rejected_rows", F.coalesce("rejected_rows", F.lit(0)))
    timed = F.col("start_time").isNotNull()
    earlier = Window.partitionBy(*pair, timed).orderBy("start_time", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    good = F.last(F.when(F.col("succeeded"), F.col("rejected_rows")), ignorenulls=True).over(earlier)
    change = F.when(timed, F.col("rejected_rows") - good).alias("change")
    return grid.select("run_id", "start_time", "succeeded", *pair, "rejected_rows", change)


def payment_reconciliation(s: Tables) -> DataFrame:
    """What every order's items and freight cost against what was paid.

    Orders, items and payments are stacked and summed in one aggregation, so
    neither side multiplies the other and no order is missed.
    """
    empty = {
        "order_status": F.lit(None).cast("string"),
        "item_lines": F.lit(0),
        "payments": F.lit(0),
        "owed": F.lit(0).cast(MONEY),
        "paid": F.lit(0).cast(MONEY),
        "unknown_amounts": F.lit(0),
    }

    def side(table: str, **columns: Column) -> DataFrame:
        return drop_lineage(s[table]).select("order_id", *(value.alias(name) for name, value in (empty | columns).items()))

    def amount(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast(MONEY)

    def unknown(*columns: str) -> Column:
        return sum(F.col(c).isNull().cast("int") for c in columns)

    stacked = (
        side("orders", order_status=F.col("order_status"))
        .unionByName(
            side(
                "order_items",
                item_lines=F.lit(1),
                owed=(amount("price") + amount("freight_value")).cast(MONEY),
                unknown_amounts=unknown("price", "freight_value"),
            )
        )
        .unionByName(side("payments", payments=F.lit(1), paid=amount("payment_value"), unknown_amounts=unknown("payment_value")))
    )
    sums = stacked.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"),
        F.sum("item_lines").alias("item_lines"),
        F.sum("payments").alias("payments"),
        F.sum("owed").cast(MONEY).alias("owed"),
        F.sum("paid").cast(MONEY).alias("paid"),
        F.sum("unknown_amounts").alias("unknown_amounts"),
    )
    difference = (F.col("paid") - F.col("owed")).cast(MONEY).alias("difference")
    return sums.select("order_id", "order_status", "item_lines", "payments", "owed", "paid", difference, "unknown_amounts")


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Distance on a sphere between two points given in degrees."""
    half_lat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    half_lng = F.sin(F.radians(F.col(lng_b) - F.col(lng_a)) / 2)
    chord = half_lat * half_lat + (F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))) * (half_lng * half_lng)
    # Rounding may lift the chord of opposite points above 1; NULL stays NULL.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, F.lit(1.0)).otherwise(chord)))


def shipping_distance(s: Tables) -> DataFrame:
    """Distance from seller to customer for every order item.

    Zip centroids are attached to sellers and to orders first, so the item
    lines are joined twice only.
    """
    centroids = zip_centroids(dim_geolocation(s)).select("zip_code_prefix", "lat", "lng")
    small = fits_broadcast(centroids)

    def located(df: DataFrame, zip_column: str, side: str) -> DataFrame:
        df = df.withColumn("zip_code_prefix", normalized_zip(zip_column)).drop(zip_column)
        df = lookup_join(df, centroids, "zip_code_prefix", small=small)
        return df.withColumnsRenamed({"zip_code_prefix": f"{side}_zip", "lat": f"_{side}_lat", "lng": f"_{side}_lng"})

    sellers = located(drop_lineage(s["sellers"]).select("seller_id", "seller_zip_code_prefix"), "seller_zip_code_prefix", "seller")
    customers = drop_lineage(s["customers"]).select("customer_id", "customer_zip_code_prefix")
    orders = drop_lineage(s["orders"]).select("order_id", "customer_id").join(customers, "customer_id").drop("customer_id")
    orders = located(orders, "customer_zip_code_prefix", "customer")
    items = drop_lineage(s["order_items"]).select("order_id", "order_item_id", "seller_id", "freight_value")
    lines = lookup_join(items, sellers, "seller_id", hot_keys=lambda: frequent_keys(items, "seller_id", HOT_KEY_SHARE), salt_from=["order_id", "order_item_id"])
    distance = great_circle_km("_seller_lat", "_seller_lng", "_customer_lat", "_customer_lng").alias("distance_km")
    return lines.join(orders, "order_id", "left").select("order_id", "order_item_id", "freight_value", "seller_zip", "customer_zip", distance)
