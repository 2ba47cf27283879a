"""Demand of the coming weeks, from the item lines sold so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.plans.marketplace import Tables

# Weeks of sales that a forecast rests on: enough to even out a category's weekly
# chance, and half a year, so that old habits fade.
HISTORY_WEEKS = 26


def demand_forecast(s: Tables, first_day: dt.date, weeks: int = 8, history: int = HISTORY_WEEKS) -> DataFrame:
    """Item lines expected per product category in each of the ``weeks`` from
    ``first_day``. Orders bought from that day on play no part.

    A category alone sells too little to show its own trend. It is therefore
    expected to keep its share of all sales, and these to follow the straight
    line through their last ``history`` weeks.
    """
    orders = s["orders"].where(F.col("order_purchase_timestamp") < F.lit(first_day).cast("timestamp_ntz"))
    day = F.to_date("order_purchase_timestamp")
    dated = orders.select("order_id", F.floor(F.datediff(day, F.lit(first_day)) / 7).alias("week"))
    lines = s["order_items"].select("order_id", "product_id").join(dated, "order_id")
    lines = lookup_join(lines, s["products"].select("product_id", "product_category_name"), "product_id")
    recent = F.col("week") >= -history
    sold = lines.groupBy("product_category_name", F.when(recent, F.col("week")).alias("week")).agg(F.count(F.lit(1)).alias("lines"))
    # From here on there is a row per category and week at most.
    sold = sold.checkpoint(eager=True)

    started = sold.agg(F.min("week").alias("first"))
    grid = started.where("first is not null").select(F.explode(F.sequence("first", F.lit(-1).cast("long"))).alias("week"))
    totals = grid.join(sold.where("week is not null").groupBy("week").agg(F.sum("lines").alias("lines")), "week", "left")
    totals = totals.select(F.col("week").cast("double").alias("week"), F.coalesce("lines", F.lit(0)).cast("double").alias("lines"))
    trend = totals.agg(
        F.sum("lines").alias("all"), F.avg("lines").alias("level"), F.avg("week").alias("middle"), F.coalesce(F.regr_slope("lines", "week"), F.lit(0.0)).alias("slope")
    )
    coming = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead")
    total = F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * (F.col("ahead") - F.col("middle")))
    expected = trend.select("all", "level", "middle", "slope", coming).select("ahead", (total / F.col("all")).alias("per_line"))

    shares = sold.groupBy("product_category_name").agg(F.coalesce(F.sum(F.when(F.col("week").isNotNull(), F.col("lines"))), F.lit(0)).alias("lines"))
    shares = shares.select("product_category_name", "lines", coming)
    return shares.join(F.broadcast(expected), "ahead").select(
        "product_category_name",
        F.date_add(F.lit(first_day), F.col("ahead") * 7).alias("week_start"),
        F.coalesce(F.col("lines") * F.col("per_line"), F.lit(0.0)).alias("expected_lines"),
    )
