"""Batches merged into stored tables: the split must not show."""

from __future__ import annotations

import pytest
from strata.operators.scd import new_versions, rows_of_keys, with_current
from strata.plans import jobs
from strata.plans import run as r
from strata.plans.contracts import CONTRACTS
from strata.plans.warehouse import conform_gold


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_new_versions_continue_the_history(spark):
    schema = "id string, version int, city string"
    history = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("b", 1, "x"), (None, 1, "x")], schema)
    # a: still NULL, then y. b: moved. NULL: sent again unchanged. c: new.
    batch = spark.createDataFrame([("a", 1, None), ("a", 2, "y"), ("b", 1, "y"), (None, 1, "x"), ("c", 1, "x")], schema)
    added = new_versions(history, batch, "id", ["city"])
    assert {tuple(x) for x in added.collect()} == {("a", 3, "y"), ("b", 2, "y"), ("c", 1, "x")}
    current = with_current(history.union(added), "id").where("is_current")
    assert {tuple(x)[:3] for x in current.collect()} == {("a", 3, "y"), ("b", 2, "y"), ("c", 1, "x"), (None, 1, "x")}


def test_merging_moves_only_rows_of_the_batch(spark):
    history = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1)], "id string, version int")
    batch = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "id string")
    found = rows_of_keys(history, batch, "id")
    assert sorted(map(tuple, found.collect()), key=repr) == [("a", 1), ("a", 2), (None, 1)]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.incremental_order_upsert, jobs.customer_address_history])
def test_any_split_gives_the_same_table(spark, odd, job):
    raw = {jobs.incremental_order_upsert: "shop_orders", jobs.customer_address_history: "shop_customers"}[job]
    size = spark.read.parquet(f"{odd}/{raw}.parquet").count()
    whole = rows_of(job(spark, odd))
    assert whole
    assert rows_of(job(spark, odd, batch_rows=size // 4 + 1)) == whole
    assert rows_of(job(spark, odd, batch_rows=size // 2)) == whole


def test_business_tables_hold_silver_and_marts(spark, odd):
    jobs.business_layer(spark, odd)
    layout = r.Layout(r.work_root(spark, "business_layer"))
    tables = r.business_tables(spark, layout)
    assert set(tables) == {*CONTRACTS, "sales", "revenue_mart", "kpi_summary"}
    assert tables["orders"].count() == jobs.order_year_month(spark, odd).count()
    assert rows_of(tables["revenue_mart"]) == rows_of(jobs.revenue_mart(spark, odd))
    assert rows_of(tables["kpi_summary"]) == rows_of(jobs.kpi_summary(spark, odd))


def test_missing_warehouse_column_is_an_error(spark):
    whole = spark.createDataFrame([("s", "c", "SP", 1)], "seller_id string, seller_city string, seller_state string, extra int")
    assert conform_gold({"dim_seller": whole})["dim_seller"].columns == ["seller_id", "seller_city", "seller_state"]
    with pytest.raises(ValueError):
        conform_gold({"dim_seller": whole.drop("seller_city")})
