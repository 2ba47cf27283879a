"""The whole model on a hand-made marketplace of a few rows.

The rows cover exact repeats, key conflicts, critical NULLs, padding, an
unparseable price and timestamp, fan-out over payments, an unsold product
and seller, and a customer without orders. Expected values follow from the
rules of each step and were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import marketplace as m
from strata.plans.contracts import CONTRACTS
from strata.sources.tables import ORD

TABLES = {
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
        [
            ("c1", "u1", "01001", " sao paulo ", "SP"),
            ("c1", "u1", "01001", " sao paulo ", "SP"),
            ("c2", "u2", "20001", "rio", "RJ"),
            ("c2", "u2", "20001", "niteroi", "RJ"),
            ("c3", "u3", "30001", None, "MG"),
            ("c4", "u4", "40001", "salvador", "BA"),
        ],
    ),
    "orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string",
        [
            ("o1", "c1", "delivered", "2018-01-01 10:00:00", None, None, "2018-01-04 09:00:00", None),
            ("o2", "c1", "delivered", "2018-02-01 12:00:00", None, None, "2018-02-01 11:00:00", None),
            ("o3", "c2", "canceled", "2018-04-15 08:30:00", None, None, None, None),
            ("o4", "c3", "delivered", "2018-07-01 00:00:00", None, None, "2018-07-02 00:00:00", None),
            ("o5", "c1", "shipped", "not a date", None, None, None, None),
        ],
    ),
    "order_items": (
        "order_id string, order_item_id string, product_id string, seller_id string, price string, freight_value string",
        [
            ("o1", "1", "p1", "s1", "100.00", "10.00"),
            ("o1", "2", "p2", "s1", "50.00", "5.00"),
            ("o2", "1", "p1", "s2", "abc", "10.00"),
            ("o4", "1", "p2", "s2", "20.00", "2.00"),
            ("o5", "1", "p1", "s1", "30.00", "3.00"),
            ("o5", "2", "p1", "s1", None, "3.00"),
        ],
    ),
    "payments": (
        "order_id string, payment_sequential bigint, payment_type string, payment_value double",
        [("o1", 1, "card", 100.0), ("o1", 2, "voucher", 65.0), ("o2", 1, "card", 10.0), ("o4", 1, "card", 22.0)],
    ),
    "reviews": (
        "review_id string, order_id string, review_score double, review_creation_date string, review_answer_timestamp string",
        [
            ("r1", "o1", 5.0, None, None),
            ("r2", "o2", 3.0, None, None),
            ("r2", "o4", 1.0, None, None),
            ("r3", "o3", None, None, None),
        ],
    ),
    "products": (
        "product_id string, product_category_name string, product_weight_g string, product_length_cm string, "
        "product_height_cm string, product_width_cm string",
        [("p1", "moveis", "1", "2", "3", "4"), ("p2", None, None, None, None, None), ("p3", "livros", "bad", None, None, None)],
    ),
    "translation": (
        "product_category_name string, product_category_name_english string",
        [("moveis", "furniture")],
    ),
    "sellers": (
        "seller_id string, seller_city string, seller_state string",
        [("s1", "campinas", "SP"), ("s2", "curitiba", "PR"), ("s3", "recife", "PE")],
    ),
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, geolocation_city string, geolocation_state string",
        [
            ("01001", "-23.55", "-46.63", "sao paulo", "SP"),
            ("01001", "-23.55", "-46.63", "sao paulo", "SP"),
            ("01001", "-23.55", "-46.63", "sao paulo ", "SP"),
            ("20001", None, "-43.20", "rio", "RJ"),
        ],
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    raw = {}
    for name, (schema, rows) in TABLES.items():
        df = spark.createDataFrame(rows, schema)
        df = df.withColumn(ORD, F.struct(F.lit(name).alias("f"), F.monotonically_increasing_id().alias("r")))
        raw[name] = df.coalesce(1)
    results = m.validate_all(m.bronze(raw, "test", dt.datetime(2024, 1, 1)))
    silver = m.silver({n: r.valid for n, r in results.items()})
    rows = m.business_rows(m.sales_dataset(silver))
    return results, silver, rows, m.gold_tables(silver, rows)


def test_rejects(model):
    results = model[0]
    counts = {r.table_name: r for r in m.validation_counts(results).collect()}
    got = {n: (c.duplicates, c.nulls, c.duplicate_pk, c.valid_rows) for n, c in counts.items()}
    assert got["customers"] == (1, 1, 2, 3)
    assert got["order_items"] == (0, 1, 0, 5)
    assert got["reviews"] == (0, 1, 2, 2)
    assert got["geolocation"] == (1, 1, 0, 2)
    assert sum(r.rejects.count() for r in results.values()) == 10


def test_sales_rows_and_windows(model):
    rows = model[2]
    got = sorted(
        (r.order_id, r.product_id, r.payment_type, r.total_sale, r.delivery_days, r.customer_order_rank, r.running_customer_sales)
        for r in rows.collect()
    )
    assert got == sorted(
        [
            ("o1", "p1", "card", Decimal("110.00"), 2, 1, Decimal("110.00")),
            ("o1", "p1", "voucher", Decimal("110.00"), 2, 2, Decimal("220.00")),
            ("o1", "p2", "card", Decimal("55.00"), 2, 3, Decimal("275.00")),
            ("o1", "p2", "voucher", Decimal("55.00"), 2, 4, Decimal("330.00")),
            ("o2", "p1", "card", None, -1, 5, None),
            ("o3", None, None, None, None, 1, None),
            ("o4", "p2", "card", Decimal("22.00"), 1, 1, Decimal("22.00")),
            ("o5", "p1", None, Decimal("33.00"), None, 6, Decimal("363.00")),
        ]
    )


def test_gold(model):
    gold = model[3]
    counts = {n: df.count() for n, df in gold.items()}
    assert counts == {
        "dim_customer": 3,
        "dim_customer_history": 8,
        "dim_product": 3,
        "dim_seller": 3,
        "dim_geolocation": 1,
        "dim_date": 5,
        "fact_sales": 8,
        "fact_reviews": 2,
        "revenue_mart": 2,
        "kpi_summary": 1,
    }
    assert sum(counts.values()) == 36
    mart = {r.customer_state: (r.total_orders, r.total_revenue, r.average_order_value) for r in gold["revenue_mart"].collect()}
    assert mart["SP"] == (6, Decimal("363.00"), pytest.approx(72.6))
    assert mart["RJ"] == (1, Decimal("0.00"), None)
    k = gold["kpi_summary"].first()
    assert (k.total_customers, k.total_orders, k.total_products, k.total_sellers) == (3, 5, 2, 2)
    assert k.total_revenue == Decimal("385.00")
    assert k.average_order_value == pytest.approx(385 / 6)
    assert k.average_review_score == pytest.approx(4.6)
    hist = gold["dim_customer_history"].where("customer_id = 'c1'").orderBy("version").collect()
    assert [r.is_current for r in hist] == [False, False, False, False, True, True]
    dates = gold["dim_date"].orderBy(F.col("date").asc_nulls_last()).first()
    assert (dates.month_name, dates.weekday, dates.quarter) == ("January", "Monday", 1)
    dim_c = {r.customer_id: r.customer_city for r in gold["dim_customer"].collect()}
    assert dim_c == {"c1": "sao paulo", "c2": "rio", "c3": None}
    english = {r.product_id: r.product_category_name_english for r in gold["dim_product"].collect()}
    assert english == {"p1": "furniture", "p2": None, "p3": None}


def test_contract_keys_exist():
    for c in CONTRACTS.values():
        assert set(c.key) <= set(c.critical)


def test_sales_with_salted_joins_equal_broadcast(spark, model, monkeypatch):
    from strata.operators import joins

    silver, rows = model[1], model[2]
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(m, "HOT_KEY_SHARE", 0.2)
    salted = m.sales_dataset(silver)
    cols = list(m.SALES_COLUMNS)
    assert sorted(map(tuple, salted.select(*cols).collect()), key=repr) == sorted(
        map(tuple, rows.select(*cols).collect()), key=repr
    )
