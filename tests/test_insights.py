"""Reports against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from strata.operators.rows import count_smaller
from strata.plans import insights
from strata.plans import jobs
from strata.plans import marketplace as m
from strata.plans.analytics import zip_centroids


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def silver(spark, data_root, request, tmp_path_factory):
    root = tmp_path_factory.mktemp("silver")
    tables = m.silver_tables(spark, f"{data_root}/{request.param}")
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in tables}


def check_pairs(items, found):
    baskets = defaultdict(set)
    for order, product in items:
        baskets[order].add(product)
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    got = {(r.product_a, r.product_b): r for r in found}
    assert {k: r.orders_together for k, r in got.items()} == pairs
    for (a, b), r in got.items():
        assert (r.orders_a, r.orders_b) == (single[a], single[b])
        assert r.lift == pytest.approx(r.orders_together * len(baskets) / (single[a] * single[b]))


def test_bought_together(silver):
    items = [(r.order_id, r.product_id) for r in silver["order_items"].collect()]
    check_pairs(items, insights.bought_together(silver).collect())


def test_large_basket_is_paired_in_slices(spark):
    items = [("big", f"p{i:03d}") for i in range(60)] * 2 + [(f"o{i}", p) for i in range(9) for p in ("p000", f"q{i}")]
    df = spark.createDataFrame(items, "order_id string, product_id string")
    check_pairs(items, insights.bought_together({"order_items": df}, basket_slice=7).collect())


def test_customer_segments(silver):
    person = {r.customer_id: r.customer_unique_id for r in silver["customers"].collect()}
    spent = defaultdict(Decimal)
    for r in silver["order_items"].collect():
        spent[r.order_id] += (r.price or 0) + (r.freight_value or 0)
    expected = defaultdict(lambda: [None, set(), Decimal(0)])
    for r in silver["orders"].collect():
        if r.customer_id in person:
            row = expected[person[r.customer_id]]
            row[0] = max((t for t in (row[0], r.order_purchase_timestamp) if t), default=None)
            if r.order_id not in row[1]:
                row[2] += spent[r.order_id]
            row[1].add(r.order_id)
    expected = {k: (t or dt.datetime.min, len(o), s) for k, (t, o, s) in expected.items()}
    found = insights.customer_segments(silver).collect()
    assert {r.customer_unique_id: (r.last_purchase or dt.datetime.min, r.orders, r.spent) for r in found} == expected
    for i, score in enumerate(("recency_score", "frequency_score", "value_score")):
        values = sorted(v[i] for v in expected.values())
        below = {v: k for k, v in reversed(list(enumerate(values)))}
        for r in found:
            assert r[score] == 1 + 5 * below[expected[r.customer_unique_id][i]] // len(found)


def test_count_smaller_with_ties_and_nulls(spark):
    values = [None, None, 3, 3, 3, -1, 7, *range(100, 400)]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    got = {r.v: r.below for r in count_smaller(df, "v", "below").collect()}
    assert got == {v: sum(x is not v and (v is not None) and (x is None or x < v) for x in values) for v in set(values)}


def letters_and_marks(text: str | None) -> set[str]:
    words, word = set(), ""
    for c in [*(text or ""), " "]:
        kind = unicodedata.category(c)[0]
        if kind == "L" or (kind == "M" and word):
            word += c
        elif word:
            words.add(word.lower())
            word = ""
    return words


def check_terms(reviews, found):
    expected = defaultdict(list)
    for title, message, score in reviews:
        for word in letters_and_marks(title) | letters_and_marks(message):
            expected[word].append(score)
    assert {r.word: r.reviews for r in found} == {w: len(s) for w, s in expected.items()}
    for r in found:
        scores = expected[r.word]
        assert r.avg_score == pytest.approx(sum(scores) / len(scores))
        assert r.low_share == pytest.approx(sum(s <= 2 for s in scores) / len(scores))


def test_review_terms(spark, silver):
    reviews = [(r.review_comment_title, r.review_comment_message, r.review_score) for r in silver["reviews"].collect()]
    check_terms(reviews, insights.review_terms(silver).collect())
    # Made up for the test: accents, loose marks, emoji, digits and a long text.
    odd = [("Só SÓ so", "so\r\nbom!", 1.0), ("bo", "m", 5.0), (None, None, 3.0), ("́a ée", "x1y\U0001f600z", 2.0), ("", "bom " * 50_000, 4.0)]
    df = spark.createDataFrame(odd, "review_comment_title string, review_comment_message string, review_score double")
    check_terms(odd, insights.review_terms({"reviews": df}).collect())


def test_gold_integrity_finds_planted_faults(spark, data_root):
    clean = {(r.table_name, r.column_name): r for r in jobs.gold_integrity(spark, f"{data_root}/sf0.001").collect()}
    assert len(clean) == 11 and not any(r.broken_rows for k, r in clean.items() if k != ("fact_reviews", "order_id"))
    day = dt.datetime(2024, 1, 1)
    gold = {
        "dim_customer": spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "customer_id string"),
        "dim_product": spark.createDataFrame([("p",)], "product_id string"),
        "dim_seller": spark.createDataFrame([("s",)], "seller_id string"),
        "dim_date": spark.createDataFrame([(day,)], "date timestamp_ntz"),
        "dim_customer_history": spark.createDataFrame([("a",), ("gone",)], "customer_id string"),
        "fact_reviews": spark.createDataFrame([("r", "o"), ("r", "x"), ("q", None)], "review_id string, order_id string"),
        "fact_sales": spark.createDataFrame(
            [("o", "a", "p", "s", day), ("o", "z", "p ", None, None), ("o", "z", "p", "S", day)],
            "order_id string, customer_id string, product_id string, seller_id string, order_purchase_timestamp timestamp_ntz",
        ),
    }
    got = {(r.table_name, r.column_name): (r.check_type, r.null_rows, r.broken_rows, r.broken_values) for r in insights.gold_integrity(gold).collect()}
    assert got == {
        ("dim_customer", "customer_id"): ("primary_key", 1, 2, 1),
        ("dim_product", "product_id"): ("primary_key", 0, 0, 0),
        ("dim_seller", "seller_id"): ("primary_key", 0, 0, 0),
        ("dim_date", "date"): ("primary_key", 0, 0, 0),
        ("fact_reviews", "review_id"): ("primary_key", 0, 2, 1),
        ("fact_sales", "customer_id"): ("reference", 0, 2, 1),
        ("fact_sales", "product_id"): ("reference", 0, 1, 1),
        ("fact_sales", "seller_id"): ("reference", 1, 1, 1),
        ("fact_sales", "order_purchase_timestamp"): ("reference", 1, 0, 0),
        ("dim_customer_history", "customer_id"): ("reference", 0, 1, 1),
        ("fact_reviews", "order_id"): ("reference", 1, 1, 1),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reject_trend(spark, data_root, folder):
    audit = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/run_audit.parquet").select("run_id", "start_time", "status").collect()]
    log = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/reject_log.parquet").select("run_id", "table_name", "reject_reason").collect()]
    counts, pairs = Counter(log), {r[1:] for r in log}
    start, good = {}, {r[0] for r in audit if r[2] == "SUCCESS"}
    for run, time, _ in audit:
        start[run] = min((t for t in (start.get(run), time) if t), default=None)
    runs = {r[0] for r in audit} | {r[0] for r in log}
    found = jobs.reject_trend(spark, f"{data_root}/{folder}").collect()
    assert len(found) == len(runs) * len(pairs) and sum(r.rejected_rows for r in found) == len(log)
    for r in found:
        pair = (r.table_name, r.reject_reason)
        assert (r.start_time, r.succeeded, r.rejected_rows) == (start.get(r.run_id), r.run_id in good, counts[(r.run_id, *pair)])
        earlier = [(start[x], x) for x in good if start[x] and r.start_time and (start[x], x) < (r.start_time, r.run_id)]
        assert r.change == (r.rejected_rows - counts[(max(earlier)[1], *pair)] if earlier else None)


def test_payment_reconciliation(silver):
    expected = defaultdict(lambda: [None, 0, 0, Decimal(0), Decimal(0), 0])
    for r in silver["orders"].collect():
        expected[r.order_id][0] = r.order_status
    for r in silver["order_items"].collect():
        row = expected[r.order_id]
        row[1] += 1
        row[3] += (r.price or 0) + (r.freight_value or 0)
        row[5] += (r.price is None) + (r.freight_value is None)
    for r in silver["payments"].collect():
        row = expected[r.order_id]
        row[2] += 1
        row[4] += r.payment_value or 0
        row[5] += r.payment_value is None
    found = insights.payment_reconciliation(silver).collect()
    assert {r.order_id: [r.order_status, r.item_lines, r.payments, r.owed, r.paid, r.unknown_amounts] for r in found} == expected
    assert len(found) == len(expected) and all(r.difference == r.paid - r.owed for r in found)


def test_shipping_distance(silver):
    where = {r.zip_code_prefix: (r.lat, r.lng) for r in zip_centroids(m.dim_geolocation(silver)).collect()}
    seller = {r.seller_id: r.seller_zip_code_prefix for r in silver["sellers"].collect()}
    customer = {r.customer_id: r.customer_zip_code_prefix for r in silver["customers"].collect()}
    order = {r.order_id: r.customer_id for r in silver["orders"].collect()}

    def kilometres(a, b):
        (p, q), (r, s) = (map(math.radians, where[z]) for z in (a, b))
        straight = math.dist((math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)), (math.cos(r) * math.cos(s), math.cos(r) * math.sin(s), math.sin(r)))
        return 6371 * 2 * math.asin(straight / 2)

    expected = Counter()
    for r in silver["order_items"].collect():
        zips = [z and z.rjust(5, "0") for z in (seller.get(r.seller_id), customer.get(order.get(r.order_id)))]
        distance = round(kilometres(*zips), 3) if all(z in where for z in zips) else None
        expected[(r.order_id, r.order_item_id, r.freight_value, *zips, distance)] += 1
    found = insights.shipping_distance(silver).collect()
    assert Counter((*r[:5], None if r.distance_km is None else round(r.distance_km, 3)) for r in found) == expected
    assert any(r.distance_km is None for r in found)
    assert all(r.distance_km == 0 for r in found if r.seller_zip == r.customer_zip and r.distance_km is not None)
