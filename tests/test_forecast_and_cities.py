"""City spellings against plain Python, forecasts against what was sold."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.functions.text import WHITESPACE
from strata.plans import cities
from strata.plans import marketplace as m
from strata.plans.forecast import demand_forecast

FIRST_DAY = dt.date(2023, 7, 3)


def same_name(city):
    plain = "".join(" " if c in WHITESPACE else c for c in city.lower())
    plain = unicodedata.normalize("NFD", " ".join(p for p in plain.split(" ") if p))
    return "".join(c for c in plain if not unicodedata.category(c).startswith("M"))


def check_cities(s):
    groups = defaultdict(lambda: [Counter(), Counter()])
    for table, (city, state, count) in cities.PLACES.items():
        for r in s[table].select(city, state).collect():
            if r[0] and r[1]:
                spellings, rows = groups[r[1].upper(), same_name(r[0])]
                spellings[r[0]] += 1
                rows[count] += 1
    best = {k: min(c, key=lambda w: (-c[w], w)) for k, (c, _) in groups.items()}
    expected = sorted((k[0], best[k], len(c), *(n[x] for x in cities.COUNTS)) for k, (c, n) in groups.items())
    spellings = cities.city_spellings(s).checkpoint()
    assert sorted(tuple(r) for r in cities.unified_cities(spellings).drop("name").collect()) == expected
    unified = cities.with_one_spelling(s, spellings)
    for table, (city, state, _) in cities.PLACES.items():
        rows = [(r[0], r[1]) for r in s[table].select(city, state).collect()]
        new = [(best[t.upper(), same_name(c)], t.upper()) if c and t else (c, t) for c, t in rows]
        assert Counter(new) == Counter((r[0], r[1]) for r in unified[table].select(city, state).collect()), table
        assert unified[table].columns == s[table].columns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cities_of_the_exports(spark, data_root, folder):
    check_cities(m.silver_tables(spark, f"{data_root}/{folder}", tuple(cities.PLACES)))


def test_cities_with_odd_names(spark):
    # Made-up spellings: composed and decomposed accents, tabs, other states, gaps.
    names = ["São  João", "São João", "SAO\tJOAO", "sao joao", "sao joao", "saojoao", "", None]
    rows = [(n, t) for n in names for t in ("MG", "mg", "SP", None, "")]
    s = {t: spark.createDataFrame(rows if t != "sellers" else [], f"{c} string, {st} string") for t, (c, st, _) in cities.PLACES.items()}
    check_cities(s)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, data_root, folder):
    s = m.silver_tables(spark, f"{data_root}/{folder}", ("order_items", "orders", "products"))
    s = {n: df.checkpoint() for n, df in s.items()}
    lines = s["order_items"].join(s["orders"], "order_id").join(s["products"], "product_id", "left")
    week = F.floor(F.datediff("order_purchase_timestamp", F.lit(FIRST_DAY)) / 7)
    sold = Counter({(r[0], r[1]): r[2] for r in lines.groupBy("product_category_name", week).count().collect() if r[1] is not None})
    found = {(r.product_category_name, (r.week_start - FIRST_DAY).days // 7): r.expected_lines for r in demand_forecast(s, FIRST_DAY).collect()}
    assert set(found) == {(c, w) for c in {c for c, w in sold if w < 0} for w in range(8)}
    assert min(found.values()) >= 0
    ours = sum((v - sold[k]) ** 2 for k, v in found.items())
    repeated = sum((sold[c, -1] - sold[c, w]) ** 2 for c, w in found)
    assert ours <= 0.9 * repeated, ours / repeated


def test_forecast_ignores_later_orders(spark):
    # Made-up sales: one line a day of "a", one old line of "b", later ones of "c".
    days = [FIRST_DAY - dt.timedelta(days=d) for d in range(-30, 70)]
    orders = [(str(i), dt.datetime.combine(d, dt.time(12))) for i, d in enumerate(days)] + [("old", dt.datetime(2020, 1, 1)), ("none", None)]
    items = [(o, "c" if t and t.date() >= FIRST_DAY else "b" if o == "old" else "a") for o, t in orders] + [("missing", "d"), ("1000", "a")]
    s = {
        "orders": spark.createDataFrame(orders, "order_id string, order_purchase_timestamp timestamp_ntz"),
        "order_items": spark.createDataFrame(items, "order_id string, product_id string"),
        "products": spark.createDataFrame([(c, c) for c in "abcd"], "product_id string, product_category_name string"),
    }
    early = {**s, "orders": s["orders"].where(F.col("order_purchase_timestamp") < F.lit(FIRST_DAY))}
    found = sorted(tuple(r) for r in demand_forecast(s, FIRST_DAY).collect())
    assert found == sorted(tuple(r) for r in demand_forecast(early, FIRST_DAY).collect())
    assert {(c, v) for c, _, v in found if c == "b"} == {("b", 0.0)} and len(found) == 16
    assert demand_forecast({**s, "order_items": s["order_items"].limit(0)}, FIRST_DAY).count() == 0
