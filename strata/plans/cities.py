"""One spelling per city across customers, sellers and geolocation.

Case, accents and runs of white space never tell two cities of a state apart.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import WHITESPACE
from strata.operators.joins import fits_broadcast
from strata.plans.marketplace import Tables

# City and state column of each table, and the name its rows are counted under.
PLACES = {
    "customers": ("customer_city", "customer_state", "customers"),
    "sellers": ("seller_city", "seller_state", "sellers"),
    "geolocation": ("geolocation_city", "geolocation_state", "readings"),
}
COUNTS = [count for _, _, count in PLACES.values()]


def _decomposed(text: Column) -> Column:
    """Canonical decomposition, which Spark has no function for."""

    @F.pandas_udf("string")
    def decompose(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFD")

    return decompose(text)


def folded(city: str) -> Column:
    """What all spellings of a city name have in common."""
    spaced = F.translate(F.lower(city), WHITESPACE, " " * len(WHITESPACE))
    return F.regexp_replace(_decomposed(F.regexp_replace(spaced, " +", " ")), r"\p{M}", "")


def city_spellings(s: Tables) -> DataFrame:
    """Every spelling of every city with its rows in each table. Rows are
    counted first, so names are only folded once per spelling."""
    stacked = None
    for table, (city, state, count) in PLACES.items():
        numbers = [F.lit(int(c == count)).alias(c) for c in COUNTS]
        rows = s[table].where((F.col(city) != "") & (F.col(state) != "")).select(F.upper(state).alias("state"), F.col(city).alias("spelling"), *numbers)
        stacked = rows if stacked is None else stacked.unionByName(rows)
    counted = stacked.groupBy("state", "spelling").agg(*(F.sum(c).alias(c) for c in COUNTS))
    return counted.withColumn("name", folded("spelling"))


def unified_cities(spellings: DataFrame) -> DataFrame:
    """One row per city: its most frequent spelling (ties: the first by code
    point), the number of spellings, and its rows in each table."""
    rank = F.struct((-sum(F.col(c) for c in COUNTS)).alias("rows"), "spelling")
    return spellings.groupBy("state", "name").agg(
        F.min(rank)["spelling"].alias("city"), F.count(F.lit(1)).alias("spellings"), *(F.sum(c).alias(c) for c in COUNTS)
    )


def with_one_spelling(s: Tables, spellings: DataFrame) -> Tables:
    """The three tables with the chosen spelling of every city and its state in
    upper case. Rows that lack either stay as they are."""
    chosen = spellings.select("state", "name", "spelling").join(unified_cities(spellings).select("state", "name", "city"), ["state", "name"])
    chosen = chosen.select(F.col("state").alias("_state"), F.col("spelling").alias("_spelling"), F.col("city").alias("_city"))
    chosen = F.broadcast(chosen) if fits_broadcast(chosen) else chosen
    out = {}
    for table, (city, state, _) in PLACES.items():
        df = s[table]
        same = (F.upper(df[state]) == F.col("_state")) & (df[city] == F.col("_spelling"))
        new = {city: F.coalesce("_city", city), state: F.coalesce("_state", state)}
        out[table] = df.join(chosen, same, "left").select(*(new[c].alias(c) if c in new else F.col(c) for c in df.columns))
    return out
