"""Keys and references between tables, checked by counting.

Values are counted first (combined map-side), so a value on a large share of
the rows is one row in every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMARY_KEY = "primary_key"
REFERENCE = "reference"


def check_column(
    table_name: str, df: DataFrame, column: str, referenced: DataFrame | None = None, referenced_column: str = ""
) -> DataFrame:
    """One row: table_name, column_name, check_type, null_rows, broken_rows
    and broken_values.

    Without ``referenced`` a value is broken if it stands on several rows, else
    if it does not stand in ``referenced_column``. NULLs are counted apart.
    """
    values = df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    if referenced is None:
        known = values.withColumn("_broken", F.col("_rows") > 1)
    else:
        there = referenced.select(F.col(referenced_column).alias("_value"), F.lit(True).alias("_there")).distinct()
        known = values.join(there, "_value", "left").withColumn("_broken", F.col("_there").isNull())
    broken = F.col("_broken") & F.col("_value").isNotNull()
    return known.agg(
        F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_rows"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(broken, F.col("_rows"))), F.lit(0)).alias("broken_rows"),
        F.count(F.when(broken, F.lit(1))).alias("broken_values"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(PRIMARY_KEY if referenced is None else REFERENCE).alias("check_type"),
        "null_rows",
        "broken_rows",
        "broken_values",
    )
