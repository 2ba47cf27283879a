"""Relational sources and the CSV bulk loader.

Tables are read whole, keeping database types, optionally in parallel
ranges of a numeric column (bounds come from one MIN/MAX query pushed to
the database). Databases give no row order, so the ordinal, where needed,
is built from declared columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_number
from strata.sinks.writers import read_jdbc, write_jdbc
from strata.sources.files import read_csv
from strata.sources.tables import ORD, declared_ordinal


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    ordinal_columns: Sequence[str] = (),
    quote: str = '"',
) -> DataFrame:
    """``SELECT *`` of a table, in ``num_partitions`` ranges if a numeric
    ``partition_column`` is given (NULLs go to the first range). ``quote``
    is the database's identifier quote, used in the bounds query."""
    props = dict(properties or {})
    if partition_column:
        col = f"{quote}{partition_column}{quote}"
        bounds = read_jdbc(spark, url, f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}) b", props).first()
        if bounds is not None and bounds[0] is not None:
            df = (
                spark.read.options(**props)
                .option("preferTimestampNTZ", "true")
                .jdbc(
                    url,
                    table,
                    column=partition_column,
                    lowerBound=int(bounds[0]),
                    upperBound=int(bounds[1]) + 1,
                    numPartitions=num_partitions,
                )
            )
        else:
            df = read_jdbc(spark, url, table, props)
    else:
        df = read_jdbc(spark, url, table, props)
    if ordinal_columns:
        df = df.withColumn(ORD, declared_ordinal(*ordinal_columns))
    return df


def quoted_name(spark: SparkSession, url: str, name: str) -> str:
    """``name`` as the database at ``url`` quotes identifiers."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(name)


def text_key_predicates(heads: list[tuple[str | None, int]], column: str, head: str, parts: int) -> list[str]:
    """Conditions that split a table into at most about ``parts`` pieces of
    like size. ``heads`` holds the first characters of the key and their rows;
    every head is in one condition, so each row is read once."""
    share = sum(n for _, n in heads) / max(parts, 1)
    pieces, room = [], 0.0
    for text, rows in sorted(heads, key=lambda h: (h[0] is None, h[0])):
        if text is None:
            pieces.append(f"{column} IS NULL")
            continue
        if room <= 0 or not pieces:
            pieces.append([])
            room = share
        pieces[-1].append("'" + text.replace("'", "''") + "'")
        room -= rows
    return [p if isinstance(p, str) else f"{head} IN ({', '.join(p)})" for p in pieces]


def read_by_text_key(
    spark: SparkSession, url: str, table: str, key: str, parts: int = 16, properties: dict | None = None, head_chars: int = 2
) -> DataFrame:
    """A whole table through several connections, split by a text column.

    The database counts its rows by the key's first ``head_chars`` characters
    (few values, whatever the size of the table). Equality on them holds under
    any collation, unlike ranges of text.
    """
    column = quoted_name(spark, url, key)
    # Large text types can't be grouped, short ones can.
    head = f"CAST(SUBSTR({column}, 1, {head_chars}) AS CHAR({head_chars}))"
    counts = read_jdbc(spark, url, f"(SELECT h, COUNT(*) AS n FROM (SELECT {head} AS h FROM {table}) k GROUP BY h) c", properties)
    found = [(row[0], int(row[1])) for row in counts.collect()]
    if len(found) < 2:
        return read_jdbc(spark, url, table, properties)
    reader = spark.read.option("preferTimestampNTZ", "true")
    return reader.jdbc(url, table, predicates=text_key_predicates(found, column, head, parts), properties=dict(properties or {}))


def count_in_database(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> tuple[int, dict[str, int]]:
    """Rows of a table and non-NULL values of each column, counted by the
    database: one row crosses the connection."""
    columns = read_jdbc(spark, url, table, properties).columns
    counts = ", ".join(f"COUNT({quoted_name(spark, url, c)}) AS c{i}" for i, c in enumerate(columns))
    row = read_jdbc(spark, url, f"(SELECT COUNT(*) AS n, {counts} FROM {table}) c", properties).first()
    return int(row[0]), {c: int(n) for c, n in zip(columns, row[1:])}


def csv_to_jdbc(
    spark: SparkSession,
    csv_paths: str | list[str],
    url: str,
    table: str,
    doubles: Sequence[str] = (),
    properties: dict | None = None,
) -> int:
    """Load a CSV export into ``table``, replacing it; returns rows loaded.

    Read as ``read_csv`` does (missing tokens NULL, text kept byte for
    byte); the listed columns are parsed as double.
    """
    df = read_csv(spark, csv_paths).drop(ORD)
    df = df.withColumns({c: parse_number(F.col(c), "double") for c in doubles if c in df.columns})
    return write_jdbc(df, url, table, properties)
