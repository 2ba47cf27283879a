"""Strict text-to-type parsers.

Bad values become NULL instead of failing the job (Spark 4 runs with ANSI
mode, where a plain ``cast`` raises). Each parser first checks a pattern,
then uses ``try_cast``, so impossible dates or overflowing numbers are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import sql_name, sql_string, strip, strip_sql

# 'YYYY-MM-DD', or 'YYYY-MM-DD hh:mm:ss' with ' ' or 'T' between date and
# time, an optional fraction of up to six digits and an optional trailing 'Z'.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)Z?)?$"

# An optional minus sign, digits, and optionally a point followed by digits.
NUMBER_PATTERN = r"^-?\d+(?:\.\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(col: Column | str) -> Column:
    """Parse text into ``timestamp_ntz``; anything not matching is NULL.

    Surrounding whitespace is ignored. A trailing 'Z' keeps the same wall
    time (no zone shift). Values already typed as timestamps pass through.
    """
    if isinstance(col, str):
        return F.expr(_timestamp_sql(sql_name(col)))
    s = strip(_col(col).cast("string"))
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz")).otherwise(
        F.lit(None).cast("timestamp_ntz")
    )


def parse_number(col: Column | str, data_type: str = "double") -> Column:
    """Parse plain decimal text into ``data_type``; anything else is NULL.

    Decimal commas, exponents, 'NaN' and junk are rejected by the pattern.
    Casting to a decimal rounds half away from zero; values too large for
    the target type become NULL.
    """
    if isinstance(col, str):
        return F.expr(_number_sql(sql_name(col), data_type))
    c = _col(col)
    s = strip(c.cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(data_type)).otherwise(
        F.lit(None).cast(data_type)
    )


def _timestamp_sql(expr: str) -> str:
    s = strip_sql(f"CAST({expr} AS STRING)")
    # The cast reads every form that the pattern allows, and ignores the 'Z'.
    return f"CASE WHEN {s} RLIKE {sql_string(TIMESTAMP_PATTERN)} THEN try_cast({s} AS TIMESTAMP_NTZ) END"


def _number_sql(expr: str, data_type: str) -> str:
    s = strip_sql(f"CAST({expr} AS STRING)")
    return f"CASE WHEN {s} RLIKE {sql_string(NUMBER_PATTERN)} THEN try_cast({s} AS {data_type}) END"
