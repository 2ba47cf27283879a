"""Text cleaning expressions: missing-value tokens and whitespace stripping.

Everything here returns a native Column expression, so it runs inside
whole-stage codegen with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that CSV and XML exports use for "no value". A cell exactly equal to
# one of these (no trimming, case-sensitive) is read as NULL; these are the
# default missing-value tokens of the pandas CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters Python's str.strip() removes: ASCII whitespace, the
# information separators U+001C-U+001F, NEL, no-break space and the Unicode
# space separators, line and paragraph separators.
WHITESPACE = (
    " \t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal, with non-printable characters
    written as unicode escapes."""
    out = []
    for ch in text:
        if ch in "'\\":
            out.append("\\" + ch)
        elif ch.isprintable() and not ch.isspace() or ch == " ":
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_TOKEN_LIST = ", ".join(sql_string(t) for t in MISSING_TOKENS)
_WHITESPACE_SQL = sql_string(WHITESPACE)


def null_if_missing(col: Column | str) -> Column:
    """NULL where the value is exactly a missing-value token, else the value.

    Built as one SQL expression, so a wide table costs one call per column
    to plan instead of one per token.
    """
    if isinstance(col, str):
        c = sql_name(col)
        return F.expr(f"CASE WHEN {c} IN ({_TOKEN_LIST}) THEN CAST(NULL AS STRING) ELSE {c} END")
    return F.when(col.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def strip_sql(expr: str) -> str:
    """SQL text of ``strip`` applied to the SQL expression ``expr``."""
    return f"btrim({expr}, {_WHITESPACE_SQL})"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing whitespace (the full Unicode set above).

    NULL stays NULL and '' stays ''. Spark's ``trim`` only removes spaces,
    so ``btrim`` with an explicit character set is used instead.
    """
    if isinstance(col, str):
        return F.expr(strip_sql(sql_name(col)))
    return F.btrim(col, F.lit(WHITESPACE))
