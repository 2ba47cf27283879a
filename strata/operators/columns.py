"""Column naming and schema conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def standard_name(name: str) -> str:
    """Trim, lower-case and turn each inner space into '_'."""
    return name.strip().lower().replace(" ", "_")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard form.

    Raises ``ValueError`` when two columns would get the same name, instead
    of silently producing an ambiguous frame.
    """
    names = [standard_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    if names == df.columns:
        return df
    return df.toDF(*names)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared names, order and types.

    A declared column missing from ``df`` is an error rather than a NULL
    column; extra columns are dropped. Values are cast, not re-parsed, so
    callers must type text columns first.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing declared columns: {', '.join(missing)}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
