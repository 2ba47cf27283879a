"""Lineage columns stamped on every Bronze and Silver row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("pipeline_name", "source_file", "load_timestamp")


def timestamp_literal(value: dt.datetime | str) -> F.Column:
    """A ``timestamp_ntz`` literal holding the given wall time exactly."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def add_lineage(
    df: DataFrame,
    pipeline_name: str,
    table_name: str,
    load_timestamp: dt.datetime | str,
    source_file: str | None = None,
) -> DataFrame:
    """Append ``pipeline_name``, ``source_file`` and ``load_timestamp``.

    ``source_file`` defaults to ``<table>.csv`` whatever the real format, so
    that downstream consumers see one naming scheme; pass it to override.
    The load time is a parameter, shared by every table of a run, rather
    than ``current_timestamp()``, which would differ between writes.
    """
    return df.withColumns(
        {
            "pipeline_name": F.lit(pipeline_name),
            "source_file": F.lit(source_file if source_file is not None else f"{table_name}.csv"),
            "load_timestamp": timestamp_literal(load_timestamp),
        }
    )


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop the lineage columns that are present; a no-op otherwise."""
    return df.drop(*[c for c in LINEAGE_COLUMNS if c in df.columns])
