"""Required failures: missing sources, missing key columns, colliding names,
missing declared columns; and schema checks that only warn."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from strata.operators.columns import conform, standardize_columns
from strata.operators.quality import check_schema, key_conflicts, validate
from strata.plans import marketplace as m


def test_missing_source_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        m.extract_sources(spark, str(tmp_path), ("orders",))


def test_missing_key_column_is_an_error(spark):
    df = spark.createDataFrame([("a", ("f", 0))], "x string, _ord struct<f:string,r:bigint>")
    with pytest.raises(ValueError, match="key"):
        key_conflicts(df, ("customer_id",))
    with pytest.raises(ValueError, match="key"):
        validate(df, "t", key=("customer_id",))


def test_colliding_names_fail_and_standard_names_stay(spark):
    df = spark.createDataFrame([(1, 2)], "`Customer ID` int, customer_id int")
    with pytest.raises(ValueError, match="customer_id"):
        standardize_columns(df)
    ok = spark.createDataFrame([(1,)], "customer_id int")
    assert standardize_columns(ok).columns == ["customer_id"]
    spaced = spark.createDataFrame([(1, 2)], "` Customer Zip Code Prefix ` int, `CUSTOMER_STATE` int")
    assert standardize_columns(standardize_columns(spaced)).columns == ["customer_zip_code_prefix", "customer_state"]


def test_conform_requires_declared_columns(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    with pytest.raises(ValueError, match="b"):
        conform(spark.createDataFrame([(1,)], "a long"), schema)
    out = conform(spark.createDataFrame([(1, "x", 2.0)], "a long, b string, extra double"), schema)
    assert out.dtypes == [("a", "int"), ("b", "string")]


def test_schema_check_reports_only_missing(spark):
    tables = {"customers": spark.createDataFrame([("c", "n")], "customer_id string, note string")}
    rows = check_schema(spark, tables, {"customers": ("customer_id", "customer_state")}).collect()
    assert [tuple(r) for r in rows] == [("customers", "customer_state")]
