"""Sources: a landed table whose schema drifts fails, naming the table; a good one reads in declared order.

The drifted tables below are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from footfall.schemas import SOURCE_SCHEMAS, SchemaMismatchError
from footfall.sources import SourceTables, read_source


def _landing(spark, sf001, table, change):
    folder = tempfile.mkdtemp(prefix="footfall-landing-")
    df = change(spark.read.parquet(f"{sf001}/{table}.parquet"))
    df.write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_changed_type_fails_naming_the_table(spark, sf001):
    folder = _landing(spark, sf001, "customer_scans", lambda df: df.withColumn("response", F.col("response").cast("string")))
    with pytest.raises(SchemaMismatchError) as err:
        read_source(spark, folder, "customer_scans")
    assert err.value.table == "customer_scans"
    assert "customer_scans" in str(err.value)


def test_missing_column_fails_naming_the_table(spark, sf001):
    folder = _landing(spark, sf001, "coupon", lambda df: df.drop("endDate"))
    with pytest.raises(SchemaMismatchError) as err:
        SourceTables(spark, folder)["coupon"]
    assert err.value.table == "coupon"


def test_good_table_reads_in_declared_order(spark, sf001):
    folder = _landing(spark, sf001, "retailers", lambda df: df.select(*reversed(df.columns)))
    df = read_source(spark, folder, "retailers")
    assert df.columns == SOURCE_SCHEMAS["retailers"].fieldNames()


def test_missing_optional_log_is_none(spark, sf001):
    assert SourceTables(spark, sf001).get("news_feed_activity") is None
