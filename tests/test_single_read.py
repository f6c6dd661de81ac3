"""The scan features read and shuffle the log once, and copies and hot days count as in the separate aggregates."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from footfall import jobs
from footfall.plans.scan_features import accepted_pairs, features_from_aggregates, scan_days, scan_features


def test_the_log_is_read_once(spark, sf001):
    features = jobs.scan_features(spark, sf001)
    features.collect()
    plan = features._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet.*customer_scans", plan)) == 1
    assert "ReusedExchange" in plan


def test_copies_count_as_in_the_separate_aggregates(spark):
    """Made-up scans: a day of 20,000 deliveries of 7 scans, copies elsewhere, blank amounts and no customer."""
    hot = spark.range(20_000).select((F.col("id") % 7).alias("id"), F.lit(1).alias("customerId"))
    rest = spark.range(100, 400).select((F.col("id") - F.col("id") % 3).alias("id"), (F.col("id") / 3 % 9).cast("int").alias("customerId"))
    lone = spark.range(500, 510).select("id", F.lit(None).cast("int").alias("customerId"))
    i = F.col("id")
    scans = hot.unionByName(rest).unionByName(lone).select(
        i, F.col("customerId").cast("bigint"), (i % 6).cast("int").alias("response"), (i % 5).alias("retailerId"), (i % 2).alias("mallId"),
        F.when(i % 4 > 0, (i / 8).cast("string")).alias("billTotal"),
        F.timestamp_add("DAY", (i % 50).cast("int"), F.lit(dt.datetime(2022, 3, 5, 23, 59)).cast("timestamp_ntz")).alias("createdAt"),
    ).withColumn("Date", F.to_date("createdAt"))
    shops = [(0, "a", "1,2", "food"), (1, "b", "2", "toys"), (2, "a", "1", "food"), (3, "c", None, None), (4, "d", "3", "toys")]
    dimension = spark.createDataFrame(shops, "retailerId long, retailerName string, retailerCategoryId string, retailerCategory string")
    apart = features_from_aggregates(scan_days(scans), accepted_pairs(scans), dimension)
    got, want = (sorted(map(tuple, df.collect()), key=str) for df in (scan_features(scans, dimension), apart))
    assert got == want and len(got) == 9
