"""Hot groups: one customer-day or one scan delivered many times gives exact results.

The scans below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter

from pyspark.sql import functions as F

from footfall.operators.core import exact_median_by
from footfall.plans.history import GAP_ROWS_PER_CHUNK, scan_gap_series
from footfall.plans.scan_features import scan_days

HOT = 2 * GAP_ROWS_PER_CHUNK + 7


def _scans(spark):
    """Customer 1 has a hot day (HOT rows, all copies of 3 scan ids); customer 2 a few ordinary days."""
    hot = spark.range(HOT).select(
        F.lit(1).cast("bigint").alias("customerId"),
        F.lit(dt.date(2022, 3, 5)).alias("Date"),
        (F.col("id") % 3 + 100).alias("id"),
        F.lit(1).alias("response"),
        F.lit(dt.datetime(2022, 3, 5, 10, 0)).cast("timestamp_ntz").alias("createdAt"),
    )
    rows = [
        (1, dt.date(2022, 3, 1), 1, 3), (1, dt.date(2022, 3, 9), 2, 5), (1, dt.date(2022, 3, 9), 3, 2),
        (2, dt.date(2022, 1, 1), 4, 1), (2, dt.date(2022, 1, 1), 4, 1), (2, dt.date(2022, 1, 4), 5, 5),
    ]
    small = spark.createDataFrame(
        [(c, d, i, r, dt.datetime.combine(d, dt.time(9))) for c, d, i, r in rows],
        "customerId bigint, Date date, id bigint, response int, createdAt timestamp_ntz",
    )
    return hot.unionByName(small)


def test_gap_series_rows_match_brute_force(spark):
    scans = _scans(spark)
    got = Counter(tuple(r) for r in scan_gap_series(scans).collect())
    accepted = sorted(
        (r["customerId"], r["Date"]) for r in scans.where(F.col("response").isin(1, 3, 5)).collect()
    )
    want, last = Counter(), {}
    for cust, day in accepted:
        prev = last.get(cust)
        want[(cust, day, 0 if prev is None else (day - prev).days)] += 1
        last[cust] = day
    assert got == want
    assert sum(got.values()) == len(accepted)


def test_scan_days_counts_a_hot_day_exactly(spark):
    days = {(r["customerId"], r["Date"]): r for r in scan_days(_scans(spark)).collect()}
    hot = days[(1, dt.date(2022, 3, 5))]
    assert hot["scans"] == HOT and hot["distinctScans"] == 3 and hot["directSuccess"] == HOT
    assert days[(2, dt.date(2022, 1, 1))]["scans"] == 2 and days[(2, dt.date(2022, 1, 1))]["distinctScans"] == 1


def test_exact_median_matches_brute_force(spark):
    """Made-up values: a hot group of 60,001, a tied group, an even group, singletons and NULLs."""
    rng = random.Random(5)
    groups = {
        1: [rng.random() * 1000 for _ in range(60_001)],
        2: [3.0] * 500 + [7.0] * 499 + [1.0] * 10,
        3: [rng.randint(0, 20) / 4 for _ in range(1_000)],
        4: [2.5],
        5: [1.0, 9.0],
    }
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [(4, None), (6, None)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r["k"]: r["median"] for r in exact_median_by(df, "k", "v", accuracy=1_000).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        assert got[k] == statistics.median(vs), k
