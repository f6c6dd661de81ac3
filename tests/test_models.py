"""Learned models: held-out accuracy, point-in-time history and segment recovery.

The planted scans and customers below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.plans import models as MD

CUSTOMERS = 300


@pytest.fixture(scope="module")
def planted_scans(spark):
    """Made-up kept scans: a blank bill is rejected 70% of the time, any other bill 15%."""
    n = 20_000
    rows = spark.range(n).select(
        F.col("id"),
        (F.col("id") % CUSTOMERS).alias("customerId"),
        (F.col("id") % 37 + 1).alias("retailerId"),
        F.date_add(F.lit(dt.date(2022, 1, 1)), (F.col("id") % 200).cast("int")).alias("Date"),
        (F.pmod(F.xxhash64("id", F.lit("bill")), F.lit(4)) == 0).alias("__blank"),
        (F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(100))).alias("__draw"),
    )
    rejected = F.when(F.col("__blank"), F.col("__draw") < 70).otherwise(F.col("__draw") < 15)
    return rows.select(
        "id", "customerId", "retailerId", "Date",
        F.when(rejected, F.lit(2)).otherwise(F.lit(1)).cast("int").alias("response"),
        F.to_timestamp_ntz(F.concat(F.col("Date").cast("string"), F.lit(" 10:00:00"))).alias("createdAt"),
        F.when(F.col("__blank"), F.lit("")).otherwise(F.lit("25.0")).alias("billTotal"),
        F.when(F.col("__blank"), F.lit(0.0)).otherwise(F.lit(25.0)).alias("scan_amount_proc"),
    )


def test_rejection_model_beats_chance_on_held_out_scans(planted_scans):
    examples = MD.rejection_examples(planted_scans)
    scored = MD.score_scans(MD.fit_rejection_model(examples), examples)
    metrics = {r["split"]: r for r in MD.rejection_metrics(scored).collect()}
    holdout = metrics["holdout"]
    assert 0.15 * planted_scans.count() < holdout["scans"] < 0.25 * planted_scans.count()
    assert holdout["areaUnderROC"] > 0.7
    assert holdout["accuracy"] >= 1 - holdout["rejectRate"]


def test_history_uses_only_earlier_days(planted_scans):
    examples = MD.rejection_examples(planted_scans).where(F.col("customerId") == 5)
    got = {r["Date"]: r["customerPriorScans"] for r in examples.collect()}
    days = sorted(r["Date"] for r in planted_scans.where(F.col("customerId") == 5).collect())
    for day, value in got.items():
        earlier = sum(1 for d in days if d < day)
        assert value == pytest.approx(math.log1p(earlier))


def test_every_scan_id_is_scored_once(spark, sf01):
    scored = jobs.scan_rejection_model(spark, sf01)
    clean = jobs.clean_scans(spark, sf01)
    assert scored.count() == scored.select("id").distinct().count() == clean.select("id").distinct().count()
    pending = scored.where(F.col("split") == "pending")
    assert pending.where(F.col("label").isNotNull()).count() == 0
    metrics = {r["split"]: r for r in MD.rejection_metrics(scored).collect()}
    assert metrics["holdout"]["areaUnderROC"] > 0.52


def test_segments_recover_planted_groups(spark):
    """Made-up customers in three far-apart groups of behaviour."""
    centres = [(0.0, 0.0), (10.0, 10.0), (-10.0, 10.0)]
    rows = []
    for g, (x, y) in enumerate(centres):
        for i in range(40):
            jitter = ((i % 7) - 3) * 0.1
            rows.append((g * 100 + i, g, x + jitter, y - jitter))
    df = spark.createDataFrame(rows, "customerId long, grp int, a double, b double")
    inputs = df.select(
        "customerId", "grp",
        *[F.col("a").alias(c) if n % 2 == 0 else F.col("b").alias(c) for n, c in enumerate(MD.SEGMENT_FEATURES)],
    )
    out = MD.customer_segments(inputs.drop("grp"), k=3).join(df.select("customerId", "grp"), "customerId")
    pairs = out.select("grp", "segment").distinct().collect()
    assert len(pairs) == 3
    assert len({r["segment"] for r in pairs}) == 3


def test_segments_cover_registered_scanners(spark, sf01):
    seg = jobs.customer_segments(spark, sf01, k=4)
    features = jobs.scan_features(spark, sf01)
    users = spark.read.parquet(f"{sf01}/customer_user.parquet").select(F.col("id").alias("customerId"))
    want = features.join(users, "customerId", "left_semi").count()
    assert seg.count() == seg.select("customerId").distinct().count() == want
    assert seg.where((F.col("segment") < 0) | (F.col("segment") > 3)).count() == 0
    assert seg.where(F.col("distance") < 0).count() == 0
