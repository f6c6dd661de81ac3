"""Streaming jobs: the final tables equal the batch results, however the rows arrive.

The scan log of the smallest landing is cut into files delivered one per
micro-batch, in shuffled order, with extra copies of some rows placed in
other files than their originals.  Each stream is stopped after half of the
files, the rest arrive, and the stream is restarted from its checkpoint.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall import jobs
from footfall.plans import engagement as E
from footfall.plans import scan_features as SF
from footfall.plans.retailers import retailer_dimension
from footfall.plans.scans import clean_scans
from footfall.settings import DEFAULT_END_DATE

FILES = 6


def _same(got: DataFrame, want: DataFrame) -> None:
    got = got.select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def _deliveries(spark, table: DataFrame, seed: int) -> list[DataFrame]:
    """The rows of ``table`` plus copies of about a fifth of them, cut into shuffled files."""
    copies = table.sample(fraction=0.2, seed=seed)
    rows = table.unionByName(copies).withColumn("__file", F.floor(F.rand(seed) * FILES).cast("int"))
    return [rows.where(F.col("__file") == i).drop("__file") for i in range(FILES)]


def _land(parts: list[DataFrame], folder: str, name: str, first: int = 0) -> None:
    for i, part in enumerate(parts, start=first):
        pq.write_table(part.toArrow(), os.path.join(folder, f"{name}-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def scan_files(spark, sf001):
    scans = spark.read.parquet(f"{sf001}/customer_scans.parquet")
    return _deliveries(spark, scans, seed=7)


@pytest.fixture(scope="module")
def dimension(spark, sf001):
    return retailer_dimension(
        spark.read.parquet(f"{sf001}/retailers.parquet"), spark.read.parquet(f"{sf001}/categories.parquet")
    )


def _batch_clean(spark, parts, dimension):
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return clean_scans(rows, dimension, end_date=DEFAULT_END_DATE)


def _run_in_two_parts(job, parts, name, check_first=None):
    """Deliver the first half of the files, run; deliver the rest, run again from the checkpoint."""
    folder = tempfile.mkdtemp(prefix="footfall-stream-")
    half = len(parts) // 2
    _land(parts[:half], folder, name)
    first = job(folder)
    if check_first:
        check_first(first, parts[:half])
    _land(parts[half:], folder, name, first=half)
    return job(folder)


def test_scan_outcomes_match_batch_after_restart(spark, sf001, scan_files, dimension):
    def job(folder):
        return jobs.streaming_scan_outcomes(spark, sf001, source_folder=folder, max_files_per_trigger=1)

    def check_first(first, delivered):
        _same(first, SF.scan_outcomes(_batch_clean(spark, delivered, dimension)))

    final = _run_in_two_parts(job, scan_files, "scans", check_first)
    _same(final, SF.scan_outcomes(_batch_clean(spark, scan_files, dimension)))


def test_scan_features_match_batch_after_restart(spark, sf001, scan_files, dimension):
    def job(folder):
        return jobs.streaming_scan_features(spark, sf001, source_folder=folder, max_files_per_trigger=2)

    final = _run_in_two_parts(job, scan_files, "scans")
    want = SF.scan_features(_batch_clean(spark, scan_files, dimension), dimension)
    assert final.columns == list(SF.SCAN_FEATURE_COLUMNS)
    _same(final, want)


def test_daily_mall_scans_count_every_delivery(spark, sf001, scan_files, dimension):
    def job(folder):
        return jobs.streaming_daily_mall_scans(spark, sf001, source_folder=folder, max_files_per_trigger=1)

    final = _run_in_two_parts(job, scan_files, "scans")
    clean = _batch_clean(spark, scan_files, dimension)
    want = clean.groupBy("mallId", "Date").agg(
        F.count(F.lit(1)).alias("keptScans"),
        F.count_if(F.col("response").isin(1, 3, 5)).alias("acceptedScans"),
    )
    _same(final, want)
    assert final.where(F.col("mallId").isNull()).groupBy("Date").count().where("count > 1").count() == 0


def test_click_counts_match_batch_after_restart(spark, sf001):
    clicks = spark.read.parquet(f"{sf001}/notification_click.parquet")
    parts = _deliveries(spark, clicks, seed=11)

    def job(folder):
        return jobs.streaming_click_counts(spark, sf001, source_folder=folder, max_files_per_trigger=1)

    final = _run_in_two_parts(job, parts, "clicks")
    every = parts[0]
    for p in parts[1:]:
        every = every.unionByName(p)
    _same(final, E.notification_features(every))


def test_shopping_interval_matches_batch_after_restart(spark, sf001, scan_files, dimension):
    def job(folder):
        return jobs.streaming_shopping_interval(spark, sf001, source_folder=folder, max_files_per_trigger=1)

    final = _run_in_two_parts(job, scan_files, "scans")
    _same(final, SF.shopping_interval(_batch_clean(spark, scan_files, dimension)))


def test_a_scan_that_comes_again_replaces_its_row(spark, sf001, scan_files):
    folder = tempfile.mkdtemp(prefix="footfall-stream-")
    _land(scan_files[:1], folder, "scans")
    first = {r["id"]: r for r in jobs.streaming_clean_scan_upsert(spark, sf001, source_folder=folder).collect()}
    reviewed = scan_files[0].where("response = 0").withColumn("response", F.lit(3))
    _land([reviewed], folder, "scans", first=1)
    second = {r["id"]: r for r in jobs.streaming_clean_scan_upsert(spark, sf001, source_folder=folder).collect()}
    assert set(first) == set(second) and {r["response"] for r in first.values()} > {0}
    assert all(r["response"] == (first[i]["response"] or 3) for i, r in second.items())
