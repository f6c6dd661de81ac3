"""Point-in-time scan features against the batch scan features run once per snapshot cutoff."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.plans.history import month_ends, scan_outcome_snapshots
from footfall.plans.retailers import retailer_dimension
from footfall.plans.scan_features import SCAN_FEATURE_COLUMNS, scan_features
from footfall.plans.scans import clean_scans
from footfall.plans.snapshots import scan_feature_snapshots
from footfall.sources import SourceTables


@pytest.mark.parametrize("landing", ["sf0.001", "odd"])
def test_snapshots_match_batch_features_cut_at_each_date(spark, landing):
    src = SourceTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], landing))
    dim = retailer_dimension(src["retailers"], src["categories"])
    snaps = month_ends(dt.date(2021, 3, 31), dt.date(2022, 8, 31))[::4]
    clean = clean_scans(src["customer_scans"], dim, end_date=snaps[-1])
    got = scan_feature_snapshots(clean, dim, snaps)
    want = None
    for s in snaps:
        part = scan_features(clean.where(F.col("Date") <= F.lit(s)), dim).select(
            F.lit(s).alias("snapshotDate"), *SCAN_FEATURE_COLUMNS
        )
        want = part if want is None else want.unionByName(part)
    assert got.columns == ["snapshotDate", *SCAN_FEATURE_COLUMNS]
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_last_snapshot_is_the_scan_block(spark, sf001):
    snaps = jobs.scan_feature_snapshots(spark, sf001)
    last = snaps.where(F.col("snapshotDate") == F.lit(dt.date(2022, 8, 17))).drop("snapshotDate")
    block = jobs.scan_features(spark, sf001)
    assert last.exceptAll(block).count() == 0 and block.exceptAll(last).count() == 0
    assert snaps.select("snapshotDate").distinct().count() == 20


def test_rows_are_repeated_for_the_dates_after_all_shuffles(spark, sf001):
    """What is shuffled mustn't grow with the number of snapshots."""
    plan = jobs.scan_feature_snapshots(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("explode(filter(") == 1
    assert plan.index("explode(filter(") < plan.index("Exchange")


def test_outcome_snapshots_keep_to_the_given_number_of_tasks(spark, sf001):
    """Fewer tasks would each have to sort the rows of too many customers for all dates."""
    clean = jobs.clean_scans(spark, sf001)
    rows = scan_outcome_snapshots(clean, month_ends(dt.date(2022, 1, 31), dt.date(2022, 8, 17)), partitions=5)
    assert rows.rdd.getNumPartitions() == 5
