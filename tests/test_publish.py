"""Published tables: partitioned snapshots, partial reruns and the quarantine table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.sources import TableTarget, replace_table
from footfall.sources.sinks import standby_path


def _target(name: str) -> TableTarget:
    return TableTarget(path=os.path.join(tempfile.mkdtemp(prefix="footfall-publish-"), name))


def test_rerunning_one_snapshot_replaces_only_its_partition(spark, sf001):
    target = _target("scanOutcomeSnapshots")
    first = jobs.scan_outcome_snapshots(spark, sf001, target=target)
    before = {(r["snapshotDate"], r["n"]) for r in first.groupBy("snapshotDate").agg(F.count("*").alias("n")).collect()}
    folders = sorted(p for p in os.listdir(target.path) if p.startswith("snapshotDate="))
    assert len(folders) == len(before) > 1

    one = dt.date(2022, 6, 30)
    rerun = jobs.scan_outcome_snapshots(spark, sf001, snapshot_dates=[one], target=target)
    assert {r["snapshotDate"] for r in rerun.select("snapshotDate").distinct().collect()} == {one}
    after_all = target.read(spark).withColumn("snapshotDate", F.col("snapshotDate").cast("date"))
    after = {(r["snapshotDate"], r["n"]) for r in after_all.groupBy("snapshotDate").agg(F.count("*").alias("n")).collect()}
    assert after == before
    assert sorted(p for p in os.listdir(target.path) if p.startswith("snapshotDate=")) == folders


def test_quarantine_is_written_to_its_own_table(spark, sf001):
    target = _target("scanQuarantine")
    rows = jobs.scan_quarantine(spark, sf001, target=target)
    written = spark.read.parquet(target.path)
    assert written.count() == rows.count() > 0
    assert "reason" in written.columns


def test_failed_replacement_leaves_the_old_rows(spark):
    target = _target("table")
    replace_table(spark.range(5), target)
    broken = spark.range(8).select(F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error(F.lit("broken row"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="broken row"):
        replace_table(broken, target)
    assert target.read(spark).count() == 5
    replace_table(target.read(spark).where("id > 2"), target)
    assert sorted(r[0] for r in target.read(spark).collect()) == [3, 4]
    assert spark.read.parquet(standby_path(target)).count() == 5


def test_scores_after_snapshots_in_one_session(spark, sf001):
    jobs.scan_outcome_snapshots(spark, sf001, target=_target("snapshots"))
    scores = jobs.scan_rejection_model(spark, sf001)
    assert scores.where("rejectProbability NOT BETWEEN 0 AND 1 OR rejectProbability IS NULL").isEmpty() and not scores.isEmpty()
