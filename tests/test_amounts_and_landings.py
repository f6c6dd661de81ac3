"""Bill amounts of every spelling, landings of part files, replaced logs and emptied snapshots.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.operators.core import exact_median_by
from footfall.schemas import SOURCE_SCHEMAS
from footfall.sources import TableTarget

END = dt.date(2022, 8, 17)


def _scan(i, customer, bill, day=dt.date(2022, 6, 3)):
    return (i, customer, "1", 1, bill, 1, dt.datetime.combine(day, dt.time(10)))


def _write(spark, folder, scans, files=1):
    schema = SOURCE_SCHEMAS["customer_scans"]
    order = ["id", "customerId", "retailerId", "mallId", "billTotal", "response", "createdAt"]
    rows = [dict(zip(order, s)) for s in scans]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)
    df.repartition(files).write.mode("overwrite").parquet(f"{folder}/customer_scans.parquet")
    for name, row in (("retailers", [(1, "Shop", 1, "[5]")]), ("categories", [(5, "Food")])):
        spark.createDataFrame(row, _in_order(name)).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _in_order(name):
    names = {"retailers": ["id", "retailerName", "mallId", "retailerCategoryId"], "categories": ["id", "categoryName"]}[name]
    return ", ".join(f"{n} {SOURCE_SCHEMAS[name][n].dataType.simpleString()}" for n in names)


def test_totals_agree_with_amounts_of_any_spelling(spark, tmp_path):
    bills = ["123456789012345.5", "1e15", "12.5d", "7", "", None]
    folder = _write(spark, tmp_path, [_scan(i, i, b) for i, b in enumerate(bills)])
    want = {0: 123456789012345.5, 1: 1e15, 2: 12.5, 3: 7.0, 4: 0.0, 5: 0.0}
    clean = {r["customerId"]: r["scan_amount_proc"] for r in jobs.clean_scans(spark, folder).collect()}
    assert clean == want
    for job in (jobs.scan_spend, jobs.scan_features, jobs.streaming_scan_features):
        assert {r["customerId"]: r["totalScanAmount"] for r in job(spark, folder).collect()} == want


@pytest.mark.parametrize("bill", ["1e30", "abc", "NaN"])
def test_amounts_that_cannot_be_summed_fail_the_job(spark, tmp_path, bill):
    with pytest.raises(Exception, match="non-numeric billTotal"):
        jobs.clean_scans(spark, _write(spark, tmp_path, [_scan(1, 1, bill)])).collect()


def test_streams_read_part_files_and_notice_replaced_logs(spark, tmp_path):
    scans = [_scan(i, i % 5, "2.50") for i in range(40)]
    folder = _write(spark, tmp_path, scans, files=4)

    def counts(job):
        return {r["customerId"]: r["scanCount"] for r in job(spark, folder).collect()}

    assert counts(jobs.streaming_scan_outcomes) == counts(jobs.scan_outcomes) == {c: 8 for c in range(5)}
    _write(spark, tmp_path, scans[:10], files=2)
    assert counts(jobs.streaming_scan_outcomes) == {c: 2 for c in range(5)}


def test_snapshot_without_rows_replaces_its_partition(spark, tmp_path):
    target = TableTarget(path=str(tmp_path / "out"))
    june, july = dt.date(2022, 6, 30), dt.date(2022, 7, 31)
    folder = _write(spark, tmp_path / "a", [_scan(1, 1, "1")])
    assert jobs.scan_outcome_snapshots(spark, folder, snapshot_dates=[june, july], target=target).count() == 2
    folder = _write(spark, tmp_path / "b", [_scan(1, 1, "1", dt.date(2022, 7, 5))])
    assert jobs.scan_outcome_snapshots(spark, folder, snapshot_dates=[june], target=target).count() == 0
    assert [r["snapshotDate"] for r in target.read(spark).select(F.col("snapshotDate").cast("date")).collect()] == [july]


def test_median_of_a_hot_key_with_one_common_value(spark):
    rows = spark.range(3000).select(F.lit("hot").alias("k"), F.when(F.col("id") < 2000, 5.0).otherwise(F.col("id")).alias("v"))
    even = spark.createDataFrame([("even", 1.0), ("even", 2.0), ("even", 4.0), ("even", 9.0), ("none", None)], "k string, v double")
    got = {r["k"]: r["median"] for r in exact_median_by(rows.unionByName(even), "k", "v").collect()}
    assert got == {"hot": 5.0, "even": 3.0}
