"""Activity snapshots against the activity table built from logs cut at each date."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.operators.as_of import totals_as_of
from footfall.plans import activity as A
from footfall.plans import activity_snapshots as AS
from footfall.plans.engagement import logged_as
from footfall.sources import SourceTables, TableTarget

DATES = [dt.date(2021, 1, 31), dt.date(2021, 11, 30), dt.date(2022, 8, 31), dt.date(2022, 12, 31)]


def _cut(tables, day):
    """The logs as they stood at the end of ``day``, under the names the activity table reads."""
    before = {n: t.where(F.to_date("createdAt") <= F.lit(day)) if "createdAt" in t.columns else t for n, t in tables.items()}
    for name, column in (("coupon_transactions", "couponRedeemDateTime"), ("reward_transactions", "rewardRedeemDateTime")):
        before[name] = before[name].withColumn(column, F.when(F.to_date(column) <= F.lit(day), F.col(column)))
    users = before["customer_user"]
    before["customer_user"] = users.withColumn("lastLogin", F.when(F.to_date("lastLogin") <= F.lit(day), F.col("lastLogin")))
    log = before["engagement_log"]
    before["notification_click"] = logged_as(log, "notification_click").withColumnRenamed("customerId", "userId")
    before["news_feed_activity"] = logged_as(log, "news_feed_activity").withColumnRenamed("customerId", "userId")
    for name in ("scan_win_transactions", "customer_gem_transactions", "customer_points_transactions", "transfer_delights"):
        before[name] = logged_as(log, name)
    return before


@pytest.mark.parametrize("landing", ["sf0.001", "odd"])
def test_each_snapshot_equals_the_activity_table_of_its_day(spark, landing):
    tables = SourceTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], landing)).load(jobs.SNAPSHOT_TABLES)
    got = AS.activity_snapshots(tables, DATES)
    got = {d: {r[1]: r[1:] for r in got.where(F.col("snapshotDate") == F.lit(d)).collect()} for d in DATES}
    for day in DATES:
        want = A.customer_activity(_cut(tables, day), end_date=day, as_of=day)
        assert want.columns == AS.activity_snapshots(tables, DATES).columns[1:]
        assert got[day] == {r[0]: tuple(r) for r in want.collect()}
    assert got[DATES[-1]]


def test_changes_bring_the_old_table_to_the_new_one(spark, sf01, tmp_path):
    old_date, new_date = dt.date(2022, 8, 10), dt.date(2022, 8, 17)
    target = TableTarget(path=str(tmp_path / "current"))
    changes = {r[0]: r for r in jobs.activity_changes(spark, sf01, old_date=old_date, new_date=new_date, target=target).collect()}
    snapshots = AS.activity_snapshots(SourceTables(spark, sf01).load(jobs.SNAPSHOT_TABLES), [old_date, new_date])
    old, new = ({r["customerId"]: r.asDict() for r in snapshots.where(F.col("snapshotDate") == F.lit(d)).collect()} for d in (old_date, new_date))
    skipped = {"customerId", "snapshotDate", "customerLifetime"}
    want = {c: [n for n in row if n not in skipped and old[c][n] != row[n]] for c, row in new.items() if c in old}
    assert {c: r["changedColumns"] for c, r in changes.items() if r["change"] == "changed"} == {c: names for c, names in want.items() if names}
    assert {c for c, r in changes.items() if r["change"] == "new"} == set(new) - set(old)
    assert set(old) <= set(new) and target.read(spark).count() == len(new)


def test_totals_stay_null_until_a_value_comes(spark):
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 5), dt.date(2022, 1, 9)]
    rows = [(1, dt.date(2021, 6, 1), 2, None), (1, days[1], None, 5), (2, dt.date(2022, 1, 6), 1, 1), (2, days[2], 1, None),
            (3, dt.date(2022, 1, 10), 1, 1), (None, days[0], 1, 1), (4, None, 1, 1)]
    got = totals_as_of(spark.createDataFrame(rows, "k long, Date date, a long, b long"), "k", days)
    assert {tuple(r) for r in got.collect()} == {
        (days[0], 1, 2, None), (days[1], 1, 2, 5), (days[2], 1, 2, 5), (days[2], 2, 2, 1),
    }


@pytest.mark.parametrize("dates", [DATES, DATES[:2]])
def test_rows_are_repeated_for_the_dates_after_all_shuffles(spark, sf001, dates):
    """What is shuffled mustn't grow with the number of dates."""
    tables = SourceTables(spark, sf001).load(jobs.SNAPSHOT_TABLES)
    plan = AS.activity_snapshots(tables, dates, partitions=2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("explode(filter(") == 1
    assert plan.index("explode(filter(") < plan.index("Exchange")


def test_customers_are_brought_together_once(spark, sf001):
    """Once a customer's rows are together, neither features by period nor the comparison of two dates may shuffle them again."""
    tables = SourceTables(spark, sf001).load(jobs.SNAPSHOT_TABLES)
    snapshots = AS.activity_snapshots(tables, DATES[:2], partitions=2)
    update = AS.activity_update(snapshots, *sorted(DATES[:2]))
    before, after = (df._jdf.queryExecution().executedPlan().toString() for df in (snapshots, update))
    assert not re.search(r"hashpartitioning\(customerId#\d+L?, __period#", before)
    assert before.count("Exchange hashpartitioning") == after.count("Exchange hashpartitioning")
