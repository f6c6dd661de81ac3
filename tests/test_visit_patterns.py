"""Reused receipts, retailer pairs, coupon lift and return scores against direct computations.

All scans here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.plans import affinity, receipts, visit_lift

START = dt.datetime(2022, 1, 1)


def _scans(spark, rows):
    """Kept scans from (id, customer, retailer, hours after the start, amount, response)."""
    rows = [(i, c, r, START + dt.timedelta(hours=h), a, x) for i, c, r, h, a, x in rows]
    scans = spark.createDataFrame(rows, "id long, customerId long, retailerId long, createdAt timestamp_ntz, scan_amount_proc double, response int")
    return scans.withColumn("Date", F.to_date("createdAt"))


@pytest.mark.parametrize("seed, hours", [(1, 3.0), (2, 400.0), (3, 9000.0)])
def test_reused_receipts_of_one_busy_shop(spark, seed, hours):
    draw = random.Random(seed)
    rows = [(i, draw.choice([1, 1, 1, 2, 3]), draw.choice([7, 7, 7, 8, 99999999]), round(draw.uniform(0, hours), draw.choice([0, 2])),
             draw.choice([5.0, 5.0, 0.0]), draw.choice([1, 2])) for i in range(250)]
    got = {r["id"]: tuple(r) for r in receipts.reused_receipts(_scans(spark, rows + rows[:20])).collect()}
    want = {}
    ordered = sorted((r for r in rows if r[2] != 99999999 and r[4] > 0), key=lambda r: (r[3], r[0]))
    for n, (i, c, shop, h, a, x) in enumerate(ordered):
        others = [e for e in ordered[:n] if e[1] != c and e[2] == shop and h - e[3] <= 720]
        if others:
            e = others[-1]
            want[i] = (i, c, shop, START + dt.timedelta(hours=h), a, e[0], e[1], int(x == e[5] == 1))
    assert got == want and want


def test_pairs_of_ordinary_and_busy_trips(spark):
    trips = {(1, 0): range(1, 131), (1, 1): [1, 2], (2, 0): [2, 1, 200], (3, 0): [2], (4, 5): [300]}
    rows = [(i, c, r, 24 * d, 1.0, 1) for i, (c, d, r) in enumerate((c, d, r) for (c, d), shops in trips.items() for r in [*shops, *shops])]
    got = {(r["retailerA"], r["retailerB"]): tuple(r)[2:] for r in affinity.retailer_affinity(_scans(spark, rows)).collect()}
    single = Counter(r for shops in trips.values() for r in shops)
    pairs = Counter((a, b) for shops in trips.values() for a in shops for b in shops if a < b)
    assert got == {(a, b): (n, single[a], single[b], pytest.approx(n * 5 / single[a] / single[b])) for (a, b), n in pairs.items()}
    assert affinity.retailer_affinity(_scans(spark, rows[:0] or rows).where("false")).isEmpty()


def test_visits_around_every_day_of_two_months(spark):
    end = dt.date(2022, 12, 31)
    draw = random.Random(5)
    visits = {(c, d) for c in range(6) for d in draw.sample(range(100), 9)}
    redeemed = [(n, c, 1 + d % 2, START + dt.timedelta(days=d, hours=5)) for n, (c, d) in enumerate((c, d) for c in range(7) for d in range(20, 80))]
    coupons = spark.createDataFrame([(1, 1, None), (2, 1, None), (3, 2, None)], "id long, categorization int, endDate date")
    used = spark.createDataFrame([*redeemed, (990, 1, 3, START), (991, 1, 1, None)], "id long, customerId long, couponId long, couponRedeemDateTime timestamp_ntz")
    clean = _scans(spark, [(n, c, 1, 24 * d, 1.0, 2) for n, (c, d) in enumerate(visits)])
    got = {r["couponId"]: tuple(r)[1:4] for r in visit_lift.coupon_visit_lift(clean, used, coupons, end_date=end).collect()}
    want = {}
    for coupon in (1, 2):
        days = [(c, (t - START).days) for _, c, k, t in redeemed if k == coupon]
        want[coupon] = (len(days), *(sum(any((c, d + s * n) in visits for n in range(1, 8)) for c, d in days) for s in (-1, 1)))
    assert got == want


def _concordance(values, returned):
    """How often a customer who returned has the higher value than one who didn't; ties count half."""
    a, b = values[returned], np.sort(values[~returned])
    return (np.searchsorted(b, a, "left") + np.searchsorted(b, a, "right")).mean() / 2 / len(b)


def test_return_scores_rank_and_are_calibrated(spark, sf01):
    scores = jobs.customer_return_scores(spark, sf01).collect()
    later = jobs.clean_scans(spark, sf01, end_date=dt.date(2022, 10, 16)).where("Date > '2022-08-17'")
    back = {r[0] for r in later.select("customerId").distinct().collect()}
    returned = np.array([r["customerId"] in back for r in scores])
    chance, visits = (np.array([r[c] for r in scores], float) for c in ("returnProbability", "visitDays"))
    assert _concordance(chance, returned) > _concordance(visits, returned) and abs(chance.mean() - returned.mean()) < 0.1


def test_return_scores_without_a_past(spark):
    from footfall.plans.models import customer_return_scores

    clean = _scans(spark, [(1, 1, 1, 0, 1.0, 1), (2, 2, 1, 24 * 40, 1.0, 1)])
    got = customer_return_scores(clean, end_date=dt.date(2022, 1, 3)).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 0.5)]
