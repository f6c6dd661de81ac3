"""Estimates against exact brute-force answers over the same kept scans, within their stated error."""

from __future__ import annotations

import bisect
import math
import os
from collections import defaultdict

import pytest

from footfall import jobs
from footfall.plans.reference_sql import SHARED, SQL_DIR
from footfall.settings import DEFAULT_END_DATE
from tests.compare import duckdb_connection

LANDINGS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=LANDINGS)
def landing(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return path, duckdb_connection(path)


def _exact(con, select: str):
    shared = (SQL_DIR / f"{SHARED}.sql").read_text().replace("$end_date", DEFAULT_END_DATE.isoformat())
    return con.sql(shared + select).fetchall()


def test_distinct_scanners_within_error(spark, landing):
    path, con = landing
    exact = {
        (m, month): n
        for m, month, n in _exact(
            con,
            """SELECT mallId, CAST(date_trunc('month', "Date") AS DATE), count(DISTINCT customerId)
               FROM clean WHERE mallId IS NOT NULL GROUP BY ALL""",
        )
    }
    got = {(r["mallId"], r["month"]): r["approxCustomers"] for r in jobs.approx_mall_scanners(spark, path).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        # relative standard deviation 1%: allow four deviations, and one customer on tiny counts
        assert abs(got[key] - n) <= max(1.0, 0.04 * n), (key, got[key], n)


def test_bill_quantiles_within_rank_error(spark, landing):
    path, con = landing
    values = defaultdict(list)
    for mall, amount in _exact(
        con, "SELECT mallId, scan_amount_proc FROM clean WHERE response IN (1, 3, 5) AND mallId IS NOT NULL"
    ):
        values[mall].append(amount)
    got = {r["mallId"]: r for r in jobs.approx_bill_quantiles(spark, path).collect()}
    assert set(got) == set(values)
    for mall, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[mall]
        assert row["acceptedScans"] == n
        slack = n / 10_000 + 1
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo, hi = bisect.bisect_left(vs, v) + 1, bisect.bisect_right(vs, v)
            target = math.ceil(q * n)
            assert lo <= hi, (mall, v)
            assert lo - slack <= target <= hi + slack, (mall, q, v, target, lo, hi)
            exact = vs[max(math.ceil(q * n), 1) - 1]
            assert abs(v - exact) <= 0.05 * abs(exact), (mall, q, v, exact)
