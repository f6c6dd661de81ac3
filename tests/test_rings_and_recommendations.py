"""Receipt rings, credited visits and shop recommendations against direct computations.

All scans and contacts here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.plans.attribution import visit_attribution
from footfall.plans.receipt_rings import receipt_rings
from footfall.plans.recommendations import PRIORS, _likeliest, best_prior, retailer_recommendations

START = dt.datetime(2022, 1, 1)
END = dt.date(2022, 8, 17)


def _rings(links):
    """Ring, its size, direct links and rows per customer, by repeated relabelling."""
    near, rows = defaultdict(set), Counter()
    for a, b in links:
        near[a].add(b), near[b].add(a)
        rows[a] += 1
        rows[b] += 1
    ring = {c: c for c in near}
    while any(ring[b] < ring[a] for a in near for b in near[a]):
        ring = {a: min(ring[a], *(ring[b] for b in near[a])) for a in near}
    sizes = Counter(ring.values())
    return {(c, ring[c], sizes[ring[c]], len(near[c]), rows[c]) for c in near}


def test_rings_of_a_long_chain_a_hub_and_a_pair(spark):
    order = random.Random(3).sample(range(100, 160), 60)
    links = [*zip(order, order[1:]), *((7, n) for n in range(200, 260)), (7, 200), (200, 7), (2, 1)]
    reused = spark.createDataFrame(links, "customerId long, earlierCustomerId long")
    assert {tuple(r) for r in receipt_rings(reused).collect()} == _rings(links)
    assert receipt_rings(reused.where("false")).isEmpty()


@pytest.mark.parametrize("landing", ["sf01", "odd_dir"])
def test_rings_of_reused_receipts(spark, landing, request):
    folder = request.getfixturevalue(landing)
    links = [tuple(r) for r in jobs.reused_receipts(spark, folder).select("customerId", "earlierCustomerId").collect()]
    assert {tuple(r) for r in jobs.receipt_rings(spark, folder).collect()} == _rings(links)


def _scans(spark, rows):
    """Accepted scans from (id, customer, retailer, mall, time)."""
    scans = spark.createDataFrame(rows, "id long, customerId long, retailerId long, retailerMallId long, createdAt timestamp_ntz")
    return scans.withColumns({"Date": F.to_date("createdAt"), "response": F.lit(1), "scan_amount_proc": F.lit(2.0)})


def test_last_contact_before_each_visit(spark):
    hour = dt.timedelta(hours=1)
    visit = START + 240.5 * hour
    clean = _scans(spark, [(n, n, 1, 1, visit) for n in range(1, 8)] + [(1, 1, 1, 1, visit), (9, 1, 1, 1, visit + hour)])
    tap, play = (START + n * hour for n in (240.25, 239))
    contacts = {
        "tap": [(1, tap), (2, visit), (3, visit - 168 * hour), (4, visit - 168 * hour - dt.timedelta(microseconds=1)), (5, play), (None, tap)],
        "play": [(1, play), (5, play), (6, tap), (6, visit + hour), (8, tap)],
    }
    contacts = {name: spark.createDataFrame(rows, "customerId long, createdAt timestamp_ntz") for name, rows in contacts.items()}
    got = {tuple(r)[1:] for r in visit_attribution(clean, contacts).collect()}
    # Customer 1 and 3 tapped last, 5 and 6 played last; 2 tapped too late, 4 too early, 7 never.
    assert got == {("tap", 2, 2, 6.0), ("play", 2, 2, 4.0), ("none", 3, 3, 6.0)}


def _shoppers(spark, loyal):
    """Two years of shopping in 6 malls of 40 shops; loyal customers go to one mall only."""
    draw, rows = random.Random(11), []
    for customer in range(300):
        for _ in range(12):
            mall = customer % 6 if loyal else draw.randrange(6)
            shop = 100 * mall + min(int(draw.expovariate(0.1)), 39)
            rows.append((len(rows), customer, shop, mall, dt.datetime(2022, 8, 17) - dt.timedelta(days=draw.randrange(200))))
    return _scans(spark, rows)


def test_recommends_ten_new_shops_of_the_own_mall(spark):
    clean = _shoppers(spark, loyal=True)
    seen = {tuple(r) for r in clean.select("customerId", "retailerId").collect()}
    shops = defaultdict(list)
    for r in retailer_recommendations(clean, end_date=END).orderBy("customerId", "rank").collect():
        shops[r["customerId"]].append(r["retailerId"])
        assert r["rank"] == len(shops[r["customerId"]])
    assert len(shops) == 300 and all(len(set(s)) == 10 for s in shops.values())
    assert not seen & {(c, s) for c, found in shops.items() for s in found}
    assert all(s // 100 == c % 6 for c, found in shops.items() for s in found)


def test_later_scans_and_sentinels_change_nothing(spark):
    clean = _shoppers(spark, loyal=False)
    more = _scans(spark, [(9001, 5, 777, 1, dt.datetime(2022, 8, 18)), (9002, 5, 99999999, None, START), (9003, None, 778, 1, START)])
    want = {tuple(r) for r in retailer_recommendations(clean, end_date=END).collect()}
    assert {tuple(r) for r in retailer_recommendations(clean.unionByName(more), end_date=END).collect()} == want


def test_all_remaining_shops_where_fewer_than_ten_are_new(spark):
    clean = _scans(spark, [(n, 1 + n // 6, n, n % 2, START) for n in range(9)])
    got = retailer_recommendations(clean, end_date=END).groupBy("customerId").agg(F.sort_array(F.collect_list("retailerId"))).collect()
    assert {tuple(map(str, r)) for r in got} == {("1", "[6, 7, 8]"), ("2", "[0, 1, 2, 3, 4, 5]")}
    assert best_prior(clean.withColumnRenamed("retailerMallId", "mall").where("false"), end_date=END, horizon_days=60, wanted=10) == max(PRIORS)


def test_recommendations_keep_up_with_the_most_visited_shops(spark, sf01):
    folder = sf01.replace("sf0.01", "sf0.1")
    accepted = jobs.clean_scans(spark, folder, end_date=dt.date(2022, 10, 16)).where("response IN (1, 3, 5) AND retailerId < 99999998")
    seen, later, popular = defaultdict(set), defaultdict(set), Counter()
    for r in accepted.dropDuplicates(["id"]).select("customerId", "retailerId", (F.col("Date") > END).alias("later")).collect():
        (later if r["later"] else seen)[r["customerId"]].add(r["retailerId"])
        popular[r["retailerId"]] += not r["later"]
    known = {shop for shop, n in popular.items() if n}
    order = sorted(known, key=lambda shop: (-popular[shop], shop))
    offered = defaultdict(set)
    for r in jobs.retailer_recommendations(spark, folder).collect():
        offered[r["customerId"]].add(r["retailerId"])
    assert offered.keys() == seen.keys()
    tested = [c for c in seen if (later[c] & known) - seen[c]]
    plain = sum(not later[c].isdisjoint([s for s in order[: 10 + len(seen[c])] if s not in seen[c]][:10]) for c in tested)
    assert len(tested) >= 1000 and sum(not later[c].isdisjoint(offered[c]) for c in tested) >= 0.9 * plain


def test_shops_are_shuffled_once_for_all_priors(spark):
    visited = spark.createDataFrame([(1, 1, 5, 2), (2, 1, 6, 1)], "customerId long, mall long, retailerId long, visits long")
    plan = _likeliest(visited, PRIORS, 10)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
