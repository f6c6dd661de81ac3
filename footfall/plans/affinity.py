"""Which retailers customers visit together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.core import broadcast_if_small, materialize
from footfall.plans.scans import is_accepted
from footfall.settings import CUSTOMER_KEY, NO_RETAILER_ID, PROMOTIONAL_RETAILER_ID

K = CUSTOMER_KEY

# Stands for the trip itself, as if it were a shop that every trip visits.
EVERY_TRIP = -(2**63)
# Trips to more retailers than this are spread over tasks, retailer by retailer.
BUSY_TRIP = 64


def _pairs(stops: DataFrame) -> DataFrame:
    """Each stop with every later one of its trip; the first is the trip itself and also pairs with itself."""
    others = F.when(F.col("nth") == 0, F.col("shops")).otherwise(F.slice("shops", F.col("nth") + 2, F.size("shops")))
    return stops.select(F.col("shop").alias("retailerA"), F.explode(others).alias("retailerB"))


def retailer_affinity(clean: DataFrame) -> DataFrame:
    """Per pair of retailers that share a trip: trips with both, with each, and the lift over chance.

    A trip is one customer's day of accepted scans; sentinel retailers and scans
    without a customer don't count.  ``lift`` is above 1 where the two are visited
    together more often than their trips would suggest.

    One aggregation counts pairs, single retailers and all trips together, as
    the trip itself is counted like a shop.  A trip's pairs are made from its
    list of shops; trips aren't joined with each other.
    """
    real = ~F.col("retailerId").isin(NO_RETAILER_ID, PROMOTIONAL_RETAILER_ID)
    trips = clean.where(is_accepted() & real & F.col(K).isNotNull()).groupBy(K, "Date").agg(
        F.concat(F.array(F.lit(EVERY_TRIP)), F.sort_array(F.collect_set("retailerId"))).alias("shops")
    )
    busy = F.size("shops") > BUSY_TRIP
    stops = trips.select(K, "Date", "shops", F.posexplode("shops").alias("nth", "shop"))
    pairs = _pairs(stops.where(~busy)).unionByName(_pairs(stops.where(busy).repartition(K, "Date", "shop")))
    counts = materialize(pairs.groupBy("retailerA", "retailerB").agg(F.count(F.lit(1)).alias("trips")))

    whole = F.col("retailerA") == EVERY_TRIP
    total = counts.where(whole & (F.col("retailerB") == EVERY_TRIP)).first()
    single = broadcast_if_small(counts.where(whole).select(F.col("retailerB").alias("__shop"), F.col("trips").alias("__trips")))
    rows = counts.where(~whole)
    for side in ("A", "B"):
        own = single.select(F.col("__shop").alias(f"retailer{side}"), F.col("__trips").alias(f"trips{side}"))
        rows = rows.join(own, f"retailer{side}")
    together, a, b = (F.col(c).cast("double") for c in ("trips", "tripsA", "tripsB"))
    lift = together * F.lit(float(total["trips"] if total else 0)) / (a * b)
    return rows.select("retailerA", "retailerB", "trips", "tripsA", "tripsB", lift.alias("lift"))
