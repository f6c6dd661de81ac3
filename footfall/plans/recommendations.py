"""Shops that customers haven't been to yet and are likely to visit."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.core import broadcast_if_small, keep_together, materialize
from footfall.plans.scans import is_accepted
from footfall.settings import CUSTOMER_KEY, NO_RETAILER_ID, PROMOTIONAL_RETAILER_ID

K = CUSTOMER_KEY

# Stands for all malls together.
EVERYWHERE = -(2**63)
# Choices for how many visits of a customer weigh as much as what all customers do.
PRIORS = (1.0, 3.0, 10.0, 30.0, 100.0, 1000.0)


def _ranked_shops(visited: DataFrame) -> DataFrame:
    """The shops of each mall, and of all malls together, numbered from the most visited down.

    ``visits * share`` is a shop's share of the visits to the mall.
    """
    shops = visited.groupBy("mall", "retailerId").agg(F.sum("visits").alias("visits"))
    pools = shops.select(F.explode(F.array("mall", F.lit(EVERYWHERE))).alias("pool"), "retailerId", "visits").where("pool IS NOT NULL")
    in_order = Window.partitionBy("pool").orderBy(F.desc("visits"), "retailerId")
    whole = Window.partitionBy("pool")
    return pools.select("pool", "retailerId", F.row_number().over(in_order).alias("nth"), "visits", (1 / F.sum("visits").over(whole)).alias("share"))


def _likeliest(visited: DataFrame, priors: Sequence[float], wanted: int) -> DataFrame:
    """Per customer and prior, the ``wanted`` likeliest new ``shops``, best first.

    A shop's chance is its share of its mall's visits times the chance that the
    customer goes to that mall: the customer's own visits there, mixed with
    ``prior`` visits spread as everybody's are.  So within a mall the order is the
    same for all, and the first few new shops of each visited mall and of all
    malls are enough to choose from.  A customer's shops are shuffled once, and
    all that is made of them stays where they are.
    """
    ranked = broadcast_if_small(_ranked_shops(visited))
    pools = keep_together(visited, K).select(K, F.explode(F.array("mall", F.lit(EVERYWHERE))).alias("pool"), "retailerId", "visits").where("pool IS NOT NULL")
    own = pools.groupBy(K, "pool").agg(F.sum("visits").alias("own"), F.collect_list("retailerId").alias("seen"))
    places = own.withColumn("nth", F.explode(F.sequence(F.lit(1), F.size("seen") + wanted)))
    offers = places.join(ranked, ["pool", "nth"]).where(~F.array_contains("seen", F.col("retailerId")))
    own_share = F.when(F.col("pool") == EVERYWHERE, 0.0).otherwise(F.col("own") * F.col("share"))
    total = visited.agg(F.sum("visits")).first()[0] or 1
    offer = F.struct("retailerId", "visits", own_share.alias("own_share"))
    choices = offers.groupBy(K).agg(F.collect_list(offer).alias("offers")).withColumn("prior", F.explode(F.array(*map(F.lit, priors))))

    def scored(o: Column) -> Column:
        score = o["visits"] * (F.col("prior") / total + o["own_share"])
        return F.struct((-score).alias("order"), o["retailerId"].alias("retailerId"))

    best = F.sort_array(F.transform("offers", scored))["retailerId"]
    return choices.select(K, "prior", F.slice(F.array_distinct(best), 1, wanted).alias("shops"))


def _visited(days: DataFrame) -> DataFrame:
    return days.groupBy(K, "mall", "retailerId").agg(F.count(F.lit(1)).alias("visits"))


def best_prior(days: DataFrame, *, end_date: dt.date, horizon_days: int, wanted: int) -> float:
    """The prior whose recommendations, made ``horizon_days`` before ``end_date``, reached most customers since.

    Ties, and a log too young to tell, go to the largest.
    """
    earlier = F.lit(end_date - dt.timedelta(days=horizon_days))
    later = days.where(F.col("Date") > earlier).groupBy(K).agg(F.collect_set("retailerId").alias("later"))
    offered = _likeliest(_visited(days.where(F.col("Date") <= earlier)), PRIORS, wanted)
    reached = offered.join(later, K).where(F.arrays_overlap("shops", "later")).groupBy("prior").count()
    return max(((r["count"], r["prior"]) for r in reached.collect()), default=(0, max(PRIORS)))[1]


def retailer_recommendations(clean: DataFrame, *, end_date: dt.date, horizon_days: int = 60, wanted: int = 10) -> DataFrame:
    """The ``wanted`` shops that each customer would likeliest visit for the first time after ``end_date``.

    Learns from accepted scans up to ``end_date``; a day at a shop counts once.
    Customers get fewer shops only if they have been to nearly all.
    """
    real = ~F.col("retailerId").isin(NO_RETAILER_ID, PROMOTIONAL_RETAILER_ID)
    accepted = clean.where(is_accepted() & real & F.col(K).isNotNull() & (F.col("Date") <= F.lit(end_date)))
    days = materialize(accepted.select(K, F.col("retailerMallId").alias("mall"), "retailerId", "Date").distinct())
    prior = best_prior(days, end_date=end_date, horizon_days=horizon_days, wanted=wanted)
    shops = _likeliest(_visited(days), [prior], wanted).select(K, F.posexplode("shops").alias("nth", "retailerId"))
    return shops.select(K, (F.col("nth") + 1).alias("rank"), "retailerId")
