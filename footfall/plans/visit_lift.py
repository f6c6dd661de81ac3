"""Whether customers visit more after they redeem a coupon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.core import broadcast_if_small
from footfall.settings import CUSTOMER_KEY, ELIGIBLE_OFFER_CLASS

K = CUSTOMER_KEY

# Visit days are kept as bits: one number covers this many days and a week on either side.
BLOCK_DAYS = 32
WEEK = 7


def visit_bits(clean: DataFrame) -> DataFrame:
    """Visit days per customer and block of days, as bits of ``visits``.

    Bit 0 is the day a week before the block starts, so a day near an edge is
    set in two blocks and every day of a block has its whole surroundings.
    """
    day = F.unix_date("Date")
    blocks = F.array_distinct(F.array(*[F.floor((day + shift) / BLOCK_DAYS) for shift in (-WEEK, 0, WEEK)]))
    days = clean.where(F.col(K).isNotNull()).select(K, day.alias("__day"), F.explode(blocks).alias("block"))
    bit = F.expr(f"shiftleft(1L, CAST(__day - block * {BLOCK_DAYS} + {WEEK} AS INT))")
    return days.groupBy(K, "block").agg(F.bit_or(bit).alias("visits"))


def coupon_visit_lift(clean: DataFrame, coupon_transactions: DataFrame, coupon: DataFrame, *, end_date: dt.date) -> DataFrame:
    """Per eligible coupon: redemptions, and how many had a visit in the week before and in the week after.

    ``clean`` holds the kept scans up to ``end_date``; only redemptions whose week
    after ends by then count.  The day of redemption counts for neither week.
    Each redemption looks at one number of its customer, found by an equi-join.
    """
    eligible = broadcast_if_small(coupon.where(F.col("categorization") == ELIGIBLE_OFFER_CLASS).select(F.col("id").alias("couponId")))
    redeemed = F.to_date("couponRedeemDateTime")
    day = F.unix_date(redeemed)
    rows = coupon_transactions.where(redeemed <= F.lit(end_date - dt.timedelta(days=WEEK))).join(eligible, "couponId")
    rows = rows.groupBy("couponId", K, F.floor(day / BLOCK_DAYS).alias("block"), F.pmod(day, F.lit(BLOCK_DAYS)).alias("__at")).agg(
        F.count(F.lit(1)).alias("__times")
    )

    def visited(first: int) -> Column:
        """Redemptions with a visit in the seven days from ``first`` bits after the redemption's place in its block."""
        week = F.expr(f"shiftleft({2**WEEK - 1}L, __at + {first})")
        return F.coalesce(F.sum(F.when(F.col("visits").bitwiseAND(week) != 0, F.col("__times"))), F.lit(0))

    counts = rows.join(visit_bits(clean), [K, "block"], "left").groupBy("couponId").agg(
        F.sum("__times").alias("redemptions"), visited(0).alias("visitedBefore"), visited(WEEK + 1).alias("visitedAfter")
    )
    return counts.withColumn("visitLift", (F.col("visitedAfter") - F.col("visitedBefore")) / F.col("redemptions"))
