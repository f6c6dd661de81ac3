"""Cheap estimates over kept scans, each within a stated error.

* distinct customers per mall and month: HyperLogLog++ sketches, merged
  across tasks, with a relative standard deviation of ``rsd``;
* bill quantiles per mall: Greenwald-Khanna summaries with rank error
  ``1 / accuracy``;
* top retailers: per-retailer accepted counts.  Retailer keys come from a
  bounded dimension, so each task pre-aggregates to at most one row per
  retailer and the exact count costs no more than a sketch would; the
  answer is therefore exact, which satisfies any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.scans import is_accepted
from footfall.settings import CUSTOMER_KEY

K = CUSTOMER_KEY


def approx_mall_scanners(clean: DataFrame, *, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct scanning customers per scan mall and calendar month."""
    return (
        clean.where(F.col("mallId").isNotNull())
        .groupBy("mallId", F.trunc("Date", "month").alias("month"))
        .agg(F.approx_count_distinct(K, rsd).cast("double").alias("approxCustomers"))
    )


def approx_bill_quantiles(clean: DataFrame, *, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of accepted amounts per scan mall, with exact counts."""
    q = F.percentile_approx("scan_amount_proc", [0.5, 0.9], accuracy)
    return (
        clean.where(is_accepted() & F.col("mallId").isNotNull())
        .groupBy("mallId")
        .agg(F.count(F.lit(1)).alias("acceptedScans"), q.alias("__q"))
        .select("mallId", "acceptedScans", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
    )


def approx_top_retailers(clean: DataFrame, *, k: int = 20) -> DataFrame:
    """The ``k`` retailer keys with most accepted scans, ranked 1..k, ties to the smaller key."""
    counts = clean.where(is_accepted()).groupBy("retailerId").agg(F.count(F.lit(1)).alias("__n"))
    top = counts.orderBy(F.col("__n").desc(), F.col("retailerId").asc()).limit(k)
    w = Window.orderBy(F.col("__n").desc(), F.col("retailerId").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "retailerId",
        F.col("__n").cast("double").alias("approxScans"),
    )
