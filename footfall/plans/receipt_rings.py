"""Customers who seem to pass receipts among each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.components import components
from footfall.operators.core import materialize
from footfall.settings import CUSTOMER_KEY

K = CUSTOMER_KEY


def receipt_rings(reused: DataFrame) -> DataFrame:
    """The ring of each customer who shares a receipt with another, named after its smallest customer.

    ``reused`` is the result of ``reused_receipts``.  Customers are in one ring if
    they share receipts directly or through others, however long the chain.
    ``sharedReceipts`` counts the rows of ``reused`` with this customer.
    """
    sides = (K, "earlierCustomerId")
    pairs = materialize(reused.groupBy(F.least(*sides).alias("a"), F.greatest(*sides).alias("b")).agg(F.count(F.lit(1)).alias("shared")))
    ends = pairs.select(F.explode(F.array("a", "b")).alias(K), "shared")
    customers = ends.groupBy(K).agg(F.count(F.lit(1)).alias("linkedCustomers"), F.sum("shared").alias("sharedReceipts"))
    found = components(pairs).select(F.col("id").alias(K), F.col("component").alias("ringId"))
    members = customers.join(found, K, "left").withColumn("ringId", F.coalesce("ringId", K))
    sizes = found.groupBy("ringId").agg((F.count(F.lit(1)) + 1).alias("ringSize"))
    return members.join(sizes, "ringId").select(K, "ringId", "ringSize", "linkedCustomers", "sharedReceipts")
