"""Receipts that look claimed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.scans import is_accepted
from footfall.settings import CUSTOMER_KEY, NO_RETAILER_ID, PROMOTIONAL_RETAILER_ID

K = CUSTOMER_KEY
RECEIPT = ("retailerId", "amount")


def _last_by_another(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add ``earlier``: the last ``scan`` before this one, among rows with the same ``keys``, by another customer.

    Scans of one customer in a row all have the same answer: the scan before
    the first of them.
    """
    in_order = Window.partitionBy(*keys).orderBy("scan")
    before = F.lag("scan").over(in_order)
    changed = F.when(before[K] != F.col("scan")[K], before)
    return rows.withColumn("__before", changed).withColumn("earlier", F.last("__before", ignorenulls=True).over(in_order)).drop("__before")


def reused_receipts(clean: DataFrame, *, within_days: int = 30) -> DataFrame:
    """Scans whose shop and amount another customer had scanned in the ``within_days`` before.

    ``earlierId`` is the last such scan; ``bothAccepted`` is 1 if review accepted
    both.  Delivery copies count once; scans without a shop, an amount or a
    customer take no part.

    No scan is joined with others.  Scans of one shop and amount are put in
    order hour by hour, so a common receipt is spread over its hours.  Each hour
    also gets the last scan before it and the last one by a different customer,
    which is all that its own scans can need from earlier.
    """
    real = ~F.col("retailerId").isin(NO_RETAILER_ID, PROMOTIONAL_RETAILER_ID)
    scan = F.struct("createdAt", "id", K, is_accepted().alias("accepted")).alias("scan")
    kept = clean.where(real & (F.col("scan_amount_proc") > 0) & F.col(K).isNotNull()).dropDuplicates(["id"])
    scans = kept.select("retailerId", F.col("scan_amount_proc").alias("amount"), F.date_trunc("hour", "createdAt").alias("hour"), scan)

    by_hour = (*RECEIPT, "hour")
    last_two = F.row_number().over(Window.partitionBy(*by_hour).orderBy(F.desc("scan")))
    tails = scans.groupBy(*by_hour, F.col(f"scan.{K}").alias("__who")).agg(F.max("scan").alias("scan"))
    tails = tails.withColumn("__nth", last_two).where("__nth <= 2").drop("__nth", "__who")
    in_order = Window.partitionBy(*RECEIPT).orderBy("scan")
    carried = _last_by_another(tails, RECEIPT).select(
        *by_hour, F.lag("hour").over(in_order).alias("__hour"), F.array(F.lag("scan").over(in_order), F.lag("earlier").over(in_order)).alias("__scans")
    )
    carried = carried.where(F.col("__hour") < F.col("hour")).select(*by_hour, F.explode("__scans").alias("scan"), F.lit(True).alias("carried"))
    rows = scans.withColumn("carried", F.lit(False)).unionByName(carried.where("scan IS NOT NULL"))

    found = _last_by_another(rows, by_hour).where("NOT carried AND earlier IS NOT NULL")
    oldest = F.col("scan.createdAt") - F.expr(f"INTERVAL {within_days * 24} HOURS")
    return found.where(F.col("earlier.createdAt") >= oldest).select(
        "scan.id", f"scan.{K}", "retailerId", "scan.createdAt", "amount",
        F.col("earlier.id").alias("earlierId"), F.col(f"earlier.{K}").alias("earlierCustomerId"),
        (F.col("scan.accepted") & F.col("earlier.accepted")).cast("int").alias("bothAccepted"),
    )
